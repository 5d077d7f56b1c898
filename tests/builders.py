"""Row builders for the input tables, with sensible defaults. All names, texts and figures are synthetic."""

import json
import zlib
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

AS_OF = datetime(2025, 3, 15)
EARLIER_TS = datetime(2025, 2, 1)
REQUEST_SPAN_NAME = "AgentV2RequestResponseInfo"


def applicant(
    applicant_id="APL-1",
    income=120_000,
    score=700,
    employment="PAYG",
    debt=1_000,
    name="Orla Venn",
):
    return {
        "applicant_id": applicant_id,
        "full_name": name,
        "annual_income": Decimal(income),
        "credit_score": score,
        "employment_type": employment,
        "monthly_debt_obligations": Decimal(debt),
    }


def loan(
    application_id="APP-1",
    amount=500_000,
    value=1_000_000,
    purpose="Owner-Occupier",
    status="Pending",
    owner="APL-1",
):
    return {
        "application_id": application_id,
        "applicant_id": owner,
        "loan_amount": Decimal(amount),
        "property_value": Decimal(value),
        "loan_purpose": purpose,
        "status": status,
    }


def application_change(
    change_id, row, change_type="INSERT", at=datetime(2025, 3, 3, 9)
):
    return {"change_id": change_id, "changed_at": at, "change_type": change_type, **row}


def exception_log(log_id, application_id, at=EARLIER_TS):
    return {
        "log_id": log_id,
        "application_id": application_id,
        "flag_reason": "earlier flag",
        "logged_at": at,
    }


def flag_request(
    request_id,
    application_id,
    reason="check it",
    role="LENDING_ADMIN",
    at=datetime(2025, 3, 4),
):
    return {
        "request_id": request_id,
        "requested_at": at,
        "caller_role": role,
        "application_id": application_id,
        "reason": reason,
    }


def intake_line(line_id, target_table, payload):
    payload_text = (
        json.dumps(payload, default=str) if isinstance(payload, dict) else payload
    )
    return {
        "line_id": line_id,
        "file_name": f"{target_table}.jsonl",
        "target_table": target_table,
        "payload": payload_text,
    }


def span(
    attributes=None,
    name=REQUEST_SPAN_NAME,
    at=AS_OF - timedelta(minutes=30),
    agent="LENDING_AGENT",
    delay=timedelta(),
):
    """Build a span row. ``attributes`` is merged with the agent name, or used verbatim if it is a string."""
    raw_attributes = (
        attributes
        if isinstance(attributes, str)
        else json.dumps({"object.name": agent, **(attributes or {})})
    )
    return {
        "event_ts": at,
        "span_record": json.dumps({"name": name}),
        "record_attributes": raw_attributes,
        "resource_attributes": '{"user.name":"ASSESSOR_1"}',
        "received_at": at + delay,
    }


def request(duration=100, agent_error=False, tool_error=False, **span_kwargs):
    attributes = {
        "agent.duration": duration,
        "agent.status.description": "ERROR" if agent_error else "OK",
        "agent.tool.custom_tool.status": "ERROR" if tool_error else "OK",
    }
    return span(attributes, **span_kwargs)


def metering(credits, at, warehouse="LENDING_WH"):
    credits_used = None if credits is None else Decimal(credits)
    return {
        "warehouse_name": warehouse,
        "usage_date": at.date(),
        "start_time": at,
        "credits_used": credits_used,
        "credits_used_compute": credits_used,
        "credits_used_cloud_services": Decimal(0),
    }


def tag(resource, value, name="AGENT_COST_CENTER"):
    return {"resource_name": resource, "tag_name": name, "tag_value": value}


def revision(
    revision_id,
    filename,
    content=None,
    title=None,
    category=None,
    embedding=None,
    at=EARLIER_TS,
    removed=False,
):
    return {
        "revision_id": revision_id,
        "doc_filename": filename,
        "doc_content": content,
        "doc_title": title,
        "doc_category": category,
        "embedding": embedding,
        "changed_at": at,
        "is_removed": removed,
    }


def question(query_id, text=None, category=None, title=None, embedding=None):
    return {
        "query_id": query_id,
        "query_text": text,
        "category_filter": category,
        "title_filter": title,
        "embedding": embedding,
    }


def user_question(question_id, text, role="LENDING_ADMIN"):
    return {
        "question_id": question_id,
        "asked_at": EARLIER_TS,
        "user_name": "ASSESSOR_1",
        "caller_role": role,
        "question_text": text,
    }


def policy_file(path, content=b""):
    return {
        "relative_path": path,
        "last_modified": datetime(2025, 1, 20, 8, 30),
        "file_bytes": content,
    }


def pdf(
    pages: Sequence[bytes],
    compress: bool = False,
    font: bytes = b"/Encoding /WinAnsiEncoding",
) -> bytes:
    """Build a PDF with one content stream per page, storing the objects in reverse page order."""
    page_refs = b" ".join(
        b"%d 0 R" % (10 + 2 * page_index) for page_index in range(len(pages))
    )
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d >>" % (page_refs, len(pages)),
        3: b"<< /Type /Font /BaseFont /Helvetica %s >>" % font,
        4: b"<< /Producer (Not page text) >>",
    }
    for page_index, content in reversed(list(enumerate(pages))):
        data, filter_entry = (
            (zlib.compress(content), b" /Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects[10 + 2 * page_index] = (
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * page_index)
        )
        objects[11 + 2 * page_index] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
            len(data),
            filter_entry,
            data,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R /Info 4 0 R >>\n%%EOF\n"
