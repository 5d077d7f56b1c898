"""Small synthetic versions of all input tables, built to exercise edge cases in tests.

The data includes nulls, duplicate rows, duplicate keys, boundary values, deliberately malformed JSON
and out-of-order rows. Each table is skewed, with one hot key holding about a third of its rows.
"""

import random
from datetime import datetime, timedelta

from tests import builders as make
from tests.builders import AS_OF

_WORDS = "ltv limit limits dti thresholds credit score rules PAYG Investment Café CAFÉ ЗАЙМ 貸款 80 self-employed".split()
_LIMIT_SENTENCES = (
    "The LTV must not exceed 85%.",
    "THE MINIMUM CREDIT SCORE IS 620 FOR\nPAYG BORROWERS.",
    "No limit.",
    None,
)
_QUESTIONS = (
    "Show me applicants with LTV ratio above 80%",
    "LIST  BORROWERS WITH FICO OF AT LEAST 625.",
    "list applications with salary under $130,000",
    "How many pending loan applications are there by job type?",
    "Which rule covers LTV limits?",
    "Evaluate APP-0, app-0 and APP-99999",
    "Flag application APP-0 for exception review",
    "",
    None,
)
_CATEGORIES = ("LTV Limits", "DTI Thresholds", "Credit Score Rules", None)
# Daylight saving time starts in New York at this time, so the following local hour does not exist.
_DST_TRANSITION = datetime(2025, 3, 9, 2)


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def pick(*values):
        return rng.choice(values)

    def skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}-{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(all_rows)
        return all_rows

    def random_timestamp() -> datetime:
        base_time = pick(
            AS_OF,
            AS_OF,
            _DST_TRANSITION + timedelta(hours=1),
            AS_OF + timedelta(hours=26),
        )
        return base_time - timedelta(
            minutes=pick(0, 30, 60, rng.randrange(200)), microseconds=pick(0, 0, 1)
        )

    def random_loan(id_cardinality: int) -> dict:
        return make.loan(
            pick(*[skewed_key("APP", id_cardinality)] * 8, None),
            pick(
                0,
                -5,
                300_000,
                800_000,
                800_050,
                "900049.99",
                900_050,
                1_000_000,
                "1000000.01",
                "999999999999.99",
            ),
            pick(*[1_000_000] * 6, 0, -3, "333333.33"),
            pick("Owner-Occupier", "Owner-Occupier", "Investment", "investment", ""),
            pick(
                "Pending",
                "Pending",
                "Approved",
                "Declined",
                "Exception Review",
                "Pending ",
            ),
            skewed_key("APL", 70),
        )

    def random_applicant() -> dict:
        return make.applicant(
            pick(*[f"APL-{rng.randrange(60)}"] * 9, None),
            pick(120_000, 120_000, 150_000, 0, -100, "0.01"),
            pick(299, 300, 579, 580, 619, 620, 669, 670, 679, 680, 740, 800, 850, 851),
            pick("PAYG", "PAYG", "Self-Employed", "payg", ""),
            pick(0, 4_000, "4000.50", 900, -20),
            pick("Orla Venn", " Zoë ", ""),
        )

    def random_intake_line(line_id: int) -> dict:
        target_table, record = pick(
            ("applicant_profiles", random_applicant()),
            ("loan_applications", random_loan(50)),
            (
                "exception_logs",
                make.exception_log("an-id", "APP-1", random_timestamp()),
            ),
        )
        field = rng.choice(list(record))
        edge_value = pick(
            None,
            "",
            "x" * 21,
            "1,000",
            688.5,
            -0.005,
            10**13,
            "2025-02-30 10:00:00",
            True,
            " 5",
        )
        without_field = {name: value for name, value in record.items() if name != field}
        payload = pick(
            record,
            {**record, field: edge_value},
            {**record, field: edge_value},
            without_field,
        )
        return make.intake_line(
            line_id,
            target_table,
            pick(*[payload] * 12, None, "", "[]", '{"status":"Pend', "{} x"),
        )

    def random_span() -> dict:
        attributes = {
            "agent.request_id": pick(*[skewed_key("rq", 150)] * 5, None),
            "span_type": pick("record_root", "step"),
            "agent.duration": pick(
                *[rng.randrange(900)] * 30,
                12.5,
                "41",
                "9ms",
                None,
                -2.5,
                70_000,
                500_000,
            ),
            "agent.status.code": pick(200, "500"),
            "agent.status.description": pick(*["OK"] * 8, "ERROR", "error"),
            "agent.tool.custom_tool.status": pick(*["OK"] * 12, "ERROR"),
            "agent.tool.sql_execution.status": pick(*["OK"] * 5, "ERROR"),
            "agent.messages": pick(
                'a\n"b" 🏠' * 60, "", "How many pending applications are there?"
            ),
            "agent": {"duration": 5},
        }
        attributes.pop(rng.choice(list(attributes)))
        row = make.span(
            attributes,
            pick(
                *[make.REQUEST_SPAN_NAME] * 4,
                "ToolCall-",
                "ToolCall-b",
                "ToolCall-B",
                "toolcall-b",
                None,
            ),
            random_timestamp(),
            pick(*["LENDING_AGENT"] * 5, "lending_agent", "OTHER", None),
            timedelta(minutes=pick(0, 10, 11, 4000)),
        )
        raw_json = row["record_attributes"]
        return {
            **row,
            "record_attributes": pick(
                *[raw_json] * 20, None, raw_json[:-1], raw_json + "}", f"[{raw_json}]"
            ),
        }

    def random_metering() -> dict:
        start = pick(
            datetime(2025, 2, 1),
            AS_OF - timedelta(days=30),
            AS_OF - timedelta(days=1),
            AS_OF,
            _DST_TRANSITION,
        )
        credits = pick(None, -20, "0.000001", "1.5", 10, 25)
        start += timedelta(hours=pick(0, rng.randrange(99)))
        return make.metering(credits, start, pick("LENDING_WH", skewed_key("WH", 9)))

    def random_text() -> str | None:
        text = " ".join(rng.choices(_WORDS, k=pick(1, 3, 30, 200, 201, 361)))
        return pick(*[text] * 6, None, " -- ", "ltv\tlimit\n")

    def random_vector() -> list[float] | None:
        valid_vector = [rng.uniform(-1, 1) for _ in range(pick(32, 32, 32, 3))]
        return pick(
            *[valid_vector] * 8,
            [1.0] * 32,
            None,
            [],
            [0.0] * 32,
            [float("nan")] * 32,
            [None, 1.0, 2.0],
        )

    def random_revision(revision_id: int) -> dict:
        labels = pick("Loan Guide", "Score Guide", None), rng.choice(_CATEGORIES)
        changed_at = pick(datetime(2025, 2, 1), datetime(2025, 3, 1))
        is_deleted = rng.random() < 0.15
        return make.revision(
            revision_id,
            skewed_key("dóc", 90),
            random_text(),
            *labels,
            random_vector(),
            changed_at,
            is_deleted,
        )

    def random_flag_request(request_id: int) -> dict:
        application_id = pick(*[skewed_key("APP", 500)] * 6, None, "app-1")
        reason = pick(
            f"reason {request_id}", "100% sure", "", None, "🏠" * 2000, "x" * 2001
        )
        role = pick(
            "LENDING_ADMIN",
            "LENDING_ADMIN",
            "ACCOUNTADMIN",
            "LENDING_USER",
            "lending_admin",
            None,
        )
        return make.flag_request(
            request_id, application_id, reason, role, random_timestamp()
        )

    change_types = ("INSERT", "INSERT", "UPDATE", "DELETE", "insert")
    slow_requests = [
        make.request(900_000 + index, at=AS_OF - timedelta(minutes=5))
        for index in range(6)
    ]
    return {
        "applicant_profiles": with_duplicates(
            [make.applicant("APL-0"), *(random_applicant() for _ in range(70))]
        ),
        "loan_applications": with_duplicates([random_loan(400) for _ in range(1200)]),
        "application_changes": with_duplicates(
            [
                make.application_change(
                    n, random_loan(600), pick(*change_types), random_timestamp()
                )
                for n in range(400)
            ]
        ),
        "exception_logs": [
            make.exception_log(f"log-{n}", skewed_key("APP", 500), random_timestamp())
            for n in range(150)
        ],
        "flag_requests": with_duplicates([random_flag_request(n) for n in range(200)]),
        "intake_lines": [random_intake_line(n) for n in range(400)],
        "policy_files": [
            make.policy_file("a/credit-score é.pdf", make.pdf([b"BT (Text) Tj ET"])),
            make.policy_file("loan_purpose/credit_score.pdf"),
            make.policy_file("creditscore.PDF"),
            make.policy_file("Debt_to_income.txt", b"\xff"),
        ],
        "policy_documents": rng.sample([random_revision(n) for n in range(150)], 150),
        "search_requests": [
            make.question(
                n,
                random_text(),
                pick(None, *_CATEGORIES),
                pick(None, None, "Loan Guide"),
                random_vector(),
            )
            for n in range(25)
        ],
        "agent_spans": with_duplicates(
            [*(random_span() for _ in range(700)), *slow_requests]
        ),
        "warehouse_metering": with_duplicates([random_metering() for _ in range(400)]),
        "resource_tags": with_duplicates(
            [
                make.tag("LENDING_WH", "lending"),
                make.tag("WH-1", None),
                make.tag("WH-2", "other", "agent_cost_center"),
            ]
            + [
                make.tag(skewed_key("WH", 12), skewed_key("budget", 6))
                for _ in range(14)
            ]
        ),
        "policy_manuals": [
            make.revision(1000 + n, skewed_key("manual", 9), pick(*_LIMIT_SENTENCES))
            for n in range(20)
        ],
        "assessor_questions": with_duplicates(
            [
                make.user_question(
                    n, pick(*_QUESTIONS), pick("ACCOUNTADMIN", "accountadmin", None)
                )
                for n in range(80)
            ]
        ),
    }
