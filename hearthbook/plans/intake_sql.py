"""DuckDB SQL for the ingestion jobs."""

from hearthbook.plans.shared_sql import AS_OF


def _json_value(name: str) -> str:
    return f"json_extract_string(record, '$.{name}')"


def _text_field(name: str, max_length: int) -> str:
    return f"CASE WHEN length({_json_value(name)}) <= {max_length} THEN {_json_value(name)} END"


def _number_field(name: str, number_type: str) -> str:
    return rf"""CASE WHEN json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({_json_value(name)}, '-?\d+(\.\d+)?') THEN TRY_CAST({_json_value(name)} AS {number_type}) END"""


def _default_if_absent(name: str, value: str, default: str) -> str:
    return (
        f"CASE WHEN NOT json_exists(record, '$.{name}') THEN {default} ELSE {value} END"
    )


def _with_validation_result(
    source: str, passthrough_columns: str, fields: dict[str, str]
) -> str:
    return f"""
    SELECT *,
        [name FOR name IN [{", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in fields)}]
            IF name IS NOT NULL] AS bad_fields,
        len(bad_fields) = 0 AS accepted
    FROM (SELECT {passthrough_columns} {", ".join(f"{value} AS {name}" for name, value in fields.items())} FROM {source})"""


def _build_load_query(table: str, **fields: str) -> str:
    records_subquery = f"""(
        SELECT line_id, CASE WHEN json_valid(payload) THEN payload END AS document,
            CASE WHEN json_type(document) = 'OBJECT' THEN document END AS record
        FROM intake_lines WHERE target_table = '{table}')"""
    return _with_validation_result(records_subquery, "line_id,", fields)


def _short_text_field(name: str) -> str:
    return f"CASE WHEN length({name}) <= 20 THEN {name} END"


TABLE_CONFORM = _with_validation_result(
    "loan_applications",
    "",
    {
        "application_id": _short_text_field("application_id"),
        "applicant_id": _short_text_field("applicant_id"),
        "loan_amount": "loan_amount",
        "property_value": "property_value",
        "loan_purpose": _short_text_field("loan_purpose"),
        "status": _short_text_field("status"),
    },
)

LOAD_APPLICANT_PROFILES = _build_load_query(
    "applicant_profiles",
    applicant_id=_text_field("applicant_id", 20),
    full_name=_text_field("full_name", 100),
    annual_income=_number_field("annual_income", "DECIMAL(12,2)"),
    credit_score=f"({_number_field('credit_score', 'DECIMAL(4,0)')})::INTEGER",
    employment_type=_text_field("employment_type", 20),
    monthly_debt_obligations=_number_field("monthly_debt_obligations", "DECIMAL(10,2)"),
)

LOAD_LOAN_APPLICATIONS = _build_load_query(
    "loan_applications",
    application_id=_text_field("application_id", 20),
    applicant_id=_text_field("applicant_id", 20),
    loan_amount=_number_field("loan_amount", "DECIMAL(14,2)"),
    property_value=_number_field("property_value", "DECIMAL(14,2)"),
    loan_purpose=_text_field("loan_purpose", 20),
    status=_default_if_absent("status", _text_field("status", 20), "'Pending'"),
)

_LOGGED_AT = rf"""
    CASE WHEN regexp_full_match({_json_value("logged_at")}, '\d{{4}}-\d\d-\d\d [0-2]\d:\d\d:\d\d(\.\d{{1,6}})?')
    AND {_json_value("logged_at")}[12:13] < '24' THEN TRY_CAST({_json_value("logged_at")} AS TIMESTAMP) END"""

LOAD_EXCEPTION_LOGS = _build_load_query(
    "exception_logs",
    log_id=_text_field("log_id", 36),
    application_id=_text_field("application_id", 20),
    flag_reason=_text_field("flag_reason", 2000),
    logged_at=_default_if_absent("logged_at", _LOGGED_AT, AS_OF),
)

TABLE_SNAPSHOT = "SELECT * FROM applicant_profiles"

TABLE_APPEND = "SELECT * FROM loan_applications"
