"""Shared DuckDB SQL fragments for the reference queries.

The reference queries compute each result directly, without the library's pre-aggregation
or stored state, so that the tests compare two independent implementations.
"""

AS_OF = "TIMESTAMP '2025-03-15 00:00:00'"
IS_OPEN_STATUS = "status IN ('Pending', 'Approved')"
IS_VALID_STATUS = "status IN ('Pending', 'Approved', 'Declined', 'Exception Review')"
LOAN_COLUMNS = (
    "application_id, applicant_id, loan_amount, property_value, loan_purpose, status"
)


def rounded_quotient_sql(
    dividend: str, divisor: str, scale: int, result_type: str
) -> str:
    """Build an exact division expression, rounded half away from zero. DuckDB's built-in division uses doubles."""
    numerator = f"(({dividend})::DECIMAL(30,6) * 1000000)::HUGEINT"
    denominator = f"(({divisor})::DECIMAL(30,6) * 1000000)::HUGEINT"
    abs_unscaled = f"(abs({numerator}) * {2 * 10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({abs_unscaled}))::DECIMAL(30,0) * {10**-scale:.{scale}f})::{result_type}"


LTV = rounded_quotient_sql("loan_amount * 100", "property_value", 2, "DECIMAL(18,2)")
DTI = rounded_quotient_sql(
    "monthly_debt_obligations * 1200", "annual_income", 2, "DECIMAL(18,2)"
)


def loan_applicant_join_sql(
    loans_table: str = "loan_applications", applicants_table: str = "applicant_profiles"
) -> str:
    """Build a subquery that joins each loan to all matching applicant profiles and adds the LTV and DTI ratios."""
    return f"""(
        SELECT *, {LTV} AS ltv_ratio, {DTI} AS dti_ratio
        FROM {loans_table} AS loan JOIN {applicants_table} AS profile USING (applicant_id))"""


LOANS_WITH_APPLICANTS = loan_applicant_join_sql()
INSERTS = "(SELECT DISTINCT * EXCLUDE (change_type) FROM application_changes WHERE change_type = 'INSERT')"


def _json_attribute_sql(column: str, key: str) -> str:
    return f"""json_extract_string(CASE WHEN json_valid({column}) THEN {column} END, '$."{key}"')"""


_RECORD_KEYS = {
    "agent_name": "object.name",
    "span_type": "span_type",
    "request_id": "agent.request_id",
    "status": "agent.status",
    "status_code": "agent.status.code",
    "status_desc": "agent.status.description",
    "question": "agent.messages",
    "response": "agent.response",
    "tool_name": "agent.tool.custom_tool.name",
    "tool_status": "agent.tool.custom_tool.status",
    "tool_status_code": "agent.tool.custom_tool.status.code",
    "error_detail": "agent.tool.custom_tool.status.description",
    "sql_query": "agent.tool.sql_execution.query",
    "sql_status": "agent.tool.sql_execution.status",
    "sql_error_detail": "agent.tool.sql_execution.status.description",
}
ALL_SPANS = f"""(
    SELECT *,
        {_json_attribute_sql("span_record", "name")} AS span_name,
        coalesce(span_name = 'AgentV2RequestResponseInfo', false) AS is_request,
        {_json_attribute_sql("resource_attributes", "user.name")} AS user_name,
        TRY_CAST({_json_attribute_sql("record_attributes", "agent.duration")} AS DECIMAL(18,0))::BIGINT AS duration_ms,
        {", ".join(f"{_json_attribute_sql('record_attributes', key)} AS {name}" for name, key in _RECORD_KEYS.items())}
    FROM agent_spans)"""
SPANS = f"(SELECT * FROM {ALL_SPANS} WHERE agent_name = 'LENDING_AGENT')"
REQUESTS = f"(SELECT * FROM {SPANS} WHERE is_request)"
IS_AGENT_OR_TOOL_ERROR = "(status_desc = 'ERROR' OR tool_status = 'ERROR')"
HAS_ANY_ERROR = (
    "(status_desc = 'ERROR' OR tool_status = 'ERROR' OR sql_status = 'ERROR')"
)
METERING = "(SELECT * FROM warehouse_metering WHERE warehouse_name = 'LENDING_WH')"


def percentile_sql(fraction: float) -> str:
    """Build a percentile expression over ``duration_ms``.

    A whole-number percentile of integers has at most two decimal places, so the cast removes floating-point error.
    """
    return f"quantile_cont(duration_ms, {fraction})::DECIMAL(24,2)"


CURRENT_DOCUMENTS = """(
    SELECT * FROM policy_documents
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY doc_filename) AND NOT is_removed)"""


def tokens(text_expr: str) -> str:
    """Build an expression that splits text into lowercase alphanumeric tokens."""
    return rf"[lower(run) FOR run IN regexp_extract_all(coalesce({text_expr}, ''), '[\pL\pN]+')]"
