"""Specs for the tables that jobs persist in a store."""

from hearthbook.sources.schemas import INPUT_SCHEMAS, LOAN_FIELDS
from hearthbook.sources.store import TableSpec

_INSERT_FIELDS = f"change_id bigint, changed_at timestamp_ntz, {LOAN_FIELDS}"
_WINDOW_AGGREGATE_FIELDS = """
    window_date date, window_end timestamp_ntz, is_request boolean, duration_ms bigint, agent_error boolean,
    tool_error boolean, spans bigint"""
_ALERT_FIELDS = (
    "alert_name string, fired_at timestamp_ntz, observed double, threshold double"
)

# Lending

APPLICANT_PROFILES = TableSpec(
    "applicant_profiles", INPUT_SCHEMAS["applicant_profiles"]
)
LOAN_APPLICATIONS = TableSpec("loan_applications", LOAN_FIELDS)
EXCEPTION_LOGS = TableSpec(
    "exception_logs",
    """log_id string, request_id bigint, change_id bigint, application_id string, flag_reason string,
    logged_at timestamp_ntz""",
)
MERGED_CHANGES = TableSpec("merged_changes", INPUT_SCHEMAS["application_changes"])
INTAKE_QUARANTINE = TableSpec(
    "intake_quarantine",
    "target_table string, file_name string, line_id bigint, payload string, bad_fields array<string>",
)
REVIEW_QUEUE = TableSpec(
    "review_queue",
    """application_id string, flag_count bigint, first_flagged_at timestamp_ntz,
    last_flagged_at timestamp_ntz, last_reason string""",
    key=("application_id",),
)
PROPOSED_FLAGS = TableSpec(
    "proposed_flags",
    "question_id bigint, asked_at timestamp_ntz, user_name string, application_id string, reason string",
)
SCAN_LOG = TableSpec(
    "ltv_scan_log",
    "scan string, new_applications bigint, flagged_count bigint, message string",
)
INCOMING_BREACHES = TableSpec(
    "incoming_breaches",
    """change_id bigint, application_id string, applicant_id string, ltv_ratio decimal(18,2),
    dti_ratio decimal(18,2), breach_flags array<string>, flagged_at timestamp_ntz""",
)
DAILY_QUALITY = TableSpec(
    "daily_quality",
    """insert_date date, inserts bigint, null_application_id bigint, reused_application_id bigint,
    negative_loan_amount bigint, ltv_out_of_range bigint, invalid_status bigint, orphan_applicant bigint""",
)
RELEASE_REPORT = TableSpec(
    "release_report", "stage_no int, stage string, total bigint, error string"
)
# Each change feed consumer tracks its processed inserts in a separate table.
DELIVERED_INSERTS = TableSpec("delivered_inserts", _INSERT_FIELDS)
SCANNED_INSERTS = TableSpec("scanned_inserts", _INSERT_FIELDS)
MONITORED_INSERTS = TableSpec("monitored_inserts", _INSERT_FIELDS)

# Monitoring

BASELINE = TableSpec(
    "baseline_metrics",
    """baseline_captured_at timestamp_ntz, agent_name string, total_requests bigint,
    latency_p50_ms bigint, latency_p95_ms bigint, latency_p99_ms bigint, latency_avg_ms bigint,
    error_count bigint, error_rate_pct decimal(12,2), avg_daily_credits decimal(18,6), warehouse_name string""",
    key=("agent_name",),
)
# An alert that runs before a full baseline has been captured stores the single metric it needs here.
PROVISIONAL_BASELINES = TableSpec(
    "provisional_baselines",
    "measure string, monitored string, as_of timestamp_ntz, figure decimal(25,6)",
    key=("measure", "monitored", "as_of"),
)
# The health log, alert evaluations and window aggregates are stored per agent. The outbox is shared.
HEALTH_LOG = TableSpec(
    "health_check_log",
    """check_ts timestamp_ntz, requests_last_hour bigint, errors_last_hour bigint,
    p50_ms_last_hour bigint, p95_ms_last_hour bigint, error_rate_pct decimal(5,2)""",
    key=("check_ts",),
)
ALERT_OUTBOX = TableSpec(
    "alert_outbox", f"{_ALERT_FIELDS}, subject string, message string, monitored string"
)
ALERT_EVALUATIONS = TableSpec(
    "alert_evaluations",
    f"{_ALERT_FIELDS}, fires boolean",
    key=("alert_name", "fired_at"),
)
HOURLY_AGGREGATES = TableSpec(
    "hourly_tallies", _WINDOW_AGGREGATE_FIELDS, sort_by=("window_date",)
)
SLIDING_HOUR_AGGREGATES = TableSpec(
    "sliding_hour_tallies", _WINDOW_AGGREGATE_FIELDS, sort_by=("window_date",)
)
TYPED_SPANS = TableSpec(
    "typed_spans",
    """event_ts timestamp_ntz, received_at timestamp_ntz, agent_name string, span_name string,
    is_request boolean, span_type string, request_id string, duration_ms bigint, status string,
    status_code string, status_desc string, question string, response string, tool_name string,
    tool_status string, tool_status_code string, error_detail string, sql_query string,
    sql_status string, sql_error_detail string, user_name string, event_date date""",
    partition_by=("event_date",),
)
SPAN_QUARANTINE = TableSpec("span_quarantine", INPUT_SCHEMAS["agent_spans"])
SPAN_VOLUME = TableSpec(
    "span_volume",
    "event_date date, agent_name string, spans bigint, requests bigint, late_spans bigint, broken_spans bigint",
)

# Budgets

BUDGET_OUTBOX = TableSpec(
    "budget_outbox",
    "budget string, month_start date, action string, action_ts timestamp_ntz, credits_spent decimal(28,6)",
)
BUDGET_SPENDING = TableSpec(
    "budget_spending",
    "budget string, month_start date, start_time timestamp_ntz, credits decimal(28,6)",
)
BUDGET_STATE = TableSpec(
    "budget_state",
    """budget string, month_start date, credits_spent decimal(28,6), notified_at timestamp_ntz,
    revoked_at timestamp_ntz""",
    key=("budget", "month_start"),
)

# Policy library

INGESTED_DOCUMENTS = TableSpec(
    "ingested_documents",
    "doc_filename string, doc_content string, doc_title string, doc_category string",
)
KEYWORD_INDEX = TableSpec(
    "keyword_index",
    """term string, doc_filename string, term_count bigint, doc_length bigint, doc_title string,
    doc_category string, revision_id bigint, changed_at timestamp_ntz, is_removed boolean, shard int""",
    partition_by=("shard",),
    sort_by=("term",),
)
KEYWORD_STATISTICS = TableSpec(
    "keyword_index_statistics", "document_count bigint, total_length bigint"
)
CENTROID_FIELDS = "group_id int, size bigint, centre array<double>"
VECTOR_INDEX_CELLS = TableSpec(
    "vector_index_cells", f"{CENTROID_FIELDS}, deviation double"
)
VECTOR_INDEX = TableSpec(
    "vector_index",
    "cell int, doc_filename string, doc_title string, doc_category string, embedding array<float>",
)
GROUP_CENTROIDS = TableSpec("document_group_centres", CENTROID_FIELDS)
DOCUMENT_GROUPS = TableSpec(
    "document_groups", "doc_filename string, group_id int, distance double"
)
PASSAGE_VECTORS = TableSpec(
    "passage_vectors",
    """doc_filename string, chunk_no int, chunk_text string, doc_title string, doc_category string,
    embedding array<float>""",
)

# Models

EMBEDDING_MODEL = TableSpec(
    "embedding_model", "bucket int, rarity double, direction array<double>"
)
CATEGORY_MODEL = TableSpec(
    "category_model", "category string, term string, occurrences bigint"
)
CATEGORY_MODEL_ACCURACY = TableSpec(
    "category_model_accuracy", "documents bigint, accuracy double"
)
DECLINE_MODEL = TableSpec("decline_model", "feature string, coefficient double")

# Tables that accumulate many small appends and can be compacted without further transformation.
APPEND_ONLY_TABLES = (
    APPLICANT_PROFILES,
    INTAKE_QUARANTINE,
    REVIEW_QUEUE,
    PROPOSED_FLAGS,
    SCAN_LOG,
    INCOMING_BREACHES,
    DELIVERED_INSERTS,
    SCANNED_INSERTS,
    MONITORED_INSERTS,
    BASELINE,
    PROVISIONAL_BASELINES,
    HEALTH_LOG,
    ALERT_OUTBOX,
    ALERT_EVALUATIONS,
    HOURLY_AGGREGATES,
    SLIDING_HOUR_AGGREGATES,
    TYPED_SPANS,
    SPAN_QUARANTINE,
    BUDGET_OUTBOX,
    BUDGET_SPENDING,
    BUDGET_STATE,
)
