"""Input table schemas. Key constraints and allowed values are validated rather than assumed."""

LOAN_FIELDS = """
    application_id string, applicant_id string, loan_amount decimal(14,2),
    property_value decimal(14,2), loan_purpose string, status string"""

INPUT_SCHEMAS = {
    "applicant_profiles": """
        applicant_id string, full_name string, annual_income decimal(12,2), credit_score int,
        employment_type string, monthly_debt_obligations decimal(10,2)""",
    "loan_applications": LOAN_FIELDS,
    "application_changes": f"change_id bigint, changed_at timestamp_ntz, change_type string, {LOAN_FIELDS}",
    "exception_logs": "log_id string, application_id string, flag_reason string, logged_at timestamp_ntz",
    "flag_requests": """
        request_id bigint, requested_at timestamp_ntz, caller_role string, application_id string,
        reason string""",
    "intake_lines": "line_id bigint, file_name string, target_table string, payload string",
    "policy_files": "relative_path string, last_modified timestamp_ntz, file_bytes binary",
    "policy_documents": """
        revision_id bigint, doc_filename string, doc_content string, doc_title string,
        doc_category string, embedding array<float>, changed_at timestamp_ntz, is_removed boolean""",
    "policy_manuals": """
        revision_id bigint, doc_filename string, doc_content string, doc_title string,
        doc_category string, changed_at timestamp_ntz, is_removed boolean""",
    "assessor_questions": """
        question_id bigint, asked_at timestamp_ntz, user_name string, caller_role string,
        question_text string""",
    "search_requests": """
        query_id bigint, query_text string, category_filter string, title_filter string,
        embedding array<float>""",
    "agent_spans": """
        event_ts timestamp_ntz, span_record string, record_attributes string,
        resource_attributes string, received_at timestamp_ntz""",
    "warehouse_metering": """
        warehouse_name string, usage_date date, start_time timestamp_ntz, credits_used decimal(18,6),
        credits_used_compute decimal(18,6), credits_used_cloud_services decimal(18,6)""",
    "resource_tags": "resource_name string, tag_name string, tag_value string",
}
