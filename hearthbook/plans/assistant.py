"""Batch jobs for the lending assistant: policy citations, credit assessments and question answering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import ADMIN_ROLE, AGENT, PENDING
from hearthbook.functions.text import normalize_whitespace
from hearthbook.operators import citations, compliance, questions, rule_extraction
from hearthbook.operators.applications import is_open, join_applicants
from hearthbook.operators.governance import applications_by_privilege, is_privileged
from hearthbook.operators.incremental import append_new_rows
from hearthbook.operators.keyword_search import HITS_PER_QUERY
from hearthbook.operators.lending_model import APPLICANTS, LOANS, load_model
from hearthbook.operators.questions import EVALUATE, FLAG, METRICS, OTHER, POLICY, ROWS
from hearthbook.operators.rules import ALL_RULES, Rule
from hearthbook.operators.scaling import (
    skew_aware_join,
    filter_by_keys,
    find_existing_keys,
    union_by_name,
)
from hearthbook.operators.telemetry import SpanLayout
from hearthbook.plans.inputs import (
    read_loans_and_applicants,
    read_optional_table,
    read_requests,
    read_table,
    read_tables,
)
from hearthbook.plans.library import (
    search_policy_documents,
    search_policy_passages,
    read_policy_limits,
    read_policy_revisions,
    read_policy_texts,
)
from hearthbook.sources import catalog
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.scratch import materialize, releasing_shuffles
from hearthbook.sources.store import Store


def _read_open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the assessor questions. Retries produce exact duplicate rows."""
    return read_table(spark, data_dir, "assessor_questions").distinct()


def _read_all_questions(
    spark: SparkSession,
    data_dir: str,
    agent: str,
    layout: SpanLayout,
    role: str | None = None,
) -> DataFrame:
    """Union the open and logged questions. Telemetry records no role, so logged questions are assigned ``role``."""
    logged_requests = read_requests(spark, data_dir, agent, layout, ["question"])
    logged_questions = logged_requests.select(
        F.col("question").alias("question_text"),
        F.lit(role).cast("string").alias("caller_role"),
    )
    return union_by_name(
        [
            read_optional_table(spark, data_dir, "assessor_questions").distinct(),
            logged_questions,
        ]
    )


def _build_evaluations(
    spark: SparkSession, data_dir: str, asking: DataFrame
) -> DataFrame:
    requested_ids = materialize(
        questions.explode_application_ids(asking).select(
            "question_id", "privileged", "application_id"
        )
    )
    visible_applications = applications_by_privilege(
        read_tables(spark, data_dir, LOANS, APPLICANTS), requested_ids
    )
    return rule_extraction.evaluate(
        requested_ids,
        materialize(visible_applications),
        read_policy_limits(spark, data_dir),
    )


def assessment_citations(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Cite the top-ranked document for failed policy checks, per rule, employment type and loan purpose."""
    topics = citations.build_rule_topics(
        *read_loans_and_applicants(spark, data_dir), rules
    )
    failed_topics = materialize(topics.filter(F.col("failed_count") > 0))
    return citations.cite_documents(
        failed_topics,
        search_policy_documents(spark, data_dir, store_dir, failed_topics, k=1),
    )


def assessment_narratives(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Sequence[Rule] = ALL_RULES,
    application_ids: Sequence[str] = (),
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """Generate credit assessments with policy citations for the given applications, or for all pending ones.

    A passage is quoted as the rule only if it states the exact limit applied; otherwise it is marked as related.
    """
    loans, applicants = read_loans_and_applicants(
        spark, data_dir, role, application_ids
    )
    selected_loans = (
        loans if application_ids else loans.filter(F.col("status") == PENDING)
    )
    queries = materialize(
        citations.build_passage_queries(
            citations.build_rule_topics(selected_loans, applicants, rules)
        )
    )
    related_passages = materialize(
        citations.select_related_passages(
            queries, search_policy_passages(spark, data_dir, store_dir, queries, k=1)
        )
    )
    matched_limits = citations.match_rules_to_limits(
        rules, read_policy_limits(spark, data_dir)
    )
    return citations.build_assessment_narratives(
        join_applicants(selected_loans, applicants), related_passages, matched_limits
    )


def evaluate_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    application_ids: Sequence[str] = (),
    role: str | None = ADMIN_ROLE,
    reasons: bool = False,
) -> DataFrame:
    """Evaluate the applications in assessor questions against extracted policy limits, using each caller's access level.

    If ``application_ids`` is given, it and ``role`` are used instead of the questions. With ``reasons``, each
    failure includes a flag reason citing the limit and its source. No statuses or audit rows are written.
    """
    if application_ids:
        request_row = (
            None,
            is_privileged(role),
            sorted({app_id.upper() for app_id in application_ids}),
        )
        schema = "question_id bigint, privileged boolean, application_ids array<string>"
        evaluation_requests = create_local_df(spark, [request_row], schema)
    else:
        evaluation_requests = questions.with_question_context(
            _read_open_questions(spark, data_dir)
        ).filter(questions.is_evaluation_request())
    evaluations = _build_evaluations(spark, data_dir, evaluation_requests)
    return evaluations if reasons else evaluations.drop("proposed_reason")


def policy_limit_drift(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Compare the configured rule limits with those in the policy texts, and count the affected verdicts."""
    loans, applicants = read_loans_and_applicants(spark, data_dir)
    assessments = compliance.assess(
        join_applicants(loans.filter(is_open()), applicants), rules
    )
    return rule_extraction.compute_limit_drift(
        assessments, read_policy_limits(spark, data_dir)
    )


def policy_question_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    k: int = HITS_PER_QUERY,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Answer the open and logged policy questions with quoted text and its document title and category."""
    all_questions = _read_all_questions(spark, data_dir, agent, layout)
    return questions.answer_policy_questions(
        all_questions,
        read_policy_texts(spark, data_dir),
        k,
        read_policy_revisions(spark, data_dir),
    )


def questions_to_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Answer questions like "Show me applicants with LTV above 80%" with the matching applications each caller can see.

    The ``list_requests`` table records how each of these questions was parsed.
    """
    model = load_model(model_file)
    list_questions = questions.route_questions(
        _read_open_questions(spark, data_dir), model
    ).filter(F.col("route") == ROWS)
    list_requests = Store(spark, store_dir).save_result("list_requests", list_questions)
    return questions.answer_list_questions(
        list_requests, model, read_tables(spark, data_dir, LOANS, APPLICANTS)
    ).drop("request")


def questions_to_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model_file: str | None = None,
    role: str | None = ADMIN_ROLE,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Translate the logged and open questions into semantic model requests, and answer them.

    Every distinct question is returned with its ``outcome``; answered questions have one row per
    measure and group. Open questions use their caller's access level and logged questions use that of
    ``role``. The ``question_translations`` table records how each question was parsed.
    """
    model = load_model(model_file)
    routed_questions = questions.route_questions(
        _read_all_questions(spark, data_dir, agent, layout, role), model
    )
    translations = Store(spark, store_dir).save_result(
        "question_translations", routed_questions
    )
    answers = materialize(
        questions.answer_metrics(
            translations, model, read_tables(spark, data_dir, LOANS, APPLICANTS)
        )
    )

    normalized_question = normalize_whitespace(F.lower("question_text")).alias(
        "question"
    )
    question_counts = translations.groupBy(
        normalized_question, "privileged", "route", "request"
    ).agg(F.count("*").alias("ask_count"))
    route = F.col("route")
    outcome = (
        F.when(F.col("measure").isNotNull(), "answered")
        .when(route == METRICS, "no_data")
        .when(route == OTHER, "not_understood")
        .otherwise(F.concat(F.lit("routed_to_"), route))
    )
    # Answer rows repeat the request text, so they are far larger in memory than on disk and must not be broadcast.
    with_answers = skew_aware_join(
        question_counts.dropna(subset="request"),
        answers.hint("merge"),
        ["request", "privileged"],
        "left",
    )
    report = union_by_name(
        [with_answers, question_counts.filter(F.col("request").isNull())]
    ).withColumn("outcome", outcome)
    return report.select(
        "question",
        "privileged",
        "ask_count",
        "outcome",
        "request",
        "measure",
        "dimension_values",
        "answer",
    )


def _answer_key(route: str) -> Column:
    if route == EVALUATE:
        return F.col("question_id").cast("string")
    if route == POLICY:
        return F.col("question")
    return F.concat(
        "request", F.when(F.col("privileged"), "").otherwise(" (restricted)")
    )


def assistant_question_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Route and answer each assessor question, and return its outcome.

    Writes ``question_routes``, with each question's route and ``answer_key``, and the
    ``<route>_answers`` tables, which join to it on that key. Flags are only proposed: they are appended
    to ``proposed_flags`` without duplicates, and no statuses or audit rows are written.
    """
    store = Store(spark, store_dir)
    model = load_model(model_file)
    route = F.col("route")
    tables = read_tables(spark, data_dir, LOANS, APPLICANTS)
    answer_key = F.coalesce(
        *(
            F.when(route == name, _answer_key(name))
            for name in (EVALUATE, POLICY, ROWS, METRICS)
        )
    )
    routed_questions = questions.route_questions(
        _read_open_questions(spark, data_dir), model
    )
    with_policy_question = routed_questions.withColumn(
        "question", questions.extract_policy_question()
    )
    question_routes = store.save_result(
        "question_routes",
        with_policy_question.withColumn("answer_key", answer_key).drop("question"),
    )

    texts = read_policy_texts(spark, data_dir)
    revisions = read_policy_revisions(spark, data_dir)
    with releasing_shuffles(spark):
        answers_by_route = {
            EVALUATE: _build_evaluations(
                spark, data_dir, question_routes.filter(route == EVALUATE)
            ),
            POLICY: questions.answer_policy_questions(
                question_routes.filter(route == POLICY), texts, revisions=revisions
            ),
            ROWS: questions.answer_list_questions(
                question_routes.filter(route == ROWS), model, tables
            ),
            METRICS: questions.answer_metrics(
                question_routes.filter(route == METRICS), model, tables
            ),
        }
        saved_answers = {
            name: store.save_result(
                f"{name}_answers", df.withColumn("answer_key", _answer_key(name))
            )
            for name, df in answers_by_route.items()
        }
    saved_answers[EVALUATE] = saved_answers[EVALUATE].filter(
        F.col("verdict") != rule_extraction.NOT_FOUND
    )
    keyed_answers = union_by_name(
        [
            df.select(F.lit(name).alias("route"), "answer_key")
            for name, df in saved_answers.items()
        ]
    )
    answer_counts = materialize(keyed_answers.groupBy("route", "answer_key").count())

    reason = F.nullif(
        F.regexp_extract("question_text", r"(?is)\breason\b:?\s*(.*)", 1), F.lit("")
    )
    authorized_requests = question_routes.filter((route == FLAG) & F.col("privileged"))
    requested_flags = questions.explode_application_ids(authorized_requests).withColumn(
        "reason", reason
    )
    existing_ids = find_existing_keys(tables[LOANS], requested_flags, "application_id")
    proposed_flags = materialize(
        filter_by_keys(requested_flags, existing_ids, "application_id")
    )
    append_new_rows(
        store.table(catalog.PROPOSED_FLAGS),
        proposed_flags,
        ["question_id", "application_id"],
    )
    awaiting_confirmation = proposed_flags.select(
        "question_id", F.lit(True).alias("is_waiting")
    ).distinct()

    answer_rows = F.coalesce("count", F.lit(0))
    outcome = (
        F.when(route == OTHER, "not_understood")
        .when(route != FLAG, F.when(answer_rows > 0, "answered").otherwise("no_data"))
        .when(~F.col("privileged"), "denied")
        .when(F.col("is_waiting"), "awaiting_confirmation")
        .otherwise("not_found")
    )
    report = skew_aware_join(
        question_routes, answer_counts, ["route", "answer_key"], "left"
    ).join(awaiting_confirmation, "question_id", "left")
    return report.select(
        "question_id",
        "route",
        outcome.alias("outcome"),
        answer_rows.alias("answer_rows"),
    )
