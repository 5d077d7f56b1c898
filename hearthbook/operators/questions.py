"""Route assessors' questions by intent and answer them in bulk.

Each question is a row with ``question_text`` and ``caller_role``. The tables used to answer them hold every row
twice, distinguished by the ``privileged`` column: once for privileged callers and once with governance rules applied.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hearthbook.domain import PRIVILEGED_ROLES
from hearthbook.functions.text import tokens
from hearthbook.operators import keyword_search
from hearthbook.operators.batches import derive_columns
from hearthbook.operators.bulk_metrics import answer_summaries
from hearthbook.operators.documents import LABEL_COLUMNS
from hearthbook.operators.governance import (
    applications_by_privilege,
    table_by_privilege,
)
from hearthbook.operators.keyword_search import HITS_PER_QUERY
from hearthbook.operators.question_grammar import (
    LISTING,
    LOOKUP,
    READING,
    SUMMARY,
    QuestionGrammar,
)
from hearthbook.operators.scaling import skew_aware_join, union_by_name
from hearthbook.operators.semantic import Model, satisfies_bound
from hearthbook.sources.literals import to_struct_type
from hearthbook.sources.scratch import materialize

EVALUATE = "evaluate"
FLAG = "flag"
POLICY = "policy"
ROWS = "rows"
METRICS = "metrics"
OTHER = "other"

_POLICY_QUESTION_PATTERN = r"^(what|which)( .+)? (polic(y|ies)|(rule|limit|threshold|requirement|maximum|minimum)s?)( |$)"
_TEXT_KEY = ("doc_filename", "collection", "revision_id")


def _contains_word(pattern: str) -> Column:
    return F.col("question_text").rlike(
        rf"(?i)(?<![\p{{L}}\p{{N}}])({pattern})(?![\p{{L}}\p{{N}}])"
    )


def extract_policy_question() -> Column:
    """Return the normalised text before the first question mark for a what/which policy question, otherwise null."""
    normalized_text = F.array_join(
        tokens(F.substring_index("question_text", "?", 1)), " "
    )
    return F.when(normalized_text.rlike(_POLICY_QUESTION_PATTERN), normalized_text)


def with_question_context(questions: DataFrame) -> DataFrame:
    """Add the caller's ``privileged`` flag and the distinct ``application_ids`` mentioned in the question."""
    application_ids = F.regexp_extract_all(
        F.upper("question_text"), F.lit(r"\bAPP-[0-9]+"), 0
    )
    is_privileged = F.coalesce(
        F.col("caller_role").isin(*PRIVILEGED_ROLES), F.lit(False)
    )
    return questions.withColumns(
        {
            "privileged": is_privileged,
            "application_ids": F.array_distinct(application_ids),
        }
    )


def is_evaluation_request() -> Column:
    """Return whether a row from ``with_question_context`` asks to evaluate specific applications."""
    return _contains_word("evaluate|assess") & (F.size("application_ids") > 0)


def explode_application_ids(questions: DataFrame) -> DataFrame:
    """Explode the output of ``with_question_context`` to one row per question and ``application_id``."""
    return questions.withColumn("application_id", F.explode("application_ids"))


def route_questions(questions: DataFrame, model: Model) -> DataFrame:
    """Add the ``with_question_context`` columns, the parsed ``READING`` columns and the first matching ``route``."""
    grammar = QuestionGrammar(model)
    arrow_type = to_arrow_type(to_struct_type(READING))

    def parse_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = texts.dictionary_encode()
        return (
            pa.array(map(grammar.read, encoded.dictionary.to_pylist()), arrow_type)
            .take(encoded.indices)
            .flatten()
        )

    route = (
        F.when(is_evaluation_request(), EVALUATE)
        .when(_contains_word("flag") & (F.size("application_ids") > 0), FLAG)
        .when(extract_policy_question().isNotNull(), POLICY)
        .when(F.col("kind") == LISTING, ROWS)
        .when(F.col("kind").isNotNull(), METRICS)
        .otherwise(OTHER)
    )
    parsed_questions = derive_columns(
        questions, "question_text", READING, parse_batch, keep_source=True
    )
    return with_question_context(parsed_questions).withColumn("route", route)


def _select_column_by_name(
    selector_column: str, column_names: list[str], data_type: str
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(selector_column) == name, F.col(name).cast(data_type))
            for name in column_names
        )
    )


def _with_computed_fields(applications: DataFrame, model: Model) -> DataFrame:
    return applications.withColumns(
        {field.name: field.expression() for field in model.fields if field.expression}
    )


def answer_list_questions(
    questions: DataFrame, model: Model, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each distinct list request, with its ``ask_count``, to every application that meets its threshold."""
    request_columns = ["request", "field", "comparison", "bound", "privileged"]
    requests = (
        questions.where(F.col("kind") == LISTING)
        .groupBy(request_columns)
        .agg(F.count("*").alias("ask_count"))
    )
    numeric_fields = [field.name for field in model.fields if field.band]
    field_structs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).cast("decimal(18,2)").alias("observed"),
        )
        for name in numeric_fields
    ]
    display_columns = ["application_id", "applicant_id", "full_name"]
    applications = _with_computed_fields(applications_by_privilege(tables), model)
    unpivoted = applications.select(
        "privileged", *display_columns, F.inline(F.array(*field_structs))
    )
    candidates = skew_aware_join(
        unpivoted, materialize(requests), ["privileged", "field"]
    )
    matched = candidates.where(satisfies_bound(F.col("observed")))
    return matched.select(*request_columns, "ask_count", *display_columns, "observed")


def _answer_lookups(
    lookups: DataFrame, model: Model, tables: Mapping[str, DataFrame]
) -> DataFrame:
    requests = explode_application_ids(lookups).select(
        "request", "privileged", "application_id", "measures"
    )
    distinct_requests = materialize(requests.distinct())
    applications = _with_computed_fields(
        applications_by_privilege(tables, distinct_requests), model
    )
    matched = skew_aware_join(
        applications, distinct_requests, ["application_id", "privileged"]
    )
    answer = _select_column_by_name(
        "measure", [field.name for field in model.fields], "string"
    )
    measure_rows = matched.withColumn("measure", F.explode("measures"))
    return measure_rows.select(
        "request",
        "privileged",
        "measure",
        F.array("application_id").alias("dimension_values"),
        answer.alias("answer"),
    ).distinct()


def answer_metrics(
    questions: DataFrame, model: Model, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the ``answer_summaries`` rows for each distinct request with the results of per-application lookups."""
    summaries, lookups = (
        questions.where(F.col("kind") == kind) for kind in (SUMMARY, LOOKUP)
    )
    governed_tables = {
        name: table_by_privilege(table, name) for name, table in tables.items()
    }
    return union_by_name(
        [
            answer_summaries(model, governed_tables, summaries),
            _answer_lookups(lookups, model, tables),
        ]
    )


def answer_policy_questions(
    questions: DataFrame,
    documents: DataFrame,
    k: int = HITS_PER_QUERY,
    revisions: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` categorised documents per distinct policy question, each with its most relevant sentence.

    Pass the ``revisions`` that ``documents`` was selected from to read excerpts from them and avoid recomputing the selection.
    """
    query_ids = questions.select(extract_policy_question().alias("query_id")).dropna()
    query_counts = materialize(
        query_ids.groupBy("query_id").agg(F.count("*").alias("ask_count"))
    )
    queries = query_counts.withColumn("query_text", F.col("query_id"))
    corpus = keyword_search.build_temp_document_corpus(documents, queries, _TEXT_KEY)
    hits = keyword_search.search(
        corpus, queries, k, F.col("doc_category").isNotNull()
    ).join(query_counts, "query_id")

    def score_sentence(sentence: Column) -> Column:
        token_overlap = F.size(
            F.array_intersect(tokens(sentence), F.split("query_id", " "))
        )
        return F.when(
            token_overlap > 0,
            F.struct(token_overlap.alias("shared"), sentence.alias("excerpt")),
        )

    excerpt = F.array_max(
        F.transform(F.split("doc_content", r"(?<=[.?!])\s+"), score_sentence)
    )["excerpt"]
    contents = (documents if revisions is None else revisions).select(
        *_TEXT_KEY, "doc_content"
    )
    hits_with_content = skew_aware_join(
        contents, materialize(hits), _TEXT_KEY, lookup_repeats=True
    )
    answers = hits_with_content.withColumns(
        {"question": F.col("query_id"), "excerpt": excerpt}
    )
    return answers.select(
        "question",
        "ask_count",
        "hit_rank",
        "doc_filename",
        *LABEL_COLUMNS,
        "score",
        "excerpt",
    )
