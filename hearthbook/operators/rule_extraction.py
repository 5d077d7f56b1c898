"""Extract lending limits from policy documents and evaluate applications against them."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hearthbook import domain
from hearthbook.functions.limit_wording import ANY, MEASURE_PATTERNS, extract_limits
from hearthbook.functions.ratios import EXPOSURE_TYPE
from hearthbook.functions.text import split_sentences, normalize_whitespace
from hearthbook.operators.batches import derive_columns
from hearthbook.operators.compliance import (
    FAIL,
    PASS,
    SEGMENT_COLUMNS,
    failure_reason,
    rule_verdict,
)
from hearthbook.operators.documents import LABEL_COLUMNS
from hearthbook.operators.rules import (
    MEASURES,
    is_minimum,
    observed_value,
    effective_threshold,
)
from hearthbook.operators.scaling import (
    skew_aware_join,
    ensure_parallelism,
    top_k_per_group,
)
from hearthbook.sources.literals import to_struct_type

NO_RULE, NOT_FOUND = "NO_RULE", "NOT_FOUND"
LIMIT_TYPE = "decimal(10,2)"
CITATION_COLUMNS = ("doc_filename", *LABEL_COLUMNS)

_LIMIT_FIELDS = f"rule_name: string, employment_type: string, loan_purpose: string, limit_value: {LIMIT_TYPE}"
_LIMITS_SCHEMA = f"limits array<struct<{_LIMIT_FIELDS}>>"
_KNOWN_SEGMENT_VALUES = dict(
    zip(
        SEGMENT_COLUMNS,
        (domain.EMPLOYMENT_TYPES, (domain.OWNER_OCCUPIER, domain.INVESTMENT)),
    )
)


def extract_policy_limits(documents: DataFrame) -> DataFrame:
    """Return one row per document and extracted limit, with the source sentence as ``quote``.

    Only sentences that contain a number and mention a measure are sent from the JVM to Python for parsing.
    """
    arrow_type = to_arrow_type(to_struct_type(_LIMITS_SCHEMA)[0].dataType)

    def parse_batch(quotes: pa.Array) -> list[pa.Array]:
        limits = [
            [
                (*scope, value.quantize(Decimal("0.01"), ROUND_HALF_UP))
                for *scope, value in extract_limits(quote)
            ]
            for quote in quotes.to_pylist()
        ]
        return [pa.array(limits, arrow_type)]

    sentence = F.col("sentence")
    candidates = (
        ensure_parallelism(
            documents.select("revision_id", *CITATION_COLUMNS, "doc_content")
        )
        .select(
            "revision_id",
            *CITATION_COLUMNS,
            F.explode(split_sentences("doc_content")).alias("sentence"),
        )
        .where(sentence.rlike(r"\d"))
        .withColumn("quote", normalize_whitespace(sentence))
        .where(
            F.col("quote").rlike(
                rf"(?i){'|'.join(MEASURE_PATTERNS.values())}|\d ?(times|x)\b"
            )
        )
    )
    parsed = derive_columns(
        candidates.drop("sentence"),
        "quote",
        _LIMITS_SCHEMA,
        parse_batch,
        keep_source=True,
    )
    limit_rows = parsed.select(
        F.inline("limits"), "revision_id", *CITATION_COLUMNS, "quote"
    )
    return limit_rows.groupBy(*limit_rows.columns[:-1]).agg(
        F.min("quote").alias("quote")
    )


def resolve_effective_limits(limits: DataFrame) -> DataFrame:
    """Return the latest applicable limit for each rule and segment, choosing the strictest on a tie.

    A segment's employment type and purpose are each a known value or the ``ANY`` fallback, so there are at most 36 rows.
    """
    for name, known_values in _KNOWN_SEGMENT_VALUES.items():
        applicable_values = F.when(
            F.col(name) == ANY, F.lit([*known_values, ANY])
        ).otherwise(F.array(name))
        limits = limits.withColumn(name, F.explode(applicable_values))
    strictest_first = F.when(is_minimum(), -F.col("limit_value")).otherwise(
        F.col("limit_value")
    )
    order_by = [F.desc("revision_id"), strictest_first, "doc_filename", "quote"]
    return top_k_per_group(
        limits, ["rule_name", *SEGMENT_COLUMNS], order_by, 1, "place"
    ).drop("place")


def _with_policy_limit(checks: DataFrame, limits: DataFrame) -> DataFrame:
    """Left join ``limit_value`` and its citation on ``rule_name`` and segment; both are null if no limit applies."""
    segment_fields = [
        F.when(F.col(name).isin(*known_values), F.col(name)).otherwise(ANY).alias(name)
        for name, known_values in _KNOWN_SEGMENT_VALUES.items()
    ]
    segment = F.struct(*segment_fields)
    effective_limits = resolve_effective_limits(limits).select(
        "rule_name", segment.alias("segment"), "limit_value", *CITATION_COLUMNS
    )
    return checks.withColumn("segment", segment).join(
        F.broadcast(effective_limits), ["rule_name", "segment"], "left"
    )


def _policy_limit_verdict() -> Column:
    limit = F.col("limit_value")
    return F.when(limit.isNull(), NO_RULE).otherwise(
        rule_verdict(observed_value(), effective_threshold(limit))
    )


def evaluate(
    requests: DataFrame, visible_applications: DataFrame, limits: DataFrame
) -> DataFrame:
    """Evaluate the requested applications against all four policy rules, with a ``proposed_reason`` for each failure.

    ``requests`` has ``question_id``, ``privileged`` and ``application_id``; ``visible_applications`` has the applications
    as seen at each privilege level. An application that the caller cannot see yields a single ``NOT_FOUND`` row.
    """
    with_rules = visible_applications.withColumn("rules", F.lit(list(MEASURES)))
    joined = skew_aware_join(
        requests, with_rules, ["application_id", "privileged"], "left"
    )
    citation = F.concat_ws(", ", "doc_title", "doc_filename")
    return (
        _with_policy_limit(
            joined.withColumn("rule_name", F.explode_outer("rules")), limits
        )
        .select(
            "question_id",
            "application_id",
            "rule_name",
            observed_value().alias("observed"),
            effective_threshold(F.col("limit_value"))
            .cast("decimal(24,4)")
            .alias("threshold"),
            F.when(F.col("rule_name").isNull(), NOT_FOUND)
            .otherwise(_policy_limit_verdict())
            .alias("verdict"),
            *CITATION_COLUMNS,
        )
        .withColumn(
            "proposed_reason", F.concat(failure_reason(), F.lit(" set in "), citation)
        )
    )


def compute_limit_drift(assessments: DataFrame, limits: DataFrame) -> DataFrame:
    """Compare standing and policy limits per segment and rule, counting the checks whose verdict would change."""
    checks_with_limits = _with_policy_limit(assessments.drop("doc_category"), limits)
    is_newly_failing = (F.col("verdict") == PASS) & (_policy_limit_verdict() == FAIL)
    newly_failing_amount = F.when(is_newly_failing, F.col("loan_amount")).otherwise(0)
    return checks_with_limits.groupBy(
        *SEGMENT_COLUMNS,
        "rule_name",
        F.col("limit").cast(LIMIT_TYPE).alias("standing_limit"),
        F.col("limit_value").alias("written_limit"),
        "doc_filename",
        "doc_category",
    ).agg(
        F.count("*").alias("checked_count"),
        F.count_if(is_newly_failing).alias("newly_failing"),
        F.count_if(
            (F.col("verdict") == FAIL) & (_policy_limit_verdict() == PASS)
        ).alias("newly_passing"),
        F.sum(newly_failing_amount).cast(EXPOSURE_TYPE).alias("newly_failing_amount"),
    )
