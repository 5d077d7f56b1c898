"""Find the policy text that supports each lending rule and generate assessments that cite it.

The policy library is searched once per rule, employment type and loan purpose, never per application.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hearthbook.functions.labels import all_of, any_of, matching_condition_names
from hearthbook.functions.limit_wording import ANY, MEASURE_PATTERNS
from hearthbook.functions.text import split_sentences, tokens
from hearthbook.operators.applications import join_distinct_applicants
from hearthbook.operators.compliance import SEGMENT_COLUMNS
from hearthbook.operators.rules import MEASURES, Rule, breaches_rule
from hearthbook.operators.scaling import skew_aware_join

_TOPIC_COLUMNS = (*SEGMENT_COLUMNS, "rule_name", "doc_category")


def build_rule_topics(
    loans: DataFrame, applicants: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Build one search query per segment and applicable rule, with the segment's ``failed_count``."""
    outcomes = [
        F.struct(
            rule.applies().alias("applies"),
            F.lit(rule.rule_name).alias("rule_name"),
            F.lit(rule.doc_category).alias("doc_category"),
            F.sum(F.when(rule.is_exceeded(), F.col("copies")).otherwise(0)).alias(
                "failed_count"
            ),
        )
        for rule in rules
    ]
    return (
        join_distinct_applicants(loans, applicants)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*SEGMENT_COLUMNS, F.inline("outcomes"))
        .filter("applies")
        .groupBy(*_TOPIC_COLUMNS)
        .agg(F.sum("failed_count").alias("failed_count"))
        .withColumns(
            {
                "query_id": F.to_json(F.array(*_TOPIC_COLUMNS)),
                "query_text": F.concat_ws(" ", "doc_category", *SEGMENT_COLUMNS),
                "category_filter": F.col("doc_category"),
            }
        )
    )


def cite_documents(topics: DataFrame, top_hits: DataFrame) -> DataFrame:
    """Left join each topic to its top search hit; the document columns are null if there is none."""
    return topics.join(top_hits.drop("doc_category"), "query_id", "left").select(
        *SEGMENT_COLUMNS,
        "rule_name",
        "failed_count",
        "doc_category",
        "doc_filename",
        "doc_title",
        "score",
    )


def _text_for_rule(text_by_rule: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("rule_name") == name, text)
            for name, text in text_by_rule.items()
        )
    )


def build_passage_queries(topics: DataFrame) -> DataFrame:
    """Prefix each topic's query with its measure's name and title, for passage search."""
    query_prefix = _text_for_rule(
        {name: f"{name} {measure.title}" for name, measure in MEASURES.items()}
    )
    return topics.withColumn("query_text", F.concat_ws(" ", query_prefix, "query_text"))


def select_related_passages(queries: DataFrame, top_hits: DataFrame) -> DataFrame:
    """Return ``<rule name>_source`` columns per segment, with the top passage's document and most relevant sentence.

    Only sentences that mention the rule's measure are quoted.
    """
    measure_pattern = _text_for_rule(
        {name: rf"(?i)\b({pattern})\b" for name, pattern in MEASURE_PATTERNS.items()}
    )

    def score_sentence(sentence: Column) -> Column:
        token_overlap = F.size(
            F.array_intersect(tokens(sentence), tokens("query_text"))
        )
        return F.when(
            F.rlike(sentence, measure_pattern),
            F.struct(token_overlap.alias("shared"), sentence.alias("quote")),
        )

    quote = F.array_max(F.transform(split_sentences("chunk_text"), score_sentence))[
        "quote"
    ]
    source = F.struct(
        "doc_filename",
        F.coalesce("doc_title", "doc_filename").alias("title"),
        quote.alias("quote"),
    )
    return (
        queries.join(top_hits.drop("doc_category"), "query_id")
        .withColumn("source", source)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            *(
                F.max(F.when(F.col("rule_name") == name, F.col("source"))).alias(
                    f"{name}_source"
                )
                for name in MEASURES
            )
        )
    )


def match_rules_to_limits(
    rules: Sequence[Rule], limits: DataFrame
) -> dict[Rule, Row | None]:
    """Map each rule to the latest documented limit that has the same value and covers the rule's whole scope."""

    def matches_rule(rule: Rule) -> Column:
        covers_scope = all_of(
            F.col(name).isin(ANY, getattr(rule, name) or ANY)
            for name in SEGMENT_COLUMNS
        )
        return (
            (F.col("rule_name") == rule.rule_name)
            & (F.col("limit_value") == rule.limit)
            & covers_scope
        )

    statement = F.struct(
        "revision_id",
        "doc_filename",
        F.coalesce("doc_title", "doc_filename").alias("title"),
        "quote",
    )
    return dict(
        zip(
            rules,
            limits.agg(
                *(F.max(F.when(matches_rule(rule), statement)) for rule in rules)
            ).first(),
        )
    )


def _finding_text(rule: Rule, statement: Row | None) -> Column:
    """Describe an application's result for a rule in one or two sentences; null if the rule does not apply."""
    source = F.col(f"{rule.rule_name}_source")
    title = rule.measure.title
    fail_phrase, pass_phrase = (
        ("is below", "meets") if rule.measure.is_minimum else ("exceeds", "is within")
    )
    comparison = F.concat(
        F.lit(f"The {title} of "),
        rule.observed().cast("string"),
        F.when(rule.is_exceeded(), f" {fail_phrase}").otherwise(f" {pass_phrase}"),
        F.lit(" the minimum of " if rule.measure.is_minimum else " the limit of "),
        rule.threshold().cast("string"),
    )
    result_text = F.coalesce(comparison, F.lit(f"The {title} cannot be worked out"))
    related_text = F.concat(
        F.lit("Related text in "),
        source["title"],
        F.lit(': "'),
        source["quote"],
        F.lit('"'),
    )
    quote_text = (
        F.lit(f'The policy says: "{statement.quote}"') if statement else related_text
    )
    citation = F.lit(
        f"[{rule.doc_category}, {statement.title if statement else 'standing limit'}]."
    )
    return F.when(
        rule.applies(),
        F.concat_ws(" ", result_text, citation, F.when(rule.is_exceeded(), quote_text)),
    )


def build_assessment_narratives(
    applications: DataFrame,
    related_passages: DataFrame,
    statements: Mapping[Rule, Row | None],
) -> DataFrame:
    """Build the recommendation, failed rules, citations and narrative for each application.

    The narrative is templated only from application data and quoted policy, so it makes no other claims.
    ``cited_documents`` define the limits that were applied; ``related_documents`` only discuss their measures.
    """
    rules = list(statements)

    def distinct_non_null(documents: list[Column]) -> Column:
        return F.array_except(
            F.array(*documents).cast("array<string>"), F.array(F.lit(None))
        )

    def is_evaluated(rule_name: str) -> Column:
        matching_rules = (rule for rule in rules if rule.rule_name == rule_name)
        return any_of(
            rule.applies() & rule.observed().isNotNull() for rule in matching_rules
        )

    rule_names = [
        name for name in MEASURES if any(rule.rule_name == name for rule in rules)
    ]
    failed_rules = matching_condition_names(
        {name: breaches_rule(name, rules) for name in rule_names}
    )
    recommendation = (
        F.when(F.size("failed_rules") > 0, "refer for exception review")
        .when(any_of(~is_evaluated(name) for name in rule_names), "assess by hand")
        .otherwise("proceed")
    )
    opening = F.concat_ws(
        " ",
        F.lit("Application"),
        F.coalesce("application_id", F.lit("without an id")),
        F.lit("asks for"),
        F.col("loan_amount").cast("string"),
        F.lit("against a property valued at"),
        F.col("property_value").cast("string"),
        F.concat(
            F.lit("("), "loan_purpose", F.lit(", "), "employment_type", F.lit(").")
        ),
    )
    closing = F.concat(F.lit("Recommendation: "), "recommendation", F.lit("."))
    cited_documents = [
        F.when(rule.applies(), statement.doc_filename)
        for rule, statement in statements.items()
        if statement
    ]
    return (
        skew_aware_join(applications, related_passages, SEGMENT_COLUMNS, "left")
        .withColumn("failed_rules", failed_rules)
        .withColumn("recommendation", recommendation)
        .select(
            "application_id",
            "applicant_id",
            "recommendation",
            "failed_rules",
            distinct_non_null(cited_documents).alias("cited_documents"),
            distinct_non_null(
                [F.col(f"{name}_source.doc_filename") for name in rule_names]
            ).alias("related_documents"),
            F.concat_ws(
                " ", opening, *map(_finding_text, rules, statements.values()), closing
            ).alias("narrative"),
        )
    )
