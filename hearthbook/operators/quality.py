"""Data quality checks, configured per table. Checks report violations and never fail a job."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook import domain
from hearthbook.functions.labels import matching_condition_names
from hearthbook.functions.ratios import total_exposure
from hearthbook.functions.times import day_of
from hearthbook.operators.applications import is_open
from hearthbook.operators.scaling import (
    skew_aware_join,
    filter_by_keys,
    find_existing_keys,
    union_by_name,
    with_membership_flag,
)
from hearthbook.sources.scratch import materialize

LOANS = "loan_applications"
APPLICANTS = "applicant_profiles"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """Flags rows that match a failure condition."""

    table: str
    name: str
    fails: Callable[[], Column]

    def mark(self, df: DataFrame, tables: Tables) -> DataFrame:
        return df.withColumn(self.name, self.fails())


@dataclass(frozen=True)
class UniqueCheck:
    """Flags every row with a duplicate non-null value. Each duplicated value counts as one violation."""

    table: str
    name: str
    column: str

    def repeated_values(self, tables: Tables) -> DataFrame:
        counts = (
            tables[self.table]
            .filter(F.col(self.column).isNotNull())
            .groupBy(self.column)
            .count()
        )
        return counts.filter(F.col("count") > 1).select(self.column)

    def mark(self, df: DataFrame, tables: Tables) -> DataFrame:
        return with_membership_flag(
            df, materialize(self.repeated_values(tables)), self.name
        )

    def count(self, tables: Tables) -> DataFrame:
        return self.repeated_values(tables).agg(F.count("*").alias(self.name))


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Flags rows whose key is null or has no match in the same column of ``parent``."""

    table: str
    name: str
    column: str
    parent: str

    def _parent_keys(self, tables: Tables) -> DataFrame:
        return tables[self.parent].select(self.column).distinct()

    def mark(self, df: DataFrame, tables: Tables) -> DataFrame:
        with_match_flag = with_membership_flag(df, self._parent_keys(tables), self.name)
        return with_match_flag.withColumn(self.name, ~F.col(self.name))

    def count(self, tables: Tables) -> DataFrame:
        key_counts = tables[self.table].groupBy(self.column).count()
        unmatched = key_counts.join(self._parent_keys(tables), self.column, "left_anti")
        return unmatched.agg(F.coalesce(F.sum("count"), F.lit(0)).alias(self.name))


Check = RowCheck | UniqueCheck | ForeignKeyCheck


def _loan_exceeds_property() -> Column:
    """Return whether the unrounded loan-to-value ratio exceeds 100%, without using division."""
    amount = F.col("loan_amount")
    value = F.col("property_value")
    return ((value > 0) & (amount > value)) | ((value < 0) & (amount < value))


def _score_out_of_range() -> Column:
    return ~F.col("credit_score").between(
        domain.MIN_CREDIT_SCORE, domain.MAX_CREDIT_SCORE
    )


DUPLICATE_APPLICATION_ID_CHECK = UniqueCheck(
    LOANS, "duplicate_application_id", "application_id"
)
ORPHAN_APPLICANT_CHECK = ForeignKeyCheck(
    LOANS, "orphan_applicant", "applicant_id", parent=APPLICANTS
)
CHECKS: tuple[Check, ...] = (
    RowCheck(LOANS, "null_application_id", lambda: F.col("application_id").isNull()),
    DUPLICATE_APPLICATION_ID_CHECK,
    RowCheck(LOANS, "negative_loan_amount", lambda: F.col("loan_amount") <= 0),
    RowCheck(LOANS, "ltv_out_of_range", _loan_exceeds_property),
    RowCheck(LOANS, "invalid_status", lambda: ~F.col("status").isin(*domain.STATUSES)),
    ORPHAN_APPLICANT_CHECK,
    RowCheck(APPLICANTS, "invalid_credit_score", _score_out_of_range),
    RowCheck(
        APPLICANTS,
        "invalid_employment_type",
        lambda: ~F.col("employment_type").isin(*domain.EMPLOYMENT_TYPES),
    ),
)


def get_checks_by_name(names: Sequence[str]) -> list[Check]:
    """Return the built-in checks with the given names."""
    checks_by_name = {check.name: check for check in CHECKS}
    if unknown := [name for name in names if name not in checks_by_name]:
        raise ValueError(
            f"unknown checks {unknown}; known checks: {', '.join(checks_by_name)}"
        )
    return [checks_by_name[name] for name in dict.fromkeys(names)]


def _row_check_counts(checks: Sequence[Check], table_name: str) -> list[Column]:
    row_checks = [
        check
        for check in checks
        if isinstance(check, RowCheck) and check.table == table_name
    ]
    return [F.count_if(check.fails()).alias(check.name) for check in row_checks]


def count_violations(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with its violation count. A table's row checks share a single scan."""
    summaries = [
        (check.table, check.count(tables))
        for check in checks
        if not isinstance(check, RowCheck)
    ]
    for name, df in tables.items():
        if count_exprs := _row_check_counts(checks, name):
            summaries.append((name, df.agg(*count_exprs)))
    return union_by_name(
        [
            summary.withColumn("table_name", F.lit(name)).unpivot(
                "table_name", None, "metric", "violations"
            )
            for name, summary in summaries
        ]
    )


def with_failed_checks(
    tables: Tables, table_name: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return a table with a ``failed_checks`` column listing the checks that each row fails."""
    table_checks = [check for check in checks if check.table == table_name]
    df = tables[table_name]
    for check in table_checks:
        df = check.mark(df, tables)
    failed_checks = matching_condition_names(
        {check.name: F.col(check.name) for check in table_checks}
    )
    return df.select(*tables[table_name].columns, failed_checks.alias("failed_checks"))


def has_failed_checks() -> Column:
    """Return whether a ``with_failed_checks`` row fails any check."""
    return F.size("failed_checks") > 0


def find_invalid_applicants(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return the applicant profiles that fail a check, with their open loan count and exposure."""
    invalid_applicants = with_failed_checks(
        {APPLICANTS: applicants}, APPLICANTS
    ).filter(has_failed_checks())
    open_loan_totals = (
        loans.filter(is_open())
        .groupBy("applicant_id")
        .agg(F.count("*").alias("open_loans"), total_exposure().alias("open_exposure"))
    )
    report = invalid_applicants.select(
        "applicant_id", "credit_score", "employment_type", "failed_checks"
    )
    return skew_aware_join(report, open_loan_totals, "applicant_id", "left").fillna(
        0, ["open_loans", "open_exposure"]
    )


def find_duplicate_applications(loans: DataFrame) -> DataFrame:
    """Return each duplicate application id with its statuses and its row, version and applicant counts."""
    duplicate_ids = materialize(
        DUPLICATE_APPLICATION_ID_CHECK.repeated_values({LOANS: loans})
    )
    return (
        skew_aware_join(loans, duplicate_ids, "application_id", "left_semi")
        .groupBy(*domain.LOAN_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("application_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.count_distinct("applicant_id").alias("applicant_count"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
    )


def _duplicate_id_corrections(
    new_inserts: DataFrame, previous_inserts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute signed corrections to the daily counts of inserts that reuse an application id.

    Every insert with a non-null id is a duplicate, except the first insert of an id not in ``loans``.
    Each new insert adds 1. For ids not in ``loans``, the date of the previous first insert, if any, gets +1
    and the date of the current first insert gets -1, so a late-arriving insert can become the first.
    """
    inserts_with_id = new_inserts.filter(F.col("application_id").isNotNull())

    def get_first_inserts(inserts: DataFrame, output_col: str) -> DataFrame:
        first = F.struct(
            F.min("change_id").alias("id"),
            F.min_by(day_of("changed_at"), "change_id").alias("day"),
        )
        return inserts.groupBy("application_id").agg(first.alias(output_col))

    def build_correction(day: Column, delta: int) -> Column:
        return F.struct(
            day.alias("insert_date"), F.lit(delta).alias("reused_application_id")
        )

    previous_matches = filter_by_keys(
        previous_inserts, inserts_with_id, "application_id"
    )
    corrections = F.array(
        build_correction(F.col("held.day"), 1),
        build_correction(F.least("held", "claimed")["day"], -1),
    )
    first_insert_corrections = (
        get_first_inserts(inserts_with_id, "claimed")
        .join(
            find_existing_keys(loans, inserts_with_id, "application_id"),
            "application_id",
            "left_anti",
        )
        .join(get_first_inserts(previous_matches, "held"), "application_id", "left")
        .select(F.inline(corrections))
        .filter(F.col("insert_date").isNotNull())
    )
    increments = inserts_with_id.select(
        day_of("changed_at").alias("insert_date"),
        F.lit(1).alias("reused_application_id"),
    )
    return union_by_name([increments, first_insert_corrections])


def update_daily_counts(
    counts: DataFrame,
    new_inserts: DataFrame,
    previous_inserts: DataFrame,
    tables: Tables,
) -> DataFrame:
    """Update the daily data quality ``counts`` for incoming applications with a new batch of inserts."""
    known_applicants = {
        APPLICANTS: find_existing_keys(tables[APPLICANTS], new_inserts, "applicant_id")
    }
    batch_counts = (
        ORPHAN_APPLICANT_CHECK.mark(new_inserts, known_applicants)
        .groupBy(day_of("changed_at").alias("insert_date"))
        .agg(
            F.count("*").alias("inserts"),
            F.count_if(ORPHAN_APPLICANT_CHECK.name).alias(ORPHAN_APPLICANT_CHECK.name),
            *_row_check_counts(CHECKS, LOANS),
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name != "insert_date"
    ]
    corrections = _duplicate_id_corrections(
        new_inserts, previous_inserts, tables[LOANS]
    )
    return (
        union_by_name([counts, batch_counts, corrections])
        .groupBy("insert_date")
        .agg(*totals)
    )
