"""Lending release pipeline: runs governance, auto-flagging, compliance, risk reporting and data quality in order."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import ADMIN_ROLE, DEFAULT_AS_OF, LOAN_COLUMNS, USER_ROLE
from hearthbook.operators.applications import inserts
from hearthbook.operators.compliance import breach_view
from hearthbook.operators.governance import apply_access_policy, require_write_access
from hearthbook.operators.loan_book import LoanBook
from hearthbook.operators.quality import APPLICANTS, LOANS, count_violations
from hearthbook.operators.reporting import risk_report
from hearthbook.plans.inputs import check_schemas, read_loans_and_applicants, read_table
from hearthbook.sources import catalog
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.store import Store
from hearthbook.streaming import lending


class StageFailedError(RuntimeError):
    """Raised when a release stage fails. Subsequent stages are skipped."""


def _run_stages(store: Store, stages: dict[str, Callable[[], int]]) -> DataFrame:
    """Run the stages in order, stopping at the first failure, and save the result of each attempted stage."""
    report_table = store.table(catalog.RELEASE_REPORT)
    stage_results = []

    def save_report() -> DataFrame:
        return report_table.replace(
            create_local_df(store.spark, stage_results, report_table.schema)
        )

    for stage_no, (name, run_stage) in enumerate(stages.items(), start=1):
        try:
            stage_results.append((stage_no, name, run_stage(), None))
        except Exception as error:
            stage_results.append((stage_no, name, None, str(error)))
            save_report()
            raise StageFailedError(f"stage {stage_no} ({name}) failed") from error
    return save_report().drop("error").orderBy("stage_no")


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def lending_release_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the five lending jobs on the loan book and new applications, and return a control total for each.

    The role and input schemas are validated before anything is written. The flagged loan book, the
    audit log and each stage's result are saved to the store. It is safe to rerun after an interruption.
    """
    require_write_access(role)
    check_schemas(
        spark, data_dir, LOANS, APPLICANTS, "application_changes", "exception_logs"
    )
    store = Store(spark, store_dir)
    loans_df, applicants_df = read_loans_and_applicants(spark, data_dir)
    loan_book = LoanBook(store, loans_df)

    def run_governance() -> int:
        new_loans_df = inserts(
            read_table(spark, data_dir, "application_changes")
        ).select(*LOAN_COLUMNS)
        store.save_result(
            "governed_applicant_profiles",
            apply_access_policy(applicants_df, APPLICANTS, USER_ROLE),
        )
        visible_df = apply_access_policy(
            loans_df.unionByName(new_loans_df), LOANS, USER_ROLE
        )
        return store.save_result("governed_loan_applications", visible_df).count()

    def run_auto_flag() -> int:
        # Materialize the flags into the loan book once so later stages avoid repeating the audit log join.
        flags_df = lending.auto_flag_stream(
            spark, data_dir, store_dir=store.folder, role=role, settle=True
        )
        loan_book.import_history(read_table(spark, data_dir, "exception_logs"))
        return flags_df.count()

    def run_compliance() -> int:
        return store.save_result(
            "compliance_breaches",
            breach_view(loan_book.loans.read(), applicants_df, as_of),
        ).count()

    def run_risk_report() -> int:
        report_df = risk_report(
            loan_book.loans.read(), applicants_df, loan_book.audit.read()
        )
        return _sum_column(
            store.save_result("portfolio_risk_report", report_df), "total_exceptions"
        )

    def run_quality_checks() -> int:
        report_df = count_violations(
            {LOANS: loan_book.loans.read(), APPLICANTS: applicants_df}
        )
        return _sum_column(store.save_result("dq_report", report_df), "violations")

    stages = {
        "governance": run_governance,
        "auto_flag": run_auto_flag,
        "compliance": run_compliance,
        "risk_report": run_risk_report,
        "quality": run_quality_checks,
    }
    return _run_stages(store, stages)
