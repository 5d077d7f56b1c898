"""Tables and reports with role-based row filtering and column masking. The default role is restricted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import DEFAULT_AS_OF, PRIVILEGED_ROLES, USER_ROLE
from hearthbook.operators.compliance import breach_view
from hearthbook.operators.governance import apply_access_policy
from hearthbook.operators.reporting import risk_report
from hearthbook.operators.scaling import union_by_name
from hearthbook.plans.inputs import LENDING_TABLES, read_table


def _read_governed_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    role: str | None,
    privileged_roles: Sequence[str],
) -> DataFrame:
    return apply_access_policy(
        read_table(spark, data_dir, name), name, role, privileged_roles
    )


def governed_applicant_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str | None = USER_ROLE,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Return the applicant profiles with PII masked for restricted roles, and register them as a temp view."""
    profiles = _read_governed_table(
        spark, data_dir, "applicant_profiles", role, privileged_roles
    )
    profiles.createOrReplaceTempView("governed_applicant_profiles")
    return profiles


def governed_loan_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str | None = USER_ROLE,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Return the loans visible to the role, and register them as a temp view."""
    loans = _read_governed_table(
        spark, data_dir, "loan_applications", role, privileged_roles
    )
    loans.createOrReplaceTempView("governed_loan_applications")
    return loans


def governed_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str | None = USER_ROLE,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Register the three lending tables as ``governed_<name>`` temp views, and count the visible rows in each."""
    row_counts = []
    for name in LENDING_TABLES:
        governed_df = _read_governed_table(
            spark, data_dir, name, role, privileged_roles
        )
        view_name = f"governed_{name}"
        governed_df.createOrReplaceTempView(view_name)
        row_counts.append(
            governed_df.agg(
                F.lit(view_name).alias("view_name"), F.count("*").alias("visible_rows")
            )
        )
    return union_by_name(row_counts)


def governed_compliance_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str | None = USER_ROLE,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the compliance view on governed tables. Debt-to-income breaches are not reported when income is masked."""
    table_names = ("loan_applications", "applicant_profiles")
    return breach_view(
        *(
            _read_governed_table(spark, data_dir, name, role, privileged_roles)
            for name in table_names
        ),
        as_of,
    )


def governed_risk_report(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str | None = USER_ROLE,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Run the portfolio risk report on governed tables. Restricted roles get filtered loans and banded credit scores."""
    return risk_report(
        *(
            _read_governed_table(spark, data_dir, name, role, privileged_roles)
            for name in LENDING_TABLES
        )
    )
