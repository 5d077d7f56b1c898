"""Role-based column masking and row-level filtering.

Policies are applied directly above the scan, so downstream joins, filters and aggregates see only
governed values. They apply to views and extracts; file access must be controlled by the storage layer.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.domain import ADMIN_ROLE, OWNER_OCCUPIER, PRIVILEGED_ROLES
from hearthbook.operators.applications import is_open, join_applicants
from hearthbook.operators.scaling import filter_by_keys, union_by_name

MASKED_NAME = "***MASKED***"
# Credit score bands: (min score, max score, masked value).
SCORE_BANDS = ((800, 850, 825), (740, 799, 770), (670, 739, 700), (580, 669, 625))
DEFAULT_MASKED_SCORE = 450


def mask_name(_: Column) -> Column:
    """Replace every name, including nulls, with a placeholder."""
    return F.lit(MASKED_NAME)


def mask_amount(_: Column) -> Column:
    """Replace every amount with null."""
    return F.lit(None)


def mask_credit_score(score: Column) -> Column:
    """Replace a credit score with the representative value of its band."""
    bands = [
        F.when(score.between(min_score, max_score), masked_score)
        for min_score, max_score, masked_score in SCORE_BANDS
    ]
    return F.coalesce(*bands, F.lit(DEFAULT_MASKED_SCORE))


def open_home_loans() -> Column:
    """Return the row filter that limits restricted roles to open owner-occupier loans."""
    return is_open() & (F.col("loan_purpose") == OWNER_OCCUPIER)


@dataclass(frozen=True)
class TablePolicy:
    """Column masks and row filter applied to one table for restricted roles. Masked columns keep their types."""

    masks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    visible_rows: Callable[[], Column] | None = None

    def restrict(self, table: DataFrame) -> DataFrame:
        """Apply the row filter, then the column masks."""
        filtered = table.filter(self.visible_rows()) if self.visible_rows else table
        masked_columns = {
            name: mask(F.col(name)).cast(table.schema[name].dataType)
            for name, mask in self.masks.items()
        }
        return filtered.withColumns(masked_columns)


# Employment type is left unmasked because the lending rules depend on it.
POLICIES = {
    "applicant_profiles": TablePolicy(
        masks={
            "full_name": mask_name,
            "annual_income": mask_amount,
            "credit_score": mask_credit_score,
            "monthly_debt_obligations": mask_amount,
        }
    ),
    "loan_applications": TablePolicy(visible_rows=open_home_loans),
}


def is_privileged(
    role: str | None, privileged_roles: Sequence[str] = PRIVILEGED_ROLES
) -> bool:
    """Check whether ``role`` exactly matches a privileged role. Unknown or missing roles are restricted."""
    return any(role == privileged_role for privileged_role in privileged_roles)


def apply_access_policy(
    table: DataFrame,
    table_name: str,
    role: str | None,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
    policies: Mapping[str, TablePolicy] = POLICIES,
) -> DataFrame:
    """Apply the table's access policy, if it has one, unless ``role`` is privileged."""
    if is_privileged(role, privileged_roles) or table_name not in policies:
        return table
    return policies[table_name].restrict(table)


def _union_privilege_levels(
    view_for_role: Callable[[str | None], DataFrame],
) -> DataFrame:
    return union_by_name(
        [
            view_for_role(role).withColumn("privileged", F.lit(is_privileged(role)))
            for role in (ADMIN_ROLE, None)
        ]
    )


def table_by_privilege(table: DataFrame, table_name: str) -> DataFrame:
    """Union the privileged and restricted views of a table, tagged by a ``privileged`` column."""
    return _union_privilege_levels(
        lambda role: apply_access_policy(table, table_name, role)
    )


def applications_by_privilege(
    tables: Mapping[str, DataFrame], application_ids: DataFrame | None = None
) -> DataFrame:
    """Like ``table_by_privilege``, for loans joined to applicants, optionally filtered to ``application_ids``."""

    def view_for_role(role: str | None) -> DataFrame:
        loans, applicants = (
            apply_access_policy(tables[name], name, role)
            for name in ("loan_applications", "applicant_profiles")
        )
        return join_applicants(
            (
                loans
                if application_ids is None
                else filter_by_keys(loans, application_ids, "application_id")
            ),
            applicants,
        )

    return _union_privilege_levels(view_for_role)


def require_write_access(
    role: str | None, privileged_roles: Sequence[str] = PRIVILEGED_ROLES
) -> None:
    """Raise ``PermissionError`` for a restricted role, whose partial view must never be written back."""
    if not is_privileged(role, privileged_roles):
        raise PermissionError(
            f"role {role!r} may read the lending tables but not change them"
        )
