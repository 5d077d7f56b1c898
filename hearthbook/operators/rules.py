"""Lending rule definitions and the column expressions that evaluate them.

``Rule`` objects are compiled into the query plan. A rules table is instead joined to the loan book, and
each row is evaluated according to its ``rule_name``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook import domain
from hearthbook.functions.labels import all_of, any_of
from hearthbook.functions.ratios import RATIO_TYPE


@dataclass(frozen=True)
class Measure:
    """The quantity that a rule type limits. If ``multiple_of`` is set, the limit is a multiplier on that column."""

    column: str
    title: str
    breach_flag: str
    is_minimum: bool = False
    multiple_of: str | None = None


# Listed in the order in which breaches are reported.
MEASURES = {
    "ltv": Measure("ltv_ratio", "loan-to-value ratio", "LTV_BREACH"),
    "dti": Measure("dti_ratio", "debt-to-income ratio", "DTI_BREACH"),
    "credit_score": Measure(
        "credit_score", "credit score", "CREDIT_SCORE_BREACH", is_minimum=True
    ),
    "income_multiple": Measure(
        "loan_amount",
        "loan amount",
        "INCOME_MULTIPLE_BREACH",
        multiple_of="annual_income",
    ),
}


@dataclass(frozen=True)
class Rule:
    """A single lending limit. An employment type or loan purpose of ``None`` matches any value."""

    rule_name: str
    limit: Decimal | int
    doc_category: str
    employment_type: str | None = None
    loan_purpose: str | None = None

    def __post_init__(self):
        if self.rule_name not in MEASURES:
            raise ValueError(
                f"unknown rule {self.rule_name!r}; known rules: {', '.join(MEASURES)}"
            )

    @property
    def measure(self) -> Measure:
        return MEASURES[self.rule_name]

    def applies(self) -> Column:
        """Return whether an application is in the rule's scope."""
        scope = {
            "employment_type": self.employment_type,
            "loan_purpose": self.loan_purpose,
        }
        return all_of(
            F.col(name) == value for name, value in scope.items() if value is not None
        )

    def observed(self) -> Column:
        return F.col(self.measure.column)

    def threshold(self) -> Column:
        limit = F.lit(self.limit)
        return (
            limit * F.col(self.measure.multiple_of)
            if self.measure.multiple_of
            else limit
        )

    def is_exceeded(self) -> Column:
        """Return whether the observed value is strictly beyond the threshold, or null if either is null."""
        if self.measure.is_minimum:
            return self.observed() < self.threshold()
        return self.observed() > self.threshold()


# The lender's standing limits.
MAX_INCOME_MULTIPLE = 6
RATIO_RULES = (
    Rule("ltv", 80, domain.LTV_LIMITS, loan_purpose=domain.INVESTMENT),
    Rule("ltv", 90, domain.LTV_LIMITS, loan_purpose=domain.OWNER_OCCUPIER),
    Rule("dti", 40, domain.DTI_THRESHOLDS),
)
ALL_RULES = (
    *RATIO_RULES,
    Rule("credit_score", 620, domain.CREDIT_SCORE_RULES, employment_type=domain.PAYG),
    Rule(
        "credit_score",
        680,
        domain.CREDIT_SCORE_RULES,
        employment_type=domain.SELF_EMPLOYED,
    ),
    Rule("income_multiple", MAX_INCOME_MULTIPLE, domain.DTI_THRESHOLDS),
)


def breaches_rule(rule_name: str, rules: Sequence[Rule] = ALL_RULES) -> Column:
    """Return whether an application breaches any rule named ``rule_name``. Null values do not count as breaches."""
    is_breached = any_of(
        rule.applies() & rule.is_exceeded()
        for rule in rules
        if rule.rule_name == rule_name
    )
    return F.coalesce(is_breached, F.lit(False))


def breach_conditions(rules: Sequence[Rule]) -> dict[str, Column]:
    """Map each breach flag to its condition, in reporting order."""
    return {
        measure.breach_flag: breaches_rule(name, rules)
        for name, measure in MEASURES.items()
    }


def is_minimum() -> Column:
    """Return whether the row's rule sets a lower bound."""
    return F.col("rule_name").isin(
        [name for name, measure in MEASURES.items() if measure.is_minimum]
    )


def observed_value() -> Column:
    """Return the value of the measure that the row's rule checks."""
    values_by_rule = {
        name: F.col(measure.column).cast(RATIO_TYPE)
        for name, measure in MEASURES.items()
    }
    return F.coalesce(
        *(
            F.when(F.col("rule_name") == name, value)
            for name, value in values_by_rule.items()
        )
    )


def effective_threshold(limit: Column) -> Column:
    """Return the row's threshold: ``limit``, multiplied by the measure's ``multiple_of`` column if it has one."""
    threshold = limit
    for name, measure in MEASURES.items():
        if measure.multiple_of:
            threshold = F.when(
                F.col("rule_name") == name, limit * F.col(measure.multiple_of)
            ).otherwise(threshold)
    return threshold
