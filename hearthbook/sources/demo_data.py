"""Generate synthetic applicants and applications at any scale for demos and load tests.

Random values are derived from a hash of the seed and the row ID, so the output is independent of
partitioning and deterministic across task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook import domain

# Fictional names.
_GIVEN_NAMES = ("Arvel", "Brisa", "Corwen", "Delith", "Emrik")
_FAMILY_NAMES = ("Falmer", "Gorrin", "Halvey", "Istrel")

# Sampling weights; each mapping sums to 10.
EMPLOYMENT_WEIGHTS = {domain.PAYG: 7, domain.SELF_EMPLOYED: 3}
PURPOSE_WEIGHTS = {domain.OWNER_OCCUPIER: 6, domain.INVESTMENT: 4}
STATUS_WEIGHTS = {
    domain.APPROVED: 3,
    domain.DECLINED: 2,
    domain.EXCEPTION_REVIEW: 1,
    domain.PENDING: 4,
}
FIRST_APPLICATION_NUMBER = 1001


def _random_int(seed: int, salt: str, low: int, high: int) -> Column:
    return low + F.pmod(
        F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(high - low + 1)
    )


def _weighted_choice(seed: int, salt: str, weights: Mapping[str, int]) -> Column:
    population = [value for value, weight in weights.items() for _ in range(weight)]
    return F.element_at(
        F.lit(population), _random_int(seed, salt, 1, len(population)).cast("int")
    )


def _format_applicant_id(number: Column) -> Column:
    return F.format_string("APL-%04d", number).alias("applicant_id")


def generate_applicants(
    spark: SparkSession, count: int = 100, seed: int = 0
) -> DataFrame:
    """Generate ``count`` applicant profiles with sequential IDs starting at ``APL-0001``."""
    name_weights = {
        f"{given} {family}": 1 for given in _GIVEN_NAMES for family in _FAMILY_NAMES
    }
    return spark.range(1, count + 1).select(
        _format_applicant_id(F.col("id")),
        F.format_string(
            "%s %03d", _weighted_choice(seed, "name", name_weights), "id"
        ).alias("full_name"),
        _random_int(seed, "income", 45_000, 350_000)
        .cast("decimal(12,2)")
        .alias("annual_income"),
        _random_int(seed, "score", 520, 850).cast("int").alias("credit_score"),
        _weighted_choice(seed, "employment", EMPLOYMENT_WEIGHTS).alias(
            "employment_type"
        ),
        _random_int(seed, "debt", 200, 5_000)
        .cast("decimal(10,2)")
        .alias("monthly_debt_obligations"),
    )


def generate_applications(
    spark: SparkSession, count: int = 200, num_applicants: int = 100, seed: int = 0
) -> DataFrame:
    """Generate ``count`` applications, uniformly distributed over the first ``num_applicants`` applicant IDs."""
    return spark.range(
        FIRST_APPLICATION_NUMBER, FIRST_APPLICATION_NUMBER + count
    ).select(
        F.format_string("APP-%04d", "id").alias("application_id"),
        _format_applicant_id(_random_int(seed, "applicant", 1, num_applicants)),
        _random_int(seed, "amount", 150_000, 1_500_000)
        .cast("decimal(14,2)")
        .alias("loan_amount"),
        _random_int(seed, "value", 200_000, 2_500_000)
        .cast("decimal(14,2)")
        .alias("property_value"),
        _weighted_choice(seed, "purpose", PURPOSE_WEIGHTS).alias("loan_purpose"),
        _weighted_choice(seed, "status", STATUS_WEIGHTS).alias("status"),
    )
