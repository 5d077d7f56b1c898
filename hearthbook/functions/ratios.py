"""Lending ratios and exact arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(18,2)"
EXPOSURE_TYPE = "decimal(24,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def percentage(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` for two integers, rounded HALF_UP to two places; null if ``whole`` is zero.

    Truncating to units of 0.005 keeps enough precision to round exactly, and integer division is about
    three times as fast as decimal division.
    """
    half_hundredths = integer_divide(
        part.cast("bigint") * 20_000, F.nullif(whole, F.lit(0))
    )
    return (half_hundredths * Decimal("0.005")).cast(RATIO_TYPE)


def _to_cents(amount: Column | str) -> Column:
    column = F.col(amount) if isinstance(amount, str) else amount
    return (column.cast("decimal(14,2)") * 100).cast("bigint")


def ltv_ratio(
    loan_amount: Column | str = "loan_amount",
    property_value: Column | str = "property_value",
) -> Column:
    """Return the loan-to-value ratio as a percentage; null if the property value is zero or null."""
    return percentage(_to_cents(loan_amount), _to_cents(property_value))


def dti_ratio(
    monthly_debt: Column | str = "monthly_debt_obligations",
    annual_income: Column | str = "annual_income",
) -> Column:
    """Return annual payments on existing debt as a percentage of income; null if income is zero or null."""
    return percentage(_to_cents(monthly_debt) * 12, _to_cents(annual_income))


def total_exposure(amount: Column | str = "loan_amount") -> Column:
    """Aggregate function: return the sum of a monetary amount, or zero if there are no rows."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(EXPOSURE_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double; null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def mean(value: Column | str) -> Column:
    """Aggregate function: return the unrounded mean from an exact sum. ``avg`` would round a decimal mean."""
    return safe_divide(F.sum(value), F.count(value))


def mean_half_up(total: Column, count: Column, places: int = 0) -> Column:
    """Return ``total / count`` rounded HALF_UP with no intermediate rounding; null if ``count`` is zero."""
    half_units = integer_divide(total * (2 * 10**places), F.nullif(count, F.lit(0)))
    return (half_units * Decimal(5).scaleb(-places - 1)).cast(f"decimal(28,{places})")
