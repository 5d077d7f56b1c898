"""Date and time helpers for ``timestamp_ntz`` columns that do not depend on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Aware datetimes are converted to UTC; naive ones are used as is."""
    naive = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return F.lit(naive.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def period_end(timestamp_col: str, duration: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing the timestamp. Windows are aligned to midnight."""
    if duration % MINUTE or DAY % duration:
        raise ValueError(
            f"a period must be whole minutes that divide a day, not {duration}"
        )
    period_minutes = duration // MINUTE
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    end_minute = minute_of_day - minute_of_day % period_minutes + period_minutes
    return day_of(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        mins=end_minute
    )


def filter_recent_rows(
    df: DataFrame,
    timestamp_col: str,
    date_col: str,
    lookback: timedelta,
    as_of: datetime,
) -> DataFrame:
    """Return the rows where ``timestamp_col`` is in ``[as_of - lookback, as_of)``.

    Filters on ``timestamp_ntz`` are not pushed down to Parquet. If the table is partitioned or clustered
    by ``date_col``, which must hold the date of ``timestamp_col``, only the matching dates are read.
    """
    start = time_literal(as_of - lookback)
    end = time_literal(as_of)
    if date_col in df.columns:
        df = df.filter(F.col(date_col).between(start.cast("date"), end.cast("date")))
    return df.filter((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))
