"""Calendar expressions for dates and ``timestamp_ntz``, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime, as stored in the tables."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def is_in_run_month(moment: Column, run_time: datetime) -> Column:
    """Return whether ``moment`` falls in the calendar month of ``run_time``.

    Uses a range between two literals to allow predicate pushdown to the Parquet scan.
    """
    start = as_utc(run_time).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    end = (start + timedelta(days=31)).replace(day=1)
    return (moment >= timestamp_literal(start)) & (moment < timestamp_literal(end))
