"""Business time helpers. Timestamps are timezone-naive and independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.schemas import TIME

# Sentinel end timestamp for a version that is still current.
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)

# Version bounds are inclusive, so a version ends one tick before the next begins.
TICK = timedelta(seconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(" ")).cast(TIME)


def timestamp_array_literal(values: Iterable[datetime]) -> Column:
    """Return an ``array<timestamp_ntz>`` literal."""
    return F.lit([value.isoformat(" ") for value in values]).cast(
        "array<timestamp_ntz>"
    )


def run_time_of(day: date) -> datetime:
    """Return the scheduled run time for a business day: the following midnight."""
    return datetime.combine(day + timedelta(days=1), time.min)


def day_of(col_name: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(col_name).cast("date")


def epoch_hour(col_name: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch."""
    return F.unix_date(day_of(col_name)) * 24 + F.hour(col_name)


def count_days_up_to(days: Sequence[date], day: Column) -> Column:
    """Count the ``days`` on or before ``day``, returning 0 if ``day`` is null.

    ``days`` must be sorted ascending. The counts for every date in their range form a constant
    array, so each row needs only one lookup.
    """
    if not days:
        return F.lit(0)
    lengths = [1, *[(later - earlier).days for earlier, later in pairwise(days)], 1]
    counts = F.concat(
        *[F.array_repeat(F.lit(n), length) for n, length in enumerate(lengths)]
    )
    offset = F.greatest(F.datediff(day, F.lit(days[0])) + 1, F.lit(0))
    return F.get(counts, F.least(offset, F.lit(sum(lengths) - 1)))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall
    in a daylight-saving gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(19,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    return (
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp) * 1_000_000
    ).cast("long")
