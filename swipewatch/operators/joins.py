"""Joins and unions for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import day_of, count_days_up_to


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if its measured size is small, and otherwise splits the skewed
    partitions of ``rows``. It skips that optimization when the join shares its partitioning with
    an upstream or downstream aggregation, so the join keys are wrapped in an identity expression
    that hides the partitioning from the optimizer.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: F.when(F.isnotnull(key), F.col(key)) for key in keys}
    return rows.join(table.withColumns(wrapped_keys), keys, how).withColumns(
        wrapped_keys
    )


def feed_days(deliveries: DataFrame) -> list[date]:
    """Return the sorted distinct ``feed_date`` values, collecting at most one row per day."""
    return sorted(
        row.feed_date for row in deliveries.select("feed_date").distinct().collect()
    )


def get_latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Return the rows with the latest ``feed_date``."""
    latest_date = deliveries.agg(F.max("feed_date")).scalar()
    return deliveries.filter(F.col("feed_date") == latest_date)


def join_as_of(
    rows: DataFrame,
    snapshots: DataFrame,
    key: str,
    time_col: str,
    days: Sequence[date],
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Left join each row to its key's latest snapshot on or before the date of ``time_col``.

    ``snapshots`` has one row per key and ``snapshot_date``; ``days`` lists those dates in order.
    Snapshots are forward-filled over days where their key is missing. This reduces the lookup to
    an equi-join with at most one match per row, and avoids sorting ``rows`` by time.
    """
    indexed = snapshots.withColumn(
        "_day", count_days_up_to(days, F.col("snapshot_date"))
    )
    # A key has at most one snapshot per day, so the number of days bounds the window size.
    next_index = F.lead("_day", 1, len(days) + 1).over(
        Window.partitionBy(key).orderBy("_day")
    )
    forward_filled = indexed.withColumn("_day", F.sequence("_day", next_index - 1))
    forward_filled = forward_filled.withColumn("_day", F.explode("_day"))
    rows_with_day = rows.withColumn("_day", count_days_up_to(days, day_of(time_col)))
    joined = join_fn(rows_with_day, forward_filled, [key, "_day"], "left")
    return joined.select(*rows.columns, *snapshots.drop(key).columns)
