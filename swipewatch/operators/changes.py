"""Change data capture (CDC): new, changed and deleted rows between snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import count_days_up_to
from swipewatch.functions.ordering import values_where
from swipewatch.functions.text import format_feed_value
from swipewatch.operators.dedup import deduplicate_daily
from swipewatch.operators.joins import lookup, union_all
from swipewatch.schemas import Feed


def fields_differ(
    old: Column, new: Column, fields: Sequence[str], *, null_is_change: bool = False
) -> Column:
    """Return whether two structs differ in any of ``fields``. The result is never null.

    By default only non-null values are compared, so a value that is temporarily null does not
    count as a change.
    """
    if null_is_change:
        return reduce(or_, [~old[name].eqNullSafe(new[name]) for name in fields])
    return reduce(or_, [old[name] != new[name] for name in fields]).eqNullSafe(True)


def capture_changes(
    batch_df: DataFrame, current_df: DataFrame, feed: Feed
) -> DataFrame:
    """Classify rows as ``new``, ``changed`` or ``deleted`` in a ``change_type`` column.

    Neither side is deduplicated: a batch row is emitted once for each current row with the same
    key and different values. Null keys never match.
    """
    row_struct = F.struct(*feed.columns)
    batch_counts = batch_df.groupBy(feed.key, row_struct.alias("new")).agg(
        F.count("*").alias("n_new")
    )
    current_counts = current_df.groupBy(feed.key, row_struct.alias("old")).agg(
        F.count("*").alias("n_old")
    )

    upserts_df = (
        lookup(batch_counts, current_counts, feed.key, "left")
        .filter(
            F.isnull("old") | fields_differ(F.col("old"), F.col("new"), feed.values)
        )
        .select(
            F.when(F.isnull("old"), "new").otherwise("changed").alias("change_type"),
            "new.*",
            (F.col("n_new") * F.coalesce("n_old", F.lit(1))).alias("copies"),
        )
    )
    unmatched_df = lookup(
        current_df, batch_df.select(feed.key).distinct(), feed.key, "left_anti"
    )
    deletes_df = unmatched_df.select(
        F.lit("deleted").alias("change_type"), *feed.columns
    )
    return _replicate_rows(upserts_df, "copies").unionByName(deletes_df)


def _replicate_rows(
    df: DataFrame, count_col: str, block_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in blocks to bound the array size."""
    last_index = F.col(count_col) - 1
    blocks_df = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), last_index, F.lit(block_size)))
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + block_size - 1, last_index)
    )
    replicated_df = blocks_df.hint("rebalance").withColumn(
        "_copy", F.explode(copy_indices)
    )
    return replicated_df.drop(count_col, "_start", "_copy")


def build_change_log(
    snapshots: DataFrame, feed: Feed, days: Sequence[date]
) -> DataFrame:
    """Diff consecutive snapshots over the ascending ``days``. All rows on the first day are new.

    Returns ``feed_date``, the key, ``change_type`` and the values as structs ``old`` and ``new``.
    """
    feed_dates = F.lit([day.isoformat() for day in days]).cast("array<date>")
    daily_df = deduplicate_daily(snapshots, feed.key).select(
        feed.key,
        count_days_up_to(days, F.col("feed_date")).alias("day"),
        F.struct(*feed.values).alias("today"),
    )
    # Each key has at most one row per day, so the number of days bounds the window partition size.
    window = Window.partitionBy(feed.key).orderBy("day")
    day = F.col("day")
    current = F.col("today")
    previous = F.col("yesterday")
    window_cols = {
        "yesterday": F.when(
            F.lag(day).over(window) == day - 1, F.lag(current).over(window)
        ),
        "leaves": F.lead(day, 1, len(days) + 1).over(window) > day + 1,
    }

    def build_event(
        day_index: Column, change_type: str, old: Column, new: Column
    ) -> Column:
        return F.struct(
            F.try_element_at(feed_dates, day_index).alias("feed_date"),
            feed.key,
            F.lit(change_type).alias("change_type"),
            old.alias("old"),
            new.alias("new"),
        )

    events = values_where(
        [
            (previous.isNull(), build_event(day, "new", previous, current)),
            (
                fields_differ(previous, current, feed.values),
                build_event(day, "changed", previous, current),
            ),
            (F.col("leaves"), build_event(day + 1, "deleted", current, F.lit(None))),
        ]
    )
    return daily_df.withColumns(window_cols).select(F.inline(events))


def get_field_changes(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return a row per field changed since the key's previous delivery, with both values as text."""
    # Each key has at most one row per day, so the number of days bounds the window partition size.
    window = Window.partitionBy(feed.key).orderBy("feed_date")
    with_previous_df = (
        deduplicate_daily(deliveries, feed.key)
        .withColumn("old", F.lag(F.struct("feed_date", *feed.values)).over(window))
        .filter(F.isnotnull("old"))
    )
    field_changes = values_where(
        (
            ~F.col(f"old.{name}").eqNullSafe(F.col(name)),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("old.feed_date").alias("previous_feed_date"),
                format_feed_value(F.col(f"old.{name}"), feed.types[name]).alias(
                    "old_value"
                ),
                format_feed_value(F.col(name), feed.types[name]).alias("new_value"),
            ),
        )
        for name in feed.values
    )
    return with_previous_df.select(feed.key, "feed_date", F.inline(field_changes))


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with an ``action`` of ``removed`` or ``added``."""
    signed_df = union_all(
        [before.withColumn("_sign", F.lit(-1)), after.withColumn("_sign", F.lit(1))]
    )
    count_diff = F.col("_balance")
    return (
        signed_df.groupBy(before.columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(count_diff != 0)
        .select(
            F.when(count_diff > 0, "added").otherwise("removed").alias("action"),
            *before.columns,
        )
    )
