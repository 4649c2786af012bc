"""Deduplication and incremental view maintenance for out-of-order streams."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.clock import day_of, epoch_hour
from swipewatch.operators.joins import lookup
from swipewatch.session import materialize
from swipewatch.storage.warehouse import DEFAULT_PARTITION, WriteTransaction

# Each batch adds a directory to every date partition it writes; compact above this threshold.
MAX_FOLDERS_PER_DAY = 32


def append_new_rows(
    txn: WriteTransaction, table: str, rows: DataFrame, day: Column
) -> None:
    """Append distinct rows that are not already in the table, using null-safe equality.

    Duplicates share the same ``day``, so only the date partitions present in ``rows`` are read.
    """
    new_df = rows.distinct()
    if txn.labels(table):
        days = rows.select(day.cast("string")).distinct().collect()
        existing_df = txn.read(
            table, [partition or DEFAULT_PARTITION for (partition,) in days]
        )
        join_conditions = [
            new_df[name].eqNullSafe(existing_df[name]) for name in rows.columns
        ]
        new_df = new_df.join(existing_df, join_conditions, "left_anti")
    txn.append(table, new_df, by=day)
    txn.consolidate(table, MAX_FOLDERS_PER_DAY)


@dataclass(frozen=True)
class Revision:
    """The date partitions rewritten by an update, with their results before and after."""

    days: list[str]
    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class IncrementalWindowView:
    """A materialized view whose rows each depend only on same-key events less than an hour away.

    Events are stored in the ``events`` table and the output of ``compute`` in ``results``. A new
    event can add or retract results for its key in its own hourly bucket and the adjacent ones.
    Only those buckets are recomputed.
    """

    events: str
    results: str
    key: str
    event_time: str
    result_time: str
    compute: Callable[[DataFrame], DataFrame]

    def update(self, txn: WriteTransaction, new_events_df: DataFrame) -> Revision:
        """Append new events and incrementally refresh the results."""
        is_initial_load = not txn.labels(self.events)
        events_write = txn.append(
            self.events, new_events_df, by=day_of(self.event_time)
        )
        txn.consolidate(self.events, MAX_FOLDERS_PER_DAY)
        days = _with_adjacent_days(events_write.labels)
        results_df = (
            self.compute(events_write.rows)
            if is_initial_load
            else self._revise(txn, events_write.rows, days)
        )
        before_df = txn.read(self.results, days, results_df.schema)
        results_write = txn.replace(
            self.results, results_df, by=day_of(self.result_time), labels=days
        )
        return Revision(sorted(days), before_df, results_write.rows)

    def _revise(
        self, txn: WriteTransaction, new_events_df: DataFrame, days: set[str]
    ) -> DataFrame:
        """Return the results for ``days``, recomputing the buckets affected by new events."""
        join_keys = [self.key, "_hour"]
        buckets_df = (
            new_events_df.withColumn("_hour", epoch_hour(self.event_time))
            .select(join_keys)
            .distinct()
        )

        def filter_by_window(
            rows: DataFrame, time_col: str, hours: int, how: str = "left_semi"
        ) -> DataFrame:
            window_hours = F.explode(
                F.sequence(F.col("_hour") - hours, F.col("_hour") + hours)
            )
            with_hour_df = rows.withColumn("_hour", epoch_hour(time_col))
            return lookup(
                with_hour_df,
                buckets_df.withColumn("_hour", window_hours),
                join_keys,
                how,
            ).drop("_hour")

        context_df = filter_by_window(
            txn.read(self.events, days), self.event_time, hours=2
        )
        recomputed_df = filter_by_window(
            self.compute(materialize(context_df, "context")), self.result_time, hours=1
        )
        existing_df = txn.read(self.results, days)
        unchanged_df = filter_by_window(
            existing_df, self.result_time, hours=1, how="left_anti"
        )
        return recomputed_df.unionByName(unchanged_df).select(existing_df.columns)


def _with_adjacent_days(labels: Iterable[str]) -> set[str]:
    ordinals = [date.fromisoformat(partition).toordinal() for partition in labels]
    return {
        date.fromordinal(adjacent).isoformat()
        for ordinal in ordinals
        for adjacent in range(
            max(ordinal - 1, 1), min(ordinal + 1, date.max.toordinal()) + 1
        )
    }
