"""Maintain a history table from a stream of snapshot rows."""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.clock import TICK, run_time_of
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import WriteTransaction


def compute_control_totals(snapshots_df: DataFrame) -> DataFrame:
    """Return the row count, ``n_rows``, for each ``feed_date``."""
    return snapshots_df.groupBy("feed_date").agg(F.count("*").alias("n_rows"))


def apply_complete_days(
    change: WriteTransaction,
    batch: DataFrame,
    history: HistoryTable,
    expected: DataFrame,
) -> None:
    """Land a batch, then apply pending daily snapshots in order until one is incomplete.

    A partial snapshot would expire every missing key, and the stream does not signal when a day is
    complete, so ``expected`` provides the row count per day. If late rows arrive for an already
    applied day, the history is rolled back to before that day and rebuilt from there.
    """
    landing_table = f"{history.name}_landed"
    if partitions := change.append(landing_table, batch, by=F.col("feed_date")).labels:
        history.undo_runs(
            change, after=run_time_of(date.fromisoformat(partitions[0])) - TICK
        )

    expected_counts = _collect_daily_counts(expected)
    pending_days = sorted(
        day for day in expected_counts if run_time_of(day) > history.last_run(change)
    )
    pending_df = change.read(landing_table, [day.isoformat() for day in pending_days])
    actual_counts = _collect_daily_counts(compute_control_totals(pending_df))
    complete_days = takewhile(
        lambda day: actual_counts.get(day, 0) >= expected_counts[day], pending_days
    )
    history.apply_days(change, pending_df, list(complete_days))


def _collect_daily_counts(totals_df: DataFrame) -> dict[date, int]:
    return {row.feed_date: row.n_rows for row in totals_df.collect()}
