"""Warehouse recovery: roll back to an earlier day, reset, and reload.

The history tables, report and load state are updated atomically in one manifest. The archive is
never modified.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.fraud import report
from swipewatch.functions.clock import (
    TICK,
    count_days_up_to,
    timestamp_array_literal,
    run_time_of,
)
from swipewatch.ingest import facts, ledger, staging
from swipewatch.ingest.daily import InboxJob, LoadResult
from swipewatch.operators.history import is_open
from swipewatch.operators.joins import union_all
from swipewatch.schemas import FEEDS
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import WriteTransaction, Snapshot, Warehouse


def roll_back(warehouse: Warehouse, day: date) -> None:
    """Roll back the warehouse as if no day after ``day`` had been loaded."""
    with warehouse.change() as change:
        run_times = {
            feed_day: ledger.get_run_time(change, feed_day)
            for feed_day in ledger.list_loaded_days(change)
        }
        retained_days = [feed_day for feed_day in run_times if feed_day <= day]
        cutoff = max(
            [run_time_of(day), *[run_times[feed_day] for feed_day in retained_days]]
        )
        cutoff = min(
            [
                cutoff,
                *[
                    run_time - TICK
                    for feed_day, run_time in run_times.items()
                    if feed_day > day
                ],
            ]
        )
        for feed in FEEDS:
            HistoryTable(feed).undo_runs(change, after=cutoff)
        report.undo_runs(change, after=cutoff)
        _unload_after(change, max(retained_days, default=date.min))


def reset(warehouse: Warehouse) -> None:
    """Clear the history tables (including seeded versions), the report and the loaded-file log."""
    with warehouse.change() as change:
        for feed in FEEDS:
            HistoryTable(feed).clear(change)
        change.drop(report.REPORT_TABLE)
        report.set_last_run(change, datetime.min)
        _unload_after(change, date.min)


def reload(job: InboxJob) -> LoadResult:
    """Reload archived days that are not currently loaded, in order, at their recorded run times."""
    archived_days = ledger.list_feed_days(
        job.warehouse.snapshot(), ledger.ARCHIVE_TABLE
    )
    return job.run_pending(through=max(archived_days, default=date.min))


def get_table_states(snapshot: Snapshot) -> DataFrame:
    """Return the row count, open version count and last run time per table.

    Covers each history table, the report and the consumed files table.
    """
    days = ledger.list_loaded_days(snapshot)
    run_times = timestamp_array_literal(
        ledger.get_run_time(snapshot, day) for day in days
    )
    file_run_time = F.get(run_times, count_days_up_to(days, F.col("feed_date")) - 1)
    n_open = F.count_if(is_open())
    null_long = F.lit(None).cast("long")
    tables = [
        *[
            (feed.name, HistoryTable(feed).read(snapshot), n_open, "effective_from")
            for feed in FEEDS
        ],
        ("report", report.read_report(snapshot), null_long, "report_dt"),
        ("files", ledger.read_consumed_files(snapshot), null_long, file_run_time),
    ]
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            open_count.alias("n_open"),
            F.max(run_time).alias("last_run_dt"),
        )
        for name, df, open_count, run_time in tables
    )


def _unload_after(change: WriteTransaction, day: date) -> None:
    """Drop the staging, fact, quarantine and consumed-file data for days after ``day``."""
    if days_to_unload := [
        feed_day for feed_day in ledger.list_loaded_days(change) if feed_day > day
    ]:
        change.drop(ledger.CONSUMED_TABLE, ledger.get_partition_labels(days_to_unload))
        facts.drop_days(change, days_to_unload)
        facts.retain_only_day(change, day)
        for feed in FEEDS:
            staging.clear(change, feed)
        ledger.set_last_day(change, day)
