"""Backfill of an office's late-arriving files into days that are already loaded."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.fraud import report
from swipewatch.functions.clock import TICK
from swipewatch.ingest import facts, ledger, listing, staging, validation
from swipewatch.ingest.daily import DayRejectedError, InboxJob, LoadResult
from swipewatch.operators.joins import lookup
from swipewatch.schemas import FEEDS, INBOX
from swipewatch.session import run_concurrently, materialize
from swipewatch.storage.history_table import HistoryTable, last_run
from swipewatch.storage.warehouse import WriteTransaction

log = logging.getLogger(__name__)


def load_late_drops(job: InboxJob, through: date | None = None) -> LoadResult:
    """Load pending file drops for days up to ``through``, which defaults to the last loaded day.

    Each drop is added to its day's snapshots, and the history tables are rebuilt from that day on.
    The fraud rules then run once, using the latest arrival time of these files as the run time.
    All writes are committed in one transaction. Rejected drops stay in the inbox, and the result
    gives the reason.
    """
    change = job.warehouse.begin()
    through = through or ledger.last_day(change)
    late_days = [
        day
        for day in ledger.list_feed_days(change, ledger.INBOX_TABLE)
        if day <= through
    ]
    if not late_days:
        return LoadResult([])

    files = change.read(
        ledger.INBOX_TABLE, ledger.get_partition_labels(late_days), INBOX
    )
    decoded = staging.stage_all(change, files)
    validation_results = materialize(
        validation.validate_files(files, decoded), "late-files"
    )
    results_with_reasons = _with_rejection_reasons(validation_results, job.quarantine)
    error = _get_rejection_error(results_with_reasons)
    passed = results_with_reasons.filter(F.isnull("reason")).select(
        validation_results.columns
    )
    accepted = files.join(passed, "file_name", "left_semi")
    last_arrivals = dict(
        accepted.groupBy("feed_date").agg(F.max("arrived_at")).collect()
    )
    if last_arrivals:
        day = F.col("feed_date")
        rejected = files.join(passed, "file_name", "left_anti")
        consumed = passed.withColumn("archive_name", ledger.archive_name())
        tasks = [
            partial(change.append, ledger.CONSUMED_TABLE, consumed, day),
            partial(change.append, ledger.ARCHIVE_TABLE, accepted, day),
            partial(
                change.replace,
                ledger.INBOX_TABLE,
                rejected,
                day,
                ledger.get_partition_labels(late_days),
            ),
        ]
        for feed, df in decoded.items():
            accepted_rows = df.join(passed, "file_name", "left_semi")
            tasks.append(partial(facts.add_late_rows, change, accepted_rows, feed))
        run_concurrently(change.spark, tasks)
        _rebuild_histories(
            change, min(last_arrivals), max(*last_arrivals, ledger.last_day(change))
        )
        job.screen(change, max(last_arrivals.values()))
        job.warehouse.publish(change)
    return LoadResult(sorted(last_arrivals), error)


def _with_rejection_reasons(
    validation_results: DataFrame, quarantine: bool
) -> DataFrame:
    """Add each file's ``tag`` and its drop's rejection ``reason``, which is null if accepted."""
    tagged = validation_results.withColumn("tag", listing.drop_tag())
    counts = [F.count_if(F.col("feed") == feed.name) for feed in FEEDS]
    reason = (
        F.when(
            (F.least(*counts) != 1) | (F.greatest(*counts) != 1),
            "has not one file per feed",
        )
        .when(~F.every("readable"), "has an unreadable workbook")
        .when(~F.every("passes") & F.lit(not quarantine), "has bad rows")
    )
    drop_reasons = tagged.groupBy("feed_date", "tag").agg(reason.alias("reason"))
    return lookup(tagged, drop_reasons, ["feed_date", "tag"])


def _get_rejection_error(results_with_reasons: DataFrame) -> DayRejectedError | None:
    by_reason = results_with_reasons.dropna(subset=["reason"]).groupBy("reason")
    rejections = by_reason.agg(
        F.min("file_name"), F.count_distinct("feed_date", "tag")
    ).collect()
    if not rejections:
        return None
    messages = [
        f"that of {name} {reason} ({n} in all)"
        for reason, name, n in sorted(rejections)
    ]
    error = DayRejectedError(f"late drops stay in the inbox: {'; '.join(messages)}")
    log.warning("%s", error)
    return error


def _rebuild_histories(
    change: WriteTransaction, first_day: date, last_day: date
) -> None:
    """Roll back the runs from ``first_day`` on, then replay each day's stored facts."""
    days = [
        day
        for day in ledger.list_feed_days(change, ledger.ARCHIVE_TABLE)
        if first_day <= day <= last_day
    ]
    prior_run_times = [
        ledger.get_run_time(change, day)
        for day in days
        if ledger.was_loaded(change, day)
    ]
    for feed in FEEDS if prior_run_times else ():
        HistoryTable(feed).undo_runs(change, after=min(prior_run_times) - TICK)

    for day in days:
        run_time = max(ledger.get_run_time(change, day), last_run(change) + TICK)
        snapshots = {
            HistoryTable(feed): facts.read_day_facts(change, feed, day)
            for feed in FEEDS
        }
        merges = [
            partial(table.merge_snapshot, change, df, run_time)
            for table, df in snapshots.items()
        ]
        run_concurrently(change.spark, merges)
        ledger.record_run(change, day, run_time)
    facts.retain_only_day(change, last_day)
    report.set_last_run(change, last_run(change))
