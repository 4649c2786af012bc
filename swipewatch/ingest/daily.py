"""Daily job that loads feed files, updates the three history tables and writes the fraud report.

The job keeps a working copy of the inbox in the warehouse and never modifies the source. All writes
for a day, including archiving its files, are committed in one atomic transaction. An interrupted
run has therefore loaded either the whole day or nothing, and can safely be restarted.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.fraud import report
from swipewatch.fraud.rules import DEFAULT_THRESHOLDS, RuleThresholds, FraudRules
from swipewatch.ingest import facts, ledger, staging, validation
from swipewatch.ingest.ledger import (
    ARCHIVE_TABLE,
    CONSUMED_TABLE,
    INBOX_TABLE,
    archive_name,
)
from swipewatch.operators.joins import feed_days
from swipewatch.schemas import FEEDS, INBOX, Feed
from swipewatch.session import run_concurrently, materialize, short_lived_scratch
from swipewatch.sources.bank import BankTables
from swipewatch.sources.inbox import classify_feed_files, infer_feed_name
from swipewatch.storage.history_table import HistoryTable, last_run
from swipewatch.storage.warehouse import WriteTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)


class DayRejectedError(Exception):
    """Raised when a day cannot be loaded as delivered. The message gives the reason."""


@dataclass(frozen=True)
class LoadResult:
    """The days loaded by a job run, and the rejection that stopped it early, if any."""

    loaded: list[date]
    refusal: DayRejectedError | None = None


def _filter_new_files(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    received = ledger.read_received_files(snapshot).select("file_name", "arrived_at")
    if not received.isEmpty():
        # Without the file contents, the listing is usually small enough for Spark to broadcast.
        received = materialize(received, "received-names")
    already_received = [
        files.file_name == received.file_name,
        files.arrived_at <= received.arrived_at,
    ]
    consumed = ledger.read_consumed_files(snapshot)
    return files.join(received, already_received, "left_anti").join(
        consumed, "file_name", "left_anti"
    )


@dataclass(frozen=True)
class InboxJob:
    """Processes an inbox one day at a time.

    By default, a single invalid row rejects its day. With ``quarantine`` enabled, invalid rows are
    quarantined instead. Missing files or an unreadable workbook still reject the day, because the
    snapshots would be incomplete.
    """

    warehouse: Warehouse
    bank: BankTables
    quarantine: bool = False
    limits: RuleThresholds = DEFAULT_THRESHOLDS

    def adopt_history(self, feed: Feed, versions: DataFrame) -> None:
        """Seed a feed's history with existing versions, unless the warehouse already has one."""
        with self.warehouse.change() as change:
            HistoryTable(feed).adopt(change, versions)

    def receive(self, files: DataFrame) -> None:
        """Upsert new files into the working inbox.

        A later arrival replaces the file with the same name, which lets a sender correct a day that
        was rejected or rolled back. File names that are already loaded are skipped.
        """
        with short_lived_scratch(
            self.warehouse.spark
        ), self.warehouse.change() as change:
            new_files = _filter_new_files(files, change)
            # Find the days with new files from metadata alone, to avoid reading other days' files.
            if days := feed_days(new_files):
                ledger.upsert_inbox_files(
                    change, new_files.filter(F.col("feed_date").isin(days))
                )

    def pending_days(self) -> list[date]:
        """Return the days after the last loaded day that have feed files, in ascending order."""
        snapshot = self.warehouse.snapshot()
        days = {
            *ledger.list_feed_days(snapshot, INBOX_TABLE),
            *ledger.list_feed_days(snapshot, ARCHIVE_TABLE),
        }
        return sorted(day for day in days if day > ledger.last_day(snapshot))

    def screen(self, change: WriteTransaction, run_time: datetime) -> None:
        """Run the fraud rules over all versions and append the hits that are not yet reported."""
        with short_lived_scratch(change.spark):
            rules = FraudRules.over_histories(change, self.bank, self.limits)
            report.append_hits(change, rules.all_hits(run_time))

    def run_day(self, day: date, run_time: datetime | None = None) -> None:
        """Load one day, by default at the following midnight, or raise ``DayRejectedError``."""
        run = DayRun(self, day, run_time)
        run.load_files()
        run.update_histories()
        run.update_report()
        run.archive_and_publish()

    def run_next(self, run_time: datetime | None = None) -> LoadResult:
        """Load the first pending day, if there is one and it is not rejected."""
        return self._run_in_order(self.pending_days()[:1], run_time)

    def run_pending(self, through: date = date.max) -> LoadResult:
        """Load the pending days up to ``through`` in order, stopping at the first rejection."""
        return self._run_in_order(
            [day for day in self.pending_days() if day <= through]
        )

    def _run_in_order(
        self, days: list[date], run_time: datetime | None = None
    ) -> LoadResult:
        for n_loaded, day in enumerate(days):
            try:
                self.run_day(day, run_time)
            except DayRejectedError as error:
                log.warning("%s; this day and later ones stay in the inbox", error)
                return LoadResult(days[:n_loaded], error)
        return LoadResult(days)

    def file_states(self) -> DataFrame:
        """Return each received file's state: ``archived``, ``pending`` or ``ignored`` (no feed)."""
        snapshot = self.warehouse.snapshot()
        archived = ledger.read_consumed_files(snapshot).select(
            "file_name",
            "feed_date",
            F.lit("archived").alias("state"),
            "archive_name",
            (F.col("n_rows") - F.col("n_bad")).alias("n_rows_loaded"),
        )
        pending = snapshot.read(INBOX_TABLE, schema=INBOX).select(
            "file_name",
            "feed_date",
            F.when(infer_feed_name().isNull(), "ignored")
            .otherwise("pending")
            .alias("state"),
            F.lit(0).alias("n_rows_loaded"),
        )
        return archived.unionByName(pending, allowMissingColumns=True)


class DayRun:
    """A single attempt to load one day. No writes are visible until the final step commits."""

    def __init__(
        self, job: InboxJob, day: date, run_time: datetime | None = None
    ) -> None:
        self._job = job
        self._day = day
        self._change = job.warehouse.begin()
        self._run_time = run_time or ledger.get_run_time(self._change, day)
        last_run_time = last_run(self._change)
        if self._run_time <= last_run_time or day <= ledger.last_day(self._change):
            raise DayRejectedError(
                f"{day} does not come after the warehouse's last run, at {last_run_time}"
            )

    def load_files(self) -> None:
        """Validate the day's files and overwrite the staging and fact tables with their rows."""
        change = self._change
        files = ledger.read_day_files(change, self._day)
        self._require_all_files(files)
        decoded = staging.stage_all(change, files)
        facts.retain_only_day(change, self._day)

        tasks = [partial(self._require_valid_files, files, decoded)]
        for feed, df in decoded.items():
            tasks.append(partial(facts.store_facts, change, df, feed, [self._day]))
            if self._job.quarantine:
                tasks.append(
                    partial(facts.store_quarantine, change, df, feed, [self._day])
                )
        run_concurrently(change.spark, tasks)

    def update_histories(self) -> None:
        """Merge each feed's facts into its history table as a full snapshot."""
        change = self._change

        def merge_feed(feed: Feed) -> None:
            snapshot = change.read(facts.fact_table(feed))
            HistoryTable(feed).merge_snapshot(change, snapshot, self._run_time)

        run_concurrently(change.spark, [partial(merge_feed, feed) for feed in FEEDS])

    def update_report(self) -> None:
        """Append the day's new hits to the fraud report."""
        self._job.screen(self._change, self._run_time)
        report.set_last_run(self._change, self._run_time)

    def archive_and_publish(self) -> None:
        """Move the day's files to the archive unchanged and commit the transaction."""
        ledger.archive_day(self._change, self._day)
        ledger.record_run(self._change, self._day, self._run_time)
        self._job.warehouse.publish(self._change)
        log.info("loaded %s at run time %s", self._day, self._run_time)

    def _require_all_files(self, files: DataFrame) -> None:
        count_exprs = [
            F.count_if(F.col("feed") == feed.name).alias(feed.name) for feed in FEEDS
        ]
        counts = classify_feed_files(files).agg(*count_exprs).first()
        if len(set(counts)) > 1 or not any(counts):
            raise DayRejectedError(f"{self._day} lacks files, it has {counts.asDict()}")

    def _require_valid_files(
        self, files: DataFrame, decoded: dict[Feed, DataFrame]
    ) -> None:
        """Record each file's validation result and reject the day on any blocking failure."""
        results = validation.validate_files(files, decoded).withColumn(
            "archive_name", archive_name()
        )
        recorded = self._change.append(
            CONSUMED_TABLE, results, by=self._day.isoformat()
        ).rows
        failed = recorded.filter(
            ~F.col("readable" if self._job.quarantine else "passes")
        )
        n_failed, n_unreadable, first_failed_file = failed.agg(
            F.count("*"), F.count_if(~F.col("readable")), F.min("file_name")
        ).first()
        if n_failed:
            raise DayRejectedError(
                f"{self._day} has {n_unreadable} unreadable files and "
                f"{n_failed - n_unreadable} with bad rows, the first being {first_failed_file}"
            )
