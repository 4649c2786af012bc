"""Warehouse storage for a feed's SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.clock import TICK, day_of, timestamp_literal, run_time_of
from swipewatch.operators import history
from swipewatch.operators.joins import feed_days
from swipewatch.schemas import FEEDS, Feed
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

LIVE = "live"
CLOSED = "closed"
MAX_DAYS_PER_PASS = 128


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 table that partitions live (mutable) versions from permanently closed ones.

    Applying a day reads and rewrites only the live partition, so its cost does not grow with the
    age of the history. With incremental loads nearly all versions stay live, so they are
    partitioned by start date, and only partitions containing an incoming key are rewritten.

    Days that are already applied are skipped, which makes retries idempotent.
    """

    feed: Feed
    policy: history.MergePolicy = history.SNAPSHOT_POLICY
    suffix: str = "history"

    @property
    def name(self) -> str:
        return f"{self.feed.name}_{self.suffix}"

    def read(
        self, snapshot: Snapshot, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all versions, or only the given partitions. A missing table reads as empty."""
        return snapshot.read(self.name, partitions, self.feed.history_schema)

    def last_run(self, snapshot: Snapshot) -> datetime:
        """Return the high-water mark: the run time up to which feed data has been applied."""
        return datetime.fromisoformat(
            snapshot.mark(self._mark, datetime.min.isoformat())
        )

    def current(self, snapshot: Snapshot, as_of: datetime | None = None) -> DataFrame:
        """Return the rows effective at ``as_of``, which defaults to the last run time."""
        as_of = as_of or self.last_run(snapshot)
        only_live = self.policy.close_missing and as_of >= self.last_run(snapshot)
        return history.get_rows_as_of(
            self.read(snapshot, [LIVE] if only_live else None), as_of
        )

    def changes(self, snapshot: Snapshot, day: date | None = None) -> DataFrame:
        """Return ``new``, ``changed`` and ``deleted`` change events for one day or all days."""
        versions = self.read(snapshot)
        if day is None:
            return history.get_change_events(versions, self.feed)
        run_time = timestamp_literal(run_time_of(day))
        changed_in_run = (F.col("effective_from") == run_time) | (
            F.col("effective_to") == run_time - TICK
        )
        return history.get_change_events(
            versions.filter(changed_in_run), self.feed
        ).filter(F.col("feed_date") == day)

    def adopt(self, txn: WriteTransaction, versions: DataFrame) -> None:
        """Bootstrap the table from an external history, unless the table already exists."""
        if self.name not in txn.tables():
            txn.replace(
                self.name, versions.select(self.feed.history_schema.names), by=LIVE
            )

    def merge_snapshot(
        self, txn: WriteTransaction, snapshot: DataFrame, run_time: datetime
    ) -> None:
        """Merge one full snapshot. This also works on an inconsistent imported history.

        The previous live partition is backed up so that ``undo_runs`` can restore it.
        """
        if self.policy != history.SNAPSHOT_POLICY:
            raise ValueError(f"{self.name} has a policy of its own; use apply_days")
        if run_time > self.last_run(txn):
            live_versions = self.read(txn, [LIVE])
            merged = history.merge_snapshot(
                live_versions, snapshot, self.feed, run_time
            )
            partition = _closed_partition_name(run_time)
            undo_log = {
                **txn.mark(self._merges, {}),
                partition: self.last_run(txn).isoformat(),
            }
            txn.move(
                LIVE, self.name, self._replaced, self.feed.history_schema, to=partition
            )
            self._store(txn, merged, run_time, in_place_of=[], closed=partition)
            txn.set_mark(self._merges, undo_log)

    def undo_runs(self, txn: WriteTransaction, after: datetime) -> None:
        """Revert all runs later than ``after``.

        Snapshot merges are reverted without reading data, and exactly even if the history is
        inconsistent.
        """
        undo_log = dict(txn.mark(self._merges, {}))
        while (run_time := self.last_run(txn)) > after and (
            partition := _closed_partition_name(run_time)
        ) in undo_log:
            txn.drop(self.name, [LIVE, partition])
            txn.move(
                partition, self._replaced, self.name, self.feed.history_schema, to=LIVE
            )
            txn.set_mark(self._mark, undo_log.pop(partition))
            txn.set_mark(self._merges, undo_log)
        if run_time > after:
            self.roll_back(txn, after)

    def clear(self, txn: WriteTransaction) -> None:
        """Truncate the table and reset its run metadata."""
        self._forget_merges(txn)
        txn.drop(self.name, txn.labels(self.name))
        txn.set_mark(self._mark, datetime.min.isoformat())

    def apply_days(
        self,
        txn: WriteTransaction,
        feed_df: DataFrame,
        days: Sequence[date] | None = None,
    ) -> None:
        """Apply ``days`` (default: all feed dates in ``feed_df``) to the history.

        The days must be in ascending order and the existing history must be consistent.
        """
        if days is None:
            days = feed_days(feed_df)
        pending_days = [day for day in days if run_time_of(day) > self.last_run(txn)]
        for start in range(0, len(pending_days), MAX_DAYS_PER_PASS):
            batch_days = pending_days[start : start + MAX_DAYS_PER_PASS]
            self._apply(
                txn, feed_df.filter(F.col("feed_date").isin(batch_days)), batch_days
            )
        txn.create(self.name, self.feed.history_schema)

    def roll_back(self, txn: WriteTransaction, restore_point: datetime) -> None:
        """Restore the history to its state at ``restore_point`` using its effective timestamps.

        This also covers runs from before the history was imported. Later days can then be
        reapplied.
        """
        self._forget_merges(txn)
        restored = history.roll_back(self.read(txn), restore_point)
        self._store(
            txn, restored, min(restore_point, self.last_run(txn)), in_place_of=None
        )

    def insert_day(self, txn: WriteTransaction, feed_df: DataFrame, day: date) -> None:
        """Backfill a late-arriving day. ``feed_df`` must contain that day and all later days."""
        self.roll_back(txn, run_time_of(day) - TICK)
        self.apply_days(txn, feed_df.filter(F.col("feed_date") >= day))

    @property
    def _mark(self) -> str:
        return f"{self.name}.last_run"

    @property
    def _merges(self) -> str:
        """Metadata key of the undo log, which maps each revertible merge to the prior run time."""
        return f"{self.name}.merges"

    @property
    def _replaced(self) -> str:
        return f"{self.name}_replaced"

    def _forget_merges(self, txn: WriteTransaction) -> None:
        txn.drop(self._replaced)
        txn.set_mark(self._merges, {})

    def _apply(
        self, txn: WriteTransaction, feed_df: DataFrame, days: Sequence[date]
    ) -> None:
        self._forget_merges(txn)
        partitions = [LIVE]
        if not self.policy.close_missing:
            keys = feed_df.select(self.feed.key)
            partitions += txn.labels_holding(self.name, keys, day_of("effective_from"))
        live_versions = self.read(txn, partitions)
        versions = history.build_versions(
            feed_df,
            self.feed,
            days,
            self.policy,
            open_versions=live_versions.filter(history.is_open()),
        )
        updated = versions.select(live_versions.columns).unionByName(
            live_versions.filter(~history.is_open())
        )
        self._store(txn, updated, run_time_of(days[-1]), in_place_of=partitions)

    def _store(
        self,
        txn: WriteTransaction,
        versions: DataFrame,
        run_time: datetime,
        in_place_of: list[str] | None,
        closed: str = CLOSED,
    ) -> None:
        live_partition = (
            LIVE
            if self.policy.close_missing
            else day_of("effective_from").cast("string")
        )
        partition_expr = F.when(
            F.col("effective_to") >= timestamp_literal(run_time), live_partition
        ).otherwise(closed)
        txn.replace(self.name, versions, by=partition_expr, labels=in_place_of)
        txn.set_mark(self._mark, run_time.isoformat())


def _closed_partition_name(run_time: datetime) -> str:
    return f"{CLOSED}-{run_time:%Y%m%dT%H%M%S%f}"


def last_run(snapshot: Snapshot) -> datetime:
    """Return the latest run time across the three feeds' history tables."""
    return max(HistoryTable(feed).last_run(snapshot) for feed in FEEDS)
