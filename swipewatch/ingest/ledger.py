"""Warehouse tables for received files, and metadata that tracks which days are loaded.

The inbox and the archive are partitioned by day. A rolled-back day stays in the archive and is
reloaded from there.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.clock import run_time_of
from swipewatch.schemas import COUNT, DAY, INBOX, TEXT, build_schema
from swipewatch.sources.inbox import infer_feed_name
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

INBOX_TABLE = "inbox"
ARCHIVE_TABLE = "archive"
CONSUMED_TABLE = "consumed_files"
UNRECOGNIZED_LABEL = "stray"

_CONSUMED_SCHEMA = build_schema(
    file_name=TEXT, feed_date=DAY, archive_name=TEXT, n_rows=COUNT, n_bad=COUNT
)
_LAST_DAY_KEY = "inbox.last_day"
_RUN_TIMES_KEY = "inbox.run_times"


def get_partition_labels(days: Iterable[date]) -> list[str]:
    """Return the partition labels for the given days."""
    return [day.isoformat() for day in days]


def list_feed_days(snapshot: Snapshot, table: str) -> list[date]:
    """Return the days that have feed files in the inbox or archive table, in ascending order."""
    return [
        date.fromisoformat(label)
        for label in snapshot.labels(table)
        if label != UNRECOGNIZED_LABEL
    ]


def last_day(snapshot: Snapshot) -> date:
    """Return the last loaded day, or ``date.min`` if there is none."""
    return date.fromisoformat(snapshot.mark(_LAST_DAY_KEY, date.min.isoformat()))


def set_last_day(change: WriteTransaction, day: date) -> None:
    """Set the high-water mark: the day up to which files count as loaded."""
    change.set_mark(_LAST_DAY_KEY, day.isoformat())


def list_loaded_days(snapshot: Snapshot) -> list[date]:
    """Return the days loaded into the history tables, in ascending order."""
    return [
        day
        for day in list_feed_days(snapshot, ARCHIVE_TABLE)
        if day <= last_day(snapshot)
    ]


def was_loaded(snapshot: Snapshot, day: date) -> bool:
    """Return whether a day has ever been loaded."""
    return day.isoformat() in snapshot.mark(_RUN_TIMES_KEY, {})


def get_run_time(snapshot: Snapshot, day: date) -> datetime:
    """Return a day's last recorded run time, defaulting to the following midnight."""
    recorded = snapshot.mark(_RUN_TIMES_KEY, {}).get(day.isoformat())
    return datetime.fromisoformat(recorded) if recorded else run_time_of(day)


def record_run(change: WriteTransaction, day: date, run_time: datetime) -> None:
    """Record a day's run time and mark it as the last loaded day."""
    change.set_mark(
        _RUN_TIMES_KEY,
        {**change.mark(_RUN_TIMES_KEY, {}), day.isoformat(): run_time.isoformat()},
    )
    set_last_day(change, day)


def archive_name() -> Column:
    """Return the archive path for ``file_name``."""
    return F.concat(F.lit("archive/"), "file_name", F.lit(".backup"))


def read_consumed_files(snapshot: Snapshot) -> DataFrame:
    """Read the list of loaded files with their row counts."""
    return snapshot.read(CONSUMED_TABLE, schema=_CONSUMED_SCHEMA)


def read_received_files(snapshot: Snapshot) -> DataFrame:
    """Read all pending and archived files."""
    pending, archived = (
        snapshot.read(table, schema=INBOX) for table in (INBOX_TABLE, ARCHIVE_TABLE)
    )
    return pending.union(archived)


def upsert_inbox_files(change: WriteTransaction, files: DataFrame) -> None:
    """Upsert files into the inbox, keyed by file name."""
    partition = F.when(infer_feed_name().isNull(), UNRECOGNIZED_LABEL).otherwise(
        F.col("feed_date").cast("string")
    )
    affected_labels = change.labels_holding(
        INBOX_TABLE, files.select("file_name"), partition
    )
    unchanged = change.read(INBOX_TABLE, affected_labels, INBOX).join(
        files, "file_name", "left_anti"
    )
    change.replace(
        INBOX_TABLE, unchanged.unionByName(files), by=partition, labels=affected_labels
    )


def read_day_files(snapshot: Snapshot, day: date) -> DataFrame:
    """Read a day's pending and archived files, preferring the pending file when names match."""
    pending = snapshot.read(INBOX_TABLE, get_partition_labels([day]), INBOX)
    archived = snapshot.read(ARCHIVE_TABLE, get_partition_labels([day]), INBOX)
    return pending.union(archived.join(pending, "file_name", "left_anti"))


def archive_day(change: WriteTransaction, day: date) -> None:
    """Archive a day's files. Data is copied only when merging into an existing partition."""
    label = day.isoformat()
    if label in change.labels(INBOX_TABLE) and label in change.labels(ARCHIVE_TABLE):
        change.replace(
            ARCHIVE_TABLE, read_day_files(change, day), by=label, labels=[label]
        )
        change.drop(INBOX_TABLE, [label])
    change.move(label, INBOX_TABLE, ARCHIVE_TABLE, INBOX)
