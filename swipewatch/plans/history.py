"""Jobs that capture feed changes and build, query and repair the SCD2 history tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.clock import timestamp_literal, run_time_of, format_timestamp
from swipewatch.operators import changes, history
from swipewatch.operators.joins import feed_days, union_all
from swipewatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from swipewatch.session import run_concurrently
from swipewatch.sources.tables import SourceTables
from swipewatch.storage import upserts
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse


def with_end_as_text(versions: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string, as tools like pandas cannot represent the year 2999."""
    return versions.withColumn("effective_to", format_timestamp(F.col("effective_to")))


def _extend_history(
    warehouse: Warehouse, table: HistoryTable, deliveries: DataFrame
) -> DataFrame:
    with warehouse.change() as txn:
        table.apply_days(txn, deliveries)
    return with_end_as_text(table.read(warehouse.snapshot()))


def _get_first_feed_date(deliveries: DataFrame) -> date | None:
    return deliveries.agg(F.min("feed_date")).first()[0]


def terminal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first snapshot's new, changed and deleted terminals relative to stored history."""
    tables = SourceTables(spark, data_dir)
    day = _get_first_feed_date(tables.terminals)
    batch = tables.terminals.where(F.col("feed_date") == day)
    current = (
        history.get_rows_as_of(tables.terminal_history, run_time_of(day))
        if day
        else batch
    )
    return changes.capture_changes(batch, current, TERMINALS)


def blacklist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily change log of blacklist additions, removals and date changes."""
    blacklist = SourceTables(spark, data_dir).blacklist
    change_log = changes.build_change_log(blacklist, BLACKLIST, feed_days(blacklist))
    date_cols = [
        F.col(f"{side}.passport_date").alias(f"{side}_date") for side in ("old", "new")
    ]
    return change_log.select("feed_date", "passport", "change_type", *date_cols)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes in redelivered transactions."""
    return changes.get_field_changes(
        SourceTables(spark, data_dir).transactions, TRANSACTIONS
    )


def terminal_history_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD2 terminal history from the daily snapshots."""
    table = HistoryTable(TERMINALS)
    return _extend_history(
        Warehouse(spark, root), table, SourceTables(spark, data_dir).terminals
    )


def blacklist_history_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD2 blacklist history, including removed and re-added entries."""
    table = HistoryTable(BLACKLIST)
    return _extend_history(
        Warehouse(spark, root), table, SourceTables(spark, data_dir).blacklist
    )


def blacklist_history_tombstones(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a blacklist history that records each removal as a tombstone version."""
    table = HistoryTable(
        BLACKLIST, history.MergePolicy(tombstones=True), "history_with_removals"
    )
    return _extend_history(
        Warehouse(spark, root), table, SourceTables(spark, data_dir).blacklist
    )


def transaction_history_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the transaction history for the fraud rules, treating each delivery as a snapshot."""
    table = HistoryTable(TRANSACTIONS)
    return _extend_history(
        Warehouse(spark, root), table, SourceTables(spark, data_dir).transactions
    )


def transaction_history_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a transaction history from incremental loads; only corrections close a version."""
    table = HistoryTable(
        TRANSACTIONS, history.INCREMENTAL_POLICY, "history_of_corrections"
    )
    return _extend_history(
        Warehouse(spark, root), table, SourceTables(spark, data_dir).transactions
    )


def warehouse_feed_views(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    feed: str | None = None,
    day: date | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Return the daily new, changed and deleted rows and the current rows of all three feeds.

    The history tables are updated first. ``feed`` selects a single feed, ``day`` limits the
    changes to that day, and ``at`` sets the as-of timestamp for the current rows.
    """
    warehouse = Warehouse(spark, root)
    feeds = SourceTables(spark, data_dir).feeds
    selected = {
        HistoryTable(spec): df
        for spec, df in feeds.items()
        if feed in (None, spec.name)
    }
    if not selected:
        raise ValueError(f"there is no feed {feed!r}")
    with warehouse.change() as txn:
        run_concurrently(
            spark,
            [partial(table.apply_days, txn, df) for table, df in selected.items()],
        )
    snapshot = warehouse.snapshot()

    def build_views(table: HistoryTable) -> DataFrame:
        last_day = F.date_sub(
            timestamp_literal(at or table.last_run(snapshot)).cast("date"), 1
        )
        current = table.current(snapshot, at).withColumn("feed_date", last_day)
        df = union_all([table.changes(snapshot, day), current]).fillna(
            {"change_type": "current"}
        )
        label_cols = [
            F.lit(table.feed.name).alias("feed"),
            F.col("change_type").alias("view_name"),
        ]
        return df.select(*label_cols, "feed_date", *table.feed.columns)

    return union_all(map(build_views, selected))


def terminal_history_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the first terminal snapshot into a stored copy of the existing history."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    table = _copy_terminal_history(warehouse, tables)
    if day := _get_first_feed_date(tables.terminals):
        with warehouse.change() as txn:
            snapshot = tables.terminals.where(F.col("feed_date") == day)
            table.merge_snapshot(txn, snapshot, run_time_of(day))
    return with_end_as_text(table.read(warehouse.snapshot()))


def _copy_terminal_history(warehouse: Warehouse, tables: SourceTables) -> HistoryTable:
    table = HistoryTable(TERMINALS)
    with warehouse.change() as txn:
        table.adopt(txn, tables.terminal_history)
    return table


def transactions_latest_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest row per transaction in two batches: earlier days, then the last day."""
    deliveries = SourceTables(spark, data_dir).transactions
    warehouse = Warehouse(spark, root)
    days = feed_days(deliveries)
    for batch_days in (days[:-1], days[-1:]):
        with warehouse.change() as txn:
            upserts.upsert_transactions(txn, deliveries, batch_days)
    return upserts.read_latest_transactions(warehouse.snapshot())


def terminals_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2023, 10, 1, 0, 8, 32)
) -> DataFrame:
    """Return the terminals as of ``at`` from the stored history."""
    return history.get_rows_as_of(SourceTables(spark, data_dir).terminal_history, at)


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals whose stored history was corrupted by failed or repeated runs."""
    return history.find_integrity_violations(
        SourceTables(spark, data_dir).terminal_history, TERMINALS
    )


def history_rollback(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    at: datetime = datetime(2023, 12, 31, 23, 59, 59),
) -> DataFrame:
    """Roll back the terminal history to a restore point so later days can be reprocessed."""
    warehouse = Warehouse(spark, root)
    table = _copy_terminal_history(warehouse, SourceTables(spark, data_dir))
    with warehouse.change() as txn:
        table.roll_back(txn, at)
    return with_end_as_text(table.read(warehouse.snapshot()))


def history_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact terminal history by merging adjacent or overlapping versions with equal values."""
    compacted = history.compact_history(
        SourceTables(spark, data_dir).terminal_history, TERMINALS
    )
    return with_end_as_text(
        Warehouse(spark, root).store("terminals_history_compact", compacted)
    )


def history_late_day_repair(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    day: date = date(2024, 3, 7),
) -> DataFrame:
    """Backfill a late terminal snapshot into a history built without it and return the diff."""
    snapshots = SourceTables(spark, data_dir).terminals
    warehouse = Warehouse(spark, root)
    table = HistoryTable(TERMINALS)
    with warehouse.change() as txn:
        table.apply_days(txn, snapshots.where(F.col("feed_date") != day))
    before_repair = table.read(warehouse.snapshot())
    with warehouse.change() as txn:
        table.insert_day(txn, snapshots, day)
    return with_end_as_text(
        changes.compare_tables(before_repair, table.read(warehouse.snapshot()))
    )
