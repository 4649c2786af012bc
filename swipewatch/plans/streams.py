"""Streaming jobs. Each processes all available input, stops, and returns its output table.

When restarted on the same warehouse, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.fraud.places import get_latest_cities
from swipewatch.fraud.report import read_report
from swipewatch.operators.history import MergePolicy
from swipewatch.plans.history import with_end_as_text
from swipewatch.plans.inbox import open_job
from swipewatch.schemas import TERMINALS
from swipewatch.session import materialize
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse
from swipewatch.streaming import inbox, sink, snapshots, transactions


def _keep(
    table: str, handler: sink.BatchHandler, tables: SourceTables, root: str | None
) -> DataFrame:
    """Process all available transactions and return the table that ``handler`` maintains."""
    warehouse = Warehouse(tables.spark, root)
    return sink.process_available(
        tables.stream("card_transactions"), warehouse, table, handler
    ).read(table)


def stream_transaction_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate transactions, dropping exact duplicates and resends but keeping corrections."""
    tables = SourceTables(spark, data_dir)
    return _keep(
        transactions.DISTINCT_TRANSACTIONS, transactions.pass_on_once, tables, root
    )


def stream_document_screening(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Screen incoming transactions against that day's blacklist and the cardholders' documents."""
    tables = SourceTables(spark, data_dir)
    handler = transactions.make_document_screening_handler(
        tables.blacklist, tables.bank
    )
    return _keep(transactions.DOCUMENT_ALERTS, handler, tables, root)


def stream_city_hop_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain one alert per card used in two cities within an hour, updating it on late data."""
    tables = SourceTables(spark, data_dir)
    cities = materialize(get_latest_cities(tables.terminals), "cities")
    handler = partial(transactions.alert_city_hops, cities=cities)
    return _keep(transactions.CITY_HOP_ALERTS, handler, tables, root)


def stream_probing_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain amount-probing alerts, including for attempts that span micro-batches."""
    tables = SourceTables(spark, data_dir)
    return _keep(transactions.PROBING_ALERTS, transactions.alert_probing, tables, root)


def stream_terminal_reject_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect bursts of rejected transactions per terminal in 20-minute sliding windows."""
    tables = SourceTables(spark, data_dir)
    return _keep(
        transactions.REJECT_WINDOWS, transactions.watch_rejections, tables, root
    )


def stream_card_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize transactions by card, merging late data into existing sessions."""
    tables = SourceTables(spark, data_dir)
    return _keep(transactions.CARD_SESSIONS, transactions.extend_sessions, tables, root)


def stream_terminal_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    totals: str | None = None,
) -> DataFrame:
    """Maintain the terminal history from a snapshot stream, with null-safe change detection.

    ``totals`` is the path to the senders' control totals (``n_rows`` per ``feed_date``). A day is
    applied once it reaches its expected row count. If omitted, the counts come from the source's
    current contents, and a day is reapplied if more rows arrive later.
    """
    tables = SourceTables(spark, data_dir)
    history = HistoryTable(
        TERMINALS, MergePolicy(null_is_change=True), "history_streamed"
    )
    control_totals = (
        spark.read.parquet(totals)
        if totals
        else snapshots.compute_control_totals(tables.terminals)
    )
    handler = partial(
        snapshots.apply_complete_days, history=history, expected=control_totals
    )
    stream = tables.stream("terminal_snapshots")
    snapshot = sink.process_available(
        stream, Warehouse(spark, root), history.name, handler
    )
    return with_end_as_text(history.read(snapshot))


def stream_inbox_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the rows of each incoming feed file exactly once, and archive the file."""
    files = SourceTables(spark, data_dir).stream("inbox_files")
    snapshot = sink.process_available(
        files, Warehouse(spark, root), "landing", inbox.land_files
    )
    return inbox.build_landing_report(snapshot)


def stream_inbox_fraud_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily job on inbox files in arrival order and return the fraud report."""
    tables = SourceTables(spark, data_dir)
    job = open_job(tables, root, quarantine=True)
    file_arrivals = inbox.stream_file_arrivals(tables.inbox, job.warehouse)
    fetch_content = partial(inbox.with_content, inbox=tables.inbox)
    inbox.start_daily_job(
        file_arrivals, job, lambda: tables.inbox, fetch=fetch_content
    ).awaitTermination()
    return read_report(job.warehouse.snapshot())
