"""Micro-batch handlers for streaming ingestion of inbox files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions.clock import day_of
from swipewatch.ingest import staging
from swipewatch.ingest.daily import InboxJob
from swipewatch.ingest.late import load_late_drops
from swipewatch.ingest.ledger import archive_name, read_received_files
from swipewatch.operators.joins import feed_days, union_all
from swipewatch.schemas import FEEDS, INBOX, TEXT, Feed, build_schema
from swipewatch.session import run_concurrently
from swipewatch.sources.inbox import classify_feed_files
from swipewatch.storage.folders import Folder
from swipewatch.storage.warehouse import WriteTransaction, Snapshot, Warehouse
from swipewatch.streaming import sink

LANDED_FILES = "landed_files_archive"
UNREADABLE_FILES = "unreadable_files"


def landing_table(feed: Feed) -> str:
    """Return the name of the landing table for a feed's raw rows."""
    return f"{feed.name}_landed"


def land_files(change: WriteTransaction, batch: DataFrame) -> None:
    """Append raw rows from new feed files, then archive readable files and quarantine the rest."""
    unprocessed_df = classify_feed_files(batch).join(
        _read_consumed_files(change), "file_name", "left_anti"
    )
    files_df = unprocessed_df.select(INBOX.names)
    tables = {feed: landing_table(feed) for feed in FEEDS}
    run_concurrently(
        change.spark,
        [partial(staging.land, change, files_df, *target) for target in tables.items()],
    )

    error_tables = [
        staging.unreadable_table(table)
        for feed, table in tables.items()
        if feed.is_workbook
    ]
    unreadable_df = union_all(map(change.read, error_tables)).select("file_name")
    readable_df = files_df.join(unreadable_df, "file_name", "left_anti")
    archived_df = readable_df.withColumn("archive_name", archive_name())
    run_concurrently(
        change.spark,
        [
            lambda: change.append(LANDED_FILES, archived_df),
            lambda: change.append(
                UNREADABLE_FILES, files_df.join(unreadable_df, "file_name")
            ),
        ],
    )


def _read_consumed_files(snapshot: Snapshot) -> DataFrame:
    tables = {"landed": LANDED_FILES, "unreadable": UNREADABLE_FILES}
    return union_all(
        classify_feed_files(snapshot.read(table, schema=INBOX)).select(
            "file_name", "feed_date", "feed", F.lit(status).alias("status")
        )
        for status, table in tables.items()
    )


def build_landing_report(snapshot: Snapshot) -> DataFrame:
    """Return each consumed file's status, landed row count and distinct key count."""

    def read_landed_keys(feed: Feed) -> DataFrame:
        schema = build_schema(file_name=TEXT, **{feed.key: TEXT})
        return snapshot.read(landing_table(feed), schema=schema).toDF(
            "file_name", "key"
        )

    keys_df = union_all(map(read_landed_keys, FEEDS))
    counts_df = keys_df.groupBy("file_name").agg(
        F.count("*").alias("n_rows"), F.count_distinct("key").alias("n_keys")
    )
    return _read_consumed_files(snapshot).join(counts_df, "file_name", "left").fillna(0)


def stream_file_arrivals(inbox: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stream an inbox table's file metadata in order, one micro-batch per arrival date.

    Tables are unordered, so new entries are first appended to an arrival log in the warehouse.
    """
    spark = warehouse.spark
    log_path = f"{warehouse.root}/_arrivals"
    metadata_df = inbox.drop("content")
    Folder(spark, log_path).create()
    logged_df = spark.read.schema(metadata_df.schema).parquet(log_path)
    new_df = metadata_df.join(logged_df, metadata_df.columns, "left_anti")
    for (day,) in sorted(new_df.select(day_of("arrived_at")).distinct().collect()):
        new_df.filter(day_of("arrived_at") == day).repartition(1).write.mode(
            "append"
        ).parquet(log_path)
    return (
        spark.readStream.schema(metadata_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(log_path)
    )


def with_content(notices: DataFrame, inbox: DataFrame) -> DataFrame:
    """Return the inbox files listed in ``notices``, reading only the relevant feed dates."""
    pruned_df = inbox.filter(F.col("feed_date").isin(feed_days(notices)))
    return pruned_df.join(notices, notices.columns, "left_semi")


def start_daily_job(
    file_stream: DataFrame,
    job: InboxJob,
    list_expected_files: Callable[[], DataFrame],
    trigger_interval: str | None = None,
    fetch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Run the daily job on a file stream, processing a day once it and all prior days are complete.

    ``list_expected_files`` returns the ``file_name`` and ``feed_date`` of every expected file;
    others are loaded as late arrivals. ``fetch`` loads the files if the stream has only metadata.
    Duplicate files and already processed days are ignored, so a batch is safe to replay.
    """

    def process_complete_days(batch: DataFrame, _: int) -> None:
        job.receive(fetch(batch))
        load_late_drops(job)
        job.run_pending(
            through=_get_last_complete_day(
                list_expected_files(), job.warehouse.snapshot()
            )
        )

    return sink.start_batch_stream(
        file_stream, job.warehouse, "daily_job", process_complete_days, trigger_interval
    )


def _get_last_complete_day(expected_files_df: DataFrame, snapshot: Snapshot) -> date:
    """Return the last date through which all expected files have been received."""
    received_df = read_received_files(snapshot).select(
        "file_name", F.lit(True).alias("received")
    )
    first_missing, last_expected = (
        classify_feed_files(expected_files_df)
        .join(received_df, "file_name", "left")
        .agg(
            F.min(F.when(F.isnull("received"), F.col("feed_date"))), F.max("feed_date")
        )
        .first()
    )
    return (
        first_missing - timedelta(days=1)
        if first_missing
        else last_expected or date.min
    )
