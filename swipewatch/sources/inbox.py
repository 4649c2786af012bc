"""Inbox readers: one row per incoming file with its name, feed date, arrival time and content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.clock import day_of
from swipewatch.schemas import FEEDS, INBOX, TIME, Feed

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def infer_feed_name() -> Column:
    """Infer the feed name from the ``file_name`` prefix, or null for unrecognized files."""
    file_name = F.col("file_name")
    return F.coalesce(
        *[F.when(file_name.startswith(feed.prefix), feed.name) for feed in FEEDS]
    )


def classify_feed_files(files: DataFrame) -> DataFrame:
    """Add the feed name as a ``feed`` column and filter out unrecognized files."""
    return files.withColumn("feed", infer_feed_name()).dropna(subset=["feed"])


def get_files_for_feed(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the name, feed date and content of the given feed's files."""
    feed_files = files.filter(F.col("file_name").startswith(feed.prefix))
    return feed_files.select("file_name", "feed_date", "content")


def read_drop_folder(
    spark: SparkSession, folder: str, date_format: str = "yyyyMMdd"
) -> DataFrame:
    """Read a drop folder as an inbox. The first eight digits of a file name are its feed date."""
    return _to_inbox_schema(spark.read.format("binaryFile").load(folder), date_format)


def watch_drop_folder(
    spark: SparkSession, folder: str, date_format: str = "yyyyMMdd"
) -> DataFrame:
    """Read a drop folder as a streaming inbox that emits each file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_inbox_schema(reader.load(folder), date_format)


def _to_inbox_schema(files: DataFrame, date_format: str) -> DataFrame:
    """Convert ``binaryFile`` rows to the inbox schema.

    Name and arrival time come from file metadata, so filters on them prune files before reading.
    """
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    arrived_at = F.col("_metadata.file_modification_time").cast(TIME)
    error_message = F.concat(
        F.lit(f"no {date_format} day in the feed file name "), "file_name"
    )
    feed_date = F.coalesce(
        F.try_to_date(F.regexp_extract("file_name", r"\d{8}", 0), date_format),
        F.when(infer_feed_name().isNull(), day_of("arrived_at")),
        F.raise_error(error_message),
    )
    files_with_metadata = files.withColumns(
        {"file_name": file_name, "arrived_at": arrived_at}
    )
    return files_with_metadata.withColumn("feed_date", feed_date).select(INBOX.names)
