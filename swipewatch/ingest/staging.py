"""Staging tables, which hold feed rows as raw strings, exactly as received."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.schemas import DAY, FEEDS, TEXT, TIME, Feed, build_schema
from swipewatch.session import run_concurrently
from swipewatch.sources.delimited import read_delimited
from swipewatch.sources.inbox import get_files_for_feed
from swipewatch.sources.workbook import read_workbooks
from swipewatch.storage.warehouse import WriteTransaction

_FILE_LIST_SCHEMA = build_schema(file_name=TEXT, feed_date=DAY)


def staging_table(feed: Feed) -> str:
    """Return the name of the table that holds a feed's most recently staged rows."""
    return f"{feed.name}_staged"


def unreadable_table(table: str) -> str:
    """Return the name of the table that lists the unreadable workbooks for ``table``."""
    return f"{table}_unreadable"


def decode(files: DataFrame, feed: Feed) -> DataFrame:
    """Decode a feed's inbox files into rows, with ``file_name`` and ``feed_date`` columns.

    Delimited files add an ``extra_fields`` column. Workbooks add ``readable``, which is false on
    the single placeholder row emitted for a workbook that cannot be opened.
    """
    feed_files = get_files_for_feed(files, feed)
    if not feed.is_workbook:
        return read_delimited(feed_files, feed.columns)
    date_columns = [name for name, data_type in feed.types.items() if data_type == TIME]
    return read_workbooks(feed_files, feed.columns, date_columns)


def land(
    change: WriteTransaction, files: DataFrame, feed: Feed, table: str
) -> DataFrame:
    """Append a feed's rows to ``table`` and record unreadable workbooks in a separate table.

    Returns the output of ``decode``, read back from storage so that files are decoded only once.
    """
    decoded = decode(files, feed)
    if not feed.is_workbook:
        return change.append(table, decoded).rows
    temp_table = f"{table}_decoded"
    partition = F.when(F.col("readable"), "rows").otherwise("faults")
    write_result = change.append(temp_table, decoded, by=partition)
    change.move("rows", temp_table, table, decoded.drop("readable").schema)
    change.move("faults", temp_table, unreadable_table(table), _FILE_LIST_SCHEMA)
    change.drop(temp_table)
    return write_result.rows


def clear(change: WriteTransaction, feed: Feed) -> None:
    """Drop a feed's staging table and its table of unreadable workbooks."""
    change.drop(staging_table(feed))
    change.drop(unreadable_table(staging_table(feed)))


def stage(change: WriteTransaction, files: DataFrame, feed: Feed) -> DataFrame:
    """Overwrite a feed's staging table and return the decoded rows. See ``land``."""
    clear(change, feed)
    return land(change, files, feed, staging_table(feed))


def stage_all(change: WriteTransaction, files: DataFrame) -> dict[Feed, DataFrame]:
    """Stage all three feeds concurrently."""
    tasks = [partial(stage, change, files, feed) for feed in FEEDS]
    return dict(zip(FEEDS, run_concurrently(change.spark, tasks), strict=True))
