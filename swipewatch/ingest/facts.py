"""Typed fact tables, and quarantine tables for invalid rows. Both are partitioned by day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.ingest import staging, validation
from swipewatch.operators.joins import feed_days, union_all
from swipewatch.schemas import FEEDS, Feed
from swipewatch.session import run_concurrently
from swipewatch.sources.inbox import get_files_for_feed
from swipewatch.storage.warehouse import WriteTransaction, Snapshot


def fact_table(feed: Feed) -> str:
    """Return the name of the table that holds a feed's valid rows."""
    return f"{feed.name}_facts"


def quarantine_table(feed: Feed) -> str:
    """Return the name of the table that holds a feed's invalid rows."""
    return f"{feed.name}_quarantine"


def store_facts(
    change: WriteTransaction, decoded: DataFrame, feed: Feed, days: Collection[date]
) -> None:
    """Overwrite the fact table's partitions for ``days`` with the valid rows."""
    _replace_days(
        change, fact_table(feed), validation.get_valid_rows(decoded, feed), days
    )


def store_quarantine(
    change: WriteTransaction, decoded: DataFrame, feed: Feed, days: Collection[date]
) -> None:
    """Overwrite the quarantine table's partitions for ``days`` with the invalid rows."""
    _replace_days(
        change, quarantine_table(feed), validation.get_invalid_rows(decoded, feed), days
    )


def load_facts(change: WriteTransaction, files: DataFrame, feed: Feed) -> None:
    """Stage and load a feed's files. Days with no input files are left unchanged."""
    feed_files = get_files_for_feed(files, feed)
    decoded, days = run_concurrently(
        change.spark,
        [
            lambda: staging.stage(change, feed_files, feed),
            lambda: feed_days(feed_files),
        ],
    )
    run_concurrently(
        change.spark,
        [
            lambda: store_facts(change, decoded, feed, days),
            lambda: store_quarantine(change, decoded, feed, days),
        ],
    )


def add_late_rows(change: WriteTransaction, decoded: DataFrame, feed: Feed) -> None:
    """Append late-arriving rows for already loaded days to the fact and quarantine tables."""
    change.append(
        fact_table(feed),
        validation.get_valid_rows(decoded, feed),
        by=F.col("feed_date"),
    )
    change.append(
        quarantine_table(feed),
        validation.get_invalid_rows(decoded, feed),
        by=F.col("feed_date"),
    )


def retain_only_day(change: WriteTransaction, day: date) -> None:
    """Keep only ``day`` in the fact tables.

    Other days move to the earlier-facts tables, where they remain available for history rebuilds.
    """
    for feed in FEEDS:
        for label in change.labels(fact_table(feed)):
            change.move(
                label, fact_table(feed), _earlier_facts_table(feed), feed.fact_schema
            )
        change.move(
            day.isoformat(),
            _earlier_facts_table(feed),
            fact_table(feed),
            feed.fact_schema,
        )


def read_day_facts(snapshot: Snapshot, feed: Feed, day: date) -> DataFrame:
    """Read a loaded day's facts from the current and earlier fact tables."""
    tables = [fact_table(feed), _earlier_facts_table(feed)]
    return union_all(
        snapshot.read(table, [day.isoformat()], feed.fact_schema) for table in tables
    )


def drop_days(change: WriteTransaction, days: Collection[date]) -> None:
    """Drop the fact and quarantine partitions for the given days."""
    for feed in FEEDS:
        for table in (
            fact_table(feed),
            _earlier_facts_table(feed),
            quarantine_table(feed),
        ):
            change.drop(table, [day.isoformat() for day in days])


def _earlier_facts_table(feed: Feed) -> str:
    return f"{feed.name}_earlier_facts"


def _replace_days(
    change: WriteTransaction, table: str, df: DataFrame, days: Collection[date]
) -> None:
    change.replace(
        table, df, by=F.col("feed_date"), labels=[day.isoformat() for day in days]
    )
