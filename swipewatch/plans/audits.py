"""Jobs that audit the volume and data quality of warehouse inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import quality
from swipewatch.ingest.daily import CONSUMED_TABLE
from swipewatch.ingest.facts import fact_table
from swipewatch.operators.joins import union_all
from swipewatch.plans import inbox
from swipewatch.schemas import FEEDS, Feed
from swipewatch.session import run_concurrently
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.history_table import HistoryTable, last_run
from swipewatch.storage.warehouse import Warehouse


def load_audit_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write loaded, new, changed and deleted row counts per day and feed."""
    feeds = SourceTables(spark, data_dir).feeds.items()
    counts = run_concurrently(
        spark, [partial(quality.load_counts, df, feed) for feed, df in feeds]
    )
    return Warehouse(spark, root).store("load_audit", union_all(counts))


def audit_row_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count fact rows, new, changed and deleted keys, and versions per feed for the last load.

    If the warehouse has not ingested any files yet, the earliest day in the inbox is loaded first.
    """
    warehouse = Warehouse(spark, root)
    if CONSUMED_TABLE not in warehouse.snapshot().tables():
        inbox.daily_fraud_run(spark, data_dir, warehouse.root)
    snapshot = warehouse.snapshot()

    def compute_feed_counts(feed: Feed) -> DataFrame:
        facts = snapshot.read(fact_table(feed), schema=feed.fact_schema)
        return quality.compute_run_counts(
            facts, HistoryTable(feed).read(snapshot), feed, last_run(snapshot)
        )

    return union_all(map(compute_feed_counts, FEEDS))


def transaction_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily transaction batch for volume, nulls, duplicates and late arrivals."""
    return quality.profile_deliveries(SourceTables(spark, data_dir).transactions)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in feeds and master data that can fan out versions and hits."""
    tables = SourceTables(spark, data_dir)
    keys = {
        "card_transactions": F.col("transaction_id"),
        "blacklist_snapshots": F.col("passport"),
        "terminal_snapshots": F.col("terminal_id"),
        "bank_clients": F.col("client_id"),
        "bank_accounts": F.col("account"),
        "bank_cards": F.rtrim("card_num"),
    }
    return union_all(
        quality.find_invalid_keys(name, tables.read(name), keys[name]) for name in keys
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys that make the rules skip transactions, cards and accounts."""
    tables = SourceTables(spark, data_dir)
    return quality.find_orphaned_foreign_keys(
        tables.transactions, tables.terminals, tables.bank
    )
