"""Jobs for bank master data replication and customer link analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analytics import clients, quality
from swipewatch.schemas import BANK_TABLES
from swipewatch.sources.tables import SourceTables
from swipewatch.storage import replicas, upserts
from swipewatch.storage.warehouse import Warehouse


def replicate_bank_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replicate clients, accounts and cards with fixed schemas, and profile the replica columns."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    raw_tables = {
        name: spark.read.parquet(tables.location(name)) for name in BANK_TABLES
    }
    replicas.copy_bank_tables(warehouse, raw_tables)
    return quality.profile_columns({name: warehouse.read(name) for name in BANK_TABLES})


def bank_clients_incremental_sync(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    at: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Upsert rows changed since the last sync time ``at`` into the client replica.

    If the replica does not exist, it is first initialized from the rows changed before ``at``.
    """
    source = SourceTables(spark, data_dir).clients
    warehouse = Warehouse(spark, root)
    is_recent = upserts.changed_since(at)
    with warehouse.change() as txn:
        upserts.init_client_replica(txn, source.filter(~is_recent))
    with warehouse.change() as txn:
        upserts.sync_clients(txn, source.filter(is_recent))
    return warehouse.read(upserts.CLIENT_REPLICA)


def near_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client id pairs that likely belong to one person and could allow blacklist evasion."""
    return clients.near_duplicates(SourceTables(spark, data_dir).clients)


def linked_client_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared passports, phones or accounts."""
    tables = SourceTables(spark, data_dir)
    return clients.find_client_rings(tables.clients, tables.accounts, tables.blacklist)


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops to the nearest blacklisted customer via shared passports, phones or accounts."""
    tables = SourceTables(spark, data_dir)
    return clients.compute_blacklist_distance(
        tables.clients, tables.accounts, tables.blacklist
    )
