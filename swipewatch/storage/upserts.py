"""Incrementally upserted tables that hold the latest record per key."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from swipewatch.functions.clock import epoch_micros, timestamp_literal
from swipewatch.operators.dedup import deduplicate_by_key
from swipewatch.operators.joins import union_all
from swipewatch.schemas import CLIENTS, DAY, TEXT, TRANSACTIONS, build_schema
from swipewatch.session import run_concurrently, materialize
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

LATEST_TRANSACTIONS = "transactions_latest"
TRANSACTIONS_WITHOUT_ID = "transactions_without_id"
CLIENT_REPLICA = "bank_clients_synced"

_LATEST_SCHEMA = build_schema(
    **TRANSACTIONS.types, feed_date=DAY, first_feed_date=DAY, feed_dates=ArrayType(DAY)
)
_REPLICA_SCHEMA = StructType([*CLIENTS, *build_schema(sync_action=TEXT)])


def upsert_transactions(
    txn: WriteTransaction, source_df: DataFrame, feed_dates: Iterable[date]
) -> None:
    """Upsert the rows for ``feed_dates`` into the latest transactions table.

    Dates may arrive out of order or be redelivered with additional rows; unchanged dates are
    detected by checksum and skipped. The table is partitioned by first feed date, and only
    partitions containing an incoming ID are rewritten. Rows with a null ID are quarantined in a
    separate table.
    """
    checksums_key = f"{LATEST_TRANSACTIONS}.checksums"
    key = TRANSACTIONS.key
    date_col = F.col("feed_date")
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")).cast(
        "string"
    )
    by_date = source_df.filter(date_col.isin(list(feed_dates))).groupBy(
        date_col.cast("string")
    )
    stored_checksums = txn.mark(checksums_key, {})
    new_checksums = dict(by_date.agg(checksum).collect())
    changed_dates = [
        day for day in new_checksums if new_checksums[day] != stored_checksums.get(day)
    ]
    if not changed_dates:
        return

    incoming_df = source_df.filter(
        date_col.isin([date.fromisoformat(day) for day in changed_dates])
    )
    partition_col = F.col("first_feed_date")
    affected_partitions = txn.labels_holding(
        LATEST_TRANSACTIONS, incoming_df.select(key), partition_col
    )
    existing_df = txn.read(LATEST_TRANSACTIONS, affected_partitions, _LATEST_SCHEMA)
    # Collect distinct dates so the array stays bounded no matter how often an ID is repeated.
    all_dates = F.array_union(
        F.collect_set(date_col), F.coalesce(F.max("feed_dates"), F.array())
    )
    latest_df = deduplicate_by_key(
        union_all([existing_df, incoming_df.dropna(subset=[key])]),
        [key],
        [*TRANSACTIONS.values, "feed_date"],
        highest=F.unix_date(date_col),
        measures=[
            F.array_min(all_dates).alias("first_feed_date"),
            all_dates.alias("feed_dates"),
        ],
    )
    quarantined_df = txn.read(
        TRANSACTIONS_WITHOUT_ID, changed_dates, incoming_df.schema
    )
    null_id_df = incoming_df.filter(F.isnull(key)).exceptAll(quarantined_df)
    run_concurrently(
        txn.spark,
        [
            lambda: txn.replace(
                LATEST_TRANSACTIONS,
                latest_df,
                by=partition_col,
                labels=affected_partitions,
            ),
            lambda: txn.append(TRANSACTIONS_WITHOUT_ID, null_id_df, by=date_col),
        ],
    )
    txn.set_mark(checksums_key, stored_checksums | new_checksums)


def read_latest_transactions(snapshot: Snapshot) -> DataFrame:
    """Return the latest record for each transaction, with its count of distinct feed dates."""
    latest_df = snapshot.read(LATEST_TRANSACTIONS, schema=_LATEST_SCHEMA)
    return latest_df.withColumn("n_deliveries", F.size("feed_dates").cast("long")).drop(
        "feed_dates"
    )


def changed_since(cutoff: datetime) -> Column:
    """Return a non-null predicate for bank rows created or last updated at or after ``cutoff``."""
    return (_change_time() >= timestamp_literal(cutoff)).eqNullSafe(True)


def init_client_replica(txn: WriteTransaction, clients_df: DataFrame) -> None:
    """Create the replica from the latest record for each client, unless it already exists."""
    if CLIENT_REPLICA not in txn.tables():
        initial_df = clients_df.dropna(subset=["client_id"]).withColumn(
            "sync_action", F.lit("kept")
        )
        txn.append(
            CLIENT_REPLICA, _get_latest_per_client(initial_df), by=_client_partition()
        )


def sync_clients(txn: WriteTransaction, updates_df: DataFrame) -> None:
    """Upsert changed client rows into the replica, keeping the latest record for each client.

    ``sync_action`` records how the syncs have affected each client. Only partitions containing a
    changed client are rewritten, so the sync is idempotent.
    """
    replica_df = txn.read(CLIENT_REPLICA, schema=_REPLICA_SCHEMA)
    incoming_df = updates_df.dropna(subset=["client_id"]).withColumn(
        "sync_action", F.lit("inserted")
    )
    matched_df = replica_df.join(incoming_df, "client_id", "left_semi")
    merged_df = _get_latest_per_client(matched_df.unionByName(incoming_df))
    changed_df = materialize(merged_df.subtract(matched_df), "changed-clients")
    if not changed_df.isEmpty():
        partitions = txn.labels_holding(
            CLIENT_REPLICA, changed_df.select("client_id"), _client_partition()
        )
        unchanged_df = txn.read(CLIENT_REPLICA, partitions, _REPLICA_SCHEMA).join(
            changed_df, "client_id", "left_anti"
        )
        txn.replace(
            CLIENT_REPLICA,
            unchanged_df.union(changed_df),
            by=_client_partition(),
            labels=partitions,
        )


def _get_latest_per_client(df: DataFrame) -> DataFrame:
    min_action = F.min("sync_action")
    max_action = F.max("sync_action")
    action = (
        F.when(min_action == max_action, min_action)
        .otherwise("updated")
        .alias("sync_action")
    )
    changed_at = epoch_micros(_change_time())
    return deduplicate_by_key(
        df, ["client_id"], CLIENTS.names[1:], highest=changed_at, measures=[action]
    )


def _client_partition() -> Column:
    """Partition by quarter of last change, so frequently updated clients share a few partitions."""
    return F.trunc(_change_time().cast(DAY), "quarter")


def _change_time() -> Column:
    return F.coalesce("update_dt", "create_dt")
