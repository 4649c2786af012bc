"""Ingestion of files that are resent under the same name to correct a rejected day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.ingest import ledger
from swipewatch.operators.joins import lookup, union_all
from swipewatch.schemas import COUNT, DAY, INBOX, TEXT, TIME, build_schema
from swipewatch.sources.inbox import infer_feed_name
from swipewatch.storage.warehouse import Snapshot, Warehouse

RESEND_LOG_TABLE = "resend_log"

_LOG_SCHEMA = build_schema(
    resend_id=COUNT, file_name=TEXT, feed_date=DAY, arrived_at=TIME, reason=TEXT
)


def ingest_resends(warehouse: Warehouse, resends: DataFrame) -> None:
    """Upsert the latest resend of each file into the working inbox, and log why others are unused.

    A resend replaces the pending file with the same name, whether or not either is valid, and
    inherits its feed date. It is validated on that day's next run. Resends that are already logged
    are skipped.
    """
    with warehouse.change() as change:
        logged = change.read(RESEND_LOG_TABLE, schema=_LOG_SCHEMA)
        new_resends = resends.drop("content").join(logged, "resend_id", "left_anti")
        if new_resends.isEmpty():
            return
        recency = F.struct("arrived_at", "resend_id")
        latest = (
            union_all([new_resends, logged])
            .groupBy("file_name")
            .agg(F.max(recency).alias("latest"))
        )
        originals = ledger.read_received_files(change).groupBy("file_name")
        originals = originals.agg(
            F.min("feed_date").alias("day"), F.max("arrived_at").alias("had")
        )
        day = F.coalesce("day", "feed_date")
        # Cast from a string because date.min, the "nothing loaded" sentinel, fails as a literal.
        last_day = F.lit(ledger.last_day(change).isoformat()).cast(DAY)
        reason = (
            F.when(infer_feed_name().isNull(), "no_feed")
            .when(recency != F.col("latest"), "superseded")
            .when(day <= last_day, "day_already_loaded")
        )
        enriched = lookup(
            new_resends, latest.join(originals, "file_name", "left"), "file_name"
        )
        log_entries = enriched.withColumns({"feed_date": day, "reason": reason}).select(
            _LOG_SCHEMA.names
        )
        accepted = change.append(RESEND_LOG_TABLE, log_entries).rows.filter(
            F.isnull("reason")
        )
        # A resend must not be older than its original, or the original could overwrite it again.
        files = (
            accepted.join(originals, "file_name", "left")
            .withColumn("arrived_at", F.greatest("arrived_at", "had"))
            # Avoid a broadcast join: file contents can be small on disk but huge once decompressed.
            .hint("shuffle_hash")
            .join(resends.select("resend_id", "content"), "resend_id")
        )
        ledger.upsert_inbox_files(change, files.select(INBOX.names))


def read_unused_resends(snapshot: Snapshot) -> DataFrame:
    """Read the resends that were not added to the inbox, each with its ``reason``."""
    return snapshot.read(RESEND_LOG_TABLE, schema=_LOG_SCHEMA).filter(
        F.isnotnull("reason")
    )
