"""Jobs that compute approximate results using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import estimates
from swipewatch.operators.bloom import BloomFilter
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.warehouse import Warehouse

BLACKLIST_SCREEN = "blacklist_screen"


def approx_distinct_cards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct cards per terminal and day, merging the stored sketches for totals."""
    sketches = estimates.build_card_sketches(SourceTables(spark, data_dir).transactions)
    return estimates.estimate_distinct_cards(
        Warehouse(spark, root).store("card_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per operation type and result, to help set alert thresholds."""
    return estimates.estimate_amount_quantiles(
        SourceTables(spark, data_dir).transactions
    )


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cards that account for a disproportionate share of a day's rejections."""
    return estimates.find_heavy_hitter_cards(SourceTables(spark, data_dir).transactions)


def approx_blacklist_screen(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all passports ever blacklisted and probe it with client passports."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    n_words_key = f"{BLACKLIST_SCREEN}.n_words"
    with warehouse.change() as txn:
        bloom_filter = BloomFilter.of(tables.blacklist, "passport")
        txn.replace(BLACKLIST_SCREEN, bloom_filter.words)
        txn.set_mark(n_words_key, bloom_filter.n_words)

    snapshot = warehouse.snapshot()
    stored_filter = BloomFilter(
        snapshot.read(BLACKLIST_SCREEN), snapshot.mark(n_words_key)
    )
    client_passports = tables.clients.select(
        F.col("passport_num").alias("passport")
    ).dropna()
    passport_counts = client_passports.groupBy("passport").agg(
        F.count("*").alias("n_client_rows")
    )
    return stored_filter.test(passport_counts, "passport", answer="maybe_listed")
