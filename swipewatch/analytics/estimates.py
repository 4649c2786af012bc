"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.money import is_reject
from swipewatch.operators.joins import union_all

# 2**12 registers give a standard error of about 1.6%.
CARD_SKETCH_LOG_SIZE = 12
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.0001
COUNTERS_PER_HEAVY_CARD = 16


def build_card_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of cards per terminal and ``feed_date``."""
    return (
        transactions.dropna(subset=["terminal", "card_num"])
        .groupBy("terminal", "feed_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("card_num"), CARD_SKETCH_LOG_SIZE).alias(
                "cards"
            ),
        )
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards by terminal and day, terminal, day and overall; null means "all"."""
    agg_exprs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("cards").alias("cards"),
    ]
    rollups = [
        sketches.groupBy(keys).agg(*agg_exprs)
        for keys in (["terminal"], ["feed_date"], [])
    ]
    estimate = F.hll_sketch_estimate("cards").alias("approx_cards")
    return union_all([sketches, *rollups]).select(
        "terminal", "feed_date", "n_rows", estimate
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per operation type and result, without interpolation."""
    accuracy = math.ceil(1 / QUANTILE_RANK_ERROR)
    quantiles = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    grouped = transactions.dropna(subset=["amount"]).groupBy("oper_type", "oper_result")
    return grouped.agg(F.count("*").alias("n_rows"), *quantile_cols)


def find_heavy_hitter_cards(transactions: DataFrame, share: float = 0.005) -> DataFrame:
    """Find all cards with more than ``share`` of the rejections for each ``feed_date``.

    Cards below ``share / 2`` are never returned. The threshold is midway between the two bounds,
    and the frequent-items sketch has enough counters to keep its error within that margin.
    """
    max_heavy_hitters = math.ceil(2 / share)
    n_counters = COUNTERS_PER_HEAVY_CARD * max_heavy_hitters
    top_k = F.call_function(
        "approx_top_k", "card_num", F.lit(max_heavy_hitters), F.lit(n_counters)
    )
    return (
        transactions.filter(is_reject() & F.isnotnull("card_num"))
        .groupBy("feed_date")
        .agg(top_k.alias("top"), F.count("*").alias("n_day_rejects"))
        .select(
            "feed_date",
            F.inline("top").alias("card_num", "approx_rejects"),
            "n_day_rejects",
        )
        .filter(F.col("approx_rejects") >= 0.75 * share * F.col("n_day_rejects"))
    )
