"""Card activity analytics: ownership, locations, timelines, velocity features and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.money import as_total, is_reject, is_success
from swipewatch.operators.joins import lookup
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.operators.skew import salted_lookup
from swipewatch.operators.spans import merge_intervals, with_trailing_sums
from swipewatch.operators.transactions import (
    filter_card_events,
    sequence_by_card,
    deduplicate_transactions,
)
from swipewatch.sources.bank import BankTables

SESSION_GAP = timedelta(minutes=20)


def join_card_owners(transactions: DataFrame, bank: BankTables) -> DataFrame:
    """Join transactions to card owners, with one row per input row and card-to-client path."""
    transaction_cols = [
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "feed_date",
    ]
    owner_cols = ["account", "client_id", "passport", "fio", "phone"]
    return salted_lookup(
        transactions.select(transaction_cols), bank.owners(), "card_num"
    ).select(*transaction_cols, *owner_cols)


def find_multi_city_cards(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return cards whose terminals have been located in more than one city, with the city count."""
    cities = terminals.select(
        F.col("terminal_id").alias("terminal"), "terminal_city"
    ).dropna()
    card_terminals = transactions.select("card_num", "terminal").dropna().distinct()
    return (
        lookup(card_terminals, cities.distinct(), "terminal")
        .groupBy("card_num")
        .agg(F.count_distinct("terminal_city").alias("n_cities"))
        .filter(F.col("n_cities") > 1)
    )


def build_card_timeline(deliveries: DataFrame) -> DataFrame:
    """Number each card's transactions in time order and add the previous transaction's values."""
    detail_cols = ["transaction_date", "amount", "oper_result", "terminal"]
    by_card = sequence_by_card(deliveries)
    deduplicated = deduplicate_transactions(deliveries).dropna(subset=["card_num"])
    lagged = by_card.with_previous(
        deduplicated.select("card_num", "transaction_id", *detail_cols), detail_cols
    )
    return by_card.with_position(lagged, "seq_no").select(
        "card_num",
        "seq_no",
        "transaction_id",
        *detail_cols,
        previous("transaction_date").alias("previous_dt"),
        previous("amount").alias("previous_amount"),
        previous("oper_result").alias("previous_result"),
        previous("terminal").alias("previous_terminal"),
    )


def compute_velocity_features(deliveries: DataFrame) -> DataFrame:
    """Compute rolling card totals per transaction: rejections (20m), attempts (1h), spend (24h)."""
    by_card = SequenceSpec.plan(
        filter_card_events(deliveries), ["card_num"], ["transaction_date"]
    )
    base_cols = ["transaction_id", "card_num", "transaction_date"]
    success_cents = F.coalesce(
        F.when(is_success(), (F.col("amount") * 100).cast("long")), F.lit(0)
    )
    attempts = filter_card_events(deduplicate_transactions(deliveries)).select(
        *base_cols,
        is_reject().cast("int").alias("rejects"),
        success_cents.alias("cents"),
    )
    rolling_sums = {
        "n_rejects_20m": (F.col("rejects"), timedelta(minutes=20)),
        "n_attempts_1h": (F.lit(1), timedelta(hours=1)),
        "cents_24h": (F.col("cents"), timedelta(hours=24)),
    }
    return with_trailing_sums(attempts, by_card, rolling_sums).select(
        *base_cols,
        "n_rejects_20m",
        "n_attempts_1h",
        as_total(F.col("cents_24h").cast("decimal(20,0)") / 100).alias(
            "success_amount_24h"
        ),
    )


def to_single_event_sessions(transactions: DataFrame) -> DataFrame:
    """Convert each timestamped card transaction into its own session for ``merge_sessions``."""
    return filter_card_events(transactions).select(
        "card_num",
        F.col("transaction_date").alias("first_dt"),
        F.col("transaction_date").alias("last_dt"),
        F.lit(1).cast("long").alias("n_rows"),
        is_reject().cast("long").alias("n_rejects"),
        as_total(F.when(is_success(), F.col("amount"))).alias("success_amount"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions of the same card that are less than ``gap`` apart."""
    interval_cols = ["first_dt", "last_dt"]
    agg_exprs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rejects").alias("n_rejects"),
        as_total(F.sum("success_amount")).alias("success_amount"),
    ]
    return merge_intervals(
        sessions.groupBy("card_num", *interval_cols).agg(*agg_exprs),
        SequenceSpec.plan(sessions, ["card_num"], interval_cols),
        joins=lambda start, max_end: start < max_end + gap,
        measures=agg_exprs,
    )
