"""Terminal risk analytics based on rejections and links to cards with confirmed fraud."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.fraud.places import get_latest_cities
from swipewatch.functions.money import as_total, is_reject
from swipewatch.operators.joins import lookup
from swipewatch.operators.transactions import (
    filter_card_events,
    deduplicate_transactions,
)
from swipewatch.session import materialize

PANE = timedelta(minutes=5)
PANES_PER_WINDOW = 4
ITERATIONS_PER_CHECKPOINT = 5


def rank_by_reject_rate(
    deliveries: DataFrame,
    snapshots: DataFrame,
    top_n: int = 10,
    min_transactions: int = 20,
) -> DataFrame:
    """Return the ``top_n`` terminals with the highest rejection rate in each city."""
    rates = (
        deduplicate_transactions(deliveries)
        .groupBy("terminal")
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if(is_reject()).alias("n_rejects"),
        )
        .filter(F.col("n_transactions") >= min_transactions)
        .withColumn("reject_rate", F.col("n_rejects") / F.col("n_transactions"))
    )
    # Spark applies the rank limit before the shuffle, so a large city does not cause task skew.
    rank_window = Window.partitionBy("city").orderBy(
        F.desc("reject_rate"), F.desc("n_transactions"), "terminal"
    )
    return (
        rates.join(get_latest_cities(snapshots), "terminal")
        .select("city", F.row_number().over(rank_window).alias("place"), *rates.columns)
        .filter(F.col("place") <= top_n)
    )


def aggregate_reject_panes(transactions: DataFrame) -> DataFrame:
    """Aggregate rows, rejections and rejected amount into additive 5-minute panes per terminal."""
    pane = F.window("transaction_date", f"{PANE.seconds} seconds")
    return (
        transactions.dropna(subset=["terminal", "transaction_date"])
        .groupBy("terminal", pane["start"].alias("pane_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_reject()).alias("n_rejects"),
            as_total(F.sum(F.when(is_reject(), F.col("amount")))).alias(
                "rejected_amount"
            ),
        )
    )


def reject_bursts(panes: DataFrame, min_rejects: int = 3) -> DataFrame:
    """Find four-pane sliding windows in which a terminal has at least ``min_rejects`` rejections.

    Bursts are detected using only the panes with rejections. The many remaining panes are not
    exploded into their four windows; they are counted only where they fall within a burst.
    """
    offsets = [step * PANE for step in range(PANES_PER_WINDOW)]
    window_starts = F.array(*[F.col("pane_start") - offset for offset in offsets])
    bursts = (
        panes.filter(F.col("n_rejects") >= min(min_rejects, 1))
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("terminal", "window_start")
        .agg(
            F.sum("n_rejects").alias("n_rejects"),
            as_total(F.sum("rejected_amount")).alias("rejected_amount"),
        )
        .filter(F.col("n_rejects") >= min_rejects)
    )
    join_keys = ["terminal", "pane_start"]
    pane_starts = F.array(*[F.col("window_start") + offset for offset in offsets])
    burst_panes = bursts.withColumn("pane_start", F.explode(pane_starts))
    return (
        lookup(panes.select(*join_keys, "n_rows"), burst_panes, join_keys)
        .groupBy(bursts.columns)
        .agg(F.sum("n_rows").alias("n_rows"))
        .select("terminal", "window_start", "n_rows", "n_rejects", "rejected_amount")
    )


def find_points_of_compromise(deliveries: DataFrame, disputes: DataFrame) -> DataFrame:
    """Find terminals where cards were used before their first confirmed fraud.

    ``lift`` is the share of such victims among a terminal's cards, relative to the share of
    victims among all cards.
    """
    event_time = F.col("transaction_date")
    confirmed_fraud = _get_confirmed_fraud(disputes, "transaction_id")
    card_terminals = materialize(
        lookup(
            filter_card_events(deduplicate_transactions(deliveries)),
            confirmed_fraud,
            "transaction_id",
            "left",
        )
        .groupBy("card_num", "terminal")
        .agg(
            F.min(event_time).alias("first_visit"),
            F.min(F.when(F.col("confirmed"), event_time)).alias("first_fraud_here"),
        ),
        "visits",
    )
    cards = card_terminals.groupBy("card_num").agg(
        F.min("first_fraud_here").alias("fraud_time")
    )
    base_fraud_rate = cards.agg(
        F.try_divide(F.count("fraud_time"), F.count("*"))
    ).scalar()
    return (
        lookup(
            card_terminals.dropna(subset=["terminal"]),
            cards.dropna(),
            "card_num",
            "left",
        )
        .groupBy("terminal")
        .agg(
            F.count("*").alias("n_cards"),
            F.count_if(F.col("first_visit") < F.col("fraud_time")).alias("n_victims"),
        )
        .filter(F.col("n_victims") > 0)
        .withColumn("lift", F.col("n_victims") / F.col("n_cards") / base_fraud_rate)
    )


def _get_confirmed_fraud(disputes: DataFrame, key_col: str) -> DataFrame:
    confirmed = disputes.filter(F.col("is_fraud") == 1).select(key_col).distinct()
    return confirmed.withColumn("confirmed", F.lit(True))


def propagate_risk(
    transactions: DataFrame,
    disputes: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank on the card-terminal graph, seeded with confirmed-fraud cards.

    The graph is bipartite, so each step sends messages along the edges in one direction only,
    carrying the sending side's risk scores for both the current and the next iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    card_terminals = transactions.select("card_num", "terminal").dropna().distinct()
    labelled_edges = lookup(
        card_terminals, _get_confirmed_fraud(disputes, "card_num"), "card_num", "left"
    )
    edges = materialize(labelled_edges.withColumnRenamed("card_num", "card"), "network")
    n_sources = edges.filter("confirmed").select("card").distinct().count()
    initial_risk = {
        "card": F.when(F.some("confirmed"), 1 / max(n_sources, 1)).otherwise(0.0),
        "terminal": F.lit(0.0),
    }
    degree = F.count("*").alias("degree")

    def aggregate_risk(side: str, risk_col: str) -> Column:
        incoming_risk = F.sum(F.col(risk_col) / F.col("degree"))
        return (
            restart_prob * initial_risk[side] + (1 - restart_prob) * incoming_risk
        ).alias(risk_col)

    def select_scores(nodes: DataFrame, side: str, risk_col: str) -> DataFrame:
        return nodes.select(F.lit(side), side, risk_col).toDF(
            "node_type", "node_id", "risk"
        )

    side, other_side = "card", "terminal"
    nodes = edges.groupBy(side).agg(
        degree,
        initial_risk[side].alias("risk"),
        (restart_prob * initial_risk[side]).alias("next_risk"),
    )
    for step in range(1, iterations + 1):
        senders = (
            nodes if step % ITERATIONS_PER_CHECKPOINT else materialize(nodes, "risk")
        )
        receivers = lookup(edges, senders, side).groupBy(other_side)
        nodes = receivers.agg(
            degree,
            aggregate_risk(other_side, "risk"),
            aggregate_risk(other_side, "next_risk"),
        )
        side, other_side = other_side, side
    return select_scores(nodes, side, "risk").union(
        select_scores(senders, other_side, "next_risk")
    )
