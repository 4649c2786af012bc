"""Detect amount probing: rejected attempts with decreasing amounts, followed by a success."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.fraud.report import AMOUNT_PROBING
from swipewatch.fraud.sweeps import count_alerts
from swipewatch.functions.money import is_reject, is_success
from swipewatch.operators.joins import lookup
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.operators.transactions import (
    filter_card_events,
    sequence_by_card,
    deduplicate_transactions,
)
from swipewatch.schemas import REJECT
from swipewatch.session import materialize

REJECTS = 3
WITHIN = timedelta(minutes=20)

# Columns that is_probing reads from the rows preceding a success.
EVIDENCE_COLUMNS = ("transaction_date", "amount", "oper_result", "copies")


def is_probing(n_rejects: int = REJECTS, within: timedelta = WITHIN) -> Column:
    """Check whether a row is a success that directly follows ``n_rejects`` rejections.

    Amounts must strictly decrease, so no interior row of the sequence can have a duplicate. The
    success must occur less than ``within`` after the first rejection.
    """
    step_checks = [_follows_higher_reject(offset) for offset in range(n_rejects)]
    uniqueness_checks = [
        previous("copies", offset) == 1 for offset in range(1, n_rejects)
    ]
    is_within_limit = (
        F.col("transaction_date") < previous("transaction_date", n_rejects) + within
    )
    return reduce(
        and_, [is_success(), *step_checks, *uniqueness_checks, is_within_limit]
    )


def _follows_higher_reject(offset: int = 0) -> Column:
    amount_decreased = previous("amount", offset) < previous("amount", offset + 1)
    return (previous("oper_result", offset + 1) == REJECT) & amount_decreased


def id_order_columns(version: str) -> list[str]:
    """Return the sort columns for a card's rows: ID as a string, ``version``, then value columns.

    ``version`` names the column that orders rows with the same ID, such as ``feed_date``.
    """
    return [
        "transaction_id",
        version,
        "transaction_date",
        "amount",
        "oper_type",
        "oper_result",
    ]


def sequence_by_id(transactions: DataFrame, version: str = "feed_date") -> SequenceSpec:
    """Build a sequence spec that orders each card's rows by ``id_order_columns``."""
    return SequenceSpec.plan(
        transactions.dropna(subset=["card_num"]),
        ["card_num"],
        id_order_columns(version),
    )


def get_card_attempts(transactions: DataFrame, spec: SequenceSpec) -> DataFrame:
    """Return rows with a non-null card number, with their sort columns and ``copies``."""
    card_transactions = transactions.dropna(subset=["card_num"])
    return spec.with_copies(card_transactions.select("card_num", *spec.order))


def find_probing_successes(
    transactions: DataFrame,
    spec: SequenceSpec,
    n_rejects: int,
    within: timedelta,
    *extra_lag_columns: str,
) -> DataFrame:
    """Return the successes that end a probing sequence, each with its preceding rejections."""
    attempts = get_card_attempts(transactions, spec)
    is_hit = is_probing(n_rejects, within)
    return spec.where_previous(
        attempts, [*EVIDENCE_COLUMNS, *extra_lag_columns], is_hit, n_rejects
    )


def find_probing_hits(
    transactions: DataFrame,
    version: str,
    n_rejects: int = REJECTS,
    within: timedelta = WITHIN,
    spec: SequenceSpec | None = None,
) -> DataFrame:
    """Return a hit for each success that ends a probing sequence.

    Duplicates and corrections count as attempts.
    """
    hits = find_probing_successes(
        transactions, spec or sequence_by_id(transactions, version), n_rejects, within
    )
    return hits.select(
        "card_num",
        F.col("transaction_date").alias("event_dt"),
        F.lit(AMOUNT_PROBING).alias("event_type"),
    )


def sweep_thresholds(
    deliveries: DataFrame, reject_counts: Sequence[int], limits_minutes: Sequence[int]
) -> DataFrame:
    """Count hits and affected cards for each combination of rejection count and time limit."""
    spec = sequence_by_id(deliveries)
    attempts = get_card_attempts(deliveries, spec)
    settings = [
        (
            {"n_rejects": count, "limit_minutes": limit},
            is_probing(count, timedelta(minutes=limit)),
        )
        for count, limit in product(reject_counts, limits_minutes)
    ]
    lagged = spec.with_previous(attempts, EVIDENCE_COLUMNS, max(reject_counts))
    return count_alerts(lagged, settings, "n_hits")


def find_probing_runs(
    deliveries: DataFrame, min_rejects: int = REJECTS, within: timedelta = WITHIN
) -> DataFrame:
    """Find probing sequences of any length in deduplicated transactions, in event-time order.

    Returns one row per success, with the rejection count and the first rejection's time and amount.
    """
    spec = sequence_by_card(deliveries)
    attempts = filter_card_events(deduplicate_transactions(deliveries)).select(
        "card_num", "transaction_date", "transaction_id", "amount", "oper_result"
    )
    # A step is a lower-amount attempt after a rejection. Consecutive steps form a chain, in which a
    # success can only come last. Steps are rare, so materialize them before the self-join.
    is_step = (_follows_higher_reject() & (is_reject() | is_success())).eqNullSafe(True)
    lagged = spec.with_previous(attempts, ["transaction_date", "amount", "oper_result"])
    with_chain_ids = spec.with_running_sums(lagged, {"chain": (~is_step).cast("int")})
    steps = materialize(with_chain_ids.filter(is_step), "probing-steps")

    success_columns = ["transaction_id", "card_num", "transaction_date", "amount"]
    rejections = steps.select(
        "card_num",
        "chain",
        previous("transaction_date").alias("reject_dt"),
        previous("amount").alias("reject_amount"),
    )
    successes = steps.filter(is_success()).select(*success_columns, "chain")
    return (
        lookup(rejections, successes, ["card_num", "chain"])
        .filter(F.col("transaction_date") < F.col("reject_dt") + within)
        .groupBy(success_columns)
        .agg(
            F.count("*").alias("n_rejects"),
            F.min("reject_dt").alias("first_dt"),
            F.max("reject_amount").alias("first_amount"),
        )
        .filter(F.col("n_rejects") >= min_rejects)
        .withColumnRenamed("transaction_date", "event_dt")
    )
