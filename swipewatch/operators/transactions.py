"""Transaction feed transformations shared by rules and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swipewatch.operators.dedup import get_latest_rows
from swipewatch.operators.sequences import SequenceSpec

TIME_ORDER = ("transaction_date", "transaction_id")


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the latest delivered version of each transaction, dropping rows with a null id."""
    return get_latest_rows(transactions, "transaction_id")


def filter_card_events(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null card number or transaction timestamp."""
    return transactions.dropna(subset=["card_num", "transaction_date"])


def sequence_by_card(transactions: DataFrame) -> SequenceSpec:
    """Build a sequence spec that orders each card's transactions by timestamp, then by id."""
    with_card = transactions.dropna(subset=["card_num"])
    return SequenceSpec.plan(with_card, ["card_num"], TIME_ORDER)
