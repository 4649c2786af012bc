"""Jobs that report card and terminal activity for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analytics import cards, terminals
from swipewatch.fraud import places
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.warehouse import Warehouse


def transactions_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions on the bank's own cards with account, customer, passport and phone."""
    tables = SourceTables(spark, data_dir)
    return cards.join_card_owners(tables.transactions, tables.bank)


def transactions_with_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its terminal's latest snapshot as of the transaction date."""
    tables = SourceTables(spark, data_dir)
    events = tables.transactions.select(
        "transaction_id", "transaction_date", "card_num", "terminal"
    )
    return places.with_terminal(events, tables.terminals)


def multi_city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in more than one city, which are candidates for the city-hop rule."""
    tables = SourceTables(spark, data_dir)
    return cards.find_multi_city_cards(tables.transactions, tables.terminals)


def card_timeline(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each card's transactions in time order, with the previous transaction's values."""
    timeline = cards.build_card_timeline(SourceTables(spark, data_dir).transactions)
    return Warehouse(spark, root).store(
        "card_timeline", timeline.orderBy("card_num", "seq_no")
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's rolling rejection count, attempt count and spend at each transaction."""
    return cards.compute_velocity_features(SourceTables(spark, data_dir).transactions)


def terminal_reject_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals by reject rate in each city."""
    tables = SourceTables(spark, data_dir)
    return terminals.rank_by_reject_rate(tables.transactions, tables.terminals)


def common_point_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely skimming locations: terminals used by many cards that were later defrauded."""
    tables = SourceTables(spark, data_dir)
    return terminals.find_points_of_compromise(tables.transactions, tables.disputes)


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from defrauded cards through the card-terminal graph."""
    tables = SourceTables(spark, data_dir)
    return terminals.propagate_risk(tables.transactions, tables.disputes)
