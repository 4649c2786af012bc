"""Data quality checks on feeds and master data: volumes, duplicates, keys, referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import TICK, day_of, timestamp_literal, format_timestamp
from swipewatch.operators.history import is_open, build_versions
from swipewatch.operators.joins import feed_days, union_all
from swipewatch.schemas import REJECT, SUCCESS, TIME, Feed
from swipewatch.sources.bank import BankTables


def _weighted_count(condition: Column, weight: str = "count") -> Column:
    """Count the rows matching ``condition``, weighted by the ``weight`` column."""
    return F.sum(F.when(condition, F.col(weight)).otherwise(0))


def profile_deliveries(transactions: DataFrame) -> DataFrame:
    """Profile volume, duplicates, nulls, resends, lateness and unknown results by ``feed_date``."""
    delay_days = F.datediff("feed_date", day_of("transaction_date"))
    counts = {
        "n_rows": F.sum("count"),
        "n_repeats": F.sum(F.col("count") - 1),
        "n_incomplete": _weighted_count(
            reduce(or_, map(F.isnull, transactions.columns))
        ),
        "n_late": _weighted_count(delay_days > 0),
        "n_ahead": _weighted_count(delay_days < 0),
        "n_odd_result": _weighted_count(~F.col("oper_result").isin(SUCCESS, REJECT)),
    }
    counts_by_id = (
        transactions.groupBy(transactions.columns)
        .count()
        .groupBy("transaction_id", "feed_date")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(delay_days).alias("delay"),
        )
    )
    # Each id has at most one row per day here, so the number of days bounds the window partition.
    first_day = F.min("feed_date").over(Window.partitionBy("transaction_id"))
    is_resent = F.isnotnull("transaction_id") & (F.col("feed_date") > first_day)
    totals = {name: F.sum(name).alias(name) for name in counts}
    return (
        counts_by_id.withColumn("resent", is_resent)
        .groupBy("feed_date")
        .agg(
            totals["n_rows"],
            F.count("transaction_id").alias("n_ids"),
            totals["n_repeats"],
            totals["n_incomplete"],
            _weighted_count(F.col("resent"), weight="n_rows").alias("n_resent"),
            totals["n_late"],
            totals["n_ahead"],
            F.greatest(F.max("delay"), F.lit(0)).alias("max_days_late"),
            totals["n_odd_result"],
        )
    )


def load_counts(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Count delivered rows, new, changed and deleted keys, and cumulative versions per feed day."""
    versions = build_versions(deliveries, feed, feed_days(deliveries))

    def build_event(run_time: Column, kind: Column) -> Column:
        return F.struct(
            F.date_sub(run_time.cast("date"), 1).alias("feed_date"), kind.alias("kind")
        )

    open_event = build_event(F.col("effective_from"), F.lit("opened"))
    close_reason = F.when(F.col("replaced"), "changed").otherwise("deleted")
    close_event = build_event(F.col("effective_to") + TICK, close_reason)
    events = F.when(is_open(), F.array(open_event)).otherwise(
        F.array(open_event, close_event)
    )
    delivery_events = deliveries.select("feed_date", F.lit("delivered").alias("kind"))

    def count_events(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    daily_counts = (
        delivery_events.unionByName(versions.select(F.inline(events)))
        .groupBy("feed_date")
        .agg(
            F.first(F.lit(feed.name)).alias("feed"),
            count_events("delivered").alias("n_fact"),
            (count_events("opened") - count_events("changed")).alias("n_new"),
            count_events("changed").alias("n_changed"),
            count_events("deleted").alias("n_deleted"),
        )
    )
    # Only one row per day remains, so the number of days bounds the window partition.
    cumulative_window = Window.partitionBy("feed").orderBy("feed_date")
    n_history = (
        F.sum(F.col("n_new") + F.col("n_changed"))
        .over(cumulative_window)
        .alias("n_history")
    )
    return daily_counts.select("feed", *daily_counts.drop("feed").columns, n_history)


def compute_run_counts(
    facts: DataFrame, history: DataFrame, feed: Feed, run_time: datetime
) -> DataFrame:
    """Compute one row of ``load_counts`` metrics for a single run from the stored tables."""
    opened_in_run = F.col("effective_from") == timestamp_literal(run_time)
    closed_in_run = F.col("effective_to") == timestamp_literal(run_time) - TICK
    affected_keys = (
        history.filter(opened_in_run | closed_in_run)
        .groupBy(feed.key)
        .agg(
            F.some(opened_in_run).alias("opened"), F.some(closed_in_run).alias("closed")
        )
    )
    change_type = (
        F.when(~F.col("closed"), "new")
        .when(F.col("opened"), "changed")
        .otherwise("deleted")
    )
    tagged_rows = union_all(
        df.select(kind.alias("kind"))
        for df, kind in [
            (facts, F.lit("fact")),
            (affected_keys, change_type),
            (history, F.lit("history")),
        ]
    )
    kinds = ["fact", "new", "changed", "deleted", "history"]
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds]
    return tagged_rows.agg(F.lit(feed.name).alias("feed"), *counts)


def find_invalid_keys(table_name: str, df: DataFrame, key: Column) -> DataFrame:
    """Find null and duplicate keys, per ``feed_date`` if the table has that column.

    ``n_variants`` counts a key's distinct rows, so 1 means any duplicates are exact.
    """
    feed_date = (
        F.col("feed_date") if "feed_date" in df.columns else F.lit(None).cast("date")
    )
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(
            F.lit(table_name).alias("table_name"),
            feed_date.alias("feed_date"),
            key.alias("key_value"),
        )
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.isnull("key_value") | (F.col("n_rows") > 1))
    )


def find_orphaned_foreign_keys(
    transactions: DataFrame, terminals: DataFrame, bank: BankTables
) -> DataFrame:
    """Find foreign keys with no matching card, terminal, account or client, with row counts."""
    card_numbers = bank.card_accounts().select("card_num")
    relationships = {
        "transaction_card": (transactions.select("card_num"), card_numbers),
        "transaction_terminal": (
            transactions.select("terminal"),
            terminals.select("terminal_id"),
        ),
        "card_account": (bank.cards.select("account"), bank.accounts.select("account")),
        "account_client": (
            bank.accounts.select("client"),
            bank.clients.select("client_id"),
        ),
    }
    return union_all(
        foreign_keys.toDF("missing_value")
        .groupBy("missing_value")
        .agg(F.count("*").alias("n_rows"))
        .join(
            parent_keys.toDF("missing_value").distinct(), "missing_value", "left_anti"
        )
        .select(F.lit(relationship).alias("link"), "missing_value", "n_rows")
        for relationship, (foreign_keys, parent_keys) in relationships.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and string min/max for each table and column."""
    group_cols = ["table_name", "column_name", "is_time"]
    cells = union_all(_unpivot_cells(name, df) for name, df in tables.items())
    value_counts = cells.groupBy(*group_cols, "value").agg(
        F.sum("count").alias("count")
    )

    def format_value(value: Column) -> Column:
        return F.when(F.col("is_time"), format_timestamp(value)).otherwise(value)

    column_stats = value_counts.groupBy(group_cols).agg(
        F.sum("count").alias("n_rows"),
        _weighted_count(F.isnull("value")).alias("n_null"),
        F.count("value").alias("n_distinct"),
        format_value(F.min("value")).alias("min_value"),
        format_value(F.max("value")).alias("max_value"),
    )
    return column_stats.drop("is_time")


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot all cells as strings, adding a zero-weight row so that empty tables still appear."""
    placeholder_row = df.sparkSession.range(0, 1, numPartitions=1).toDF("count")
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType == TIME).alias("is_time"),
            F.col(field.name).cast("string").alias("value"),
        )
        for field in df.schema
    ]
    weighted = union_all([df.withColumn("count", F.lit(1)), placeholder_row])
    return weighted.select(
        F.lit(table_name).alias("table_name"), "count", F.inline(F.array(cells))
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count in one DataFrame, so a single action computes them all."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
