"""Current and point-in-time terminal locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import day_of
from swipewatch.operators.dedup import deduplicate_daily, get_latest_rows
from swipewatch.operators.joins import feed_days, join_as_of, lookup
from swipewatch.operators.skew import salted_lookup
from swipewatch.session import materialize


def _select_terminal_cities(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        F.col("terminal_id").alias("terminal"),
        "feed_date",
        F.col("terminal_city").alias("city"),
    )


def get_latest_cities(snapshots: DataFrame) -> DataFrame:
    """Return each ``terminal`` with the ``city`` from its latest snapshot, dropping nulls."""
    return (
        get_latest_rows(_select_terminal_cities(snapshots), "terminal")
        .select("terminal", "city")
        .dropna()
    )


def find_relocations(snapshots: DataFrame) -> DataFrame:
    """Return a row whenever a terminal has a city that was not in its previous snapshot.

    Snapshots missing the terminal or its city are skipped. If a snapshot lists several cities,
    the minimum is used as the old city, including for the other cities on a terminal's first day.
    """
    cities = _select_terminal_cities(snapshots).dropna().distinct()
    # Both windows have at most one row per day, so the number of days bounds the partition size.
    terminal_window = Window.partitionBy("terminal").orderBy("feed_date")
    city_window = Window.partitionBy("terminal", "city").orderBy("feed_date")
    daily_cities = cities.groupBy("terminal", "feed_date").agg(
        F.min("city").alias("old_city")
    )
    lag_columns = {
        "day_before": F.lag("feed_date").over(terminal_window),
        "old_city": F.coalesce(F.lag("old_city").over(terminal_window), "old_city"),
    }
    city_history = cities.withColumn("last_here", F.lag("feed_date").over(city_window))
    old_city = F.col("old_city")
    new_city = F.col("city")
    in_previous_snapshot = (F.col("last_here") == F.col("day_before")).eqNullSafe(True)
    joined = lookup(
        city_history, daily_cities.withColumns(lag_columns), ["terminal", "feed_date"]
    )
    return joined.filter((old_city != new_city) & ~in_previous_snapshot).select(
        "feed_date",
        F.col("terminal").alias("terminal_id"),
        old_city,
        new_city.alias("new_city"),
        (F.lower(F.trim(old_city)) == F.lower(F.trim(new_city))).alias(
            "only_respelled"
        ),
    )


def with_city(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the ``city`` from the terminal's latest snapshot on or before the transaction date.

    Terminals rarely move. Materializing one row per terminal instead of one per day usually lets
    Spark broadcast them and avoid shuffling the transactions.
    """

    def is_city_change(entry: Column, index: Column) -> Column:
        return ~entry["city"].eqNullSafe(F.get("listings", index - 1)["city"])

    # A terminal has one entry per day here, so the number of days bounds the array size.
    entries = F.sort_array(F.collect_list(F.struct("feed_date", "city"))).alias(
        "listings"
    )
    city_history = (
        deduplicate_daily(_select_terminal_cities(snapshots), "terminal")
        .groupBy("terminal")
        .agg(entries)
    )
    city_changes = city_history.select(
        "terminal", F.filter("listings", is_city_change).alias("_stays")
    )
    joined = lookup(
        transactions, materialize(city_changes, "stays"), "terminal", "left"
    )
    changes_to_date = F.filter(
        "_stays", lambda entry: entry["feed_date"] <= day_of("transaction_date")
    )
    city = F.try_element_at(changes_to_date, F.lit(-1))["city"]
    return joined.select(*transactions.columns, city.alias("city"))


def with_terminal(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the terminal's type, city, address and ``snapshot_date`` using an as-of join."""
    terminals = snapshots.withColumnRenamed("terminal_id", "terminal")
    daily_terminals = deduplicate_daily(terminals, "terminal").withColumnRenamed(
        "feed_date", "snapshot_date"
    )
    days = feed_days(snapshots)
    return join_as_of(
        transactions,
        daily_terminals,
        "terminal",
        "transaction_date",
        days,
        salted_lookup,
    )
