"""Detect use of one card in two cities within less time than the journey would take."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.fraud.places import with_city
from swipewatch.fraud.report import CITY_HOP
from swipewatch.fraud.sweeps import count_alerts
from swipewatch.operators.joins import lookup
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.operators.transactions import (
    filter_card_events,
    sequence_by_card,
    deduplicate_transactions,
)
from swipewatch.session import materialize

WITHIN = timedelta(hours=1)
CITY_BUCKETS = 1 << 16


def is_hop(within: timedelta = WITHIN) -> Column:
    """Check whether a row is in a different city less than ``within`` after the previous row."""
    is_within_limit = F.col("transaction_date") < previous("transaction_date") + within
    return (F.col("city") != previous("city")) & is_within_limit


def find_city_hop_hits(
    transactions: DataFrame,
    terminals: DataFrame,
    within: timedelta = WITHIN,
    spec: SequenceSpec | None = None,
) -> DataFrame:
    """Return each card's earliest hop, matching each terminal to every city in its history.

    As a result, a single transaction at a relocated terminal counts as a hop.
    ``find_point_in_time_hops`` avoids these false positives.
    """
    spec = spec or sequence_by_card(transactions)
    return (
        find_hops(
            transactions, encode_cities(_deciding_cities(terminals)), spec, within
        )
        .groupBy("card_num")
        .agg(
            F.min("transaction_date").alias("event_dt"),
            F.lit(CITY_HOP).alias("event_type"),
        )
    )


def find_hops(
    transactions: DataFrame,
    cities: DataFrame,
    spec: SequenceSpec,
    within: timedelta,
    lag_columns: Sequence[str] = ("transaction_date", "city"),
) -> DataFrame:
    """Join transactions to ``cities`` on ``terminal`` and return each hop with its previous row."""
    events = filter_card_events(transactions).select(
        "card_num", *spec.order, "terminal"
    )
    city_events = lookup(spec.with_copies(events), cities, "terminal").drop(
        "terminal", "copies"
    )
    return spec.then_by("city").where_previous(city_events, lag_columns, is_hop(within))


def encode_cities(cities: DataFrame) -> DataFrame:
    """Replace each non-null ``city`` with a unique numeric ID and materialize the result.

    IDs are cheaper to shuffle than names. They sort differently, but this cannot change the time
    of a hop: rows that differ only by city form a hop in either order.
    """
    bucket = F.pmod(F.xxhash64("city"), F.lit(CITY_BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy("city")).cast("long")
    city_id = F.when(F.isnotnull("city"), rank * CITY_BUCKETS + bucket)
    return materialize(cities.withColumn("city", city_id), "cities")


def _deciding_cities(terminals: DataFrame) -> DataFrame:
    """Return each terminal's min and max city, plus null if its city was ever null.

    Two cities already make every transaction at the terminal a hop, so additional cities cannot
    produce an earlier one. This limits the join fan-out to three rows per transaction.
    """
    city_bounds = terminals.groupBy(F.col("terminal_id").alias("terminal")).agg(
        F.min("terminal_city").alias("least"),
        F.max("terminal_city").alias("greatest"),
        F.some(F.isnull("terminal_city")).alias("lacked"),
    )
    null_if_missing = F.when(~F.col("lacked"), F.col("least"))
    cities = F.array_distinct(F.array("least", "greatest", null_if_missing))
    return city_bounds.select("terminal", F.explode(cities).alias("city"))


def build_city_timeline(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicate transactions and add the point-in-time city and the card's previous row."""
    city_events = (
        with_city(filter_card_events(deduplicate_transactions(deliveries)), snapshots)
        .dropna(subset=["city"])
        .select("card_num", "transaction_date", "transaction_id", "city")
    )
    lag_columns = ["transaction_id", "transaction_date", "city"]
    return sequence_by_card(deliveries).with_previous(city_events, lag_columns)


def find_point_in_time_hops(
    deliveries: DataFrame, snapshots: DataFrame, within: timedelta = WITHIN
) -> DataFrame:
    """Return all hops, using each terminal's city as of the transaction date."""
    hops = build_city_timeline(deliveries, snapshots).filter(is_hop(within))
    return hops.select(
        "transaction_id",
        "card_num",
        F.col("transaction_date").alias("event_dt"),
        "city",
        previous("transaction_id").alias("previous_id"),
        previous("transaction_date").alias("previous_dt"),
        previous("city").alias("previous_city"),
    )


def find_false_positives(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each card's first hop under the standard rule with its first point-in-time hop."""
    standard = find_city_hop_hits(deliveries, snapshots)
    standard = standard.select("card_num", F.col("event_dt").alias("standard_dt"))
    point_in_time = find_point_in_time_hops(deliveries, snapshots).groupBy("card_num")
    point_in_time = point_in_time.agg(F.min("event_dt").alias("point_in_time_dt"))
    verdict = (
        F.when(F.isnull("point_in_time_dt"), "false_alarm")
        .when(F.isnull("standard_dt"), "missed")
        .when(F.col("standard_dt") == F.col("point_in_time_dt"), "confirmed")
        .otherwise("other_time")
    )
    return standard.join(point_in_time, "card_num", "full").withColumn(
        "verdict", verdict
    )


def sweep_time_limits(
    deliveries: DataFrame, snapshots: DataFrame, limits_minutes: Sequence[int]
) -> DataFrame:
    """Count point-in-time hops and affected cards for each time limit in a single pass."""
    settings = [
        ({"limit_minutes": limit}, is_hop(timedelta(minutes=limit)))
        for limit in limits_minutes
    ]
    return count_alerts(build_city_timeline(deliveries, snapshots), settings, "n_hops")
