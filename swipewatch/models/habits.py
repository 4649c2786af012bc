"""Unsupervised per-card behaviour profiles and transaction anomaly scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from swipewatch.fraud.places import with_city
from swipewatch.functions.clock import seconds_between
from swipewatch.functions.money import is_reject
from swipewatch.operators.joins import lookup
from swipewatch.operators.sequences import SequenceSpec
from swipewatch.operators.transactions import deduplicate_transactions
from swipewatch.session import run_concurrently, materialize
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

CARD_PROFILES = "card_habits"
CARD_CITIES = "card_cities"
POPULATION_PROFILE = "population_habits"

ANOMALY_SCORE_COLUMNS = [
    "amount_surprise",
    "hour_surprise",
    "place_surprise",
    "pace_surprise",
]

NIGHT_HOURS = 6
# Weight of the population prior in each card's profile, as a number of transactions.
PRIOR_WEIGHT = 5
MIN_LOG_AMOUNT_VARIANCE = 0.01
MIN_SHARE = 0.001
MIN_GAP_SECONDS = 30
DAY_SECONDS = 86_400


def is_night() -> Column:
    """Return whether ``transaction_date`` is before 06:00."""
    return F.hour("transaction_date") < NIGHT_HOURS


def build_observations(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Materialize one row per transaction with its amount, time, city and velocity features.

    ``pause`` is the gap in seconds to the card's previous or next transaction, whichever is closer.
    """
    transactions = with_city(deduplicate_transactions(deliveries), snapshots).select(
        "transaction_id",
        "transaction_date",
        "card_num",
        "city",
        "oper_type",
        is_reject().alias("rejected"),
        F.log1p(F.abs("amount")).alias("log_amount"),
    )
    event_time = F.col("transaction_date")

    def compute_nearest_gap(window: WindowSpec) -> dict[str, Column]:
        prev_gap = seconds_between(F.lag(event_time).over(window), event_time)
        next_gap = seconds_between(event_time, F.lead(event_time).over(window))
        return {
            "pause": F.when(
                F.isnotnull("card_num"), F.least(prev_gap, next_gap).cast("double")
            )
        }

    card_sequence = SequenceSpec.plan(
        deliveries, ["card_num"], ["transaction_date", "transaction_id"]
    )
    with_gaps_df = card_sequence.look_around(
        transactions, compute_nearest_gap, back=1, ahead=1
    )
    return materialize(with_gaps_df.withColumn("night", is_night()), "observations")


def fit_profiles(txn: WriteTransaction, observations: DataFrame) -> None:
    """Compute and overwrite the card, card-city and population profile tables."""
    aggregations = [
        F.count("log_amount").alias("n_amounts"),
        F.avg("log_amount").alias("mean_amount"),
        F.var_pop("log_amount").alias("amount_variance"),
        F.count("transaction_date").alias("n_timed"),
        F.avg(F.col("night").cast("int")).alias("night_share"),
    ]
    active_seconds = seconds_between(
        F.min("transaction_date"), F.max("transaction_date")
    )
    active_seconds = active_seconds.cast("double").alias("active_seconds")
    with_card_df = observations.dropna(subset=["card_num"])
    n_with_city = F.count("city").alias("n_placed")
    tables = {
        CARD_PROFILES: with_card_df.groupBy("card_num").agg(
            *aggregations, active_seconds, n_with_city
        ),
        CARD_CITIES: with_card_df.groupBy("card_num", "city").agg(
            F.count("city").alias("n_in_city")
        ),
        POPULATION_PROFILE: observations.agg(*aggregations).fillna(0),
    }
    run_concurrently(
        txn.spark, [partial(txn.replace, *table) for table in tables.items()]
    )


@dataclass(frozen=True, eq=False)
class BehaviourProfiles:
    """Stored profiles for scoring either the training transactions or later ones."""

    cards: DataFrame
    cities: DataFrame
    population: Row

    @classmethod
    def load(cls, snapshot: Snapshot) -> BehaviourProfiles:
        """Load the profiles written by ``fit_profiles``."""
        population = snapshot.read(POPULATION_PROFILE).first()
        return cls(snapshot.read(CARD_PROFILES), snapshot.read(CARD_CITIES), population)

    def with_surprises(self, observations: DataFrame) -> DataFrame:
        """Add ``ANOMALY_SCORE_COLUMNS`` on a common log scale, with 0 where inputs are missing."""
        # Assemble profiles per card and city first, so the observations are joined only once.
        # The struct join key is null-safe: null fields compare as equal.
        join_key = F.struct("card_num", "city")
        card_cities = observations.select("card_num", "city").distinct()
        card_cities = lookup(card_cities, self.cities, ["card_num", "city"], "left")
        card_cities = lookup(card_cities, self.cards, "card_num", "left")
        profiles = (
            card_cities.withColumn("_place", join_key)
            .drop("card_num", "city")
            .fillna(0)
        )
        enriched_df = lookup(
            observations.withColumn("_place", join_key), profiles, "_place"
        )
        enriched_df = enriched_df.withColumns(
            {name: F.col("_place")[name] for name in ("card_num", "city")}
        )
        scores = [self._amount(), self._hour(), self._place(), self._pace()]
        return enriched_df.drop("_place").withColumns(
            {
                name: F.coalesce(score, F.lit(0.0))
                for name, score in zip(ANOMALY_SCORE_COLUMNS, scores, strict=True)
            }
        )

    def score(self, observations: DataFrame) -> DataFrame:
        """Return ``transaction_id``, ``card_num`` and ``score`` (higher is more anomalous)."""
        score = reduce(add, map(F.col, ANOMALY_SCORE_COLUMNS)).alias("score")
        return self.with_surprises(observations).select(
            "transaction_id", "card_num", score
        )

    def _blended(self, stat_col: str, count_col: str) -> Column:
        """Shrink a card's statistic towards the population's, more so for cards with less data."""
        weighted_sum = (
            F.col(stat_col) * F.col(count_col)
            + self.population[stat_col] * PRIOR_WEIGHT
        )
        return weighted_sum / (F.col(count_col) + PRIOR_WEIGHT)

    def _amount(self) -> Column:
        """Score how far the log amount exceeds the card's mean, log-scaled for heavy tails."""
        variance = (
            self._blended("amount_variance", "n_amounts") + MIN_LOG_AMOUNT_VARIANCE
        )
        z_score = (
            F.col("log_amount") - self._blended("mean_amount", "n_amounts")
        ) / F.sqrt(variance)
        return F.when(z_score > 0, F.log1p(z_score * z_score))

    def _hour(self) -> Column:
        """Score how rarely the card is used in this period (night or day) versus uniform usage."""
        night_share = self._blended("night_share", "n_timed")
        expected_share = NIGHT_HOURS / 24
        usage_ratio = F.when(F.col("night"), night_share / expected_share)
        usage_ratio = usage_ratio.when(
            ~F.col("night"), (1 - night_share) / (1 - expected_share)
        )
        return F.when(
            usage_ratio < 1, -F.log(F.greatest(usage_ratio, F.lit(MIN_SHARE)))
        )

    def _place(self) -> Column:
        """Score how rarely the card is used in this city."""
        city_share = (F.col("n_in_city") + 1) / (F.col("n_placed") + 1)
        return F.when(F.isnotnull("city"), -F.log(city_share))

    def _pace(self) -> Column:
        """Score how unlikely a gap this short is under a Poisson process at the card's rate."""
        rate = (F.col("n_timed") + 1) / (F.col("active_seconds") + DAY_SECONDS)
        return -F.log(-F.expm1(-2 * rate * (F.col("pause") + MIN_GAP_SECONDS)))
