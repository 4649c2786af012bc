"""Fraud report metrics: hit totals, financial exposure, and rule precision and recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.fraud.report import AMOUNT_PROBING, EVENT_TYPES
from swipewatch.functions.clock import day_of
from swipewatch.functions.money import as_total, is_success
from swipewatch.operators.joins import lookup, union_all
from swipewatch.operators.transactions import deduplicate_transactions
from swipewatch.session import materialize
from swipewatch.sources.bank import BankTables

# Aggregation levels of the summary, indexed by grouping id.
GRAINS = ["day_rule", "day", "rule", "all"]


def summarize_hits(report: DataFrame) -> DataFrame:
    """Count hits and distinct passports by day and rule, by day, by rule and overall."""
    cube = (
        report.withColumn("event_day", day_of("event_dt"))
        .cube("event_day", "event_type")
        .agg(
            F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.count("*").alias("n_hits"),
            F.count_distinct("passport").alias("n_passports"),
        )
    )
    # A cube over an empty report has no grand total row, so add one with zero counts.
    zero_total = report.limit(0).agg(
        F.lit("all").alias("grain"),
        F.count("*").alias("n_hits"),
        F.count("*").alias("n_passports"),
    )
    return (
        union_all([cube, zero_total])
        .groupBy("grain", "event_day", "event_type")
        .agg(F.sum("n_hits").alias("n_hits"), F.sum("n_passports").alias("n_passports"))
    )


def compute_exposure(
    report: DataFrame, deliveries: DataFrame, bank: BankTables
) -> DataFrame:
    """Aggregate each reported passport's hits and successful transactions since its first hit."""
    passport_hits = materialize(
        report.dropna(subset=["passport"])
        .groupBy("passport")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_distinct("event_type").alias("n_rules"),
            F.min("event_dt").alias("first_hit_dt"),
        ),
        "reported",
    )
    flagged_cards = lookup(bank.distinct_owners("passport"), passport_hits, "passport")
    successes = deduplicate_transactions(deliveries).filter(is_success())
    exposure = (
        lookup(successes, flagged_cards, "card_num")
        .filter(F.col("transaction_date") >= F.col("first_hit_dt"))
        .groupBy("passport")
        .agg(F.count("*").alias("n_later"), F.sum("amount").alias("later_amount"))
    )
    joined = passport_hits.join(exposure, "passport", "left").fillna({"n_later": 0})
    return joined.withColumn("later_amount", as_total(F.col("later_amount")))


def find_stale_hits(report: DataFrame, current_hits: DataFrame) -> DataFrame:
    """Find reported hits that late-arriving data has invalidated or replaced with an earlier hit.

    Clients without a passport are identified by name and phone, and timestamp comparison is
    null-safe. For rules that report only the first hit, ``current_event_dt`` is the client's
    earliest current hit. If it is null, the case can be closed.
    """
    fallback_keys = [
        F.when(F.isnull("passport"), F.col(name)).alias(name)
        for name in ("fio", "phone")
    ]
    # Structs compare null fields as equal, which makes the join keys null-safe.
    join_keys = {
        "case": F.struct("event_type", "passport", *fallback_keys),
        "time": F.struct("event_dt"),
    }
    current = current_hits.withColumns(join_keys)
    reported = report.select(
        "passport", "fio", "phone", "event_type", "event_dt"
    ).distinct()
    stale = reported.withColumns(join_keys).join(
        current.select(*join_keys).distinct(), [*join_keys], "left_anti"
    )
    hits_by_case = current.filter(F.col("event_type") != AMOUNT_PROBING).groupBy("case")
    earliest_hits = hits_by_case.agg(F.min("event_dt").alias("current_event_dt"))
    return lookup(stale, earliest_hits, "case", "left").drop(*join_keys)


def compute_precision_recall(
    report: DataFrame, disputes: DataFrame, bank: BankTables
) -> DataFrame:
    """Compute passport-level precision and recall per rule, using card dispute outcomes as labels.

    A passport is positive if any dispute is confirmed as fraud, else negative if any is cleared.
    """
    resolved_disputes = disputes.filter(F.col("is_fraud").isin(0, 1))
    card_labels = resolved_disputes.groupBy("card_num").agg(
        F.max("is_fraud").alias("is_fraud")
    )
    owner_labels = lookup(bank.distinct_owners("passport"), card_labels, "card_num")
    rule_flags = [
        F.some(F.col("event_type") == event_type) for event_type in EVENT_TYPES
    ]
    passports = (
        union_all(
            [
                report.select("passport", "event_type"),
                owner_labels.select("passport", "is_fraud"),
            ]
        )
        .dropna(subset=["passport"])
        .groupBy("passport")
        .agg(F.array(rule_flags).alias("flagged"), F.max("is_fraud").alias("verdict"))
    )
    is_confirmed = F.col("verdict") == 1
    is_cleared = F.col("verdict") == 0

    def build_metrics(event_type: str, is_flagged: Column) -> Column:
        n_confirmed = F.count_if(is_flagged & is_confirmed)
        n_cleared = F.count_if(is_flagged & is_cleared)
        return F.struct(
            F.lit(event_type).alias("event_type"),
            F.count_if(is_flagged).alias("n_flagged"),
            n_confirmed.alias("n_confirmed"),
            n_cleared.alias("n_cleared"),
            F.try_divide(n_confirmed, n_confirmed + n_cleared).alias("precision_rate"),
            F.try_divide(n_confirmed, F.count_if(is_confirmed)).alias("recall_rate"),
        )

    rule_metrics = [
        build_metrics(event_type, F.col("flagged")[index])
        for index, event_type in enumerate(EVENT_TYPES)
    ]
    return passports.agg(F.array(rule_metrics).alias("rules")).select(F.inline("rules"))
