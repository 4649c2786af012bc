"""Trace report hits, which identify only people, back to their cards and transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.fraud import city_hop, documents, probing, report
from swipewatch.fraud.rules import FraudRules
from swipewatch.functions.clock import timestamp_literal
from swipewatch.operators.dedup import deduplicate_by_key
from swipewatch.operators.joins import lookup, union_all
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.session import materialize

_TRANSACTION_COLUMNS = ("transaction_id", "transaction_date")
_HIT_COLUMNS = ("event_type", "event_dt", "passport")
COLUMNS = (*_HIT_COLUMNS, "step", "card_num", *_TRANSACTION_COLUMNS, "city", "amount")


def explain_hits(rules: FraudRules, as_of: datetime) -> DataFrame:
    """Return one row per distinct hit and contributing transaction for the run at ``as_of``.

    ``step`` orders a hit's transactions. ``city`` is set for city hops and ``amount`` for probing.
    """
    owners = materialize(rules.bank.distinct_owners("passport"), "owners")
    time_spec, id_spec = rules.card_sequences()
    card_evidence = union_all(
        [_explain_city_hops(rules, time_spec), _explain_probing(rules, id_spec)]
    )
    evidence_dfs = [
        _first_uses(rules, owners, as_of),
        lookup(card_evidence, owners, "card_num"),
    ]
    return union_all(evidence_dfs).select(*COLUMNS).distinct()


def _first_uses(rules: FraudRules, owners: DataFrame, as_of: datetime) -> DataFrame:
    """Return the transactions matching each document hit's passport and (possibly null) time."""
    hits = documents.find_document_hits(
        rules.transactions, rules.blacklist, rules.bank, as_of
    )
    rule_applies = (F.col("event_type") == report.BAD_PASSPORT) | (
        F.col("account_valid_to") < timestamp_literal(as_of)
    )
    flagged_cards = lookup(owners, hits, "passport").filter(rule_applies)
    # Wrap the timestamp in a struct for a null-safe join: structs compare null fields as equal.
    keyed_hits = flagged_cards.withColumn(
        "time", F.struct(F.col("event_dt").alias("transaction_date"))
    )
    events = rules.transactions.select("card_num", *_TRANSACTION_COLUMNS)
    keyed_events = events.withColumn("time", F.struct("transaction_date"))
    return lookup(keyed_events, keyed_hits, ["card_num", "time"]).withColumn(
        "step", F.lit(1)
    )


def _explain_city_hops(rules: FraudRules, time_spec: SequenceSpec) -> DataFrame:
    """Return the transactions in each card's first hop.

    Only a terminal's first two cities in sort order can be involved in that hop.
    """
    cities = rules.terminals.select(
        F.col("terminal_id").alias("terminal"), F.col("terminal_city").alias("city")
    )
    rank = F.row_number().over(
        Window.partitionBy("terminal", F.isnull("city")).orderBy("city")
    )
    first_cities = (
        cities.distinct().withColumn("rank", rank).filter("rank <= 2").drop("rank")
    )
    columns = [*_TRANSACTION_COLUMNS, "city"]
    hops = city_hop.find_hops(
        rules.transactions, first_cities, time_spec, rules.limits.hop_within, columns
    )
    first_hops = deduplicate_by_key(
        hops, ["card_num"], [*time_spec.order, "city", "previous_1"]
    )
    return _explode_steps(first_hops, report.CITY_HOP, columns, n_steps=2)


def _explain_probing(rules: FraudRules, id_spec: SequenceSpec) -> DataFrame:
    n_rejects = rules.limits.probing_rejects
    within = rules.limits.probing_within
    successes = probing.find_probing_successes(
        rules.transactions, id_spec, n_rejects, within, "transaction_id"
    )
    return _explode_steps(
        successes,
        report.AMOUNT_PROBING,
        [*_TRANSACTION_COLUMNS, "amount"],
        n_rejects + 1,
    )


def _explode_steps(
    hits: DataFrame, event_type: str, columns: list[str], n_steps: int
) -> DataFrame:
    """Explode each hit into ``n_steps`` rows: the preceding transactions, then the hit itself."""

    def build_step(step: int) -> Column:
        values = [previous(name, n_steps - step).alias(name) for name in columns]
        return F.struct(F.lit(step).alias("step"), *values)

    return hits.select(
        "card_num",
        F.lit(event_type).alias("event_type"),
        F.col("transaction_date").alias("event_dt"),
        F.inline(F.array(*map(build_step, range(1, n_steps + 1)))),
    )
