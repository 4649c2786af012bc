"""Micro-batch handlers for the transaction stream. Results are independent of batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.analytics import cards, terminals
from swipewatch.fraud import city_hop, documents, probing
from swipewatch.functions.clock import day_of, epoch_hour
from swipewatch.operators.changes import compare_tables
from swipewatch.operators.dedup import deduplicate_by_key
from swipewatch.operators.joins import lookup, union_all
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.operators.skew import salted_lookup
from swipewatch.schemas import TRANSACTIONS
from swipewatch.session import materialize
from swipewatch.sources.bank import BankTables
from swipewatch.storage.warehouse import WriteTransaction
from swipewatch.streaming.sink import BatchHandler
from swipewatch.streaming.state import IncrementalWindowView, Revision, append_new_rows

DISTINCT_TRANSACTIONS = "distinct_transactions"
DOCUMENT_ALERTS = "document_alerts"
CITY_HOP_ALERTS = "city_hop_alerts"
PROBING_ALERTS = "probing_alerts"
REJECT_WINDOWS = "reject_windows"
CARD_SESSIONS = "card_sessions"


def pass_on_once(change: WriteTransaction, batch: DataFrame) -> None:
    """Append transactions, deduplicating across batches. A correction counts as a new row."""
    transactions_df = batch.select(TRANSACTIONS.columns)
    append_new_rows(
        change, DISTINCT_TRANSACTIONS, transactions_df, day_of("transaction_date")
    )


def make_document_screening_handler(
    blacklist_df: DataFrame, bank: BankTables
) -> BatchHandler:
    """Return a handler that appends an alert for each new use of a blacklisted or expired document.

    Card owners are materialized once and reused across batches.
    """
    owners_df = materialize(bank.distinct_owners("client_id", "passport"), "owners")

    def screen_batch(change: WriteTransaction, batch: DataFrame) -> None:
        alerts_df = documents.screen(batch, blacklist_df, owners_df)
        append_new_rows(change, DOCUMENT_ALERTS, alerts_df, F.col("feed_date"))

    return screen_batch


def _get_first_hop(hops_df: DataFrame, *keys: str) -> DataFrame:
    n_hops = F.sum("n_hops").alias("n_hops")
    first_hop_df = deduplicate_by_key(
        hops_df, keys, ["first_hop_dt", "to_city", "from_city"], measures=[n_hops]
    )
    return first_hop_df.select(
        "card_num", "first_hop_dt", "from_city", "to_city", "n_hops"
    )


def _aggregate_hourly_hops(sightings: DataFrame) -> DataFrame:
    by_card = SequenceSpec.plan(sightings, ["card_num"], ["transaction_date", "city"])
    lagged_df = by_card.with_previous(by_card.with_copies(sightings), by_card.order)
    hops_df = lagged_df.filter(city_hop.is_hop()).select(
        "card_num",
        epoch_hour("transaction_date").alias("hour"),
        F.col("transaction_date").alias("first_hop_dt"),
        previous("city").alias("from_city"),
        F.col("city").alias("to_city"),
        F.lit(1).alias("n_hops"),
    )
    return _get_first_hop(hops_df, "card_num", "hour")


_HOURLY_HOPS_VIEW = IncrementalWindowView(
    events="card_sightings",
    results="card_hops_per_hour",
    key="card_num",
    event_time="transaction_date",
    result_time="first_hop_dt",
    compute=_aggregate_hourly_hops,
)


def alert_city_hops(
    change: WriteTransaction, batch: DataFrame, cities: DataFrame
) -> None:
    """Maintain one alert per card with city hops. ``cities`` maps each ``terminal`` to one ``city``.

    Alerts are partitioned by first hop date, and only partitions with a changed alert are rewritten.
    """
    events_df = batch.select("card_num", "transaction_date", "terminal").dropna()
    revision = _HOURLY_HOPS_VIEW.update(
        change, salted_lookup(events_df, cities, "terminal").drop("terminal")
    )
    partition_col = day_of("first_hop_dt")
    alerts_df = _get_first_hop(revision.after, "card_num")
    partitions = []
    if change.labels(CITY_HOP_ALERTS):
        changed_cards_df = (
            compare_tables(revision.before, revision.after)
            .select("card_num")
            .distinct()
        )
        changed_cards_df = materialize(changed_cards_df, "changed-cards")
        partitions = change.labels_holding(
            CITY_HOP_ALERTS, changed_cards_df, partition_col
        )
        existing_df = change.read(CITY_HOP_ALERTS, partitions)
        unchanged_df = existing_df.join(changed_cards_df, "card_num", "left_anti")
        alerts_df = _recompute_hop_alerts(
            change, existing_df, revision, changed_cards_df
        ).unionByName(unchanged_df)
    change.replace(CITY_HOP_ALERTS, alerts_df, by=partition_col, labels=partitions)


def _recompute_hop_alerts(
    change: WriteTransaction,
    existing_df: DataFrame,
    revision: Revision,
    changed_cards_df: DataFrame,
) -> DataFrame:
    """Recompute changed cards' alerts by subtracting the revision's old hops and adding the new.

    Hops from other dates are read only for cards whose first hop was retracted.
    """
    first_hop_cols = ["first_hop_dt", "from_city", "to_city"]
    is_unaffected = ~day_of("first_hop_dt").cast("string").isin(revision.days)
    partial_aggregates = [
        existing_df.withColumns(
            {name: F.when(is_unaffected, F.col(name)) for name in first_hop_cols}
        ),
        revision.before.select("card_num", (-F.col("n_hops")).alias("n_hops")),
        revision.after,
    ]
    merged_df = _get_first_hop(
        union_all(partial_aggregates).join(changed_cards_df, "card_num", "left_semi"),
        "card_num",
    )
    alerts_df = materialize(merged_df.filter(F.col("n_hops") > 0), "alerts")
    previous_first_hop_df = existing_df.select(
        "card_num", F.col("first_hop_dt").alias("was")
    )
    is_same_or_earlier = (F.col("first_hop_dt") <= F.col("was")).eqNullSafe(True)
    retracted_df = alerts_df.join(previous_first_hop_df, "card_num").filter(
        ~is_same_or_earlier
    )
    if retracted_df.isEmpty():
        return alerts_df
    hop_history_df = change.read(_HOURLY_HOPS_VIEW.results).join(
        retracted_df, "card_num", "left_semi"
    )
    return alerts_df.join(retracted_df, "card_num", "left_anti").union(
        _get_first_hop(hop_history_df, "card_num")
    )


def _detect_probing(attempts: DataFrame) -> DataFrame:
    order_cols = ["transaction_date", "transaction_id", "amount", "oper_result"]
    deduplicated_df = attempts.distinct().withColumn("copies", F.lit(1))
    by_card = SequenceSpec.plan(attempts, ["card_num"], order_cols)
    lagged_df = by_card.with_previous(
        deduplicated_df, probing.EVIDENCE_COLUMNS, probing.REJECTS
    )
    return lagged_df.filter(probing.is_probing()).select(
        "card_num",
        "transaction_id",
        F.col("transaction_date").alias("event_dt"),
        "amount",
        previous("transaction_date", probing.REJECTS).alias("first_dt"),
        previous("amount", probing.REJECTS).alias("first_amount"),
    )


_PROBING_VIEW = IncrementalWindowView(
    events="card_attempts",
    results=PROBING_ALERTS,
    key="card_num",
    event_time="transaction_date",
    result_time="event_dt",
    compute=_detect_probing,
)


def alert_probing(change: WriteTransaction, batch: DataFrame) -> None:
    """Maintain one alert per amount-probing sequence, in event-time order, ignoring duplicates."""
    key_cols = ["card_num", "transaction_date", "transaction_id"]
    attempts_df = batch.select(*key_cols, "amount", "oper_result").dropna(
        subset=key_cols
    )
    _PROBING_VIEW.update(change, attempts_df)


_REJECT_WINDOWS_VIEW = IncrementalWindowView(
    events="reject_panes",
    results=REJECT_WINDOWS,
    key="terminal",
    event_time="pane_start",
    result_time="window_start",
    compute=terminals.reject_bursts,
)


def watch_rejections(change: WriteTransaction, batch: DataFrame) -> None:
    """Maintain the sliding windows in which a terminal had a burst of rejections."""
    _REJECT_WINDOWS_VIEW.update(change, terminals.aggregate_reject_panes(batch))


def extend_sessions(change: WriteTransaction, batch: DataFrame) -> None:
    """Merge a batch into the card sessions table, which is partitioned by session end date.

    Only sessions within the session gap of the time range of their card's new rows are re-merged,
    and only the partitions containing those sessions are rewritten.
    """
    incoming_df = cards.to_single_event_sessions(batch)
    bounds_df = incoming_df.groupBy("card_num").agg(
        (F.min("first_dt") - cards.SESSION_GAP).alias("reach_from"),
        (F.max("last_dt") + cards.SESSION_GAP).alias("reach_to"),
    )
    overlaps = (F.col("last_dt") > F.col("reach_from")) & (
        F.col("first_dt") < F.col("reach_to")
    )
    end_date = day_of("last_dt").cast("string")

    def read_sessions(partitions: list[str], *, overlapping: bool) -> DataFrame:
        sessions_df = change.read(CARD_SESSIONS, partitions, incoming_df.schema)
        joined_df = lookup(sessions_df, bounds_df, "card_num", "left")
        return joined_df.filter(overlaps.eqNullSafe(True) == overlapping).select(
            sessions_df.columns
        )

    partial_sessions_df, partitions = incoming_df, []
    if all_partitions := change.labels(CARD_SESSIONS):
        (min_date,) = bounds_df.agg(F.min(day_of("reach_from")).cast("string")).first()
        candidate_partitions = [
            day for day in all_partitions if min_date and day >= min_date
        ]
        overlapping_df = materialize(
            read_sessions(candidate_partitions, overlapping=True), "sessions"
        )
        partial_sessions_df = incoming_df.unionByName(overlapping_df)
        partitions = [
            day for (day,) in overlapping_df.select(end_date).distinct().collect()
        ]
    updated_df = cards.merge_sessions(partial_sessions_df).unionByName(
        read_sessions(partitions, overlapping=False)
    )
    change.replace(CARD_SESSIONS, updated_df, by=end_date, labels=partitions)
