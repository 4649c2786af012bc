"""Jobs for running and tuning the fraud rules and maintaining the fraud report."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import outcomes
from swipewatch.fraud import city_hop, documents, evidence, places, probing
from swipewatch.fraud.replay import replay_days
from swipewatch.fraud.report import (
    REPORT_TABLE,
    append_hits,
    last_run,
    read_report,
    report_card_owners,
    report_passport_holders,
)
from swipewatch.fraud.rules import FraudRules
from swipewatch.functions.clock import timestamp_literal
from swipewatch.operators.transactions import deduplicate_transactions
from swipewatch.session import materialize
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.warehouse import Warehouse

# The default run time is midnight after the last day of sample data. Pass ``at`` to override it.
RUN_TIME = datetime(2024, 3, 15)


def _build_rules(tables: SourceTables, before: date | None = None) -> FraudRules:
    """Build the fraud rules over all feeds, optionally filtered to ``feed_date < before``."""
    feeds = [tables.transactions, tables.blacklist, tables.terminals]
    if before:
        feeds = [df.filter(F.col("feed_date") < before) for df in feeds]
    return FraudRules(*feeds, tables.bank)


def fraud_bad_passport(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Report the first transaction per customer with an expired or ever-blacklisted passport."""
    tables = SourceTables(spark, data_dir)
    hits = documents.find_bad_passport_hits(
        tables.transactions, tables.blacklist, tables.bank, at
    )
    return report_passport_holders(hits, tables.bank, timestamp_literal(at))


def fraud_expired_account(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Report each customer's first transaction on an expired account."""
    tables = SourceTables(spark, data_dir)
    hits = documents.find_expired_account_hits(tables.transactions, tables.bank, at)
    return report_passport_holders(hits, tables.bank, timestamp_literal(at))


def fraud_city_hop(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Report the first time each card was used in two cities within an hour."""
    tables = SourceTables(spark, data_dir)
    hits = city_hop.find_city_hop_hits(tables.transactions, tables.terminals)
    return report_card_owners(hits, tables.bank, timestamp_literal(at))


def fraud_amount_probing(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Report three rejections followed by a success, with decreasing amounts, within 20 minutes."""
    tables = SourceTables(spark, data_dir)
    hits = probing.find_probing_hits(tables.transactions, version="feed_date")
    return report_card_owners(hits, tables.bank, timestamp_literal(at))


def fraud_report_full(
    spark: SparkSession, data_dir: str, root: str | None = None, at: datetime = RUN_TIME
) -> DataFrame:
    """Run all four rules once over the full dataset and write the combined report."""
    hits = _build_rules(SourceTables(spark, data_dir)).all_hits(at)
    return Warehouse(spark, root).store("fraud_report_full", hits)


def fraud_hit_evidence(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Trace each hit in the combined report to the card and transactions that triggered it."""
    return evidence.explain_hits(_build_rules(SourceTables(spark, data_dir)), at)


def fraud_report_append(
    spark: SparkSession, data_dir: str, root: str | None = None, at: datetime = RUN_TIME
) -> DataFrame:
    """Append hits that are not yet in the stored report and return them.

    If the report does not exist, it is first initialized by simulating the previous day's run.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    with warehouse.change() as txn:
        if REPORT_TABLE not in txn.tables():
            day_before = at - timedelta(days=1)
            append_hits(
                txn, _build_rules(tables, before=day_before.date()).all_hits(day_before)
            )
    with warehouse.change() as txn:
        return append_hits(txn, _build_rules(tables).all_hits(at))


def fraud_report_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the history tables and the append-only report over a range of feed dates.

    ``report_dt`` records the day each hit was reported. Days already processed are skipped.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    replay_days(
        warehouse, tables.feeds, tables.bank, first_day=first_day, last_day=last_day
    )
    return read_report(warehouse.snapshot())


def fraud_report_outdated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the daily report and return stale hits that the latest run no longer detects.

    Stored rows are immutable, so investigators rely on this to know which cases to close or redate.
    """
    warehouse = Warehouse(spark, root)
    report = fraud_report_backfill(spark, data_dir, warehouse.root)
    snapshot = warehouse.snapshot()
    hits = FraudRules.over_histories(
        snapshot, SourceTables(spark, data_dir).bank
    ).all_hits(last_run(snapshot))
    return outcomes.find_stale_hits(report, materialize(hits, "current-hits"))


def expiring_documents(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Find customers who will trigger the document rules within 30 days unless they renew."""
    tables = SourceTables(spark, data_dir)
    return documents.find_expiring_documents(
        tables.transactions, tables.bank, at, timedelta(days=30)
    )


def terminal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that changed city, making the city-hop rule flag all cards ever used there."""
    return places.find_relocations(SourceTables(spark, data_dir).terminals)


def bad_passport_list(
    spark: SparkSession, data_dir: str, root: str | None = None, at: datetime = RUN_TIME
) -> DataFrame:
    """Publish the stop list of all passports that are expired or have ever been blacklisted."""
    tables = SourceTables(spark, data_dir)
    stop_list = documents.build_stop_list(tables.clients, tables.blacklist, at)
    return Warehouse(spark, root).store("passport_stop_list", stop_list)


def fraud_documents_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card usage after a passport expired or was blacklisted, or after an account expired."""
    tables = SourceTables(spark, data_dir)
    latest_transactions = deduplicate_transactions(tables.transactions)
    return documents.find_violations(latest_transactions, tables.blacklist, tables.bank)


def fraud_city_hop_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all city hops within an hour, using terminal locations as of the transaction date."""
    tables = SourceTables(spark, data_dir)
    return city_hop.find_point_in_time_hops(tables.transactions, tables.terminals)


def fraud_probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount-probing runs of any length in event-time order, with the extent of each run."""
    return probing.find_probing_runs(SourceTables(spark, data_dir).transactions)


def city_hop_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the standard city-hop rule's false positives and negatives caused by terminal moves."""
    tables = SourceTables(spark, data_dir)
    return city_hop.find_false_positives(tables.transactions, tables.terminals)


def city_hop_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the city-hop rule would raise for different time windows."""
    tables = SourceTables(spark, data_dir)
    return city_hop.sweep_time_limits(
        tables.transactions, tables.terminals, [10, 30, 60, 120, 240]
    )


def probing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amount-probing alerts for different rejection thresholds and time windows."""
    transactions = SourceTables(spark, data_dir).transactions
    return probing.sweep_thresholds(transactions, [2, 3, 4, 5], [5, 10, 20, 40])


def fraud_summary_rollup(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Roll up the full report by day and rule, with subtotals and a grand total."""
    return outcomes.summarize_hits(
        _build_rules(SourceTables(spark, data_dir)).all_hits(at)
    )


def fraud_exposure(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Return each reported customer's triggered rules and amount transacted since the first hit."""
    tables = SourceTables(spark, data_dir)
    return outcomes.compute_exposure(
        _build_rules(tables).all_hits(at), tables.transactions, tables.bank
    )


def rule_precision(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Compute each rule's customer-level precision and recall against dispute outcomes."""
    tables = SourceTables(spark, data_dir)
    return outcomes.compute_precision_recall(
        _build_rules(tables).all_hits(at), tables.disputes, tables.bank
    )
