"""Tests for SCD Type 2 history tables and upserts."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swipewatch.fraud import replay
from swipewatch.fraud.report import append_hits, read_report
from swipewatch.fraud.rules import RuleThresholds, FraudRules
from swipewatch.functions.clock import OPEN_END, TICK, run_time_of
from swipewatch.ingest import recovery
from swipewatch.operators import history
from swipewatch.operators.changes import capture_changes, build_change_log
from swipewatch.operators.dedup import deduplicate_daily
from swipewatch.plans import bank, fraud, fraud_sql, history_sql
from swipewatch.plans.history import (
    history_rollback,
    terminal_history_build,
    terminal_history_merge,
    warehouse_feed_views,
    with_end_as_text,
)
from swipewatch.schemas import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS
from swipewatch.sources.tables import SourceTables
from swipewatch.storage import upserts
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse
from tests import by_hand, tangled
from tests.support import assert_same_rows, at, create_df, fetch_sql_rows, write_tables

DAYS = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(5)]
T1, T2, T3 = map(run_time_of, DAYS[:3])

CITIES_BY_DAY = [
    {"A": "Moscow", "B": "Kazan", "C": "Omsk", "E": None},
    {"A": "Moscow", "B": "Perm", "D": "Tver", "E": "Ufa"},
    {"A": "Moscow", "B": "Perm", "C": "Omsk", "D": "Tver", "E": "Ufa"},
]
COMMON_VERSIONS = [
    ("A", "Moscow", 0, T1, OPEN_END),
    ("B", "Kazan", 0, T1, T2 - TICK),
    ("B", "Perm", 0, T2, OPEN_END),
    ("D", "Tver", 0, T2, OPEN_END),
]
REINSERTED_KEY_VERSIONS = [
    ("C", "Omsk", 0, T1, T2 - TICK),
    ("C", "Omsk", 0, T3, OPEN_END),
]
UNCHANGED_NULL_VERSION = ("E", None, 0, T1, OPEN_END)


@pytest.mark.parametrize(
    ("policy", "particular"),
    [
        (history.SNAPSHOT_POLICY, [*REINSERTED_KEY_VERSIONS, UNCHANGED_NULL_VERSION]),
        (
            history.MergePolicy(tombstones=True),
            [
                *REINSERTED_KEY_VERSIONS,
                ("C", "Omsk", 1, T2, T3 - TICK),
                UNCHANGED_NULL_VERSION,
            ],
        ),
        (
            history.MergePolicy(null_is_change=True),
            [
                *REINSERTED_KEY_VERSIONS,
                ("E", None, 0, T1, T2 - TICK),
                ("E", "Ufa", 0, T2, OPEN_END),
            ],
        ),
        (
            history.MergePolicy(close_missing=False),
            [("C", "Omsk", 0, T1, OPEN_END), UNCHANGED_NULL_VERSION],
        ),
    ],
)
def test_build_versions_applies_merge_policy(spark, policy, particular):
    rows = [
        (terminal, "POS", city, "address", day)
        for day, cities in zip(DAYS, CITIES_BY_DAY, strict=False)
        for terminal, city in cities.items()
    ]
    snapshots_df = create_df(spark, rows, TERMINALS.fact_schema)
    versions_df = history.build_versions(snapshots_df, TERMINALS, DAYS[:3], policy)
    actual_df = versions_df.drop("terminal_type", "terminal_address", "replaced")
    assert_same_rows(actual_df, COMMON_VERSIONS + particular)


VALUE_STRATEGY = st.sampled_from(["x", "y", None])
SNAPSHOT_ROWS_STRATEGY = st.lists(
    st.tuples(
        VALUE_STRATEGY, VALUE_STRATEGY, VALUE_STRATEGY, st.none(), st.sampled_from(DAYS)
    ),
    min_size=5,
)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(SNAPSHOT_ROWS_STRATEGY)
def test_single_pass_build_matches_daily_merges(spark, rows):
    expected = []
    for day in DAYS:
        snapshot = [row[:-1] for row in rows if row[-1] == day]
        expected = by_hand.merge_snapshot(expected, snapshot, 0, run_time_of(day))
    versions_df = history.build_versions(
        create_df(spark, rows, TERMINALS.fact_schema), TERMINALS, DAYS
    )
    assert_same_rows(
        versions_df.drop("replaced"), [(*values, *rest) for values, *rest in expected]
    )


@pytest.mark.parametrize(
    ("table", "source", "statement"),
    [
        (HistoryTable(TERMINALS), "terminal_snapshots", history_sql.TERMINAL_HISTORY),
        (
            HistoryTable(BLACKLIST, history.MergePolicy(tombstones=True)),
            "blacklist_snapshots",
            history_sql.BLACKLIST_HISTORY_WITH_TOMBSTONES,
        ),
        (
            HistoryTable(TRANSACTIONS, history.INCREMENTAL_POLICY),
            "card_transactions",
            history_sql.TRANSACTION_HISTORY_FROM_INCREMENTS,
        ),
    ],
    ids=["snapshots", "tombstones", "increments"],
)
def test_history_table_loads_incrementally(
    spark, tangled_dir, warehouse, table, source, statement
):
    source_df = SourceTables(spark, tangled_dir).read(source)
    for last_day in [*tangled.DAYS[1:5], tangled.DAYS[-1]]:
        with warehouse.change() as txn:
            table.apply_days(txn, source_df.filter(F.col("feed_date") <= last_day))
    final_snapshot = warehouse.snapshot()
    assert_same_rows(
        with_end_as_text(table.read(final_snapshot)),
        fetch_sql_rows(tangled_dir, statement),
    )

    with warehouse.change() as txn:
        table.apply_days(txn, source_df)
    assert warehouse.snapshot().version == final_snapshot.version


@pytest.mark.parametrize(
    "job", [terminal_history_merge, bank.bank_clients_incremental_sync]
)
def test_retry_is_idempotent(spark, tangled_dir, warehouse, job):
    first_run_df = job(spark, tangled_dir, warehouse.root)
    version = warehouse.snapshot().version
    assert_same_rows(job(spark, tangled_dir, warehouse.root), first_run_df)
    assert warehouse.snapshot().version == version


def test_upserts_are_order_independent_and_idempotent(spark, tangled_dir, warehouse):
    source_df = SourceTables(spark, tangled_dir).transactions
    with warehouse.change() as txn:
        upserts.upsert_transactions(
            txn, source_df.filter("amount > 50"), tangled.DAYS[1:3]
        )
    for days in (tangled.DAYS[4:], tangled.DAYS[::2], tangled.DAYS):
        with warehouse.change() as txn:
            upserts.upsert_transactions(txn, source_df, days)
    expected = fetch_sql_rows(tangled_dir, history_sql.UPSERTED_TRANSACTIONS)
    assert_same_rows(upserts.read_latest_transactions(warehouse.snapshot()), expected)
    null_id_df = source_df.filter(F.isnull("transaction_id"))
    assert_same_rows(warehouse.read(upserts.TRANSACTIONS_WITHOUT_ID), null_id_df)


def test_batched_replay_matches_single_replay(
    spark, tangled_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(replay, "MAX_RUNS_PER_PASS", 3)
    fraud.fraud_report_backfill(
        spark, tangled_dir, warehouse.root, last_day=tangled.DAYS[2]
    )
    report_df = fraud.fraud_report_backfill(spark, tangled_dir, warehouse.root)
    expected = fetch_sql_rows(tangled_dir, fraud_sql.REPLAYED_REPORT)
    assert_same_rows(report_df, expected)

    snapshot = warehouse.snapshot()
    run_time = run_time_of(tangled.DAYS[3])
    assert_same_rows(
        read_report(snapshot, run_time.date()),
        [row for row in expected if row[5] == run_time],
    )
    fraud.fraud_report_backfill(spark, tangled_dir, warehouse.root)
    assert warehouse.snapshot().version == snapshot.version


def test_each_table_resumes_from_its_own_last_run(spark, tangled_dir, warehouse):
    expected = fetch_sql_rows(tangled_dir, fraud_sql.REPLAYED_REPORT)
    terminal_history_build(spark, tangled_dir, warehouse.root)
    fraud.fraud_report_backfill(
        spark, tangled_dir, warehouse.root, last_day=tangled.DAYS[3]
    )
    recovery.roll_back(warehouse, tangled.DAYS[1])
    expected_after_rollback = [
        row for row in expected if row[5] <= run_time_of(tangled.DAYS[1])
    ]
    assert_same_rows(read_report(warehouse.snapshot()), expected_after_rollback)

    history_rollback(
        spark, tangled_dir, warehouse.root, at=run_time_of(tangled.DAYS[0])
    )
    assert_same_rows(
        fraud.fraud_report_backfill(spark, tangled_dir, warehouse.root), expected
    )
    versions_df = HistoryTable(TERMINALS).read(warehouse.snapshot())
    assert_same_rows(
        versions_df, fetch_sql_rows(tangled_dir, history_sql.TERMINAL_VERSIONS)
    )


def test_feed_views_filter_by_feed_day_and_as_of_time(spark, tangled_dir):
    day = tangled.DAYS[3]
    views_df = warehouse_feed_views(
        spark, tangled_dir, feed="blacklist", day=day, at=run_time_of(day)
    )
    change_log_sql = f"""
        SELECT view_name, feed_date, passport_date, passport FROM ({history_sql.FEED_VIEWS})
        WHERE feed = 'blacklist' AND feed_date <= '{day}' ORDER BY feed_date"""
    changes = fetch_sql_rows(tangled_dir, change_log_sql)
    latest_changes = {row[3]: row for row in changes}.values()
    current_rows = [
        ("current", day, *row[2:]) for row in latest_changes if row[0] != "deleted"
    ]
    assert_same_rows(
        views_df.drop("feed"), [row for row in changes if row[1] == day] + current_rows
    )


def test_incremental_sync_rewrites_only_changed_partitions(spark, tmp_path, warehouse):
    def make_client(client_id, phone, updated_at):
        return (
            str(client_id),
            *[None] * 6,
            phone,
            at("2020-01-01"),
            updated_at and at(updated_at),
        )

    def sync(dir_name, *rows):
        data_dir = write_tables(tmp_path / dir_name, bank_clients=rows)
        return bank.bank_clients_incremental_sync(spark, data_dir, warehouse.root)

    unchanged = make_client(1, "a", None)
    before_df = sync(
        "first",
        unchanged,
        make_client(2, "b", "2023-05-01"),
        make_client(3, "c", "2024-03-09"),
    )
    rows = [
        unchanged,
        make_client(2, "B", "2024-03-02"),
        make_client(4, "d", "2024-03-10"),
    ]
    after_df = sync("second", *rows)
    version = warehouse.snapshot().version
    assert_same_rows(
        after_df.select("client_id", "phone", "sync_action"),
        [
            ("1", "a", "kept"),
            ("2", "B", "updated"),
            ("3", "c", "inserted"),
            ("4", "d", "inserted"),
        ],
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    sync("third", *rows)
    assert warehouse.snapshot().version == version


def test_replay_matches_daily_runs_with_custom_thresholds(
    spark, tangled_dir, warehouse
):
    tables = SourceTables(spark, tangled_dir)
    thresholds = RuleThresholds(
        timedelta(minutes=5), probing_rejects=2, probing_within=timedelta(hours=1)
    )
    days = tangled.DAYS[:3]
    replay.replay_days(
        warehouse, tables.feeds, tables.bank, last_day=days[-1], limits=thresholds
    )
    with Warehouse(spark).change() as txn:
        for day in days:
            for feed, feed_df in tables.feeds.items():
                snapshot_df = feed_df.filter(F.col("feed_date") == day)
                HistoryTable(feed).merge_snapshot(txn, snapshot_df, run_time_of(day))
            rules = FraudRules.over_histories(txn, tables.bank, thresholds)
            append_hits(txn, rules.all_hits(run_time_of(day)))
    assert_same_rows(read_report(warehouse.snapshot()), read_report(txn))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_change_capture_matches_change_log(spark, tangled_dir, feed):
    source_df = SourceTables(spark, tangled_dir).feeds[feed]
    days = tangled.DAYS[2:4]
    before_df, after_df = (
        deduplicate_daily(source_df, feed.key).filter(F.col("feed_date") == d)
        for d in days
    )
    log_df = build_change_log(before_df.union(after_df), feed, days).filter(
        F.col("feed_date") == days[1]
    )
    assert_same_rows(
        capture_changes(after_df, before_df, feed).select("change_type", feed.key),
        log_df.select("change_type", feed.key),
    )


def test_change_capture_returns_cartesian_product_for_duplicate_keys(spark):
    def create_terminals_df(city, n_rows):
        rows = [("T1", "POS", city, None, DAYS[0])] * n_rows
        return create_df(spark, rows, TERMINALS.fact_schema)

    changes_df = capture_changes(
        create_terminals_df("Ufa", 101), create_terminals_df("Tver", 199), TERMINALS
    )
    assert_same_rows(
        changes_df.groupBy("change_type").count(), [("changed", 101 * 199)]
    )
