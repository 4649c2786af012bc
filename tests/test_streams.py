"""Test that streaming results do not depend on micro-batch boundaries or interruptions."""

import random
from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swipewatch.operators.history import MergePolicy
from swipewatch.plans import history_sql, streams, streams_sql
from swipewatch.plans.history import with_end_as_text
from swipewatch.schemas import TERMINALS
from swipewatch.session import run_concurrently, materialize
from swipewatch.sources.tables import SCHEMAS, SourceTables
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse
from swipewatch.streaming import inbox, sink, snapshots, state, transactions
from tests import by_hand, tangled
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    fetch_sql_rows,
    write_tables,
)


class IncrementalSource:
    """A data directory in which one table is appended to one Parquet file at a time."""

    def __init__(self, directory, name, others):
        self.data_dir = str(directory)
        self.root = str(directory / "warehouse")
        self._table = directory / f"{name}.parquet"
        self._schema = SCHEMAS[name]
        self._table.mkdir()
        for other_name in set(SCHEMAS) - {name}:
            arrow_table = create_arrow_table(
                others.get(other_name, []), SCHEMAS[other_name]
            )
            pq.write_table(arrow_table, directory / f"{other_name}.parquet")

    def deliver(self, rows):
        file_index = len(list(self._table.iterdir()))
        staging_path = self._table.parent / "draft"
        pq.write_table(create_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self._table / f"{file_index}.parquet")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_transaction_dedup, streams_sql.DISTINCT_TRANSACTIONS),
        (streams.stream_document_screening, streams_sql.DOCUMENT_ALERTS),
        (streams.stream_city_hop_alerts, streams_sql.CITY_HOP_ALERTS),
        (streams.stream_probing_alerts, streams_sql.PROBING_ALERTS),
        (streams.stream_terminal_reject_windows, streams_sql.REJECT_WINDOWS),
        (streams.stream_card_sessions, streams_sql.CARD_SESSIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stream_matches_batch_result_regardless_of_batching(
    spark, tangled_dir, tmp_path, monkeypatch, job, statement
):
    monkeypatch.setattr(state, "MAX_FOLDERS_PER_DAY", 2)
    tables = tangled.tables(seed=1)
    source = IncrementalSource(tmp_path, "card_transactions", tables)
    rows = tables["card_transactions"]
    random.Random(0).shuffle(rows)
    for batch in (rows[200:], rows[6:200], [], rows[:6]):
        source.deliver(batch)
        result = job(spark, source.data_dir, source.root)
    assert_same_rows(result, fetch_sql_rows(tangled_dir, statement))


def make_transaction(txn_id, time, amount=1, result="SUCCESS", terminal="T1"):
    timestamp = at(time)
    return (
        str(txn_id),
        timestamp,
        Decimal(amount),
        "card",
        "PAYMENT",
        result,
        terminal,
        timestamp.date(),
    )


def test_late_rows_raise_and_retract_probing_alert_across_midnight(spark, tmp_path):
    source = IncrementalSource(tmp_path, "card_transactions", {})

    def count_alerts_after(*rows):
        source.deliver(rows)
        return streams.stream_probing_alerts(
            spark, source.data_dir, source.root
        ).count()

    rejects = [
        make_transaction(1, "2024-03-04 23:55", 9, "REJECT"),
        make_transaction(3, "2024-03-05 00:01", 7, "REJECT"),
    ]
    assert count_alerts_after(*rejects, make_transaction(4, "2024-03-05 00:02", 6)) == 0
    assert count_alerts_after(make_transaction(2, "2024-03-04 23:56", 8, "REJECT")) == 1
    assert (
        count_alerts_after(
            make_transaction(5, "2024-03-06 12:00"),
            make_transaction(6, "2024-03-03 12:00"),
        )
        == 1
    )
    assert count_alerts_after(make_transaction(7, "2024-03-04 23:57")) == 0


def test_late_row_merges_two_sessions(spark, tmp_path):
    source = IncrementalSource(tmp_path, "card_transactions", {})
    source.deliver(
        [
            make_transaction(1, "2024-03-04 23:50"),
            make_transaction(2, "2024-03-05 00:10"),
        ]
    )
    assert (
        streams.stream_card_sessions(spark, source.data_dir, source.root).count() == 2
    )
    source.deliver([make_transaction(3, "2024-03-05 00:09:59", 5, "REJECT")])
    assert_same_rows(
        streams.stream_card_sessions(spark, source.data_dir, source.root),
        [("card", at("2024-03-04 23:50"), at("2024-03-05 00:10"), 3, 1, Decimal(2))],
    )


def test_running_stream_updates_its_table_as_files_arrive(spark, tmp_path, warehouse):
    source = IncrementalSource(tmp_path, "card_transactions", {})
    stream = SourceTables(spark, source.data_dir).stream("card_transactions")
    query = sink.start(
        stream, warehouse, "live", transactions.pass_on_once, every="1 second"
    )
    try:
        for count in (1, 2):
            source.deliver(
                [
                    make_transaction(txn_id, "2024-03-05 10:00")
                    for txn_id in range(count)
                ]
            )
            # The first call may return on a trigger that listed files before the new one arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert warehouse.read(transactions.DISTINCT_TRANSACTIONS).count() == count
    finally:
        query.stop()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, after_publishing
):
    source = IncrementalSource(tmp_path, "card_transactions", {})
    source.deliver([make_transaction(1, "2024-03-05 10:00")])
    original_publish = Warehouse.publish

    def interrupt_publish(warehouse, change):
        if after_publishing:
            original_publish(warehouse, change)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", interrupt_publish)
        streams.stream_card_sessions(spark, source.data_dir, source.root)
    sessions = streams.stream_card_sessions(spark, source.data_dir, source.root)
    assert_same_rows(sessions.select("n_rows"), [(1,)])


def test_partial_snapshot_is_never_applied(spark, tangled_dir, tmp_path, warehouse):
    rows = by_hand.table(tangled_dir, "terminal_snapshots")
    late_row = rows.pop([row[-1] for row in rows].index(tangled.DAYS[2]))
    source = IncrementalSource(tmp_path, "terminal_snapshots", {})
    history = HistoryTable(TERMINALS, MergePolicy(null_is_change=True))
    control_totals = snapshots.compute_control_totals(
        SourceTables(spark, tangled_dir).terminals
    )
    process_batch = partial(
        snapshots.apply_complete_days, history=history, expected=control_totals
    )

    def ingest_batch(batch):
        source.deliver(batch)
        stream = SourceTables(spark, source.data_dir).stream("terminal_snapshots")
        return sink.process_available(stream, warehouse, "terminals", process_batch)

    assert history.read(ingest_batch(rows[:9])).isEmpty()
    assert history.last_run(ingest_batch(rows[9:])).date() == tangled.DAYS[2]
    assert_same_rows(
        with_end_as_text(history.read(ingest_batch([late_row]))),
        fetch_sql_rows(tangled_dir, history_sql.TERMINAL_HISTORY_WITH_NULL_CHANGES),
    )


def test_late_rows_for_an_applied_day_are_not_lost(spark, tangled_dir, tmp_path):
    rows = sorted(
        by_hand.table(tangled_dir, "terminal_snapshots"), key=lambda row: row[-1]
    )
    second_day_split = [row[-1] for row in rows].index(tangled.DAYS[1]) + 5
    source = IncrementalSource(tmp_path, "terminal_snapshots", {})
    for batch in (rows[2:second_day_split], rows[second_day_split:], rows[:2]):
        source.deliver(batch)
        history = streams.stream_terminal_history(spark, source.data_dir, source.root)
    assert_same_rows(
        history,
        fetch_sql_rows(tangled_dir, history_sql.TERMINAL_HISTORY_WITH_NULL_CHANGES),
    )


def test_city_hop_alerts_for_other_days_are_not_rewritten(spark, tmp_path):
    terminals = [(city, "POS", city, "a", tangled.DAYS[0]) for city in "AB"]
    source = IncrementalSource(
        tmp_path, "card_transactions", {"terminal_snapshots": terminals}
    )

    def make_city_hop(card, day):
        rows = [
            make_transaction(0, f"2024-03-{day} 10:0{n}", terminal=city)
            for n, city in enumerate("AB")
        ]
        return [(*row[:3], card, *row[4:]) for row in rows]

    source.deliver(make_city_hop("quiet", "01") + make_city_hop("busy", "10"))
    before = streams.stream_city_hop_alerts(spark, source.data_dir, source.root)
    source.deliver(make_city_hop("busy", "20"))
    after = streams.stream_city_hop_alerts(spark, source.data_dir, source.root)
    assert_same_rows(
        after.select("card_num", "first_hop_dt", "n_hops"),
        [("quiet", at("2024-03-01 10:01"), 1), ("busy", at("2024-03-10 10:01"), 2)],
    )
    assert len(set(before.inputFiles()) & set(after.inputFiles())) == 1


def test_batch_cleans_up_its_scratch_files(spark, tmp_path, warehouse):
    source = IncrementalSource(tmp_path, "card_transactions", {})
    scratch_files = []
    source.deliver([make_transaction(1, "2024-03-05 10:00")])

    def process_batch(change, batch):
        (materialized_df,) = run_concurrently(
            spark, [lambda: materialize(batch, "copy")]
        )
        scratch_files.extend(
            Path(urlparse(file).path) for file in materialized_df.inputFiles()
        )
        assert scratch_files[0].exists()

    sink.process_available(
        SourceTables(spark, source.data_dir).stream("card_transactions"),
        warehouse,
        "copy",
        process_batch,
    )
    assert not scratch_files[0].exists()


def test_each_file_is_ingested_exactly_once(spark, medium_dir, tmp_path):
    # Add synthetic zero-byte files alongside the sample files.
    empty_files = [
        (f"{prefix}_", tangled.DAYS[0], at("2024-03-06"), b"")
        for prefix in by_hand.LAYOUTS
    ]
    files = by_hand.table(medium_dir, "inbox_files") + empty_files
    files += tangled.tables(seed=1)["inbox_files"]
    source = IncrementalSource(tmp_path, "inbox_files", {})
    for batch in (files[:70], files[50:]):
        source.deliver(batch)
        ingested_df = streams.stream_inbox_ingest(spark, source.data_dir, source.root)

    staged = by_hand.read_staged_files(
        write_tables(tmp_path / "all", inbox_files=files)
    )
    status = {True: "landed", False: "unreadable"}
    assert_same_rows(
        ingested_df.select("file_name", "status", "n_rows", "n_keys"),
        [
            (file.name, status[file.readable], len(file.rows), len(file.keys))
            for file in staged
        ],
    )
    quarantined_df = Warehouse(spark, source.root).read(inbox.UNREADABLE_FILES)
    unreadable = {file.name for file in staged if not file.readable}
    assert unreadable
    assert_same_rows(quarantined_df, [file for file in files if file[0] in unreadable])
