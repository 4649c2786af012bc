"""Test late drops, resends, rollback and reset. The invalid files are synthetic."""

from datetime import datetime, time, timedelta

from swipewatch.fraud.report import read_report
from swipewatch.functions.clock import run_time_of
from swipewatch.ingest import ledger, recovery, resends
from swipewatch.ingest.late import load_late_drops
from swipewatch.plans import inbox
from swipewatch.schemas import FEEDS, INBOX, RESENDS, TERMINALS
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse
from tests import by_hand, tangled
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    text_file,
    workbook,
    write_tables,
)
from tests.test_daily_job import FIRST, SECOND, THIRD, make_delivery, make_job

TABLES = tangled.tables(seed=1)


def write_test_data(directory, files, **overrides):
    return write_tables(directory, **TABLES | {"inbox_files": files, **overrides})


def assert_histories(snapshot, expected):
    for feed in FEEDS:
        versions = [
            (*version.values, *version[1:]) for version in expected[feed.prefix]
        ]
        assert_same_rows(HistoryTable(feed).read(snapshot), versions)


def test_late_drops_backfill_histories_and_are_screened_for_fraud(spark, tmp_path):
    # The second office always delivers late; the first office is also late on the second day.
    files = [
        (name, day, arrived_at + timedelta(days=day == SECOND), content)
        for name, day, arrived_at, content in TABLES["inbox_files"]
    ]
    on_time = [file for file in files if (file[2].date() - file[1]).days == 1]
    files += make_delivery(THIRD, transactions=text_file([["1", "yesterday"]]))
    rejected = make_delivery(FIRST, terminals=b"cut") + make_delivery(
        SECOND, passport=None
    )
    data_dir = write_test_data(tmp_path / "all", files + rejected)
    root = str(tmp_path / "warehouse")

    histories, _ = by_hand.load(
        write_test_data(tmp_path / "loaded", files), quarantine=True
    )
    baseline = by_hand.build_report(
        write_test_data(tmp_path / "punctual", on_time), quarantine=True
    )
    expected = by_hand.append_new_events(
        baseline, by_hand.find_fraud_events(histories, data_dir, at("2024-03-20"))
    )
    assert len(expected) > len(baseline)
    assert_same_rows(inbox.inbox_late_drops(spark, data_dir, root), expected)

    snapshot = Warehouse(spark, root).snapshot()
    assert_histories(snapshot, histories)
    assert_same_rows(snapshot.read(ledger.ARCHIVE_TABLE), files)
    assert_same_rows(snapshot.read(ledger.INBOX_TABLE), rejected)
    assert snapshot.read("transactions_quarantine").count() == 1

    rerun = load_late_drops(
        inbox.open_job(SourceTables(spark, data_dir), root, quarantine=True)
    )
    assert "unreadable" in str(rerun.refusal) and "one file per feed" in str(
        rerun.refusal
    )
    assert Warehouse(spark, root).snapshot().version == snapshot.version


def test_latest_resend_unblocks_a_rejected_day(spark, tmp_path):
    invalid = make_delivery(SECOND, terminals=b"cut", passport=None)
    _, missing, corrected = make_delivery(
        SECOND, terminals=workbook([["T1", "POS", "Perm", "a"]])
    )
    early_arrival = at("2024-03-07")
    loaded_file_name = TABLES["inbox_files"][0][0]
    resent = [
        (1, corrected[0], SECOND, early_arrival, b"cut again"),
        (2, corrected[0], FIRST, early_arrival, corrected[3]),
        (3, corrected[0], SECOND, early_arrival - timedelta(hours=1), b"cut before"),
        (4, *missing),
        (5, loaded_file_name, THIRD, early_arrival, text_file([])),
        (6, "notes.txt", SECOND, early_arrival, b""),
    ]
    data_dir = write_test_data(
        tmp_path / "data", TABLES["inbox_files"] + invalid, inbox_resends=resent
    )
    expected_files = [*TABLES["inbox_files"], invalid[0], missing, corrected]
    root = str(tmp_path / "warehouse")
    expected = by_hand.build_report(write_test_data(tmp_path / "whole", expected_files))
    assert_same_rows(inbox.inbox_corrected_resend(spark, data_dir, root), expected)

    snapshot = Warehouse(spark, root).snapshot()
    assert_same_rows(snapshot.read(ledger.ARCHIVE_TABLE), expected_files)
    assert_same_rows(
        resends.read_unused_resends(snapshot).select("resend_id", "reason"),
        [
            (1, "superseded"),
            (3, "superseded"),
            (5, "day_already_loaded"),
            (6, "no_feed"),
        ],
    )
    inbox.inbox_corrected_resend(spark, data_dir, root)
    assert Warehouse(spark, root).snapshot().version == snapshot.version


def test_resend_is_ingested_before_any_day_has_loaded(spark, empty_dir, tmp_path):
    job = make_job(spark, empty_dir, tmp_path, make_delivery(FIRST, terminals=b"cut"))
    corrected = make_delivery(FIRST)
    resends.ingest_resends(
        job.warehouse, create_df(spark, [(1, *corrected[-1])], RESENDS)
    )
    assert_same_rows(job.warehouse.read(ledger.INBOX_TABLE), corrected)


def test_warehouse_state_after_each_recovery_stage(spark, tmp_path):
    # Initial versions whose validity bounds look as if the rolled-back runs had written them.
    run_time = run_time_of(SECOND)
    boundary_versions = [
        ("X1", "POS", "Ufa", "a", 0, at("2023-01-01"), run_time - timedelta(seconds=1)),
        ("X2", "POS", "Ufa", "a", 0, run_time, by_hand.OPEN_END),
    ]
    files = [file for file in TABLES["inbox_files"] if file[1] != THIRD]
    initial_history = TABLES["terminal_history"] + boundary_versions
    data_dir = write_test_data(
        tmp_path / "data", files, terminal_history=initial_history
    )
    no_history_dir = write_test_data(tmp_path / "bare", files, terminal_history=[])

    def build_expected_state(stage, directory, n_days):
        histories, report = by_hand.load(directory, quarantine=True, max_days=n_days)
        run_times = [
            run_time_of(file[1]) for file in files if file[1] in tangled.DAYS[:n_days]
        ]
        for feed in FEEDS:
            versions = histories[feed.prefix]
            n_open = sum(v.end == by_hand.OPEN_END for v in versions)
            yield stage, feed.name, len(versions), n_open, max(
                (v.start for v in versions), default=None
            )
        yield stage, "report", len(report), None, max(
            (row[5] for row in report), default=None
        )
        yield stage, "files", len(run_times), None, max(run_times, default=None)

    assert_same_rows(
        inbox.warehouse_reset_and_reload(spark, data_dir, day=FIRST),
        [
            *build_expected_state("loaded", data_dir, 2),
            *build_expected_state("rolled_back", data_dir, 1),
            *build_expected_state("reloaded", data_dir, 2),
            *build_expected_state("reset", no_history_dir, 0),
            *build_expected_state("rebuilt", no_history_dir, 2),
        ],
    )


def test_rolled_back_day_reloads_corrected_file_with_original_run_time(
    spark, empty_dir, tmp_path
):
    bad_row = text_file([["1", "yesterday"]])
    wrong_city = workbook([["T1", "POS", "Ufa", "a"]])
    bad_delivery = make_delivery(FIRST, transactions=bad_row, terminals=wrong_city)
    job = make_job(spark, empty_dir, tmp_path, bad_delivery, quarantine=True)
    run_time = datetime.combine(SECOND, time(4))
    job.run_day(FIRST, run_time)

    recovery.roll_back(job.warehouse, FIRST - timedelta(days=1))
    rolled_back = job.warehouse.snapshot()
    assert (
        HistoryTable(TERMINALS).read(rolled_back).isEmpty()
        and read_report(rolled_back).isEmpty()
    )
    assert rolled_back.read("terminals_facts").isEmpty()

    corrected = (
        bad_delivery[-1][0],
        FIRST,
        at("2024-03-21"),
        workbook([["T1", "POS", "Omsk", "a"]]),
    )
    job.receive(create_df(spark, [*bad_delivery[:-1], corrected], INBOX))
    assert recovery.reload(job).loaded == [FIRST]
    reloaded = job.warehouse.snapshot()
    version = ("T1", "POS", "Omsk", "a", 0, run_time, by_hand.OPEN_END)
    assert_same_rows(HistoryTable(TERMINALS).read(reloaded), [version])
    assert_same_rows(
        reloaded.read(ledger.ARCHIVE_TABLE), [*bad_delivery[:-1], corrected]
    )
    assert reloaded.read("transactions_quarantine").count() == 1
