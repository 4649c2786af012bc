"""End-to-end tests of the daily job, from feed files to report. Invalid deliveries are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from swipewatch.fraud.report import read_report
from swipewatch.ingest.daily import DayRejectedError, DayRun
from swipewatch.ingest.ledger import ARCHIVE_TABLE
from swipewatch.plans import audits, audits_sql, inbox, streams
from swipewatch.schemas import FEEDS, INBOX, TERMINALS
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse
from tests import by_hand, tangled
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    fetch_sql_rows,
    text_file,
    workbook,
    write_tables,
)

FIRST, SECOND, THIRD = tangled.DAYS[:3]


def make_delivery(day, **overrides):
    """Build inbox rows for one office's three feed files. An override of None omits that file."""
    contents = {
        "transactions": text_file([]),
        "passport": workbook([]),
        "terminals": workbook([]),
    }
    return [
        (f"{prefix}_{day:%Y%m%d}_extra", day, at("2024-03-20"), content)
        for prefix, content in (contents | overrides).items()
        if content is not None
    ]


def make_job(spark, data_dir, root, files, quarantine=False):
    job = inbox.open_job(
        SourceTables(spark, data_dir), str(root), quarantine=quarantine
    )
    job.receive(create_df(spark, files, INBOX))
    return job


def test_single_day_report_matches_reference(spark, medium_dir):
    expected = by_hand.build_report(medium_dir, max_days=1)
    assert_same_rows(inbox.daily_fraud_run(spark, medium_dir), expected)


def test_quarantine_lets_more_days_load(spark, medium_dir):
    strict = by_hand.build_report(medium_dir)
    lenient = by_hand.build_report(medium_dir, quarantine=True)
    assert len(strict) < len(lenient)
    assert_same_rows(inbox.inbox_backfill(spark, medium_dir), strict)
    assert_same_rows(inbox.inbox_backfill_quarantine(spark, medium_dir), lenient)


@pytest.mark.usefixtures("thin_slices")
def test_restart_matches_uninterrupted_run(spark, tangled_dir, tmp_path):
    file_states_df = inbox.inbox_restart_and_archive(spark, tangled_dir, str(tmp_path))
    assert_same_rows(
        file_states_df,
        [
            (
                file.name,
                file.day,
                "archived",
                f"archive/{file.name}.backup",
                len(file.rows),
            )
            for file in by_hand.read_staged_files(tangled_dir)
        ],
    )
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    assert_same_rows(read_report(snapshot), by_hand.build_report(tangled_dir))
    assert_same_rows(
        snapshot.read(ARCHIVE_TABLE), by_hand.table(tangled_dir, "inbox_files")
    )

    inbox.inbox_backfill(spark, tangled_dir, str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).snapshot().version == snapshot.version


def test_latest_load_counts_match_typed_feeds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **tangled.tables(seed=1) | {"terminal_history": []}
    )
    expected = fetch_sql_rows(data_dir, audits_sql.LOAD_COUNTS)
    root = str(tmp_path / "warehouse")

    def get_expected_counts(day):
        return [
            (feed, *counts) for feed, feed_date, *counts in expected if feed_date == day
        ]

    empty_blacklist_counts = ("blacklist", 0, 0, 0, 0, 0)
    first_counts_df = audits.audit_row_counts(spark, data_dir, root)
    assert_same_rows(
        first_counts_df, [*get_expected_counts(FIRST), empty_blacklist_counts]
    )
    inbox.inbox_backfill(spark, data_dir, root)
    assert_same_rows(
        audits.audit_row_counts(spark, data_dir, root), get_expected_counts(THIRD)
    )


def test_interrupted_stream_resumes_with_same_report(
    spark, tangled_dir, tmp_path, monkeypatch
):
    update_report = DayRun.update_report

    def fail_on_second_day(run):
        if run._day == SECOND:
            raise InterruptedError
        update_report(run)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DayRun, "update_report", fail_on_second_day)
        streams.stream_inbox_fraud_report(spark, tangled_dir, str(tmp_path))
    resumed_df = streams.stream_inbox_fraud_report(spark, tangled_dir, str(tmp_path))
    assert_same_rows(resumed_df, by_hand.build_report(tangled_dir, quarantine=True))


def test_daily_run_commits_atomically(spark, tangled_dir, tmp_path):
    job = make_job(
        spark, tangled_dir, tmp_path, by_hand.table(tangled_dir, "inbox_files")
    )
    initial_snapshot = job.warehouse.snapshot()
    run = DayRun(job, FIRST)
    run.load_files()
    run.update_histories()
    run.update_report()
    assert job.warehouse.snapshot().version == initial_snapshot.version
    run.archive_and_publish()
    assert job.pending_days() == [SECOND, THIRD]
    expected = {
        f"{feed.name}_{suffix}"
        for feed in FEEDS
        for suffix in ("staged", "facts", "history")
    }
    assert expected <= set(job.warehouse.snapshot().tables())


@pytest.mark.parametrize(
    ("fault", "quarantine", "reason"),
    [
        ({"passport": None}, True, "lacks files"),
        ({"terminals": b"cut"}, True, "1 unreadable"),
        ({"transactions": text_file([["1", "yesterday"]])}, False, "1 with bad rows"),
    ],
)
def test_rejected_day_blocks_later_days(
    spark, tangled_dir, tmp_path, fault, quarantine, reason
):
    files = make_delivery(FIRST, **fault) + make_delivery(SECOND)
    job = make_job(spark, tangled_dir, tmp_path, files, quarantine)
    version = job.warehouse.snapshot().version
    result = job.run_pending()
    assert result.loaded == []
    assert reason in str(result.refusal)
    assert job.pending_days() == [FIRST, SECOND]
    assert job.warehouse.snapshot().version == version


def test_corrected_file_unblocks_rejected_day(spark, tangled_dir, tmp_path):
    invalid_delivery = make_delivery(FIRST, terminals=b"cut")
    job = make_job(spark, tangled_dir, tmp_path, invalid_delivery)
    assert job.run_pending().refusal

    corrected_file = (invalid_delivery[-1][0], FIRST, at("2024-03-21"), workbook([]))
    for files in ([corrected_file], invalid_delivery):
        job.receive(create_df(spark, files, INBOX))
    assert job.run_pending().loaded == [FIRST]
    assert_same_rows(
        job.warehouse.read(ARCHIVE_TABLE), [*invalid_delivery[:-1], corrected_file]
    )


def test_files_without_rows_load_as_empty_snapshot(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    files = make_delivery(
        FIRST, terminals=workbook([["T1", "POS", "Ufa", "a"]])
    ) + make_delivery(SECOND)
    job = make_job(spark, data_dir, tmp_path / "warehouse", files)
    job.run_day(FIRST, at("2024-03-06 04:00"))
    assert job.run_pending().loaded == [SECOND]
    assert_same_rows(
        HistoryTable(TERMINALS).read(job.warehouse.snapshot()),
        [
            (
                "T1",
                "POS",
                "Ufa",
                "a",
                0,
                at("2024-03-06 04:00"),
                at("2024-03-06 23:59:59"),
            )
        ],
    )

    job.receive(create_df(spark, make_delivery(date(2024, 3, 1)), INBOX))
    assert job.pending_days() == []
    with pytest.raises(DayRejectedError, match="does not come after"):
        job.run_day(date(2024, 3, 1))


@pytest.mark.parametrize(
    "job",
    [
        inbox.daily_fraud_run,
        inbox.inbox_restart_and_archive,
        inbox.feed_file_validation,
        inbox.load_blacklist_facts,
        streams.stream_inbox_ingest,
        streams.stream_inbox_fraud_report,
    ],
)
def test_empty_inbox(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
