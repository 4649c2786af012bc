"""Jobs that validate, stage and load inbox files, including the end-to-end daily run."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.fraud.report import read_report
from swipewatch.ingest import (
    facts,
    late,
    listing,
    recovery,
    resends,
    staging,
    validation,
)
from swipewatch.ingest.daily import DayRejectedError, DayRun, InboxJob
from swipewatch.operators.joins import union_all
from swipewatch.schemas import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS, Feed
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.warehouse import Warehouse


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files by name and group the i-th file of each feed into a numbered batch."""
    return listing.manifest(SourceTables(spark, data_dir).inbox)


def incomplete_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file drops that are missing one of their three files or arrived late."""
    return listing.find_incomplete_drops(SourceTables(spark, data_dir).inbox)


def _stage_feed(tables: SourceTables, warehouse: Warehouse, feed: Feed) -> DataFrame:
    with warehouse.change() as txn:
        staging.stage(txn, tables.inbox, feed)
    return warehouse.read(staging.staging_table(feed))


def stage_transaction_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the rows of all transaction files, as strings."""
    return _stage_feed(
        SourceTables(spark, data_dir), Warehouse(spark, root), TRANSACTIONS
    )


def stage_blacklist_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the staging table with all blacklist workbook rows and record unreadable files."""
    return _stage_feed(SourceTables(spark, data_dir), Warehouse(spark, root), BLACKLIST)


def stage_terminal_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the staging table with all terminal workbook rows and record unreadable files."""
    return _stage_feed(SourceTables(spark, data_dir), Warehouse(spark, root), TERMINALS)


def _load_facts(tables: SourceTables, warehouse: Warehouse, feed: Feed) -> DataFrame:
    with warehouse.change() as txn:
        facts.load_facts(txn, tables.inbox, feed)
    return warehouse.read(facts.fact_table(feed))


def load_transaction_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the transaction files into a typed fact table by day, quarantining invalid rows."""
    return _load_facts(
        SourceTables(spark, data_dir), Warehouse(spark, root), TRANSACTIONS
    )


def load_blacklist_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the blacklist workbooks into a typed fact table by day, quarantining invalid rows."""
    return _load_facts(SourceTables(spark, data_dir), Warehouse(spark, root), BLACKLIST)


def load_terminal_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load terminal workbooks into a fact table by day, quarantining rows over length limits."""
    return _load_facts(SourceTables(spark, data_dir), Warehouse(spark, root), TERMINALS)


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every feed file against the warehouse schemas."""
    files = SourceTables(spark, data_dir).inbox
    return validation.validate_files(
        files, {feed: staging.decode(files, feed) for feed in FEEDS}
    )


def feed_rejected_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store every value that violates its column's schema so that senders can correct it."""
    files = SourceTables(spark, data_dir).inbox
    rejected = validation.get_rejected_values(
        {feed: staging.decode(files, feed) for feed in FEEDS}
    )
    return Warehouse(spark, root).store("rejected_values", rejected)


def open_job(
    tables: SourceTables, root: str | None, *, quarantine: bool = False
) -> InboxJob:
    """Create the daily job on a warehouse seeded with the existing terminal history."""
    job = InboxJob(Warehouse(tables.spark, root), tables.bank, quarantine)
    job.adopt_history(TERMINALS, tables.terminal_history)
    return job


def _open_job_with_files(
    tables: SourceTables, root: str | None, *, quarantine: bool = False
) -> InboxJob:
    job = open_job(tables, root, quarantine=quarantine)
    job.receive(tables.inbox)
    return job


def daily_fraud_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Process the next pending day end to end and return the stored fraud report.

    The run time ``at`` defaults to the midnight after that day.
    """
    job = _open_job_with_files(SourceTables(spark, data_dir), root)
    job.run_next(at)
    return read_report(job.warehouse.snapshot())


def inbox_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill pending days in order, stopping at the first rejected day; return the report."""
    job = _open_job_with_files(SourceTables(spark, data_dir), root)
    job.run_pending(through=last_day)
    return read_report(job.warehouse.snapshot())


def inbox_backfill_quarantine(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill pending days, quarantining invalid rows so that they do not block the report."""
    job = _open_job_with_files(SourceTables(spark, data_dir), root, quarantine=True)
    job.run_pending(through=last_day)
    return read_report(job.warehouse.snapshot())


def inbox_restart_and_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a crash and restart to show that each file is processed and archived exactly once.

    The first day's run is aborted after its history tables are written. The job is then
    restarted, and rerun once more after it completes. Returns the final state of every file.
    """
    tables = SourceTables(spark, data_dir)
    job = _open_job_with_files(tables, root)
    for day in job.pending_days()[:1]:
        with suppress(DayRejectedError):
            aborted_run = DayRun(job, day)
            aborted_run.load_files()
            aborted_run.update_histories()
    for _ in range(2):
        job = _open_job_with_files(tables, job.warehouse.root)
        job.run_pending()
    return job.file_states()


def inbox_corrected_resend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load until a day is rejected, ingest the resent files, resume, and return the report.

    The ``resend_log`` table records which resends were skipped and why.
    """
    tables = SourceTables(spark, data_dir)
    job = _open_job_with_files(tables, root)
    job.run_pending()
    resends.ingest_resends(job.warehouse, tables.resends)
    job.run_pending()
    return read_report(job.warehouse.snapshot())


def inbox_late_drops(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load on-time drops day by day, backfill the late-arriving ones, and return the report."""
    tables = SourceTables(spark, data_dir)
    job = open_job(tables, root, quarantine=True)
    job.receive(listing.exclude_late_drops(tables.inbox))
    job.run_pending()
    blocked_days = job.pending_days()
    job.receive(tables.inbox)
    late.load_late_drops(
        job, through=blocked_days[0] - timedelta(days=1) if blocked_days else date.max
    )
    return read_report(job.warehouse.snapshot())


def warehouse_reset_and_reload(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    day: date = date(2024, 3, 15),
) -> DataFrame:
    """Run a recovery drill: load, roll back to ``day``, reload, reset, rebuild from the archive.

    Returns the size and last run of each stored table after every stage.
    """
    job = _open_job_with_files(SourceTables(spark, data_dir), root, quarantine=True)
    stages = {
        "loaded": job.run_pending,
        "rolled_back": lambda: recovery.roll_back(job.warehouse, day),
        "reloaded": lambda: recovery.reload(job),
        "reset": lambda: recovery.reset(job.warehouse),
        "rebuilt": lambda: recovery.reload(job),
    }
    states = []
    for name, run_stage in stages.items():
        run_stage()
        state = recovery.get_table_states(job.warehouse.snapshot())
        states.append(state.select(F.lit(name).alias("stage"), "*"))
    return union_all(states)
