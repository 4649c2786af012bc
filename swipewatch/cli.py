"""Command-line interface for the card-fraud warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from swipewatch.analytics.quality import count_table_rows
from swipewatch.ingest import recovery
from swipewatch.ingest.daily import InboxJob, LoadResult
from swipewatch.ingest.late import load_late_drops
from swipewatch.plans import (
    activity,
    audits,
    bank,
    estimates,
    fraud,
    history,
    inbox,
    learning,
    streams,
)
from swipewatch.session import build_session
from swipewatch.sources.bank import BankTables
from swipewatch.sources.database import Database
from swipewatch.sources.inbox import read_drop_folder, watch_drop_folder
from swipewatch.sources.tables import SourceTables
from swipewatch.storage.replicas import extract_bank_tables
from swipewatch.storage.warehouse import Warehouse
from swipewatch.streaming.inbox import start_daily_job

JOB_MODULES = (
    inbox,
    history,
    fraud,
    activity,
    audits,
    bank,
    estimates,
    learning,
    streams,
)

# Maps each optional job parameter to its CLI flag, value parser and help text.
JOB_OPTIONS = {
    "root": ("--warehouse", str, "folder of the warehouse; by default a new one"),
    "at": (
        "--at",
        datetime.fromisoformat,
        "run time, or the moment that the job is about",
    ),
    "day": ("--day", date.fromisoformat, "the business day that the job is about"),
    "first_day": ("--first-day", date.fromisoformat, "first business day to apply"),
    "last_day": ("--last-day", date.fromisoformat, "last business day to apply"),
    "feed": ("--feed", str, "transactions, blacklist or terminals"),
    "totals": ("--totals", str, "table of the senders' n_rows per feed_date"),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of typed tables."""
    job = get_jobs()[args.job]
    options = {name: value for name in JOB_OPTIONS if (value := getattr(args, name))}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} does not take {JOB_OPTIONS[min(unsupported)][0]}")
    result = job(build_session(), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_inbox_job(args: argparse.Namespace) -> InboxJob:
    warehouse = Warehouse(build_session(), args.warehouse)
    source = SourceTables(warehouse.spark, args.bank) if args.bank else warehouse
    return InboxJob(warehouse, BankTables.from_tables(source.read), args.quarantine)


def load_drop_folder(args: argparse.Namespace) -> None:
    """Load late-arriving files and pending days from a drop folder and append to the report."""
    job = _build_inbox_job(args)
    job.receive(
        read_drop_folder(job.warehouse.spark, args.drop_folder, args.date_format)
    )
    _exit_if_rejected(
        load_late_drops(job), job.run_next(args.at) if args.at else job.run_pending()
    )


def _exit_if_rejected(*results: LoadResult) -> None:
    if errors := [str(result.refusal) for result in results if result.refusal]:
        raise SystemExit("\n".join(errors))


def roll_back_warehouse(args: argparse.Namespace) -> None:
    """Roll back all days after the given day in the history tables, report and file ledger."""
    recovery.roll_back(Warehouse(build_session(), args.warehouse), args.day)


def reset_warehouse(args: argparse.Namespace) -> None:
    """Clear the history tables, report and file ledger. The archive is preserved."""
    recovery.reset(Warehouse(build_session(), args.warehouse))


def reload_archive(args: argparse.Namespace) -> None:
    """Reload the archived days that were undone by a rollback or reset."""
    _exit_if_rejected(recovery.reload(_build_inbox_job(args)))


def follow_drop_folder(args: argparse.Namespace) -> None:
    """Stream a drop folder, loading each day once all files in its manifest have arrived."""
    job = _build_inbox_job(args)
    spark = job.warehouse.spark
    files = watch_drop_folder(spark, args.drop_folder, args.date_format)
    query = start_daily_job(
        files, job, lambda: spark.read.parquet(args.listing), args.every
    )
    query.awaitTermination()


def extract_bank(args: argparse.Namespace) -> None:
    """Copy clients, accounts and cards from the bank's database into the warehouse."""
    connection = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    source_names = connection.pop("tables", None)
    warehouse = Warehouse(build_session(), args.warehouse)
    extract_bank_tables(warehouse, Database(**connection), source_names)


def show_status(args: argparse.Namespace) -> None:
    """Show the row count of every warehouse table and list unreferenced folders."""
    snapshot = Warehouse(build_session(), args.warehouse).snapshot()
    if tables := {name: snapshot.read(name) for name in snapshot.tables()}:
        count_table_rows(tables).show(len(tables), truncate=False)
    for folder in snapshot.unlisted_folders():
        print(f"unused: {folder}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = argparse.ArgumentParser(prog="swipewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", list_jobs)

    run = add_command("run", run_job)
    run.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name from 'swipewatch list'"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="new folder for the result; by default its top is printed"
    )
    for name, (flag, parse, help_text) in JOB_OPTIONS.items():
        run.add_argument(flag, dest=name, type=parse, help=help_text)

    load = add_command("load", load_drop_folder)
    watch = add_command("watch", follow_drop_folder)
    for ingest_parser in (load, watch):
        ingest_parser.add_argument(
            "drop_folder", help="folder into which the offices drop their files"
        )
        ingest_parser.add_argument(
            "--date-format", default="yyyyMMdd", help="of the day in file names"
        )
    reload = add_command("reload", reload_archive)
    for ingest_parser in (load, watch, reload):
        ingest_parser.add_argument(
            "--bank", help="folder of the bank tables; by default the extract"
        )
        ingest_parser.add_argument(
            "--quarantine", action="store_true", help="set bad rows aside"
        )
    load.add_argument(
        "--at", type=datetime.fromisoformat, help="load one day, at this run time"
    )
    watch.add_argument(
        "--listing", required=True, help="table of file_name and feed_date"
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    extract = add_command("extract", extract_bank)
    status = add_command("status", show_status)
    extract.add_argument(
        "connection", help="JSON file with the database's url and properties"
    )
    rollback = add_command("rollback", roll_back_warehouse)
    reset = add_command("reset", reset_warehouse)
    rollback.add_argument(
        "day", type=date.fromisoformat, help="the last business day to keep"
    )
    for warehouse_parser in (load, watch, reload, extract, status, rollback, reset):
        warehouse_parser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.action(args)
