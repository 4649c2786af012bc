"""Event types, row builders and append-only storage for the fraud report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame

from swipewatch.functions.clock import day_of, timestamp_literal
from swipewatch.operators.joins import lookup
from swipewatch.schemas import REPORT
from swipewatch.sources.bank import BankTables
from swipewatch.storage.warehouse import WriteTransaction, Snapshot

# The event_type of each rule, as expected by report consumers: expired or blocked passport,
# expired account, different cities within an hour, and amount probing.
BAD_PASSPORT = "ПРОСРОЧЕН ИЛИ ЗАБЛОКИРОВАН ПАСПОРТ"
EXPIRED_ACCOUNT = "НЕДЕЙСТВУЮЩИЙ ДОГОВОР"
CITY_HOP = "ОПЕРАЦИИ В РАЗНЫХ ГОРОДАХ В ТЕЧЕНИЕ ЧАСА"
AMOUNT_PROBING = "ПОДБОР СУММЫ"
EVENT_TYPES = (BAD_PASSPORT, EXPIRED_ACCOUNT, CITY_HOP, AMOUNT_PROBING)

REPORT_TABLE = "fraud_report"
HIT_KEY = ["event_dt", "passport", "event_type"]
_LAST_RUN_KEY = f"{REPORT_TABLE}.last_run"


def report_card_owners(
    hits: DataFrame, bank: BankTables, report_dt: Column
) -> DataFrame:
    """Build report rows for hits keyed by ``card_num``, one per hit and join path to an owner.

    Hits are rare, so the joins start from them instead of resolving the owner of every card.
    """
    with_owners = bank.with_holders(lookup(bank.card_accounts(), hits, "card_num"))
    return with_owners.withColumn("report_dt", report_dt).select(REPORT.names)


def report_passport_holders(
    hits: DataFrame, bank: BankTables, report_dt: Column
) -> DataFrame:
    """Build report rows for hits keyed by ``passport``, one per hit and matching client row."""
    with_holders = lookup(bank.people(), hits, "passport")
    return with_holders.withColumn("report_dt", report_dt).select(REPORT.names)


def filter_unreported_hits(hits: DataFrame, report: DataFrame) -> DataFrame:
    """Return the hits whose ``HIT_KEY`` is not in the report. Keys with nulls never match."""
    reported_keys = report.select(HIT_KEY).distinct()
    return lookup(hits, reported_keys, HIT_KEY, "left_anti").select(hits.columns)


def read_report(snapshot: Snapshot, run_day: date | None = None) -> DataFrame:
    """Read the report, optionally limited to rows appended by runs on ``run_day``."""
    partitions = None if run_day is None else [run_day.isoformat()]
    return snapshot.read(REPORT_TABLE, partitions, REPORT)


def append_hits(txn: WriteTransaction, hits: DataFrame) -> DataFrame:
    """Append the unreported hits, creating the report if absent, and return the appended rows."""
    new_hits = filter_unreported_hits(hits, read_report(txn))
    return txn.append(REPORT_TABLE, new_hits, by=day_of("report_dt")).rows


def last_run(snapshot: Snapshot) -> datetime:
    """Return the time of the latest daily run included in the report."""
    return datetime.fromisoformat(
        snapshot.mark(_LAST_RUN_KEY, datetime.min.isoformat())
    )


def set_last_run(txn: WriteTransaction, run_time: datetime) -> None:
    """Record ``run_time`` as the report's watermark."""
    txn.set_mark(_LAST_RUN_KEY, run_time.isoformat())


def undo_runs(txn: WriteTransaction, after: datetime) -> None:
    """Roll back the report and its watermark to ``after`` if a later daily run exists."""
    if last_run(txn) > after:
        day = after.date().isoformat()
        day_df = read_report(txn, after.date())
        partitions = [
            partition for partition in txn.labels(REPORT_TABLE) if partition >= day
        ]
        txn.replace(
            REPORT_TABLE,
            day_df.filter(day_df.report_dt <= timestamp_literal(after)),
            day,
            partitions,
        )
        set_last_run(txn, after)
