"""Backfill the history tables and report in batches, with the same result as daily runs.

Running the rules once per day would rescan the growing history each time. Because the rules read
all versions, an earlier run's history is just the versions that had taken effect by then. Each
version is tagged with the first run that saw it, and each hit with the runs that would find it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.fraud import city_hop, documents, probing, report
from swipewatch.fraud.rules import DEFAULT_THRESHOLDS, RuleThresholds, FraudRules
from swipewatch.functions.clock import (
    timestamp_literal,
    timestamp_array_literal,
    run_time_of,
)
from swipewatch.functions.ordering import count_up_to
from swipewatch.operators.growing import find_matches_by_run
from swipewatch.operators.joins import feed_days, lookup
from swipewatch.operators.sequences import SequenceSpec
from swipewatch.operators.transactions import filter_card_events
from swipewatch.schemas import REPORT, Feed
from swipewatch.session import run_concurrently, materialize
from swipewatch.sources.bank import BankTables
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Warehouse

# Each hit is exploded into one row per run that finds it, so long ranges are replayed in batches.
MAX_RUNS_PER_PASS = 32


def replay_days(
    warehouse: Warehouse,
    deliveries: Mapping[Feed, DataFrame],
    bank: BankTables,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
) -> list[date]:
    """Backfill the history tables and the report for the delivered days in a date range.

    Each table resumes from its own last run, so one may start ahead of the others. If a feed is
    missing a day, its history is left unchanged for that day. All tables are committed together,
    once per batch. Returns the days that were reported.
    """
    spark, reported_days = warehouse.spark, []
    days_per_feed = run_concurrently(
        spark, [partial(feed_days, df) for df in deliveries.values()]
    )
    days_in_range = [
        day
        for day in sorted(set().union(*days_per_feed))
        if first_day <= day <= last_day
    ]

    for start in range(0, len(days_in_range), MAX_RUNS_PER_PASS):
        batch_days = days_in_range[start : start + MAX_RUNS_PER_PASS]
        with warehouse.change() as txn:
            updates = [
                partial(
                    HistoryTable(feed).apply_days,
                    txn,
                    df,
                    sorted(set(batch_days) & set(delivered_days)),
                )
                for (feed, df), delivered_days in zip(
                    deliveries.items(), days_per_feed, strict=True
                )
            ]
            run_concurrently(spark, updates)
            if pending_days := [
                day for day in batch_days if run_time_of(day) > report.last_run(txn)
            ]:
                run_times = [run_time_of(day) for day in pending_days]
                rules = FraudRules.over_histories(
                    txn, bank, limits, begun_by=run_times[-1]
                )
                report.append_hits(txn, Replay(rules, run_times).new_hits())
                report.set_last_run(txn, run_times[-1])
                reported_days += pending_days
    return reported_days


@dataclass(frozen=True, eq=False)
class Replay:
    """Evaluate the rules on the history tables as of each of the ascending ``run_times``."""

    rules: FraudRules
    run_times: Sequence[datetime]

    def new_hits(self) -> DataFrame:
        """Return each hit's report rows from the first replayed run that finds it."""
        hits = materialize(self.hits_of_every_run(), "replayed-hits")
        first_reports = hits.groupBy(report.HIT_KEY).agg(
            F.min("report_dt").alias("first_report_dt")
        )
        # A hit with a null in its join key never matches, so it counts as new in every run.
        return (
            lookup(hits, first_reports, report.HIT_KEY, "left")
            .filter(F.col("report_dt") == F.coalesce("first_report_dt", "report_dt"))
            .select(REPORT.names)
        )

    def hits_of_every_run(self) -> DataFrame:
        """Return the report rows of every run, with the run time as ``report_dt``."""
        bank = self.rules.bank
        report_dt = F.get(timestamp_array_literal(self.run_times), "run")
        spark = self.rules.transactions.sparkSession
        time_spec, id_spec = self.rules.card_sequences()
        card_tasks = [
            partial(self._city_hops, time_spec),
            partial(self._probes, id_spec),
        ]
        hop_hits, probing_hits, account_uses = run_concurrently(
            spark, [*card_tasks, self._account_uses]
        )
        document_hits = self._bad_passports(account_uses).unionByName(
            self._expired_accounts(account_uses)
        )
        return report.report_passport_holders(
            document_hits, bank, report_dt
        ).unionByName(
            report.report_card_owners(
                hop_hits.unionByName(probing_hits), bank, report_dt
            )
        )

    @property
    def _n_runs(self) -> int:
        return len(self.run_times)

    def _first_run_after(self, time: Column) -> Column:
        """Return the zero-based index of the first run after ``time``, or null if there is none."""
        run_index = count_up_to(
            timestamp_array_literal(self.run_times), self._n_runs, time
        )
        return F.when(time < timestamp_literal(self.run_times[-1]), run_index)

    def _visible(self, history: DataFrame) -> DataFrame:
        """Add ``first_run``: the index of the run that wrote each version, or 0 for older ones."""
        position = F.array_position(
            timestamp_array_literal(self.run_times), F.col("effective_from")
        )
        return history.withColumn(
            "first_run", F.greatest(position - 1, F.lit(0)).cast("int")
        )

    def _each_run(self, hits: DataFrame) -> DataFrame:
        """Explode hits into one row per ``run`` from ``first_run`` to ``last_run``.

        Without a ``last_run`` column, the range ends at the final run.
        """
        last_run = "last_run" if "last_run" in hits.columns else F.lit(self._n_runs - 1)
        return hits.withColumn("run", F.explode(F.sequence("first_run", last_run)))

    def _earliest_per_run(
        self, hits: DataFrame, key: str, event_type: str
    ) -> DataFrame:
        earliest = (
            self._each_run(hits)
            .groupBy(key, "run")
            .agg(F.min("event_dt").alias("event_dt"))
        )
        return earliest.withColumn("event_type", F.lit(event_type))

    def _account_uses(self) -> DataFrame:
        account_uses = documents.get_account_first_use(
            self._first_uses(), self.rules.bank, ["first_run"]
        )
        return materialize(account_uses, "account-uses")

    def _first_uses(self) -> DataFrame:
        """Return each card's earliest known event time at its first run and whenever it changes."""
        run = F.col("first_run")
        event_time = F.col("transaction_date")
        min_times = F.col("times")
        running_min = F.array(
            *[F.min(F.when(run <= index, event_time)) for index in range(self._n_runs)]
        )
        is_earlier = ~event_time.eqNullSafe(F.get(min_times, run - 1))
        return (
            self._visible(self.rules.transactions)
            .groupBy("card_num")
            .agg(F.min(run).alias("known_from"), running_min.alias("times"))
            .select("*", F.posexplode(min_times).alias("first_run", "transaction_date"))
            .filter((run == F.col("known_from")) | is_earlier)
        )

    def _bad_passports(self, account_uses: DataFrame) -> DataFrame:
        bank = self.rules.bank
        expiry_run = self._first_run_after(F.col("passport_valid_to")).alias(
            "first_run"
        )
        bad_passports = (
            self._visible(self.rules.blacklist)
            .select("passport", "first_run")
            .unionByName(bank.people().select("passport", expiry_run))
            .dropna()
            .groupBy("passport")
            .agg(F.min("first_run").alias("bad_from"))
        )
        first_uses = documents.get_passport_first_use(account_uses, bank, ["first_run"])
        hits = first_uses.join(bad_passports, "passport")
        hits = hits.withColumn("first_run", F.greatest("first_run", "bad_from"))
        return self._earliest_per_run(hits, "passport", report.BAD_PASSPORT)

    def _expired_accounts(self, account_uses: DataFrame) -> DataFrame:
        expired = (
            account_uses.withColumn(
                "ended_from", self._first_run_after(F.col("account_valid_to"))
            )
            .dropna(subset=["ended_from"])
            .withColumn("first_run", F.greatest("first_run", "ended_from"))
        )
        hits = documents.get_passport_first_use(expired, self.rules.bank, ["first_run"])
        return self._earliest_per_run(hits, "passport", report.EXPIRED_ACCOUNT)

    def _deciding_cities(self) -> DataFrame:
        """Return each terminal's first two cities and any null city, each with its first run.

        Once a terminal has two cities, every transaction there is a hop, so additional cities
        cannot produce an earlier one.
        """
        cities = (
            self._visible(self.rules.terminals)
            .groupBy(
                F.col("terminal_id").alias("terminal"),
                F.col("terminal_city").alias("city"),
            )
            .agg(F.min("first_run").alias("city_from"))
        )
        window = Window.partitionBy("terminal", F.isnull("city")).orderBy(
            "city_from", "city"
        )
        return cities.withColumn("nth", F.row_number().over(window)).filter(
            F.col("nth") <= 2
        )

    def _city_hops(self, time_spec: SequenceSpec) -> DataFrame:
        spec = time_spec.then_by("city", "first_run")
        events = filter_card_events(self._visible(self.rules.transactions))
        city_events = (
            lookup(events, city_hop.encode_cities(self._deciding_cities()), "terminal")
            .withColumn("first_run", F.greatest("first_run", "city_from"))
            .select("card_num", *spec.order)
        )
        is_hop = city_hop.is_hop(self.rules.limits.hop_within)
        hops = (
            find_matches_by_run(
                city_events, spec, ["transaction_date", "city"], 1, is_hop, self._n_runs
            )
            .groupBy("card_num", "first_run", "last_run")
            .agg(F.min("transaction_date").alias("event_dt"))
        )
        return self._earliest_per_run(hops, "card_num", report.CITY_HOP)

    def _probes(self, id_spec: SequenceSpec) -> DataFrame:
        n_rejects = self.rules.limits.probing_rejects
        is_hit = probing.is_probing(n_rejects, self.rules.limits.probing_within)
        attempts = probing.get_card_attempts(self.rules.transactions, id_spec)
        hits = find_matches_by_run(
            self._visible(attempts),
            id_spec,
            probing.EVIDENCE_COLUMNS,
            n_rejects,
            is_hit,
            self._n_runs,
        )
        return self._each_run(hits).select(
            "card_num",
            "run",
            F.col("transaction_date").alias("event_dt"),
            F.lit(report.AMOUNT_PROBING).alias("event_type"),
        )
