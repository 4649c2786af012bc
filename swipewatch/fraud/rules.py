"""Apply the four daily fraud rules to feed rows or history versions to produce report rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from swipewatch.fraud import city_hop, documents, probing
from swipewatch.fraud.report import report_card_owners, report_passport_holders
from swipewatch.functions.clock import timestamp_literal
from swipewatch.operators.sequences import SequenceSpec
from swipewatch.operators.transactions import TIME_ORDER
from swipewatch.schemas import FEEDS
from swipewatch.session import run_concurrently
from swipewatch.sources.bank import BankTables
from swipewatch.storage.history_table import HistoryTable
from swipewatch.storage.warehouse import Snapshot


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the city hop and amount probing rules."""

    hop_within: timedelta = city_hop.WITHIN
    probing_rejects: int = probing.REJECTS
    probing_within: timedelta = probing.WITHIN


DEFAULT_THRESHOLDS = RuleThresholds()


@dataclass(frozen=True, eq=False)
class FraudRules:
    """Evaluate the fraud rules on the full history of the three feeds.

    ``version`` names the column that orders rows with the same transaction ID.
    """

    transactions: DataFrame
    blacklist: DataFrame
    terminals: DataFrame
    bank: BankTables
    version: str = "feed_date"
    limits: RuleThresholds = DEFAULT_THRESHOLDS

    @classmethod
    def over_histories(
        cls,
        snapshot: Snapshot,
        bank: BankTables,
        limits: RuleThresholds = DEFAULT_THRESHOLDS,
        begun_by: datetime | None = None,
    ) -> FraudRules:
        """Build the rules from all stored versions, including closed and deleted ones.

        If ``begun_by`` is given, only versions with ``effective_from`` at or before it are read.
        """
        histories = [HistoryTable(feed).read(snapshot) for feed in FEEDS]
        if begun_by:
            histories = [
                df.filter(df.effective_from <= timestamp_literal(begun_by))
                for df in histories
            ]
        return cls(*histories, bank, "effective_from", limits)

    def card_sequences(self) -> list[SequenceSpec]:
        """Plan the per-card sequence specs for time order and ID order from a single sample."""
        card_transactions = self.transactions.dropna(subset=["card_num"])
        sort_orders = [TIME_ORDER, probing.id_order_columns(self.version)]
        return SequenceSpec.plan_several(card_transactions, ["card_num"], sort_orders)

    def all_hits(self, as_of: datetime) -> DataFrame:
        """Return the report rows of all four rules for the run at ``as_of``."""
        transactions = self.transactions
        bank = self.bank
        limits = self.limits
        time_spec, id_spec = self.card_sequences()
        hop_hits, probing_hits = run_concurrently(
            transactions.sparkSession,
            [
                lambda: city_hop.find_city_hop_hits(
                    transactions, self.terminals, limits.hop_within, time_spec
                ),
                lambda: probing.find_probing_hits(
                    transactions,
                    self.version,
                    limits.probing_rejects,
                    limits.probing_within,
                    id_spec,
                ),
            ],
        )
        document_hits = documents.find_document_hits(
            transactions, self.blacklist, bank, as_of
        )
        passport_report = report_passport_holders(
            document_hits, bank, timestamp_literal(as_of)
        )
        card_report = report_card_owners(
            hop_hits.unionByName(probing_hits), bank, timestamp_literal(as_of)
        )
        return passport_report.unionByName(card_report)
