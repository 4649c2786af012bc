"""The bank's master data and the joins from cards to accounts to clients."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.text import full_name
from swipewatch.operators.joins import lookup


@dataclass(frozen=True, eq=False)
class BankTables:
    """The bank's raw card, account and client tables. Keys may be null or duplicated."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame

    @classmethod
    def from_tables(cls, read_table: Callable[[str], DataFrame]) -> BankTables:
        """Load the three tables by name from a data directory, warehouse or database."""
        return cls(
            read_table("bank_cards"),
            read_table("bank_accounts"),
            read_table("bank_clients"),
        )

    def card_accounts(self) -> DataFrame:
        """Select ``card_num``, right-trimmed to match the feeds, and ``account``."""
        return self.cards.select(F.rtrim("card_num").alias("card_num"), "account")

    def account_holders(self) -> DataFrame:
        """Select ``account``, ``client_id`` and ``account_valid_to``."""
        return self.accounts.select(
            "account",
            F.col("client").alias("client_id"),
            F.col("valid_to").alias("account_valid_to"),
        )

    def people(self) -> DataFrame:
        """Select each client's ID, passport, passport expiry, full name (``fio``) and phone."""
        return self.clients.select(
            "client_id",
            F.col("passport_num").alias("passport"),
            "passport_valid_to",
            full_name("last_name", "first_name", "patronymic").alias("fio"),
            "phone",
        )

    def owners(self) -> DataFrame:
        """Join cards to accounts and clients. Duplicate keys cause join fan-out."""
        return self.with_holders(self.card_accounts())

    def with_holders(self, df: DataFrame) -> DataFrame:
        """Join a DataFrame with an ``account`` column to all matching account and client rows."""
        return df.join(self.account_holders(), "account").join(
            self.people(), "client_id"
        )

    def distinct_owners(self, *owner_keys: str) -> DataFrame:
        """Return one row per card and owner, identified by ``passport``, ``client_id`` or both.

        ``account_valid_to`` and ``passport_valid_to`` are the earliest values across all matches
        for that card and owner. Inputs are deduplicated before each join to prevent fan-out.
        """
        min_account_expiry = F.min("account_valid_to").alias("account_valid_to")
        min_passport_expiry = F.min("passport_valid_to").alias("passport_valid_to")
        holders = (
            self.account_holders()
            .groupBy("account", "client_id")
            .agg(min_account_expiry)
        )
        clients = (
            self.people().groupBy("client_id", "passport").agg(min_passport_expiry)
        )
        cards_with_accounts = lookup(
            self.card_accounts().distinct(), holders, "account"
        )
        cards_with_clients = lookup(cards_with_accounts, clients, "client_id")
        return cards_with_clients.groupBy("card_num", *owner_keys).agg(
            min_account_expiry, min_passport_expiry
        )
