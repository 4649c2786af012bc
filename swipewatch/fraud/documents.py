"""Detect card use with an expired or blacklisted passport, or on an expired account."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.fraud.report import BAD_PASSPORT, EXPIRED_ACCOUNT
from swipewatch.functions.clock import timestamp_literal
from swipewatch.functions.ordering import values_where
from swipewatch.operators.joins import get_latest_delivery, lookup, union_all
from swipewatch.sources.bank import BankTables


def get_account_first_use(
    transactions: DataFrame, bank: BankTables, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the holders of each used account, with its earliest transaction time as ``event_dt``.

    Aggregating to one row per key before each join prevents fan-out from duplicates. ``extra_keys``
    lists additional transaction columns to group by. The bank tables are joined on their own keys,
    so neither side is skewed and each join reuses the shuffle of the preceding aggregation.
    """
    cards = transactions.groupBy("card_num", *extra_keys).agg(
        F.min("transaction_date").alias("event_dt")
    )
    card_uses = cards.join(bank.card_accounts(), "card_num")
    return _get_earliest_event(card_uses, "account", *extra_keys).join(
        bank.account_holders(), "account"
    )


def get_passport_first_use(
    accounts: DataFrame, bank: BankTables, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``get_account_first_use`` rows to the earliest ``event_dt`` per passport."""
    client_uses = _get_earliest_event(accounts, "client_id", *extra_keys).join(
        bank.people(), "client_id"
    )
    return _get_earliest_event(client_uses, "passport", *extra_keys)


def _get_earliest_event(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(F.min("event_dt").alias("event_dt"))


def find_bad_passport_hits(
    transactions: DataFrame, blacklist: DataFrame, bank: BankTables, as_of: datetime
) -> DataFrame:
    """Return the first transaction of each passport expired at ``as_of`` or ever blacklisted.

    The transaction may date from when the passport was still valid: the rule points investigators
    to the start of the customer's activity.
    """
    bad_passports = _bad_passports(blacklist, bank, as_of).select("passport").distinct()
    first_uses = get_passport_first_use(get_account_first_use(transactions, bank), bank)
    return first_uses.join(bad_passports, "passport", "left_semi").withColumn(
        "event_type", F.lit(BAD_PASSPORT)
    )


def find_expired_account_hits(
    transactions: DataFrame, bank: BankTables, as_of: datetime
) -> DataFrame:
    """Return each passport's first transaction on any account that expired before ``as_of``."""
    expired = get_account_first_use(transactions, bank).filter(
        F.col("account_valid_to") < timestamp_literal(as_of)
    )
    return get_passport_first_use(expired, bank).withColumn(
        "event_type", F.lit(EXPIRED_ACCOUNT)
    )


def find_document_hits(
    transactions: DataFrame, blacklist: DataFrame, bank: BankTables, as_of: datetime
) -> DataFrame:
    """Return passport and account hits using one transaction scan and one chain of joins."""
    is_expired = F.col("account_valid_to") < timestamp_literal(as_of)
    event_types = F.explode(
        values_where([(F.lit(True), BAD_PASSPORT), (is_expired, EXPIRED_ACCOUNT)])
    )
    accounts = get_account_first_use(transactions, bank).withColumn(
        "event_type", event_types
    )
    bad_passports = (
        _bad_passports(blacklist, bank, as_of)
        .distinct()
        .withColumn("is_bad", F.lit(True))
    )
    first_uses = get_passport_first_use(accounts, bank, ["event_type"])
    first_uses = first_uses.join(bad_passports, ["passport", "event_type"], "left")
    return first_uses.filter(
        (F.col("event_type") == EXPIRED_ACCOUNT) | F.col("is_bad")
    ).drop("is_bad")


def _bad_passports(
    blacklist: DataFrame, bank: BankTables, as_of: datetime
) -> DataFrame:
    expired = bank.people().filter(
        F.col("passport_valid_to") < timestamp_literal(as_of)
    )
    hit_columns = ["passport", F.lit(BAD_PASSPORT).alias("event_type")]
    return expired.select(hit_columns).union(blacklist.select(hit_columns))


def build_stop_list(
    clients: DataFrame, blacklist: DataFrame, as_of: datetime
) -> DataFrame:
    """Return passports expired at ``as_of`` or ever blacklisted, with their client counts."""
    latest_feed_date = blacklist.agg(F.max("feed_date")).scalar()
    client_passports = clients.select(
        F.col("passport_num").alias("passport"),
        "client_id",
        (F.col("passport_valid_to") < timestamp_literal(as_of)).alias("expired"),
    )
    blacklisted = blacklist.select(
        "passport",
        F.lit(True).alias("ever_listed"),
        (F.col("feed_date") == latest_feed_date).alias("listed_now"),
    )
    flags = [
        (F.count_if(name) > 0).alias(name)
        for name in ("expired", "ever_listed", "listed_now")
    ]
    return (
        union_all([client_passports, blacklisted])
        .dropna(subset=["passport"])
        .groupBy("passport")
        .agg(*flags, F.count_distinct("client_id").alias("n_clients"))
        .filter(F.col("expired") | F.col("ever_listed"))
    )


def find_expiring_documents(
    transactions: DataFrame, bank: BankTables, as_of: datetime, within: timedelta
) -> DataFrame:
    """Return owners of used cards whose passport or account expires in ``[as_of, as_of + within)``.

    The document rules flag past use, so each owner is reported the day after expiry unless the
    document is renewed first. ``n_cards`` counts the used cards affected by the expiry.
    """
    last_uses = transactions.groupBy("card_num").agg(
        F.max("transaction_date").alias("last_use_dt")
    )

    def build_expiry_case(document: str) -> tuple[Column, Column]:
        valid_to = F.col(f"{document}_valid_to")
        expires_soon = (valid_to >= timestamp_literal(as_of)) & (
            valid_to < timestamp_literal(as_of + within)
        )
        return expires_soon, F.struct(
            F.lit(document).alias("document"), valid_to.alias("valid_to")
        )

    expirations = F.inline(
        values_where([build_expiry_case("passport"), build_expiry_case("account")])
    )
    owners = bank.distinct_owners("passport").dropna(subset=["passport"])
    return (
        lookup(
            owners.select("card_num", "passport", expirations), last_uses, "card_num"
        )
        .groupBy("passport", "document")
        .agg(
            F.min("valid_to").alias("valid_to"),
            F.count("*").alias("n_cards"),
            F.max("last_use_dt").alias("last_use_dt"),
        )
    )


def find_violations(
    transactions: DataFrame, blacklist: DataFrame, bank: BankTables
) -> DataFrame:
    """Summarize transactions made after a document became invalid, by passport and reason.

    Only the latest blacklist is used, so removals are honoured. ``transactions`` must already be
    deduplicated.
    """
    blocked = get_latest_delivery(blacklist).groupBy("passport")
    blocked = blocked.agg(F.min("passport_date").alias("blocked_since"))
    owners = bank.distinct_owners("passport").dropna(subset=["passport"])
    with_owners = lookup(
        transactions, lookup(owners, blocked, "passport", "left"), "card_num"
    )
    event_time = F.col("transaction_date")
    return (
        with_owners.select(
            "passport",
            event_time,
            _explode_violation_reasons(
                blacklisted=event_time >= F.col("blocked_since")
            ),
        )
        .groupBy("passport", "reason")
        .agg(
            F.min(event_time).alias("first_event_dt"),
            F.max(event_time).alias("last_event_dt"),
            F.count("*").alias("n_transactions"),
        )
    )


def screen(deliveries: DataFrame, blacklist: DataFrame, owners: DataFrame) -> DataFrame:
    """Return document alerts for delivered rows, using the blacklist of each row's feed date.

    ``owners`` is the result of ``BankTables.distinct_owners`` by client and passport.
    """
    blacklisted = blacklist.select(
        "passport", "feed_date", F.lit(True).alias("listed")
    ).distinct()
    transactions = deliveries.select(
        "transaction_id", "transaction_date", "card_num", "feed_date"
    )
    with_owners = lookup(transactions.distinct(), owners, "card_num")
    with_blacklist = lookup(with_owners, blacklisted, ["passport", "feed_date"], "left")
    reason = _explode_violation_reasons(blacklisted=F.col("listed"))
    return with_blacklist.select(
        "transaction_id", "feed_date", "card_num", "client_id", reason
    )


def _explode_violation_reasons(blacklisted: Column) -> Column:
    """Generate one ``reason`` row for each document check that a transaction fails."""
    event_time = F.col("transaction_date")
    reasons = values_where(
        [
            (event_time > F.col("passport_valid_to"), "passport_expired"),
            (event_time > F.col("account_valid_to"), "account_expired"),
            (blacklisted, "passport_blacklisted"),
        ]
    )
    return F.explode(reasons).alias("reason")
