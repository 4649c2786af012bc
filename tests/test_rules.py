"""Test boundary conditions of the four fraud rules, using synthetic customers and cards."""

from datetime import date, timedelta
from decimal import Decimal

from swipewatch.fraud import city_hop, probing, report
from swipewatch.plans import fraud
from swipewatch.schemas import REPORT, TERMINALS, TRANSACTIONS
from tests.support import assert_same_rows, at, create_df, write_tables

DAY = date(2024, 3, 1)
START = at("2024-03-01 10:00")
PAST, FUTURE = at("2024-03-10"), at("2030-01-01")


def make_transaction(card, txn_id, seconds, amount=1, result="SUCCESS", terminal="X"):
    timestamp = None if seconds is None else START + timedelta(seconds=seconds)
    return (
        str(txn_id),
        timestamp,
        amount and Decimal(amount),
        card,
        "PAYMENT",
        result,
        terminal,
        DAY,
    )


def collect_event_offsets(hits):
    return [
        (row.card_num, (row.event_dt - START).total_seconds()) for row in hits.collect()
    ]


def test_city_hop(spark):
    events_by_card = {
        "just in time": [("X", 0), ("Y", 3599)],
        "a full hour": [("X", 0), ("Y", 3600)],
        "there and back": [("X", 0), ("Y", 600), ("X", 1200)],
        "unknown terminal between": [("X", 0), ("unknown", 600), ("Y", 1200)],
        "no city between": [("X", 0), ("no city", 600), ("Y", 1200)],
        "moved terminal": [("moved", 0)],
        "undated": [("X", 0), ("Y", None)],
        None: [("X", 0), ("Y", 1)],
    }
    cities = [
        ("X", "Omsk"),
        ("Y", "Ufa"),
        ("no city", None),
        ("moved", "Omsk"),
        ("moved", "Ufa"),
    ]
    rows = [
        make_transaction(card, txn_id, seconds, terminal=terminal)
        for card, events in events_by_card.items()
        for txn_id, (terminal, seconds) in enumerate(events)
    ]
    hits = city_hop.find_city_hop_hits(
        create_df(spark, rows, TRANSACTIONS.fact_schema),
        create_df(
            spark,
            [(terminal, "POS", city, "", DAY) for terminal, city in cities],
            TERMINALS.fact_schema,
        ),
    )
    assert dict(collect_event_offsets(hits)) == {
        "just in time": 3599,
        "there and back": 600,
        "unknown terminal between": 1200,
        "moved terminal": 0,
    }


def test_amount_probing(spark):
    def make_attempts(card, amounts, seconds, first_id=10):
        rejects = [
            make_transaction(card, first_id + n, 0, amount, "REJECT")
            for n, amount in enumerate(amounts[:-1])
        ]
        return [
            *rejects,
            make_transaction(card, first_id + len(rejects), seconds, amounts[-1]),
        ]

    decreasing_amounts = [400, 300, 200, 100]
    rows = [
        *make_attempts("just in time", decreasing_amounts, 1199),
        *make_attempts("twenty minutes", decreasing_amounts, 1200),
        *make_attempts("success dated earlier", decreasing_amounts, -5000),
        *make_attempts("two rejections", decreasing_amounts[1:], 1),
        *make_attempts("four rejections", [500, *decreasing_amounts], 600),
        *make_attempts("equal amounts", [400, 300, 300, 100], 1),
        *make_attempts("missing amount", [400, None, 200, 100], 1),
        *make_attempts("ids sort as text", decreasing_amounts, 1, first_id=8),
        *make_attempts("first resent", decreasing_amounts, 1),
        make_transaction("first resent", 10, 0, 400, "REJECT"),
        *make_attempts("second resent", decreasing_amounts, 1),
        make_transaction("second resent", 11, 0, 300, "REJECT"),
    ]
    hits = probing.find_probing_hits(
        create_df(spark, rows, TRANSACTIONS.fact_schema), "feed_date"
    )
    expected = {
        "just in time": 1199,
        "success dated earlier": -5000,
        "four rejections": 600,
        "first resent": 1,
    }
    assert_same_rows(collect_event_offsets(hits), expected.items())


def test_document_rules(spark, tmp_path):
    passport_expiries = {
        "expired": PAST,
        "expired and listed": PAST,
        "delisted": FUTURE,
        "ends at run time": fraud.RUN_TIME,
        "never ends": None,
    }
    clients = [
        (name, "Last", "First", None, None, name, expiry, "phone", None, None)
        for name, expiry in passport_expiries.items()
    ]
    data_dir = write_tables(
        tmp_path,
        bank_clients=[
            *clients,
            ("idle", "Co", None, "Holder", None, "expired", *[None] * 4),
        ],
        bank_accounts=[(name, None, name, None, None) for name in passport_expiries]
        + [("ended", PAST, "never ends", None, None)],
        bank_cards=[
            (f"{name}  ", name, None, None) for name in [*passport_expiries, "ended"]
        ],
        card_transactions=[
            make_transaction(name, n, n)
            for name in passport_expiries
            for n in (1, 0, None)
        ]
        + [make_transaction("ended", 2, 60)],
        blacklist_snapshots=[
            (None, "delisted", DAY),
            (None, "expired and listed", PAST.date()),
        ],
    )
    assert_same_rows(
        fraud.fraud_bad_passport(spark, data_dir).select("event_dt", "passport", "fio"),
        [
            (START, name, "Last First ")
            for name in ("expired", "expired and listed", "delisted")
        ]
        + [(START, "expired", "Co  Holder")],
    )
    first_txn_time = START + timedelta(seconds=60)
    assert_same_rows(
        fraud.fraud_expired_account(spark, data_dir),
        [
            (
                first_txn_time,
                "never ends",
                "Last First ",
                "phone",
                report.EXPIRED_ACCOUNT,
                fraud.RUN_TIME,
            )
        ],
    )


def test_only_unreported_hits_are_appended(spark, warehouse):
    reported = (START, "P1", "name", "phone", report.CITY_HOP, PAST)
    undated = (None, *reported[1:])
    other_rule = (*reported[:4], report.AMOUNT_PROBING, FUTURE)
    renamed = (*reported[:2], "new name", "new phone", report.CITY_HOP, FUTURE)
    with warehouse.change() as change:
        report.append_hits(change, create_df(spark, [reported, undated], REPORT))
        second_batch = create_df(
            spark, [renamed, undated, other_rule, other_rule], REPORT
        )
        assert_same_rows(
            report.append_hits(change, second_batch), [undated, other_rule, other_rule]
        )
    assert report.read_report(warehouse.snapshot()).count() == 5
