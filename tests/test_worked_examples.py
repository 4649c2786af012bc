"""Tests for reports on a synthetic three-customer dataset, with hand-computed expected rows.

Customer A has an expired passport and triggers the city-hop rule. B has an expired account and
uses a terminal that later moves to another city. C triggers the amount-probing rule.
"""

from datetime import date
from decimal import Decimal

import pytest

from swipewatch.fraud.report import (
    AMOUNT_PROBING,
    BAD_PASSPORT,
    CITY_HOP,
    EXPIRED_ACCOUNT,
)
from swipewatch.functions.clock import OPEN_END
from swipewatch.plans import activity, fraud, history
from tests.support import assert_same_rows, at, write_tables


def march(day, time=None):
    return at(f"2024-03-{day:02} {time}") if time else date(2024, 3, day)


def make_transaction(
    txn_id, card, txn_time, terminal, amount, result="SUCCESS", delivered=None
):
    feed_date = delivered or txn_time.date()
    return (
        f"{txn_id:02}",
        txn_time,
        Decimal(amount),
        card,
        "PAYMENT",
        result,
        terminal,
        feed_date,
    )


def make_terminal_row(terminal, city, day):
    return (terminal, "POS", city, "street", march(day))


def bank(*customers):
    """Build the three bank tables from (card, passport, passport expiry, account expiry) tuples."""
    return {
        "bank_cards": [(card, card, None, None) for card, *_ in customers],
        "bank_accounts": [
            (card, expiry, card, None, None) for card, *_, expiry in customers
        ],
        "bank_clients": [
            (card, card, "X", "Y", None, passport, expiry, f"phone {card}", None, None)
            for card, passport, expiry, _ in customers
        ],
    }


def version(terminal, city, start, end):
    return (terminal, "POS", city, "street", 0, at(start), at(end) if end else OPEN_END)


A_FIRST = march(1, "10:00")
A_HOP = march(4, "10:20")
B_FIRST = march(2, "09:00")
B_LAST = march(6, "09:00")
C_AMOUNT_GUESSING_TIME = march(7, "12:10")

TABLES = {
    **bank(
        ("a", "PA", march(2, "00:00"), at("2024-04-14")),
        ("b", "PB", None, march(3, "00:00")),
        ("c", "PC", march(20, "00:00"), None),
    ),
    "terminal_snapshots": [
        *[
            make_terminal_row(city[0], city, day)
            for city in ("Ufa", "Omsk")
            for day in (1, 5)
        ],
        make_terminal_row("M", "Tver", 1),
        make_terminal_row("M", "Perm", 5),
    ],
    "card_transactions": [
        make_transaction(1, "a", A_FIRST, "U", 10),
        make_transaction(2, "a", march(4, "10:00"), "U", 20),
        make_transaction(3, "a", A_HOP, "O", 5, "REJECT"),
        make_transaction(4, "b", B_FIRST, "M", 7),
        make_transaction(5, "b", B_LAST, "U", -3),
        make_transaction(11, "c", march(7, "12:00"), "O", 50, "REJECT"),
        make_transaction(12, "c", march(7, "12:04"), "O", 40, "REJECT"),
        make_transaction(13, "c", march(7, "12:06"), "O", 30, "REJECT"),
        make_transaction(14, "c", march(7, "12:08"), "O", 20, "REJECT"),
        make_transaction(15, "c", C_AMOUNT_GUESSING_TIME, "O", 10),
    ],
    "dispute_cases": [
        (1, "02", "a", C_AMOUNT_GUESSING_TIME, 1),
        (2, "01", "a", C_AMOUNT_GUESSING_TIME, 0),
        (3, "04", "b", C_AMOUNT_GUESSING_TIME, 0),
        (4, "15", "c", C_AMOUNT_GUESSING_TIME, None),
    ],
    "terminal_history": [
        version("sound", "Ufa", "2023-01-01", "2023-01-31 23:59:59"),
        version("sound", "Ufa", "2023-02-01", "2023-02-28 23:59:58"),
        version("sound", "Ufa", "2023-03-01", None),
        version("broken", "Ufa", "2023-01-01", None),
        version("broken", "Ufa", "2023-01-01", None),
        version("broken", "Omsk", "2022-01-01", "2023-01-01"),
        version("broken", "Omsk", "2021-02-01", "2021-01-01"),
    ],
}

OPEN_END_TEXT = "2999-12-31 23:59:59"
MINUTES_FROM_FIRST_REJECT = {2: 4, 3: 6, 4: 10, 5: 1000}

EXPECTED = {
    fraud.fraud_exposure: [
        ("PA", 2, 2, A_FIRST, 2, 30),
        ("PB", 2, 2, B_FIRST, 2, 4),
        ("PC", 1, 1, C_AMOUNT_GUESSING_TIME, 1, 10),
    ],
    fraud.rule_precision: [
        (BAD_PASSPORT, 1, 1, 0, 1.0, 1.0),
        (EXPIRED_ACCOUNT, 1, 0, 1, 0.0, 0.0),
        (CITY_HOP, 2, 1, 1, 0.5, 1.0),
        (AMOUNT_PROBING, 1, 0, 0, None, 0.0),
    ],
    fraud.fraud_summary_rollup: [
        ("day_rule", march(1), BAD_PASSPORT, 1, 1),
        ("day_rule", march(2), EXPIRED_ACCOUNT, 1, 1),
        ("day_rule", march(2), CITY_HOP, 1, 1),
        ("day_rule", march(4), CITY_HOP, 1, 1),
        ("day_rule", march(7), AMOUNT_PROBING, 1, 1),
        ("day", march(1), None, 1, 1),
        ("day", march(2), None, 2, 1),
        ("day", march(4), None, 1, 1),
        ("day", march(7), None, 1, 1),
        ("rule", None, BAD_PASSPORT, 1, 1),
        ("rule", None, EXPIRED_ACCOUNT, 1, 1),
        ("rule", None, CITY_HOP, 2, 2),
        ("rule", None, AMOUNT_PROBING, 1, 1),
        ("all", None, None, 5, 3),
    ],
    fraud.fraud_documents_event_time: [
        ("PA", "passport_expired", march(4, "10:00"), A_HOP, 2),
        ("PB", "account_expired", B_LAST, B_LAST, 1),
    ],
    fraud.fraud_probing_runs: [
        ("15", "c", C_AMOUNT_GUESSING_TIME, 10, 4, march(7, "12:00"), 50)
    ],
    fraud.city_hop_false_alarms: [
        ("a", A_HOP, A_HOP, "confirmed"),
        ("b", B_FIRST, None, "false_alarm"),
    ],
    fraud.city_hop_window_sweep: [
        (10, 0, 0),
        (30, 1, 1),
        (60, 1, 1),
        (120, 1, 1),
        (240, 1, 1),
    ],
    fraud.probing_threshold_sweep: [
        (n_rejects, limit, int(minutes < limit), int(minutes < limit))
        for n_rejects, minutes in MINUTES_FROM_FIRST_REJECT.items()
        for limit in (5, 10, 20, 40)
    ],
    fraud.expiring_documents: [
        ("PC", "passport", march(20, "00:00"), 1, C_AMOUNT_GUESSING_TIME)
    ],
    activity.common_point_of_compromise: [("U", 2, 1, 1.5)],
    history.history_compaction: [
        (
            "sound",
            "POS",
            "Ufa",
            "street",
            0,
            at("2023-01-01"),
            "2023-02-28 23:59:58",
            2,
        ),
        ("sound", "POS", "Ufa", "street", 0, at("2023-03-01"), OPEN_END_TEXT, 1),
        ("broken", "POS", "Ufa", "street", 0, at("2023-01-01"), OPEN_END_TEXT, 2),
        (
            "broken",
            "POS",
            "Omsk",
            "street",
            0,
            at("2022-01-01"),
            "2023-01-01 00:00:00",
            1,
        ),
    ],
    history.history_integrity_audit: [("broken", 4, 2, 1, 3, 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, tmp_path, job):
    assert_same_rows(job(spark, write_tables(tmp_path, **TABLES)), EXPECTED[job])


def test_risk_propagates_between_one_card_and_two_terminals(spark, tmp_path):
    only_a = {"card_transactions": TABLES["card_transactions"][:3]}
    # The card's risk score starts at 1 and becomes 1 - 0.85 * risk on each iteration.
    risk = 1 / 1.85 + (1 - 1 / 1.85) * 0.85**10
    assert_same_rows(
        activity.terminal_risk_propagation(
            spark, write_tables(tmp_path, **TABLES | only_a)
        ),
        [
            ("card", "a", risk),
            ("terminal", "U", (1 - risk) / 2),
            ("terminal", "O", (1 - risk) / 2),
        ],
    )


def test_detects_terminal_moves_across_gaps_and_nulls_and_within_a_day(spark, tmp_path):
    daily_cities_by_terminal = {
        "gap": [["Ufa"], [], ["Omsk"]],
        "null": [["Ufa"], [None], ["UFA "]],
        "twice": [["Ufa", "Omsk"], ["Ufa", "Omsk"], ["Ufa"]],
        "back": [["Ufa"], ["Omsk"], ["Ufa"]],
        "still": [["Ufa", "Ufa"], [None], ["Ufa"]],
    }
    snapshots = [
        make_terminal_row(terminal, city, day)
        for terminal, daily_cities in daily_cities_by_terminal.items()
        for day, cities in enumerate(daily_cities, start=1)
        for city in cities
    ]
    assert_same_rows(
        fraud.terminal_moves(
            spark, write_tables(tmp_path, terminal_snapshots=snapshots)
        ),
        [
            (march(3), "gap", "Ufa", "Omsk", False),
            (march(3), "null", "Ufa", "UFA ", True),
            (march(1), "twice", "Omsk", "Ufa", False),
            (march(2), "back", "Ufa", "Omsk", False),
            (march(3), "back", "Omsk", "Ufa", False),
        ],
    )


def test_late_arriving_rows_invalidate_probing_alerts_and_backdate_first_use(
    spark, tmp_path
):
    def make_probing_run(first_id, card, hour):
        return [
            make_transaction(
                first_id + 2 * i, card, march(2, f"{hour}:0{i}"), "U", 9 - i, result
            )
            for i, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"])
        ]

    rows = [
        *make_probing_run(10, "c", 10),
        *make_probing_run(20, "c", 11),
        *make_probing_run(30, "m", 10),
    ]
    rows += [*make_probing_run(40, "n", 10), make_transaction(1, "a", B_FIRST, "U", 1)]
    late_txns = [(11, "c"), (41, "n"), (2, "a")]
    rows += [
        make_transaction(txn_id, card, A_FIRST, "U", 1, delivered=march(3))
        for txn_id, card in late_txns
    ]
    bank_tables = bank(
        ("a", "PA", at("2020-01-01"), None),
        ("c", "PC", None, None),
        ("m", None, None, None),
        ("n", None, None, None),
    )
    data_dir = write_tables(tmp_path, card_transactions=rows, **bank_tables)
    assert_same_rows(
        fraud.fraud_report_outdated(spark, data_dir),
        [
            ("PA", "a X Y", "phone a", BAD_PASSPORT, B_FIRST, A_FIRST),
            ("PC", "c X Y", "phone c", AMOUNT_PROBING, march(2, "10:03"), None),
            (None, "n X Y", "phone n", AMOUNT_PROBING, march(2, "10:03"), None),
        ],
    )
