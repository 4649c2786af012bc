"""Generate random low-cardinality tables where nulls, ties, duplicates and late rows often coincide.

All names, passports, phone numbers and card numbers are synthetic.
"""

import random
import unicodedata
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from swipewatch.analytics.clients import PLACEHOLDER_PHONE
from swipewatch.functions.clock import OPEN_END, TICK
from tests.support import text_file, workbook

# In the test time zone, daylight saving time starts on 10 March and skips an hour.
DAYS = [date(2024, 3, day) for day in (5, 6, 7, 9, 10, 13, 14)]
CARDS = ["busy", "busy", "busy", "c1", "c2", "c3", "c4", " c5", "c1 ", "unknown"]
TERMINALS = [f"T{number}" for number in range(12)]
CITIES = [
    "Омск",
    "ОМСК",
    "Омск ",
    "Tver",
    "Ufa",
    "\U0001f3d9",
    "\N{FULLWIDTH DIGIT ONE}",
]
PASSPORTS = [f"P{number}" for number in range(25)] + [""]
NFD_LAST_NAME = unicodedata.normalize("NFD", "Йолкин")
LAST_NAMES = [
    "Йолкин",
    NFD_LAST_NAME,
    " ЙОЛКИН",
    "Йолкина",
    "Юолкин",
    "Йоклин",
    "олкин",
    "",
    "я",
]
RESULTS = ["REJECT"] * 5 + ["SUCCESS"] * 4 + ["REJECT ", "success"]


class RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def midnight(self):
        return self.maybe(
            datetime(2024, 2, 27) + timedelta(days=self.randrange(40)), 0.2
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 12)
        self.shuffle(rows)
        return rows


def tables(seed):
    """Generate all input tables as lists of tuples, keyed by table name."""
    rng = RandomDataGenerator(seed)
    feeds = (
        _generate_transactions(rng),
        _generate_blacklist(rng),
        _generate_terminals(rng),
    )
    return {
        "card_transactions": feeds[0],
        "blacklist_snapshots": feeds[1],
        "terminal_snapshots": feeds[2],
        "terminal_history": _generate_terminal_history(rng),
        "inbox_files": inbox(*feeds, days=DAYS[:3]),
        "dispute_cases": _generate_disputes(rng, feeds[0]),
        **_generate_bank_tables(rng),
    }


def inbox(transactions, blacklist, terminals, days):
    """Serialize the given days as inbox files from two offices, truncating timestamps to seconds."""
    transactions = [
        (transaction_id, event_time and event_time.replace(microsecond=0), *rest)
        for transaction_id, event_time, *rest in transactions
    ]
    feed_specs = [
        ("transactions", "txt", text_file, transactions),
        ("passport", "xlsx", workbook, blacklist),
        ("terminals", "xlsx", workbook, terminals),
    ]
    return [
        (
            f"{prefix}_{day:%Y%m%d}_{office}.{extension}",
            day,
            datetime.combine(day, time(0, len(prefix))) + timedelta(days=1 + office),
            serialize([row[:-1] for row in rows if row[-1] == day][office::2]),
        )
        for day in days
        for office in (0, 1)
        for prefix, extension, serialize, rows in feed_specs
    ]


def _generate_transactions(rng):
    rows, transaction_id = [], 980
    for day_index, day in enumerate(DAYS):
        for _ in range(22):
            card = rng.choice(CARDS)
            terminal = rng.choice(TERMINALS)
            amount = rng.randrange(9)
            event_time = datetime.combine(day, time.min) + timedelta(
                minutes=rng.randrange(-60, 200, 5)
            )
            is_amount_guessing = rng.random() < 0.5
            num_attempts = rng.randint(1, 7)
            for attempt in range(num_attempts):
                transaction_id += 1
                amount -= rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
                event_time += timedelta(minutes=rng.choice([0, 0, 5, 5, 10]))
                event_time += timedelta(microseconds=rng.choice([0] * 12 + [1, -1]))
                result = "REJECT" if attempt < num_attempts - 1 else "SUCCESS"
                row = [
                    str(transaction_id),
                    event_time,
                    Decimal(amount) / 2,
                    card,
                    rng.choice(["PAYMENT", "DEPOSIT"]),
                    result if is_amount_guessing else rng.choice(RESULTS),
                    (
                        terminal
                        if rng.random() < 0.8
                        else rng.choice([*TERMINALS, "nowhere"])
                    ),
                ]
                delivery_day = (
                    day if rng.random() < 0.8 else rng.choice(DAYS[day_index:])
                )
                rows.append((*[rng.maybe(value, 0.02) for value in row], delivery_day))
                if rng.random() < 0.15:
                    row[2] += rng.choice([0, 0, 1])
                    for redelivery_day in DAYS[
                        day_index : day_index + rng.randint(1, 3)
                    ]:
                        rows.append(
                            (*[rng.maybe(value, 0.1) for value in row], redelivery_day)
                        )
    return rng.with_repeats(rows) + [rows[3]] * 40


def _generate_terminals(rng):
    rows = []
    for terminal in TERMINALS:
        city, address = rng.choice(CITIES), "a"
        for day in DAYS:
            city = rng.choice(CITIES) if rng.random() < 0.07 else city
            address = rng.choice("abc") if rng.random() < 0.3 else address
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                rows.append((*map(rng.maybe, [terminal, "POS", city, address]), day))
    return rng.with_repeats(rows)


def _generate_blacklist(rng):
    rows = []
    for passport in rng.sample(PASSPORTS, 6) + ["stranger"]:
        blacklisted_at = rng.midnight()
        for day in DAYS[1:-1]:
            blacklisted_at = rng.midnight() if rng.random() < 0.3 else blacklisted_at
            for _ in range(rng.choice([0, 1, 1, 2])):
                rows.append((rng.maybe(blacklisted_at), rng.maybe(passport), day))
    return rng.with_repeats(rows)


def _generate_terminal_history(rng):
    start_times = [
        datetime(2023, 6, 1),
        datetime(2023, 10, 1, 0, 8, 32),
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 3, 6),
        datetime(2024, 3, 7),
    ]
    end_times = [
        start - ticks * TICK for start in start_times for ticks in (0, 1, 2)
    ] + [OPEN_END] * 9
    rows = [
        (
            rng.one_of([*TERMINALS[2:], "gone"]),
            rng.maybe("POS"),
            rng.one_of(CITIES[:2]),
            rng.maybe("a"),
            rng.choice([0, 0, 0, 0, 1, 2]),
            rng.choice(start_times),
            rng.choice(end_times),
        )
        for _ in range(60)
    ]
    return rng.with_repeats(rows)


def _generate_bank_tables(rng):
    client_ids = [f"{number:03d}" for number in range(30)]
    account_numbers = [f"A{number}" for number in range(24)] + [""]
    clients = [
        (
            rng.one_of(client_ids),
            rng.one_of(LAST_NAMES),
            rng.one_of(["Ия", "ия ", "Лев"]),
            rng.maybe("Ильич", 0.3),
            rng.maybe(datetime(1950, 1, 1)),
            rng.one_of(PASSPORTS),
            rng.midnight(),
            rng.one_of([PLACEHOLDER_PHONE] * 9 + [""] * 9 + PASSPORTS),
            rng.midnight(),
            rng.maybe(rng.midnight(), 0.5),
        )
        for _ in range(36)
    ]
    account_holder_ids = [*client_ids, "nobody"]
    accounts = [
        (
            rng.one_of(account_numbers),
            rng.midnight(),
            rng.one_of(account_holder_ids),
            rng.midnight(),
            None,
        )
        for _ in range(32)
    ]
    cards = [
        (
            rng.maybe(card + rng.choice(["", " ", "   ", "\t"])),
            rng.one_of(account_numbers),
            None,
            None,
        )
        for card in CARDS[2:-1] * 3
    ]
    bank_tables = {
        "bank_clients": clients,
        "bank_accounts": accounts,
        "bank_cards": cards,
    }
    return {name: rng.with_repeats(rows) for name, rows in bank_tables.items()}


def _generate_disputes(rng, transactions):
    return [
        (
            case_id,
            rng.maybe(row[0]),
            rng.maybe(row[3]),
            datetime(2024, 3, rng.randint(6, 18)),
            rng.one_of([0, 0, 0, 1, 2]),
        )
        for case_id, row in enumerate(rng.choices(transactions, k=30))
    ]
