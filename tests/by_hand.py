"""Pure-Python reference implementation of the inbox job, sharing no logic with the library."""

import csv
import io
import re
import zipfile
from collections import defaultdict, namedtuple
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from xml.dom import minidom

import pyarrow.parquet as pq

from swipewatch.fraud.report import (
    AMOUNT_PROBING,
    BAD_PASSPORT,
    CITY_HOP,
    EXPIRED_ACCOUNT,
)

OPEN_END = datetime(2999, 12, 31, 23, 59, 59)

# Per file prefix: the maximum length or type of each column, and the index of the key column.
LAYOUTS = {
    "transactions": [11, "time", "amount", 19, 20, 20, 15],
    "passport": ["time", 11],
    "terminals": [6, 4, 40, 80],
}
KEY_INDEXES = {"transactions": 0, "passport": 1, "terminals": 0}

Version = namedtuple("Version", "values flag start end")
Use = namedtuple("Use", "id version time amount card kind result terminal")


def table(data_dir, name):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    row_type = namedtuple(name, arrow_table.column_names)
    return [row_type(**values) for values in arrow_table.to_pylist()]


def nulls_last(values):
    return [(value is None, value) for value in values]


def index(rows, key_fn):
    """Group rows by key, skipping null keys so that they never match a lookup."""
    rows_by_key = defaultdict(list)
    for row in rows:
        if key_fn(row) is not None:
            rows_by_key[key_fn(row)].append(row)
    return rows_by_key


@dataclass
class StagedFile:
    name: str
    day: date
    feed: str
    readable: bool
    rows: list

    @property
    def keys(self):
        return {row[KEY_INDEXES[self.feed]] for row in self.rows} - {None}

    @property
    def valid(self):
        parsed_rows = [parse_row(row, LAYOUTS[self.feed]) for row in self.rows]
        return [row for row in parsed_rows if row]


def read_staged_files(data_dir):
    files = []
    for name, day, _, content in table(data_dir, "inbox_files"):
        for feed in filter(name.startswith, LAYOUTS):
            rows = (
                read_text(content)
                if feed == "transactions"
                else read_workbook(content, feed)
            )
            files.append(StagedFile(name, day, feed, rows is not None, rows or []))
    return files


def read_text(content):
    lines = [
        line
        for line in re.split("\r?\n", content.decode("utf-8-sig", "replace"))
        if line
    ]
    rows = csv.reader(lines[1:], delimiter=";")
    return [[field or None for field in row] + [None] * (7 - len(row)) for row in rows]


def read_workbook(content, feed):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    book = zipfile.ZipFile(io.BytesIO(content))
    layout = LAYOUTS[feed]

    def find_elements(member, tag):
        paths = [name for name in book.namelist() if name.endswith(member.lstrip("/"))]
        return (
            minidom.parseString(book.read(paths[0])).getElementsByTagName(tag)
            if paths
            else []
        )

    def get_text(element, tag):
        parts = element.getElementsByTagName(tag)
        return "".join(node.data for part in parts for node in part.childNodes)

    relationships = find_elements("workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = defaultdict(lambda: [None] * len(layout))
    for cell in find_elements(sheet_path, "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        column = ord(address[0]) - ord("A")
        value = get_text(cell, "v") or get_text(cell, "t")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif not cell_type and layout[column] == "time":
            value = str(
                datetime(1899, 12, 30)
                + timedelta(seconds=int(float(value) * 86400 + 0.5))
            )
        rows[int(address[1:])][column] = value or None
    return [row for row_number, row in rows.items() if row_number > 1 and any(row)]


def parse_row(row, layout):
    try:
        return tuple(
            parse_typed_value(text, spec)
            for text, spec in zip(row, layout, strict=True)
        )
    except ValueError:
        return None


def parse_typed_value(text, spec):
    if text is None or (isinstance(spec, int) and len(text) <= spec):
        return text
    if spec == "time" and re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII
    ):
        return datetime.fromisoformat(text)
    if spec == "amount" and re.fullmatch(r"-?\d+([.,]\d+)?", text, re.ASCII):
        amount = Decimal(text.replace(",", ".")).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        if abs(amount) < 10**8:
            return amount
    raise ValueError(text)


def merge_snapshot(history, snapshot, key_index, now):
    """Merge a snapshot into an SCD Type 2 history and return the resulting versions."""
    rows_by_key = index(snapshot, lambda row: row[key_index])
    incoming = {key: min(rows, key=nulls_last) for key, rows in rows_by_key.items()}
    active_rows = [v.values for v in history if v.flag == 0 and v.start <= now <= v.end]
    current = index(active_rows, lambda values: values[key_index])

    def is_unchanged(key):
        pairs = [
            pair
            for old in current[key]
            for pair in zip(old, incoming[key], strict=True)
        ]
        return all(None in (old, new) or old == new for old, new in pairs)

    unchanged = set(filter(is_unchanged, set(current) & set(incoming)))
    keys_to_close = set(current) - unchanged
    end = now - timedelta(seconds=1)
    existing = [
        (
            v._replace(end=end)
            if v.end == OPEN_END and v.values[key_index] in keys_to_close
            else v
        )
        for v in history
    ]
    return existing + [
        Version(incoming[key], 0, now, OPEN_END) for key in set(incoming) - unchanged
    ]


def owners(data_dir):
    """Join cards to accounts and clients, returning (card number, account, client) tuples."""
    accounts = index(table(data_dir, "bank_accounts"), lambda row: row.account)
    clients = index(table(data_dir, "bank_clients"), lambda row: row.client_id)
    return [
        (card.card_num.rstrip(" "), account, client)
        for card in table(data_dir, "bank_cards")
        for account in accounts[card.account]
        for client in clients[account.client]
        if card.card_num is not None
    ]


def find_fraud_events(histories, data_dir, now):
    """Apply the four fraud rules and return the report rows."""
    clients = table(data_dir, "bank_clients")
    terminals = index(
        [v.values for v in histories["terminals"]], lambda values: values[0]
    )
    txns = [Use(v.values[0], v.start, *v.values[1:]) for v in histories["transactions"]]
    txns_by_card = index(txns, lambda txn: txn.card)
    invalid_passports = {v.values[1] for v in histories["passport"]}
    invalid_passports |= {
        c.passport_num for c in clients if (c.passport_valid_to or now) < now
    }

    events, violation_times = [], defaultdict(list)
    for card, account, client in owners(data_dir):
        events += [
            (time, client, CITY_HOP)
            for time in find_city_change_times(txns_by_card[card], terminals)[:1]
        ]
        events += [
            (time, client, AMOUNT_PROBING)
            for time in find_amount_guessing_times(txns_by_card[card])
        ]
        for txn in txns_by_card[card]:
            if client.passport_num in invalid_passports:
                violation_times[client.passport_num, BAD_PASSPORT].append(txn.time)
            if (account.valid_to or now) < now:
                violation_times[client.passport_num, EXPIRED_ACCOUNT].append(txn.time)
    clients_by_passport = index(clients, lambda client: client.passport_num)
    for (passport, rule), times in violation_times.items():
        first_time = min(filter(None, times), default=None)
        events += [
            (first_time, client, rule) for client in clients_by_passport[passport]
        ]
    return [
        (time, c.passport_num, format_full_name(c), c.phone, rule, now)
        for time, c, rule in events
    ]


def format_full_name(client):
    return " ".join(
        part or "" for part in (client.last_name, client.first_name, client.patronymic)
    )


def find_city_change_times(txns, terminals):
    visits = [
        (txn.time, txn.id, city)
        for txn in txns
        for _, _, city, _ in terminals[txn.terminal]
    ]
    return [
        time
        for (prev_time, _, prev_city), (time, _, city) in pairwise(
            sorted(visits, key=nulls_last)
        )
        if None not in (time, city, prev_city)
        and city != prev_city
        and time - prev_time < timedelta(hours=1)
    ]


def find_amount_guessing_times(txns):
    sorted_txns = sorted(txns, key=nulls_last)
    windows = [sorted_txns[start : start + 4] for start in range(len(sorted_txns))]
    return [
        window[-1].time
        for window in windows
        if [txn.result for txn in window] == ["REJECT", "REJECT", "REJECT", "SUCCESS"]
        and None
        not in [window[0].time, window[-1].time, *[txn.amount for txn in window]]
        and all(prev.amount > curr.amount for prev, curr in pairwise(window))
        and window[-1].time - window[0].time < timedelta(minutes=20)
    ]


def is_delivery_accepted(files, quarantine):
    """Return whether one day's files pass validation."""
    file_counts = {sum(file.feed == feed for file in files) for feed in LAYOUTS}
    all_valid = all(len(file.valid) == len(file.rows) for file in files)
    return (
        len(file_counts) == 1
        and all(file.readable for file in files)
        and (quarantine or all_valid)
    )


def build_report(data_dir, quarantine=False, max_days=None):
    """Process the inbox and return the fraud report."""
    return load(data_dir, quarantine, max_days)[1]


def append_new_events(report, events):
    """Return the report extended with the events it does not already contain."""
    existing_keys = {(*row[:2], row[4]) for row in report if None not in row[:2]}
    return report + [
        event for event in events if (*event[:2], event[4]) not in existing_keys
    ]


def load(data_dir, quarantine=False, max_days=None):
    """Process the inbox day by day and return the histories and the fraud report."""
    terminal_history = [
        Version(row[:4], *row[4:]) for row in table(data_dir, "terminal_history")
    ]
    histories = {"transactions": [], "passport": [], "terminals": terminal_history}
    report = []
    files_by_day = index(read_staged_files(data_dir), lambda file: file.day)
    for day in sorted(files_by_day)[:max_days]:
        if not is_delivery_accepted(files_by_day[day], quarantine):
            break
        now = datetime(day.year, day.month, day.day) + timedelta(days=1)
        for feed, key_index in KEY_INDEXES.items():
            snapshot = [
                row
                for file in files_by_day[day]
                if file.feed == feed
                for row in file.valid
            ]
            histories[feed] = merge_snapshot(histories[feed], snapshot, key_index, now)
        report = append_new_events(report, find_fraud_events(histories, data_dir, now))
    return histories, report
