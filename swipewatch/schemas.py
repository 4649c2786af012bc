"""Fixed schemas of the feeds, the bank's master data and the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DAY = DateType()
COUNT = LongType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """Specification of a daily source feed.

    ``prefix`` is the file name prefix, ``types`` maps columns to data types in file order, ``key``
    identifies a row within a day and ``widths`` sets maximum string lengths, in code points.
    """

    name: str
    prefix: str
    key: str
    types: Mapping[str, DataType]
    widths: Mapping[str, int]
    is_workbook: bool

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.types if name != self.key]

    @property
    def fact_schema(self) -> StructType:
        return build_schema(**self.types, feed_date=DAY)

    @property
    def history_schema(self) -> StructType:
        return build_schema(
            **self.types,
            deleted_flg=IntegerType(),
            effective_from=TIME,
            effective_to=TIME,
        )


TRANSACTIONS = Feed(
    name="transactions",
    prefix="transactions",
    key="transaction_id",
    types={
        "transaction_id": TEXT,
        "transaction_date": TIME,
        "amount": MONEY,
        "card_num": TEXT,
        "oper_type": TEXT,
        "oper_result": TEXT,
        "terminal": TEXT,
    },
    widths={
        "transaction_id": 11,
        "card_num": 19,
        "oper_type": 20,
        "oper_result": 20,
        "terminal": 15,
    },
    is_workbook=False,
)

BLACKLIST = Feed(
    name="blacklist",
    prefix="passport",
    key="passport",
    types={"passport_date": TIME, "passport": TEXT},
    widths={"passport": 11},
    is_workbook=True,
)

TERMINALS = Feed(
    name="terminals",
    prefix="terminals",
    key="terminal_id",
    types={
        "terminal_id": TEXT,
        "terminal_type": TEXT,
        "terminal_city": TEXT,
        "terminal_address": TEXT,
    },
    widths={
        "terminal_id": 6,
        "terminal_type": 4,
        "terminal_city": 40,
        "terminal_address": 80,
    },
    is_workbook=True,
)

FEEDS = (TRANSACTIONS, BLACKLIST, TERMINALS)

# The oper_result values recognized by the rules.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

CLIENTS = build_schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=TIME,
    passport_num=TEXT,
    passport_valid_to=TIME,
    phone=TEXT,
    create_dt=TIME,
    update_dt=TIME,
)
ACCOUNTS = build_schema(
    account=TEXT, valid_to=TIME, client=TEXT, create_dt=TIME, update_dt=TIME
)
CARDS = build_schema(card_num=TEXT, account=TEXT, create_dt=TIME, update_dt=TIME)

# The first column of each bank table is its key.
BANK_TABLES = {"bank_clients": CLIENTS, "bank_accounts": ACCOUNTS, "bank_cards": CARDS}

INBOX = build_schema(
    file_name=TEXT, feed_date=DAY, arrived_at=TIME, content=BinaryType()
)
RESENDS = StructType([StructField("resend_id", COUNT), *INBOX])

DISPUTES = build_schema(
    case_id=LongType(),
    transaction_id=TEXT,
    card_num=TEXT,
    opened_at=TIME,
    is_fraud=IntegerType(),
)

REPORT = build_schema(
    event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT, report_dt=TIME
)
