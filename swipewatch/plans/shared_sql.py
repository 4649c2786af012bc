"""Shared DuckDB SQL fragments."""

from pyspark.sql.types import DataType

from swipewatch.schemas import TIME

TRANSACTION_VALUES = (
    "transaction_date, amount, card_num, oper_type, oper_result, terminal"
)
TERMINAL_VALUES = "terminal_type, terminal_city, terminal_address"

LATEST_TRANSACTIONS = f"""
SELECT * FROM card_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY feed_date DESC, {TRANSACTION_VALUES}) = 1
"""

DAILY_TRANSACTIONS = f"""
SELECT * FROM card_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, feed_date ORDER BY {TRANSACTION_VALUES}) = 1
"""

DAILY_TERMINALS = f"""
SELECT * FROM terminal_snapshots WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY terminal_id, feed_date ORDER BY {TERMINAL_VALUES}) = 1
"""

DAILY_CITIES = """
SELECT terminal_id AS terminal, feed_date, min(terminal_city) AS city
FROM terminal_snapshots GROUP BY ALL
"""

LATEST_CITIES = f"""
SELECT terminal, city FROM ({DAILY_CITIES})
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY terminal)
"""

LATEST_BLACKLIST = """
SELECT * FROM blacklist_snapshots
WHERE feed_date = (SELECT max(feed_date) FROM blacklist_snapshots)
"""

PEOPLE = """
SELECT client_id, passport_num AS passport, passport_valid_to, phone,
       concat(last_name, ' ', first_name, ' ', patronymic) AS fio
FROM bank_clients
"""

OWNERS = f"""
SELECT rtrim(c.card_num, ' ') AS card_num, c.account, a.valid_to, p.*
FROM bank_cards c
JOIN bank_accounts a ON a.account = c.account
JOIN ({PEOPLE}) p ON p.client_id = a.client
"""


def as_text(expr: str, data_type: DataType) -> str:
    """Return SQL that converts an expression to a string, formatting timestamps to the second."""
    return (
        f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
        if data_type == TIME
        else f"{expr}::VARCHAR"
    )
