"""DuckDB reference queries for the audit jobs."""

from swipewatch.plans.history_sql import daily_open_versions_sql
from swipewatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS

_FEED_TABLES = {
    "card_transactions": TRANSACTIONS,
    "blacklist_snapshots": BLACKLIST,
    "terminal_snapshots": TERMINALS,
}

LOAD_COUNTS = " UNION ALL ".join(f"""(
    {daily_open_versions_sql(table, feed)},
    in_force AS (
        SELECT n, {feed.key} AS id, effective_from AS since FROM state WHERE deleted_flg = 0),
    counts AS (
        SELECT n, count(*) FILTER (old_since IS NULL) AS n_new,
               count(*) FILTER (old_since <> since) AS n_changed,
               count(*) FILTER (since IS NULL) AS n_deleted
        FROM in_force
        FULL JOIN (SELECT n + 1 AS n, id, since AS old_since FROM in_force) USING (n, id)
        GROUP BY n)
    SELECT '{feed.name}' AS feed, feed_date,
           (SELECT count(*) FROM {table} t WHERE t.feed_date = days.feed_date) AS n_fact,
           coalesce(COLUMNS(['n_new', 'n_changed', 'n_deleted']), 0),
           (SELECT count(DISTINCT (id, since)) FROM in_force f WHERE f.n <= days.n) AS n_history
    FROM days LEFT JOIN counts USING (n))""" for table, feed in _FEED_TABLES.items())

_ANY_NULL = " OR ".join(f"{name} IS NULL" for name in TRANSACTIONS.columns)

TRANSACTION_FEED_PROFILE = f"""
SELECT feed_date, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids,
       count(*) - count(DISTINCT whole) AS n_repeats,
       count(*) FILTER ({_ANY_NULL}) AS n_incomplete,
       count(*) FILTER (transaction_id IS NOT NULL AND first_day < feed_date) AS n_resent,
       count(*) FILTER (delay > 0) AS n_late, count(*) FILTER (delay < 0) AS n_ahead,
       coalesce(max(delay) FILTER (delay > 0), 0)::INT AS max_days_late,
       count(*) FILTER (oper_result NOT IN ('SUCCESS', 'REJECT')) AS n_odd_result
FROM (SELECT *, t AS whole, feed_date - transaction_date::DATE AS delay,
             min(feed_date) OVER (PARTITION BY transaction_id) AS first_day
      FROM card_transactions t)
GROUP BY 1
"""

INVALID_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {date_expr} AS feed_date, {key_expr} AS key_value,
           count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM {table} t GROUP BY 2, 3 HAVING key_value IS NULL OR n_rows > 1
    """
    for table, date_expr, key_expr in [
        *[(table, "feed_date", feed.key) for table, feed in _FEED_TABLES.items()],
        ("bank_clients", "NULL::DATE", "client_id"),
        ("bank_accounts", "NULL::DATE", "account"),
        ("bank_cards", "NULL::DATE", "rtrim(card_num, ' ')"),
    ]
)

_FOREIGN_KEYS = {
    "transaction_card": (
        "card_num FROM card_transactions",
        "rtrim(card_num, ' ') FROM bank_cards",
    ),
    "transaction_terminal": (
        "terminal FROM card_transactions",
        "terminal_id FROM terminal_snapshots",
    ),
    "card_account": ("account FROM bank_cards", "account FROM bank_accounts"),
    "account_client": ("client FROM bank_accounts", "client_id FROM bank_clients"),
}

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{fk_name}' AS link, missing_value, count(*) AS n_rows
    FROM (SELECT {child_keys_sql}) pointers(missing_value)
    ANTI JOIN (SELECT {parent_keys_sql}) targets(missing_value) USING (missing_value)
    GROUP BY 2
    """ for fk_name, (child_keys_sql, parent_keys_sql) in _FOREIGN_KEYS.items())
