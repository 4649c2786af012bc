"""Expected results of the history jobs, as DuckDB SQL queries."""

from swipewatch.plans.shared_sql import (
    DAILY_TERMINALS,
    DAILY_TRANSACTIONS,
    LATEST_TRANSACTIONS,
    TERMINAL_VALUES,
    as_text,
)
from swipewatch.schemas import BLACKLIST, TERMINALS, TIME, TRANSACTIONS, Feed

_OPEN_END = "TIMESTAMP '2999-12-31 23:59:59'"
_END_AS_TEXT = f"* REPLACE ({as_text('effective_to', TIME)} AS effective_to)"
_FIRST_DAY = "(SELECT min(feed_date) FROM terminal_snapshots)"
_FIRST_RUN = f"({_FIRST_DAY} + INTERVAL 1 DAY)"


def _differs_sql(feed: Feed, inequality_op: str = "<>") -> str:
    return " OR ".join(
        f"before.{name} {inequality_op} today.{name}" for name in feed.values
    )


def daily_open_versions_sql(
    table: str, feed: Feed, inequality_op: str = "<>", if_absent: str = "NULL"
) -> str:
    """Build a recursive CTE that computes the open versions after each day ``n``.

    ``if_absent`` is the ``deleted_flg`` for a key not delivered that day; NULL means no version.
    """
    value_cols = ", ".join(feed.values)
    deleted_flag = f"CASE WHEN today.{feed.key} IS NULL THEN {if_absent} ELSE 0 END"
    is_changed = (
        f"today.{feed.key} IS NOT NULL AND ({_differs_sql(feed, inequality_op)})"
    )
    is_new_version = (
        f"(before.deleted_flg IS DISTINCT FROM {deleted_flag} OR {is_changed})"
    )
    next_values = ", ".join(
        f"CASE WHEN {is_new_version} AND today.{feed.key} IS NOT NULL THEN today.{v} ELSE before.{v} END"
        for v in feed.values
    )
    return f"""
    WITH RECURSIVE
    days AS (
        SELECT feed_date, row_number() OVER (ORDER BY feed_date) AS n FROM {table} GROUP BY 1),
    listed AS (
        SELECT * FROM {table} JOIN days USING (feed_date) WHERE {feed.key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {feed.key}, n ORDER BY {value_cols}) = 1),
    state AS (
        SELECT n, {feed.key}, {value_cols}, 0 AS deleted_flg,
               feed_date + INTERVAL 1 DAY AS effective_from
        FROM listed QUALIFY n = min(n) OVER (PARTITION BY {feed.key})
        UNION ALL
        SELECT days.n, before.{feed.key}, {next_values}, {deleted_flag},
               CASE WHEN {is_new_version} THEN days.feed_date + INTERVAL 1 DAY ELSE effective_from END
        FROM state before
        JOIN days ON days.n = before.n + 1
        LEFT JOIN listed today ON today.{feed.key} = before.{feed.key} AND today.n = days.n)
    """


def _history_sql(
    table: str, feed: Feed, inequality_op: str = "<>", if_absent: str = "NULL"
) -> str:
    return f"""
    {daily_open_versions_sql(table, feed, inequality_op, if_absent)}
    SELECT versions.* EXCLUDE (last_n),
           coalesce(feed_date + INTERVAL 1 DAY - INTERVAL 1 SECOND, {_OPEN_END}) AS effective_to
    FROM (SELECT {", ".join(feed.columns)}, deleted_flg, effective_from, max(n) AS last_n
          FROM state WHERE deleted_flg IS NOT NULL GROUP BY ALL) versions
    LEFT JOIN days ON days.n = last_n + 1
    """


def _feed_views_sql(table: str, feed: Feed) -> str:
    columns = ", ".join(f"one.{name}" for name in feed.columns)
    return f"""(
    {daily_open_versions_sql(table, feed)}, present AS (FROM state WHERE deleted_flg = 0)
    SELECT '{feed.name}' AS feed, * FROM (
        SELECT if(before.n IS NULL, 'new', 'changed') AS view_name, feed_date, {columns}
        FROM present one JOIN days USING (n)
        LEFT JOIN present before ON before.{feed.key} = one.{feed.key} AND before.n = one.n - 1
        WHERE before.effective_from IS DISTINCT FROM one.effective_from
        UNION ALL
        SELECT 'deleted', feed_date, {columns} FROM present one JOIN days ON days.n = one.n + 1
        ANTI JOIN present later ON later.{feed.key} = one.{feed.key} AND later.n = days.n
        UNION ALL
        SELECT 'current', feed_date, {columns} FROM present one JOIN days USING (n)
        WHERE n = (SELECT max(n) FROM days)))
    """


FEED_VIEWS = " UNION ALL BY NAME ".join(
    [
        _feed_views_sql("card_transactions", TRANSACTIONS),
        _feed_views_sql("blacklist_snapshots", BLACKLIST),
        _feed_views_sql("terminal_snapshots", TERMINALS),
    ]
)

TERMINAL_VERSIONS = _history_sql("terminal_snapshots", TERMINALS)
BLACKLIST_VERSIONS = _history_sql("blacklist_snapshots", BLACKLIST)
TRANSACTION_VERSIONS = _history_sql("card_transactions", TRANSACTIONS)

TERMINAL_HISTORY = f"SELECT {_END_AS_TEXT} FROM ({TERMINAL_VERSIONS})"
BLACKLIST_HISTORY = f"SELECT {_END_AS_TEXT} FROM ({BLACKLIST_VERSIONS})"
TRANSACTION_HISTORY = f"SELECT {_END_AS_TEXT} FROM ({TRANSACTION_VERSIONS})"

BLACKLIST_HISTORY_WITH_TOMBSTONES = f"""
SELECT {_END_AS_TEXT} FROM ({_history_sql("blacklist_snapshots", BLACKLIST, if_absent="1")})
"""

TRANSACTION_HISTORY_FROM_INCREMENTS = f"""
SELECT {_END_AS_TEXT}
FROM ({_history_sql("card_transactions", TRANSACTIONS, "IS DISTINCT FROM", if_absent="0")})
"""

TERMINAL_HISTORY_WITH_NULL_CHANGES = f"""
SELECT {_END_AS_TEXT} FROM ({_history_sql("terminal_snapshots", TERMINALS, "IS DISTINCT FROM")})
"""

_WITHOUT_LATE_DAY = (
    "(SELECT * FROM terminal_snapshots WHERE feed_date <> DATE '2024-03-07')"
)

LATE_DAY_DIFFERENCES = f"""
WITH stored AS ({_history_sql(_WITHOUT_LATE_DAY, TERMINALS)}), repaired AS ({TERMINAL_VERSIONS})
SELECT 'removed' AS action, {_END_AS_TEXT} FROM (FROM stored EXCEPT FROM repaired)
UNION ALL
SELECT 'added', {_END_AS_TEXT} FROM (FROM repaired EXCEPT FROM stored)
"""

_CURRENT_TERMINALS = f"""
SELECT terminal_id, {TERMINAL_VALUES} FROM terminal_history
WHERE deleted_flg = 0 AND {_FIRST_RUN} BETWEEN effective_from AND effective_to
"""

TERMINAL_CHANGES = f"""
WITH before AS ({_CURRENT_TERMINALS}),
today AS (SELECT * EXCLUDE (feed_date) FROM terminal_snapshots WHERE feed_date = {_FIRST_DAY})
SELECT 'new' AS change_type, * FROM today ANTI JOIN before USING (terminal_id)
UNION ALL
SELECT 'deleted', * FROM before ANTI JOIN today USING (terminal_id)
UNION ALL
SELECT 'changed', today.* FROM today JOIN before USING (terminal_id) WHERE {_differs_sql(TERMINALS)}
"""

MERGED_TERMINAL_HISTORY = f"""
WITH before AS ({_CURRENT_TERMINALS}),
today AS (SELECT * EXCLUDE (feed_date) FROM ({DAILY_TERMINALS}) WHERE feed_date = {_FIRST_DAY}),
changed AS (
    SELECT terminal_id FROM today JOIN before USING (terminal_id) WHERE {_differs_sql(TERMINALS)}),
closing AS (FROM changed UNION SELECT terminal_id FROM before ANTI JOIN today USING (terminal_id)),
opening AS (FROM changed UNION SELECT terminal_id FROM today ANTI JOIN before USING (terminal_id))
SELECT {_END_AS_TEXT} FROM (
    SELECT * REPLACE (
        CASE WHEN effective_to = {_OPEN_END} AND terminal_id IN (FROM closing)
             THEN {_FIRST_RUN} - INTERVAL 1 SECOND ELSE effective_to END AS effective_to)
    FROM terminal_history
    UNION ALL
    SELECT *, 0, {_FIRST_RUN}, {_OPEN_END} FROM today SEMI JOIN opening USING (terminal_id))
"""

BLACKLIST_CHANGES = """
WITH days AS (
    SELECT feed_date, lead(feed_date) OVER (ORDER BY feed_date) AS next_day
    FROM blacklist_snapshots GROUP BY 1),
today AS (
    SELECT feed_date, passport, min(passport_date) AS new_date, true AS is_listed
    FROM blacklist_snapshots WHERE passport IS NOT NULL GROUP BY ALL),
before AS (
    SELECT next_day AS feed_date, passport, new_date AS old_date, true AS was_listed
    FROM today JOIN days USING (feed_date) WHERE next_day IS NOT NULL)
SELECT feed_date, passport,
       CASE WHEN was_listed IS NULL THEN 'new' WHEN is_listed IS NULL THEN 'deleted'
            WHEN old_date <> new_date THEN 'changed' END AS change_type,
       old_date, new_date
FROM today FULL JOIN before USING (feed_date, passport)
WHERE change_type IS NOT NULL
"""

_CORRECTED_FIELDS = " UNION ALL ".join(f"""
    SELECT transaction_id, feed_date, '{name}' AS column_name,
           earlier.feed_date AS previous_feed_date,
           {as_text("earlier." + name, dtype)} AS old_value, {as_text(name, dtype)} AS new_value
    FROM pairs WHERE earlier.feed_date IS NOT NULL AND earlier.{name} IS DISTINCT FROM {name}
    """ for name, dtype in TRANSACTIONS.types.items())

TRANSACTION_CORRECTIONS = f"""
WITH pairs AS (
    SELECT *, lag(daily) OVER (PARTITION BY transaction_id ORDER BY feed_date) AS earlier
    FROM ({DAILY_TRANSACTIONS}) daily)
{_CORRECTED_FIELDS}
"""

UPSERTED_TRANSACTIONS = f"""
FROM ({LATEST_TRANSACTIONS})
JOIN (SELECT transaction_id, min(feed_date) AS first_feed_date,
             count(DISTINCT feed_date) AS n_deliveries
      FROM card_transactions GROUP BY 1) USING (transaction_id)
"""

TERMINALS_AS_OF = f"""
SELECT terminal_id, {TERMINAL_VALUES} FROM terminal_history
WHERE deleted_flg = 0 AND TIMESTAMP '2023-10-01 00:08:32' BETWEEN effective_from AND effective_to
"""

TERMINAL_INTEGRITY_VIOLATIONS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM terminal_history),
sound AS (FROM numbered WHERE effective_from <= effective_to),
overlapping AS (
    SELECT one.n FROM sound one JOIN sound other
    ON one.terminal_id IS NOT DISTINCT FROM other.terminal_id AND one.n <> other.n
    AND one.effective_from <= other.effective_to AND other.effective_from <= one.effective_to)
SELECT terminal_id, count(*) AS n_versions,
       count(*) FILTER (effective_to = {_OPEN_END}) AS n_open,
       count(*) FILTER (effective_to < effective_from) AS n_inverted,
       count(*) FILTER (n IN (FROM overlapping)) AS n_overlapping,
       count(*) - count(DISTINCT ({TERMINAL_VALUES}, deleted_flg, effective_from, effective_to))
           AS n_repeats
FROM numbered GROUP BY 1
HAVING terminal_id IS NULL OR n_open > 1 OR n_inverted + n_overlapping + n_repeats > 0
"""

ROLLED_BACK_HISTORY = f"""
SELECT {_END_AS_TEXT} FROM (
    SELECT * REPLACE (CASE WHEN effective_to >= TIMESTAMP '2023-12-31 23:59:59' THEN {_OPEN_END}
                           ELSE effective_to END AS effective_to)
    FROM terminal_history WHERE effective_from <= TIMESTAMP '2023-12-31 23:59:59')
"""

_SAME_VALUES = f"terminal_id, {TERMINAL_VALUES}, deleted_flg"

COMPACTED_HISTORY = f"""
WITH spans AS (
    SELECT *, count(*) AS copies FROM terminal_history
    WHERE terminal_id IS NOT NULL AND effective_from <= effective_to GROUP BY ALL),
reached AS (
    SELECT *, max(effective_to) OVER (
        PARTITION BY {_SAME_VALUES} ORDER BY effective_from, effective_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM spans),
numbered AS (
    SELECT *, count(*) FILTER (effective_from > reach + INTERVAL 1 SECOND) OVER (
        PARTITION BY {_SAME_VALUES} ORDER BY effective_from, effective_to) AS stretch
    FROM reached)
SELECT {_END_AS_TEXT} FROM (
    SELECT {_SAME_VALUES}, min(effective_from) AS effective_from,
           max(effective_to) AS effective_to, sum(copies)::BIGINT AS n_merged
    FROM numbered GROUP BY {_SAME_VALUES}, stretch)
"""
