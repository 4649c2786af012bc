"""DuckDB SQL equivalents of the transaction streaming jobs' final results."""

from swipewatch.plans.fraud_sql import probing_condition
from swipewatch.plans.shared_sql import LATEST_CITIES, OWNERS

DISTINCT_TRANSACTIONS = "SELECT DISTINCT * EXCLUDE (feed_date) FROM card_transactions"

DOCUMENT_ALERTS = f"""
WITH owned AS (FROM card_transactions JOIN ({OWNERS}) USING (card_num))
SELECT DISTINCT transaction_id, feed_date, card_num, client_id, reason FROM (
    SELECT *, 'passport_expired' AS reason FROM owned WHERE transaction_date > passport_valid_to
    UNION ALL SELECT *, 'account_expired' FROM owned WHERE transaction_date > valid_to
    UNION ALL SELECT *, 'passport_blacklisted'
    FROM owned SEMI JOIN blacklist_snapshots USING (passport, feed_date))
"""

CITY_HOP_ALERTS = f"""
WITH hops AS (
    SELECT card_num, transaction_date AS first_hop_dt,
           lag(city) OVER card AS from_city, city AS to_city
    FROM (SELECT DISTINCT card_num, transaction_date, city
          FROM card_transactions JOIN ({LATEST_CITIES}) USING (terminal))
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW card AS (PARTITION BY card_num ORDER BY transaction_date, city)
    QUALIFY from_city <> to_city
        AND transaction_date < lag(transaction_date) OVER card + INTERVAL 1 HOUR)
SELECT *, count(*) OVER (PARTITION BY card_num) AS n_hops FROM hops
QUALIFY row_number() OVER (PARTITION BY card_num ORDER BY first_hop_dt, to_city) = 1
"""

PROBING_ALERTS = f"""
SELECT card_num, transaction_id, transaction_date AS event_dt, amount,
       lag(transaction_date, 3) OVER card AS first_dt, lag(amount, 3) OVER card AS first_amount
FROM (SELECT DISTINCT card_num, transaction_id, transaction_date, amount, oper_result
      FROM card_transactions
      WHERE card_num IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL)
WINDOW card AS (
    PARTITION BY card_num ORDER BY transaction_date, transaction_id, amount, oper_result)
QUALIFY {probing_condition()}
"""

REJECT_WINDOWS = """
SELECT terminal,
       time_bucket(INTERVAL 5 MINUTE, transaction_date) - to_minutes(back) AS window_start,
       count(*) AS n_rows, count(*) FILTER (oper_result = 'REJECT') AS n_rejects,
       coalesce(sum(amount) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(20, 2) AS rejected_amount
FROM (SELECT *, unnest([0, 5, 10, 15]) AS back FROM card_transactions)
WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2 HAVING n_rejects >= 3
"""

CARD_SESSIONS = """
WITH flagged AS (
    SELECT *, transaction_date >= INTERVAL 20 MINUTE + lag(transaction_date) OVER (
                  PARTITION BY card_num ORDER BY transaction_date) AS begins
    FROM card_transactions WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY card_num ORDER BY transaction_date) burst
    FROM flagged)
SELECT card_num, min(transaction_date) AS first_dt, max(transaction_date) AS last_dt,
       count(*) AS n_rows, count(*) FILTER (oper_result = 'REJECT') AS n_rejects,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amount
FROM numbered GROUP BY card_num, burst
"""
