"""DuckDB reference queries for the card and terminal jobs."""

from swipewatch.plans.shared_sql import (
    DAILY_TERMINALS,
    LATEST_CITIES,
    LATEST_TRANSACTIONS,
    OWNERS,
    TERMINAL_VALUES,
)

TRANSACTIONS_WITH_OWNER = f"""
SELECT transaction_id, transaction_date, amount, card_num, feed_date,
       account, client_id, passport, fio, phone
FROM card_transactions JOIN ({OWNERS}) USING (card_num)
"""

TRANSACTIONS_WITH_TERMINAL = f"""
SELECT transaction_id, transaction_date, card_num, terminal,
       listed.feed_date AS snapshot_date, {TERMINAL_VALUES}
FROM card_transactions ASOF LEFT JOIN ({DAILY_TERMINALS}) listed
ON terminal = terminal_id AND transaction_date::DATE >= listed.feed_date
"""

MULTI_CITY_CARDS = """
SELECT card_num, count(DISTINCT terminal_city) AS n_cities
FROM card_transactions
JOIN (SELECT DISTINCT terminal_id, terminal_city FROM terminal_snapshots) ON terminal = terminal_id
WHERE card_num IS NOT NULL GROUP BY 1 HAVING n_cities > 1
"""

CARD_TIMELINE = f"""
SELECT card_num, row_number() OVER card AS seq_no,
       transaction_id, transaction_date, amount, oper_result, terminal,
       lag(transaction_date) OVER card AS previous_dt, lag(amount) OVER card AS previous_amount,
       lag(oper_result) OVER card AS previous_result, lag(terminal) OVER card AS previous_terminal
FROM ({LATEST_TRANSACTIONS}) WHERE card_num IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
"""


def _trailing_window_sql(minutes: int) -> str:
    return f"""(
        PARTITION BY card_num ORDER BY epoch_us(transaction_date)
        RANGE BETWEEN {minutes * 60_000_000 - 1} PRECEDING AND CURRENT ROW)"""


CARD_VELOCITY = f"""
SELECT transaction_id, card_num, transaction_date,
       count(*) FILTER (oper_result = 'REJECT') OVER {_trailing_window_sql(20)} AS n_rejects_20m,
       count(*) OVER {_trailing_window_sql(60)} AS n_attempts_1h,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS') OVER {_trailing_window_sql(24 * 60)},
                0)::DECIMAL(20, 2) AS success_amount_24h
FROM ({LATEST_TRANSACTIONS}) WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
"""

TERMINAL_REJECT_RANKING = f"""
SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY reject_rate DESC, n_transactions DESC, terminal
       )::INT AS place,
       terminal, n_transactions, n_rejects, reject_rate
FROM (SELECT terminal, count(*) AS n_transactions,
             count(*) FILTER (oper_result = 'REJECT') AS n_rejects,
             n_rejects / n_transactions AS reject_rate
      FROM ({LATEST_TRANSACTIONS}) GROUP BY 1)
JOIN ({LATEST_CITIES}) USING (terminal)
WHERE city IS NOT NULL AND n_transactions >= 20
QUALIFY place <= 10
"""

POINTS_OF_COMPROMISE = f"""
WITH uses AS (
    SELECT *, min(CASE WHEN transaction_id IN (
                           SELECT transaction_id FROM dispute_cases WHERE is_fraud = 1)
                       THEN transaction_date END) OVER (PARTITION BY card_num) AS fraud_time
    FROM ({LATEST_TRANSACTIONS}) WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL),
victim_share AS (
    SELECT count(DISTINCT card_num) FILTER (fraud_time IS NOT NULL) / count(DISTINCT card_num)
    FROM uses)
SELECT terminal, count(DISTINCT card_num) AS n_cards,
       count(DISTINCT card_num) FILTER (transaction_date < fraud_time) AS n_victims,
       n_victims / n_cards / (FROM victim_share) AS lift
FROM uses WHERE terminal IS NOT NULL GROUP BY 1 HAVING n_victims > 0
"""

PROPAGATED_RISK = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT ['card', card_num] AS card, ['terminal', terminal] AS place
    FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
arcs AS MATERIALIZED (
    SELECT card AS node, place AS target FROM edges UNION ALL SELECT place, card FROM edges),
degrees AS (
    SELECT node, count(*) AS degree,
           EXISTS (FROM dispute_cases WHERE is_fraud = 1 AND ['card', card_num] = node)::INT seed
    FROM arcs GROUP BY node),
nodes AS MATERIALIZED (SELECT *, seed / greatest(sum(seed) OVER (), 1) AS initial FROM degrees),
spread AS (
    SELECT 0 AS step, node, degree, initial AS risk FROM nodes
    UNION ALL
    SELECT step + 1, nodes.node, nodes.degree, 0.15 * initial + 0.85 * sum(risk / spread.degree)
    FROM spread JOIN arcs USING (node) JOIN nodes ON nodes.node = target
    WHERE step < 10 GROUP BY step, nodes.node, nodes.degree, initial)
SELECT node[1] AS node_type, node[2] AS node_id, risk FROM spread WHERE step = 10
"""
