"""Expected results of the fraud jobs, as DuckDB SQL queries."""

from swipewatch.fraud import report
from swipewatch.plans.history_sql import (
    BLACKLIST_VERSIONS,
    TERMINAL_VERSIONS,
    TRANSACTION_VERSIONS,
)
from swipewatch.plans.shared_sql import (
    DAILY_CITIES,
    LATEST_BLACKLIST,
    LATEST_TRANSACTIONS,
    OWNERS,
    PEOPLE,
    TRANSACTION_VALUES,
)

# The rules read four CTEs: the runs, and the three feeds as of each run, keyed by report_dt.
_FEEDS_PER_RUN = """
transactions AS (
    SELECT *, feed_date AS version FROM card_transactions JOIN runs ON feed_date < horizon),
blacklist AS (FROM blacklist_snapshots JOIN runs ON feed_date < horizon),
terminals AS (FROM terminal_snapshots JOIN runs ON feed_date < horizon)
"""
_LAST_RUN = "SELECT TIMESTAMP '2024-03-15' AS report_dt, DATE 'infinity' AS horizon"
_ONE_RUN = f"WITH runs AS ({_LAST_RUN}), {_FEEDS_PER_RUN}"
_TWO_RUNS = f"""
WITH runs AS ({_LAST_RUN} UNION ALL SELECT TIMESTAMP '2024-03-14', DATE '2024-03-14'),
{_FEEDS_PER_RUN}
"""
_DAILY_RUNS = f"""
WITH runs AS (
    SELECT feed_date + INTERVAL 1 DAY AS report_dt FROM (
        SELECT feed_date FROM card_transactions UNION SELECT feed_date FROM blacklist_snapshots
        UNION SELECT feed_date FROM terminal_snapshots)),
transactions AS MATERIALIZED (
    SELECT *, effective_from AS version
    FROM ({TRANSACTION_VERSIONS}) JOIN runs ON effective_from <= report_dt),
blacklist AS (FROM ({BLACKLIST_VERSIONS}) JOIN runs ON effective_from <= report_dt),
terminals AS (FROM ({TERMINAL_VERSIONS}) JOIN runs ON effective_from <= report_dt)
"""

_BAD_PASSPORT = f"""
SELECT event_dt, passport, fio, phone, '{report.BAD_PASSPORT}' AS event_type, report_dt
FROM (SELECT report_dt, passport, min(transaction_date) AS event_dt
      FROM transactions JOIN ({OWNERS}) USING (card_num) GROUP BY ALL)
JOIN (SELECT report_dt, passport FROM blacklist
      UNION SELECT report_dt, passport FROM ({PEOPLE}) JOIN runs ON passport_valid_to < report_dt)
    USING (report_dt, passport)
JOIN ({PEOPLE}) USING (passport)
"""

_EXPIRED_ACCOUNT = f"""
SELECT event_dt, passport, fio, phone, '{report.EXPIRED_ACCOUNT}' AS event_type, report_dt
FROM (SELECT report_dt, passport, min(transaction_date) AS event_dt
      FROM transactions JOIN ({OWNERS}) USING (card_num) WHERE valid_to < report_dt GROUP BY ALL)
JOIN ({PEOPLE}) USING (passport)
"""

_FIRST_HOPS = """
SELECT report_dt, card_num, min(transaction_date) AS event_dt FROM (
    SELECT * FROM transactions
    JOIN (SELECT DISTINCT report_dt, terminal_id AS terminal, terminal_city AS city FROM terminals)
        USING (report_dt, terminal)
    WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW card AS (
        PARTITION BY report_dt, card_num ORDER BY transaction_date, transaction_id, city)
    QUALIFY city <> lag(city) OVER card
        AND transaction_date < lag(transaction_date) OVER card + INTERVAL 1 HOUR)
GROUP BY ALL
"""

_CITY_HOP = f"""
SELECT event_dt, passport, fio, phone, '{report.CITY_HOP}' AS event_type, report_dt
FROM ({_FIRST_HOPS}) JOIN ({OWNERS}) USING (card_num)
"""


def probing_condition(rejects: int = 3, minutes: int = 20) -> str:
    """Build the SQL predicate for a row ending an amount-probing sequence in window ``card``."""
    reject_conditions = " AND ".join(
        f"lag(oper_result, {offset}) OVER card = 'REJECT' "
        f"AND lag(amount, {offset}) OVER card > lag(amount, {offset - 1}) OVER card"
        for offset in range(1, rejects + 1)
    )
    return f"""
    oper_result = 'SUCCESS' AND {reject_conditions}
    AND transaction_date < lag(transaction_date, {rejects}) OVER card + INTERVAL {minutes} MINUTE
    """


_PROBES_WHERE = f"""
SELECT report_dt, card_num, transaction_date AS event_dt FROM transactions
WHERE card_num IS NOT NULL
WINDOW card AS (
    PARTITION BY report_dt, card_num ORDER BY transaction_id, version, {TRANSACTION_VALUES})
QUALIFY
"""

_AMOUNT_PROBING = f"""
SELECT event_dt, passport, fio, phone, '{report.AMOUNT_PROBING}' AS event_type, report_dt
FROM ({_PROBES_WHERE} {probing_condition()}) JOIN ({OWNERS}) USING (card_num)
"""

_ALL_RULES = " UNION ALL ".join(
    [_BAD_PASSPORT, _EXPIRED_ACCOUNT, _CITY_HOP, _AMOUNT_PROBING]
)

_NEW_HITS = """
FROM hits WHERE NOT EXISTS (
    FROM hits earlier
    WHERE earlier.report_dt < hits.report_dt AND earlier.event_dt = hits.event_dt
      AND earlier.passport = hits.passport AND earlier.event_type = hits.event_type)
"""

BAD_PASSPORT_HITS = f"{_ONE_RUN} {_BAD_PASSPORT}"
EXPIRED_ACCOUNT_HITS = f"{_ONE_RUN} {_EXPIRED_ACCOUNT}"
CITY_HOP_HITS = f"{_ONE_RUN} {_CITY_HOP}"
AMOUNT_PROBING_HITS = f"{_ONE_RUN} {_AMOUNT_PROBING}"
FULL_REPORT = f"{_ONE_RUN} {_ALL_RULES}"
APPENDED_HITS = f"""
{_TWO_RUNS}, hits AS MATERIALIZED ({_ALL_RULES}) {_NEW_HITS} AND report_dt = TIMESTAMP '2024-03-15'
"""
REPLAYED_REPORT = f"{_DAILY_RUNS}, hits AS MATERIALIZED ({_ALL_RULES}) {_NEW_HITS}"

OUTDATED_HITS = f"""
{_DAILY_RUNS}, hits AS MATERIALIZED (
    SELECT *, to_json(if(passport IS NULL, [fio, phone], [passport]))::VARCHAR AS client
    FROM ({_ALL_RULES})),
latest AS (FROM hits WHERE report_dt = (SELECT max(report_dt) FROM runs))
SELECT DISTINCT passport, fio, phone, event_type, event_dt, current_event_dt
FROM hits LEFT JOIN (
    SELECT client, event_type, min(event_dt) AS current_event_dt FROM latest
    WHERE event_type <> '{report.AMOUNT_PROBING}' GROUP BY ALL) USING (client, event_type)
WHERE NOT EXISTS (
    FROM latest WHERE latest.client = hits.client AND latest.event_type = hits.event_type
        AND latest.event_dt IS NOT DISTINCT FROM hits.event_dt)
"""

HIT_EVIDENCE = f"""
{_ONE_RUN},
sightings AS MATERIALIZED (
    SELECT *, row_number() OVER card AS place, city <> lag(city) OVER card
           AND transaction_date < lag(transaction_date) OVER card + INTERVAL 1 HOUR AS is_hit
    FROM transactions
    JOIN (SELECT DISTINCT terminal_id AS terminal, terminal_city AS city FROM terminals)
        USING (terminal)
    WINDOW card AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id, city)),
attempts AS MATERIALIZED (
    SELECT *, row_number() OVER card AS place, {probing_condition()} AS is_hit FROM transactions
    WINDOW card AS (PARTITION BY card_num ORDER BY transaction_id, version, {TRANSACTION_VALUES}))
SELECT event_type, event_dt, passport, 1 AS step, card_num, transaction_id, transaction_date,
       NULL AS city, NULL AS amount
FROM ({_BAD_PASSPORT} UNION {_EXPIRED_ACCOUNT})
JOIN ({OWNERS}) USING (passport) JOIN card_transactions USING (card_num)
WHERE transaction_date IS NOT DISTINCT FROM event_dt
  AND (event_type = '{report.BAD_PASSPORT}' OR valid_to < report_dt)
UNION
SELECT '{report.CITY_HOP}', hit.transaction_date, passport, one.place - hit.place + 2, card_num,
       one.transaction_id, one.transaction_date, one.city, NULL
FROM (FROM sightings WHERE is_hit QUALIFY place = min(place) OVER (PARTITION BY card_num)) hit
JOIN sightings one USING (card_num) JOIN ({OWNERS}) USING (card_num)
WHERE hit.place - one.place IN (0, 1)
UNION
SELECT '{report.AMOUNT_PROBING}', hit.transaction_date, passport, one.place - hit.place + 4,
       card_num, one.transaction_id, one.transaction_date, NULL, one.amount
FROM attempts hit JOIN attempts one USING (card_num) JOIN ({OWNERS}) USING (card_num)
WHERE hit.is_hit AND hit.place - one.place BETWEEN 0 AND 3
"""

EXPIRING_DOCUMENTS = f"""
WITH endings AS (
    SELECT card_num, passport, 'passport' AS document, min(passport_valid_to) AS ends
    FROM ({OWNERS}) GROUP BY ALL
    UNION ALL SELECT card_num, passport, 'account', min(valid_to) FROM ({OWNERS}) GROUP BY ALL)
SELECT passport, document, min(ends) AS valid_to, count(DISTINCT card_num) AS n_cards,
       max(transaction_date) AS last_use_dt
FROM endings JOIN card_transactions USING (card_num)
WHERE passport IS NOT NULL AND ends >= TIMESTAMP '2024-03-15' AND ends < TIMESTAMP '2024-04-14'
GROUP BY ALL
"""

TERMINAL_MOVES = """
WITH days AS (
    SELECT feed_date, terminal_id, list(DISTINCT terminal_city) AS cities FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL AND terminal_city IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, lag(cities, 1, [list_min(cities)])
              OVER (PARTITION BY terminal_id ORDER BY feed_date) AS earlier
    FROM days)
SELECT feed_date, terminal_id, list_min(earlier) AS old_city, new_city,
       lower(trim(old_city, ' ')) = lower(trim(new_city, ' ')) AS only_respelled
FROM (SELECT *, unnest(cities) AS new_city FROM compared) WHERE NOT list_contains(earlier, new_city)
"""

PASSPORT_STOP_LIST = f"""
WITH lapsed AS (SELECT passport FROM ({PEOPLE}) WHERE passport_valid_to < TIMESTAMP '2024-03-15'),
bad AS (FROM lapsed UNION SELECT passport FROM blacklist_snapshots)
SELECT passport,
       EXISTS (FROM lapsed l WHERE l.passport = bad.passport) AS expired,
       EXISTS (FROM blacklist_snapshots l WHERE l.passport = bad.passport) AS ever_listed,
       EXISTS (FROM ({LATEST_BLACKLIST}) l WHERE l.passport = bad.passport) AS listed_now,
       (SELECT count(DISTINCT client_id) FROM bank_clients WHERE passport_num = passport)
           AS n_clients
FROM bad WHERE passport IS NOT NULL
"""

DOCUMENT_VIOLATIONS = f"""
WITH owned AS (FROM ({LATEST_TRANSACTIONS}) JOIN ({OWNERS}) USING (card_num)),
offences AS (
    SELECT *, 'passport_expired' AS reason FROM owned WHERE transaction_date > passport_valid_to
    UNION ALL SELECT *, 'account_expired' FROM owned WHERE transaction_date > valid_to
    UNION ALL SELECT owned.*, 'passport_blacklisted'
    FROM owned JOIN ({LATEST_BLACKLIST}) USING (passport) WHERE transaction_date >= passport_date)
SELECT passport, reason, min(transaction_date) AS first_event_dt,
       max(transaction_date) AS last_event_dt, count(DISTINCT transaction_id) AS n_transactions
FROM offences WHERE passport IS NOT NULL GROUP BY ALL
"""

_CITY_CHANGES = f"""
SELECT transaction_id, card_num, transaction_date AS event_dt, city,
       lag(transaction_id) OVER card AS previous_id,
       lag(transaction_date) OVER card AS previous_dt, lag(city) OVER card AS previous_city
FROM ({LATEST_TRANSACTIONS}) t
ASOF JOIN ({DAILY_CITIES}) c ON t.terminal = c.terminal AND transaction_date::DATE >= c.feed_date
WHERE card_num IS NOT NULL AND city IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
QUALIFY city <> previous_city
"""

POINT_IN_TIME_HOPS = (
    f"FROM ({_CITY_CHANGES}) WHERE event_dt < previous_dt + INTERVAL 1 HOUR"
)

CITY_HOPS_BY_LIMIT = f"""
SELECT limit_minutes, count(card_num) AS n_hops, count(DISTINCT card_num) AS n_cards
FROM (SELECT unnest([10, 30, 60, 120, 240]) AS limit_minutes)
LEFT JOIN ({_CITY_CHANGES}) ON event_dt < previous_dt + to_minutes(limit_minutes)
GROUP BY 1
"""

CITY_HOP_VERDICTS = f"""
{_ONE_RUN}
SELECT card_num, standard_dt, point_in_time_dt,
       CASE WHEN point_in_time_dt IS NULL THEN 'false_alarm' WHEN standard_dt IS NULL THEN 'missed'
            WHEN standard_dt = point_in_time_dt THEN 'confirmed' ELSE 'other_time' END AS verdict
FROM (SELECT card_num, event_dt AS standard_dt FROM ({_FIRST_HOPS}))
FULL JOIN (SELECT card_num, min(event_dt) AS point_in_time_dt
           FROM ({POINT_IN_TIME_HOPS}) GROUP BY 1) USING (card_num)
"""

PROBES_BY_THRESHOLD = _ONE_RUN + " UNION ALL ".join(f"""
    SELECT {rejects} AS n_rejects, {minutes} AS limit_minutes, count(*) AS n_hits,
           count(DISTINCT card_num) AS n_cards
    FROM ({_PROBES_WHERE} {probing_condition(rejects, minutes)})
    """ for rejects in (2, 3, 4, 5) for minutes in (5, 10, 20, 40))

PROBING_RUNS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY transaction_date, transaction_id) n
    FROM ({LATEST_TRANSACTIONS}) WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL),
runs AS (
    SELECT transaction_id, card_num, transaction_date AS event_dt, amount,
           0::BIGINT AS n_rejects, transaction_date AS first_dt, amount AS first_amount, n
    FROM numbered WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT runs.transaction_id, runs.card_num, event_dt, runs.amount,
           n_rejects + 1, before.transaction_date, before.amount, before.n
    FROM runs JOIN numbered before ON before.card_num = runs.card_num AND before.n = runs.n - 1
    WHERE before.oper_result = 'REJECT' AND before.amount > first_amount
      AND event_dt < before.transaction_date + INTERVAL 20 MINUTE)
SELECT * EXCLUDE (n) FROM runs WHERE n_rejects >= 3
QUALIFY n_rejects = max(n_rejects) OVER (PARTITION BY transaction_id)
"""

REPORT_SUMMARY = f"""
SELECT ['day_rule', 'day', 'rule', 'all'][grouping(event_day, event_type) + 1] AS grain,
       event_day, event_type, count(*) AS n_hits, count(DISTINCT passport) AS n_passports
FROM (SELECT *, event_dt::DATE AS event_day FROM ({FULL_REPORT}))
GROUP BY CUBE (event_day, event_type)
"""

EXPOSURE = f"""
WITH reported AS (
    SELECT passport, count(*) AS n_hits, count(DISTINCT event_type) AS n_rules,
           min(event_dt) AS first_hit_dt
    FROM ({FULL_REPORT}) WHERE passport IS NOT NULL GROUP BY 1),
successes AS (
    SELECT DISTINCT passport, transaction_id, transaction_date, amount
    FROM ({LATEST_TRANSACTIONS}) JOIN ({OWNERS}) USING (card_num) WHERE oper_result = 'SUCCESS')
SELECT reported.*, count(transaction_id) AS n_later,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS later_amount
FROM reported
LEFT JOIN successes ON successes.passport = reported.passport AND transaction_date >= first_hit_dt
GROUP BY ALL
"""

RULE_PRECISION = f"""
WITH verdicts AS (
    SELECT passport, max(is_fraud) AS verdict FROM dispute_cases JOIN ({OWNERS}) USING (card_num)
    WHERE is_fraud IN (0, 1) AND passport IS NOT NULL GROUP BY 1)
SELECT event_type, count(passport) AS n_flagged,
       count(*) FILTER (verdict = 1) AS n_confirmed, count(*) FILTER (verdict = 0) AS n_cleared,
       n_confirmed / nullif(n_confirmed + n_cleared, 0) AS precision_rate,
       n_confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict = 1) AS recall_rate
FROM (SELECT unnest({list(report.EVENT_TYPES)}) AS event_type)
LEFT JOIN (SELECT DISTINCT event_type, passport FROM ({FULL_REPORT})) USING (event_type)
LEFT JOIN verdicts USING (passport)
GROUP BY 1
"""
