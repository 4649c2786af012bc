"""DuckDB reference queries for the master data jobs."""

from swipewatch.analytics.clients import PLACEHOLDER_PHONE
from swipewatch.plans.shared_sql import LATEST_BLACKLIST, as_text
from swipewatch.schemas import BANK_TABLES, CLIENTS

BANK_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
           min({as_text(name, schema[name].dataType)}) AS min_value,
           max({as_text(name, schema[name].dataType)}) AS max_value
    FROM {table}
    """ for table, schema in BANK_TABLES.items() for name in schema.names)

SYNCED_CLIENTS = f"""
SELECT * EXCLUDE (changed, synced),
       CASE WHEN bool_and(synced) OVER client THEN 'inserted'
            WHEN bool_or(synced) OVER client THEN 'updated' ELSE 'kept' END AS sync_action
FROM (SELECT *, coalesce(update_dt, create_dt) AS changed,
             coalesce(changed >= TIMESTAMP '2024-03-01', false) AS synced
      FROM bank_clients WHERE client_id IS NOT NULL)
WINDOW client AS (PARTITION BY client_id)
QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY changed DESC NULLS LAST, {", ".join(CLIENTS.names)}) = 1
"""

# DuckDB's levenshtein counts bytes, so detect single edits by deleting one code point at a time.
NEAR_DUPLICATE_CLIENTS = """
WITH people AS (
    SELECT client_id, passport_num, date_of_birth,
           trim(lower(nfc_normalize(first_name)), ' ') AS given,
           trim(lower(nfc_normalize(last_name)), ' ') AS surname,
           [surname[:i - 1] || surname[i + 1:] FOR i IN range(1, length(surname) + 1)] AS shortened
    FROM bank_clients)
SELECT a.client_id AS client_a, b.client_id AS client_b,
       min((a.surname <> b.surname)::INT) AS distance,
       coalesce(bool_or(a.passport_num = b.passport_num), false) AS same_passport
FROM people a JOIN people b USING (date_of_birth, given)
WHERE a.client_id < b.client_id AND (
    a.surname = b.surname
    OR list_contains(a.shortened, b.surname) OR list_contains(b.shortened, a.surname)
    OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)], true))
GROUP BY ALL
"""

_LINKS = f"""
holdings AS (
    SELECT client_id, 'passport' AS kind, passport_num AS held FROM bank_clients
    UNION SELECT client_id, 'phone', nullif(phone, '{PLACEHOLDER_PHONE}') FROM bank_clients
    UNION SELECT client, 'account', account FROM bank_accounts
          WHERE client IN (SELECT client_id FROM bank_clients)),
links AS MATERIALIZED (
    SELECT DISTINCT one.client_id, other.client_id AS linked
    FROM holdings one JOIN holdings other USING (kind, held)
    WHERE held <> '' AND one.client_id <> other.client_id)
"""

CLIENT_RINGS = f"""
WITH RECURSIVE {_LINKS},
connected AS (
    FROM links
    UNION SELECT connected.client_id, links.linked
          FROM connected JOIN links ON links.client_id = connected.linked),
members AS (
    SELECT client_id, min(linked) AS ring_id,
           client_id IN (SELECT client_id FROM bank_clients
                         JOIN blacklist_snapshots ON passport = passport_num) AS listed
    FROM connected GROUP BY 1)
SELECT client_id, ring_id, count(*) OVER ring AS ring_size,
       count(*) FILTER (listed) OVER ring AS n_blacklisted
FROM members WINDOW ring AS (PARTITION BY ring_id)
"""

DISTANCES_TO_BLACKLIST = f"""
WITH RECURSIVE {_LINKS},
longest AS MATERIALIZED (SELECT max(ring_size) FROM ({CLIENT_RINGS})),
walks AS (
    SELECT client_id, 0 AS distance, client_id AS nearest_source
    FROM bank_clients JOIN ({LATEST_BLACKLIST}) ON passport = passport_num
    WHERE client_id IS NOT NULL
    UNION
    SELECT linked, distance + 1, nearest_source FROM walks JOIN links USING (client_id)
    WHERE distance < (FROM longest))
FROM walks QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY distance, nearest_source) = 1
"""
