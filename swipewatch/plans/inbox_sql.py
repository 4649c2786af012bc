"""Expected results of the inbox jobs that do not parse workbooks, as DuckDB SQL queries."""

from swipewatch.schemas import TRANSACTIONS

_FEED_FILES = """
SELECT *, regexp_extract(file_name, '^(transactions|terminals|passport)') AS prefix
FROM inbox_files WHERE prefix <> ''
"""

FEED_MANIFEST = f"""
SELECT batch,
       max(file_name) FILTER (prefix = 'transactions') AS transactions_file,
       max(file_name) FILTER (prefix = 'passport') AS blacklist_file,
       max(file_name) FILTER (prefix = 'terminals') AS terminals_file,
       count(*) = 3 AND count(DISTINCT feed_date) = 1 AS same_day
FROM (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY file_name) AS batch
      FROM ({_FEED_FILES}))
GROUP BY 1
"""

INCOMPLETE_DROPS = f"""
SELECT feed_date, split_part(file_name[length(prefix) + 1:], '.', 1) AS tag,
       count(*) FILTER (prefix = 'transactions') AS n_transactions,
       count(*) FILTER (prefix = 'passport') AS n_blacklist,
       count(*) FILTER (prefix = 'terminals') AS n_terminals,
       max(arrived_at) AS last_arrived_at, last_arrived_at::DATE - feed_date > 1 AS late
FROM ({_FEED_FILES}) GROUP BY 1, 2
HAVING late OR n_transactions <> 1 OR n_blacklist <> 1 OR n_terminals <> 1
"""

_FIELDS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(TRANSACTIONS.columns, start=1)
)

STAGED_TRANSACTIONS = rf"""
WITH lines AS (
    SELECT file_name, feed_date,
           unnest([line FOR line IN regexp_split_to_array(
                       ltrim(decode(content), chr(65279)), '\r?\n') IF line <> ''][2:]) AS line
    FROM inbox_files WHERE starts_with(file_name, 'transactions')),
split AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM lines)
SELECT file_name, feed_date, {_FIELDS}, len(fields) > 7 AS extra_fields FROM split
"""

_WITHIN_WIDTHS = " AND ".join(
    f"coalesce(length({name}), 0) <= {width}"
    for name, width in TRANSACTIONS.widths.items()
)

TRANSACTION_FACTS = f"""
WITH parsed AS (
    SELECT *, try_strptime(transaction_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS happened,
           try_cast(replace(amount, ',', '.') AS DECIMAL(10, 2)) AS money
    FROM ({STAGED_TRANSACTIONS}))
SELECT transaction_id, happened AS transaction_date, money AS amount,
       card_num, oper_type, oper_result, terminal, feed_date
FROM parsed
WHERE NOT extra_fields AND {_WITHIN_WIDTHS}
  AND (parsed.transaction_date IS NULL
       OR parsed.transaction_date IN (happened::VARCHAR, happened::DATE::VARCHAR))
  AND (parsed.amount IS NULL
       OR money IS NOT NULL AND regexp_full_match(parsed.amount, '-?[0-9]+([.,][0-9]+)?'))
"""
