"""DuckDB SQL for the queries that ingest and clean source data."""

from spendcast.queries.inputs_sql import AMOUNT, CLEAN_CTE, CUTOFF, MONTH, RECORDS_CTE

READ_TRANSACTION_CSV = f"""
WITH {RECORDS_CTE}
SELECT record_id, records.status, exported.* EXCLUDE (record_id) FROM records LEFT JOIN exported USING (record_id)
"""

STACK_DELIVERIES = """
SELECT 'invoice_lines' AS origin, * FROM invoice_lines
UNION ALL BY NAME
SELECT 'late_lines' AS origin, * FROM late_lines
"""

CLEAN_TRANSACTIONS = f"WITH {CLEAN_CTE} SELECT *, {MONTH} AS invoice_month FROM clean"

CLEAN_CSV_HANDOFF = f"""
WITH {CLEAN_CTE}
SELECT * REPLACE (nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code,
                  nullif(description, '') AS description, nullif(country, '') AS country)
FROM clean
"""

CLEANING_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS clean_rows,
       count(DISTINCT customer_id) AS customers, coalesce(sum(revenue), 0) AS revenue,
       min(invoice_ts)::DATE AS first_day, max(invoice_ts)::DATE AS last_day
FROM clean
"""

REJECTED_LINES_BY_REASON = f"""
SELECT {MONTH} AS invoice_month,
       CASE WHEN customer_id IS NULL THEN 'guest' WHEN starts_with(invoice, 'C') THEN 'cancelled'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, coalesce(sum({AMOUNT}), 0) AS amount
FROM invoice_lines GROUP BY ALL
"""

MONETARY_OVERSTATEMENT = f"""
WITH {CLEAN_CTE},
    observed AS (SELECT * FROM clean WHERE invoice_ts < {CUTOFF}),
    gross AS (SELECT customer_id, sum(revenue) AS monetary FROM observed GROUP BY ALL),
    once AS (SELECT customer_id, sum(revenue) AS single FROM (SELECT DISTINCT * FROM observed) GROUP BY ALL),
    refunds AS (SELECT customer_id, sum(abs({AMOUNT})) AS refunded FROM invoice_lines
                WHERE invoice_ts < {CUTOFF} AND starts_with(invoice, 'C') AND price > 0 GROUP BY ALL)
SELECT customer_id, monetary, monetary - single AS repeated_revenue, coalesce(refunded, 0) AS cancelled_value,
       single - cancelled_value AS net_monetary
FROM gross JOIN once USING (customer_id) LEFT JOIN refunds USING (customer_id)
WHERE repeated_revenue > 0 OR cancelled_value > 0
"""
