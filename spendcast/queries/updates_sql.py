"""DuckDB SQL that recomputes the final state of each incrementally updated table from the full input."""

from spendcast.queries.inputs_sql import (
    AMOUNT,
    CLEAN_CTE,
    CUTOFF,
    DECILES_CTE,
    FEATURES_CTE,
    IS_CLEAN,
    LABEL_END,
    MONTH,
    RECORDS_CTE,
    UPLOADS_CTE,
    clean,
    features,
)

_ALL_LINES_CTE = clean(
    "(SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM late_lines)",
    "all_lines",
)

MERGE_LATE_FEATURES = f"""
WITH {FEATURES_CTE}, {_ALL_LINES_CTE}, {features(source="all_lines", name="merged")}
SELECT merged.*, CASE WHEN features.customer_id IS NULL THEN 'new' WHEN merged = features THEN 'unchanged'
                      ELSE 'updated' END AS change_kind
FROM merged LEFT JOIN features ON merged.customer_id = features.customer_id
"""

APPEND_LATE_LINES = f"""
WITH {_ALL_LINES_CTE}
SELECT {MONTH} AS invoice_month, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
       sum(revenue) AS revenue, count(delivered_on) AS added_lines,
       coalesce(sum(revenue) FILTER (delivered_on IS NOT NULL), 0) AS added_revenue
FROM all_lines GROUP BY ALL
"""

UPSERT_LATEST_SCORES = f"""
WITH {UPLOADS_CTE}
SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY run_date DESC, upload_id DESC) = 1
"""

STREAM_INGEST_EXPORTS = f"WITH {RECORDS_CTE}, {clean('exported')} SELECT * FROM clean"

STREAM_RFM_STATE = f"""
WITH {CLEAN_CTE}
SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       date_sub('day', last_ts, {LABEL_END}) AS recency, count(DISTINCT invoice) AS frequency,
       sum(revenue) AS monetary, date_sub('day', first_ts, {LABEL_END}) AS tenure
FROM clean WHERE invoice_ts < {LABEL_END} GROUP BY customer_id
"""

STREAM_DAILY_REVENUE = f"""
SELECT invoice_ts::DATE AS invoice_day, count(*) AS raw_lines, count(*) FILTER ({IS_CLEAN}) AS clean_lines,
       coalesce(sum({AMOUNT}) FILTER ({IS_CLEAN}), 0) AS revenue
FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY ALL
"""

STREAM_SEGMENT_ACTUALS = f"""
WITH {CLEAN_CTE}, {DECILES_CTE},
    forecasts AS (SELECT business_segment, sum(predicted_spend) AS forecast FROM deciles GROUP BY ALL),
    totals AS (
        SELECT coalesce(business_segment, 'Unknown') AS business_segment, {MONTH} AS invoice_month,
               count(*) AS line_count, sum(revenue) AS actual_revenue
        FROM clean LEFT JOIN deciles USING (customer_id)
        WHERE invoice_ts >= {CUTOFF} AND invoice_ts < {LABEL_END} GROUP BY 1, 2)
SELECT totals.*, actual_revenue / nullif(forecast, 0) AS forecast_share
FROM totals LEFT JOIN forecasts USING (business_segment)
"""

STREAM_LAPSE_ALERTS = f"""
WITH {CLEAN_CTE}
SELECT customer_id, invoice_ts AS last_purchase_ts,
       lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_ts
FROM (SELECT DISTINCT customer_id, invoice_ts FROM clean WHERE invoice_ts < {LABEL_END})
QUALIFY coalesce(returned_ts, {LABEL_END}) > invoice_ts + INTERVAL 180 DAY
"""
