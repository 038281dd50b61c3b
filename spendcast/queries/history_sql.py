"""DuckDB SQL for the queries that analyze transaction history over time."""

from spendcast.queries.inputs_sql import (
    AMOUNT,
    CLEAN_CTE,
    CUTOFF,
    FEATURES_CTE,
    IS_SALE,
    LABEL_END,
    MONTH,
)

_PERIOD_SUMMARY = """count(*) AS line_count, coalesce(sum(revenue), 0) AS revenue,
    min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts FROM clean"""

WINDOW_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT 'all' AS period_name, {_PERIOD_SUMMARY}
UNION ALL SELECT 'observation', {_PERIOD_SUMMARY} WHERE invoice_ts < {CUTOFF}
UNION ALL SELECT 'label', {_PERIOD_SUMMARY} WHERE invoice_ts >= {CUTOFF} AND invoice_ts < {LABEL_END}
"""

RETENTION_RATE = f"""
WITH {FEATURES_CTE}
SELECT count(*) AS customers, count(*) FILTER (target_spend > 0) AS returned,
       100 * returned / nullif(customers, 0) AS retention_pct
FROM features
"""

RETENTION_BY_HORIZON = f"""
WITH {CLEAN_CTE},
    cutoffs AS (SELECT unnest(generate_series(TIMESTAMP '2010-01-01', {LABEL_END}, INTERVAL 1 MONTH))::DATE AS cutoff),
    grid AS (SELECT *, cutoff + to_months(horizon_months) AS finish
             FROM (SELECT cutoff, unnest(generate_series(1, 12))::INT AS horizon_months FROM cutoffs)),
    visits AS (SELECT *, min(visited) OVER (PARTITION BY customer_id) AS joined
               FROM (SELECT customer_id, {MONTH} AS visited, sum(revenue) AS revenue FROM clean GROUP BY ALL))
SELECT cutoff, horizon_months, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (visited >= cutoff) AS returned,
       coalesce(sum(revenue) FILTER (visited >= cutoff), 0) AS returned_revenue,
       100 * returned / nullif(customers, 0) AS retention_pct
FROM grid LEFT JOIN visits ON joined < cutoff AND visited < finish
WHERE finish <= {LABEL_END} GROUP BY cutoff, horizon_months
"""

COHORT_VALUE = f"""
WITH {CLEAN_CTE},
    dated AS (SELECT *, {MONTH} AS visited, min({MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
              FROM clean WHERE invoice_ts < {LABEL_END}),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL),
    grid AS (SELECT *, unnest(range(date_diff('month', cohort_month, {LABEL_END})))::INT AS age_months FROM cohorts),
    activity AS (SELECT cohort_month, date_diff('month', cohort_month, visited)::INT AS age_months,
                        count(DISTINCT customer_id) AS buyers, sum(revenue) AS takings FROM dated GROUP BY ALL)
SELECT cohort_month, age_months, cohort_size, coalesce(buyers, 0) AS active_customers, coalesce(takings, 0) AS revenue,
       sum(takings) OVER (PARTITION BY cohort_month ORDER BY age_months) / cohort_size AS value_per_customer
FROM grid LEFT JOIN activity USING (cohort_month, age_months)
"""

REPURCHASE_CURVE = f"""
WITH {CLEAN_CTE},
    visits AS (SELECT DISTINCT customer_id, invoice_ts::DATE AS visited FROM clean WHERE invoice_ts < {LABEL_END}),
    waits AS (SELECT later.visited AS back, (coalesce(back, DATE '2011-11-30') - visits.visited)::INT AS waited
              FROM visits ASOF LEFT JOIN visits AS later
                  ON visits.customer_id = later.customer_id AND visits.visited < later.visited),
    steps AS (SELECT days, count(*) AS waiting, count(back) FILTER (waited = days) AS returned
              FROM (SELECT DISTINCT waited AS days FROM waits) JOIN waits ON waited >= days GROUP BY days)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share FROM steps
"""

_DAILY_TOTALS_CTE = """days AS (SELECT invoice_ts::DATE AS sold_on, count(*) AS n, sum(revenue) AS revenue
                  FROM clean WHERE invoice_ts IS NOT NULL GROUP BY ALL)"""

LOOKBACK_REVENUE_BY_DAY = f"""
WITH {CLEAN_CTE}, {_DAILY_TOTALS_CTE},
    calendar AS (SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS as_of FROM days),
    periods AS (SELECT as_of, (as_of - INTERVAL 3 MONTH)::DATE AS lookback_start FROM calendar)
SELECT as_of, lookback_start, coalesce(sum(revenue), 0) AS lookback_revenue, coalesce(sum(n), 0)::BIGINT AS line_count
FROM periods LEFT JOIN days ON sold_on >= lookback_start AND sold_on < as_of GROUP BY ALL
"""

FORECAST_REQUEST_CHECKS = rf"""
WITH {CLEAN_CTE}, {_DAILY_TOTALS_CTE},
    answers AS (SELECT request_id, coalesce(nullif(trim(target_date, ' '), ''), '2011-09-01') AS d,
                       coalesce(nullif(trim(period_months, ' '), ''), '3') AS h FROM forecast_requests),
    parsed AS (
        SELECT request_id, try_cast(regexp_extract(d, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS as_of,
               try_cast(regexp_extract(h, '^0*([1-9]|1[012])$', 1) AS INT) AS horizon_months,
               (as_of - to_months(horizon_months))::DATE AS train_cutoff
        FROM answers),
    counted AS (
        SELECT parsed.*,
               CASE WHEN train_cutoff IS NOT NULL
                    THEN coalesce(sum(n) FILTER (sold_on < train_cutoff), 0)::BIGINT END AS training_lines,
               CASE WHEN train_cutoff IS NOT NULL
                    THEN coalesce(sum(n) FILTER (sold_on >= train_cutoff), 0)::BIGINT END AS label_lines
        FROM parsed LEFT JOIN days ON sold_on < as_of GROUP BY request_id, as_of, horizon_months, train_cutoff)
SELECT *, CASE WHEN as_of IS NULL THEN 'bad_date' WHEN horizon_months IS NULL THEN 'bad_horizon'
    WHEN as_of < (SELECT min(sold_on) FROM days) OR as_of > (SELECT max(sold_on) FROM days) THEN 'out_of_range'
    WHEN training_lines + label_lines = 0 THEN 'no_history'
    WHEN training_lines = 0 OR label_lines = 0 THEN 'no_training_data' ELSE 'ok' END AS status
FROM counted
"""

FORECAST_COVERAGE = f"""
WITH sales AS (SELECT *, {AMOUNT} AS revenue FROM invoice_lines WHERE {IS_SALE}),
    kinds AS (
        SELECT {MONTH} AS invoice_month,
               CASE WHEN customer_id IS NULL THEN 'guest'
                    WHEN customer_id IN (SELECT customer_id FROM sales WHERE invoice_ts < {CUTOFF}) THEN 'known'
                    ELSE 'new' END AS buyer_kind,
               count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
        FROM sales WHERE invoice_ts >= {CUTOFF} AND invoice_ts < {LABEL_END} GROUP BY 1, 2)
SELECT *, revenue / sum(revenue) OVER (PARTITION BY invoice_month) AS revenue_share FROM kinds
"""
