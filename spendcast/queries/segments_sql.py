"""DuckDB SQL for the queries that segment the external model's predictions and report on them."""

from spendcast.queries.inputs_sql import (
    BUYERS_CTE,
    CLEAN_CTE,
    CUTOFF,
    DECILES_CTE,
    FEATURES_CTE,
    PERCENTILE_SEGMENT,
    PERCENTILES_CTE,
    SCORED_CTE,
    UPLOADS_CTE,
    unpivot_features_sql,
)

_SEGMENTED_CTE = f"{DECILES_CTE}, {FEATURES_CTE}, segmented AS (SELECT * FROM deciles JOIN features USING (customer_id))"

DECILE_SEGMENTS = f"""
WITH {DECILES_CTE}
SELECT customer_id, predicted_spend, score_rank, ltv_segment_rank,
       coalesce(business_segment, 'Unknown') AS business_segment
FROM customer_scores LEFT JOIN deciles USING (customer_id)
"""

PERCENTILE_SEGMENTS = f"WITH {SCORED_CTE}, {PERCENTILES_CTE} SELECT * FROM percentiles"

SEGMENT_RULE_AGREEMENT = f"""
WITH {DECILES_CTE}, {PERCENTILES_CTE}
SELECT deciles.business_segment AS decile_segment, percentiles.business_segment AS percentile_segment,
       count(*) AS customers, sum(deciles.predicted_spend) AS predicted_revenue
FROM deciles JOIN percentiles USING (customer_id) GROUP BY ALL
"""

SEGMENT_MIGRATION = f"""
WITH {UPLOADS_CTE},
    latest AS (SELECT * FROM usable QUALIFY upload_id = max(upload_id) OVER (PARTITION BY run_date, customer_key)),
    runs AS (SELECT run_date, quantile_cont(predicted_spend, 0.5) AS p50, quantile_cont(predicted_spend, 0.8) AS p80,
                    lead(run_date) OVER (ORDER BY run_date) AS next_run FROM latest GROUP BY run_date),
    segmented AS (SELECT *, {PERCENTILE_SEGMENT} AS segment FROM latest JOIN runs USING (run_date)),
    origins AS (SELECT next_run AS run_date, customer_key, segment FROM segmented)
SELECT run_date, coalesce(origins.segment, 'Absent') AS from_segment,
       coalesce(segmented.segment, 'Absent') AS to_segment, count(*) AS customers
FROM origins FULL JOIN segmented USING (run_date, customer_key)
WHERE run_date > (SELECT min(run_date) FROM runs) GROUP BY ALL
"""

REVENUE_BY_SEGMENT = f"""
WITH {SCORED_CTE}, {PERCENTILES_CTE}
SELECT business_segment, count(*) AS customers, sum(predicted_spend) AS predicted_revenue FROM percentiles GROUP BY ALL
"""

REVENUE_BY_MARKET = f"""
WITH {DECILES_CTE}, {CLEAN_CTE},
    markets AS (SELECT customer_id, country FROM clean WHERE invoice_ts < {CUTOFF} AND country IS NOT NULL
                GROUP BY customer_id, country
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, country) = 1)
SELECT country, business_segment, count(*) AS customers, sum(predicted_spend) AS predicted_revenue
FROM deciles LEFT JOIN markets USING (customer_id) GROUP BY ALL
"""

TOP_DECILE_YIELD = f"""
WITH {DECILES_CTE}
SELECT count(*) FILTER (ltv_segment_rank = 10) AS top_customers,
       coalesce(sum(predicted_spend) FILTER (ltv_segment_rank = 10), 0) AS top_revenue,
       coalesce(sum(predicted_spend), 0) AS total_revenue, top_revenue / nullif(total_revenue, 0) AS top_share
FROM deciles
"""

FORECAST_SUMMARY = f"""
WITH {CLEAN_CTE}, {SCORED_CTE},
    figures AS (
        SELECT (SELECT coalesce(sum(revenue), 0) FROM clean
                WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < {CUTOFF}) AS lookback_revenue,
               coalesce(sum(predicted_spend), 0) AS forecast_total, count(*) AS customers_modelled
        FROM scored)
SELECT lookback_revenue, forecast_total, forecast_total - lookback_revenue AS revenue_delta, customers_modelled
FROM figures
"""

TOP_CUSTOMERS = f"""
WITH {SCORED_CTE}, {FEATURES_CTE},
    amounts AS (SELECT *, CASE WHEN monetary % 0.02 = 0.005 THEN monetary - 0.005 ELSE round(monetary, 2) END AS shown
                FROM scored JOIN features USING (customer_id))
SELECT (row_number() OVER (ORDER BY predicted_spend DESC, customer_id))::INT AS top_rank,
       customer_id, predicted_spend, monetary, frequency, recency, tenure,
       format('{{:,.2f}}', abs(predicted_spend)) AS predicted_text, format('{{:,.2f}}', shown::DOUBLE) AS monetary_text
FROM amounts QUALIFY top_rank <= 10
"""

CUSTOMER_MATRIX = f"WITH {_SEGMENTED_CTE} SELECT customer_id, recency, frequency, business_segment FROM segmented"

SEGMENT_PROFILE = f"""
WITH {_SEGMENTED_CTE}
SELECT business_segment, feature, count(*) AS customers,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM {unpivot_features_sql("segmented")} GROUP BY ALL
"""

CHURN_RISK_CUSTOMERS = f"""
WITH {_SEGMENTED_CTE}
SELECT customer_id, ltv_segment_rank, predicted_spend, recency, frequency, monetary, tenure
FROM segmented WHERE ltv_segment_rank <= 4
"""

_OUTCOMES_CTE = f"""{DECILES_CTE}, {BUYERS_CTE},
    outcomes AS (SELECT deciles.*, coalesce(target_spend, 0) AS actual
                 FROM deciles LEFT JOIN buyers USING (customer_id))"""

REGRESSION_METRICS = f"""
WITH {_OUTCOMES_CTE}
SELECT count(*) AS customers, avg(abs(actual - predicted_spend)) AS mae,
       sqrt(avg((actual - predicted_spend) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg((actual - predicted_spend) ** 2) / var_pop(actual) END AS r2
FROM outcomes
"""

DECILE_GAINS = f"""
WITH {_OUTCOMES_CTE},
    sums AS (SELECT ltv_segment_rank, count(*) AS customers, count(*) FILTER (actual > 0) AS returned,
                    sum(predicted_spend) AS predicted_revenue, sum(actual) AS actual_revenue FROM outcomes GROUP BY ALL)
SELECT *,
       sum(actual_revenue) OVER (ORDER BY ltv_segment_rank DESC)
           / nullif((SELECT sum(actual) FROM outcomes), 0) AS captured_share,
       actual_revenue / customers / nullif((SELECT avg(actual) FROM outcomes), 0) AS lift
FROM sums
"""

DECILE_SPEND_RANGES = f"""
WITH {_OUTCOMES_CTE}
SELECT ltv_segment_rank, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90
FROM (SELECT ltv_segment_rank, quantile_cont(actual::DOUBLE, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q
      FROM outcomes GROUP BY ALL)
"""

BASELINE_COMPARISON = f"""
WITH {SCORED_CTE}, {FEATURES_CTE},
    recent AS (SELECT customer_id, sum(revenue) AS previous FROM clean
               WHERE invoice_ts >= TIMESTAMP '2010-12-01' AND invoice_ts < {CUTOFF} GROUP BY ALL),
    guesses AS (
        SELECT target_spend AS actual, unnest(['model', 'repeat_last', 'run_rate']) AS method,
               unnest([predicted_spend, coalesce(previous, 0), monetary * 183 / greatest(tenure, 183)]) AS guess
        FROM features JOIN scored USING (customer_id) LEFT JOIN recent USING (customer_id))
SELECT method, count(*) AS customers, avg(abs(actual - guess)) AS mae, sqrt(avg((actual - guess) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg((actual - guess) ** 2) / var_pop(actual) END AS r2,
       sum(guess) AS predicted_total, sum(actual) AS actual_total
FROM guesses GROUP BY method
"""

CAMPAIGN_TARGET_LIST = f"""
WITH {SCORED_CTE},
    queue AS (
        SELECT *, row_number() OVER best_first AS top_rank, sum(predicted_spend) OVER () AS everyone,
               coalesce(sum(predicted_spend) OVER (best_first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                   AS ahead
        FROM scored WINDOW best_first AS (ORDER BY predicted_spend DESC, customer_id))
SELECT customer_id, top_rank, predicted_spend, (ahead + predicted_spend) / everyone AS cumulative_share
FROM queue WHERE ahead < everyone / 2
"""
