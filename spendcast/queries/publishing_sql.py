"""DuckDB SQL for the queries that publish the serving table and read from it."""

from spendcast.queries.inputs_sql import BUYERS_CTE, DECILES_CTE, UPLOADS_CTE

_SERVING_SCORE_COLUMNS = """coalesce(predicted_spend, 0) AS predicted_6m_spend,
    coalesce(ltv_segment_rank, 0) AS ltv_segment_rank, coalesce(business_segment, 'Unknown') AS business_segment"""

PUBLISH_CUSTOMER_PREDICTIONS = f"""
WITH {DECILES_CTE}, {BUYERS_CTE}
SELECT customer_id::VARCHAR AS customer_id, coalesce(recency, 0)::INT AS recency,
       coalesce(frequency, 0)::INT AS frequency, coalesce(monetary, 0)::DOUBLE AS monetary,
       coalesce(tenure, 0)::INT AS tenure, coalesce(target_spend, 0)::DOUBLE AS actual_6m_spend, {_SERVING_SCORE_COLUMNS}
FROM customer_scores LEFT JOIN deciles USING (customer_id) LEFT JOIN buyers USING (customer_id)
"""

DASHBOARD_REFRESH = f"""
SELECT business_segment, unnest(['actual_6m_spend', 'predicted_6m_spend']) AS measure,
       unnest([sum(actual_6m_spend), sum(predicted_6m_spend)]) AS amount
FROM ({PUBLISH_CUSTOMER_PREDICTIONS}) GROUP BY business_segment
"""

LOAD_PREDICTIONS_TO_DATABASE = f"""
WITH {DECILES_CTE}
SELECT customer_id::VARCHAR AS customer_id, {_SERVING_SCORE_COLUMNS} FROM customer_scores LEFT JOIN deciles USING (customer_id)
"""

SERVING_KEY_VIOLATIONS = f"""
WITH {UPLOADS_CTE}
SELECT run_date, customer_key,
       CASE WHEN customer_key IS NULL THEN 'missing' WHEN length(customer_key) > 50 THEN 'too_long'
            WHEN count(*) > 1 THEN 'duplicate' END AS violation,
       count(*) AS uploads
FROM uploads GROUP BY run_date, customer_key HAVING violation IS NOT NULL
"""
