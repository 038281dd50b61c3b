"""DuckDB reference SQL for the queries that build and profile customer features."""

from spendcast.queries.inputs_sql import (
    CLEAN_CTE,
    FEATURES_CTE,
    RECORDS_CTE,
    clean,
    feature_aggregates_sql,
    unpivot_features_sql,
    features,
)

RFM_SNAPSHOT = f"""
WITH {CLEAN_CTE}, {features("TIMESTAMP '2011-09-01'")}
SELECT * EXCLUDE (target_spend) FROM features
"""

LABELLED_FEATURES = f"WITH {FEATURES_CTE} SELECT * FROM features"

BUILD_FEATURE_FILE = (
    f"WITH {RECORDS_CTE}, {clean('exported')}, {features()} SELECT * FROM features"
)

RFM_FROM_ORDERS = f"""
WITH clean AS (
    SELECT o_custkey AS customer_id, o_orderkey AS invoice, o_orderdate AS invoice_ts,
           l_quantity * p_retailprice AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND l_returnflag IS DISTINCT FROM 'R'
      AND isfinite(l_quantity) AND l_quantity > 0 AND isfinite(p_retailprice) AND p_retailprice > 0),
    {features("TIMESTAMP '2001-02-01'", "TIMESTAMP '2001-08-01'")}
SELECT * FROM features
"""

RFM_FROM_EVENTS = f"""
WITH clean AS (
    SELECT user_id AS customer_id, event_id AS invoice, ts AS invoice_ts, value AS revenue
    FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND isfinite(value) AND value > 0),
    {features("TIMESTAMP '2024-01-21'", "TIMESTAMP '2024-01-31'")}
SELECT * FROM features
"""

MONTHLY_FEATURE_BACKFILL = f"""
WITH {CLEAN_CTE},
    repeated AS (
        SELECT *, unnest(generate_series(TIMESTAMP '2010-06-01', TIMESTAMP '2011-06-01', INTERVAL 1 MONTH)) AS moment
        FROM clean)
SELECT moment::DATE AS cutoff, customer_id, {feature_aggregates_sql("moment", "moment + INTERVAL 6 MONTH")}
FROM repeated GROUP BY moment, customer_id HAVING min(invoice_ts) < moment
"""

FORECAST_TRAINING_SETS = f"""
WITH {CLEAN_CTE},
    repeated AS (SELECT *, TIMESTAMP '2011-08-31' - to_months(horizon_months) AS moment
                 FROM (SELECT *, unnest(generate_series(1, 12))::INT AS horizon_months FROM clean))
SELECT horizon_months, customer_id, moment::DATE AS train_cutoff, {feature_aggregates_sql("moment", "TIMESTAMP '2011-08-31'")}
FROM repeated GROUP BY horizon_months, moment, customer_id HAVING min(invoice_ts) < moment
"""

TOP_SPENDERS_RETURN = f"""
WITH {FEATURES_CTE}
SELECT (row_number() OVER (ORDER BY monetary DESC, customer_id))::INT AS top_rank, *, target_spend > 0 AS returned
FROM features QUALIFY top_rank <= 10
"""

RFM_CELL_DISTRIBUTION = f"""
WITH {FEATURES_CTE},
    long AS {unpivot_features_sql("features")},
    edges AS (SELECT feature, quantile_cont(value, [0.2, 0.4, 0.6, 0.8]) AS edges FROM long GROUP BY ALL),
    passed AS (SELECT *, len(list_filter(edges, lambda edge: edge < value))::INT AS k
               FROM long JOIN edges USING (feature)),
    cells AS (
        SELECT customer_id, target_spend, 5 - max(k) FILTER (feature = 'recency') AS r_score,
               1 + max(k) FILTER (feature = 'frequency') AS f_score, 1 + max(k) FILTER (feature = 'monetary') AS m_score
        FROM passed GROUP BY ALL)
SELECT r_score, f_score, m_score, count(*) AS customers, count(*) FILTER (target_spend > 0) AS returned,
       sum(target_spend) AS target_spend
FROM cells GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH {CLEAN_CTE},
    {features("TIMESTAMP '2011-02-01'", name="training")},
    {features("TIMESTAMP '2011-08-01'", name="scoring")},
    sides AS (SELECT *, 1 AS trains FROM training UNION ALL SELECT *, 0 FROM scoring),
    shares AS (
        SELECT *, max(value) FILTER (trains = 1) OVER whole AS training_max,
               sum(trains) OVER upto / sum(trains) OVER whole
                   - sum(1 - trains) OVER upto / sum(1 - trains) OVER whole AS gap
        FROM {unpivot_features_sql("sides")}
        WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (trains = 1) AS training_mean, avg(value) FILTER (trains = 0) AS scoring_mean,
       count(*) FILTER (value > training_max) AS beyond_training, max(abs(gap)) AS max_gap
FROM shares GROUP BY feature HAVING count(DISTINCT trains) = 2
"""
