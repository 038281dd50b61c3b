"""DuckDB SQL fragments and CTEs for the shared query inputs, used to build ``WITH`` clauses."""

CUTOFF = "TIMESTAMP '2011-06-01'"
LABEL_END = "TIMESTAMP '2011-12-01'"

AMOUNT = "quantity * price::DECIMAL(38,4)"
IS_SALE = (
    "quantity > 0 AND price > 0 AND NOT coalesce(starts_with(invoice, 'C'), false)"
)
IS_CLEAN = f"customer_id IS NOT NULL AND {IS_SALE}"
MONTH = "date_trunc('month', invoice_ts)::DATE"


def clean(source: str, name: str = "clean") -> str:
    """Build a CTE that filters ``source`` to clean lines and adds revenue."""
    return f"{name} AS (SELECT *, {AMOUNT} AS revenue FROM {source} WHERE {IS_CLEAN})"


def feature_aggregates_sql(cutoff: str, label_end: str) -> str:
    """Build the per-customer aggregate expressions for the four features and the label."""
    return f"""
        date_sub('day', max(invoice_ts) FILTER (invoice_ts < {cutoff}), {cutoff}) AS recency,
        count(DISTINCT invoice) FILTER (invoice_ts < {cutoff}) AS frequency,
        sum(revenue) FILTER (invoice_ts < {cutoff}) AS monetary,
        date_sub('day', min(invoice_ts) FILTER (invoice_ts < {cutoff}), {cutoff}) AS tenure,
        coalesce(sum(revenue) FILTER (invoice_ts >= {cutoff} AND invoice_ts < {label_end}), 0) AS target_spend"""


def features(
    cutoff: str = CUTOFF,
    label_end: str = LABEL_END,
    source: str = "clean",
    name: str = "features",
) -> str:
    """Build a CTE of labelled features for the customers known at ``cutoff``."""
    return f"""{name} AS (
        SELECT customer_id, {feature_aggregates_sql(cutoff, label_end)}
        FROM {source} GROUP BY customer_id HAVING min(invoice_ts) < {cutoff})"""


def unpivot_features_sql(source: str) -> str:
    """Build a subquery that unpivots each row of ``source`` into one row per feature."""
    return f"""(
        SELECT *, unnest(['recency', 'frequency', 'monetary', 'tenure']) AS feature,
               unnest([recency, frequency, monetary::DOUBLE, tenure]) AS value
        FROM {source})"""


CLEAN_CTE = clean("invoice_lines")
FEATURES_CTE = f"{CLEAN_CTE}, {features()}"
BUYERS_CTE = f"""{CLEAN_CTE},
    buyers AS (SELECT customer_id, {feature_aggregates_sql(CUTOFF, LABEL_END)} FROM clean GROUP BY customer_id)"""

SCORED_CTE = """scored AS (
    SELECT customer_id, greatest(score, 0) AS predicted_spend FROM customer_scores WHERE isfinite(score))"""

DECILES_CTE = f"""{SCORED_CTE},
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY predicted_spend, customer_id) AS score_rank, count(*) OVER () AS n
        FROM scored),
    deciles AS (
        SELECT * EXCLUDE (n), greatest(ceil(10 * (score_rank - 1) / greatest(n - 1, 1)), 1)::INT AS ltv_segment_rank,
               CASE WHEN ltv_segment_rank >= 9 THEN 'High Value VIP' WHEN ltv_segment_rank >= 5 THEN 'Medium Value'
                    ELSE 'Low Value / Churn Risk' END AS business_segment
        FROM ranked)"""

PERCENTILE_SEGMENT = """CASE WHEN predicted_spend > p80 THEN 'High Value VIP'
    WHEN predicted_spend > p50 THEN 'Medium Value' ELSE 'Low Value / Churn Risk' END"""

PERCENTILES_CTE = f"""percentiles AS (
    SELECT *, {PERCENTILE_SEGMENT} AS business_segment
    FROM (SELECT *, (SELECT quantile_cont(predicted_spend, 0.5) FROM scored) AS p50,
                    (SELECT quantile_cont(predicted_spend, 0.8) FROM scored) AS p80
          FROM scored))"""

UPLOADS_CTE = r"""
    uploads AS (SELECT DISTINCT *, nullif(regexp_replace(customer_ref, '\.0$', ''), '') AS customer_key
                FROM score_uploads),
    usable AS (SELECT customer_key, run_date, upload_id, greatest(score, 0) AS predicted_spend
               FROM uploads WHERE length(customer_key) <= 50 AND isfinite(score))"""

RECORDS_CTE = r"""
    split AS (
        SELECT record_id, list_transform(
            regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END, '')) AS f
        FROM export_records
        WHERE csv_text <> 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country'),
    typed AS (
        SELECT record_id, f, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
               try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS INT) AS quantity,
               try_strptime(regexp_extract(f[5], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                            '%Y-%m-%d %H:%M:%S') AS invoice_ts,
               try_cast(regexp_extract(f[6], '^[-+.eE\d]+$') AS DECIMAL(18,4)) AS price,
               try_cast(regexp_extract(f[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
               f[8] AS country
        FROM split),
    records AS (
        SELECT * EXCLUDE (f), CASE
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN (f[4] <> 'NaN' AND quantity IS NULL) OR (f[5] IS NOT NULL AND invoice_ts IS NULL)
              OR (f[6] <> 'NaN' AND price IS NULL) OR (f[7] <> 'NaN' AND customer_id IS NULL) THEN 'bad_value'
            ELSE 'ok' END AS status
        FROM typed),
    exported AS (SELECT * EXCLUDE (status) FROM records WHERE status = 'ok')"""
