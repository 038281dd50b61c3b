"""Explicit schemas for all inputs and for the datasets passed between pipeline stages."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)


def make_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_LINES_SCHEMA = make_schema(
    invoice=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=INT,
    invoice_ts=TIMESTAMP_NTZ,
    price=PRICE,
    customer_id=LONG,
    country=STRING,
)
CLEAN_LINES_SCHEMA = make_schema(RAW_LINES_SCHEMA, revenue=MONEY)
MONTHLY_LINES_SCHEMA = make_schema(CLEAN_LINES_SCHEMA, invoice_month=DAY)

# Maps each raw invoice line column to its header in workbooks and shop exports.
LINE_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

# Input features, in the order every model expects.
FEATURE_COLUMNS = ("recency", "frequency", "monetary", "tenure")

SNAPSHOT_SCHEMA = make_schema(
    customer_id=LONG, recency=LONG, frequency=LONG, monetary=MONEY, tenure=LONG
)
LABELLED_FEATURES_SCHEMA = make_schema(SNAPSHOT_SCHEMA, target_spend=MONEY)
SCORED_SNAPSHOT_SCHEMA = make_schema(SNAPSHOT_SCHEMA, predicted_spend=DOUBLE)
SEGMENT_SCHEMA = make_schema(
    predicted_spend=DOUBLE, ltv_segment_rank=INT, business_segment=STRING
)
PREDICTIONS_SCHEMA = make_schema(
    LABELLED_FEATURES_SCHEMA, make_schema(is_test=BOOLEAN), SEGMENT_SCHEMA
)
SERVING_SCHEMA = make_schema(
    customer_id=STRING,
    recency=INT,
    frequency=INT,
    monetary=DOUBLE,
    tenure=INT,
    actual_6m_spend=DOUBLE,
    predicted_6m_spend=DOUBLE,
    ltv_segment_rank=INT,
    business_segment=STRING,
)

# Input schemas by table name. The order system and event log schemas declare only the columns that are used.
INPUT_SCHEMAS = {
    "invoice_lines": RAW_LINES_SCHEMA,
    "late_lines": make_schema(
        delivered_on=DAY,
        customer_id=LONG,
        invoice_ts=TIMESTAMP_NTZ,
        stock_code=STRING,
        invoice=STRING,
        price=PRICE,
        quantity=INT,
        description=STRING,
        channel=STRING,
    ),
    "workbooks": make_schema(workbook_id=LONG, file_name=STRING, content=BinaryType()),
    "export_records": make_schema(record_id=LONG, file_name=STRING, csv_text=STRING),
    "customer_scores": make_schema(customer_id=LONG, score=DOUBLE),
    "score_uploads": make_schema(
        upload_id=LONG, run_date=DAY, customer_ref=STRING, score=DOUBLE
    ),
    "forecast_requests": make_schema(
        request_id=LONG, target_date=STRING, period_months=STRING
    ),
    "orders": make_schema(o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIMESTAMP_NTZ),
    "lineitem": make_schema(
        l_orderkey=LONG, l_partkey=LONG, l_quantity=DOUBLE, l_returnflag=STRING
    ),
    "part": make_schema(p_partkey=LONG, p_retailprice=DOUBLE),
    "events": make_schema(
        event_id=LONG, ts=TIMESTAMP_NTZ, user_id=LONG, event_type=STRING, value=DOUBLE
    ),
}
