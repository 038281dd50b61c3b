"""Small test datasets. All customers, invoices and text values are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.schemas import DOUBLE, INPUT_SCHEMAS, LONG, RAW_LINES_SCHEMA, make_schema
from spendcast.sources.exports import HEADER

CUTOFF, END = date(2011, 6, 1), date(2011, 12, 1)

EDGE_CASE_STRINGS = [
    "plain",
    " outer spaces ",
    'comma, and "quotes"',
    '"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\r\nreturn\r",
    "tab\there",
    "#hash",
    "NULL",
    "nan",
    "δείγμα 見本 🎀",
    "long " * 3000,
]


def line(
    customer, timestamp, invoice="1", quantity=1, price="1", **extra_fields
) -> dict:
    """Build a raw invoice line. ``timestamp`` may be an ISO 8601 string."""
    return {
        "customer_id": customer,
        "invoice_ts": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "invoice": invoice,
        "quantity": quantity,
        "price": None if price is None else Decimal(price),
        **extra_fields,
    }


def create_arrow_table(
    rows: Iterable[dict | tuple], schema: StructType = RAW_LINES_SCHEMA
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType = RAW_LINES_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def predictions(spark: SparkSession, spend_by_customer: dict) -> DataFrame:
    return create_dataframe(
        spark,
        spend_by_customer.items(),
        make_schema(customer_id=LONG, predicted_spend=DOUBLE),
    )


# One invoice line for each cleaning rule and period boundary.
SAMPLE_INVOICE_LINES = [
    line(1, "2009-12-01 07:45", "1001", 2, "5"),
    line(1, "2009-12-01 07:45", "1001", 1, "2.5"),
    line(2, "2010-12-05 12:00", "1002", 4, "10"),
    line(1, "2010-06-01 09:00", "C1003", 1, "5"),
    line(None, "2010-07-01 09:00", "1004", 3, "1"),
    line(2, "2010-08-01 09:00", "1005", -2, "4"),
    line(2, "2010-09-01 09:00", "1006", 5, "0"),
    line(2, "2010-10-01 09:00", "1007", 1, None),
    line(2, "2010-12-05 12:00", "1002", 4, "10"),
    line(1, "2011-05-31 10:00", "1008", 1, "7.5"),
    line(1, "2011-06-01 00:00", "1009", 2, "15"),
    line(1, "2011-11-30 23:59:59", "1010", 1, "5"),
    line(2, "2011-12-01 00:00", "1011", 9, "9"),
    line(3, "2011-07-15 12:00", "1012", 1, "20"),
    line(10, "2011-03-01 00:00", "c1013", 1, "3"),
    line(10, "2011-04-01 00:00", None, 1, "4"),
    line(10, None, "1014", 1, "6"),
]

TIED_SPEND = {
    1: 0,
    2: 0,
    3: 0,
    9: 0,
    10: 0,
    11: 10,
    12: 20,
    13: 30,
    14: 40,
    15: 50,
    16: 60,
    17: 70,
    18: 100,
}


def generate_dirty_lines(count: int, seed: int = 0) -> list[dict]:
    """Generate invoice lines with nulls, duplicates, shared invoice numbers and month-boundary timestamps.

    The data is skewed: one customer accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        month_start = datetime(rng.choice([2010, 2011]), rng.randint(1, 12), 1)
        return month_start + rng.choice(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                *[timedelta(minutes=rng.randint(-44_000, 20_000))] * 6,
            ]
        )

    rows = []
    while len(rows) < count:
        row = line(
            rng.choice([7, rng.randint(1, 120), rng.randint(1, 30) + 2**32]),
            random_timestamp(),
            rng.choice([*[""] * 12, "C", "c", " C", "A"])
            + str(rng.randint(1, 40))
            + rng.choice([*[""] * 9, " "]),
            rng.choice([*range(1, 20), 0, -3]),
            rng.choice(
                [*[f"{rng.uniform(0, 50):.4f}"] * 12, "0", "-1.5", "0.0001", "2.125"]
            ),
            stock_code=rng.choice(["85123A", ""]),
            description=rng.choice(EDGE_CASE_STRINGS[:-1]),
            country=rng.choice(["Veldmark", "veldmark"]),
        )
        row = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        rows += [row] * rng.choice([*[1] * 9, 3])
    return rows[:count]


def generate_churn_lines(num_customers: int, seed: int = 0) -> list[dict]:
    """Generate two years of invoice lines in which purchase history predicts future spend.

    Each customer buys at their own fixed interval and price until they churn.
    """
    rng = random.Random(seed)
    rows = []
    for customer in range(num_customers):
        start_ts = datetime(2009, 12, 1) + timedelta(days=rng.uniform(0, 500))
        end_ts = min(
            start_ts + timedelta(days=rng.expovariate(1 / 450)), datetime(2011, 12, 9)
        )
        interval, price = (
            timedelta(days=rng.uniform(20, 50)),
            f"{rng.uniform(5, 80):.2f}",
        )
        order_indices = range((end_ts - start_ts) // interval + 1)
        rows += [
            line(customer, start_ts + i * interval, f"{customer}-{i}", 1, price)
            for i in order_indices
        ]
    return rows


def generate_dirty_tables() -> dict[str, list]:
    """Generate rows with deliberately corrupted values for every input table except the workbooks."""
    rng = random.Random(1)
    edge_case_numbers = [None, math.nan, math.inf, -math.inf, -0.0, -4.5]

    def random_number() -> float | None:
        return rng.choice(
            [rng.choice(edge_case_numbers), 12.5, *[rng.randint(1, 4000) / 8] * 3]
        )

    def jitter(base_ts: datetime, days: int) -> datetime | None:
        return rng.choice(
            [
                None,
                base_ts,
                *[base_ts + timedelta(hours=rng.randint(-24 * days, 24 * days))] * 9,
            ]
        )

    customer_refs = [
        None,
        "",
        ".0",
        "x" * 51,
        "ø" * 50 + ".0",
        "10.05",
        "5.0.0",
        " 5",
        "ab",
        "AB",
    ]
    customer_refs += [f"{key}{suffix}" for key in range(40) for suffix in ("", ".0")]
    uploads = [
        (
            3 * i,
            date(2011, rng.choice([7, 8, 10]), 1),
            rng.choice(customer_refs),
            random_number(),
        )
        for i in range(300)
    ]
    uploads += [(1000, date(2011, 9, 1), "1", None)]
    dates = [
        "2011-05-31",
        " 2011-09-01 ",
        "2011-9-1",
        "2011-02-30",
        "2009-12-02",
        "2010-01-15",
        "2031-01-01",
        "",
        None,
    ]
    horizons = ["3", "012", " 6 ", "0", "13", "2.5", "-1", "9" * 20, "six", " ", None]
    field_choices = [
        ["7", "C7", "8", ""],
        ["A"],
        ['"a, ""b""\n"', "back\\slash"],
        [*"12345", "-1", "1.5", "NaN", "9" * 11],
        [
            "2011-05-31 10:00:00",
            "2011-06-01 00:00:00",
            "2010-10-17 00:30:00",
            "2011-02-30 00:00:00",
            "",
        ],
        ["2.5", "0.00005", "1.23456", "NaN", '"1,5"'],
        ["1", "1.0", "2.0", "3", "1.5", ""],
        ["X"],
    ]
    records = [",".join(map(rng.choice, field_choices)) for _ in range(300)]
    late_rows = [
        *generate_dirty_lines(150, seed=2),
        *generate_dirty_lines(20),
        line(999, "2010-02-03 04:05"),
        line(998, "2011-05-01"),
    ]
    return {
        "invoice_lines": [
            *generate_dirty_lines(900),
            line(998, "2011-07-01"),
            line(997, "2010-10-17 00:30", None, 2**31 - 1),
        ],
        "late_lines": [
            {**row, "delivered_on": date(2011, 12, rng.choice([12, 19]))}
            for row in late_rows
        ],
        "export_records": [
            (i, "shop.csv", text)
            for i, text in enumerate([HEADER, "", '1,"open', *records, HEADER])
        ],
        "customer_scores": [
            (key, random_number())
            for key in [*range(5, 140), 997, 998, *range(2**32, 2**32 + 20)]
        ],
        "score_uploads": uploads + rng.sample(uploads, 40),
        "forecast_requests": [
            (i, *pair) for i, pair in enumerate((d, h) for d in dates for h in horizons)
        ],
        "orders": [
            (key, rng.choice([None, *range(15)]), jitter(datetime(2001, 2, 1), 300))
            for key in range(80)
        ],
        "lineitem": [
            (
                rng.randint(0, 90),
                rng.choice([None, *range(25)]),
                random_number(),
                rng.choice(["R", "r", "N", None]),
            )
            for _ in range(500)
        ],
        "part": [(key, random_number()) for key in range(22)],
        "events": [
            (
                rng.randint(0, 150),
                jitter(datetime(2024, 1, 21), 12),
                rng.choice([None, *range(15)]),
                event_type,
                random_number(),
            )
            for event_type in ["purchase", "purchase", "Purchase", None] * 80
        ],
    }


def write_tables(tables: dict[str, list], data_dir: Path) -> Path:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, INPUT_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return data_dir
