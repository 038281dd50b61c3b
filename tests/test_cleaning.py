import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from spendcast.errors import ConfigConflictError
from spendcast.operators import cleaning
from spendcast.operators.cleaning import (
    clean_lines,
    cleaning_summary,
    conform_lines,
    monetary_overstatement,
)
from spendcast.plans.ingest import (
    hand_off_clean_lines,
    quarantine_rejected_lines,
    read_clean_lines,
    store_clean_lines,
)
from spendcast.queries.ingest_sql import MONETARY_OVERSTATEMENT
from spendcast.schemas import DOUBLE, LONG, STRING, make_schema
from tests import brute_force
from tests.comparing import assert_same_rows, column_by_key, run_sql
from tests.samples import (
    CUTOFF,
    END,
    SAMPLE_INVOICE_LINES,
    create_dataframe,
    line,
    generate_dirty_lines,
    write_tables,
)


def test_cleaning_summary_on_sample_lines(spark):
    summary_df = cleaning_summary(create_dataframe(spark, SAMPLE_INVOICE_LINES))
    assert_same_rows(
        summary_df, [(17, 12, 4, 249, date(2009, 12, 1), date(2011, 12, 1))]
    )


def test_cleaning_is_idempotent(spark):
    clean_df = clean_lines(create_dataframe(spark, generate_dirty_lines(300)))
    assert_same_rows(clean_lines(clean_df), clean_df)


def test_multiple_inputs_are_unioned_by_name(spark):
    first_df = create_dataframe(spark, SAMPLE_INVOICE_LINES[:8])
    second_df = create_dataframe(spark, SAMPLE_INVOICE_LINES[8:]).select(
        "price", "customer_id", "quantity", "invoice_ts", "invoice"
    )
    assert_same_rows(
        clean_lines(first_df, second_df),
        clean_lines(create_dataframe(spark, SAMPLE_INVOICE_LINES)),
    )


def test_cancellation_prefix_is_configurable(spark):
    raw_df = create_dataframe(spark, [line(1, None, "C1"), line(1, None, "RET-1")])
    assert [
        row.invoice for row in clean_lines(raw_df, cancel_prefix="RET").collect()
    ] == ["C1"]


def test_conform_lines_maps_source_schema_and_nulls_invalid_values(spark):
    schema = make_schema(
        order=LONG, buyer=DOUBLE, quantity=DOUBLE, price=DOUBLE, at=STRING, shop=STRING
    )
    rows = [
        (1, 12345678.0, 2.0, 2.55, "2011-01-02 03:04:05", "a"),
        (2, math.nan, 1.5, math.nan, "soon", "b"),
    ]
    conformed_df = conform_lines(
        create_dataframe(spark, rows, schema),
        {"order": "invoice", "buyer": "customer_id", "at": "invoice_ts"},
    )
    assert_same_rows(
        conformed_df.select(
            "invoice",
            "customer_id",
            "quantity",
            "price",
            "invoice_ts",
            "country",
            "shop",
        ),
        [
            (
                "1",
                12345678,
                2,
                Decimal("2.55"),
                datetime(2011, 1, 2, 3, 4, 5),
                None,
                "a",
            ),
            ("2", None, None, None, None, None, "b"),
        ],
    )


def test_rejected_lines_are_quarantined_with_first_failed_rule(spark, folder):
    raw_df = create_dataframe(
        spark,
        [
            *SAMPLE_INVOICE_LINES,
            line(None, None, "C9", -1, "0"),
            line(1, None, "C8", None, None),
        ],
    )
    assert column_by_key(
        quarantine_rejected_lines(raw_df, folder), "outcome", key="invoice"
    ) == {
        "1004": "guest",
        "C9": "guest",
        "C1003": "cancelled",
        "C8": "cancelled",
        "1005": "bad_quantity",
        "1006": "bad_price",
        "1007": "bad_price",
    }


def test_clean_table_is_fully_overwritten(spark, folder):
    store_clean_lines(create_dataframe(spark, generate_dirty_lines(40)), folder)
    assert store_clean_lines(
        create_dataframe(spark, SAMPLE_INVOICE_LINES), folder
    ).count() == sum(map(brute_force.is_clean, SAMPLE_INVOICE_LINES))


@pytest.mark.parametrize("store", [store_clean_lines, hand_off_clean_lines])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, store):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(ConfigConflictError):
            store(create_dataframe(spark, SAMPLE_INVOICE_LINES), str(path))
    assert notes_path.read_text() == "keep"


def test_date_range_read_prunes_month_partitions(spark, folder):
    store_clean_lines(create_dataframe(spark, SAMPLE_INVOICE_LINES), folder)
    Path(folder, "invoice_month=2009-12-01", "damaged.parquet").write_text(
        "made up, and not Parquet"
    )
    lines_df = read_clean_lines(spark, folder, (CUTOFF, END))
    assert sorted(row.invoice for row in lines_df.collect()) == ["1009", "1010", "1012"]


def test_overstatement_includes_duplicates_and_cancellations(spark):
    result_df = monetary_overstatement(
        create_dataframe(
            spark, [*SAMPLE_INVOICE_LINES, line(5, "2010-01-01", "C1", -(2**31))]
        ),
        CUTOFF,
    )
    assert_same_rows(result_df, [(1, 20, 0, 5, 15), (2, 80, 40, 0, 40)])


@pytest.mark.parametrize("basket_lines", [0, 3, cleaning.MAX_BASKET_LINES])
def test_overstatement_is_independent_of_basket_size_limit(
    spark, tmp_path, monkeypatch, basket_lines
):
    monkeypatch.setattr(cleaning, "MAX_BASKET_LINES", basket_lines)
    products = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", None),
        (None, "a"),
        (None, "A"),
        (None, "a "),
        (None, None),
    ]
    near_duplicates = [
        line(500, "2011-01-01", None, stock_code=code, description=text)
        for code, text in products
    ]
    refunds = [line(500, "2011-01-01", "C1", quantity) for quantity in (-3, -3, None)]
    rows = [
        *generate_dirty_lines(400),
        *generate_dirty_lines(100),
        *near_duplicates,
        *refunds,
    ]
    result_df = monetary_overstatement(
        create_dataframe(spark, rows).repartition(3), CUTOFF
    )
    assert_same_rows(
        result_df,
        run_sql(
            MONETARY_OVERSTATEMENT, write_tables({"invoice_lines": rows}, tmp_path)
        ),
    )
    assert_same_rows(result_df.where("customer_id = 500"), [(500, 8, 1, 6, 1)])


@pytest.mark.parametrize("rows", [[], [line(None, "2011-01-01"), line(1, None)] * 2])
def test_overstatement_is_empty_when_no_line_has_customer_and_timestamp(spark, rows):
    assert monetary_overstatement(create_dataframe(spark, rows), CUTOFF).isEmpty()
