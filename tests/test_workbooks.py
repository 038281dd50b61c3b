"""Tests for workbook ingestion. The corrupt files used here are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from spendcast.plans.ingest import ingest_workbooks
from spendcast.queries import ingest
from spendcast.schemas import INPUT_SCHEMAS
from spendcast.sources.workbooks import (
    YEARLY_SHEETS,
    audit_workbooks,
    decode_workbooks,
    find_sheet_overlap,
    workbook_lines,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    EDGE_CASE_STRINGS,
    SAMPLE_INVOICE_LINES,
    create_dataframe,
    line,
    generate_dirty_lines,
)
from tests.xlsx_writer import (
    SPREADSHEET_NS,
    RawCell,
    build_sheet_rows,
    workbook,
    build_yearly_workbook,
)

FIRST, SECOND = YEARLY_SHEETS


def table(spark, *contents: bytes):
    return create_dataframe(
        spark,
        [(i, f"{i}.xlsx", content) for i, content in enumerate(contents)],
        INPUT_SCHEMAS["workbooks"],
    )


def parse_workbook_lines(spark, content: bytes):
    return workbook_lines(decode_workbooks(table(spark, content))).drop("workbook_id")


@pytest.mark.parametrize("inline", [False, True])
def test_invoice_lines_round_trip(spark, inline):
    rows = [
        *generate_dirty_lines(25_000),
        *(line(1, None, description=text) for text in EDGE_CASE_STRINGS),
    ]
    rows = [
        {
            **row,
            "invoice_ts": row["invoice_ts"]
            and row["invoice_ts"].replace(microsecond=0),
        }
        for row in rows
    ]
    assert_same_rows(
        parse_workbook_lines(
            spark, build_yearly_workbook(rows, inline=inline)
        ).toArrow(),
        create_dataframe(spark, rows).toArrow(),
    )


def test_large_workbook_is_split_across_partitions(spark):
    rows = [line(customer_id, None) for customer_id in range(4000)]
    decoded_df = decode_workbooks(table(spark, build_yearly_workbook(rows)))
    partition_counts = (
        workbook_lines(decoded_df).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert len(partition_counts) >= min(spark.sparkContext.defaultParallelism, 4)
    assert decoded_df.where("status IS NOT NULL").count() == 1


def test_cells_incompatible_with_column_type_are_null(spark):
    rows = [
        ["Invoice", "Quantity", "InvoiceDate", "Price", "Customer ID"],
        [1, "2", "2011-01-01", "1.5", "7"],
        [2.0, 1.5, 1e12, 1e14, 7.5],
        [
            RawCell("><v>3E+15</v></c>"),
            2**31,
            RawCell('t="e"><v>#N/A</v></c>'),
            RawCell('t="b"><v>1</v></c>'),
            2**63,
        ],
        [
            4.5,
            RawCell("><v>2.0</v></c>"),
            40544.5,
            RawCell("><v>1.00005E-1</v></c>"),
            2**53 + 1,
        ],
    ]
    assert_same_rows(
        parse_workbook_lines(spark, workbook({FIRST: rows, SECOND: []})).drop(
            "stock_code", "description"
        ),
        [
            *(
                (invoice, None, None, None, None, None)
                for invoice in ("1", "2", "3000000000000000")
            ),
            ("4.5", 2, datetime(2011, 1, 1, 12), Decimal("0.1"), 2**53 + 1, None),
        ],
    )


def test_parses_uncommon_xlsx_layouts(spark):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r><rPh><t>guide</t></rPh></is></c>'
    )
    formula_cell = RawCell('t="str"><f>A1</f><v>computed</v></c>')
    wide_rows = [
        [*[None] * 27, "Description", "InvoiceDate"],
        [*[None] * 27, rich_text_cell, 1],
        [*[None] * 27, formula_cell],
    ]
    prefixed_sheet_xml = (
        f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>'
        '<x:row><x:c/><x:c t="str"><x:v>Description</x:v></x:c></x:row>'
        '<x:row><x:c/><x:c t="str"><x:v>no addresses</x:v></x:c></x:row></x:sheetData></x:worksheet>'
    )
    content = workbook(
        {FIRST: wide_rows, SECOND: []},
        settings='<workbookPr date1904="1"/>',
        replace={"xl/worksheets/sheet1.xml": prefixed_sheet_xml},
    )
    assert_same_rows(
        parse_workbook_lines(spark, content).select("description", "invoice_ts"),
        [
            ("two runs", datetime(1904, 1, 2)),
            ("computed", None),
            ("no addresses", None),
        ],
    )


def test_ingestion_is_atomic_per_workbook(spark):
    sheets = {
        "Draft": build_sheet_rows(SAMPLE_INVOICE_LINES),
        FIRST: build_sheet_rows(SAMPLE_INVOICE_LINES),
        SECOND: build_sheet_rows([]),
    }
    valid_workbook = workbook(sheets)
    unreadable_workbooks = [
        b"",
        b"not a workbook",
        valid_workbook[: len(valid_workbook) // 2],
        valid_workbook[:80] + bytes(8) + valid_workbook[88:],
        workbook(
            sheets,
            replace={
                "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row>'
            },
        ),
        workbook(sheets, replace={"xl/worksheets/sheet1.xml": None}),
        workbook(
            sheets, replace={"xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}"/>'}
        ),
        workbook(sheets, replace={"xl/sharedStrings.xml": None}),
    ]
    misnamed_sheet_workbook = workbook(
        {
            FIRST: build_sheet_rows(SAMPLE_INVOICE_LINES),
            SECOND.lower(): build_sheet_rows([]),
        }
    )
    decoded_df = decode_workbooks(
        table(
            spark,
            valid_workbook,
            build_yearly_workbook([]),
            misnamed_sheet_workbook,
            *unreadable_workbooks,
        )
    ).cache()
    assert_same_rows(
        audit_workbooks(decoded_df),
        [
            (0, "ok", 17, 12, 4, datetime(2009, 12, 1, 7, 45), datetime(2011, 12, 1)),
            (1, "ok", 0, 0, 0, None, None),
            (2, "missing_sheet", *[None] * 5),
            *(
                (workbook_id, "unreadable", *[None] * 5)
                for workbook_id, _ in enumerate(unreadable_workbooks, start=3)
            ),
        ],
    )
    assert workbook_lines(decoded_df).count() == 17


def test_finds_lines_duplicated_across_sheets(spark):
    invoice_ts = datetime(2010, 12, 1, 9)
    sale = line(1, invoice_ts, None, 2, "1.5", country="X")
    refund = line(1, invoice_ts, "C1")
    line_with_nulls = line(None, None, "2", None, None)
    first_sheet = build_sheet_rows(
        [sale] * 3
        + [refund, line_with_nulls, line(1, invoice_ts, "3", description="a")]
    )
    second_sheet = build_sheet_rows(
        [
            sale,
            sale | {"country": None},
            refund,
            line_with_nulls,
            line(1, invoice_ts, "3", description="A"),
        ]
    )
    workbooks_df = table(
        spark,
        workbook({FIRST: first_sheet, SECOND: second_sheet}),
        workbook({FIRST: build_sheet_rows([]), SECOND: first_sheet}),
        b"",
    )
    assert_same_rows(
        find_sheet_overlap(
            decode_workbooks(workbooks_df), {FIRST: "earlier", SECOND: "later"}
        ),
        [
            (0, None, None, None, 2, invoice_ts, Decimal("1.5"), 1, 3, 2, 6),
            (0, "C1", None, None, 1, invoice_ts, 1, 1, 1, 1, 0),
            (0, "2", *[None] * 6, 1, 1, 0),
        ],
    )


def test_sample_workbooks_match_reference_reader(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected_audit, expected_lines = [], []
    for record in pq.read_table(data_dir / "workbooks.parquet").to_pylist():
        status, raw_rows = brute_force.read_workbook(record["content"])
        clean_rows = list(filter(brute_force.is_clean, raw_rows))
        timestamps = [row["invoice_ts"] for row in clean_rows if row["invoice_ts"]]
        customer_ids = {row["customer_id"] for row in clean_rows}
        metrics = (
            len(raw_rows),
            len(clean_rows),
            len(customer_ids),
            min(timestamps, default=None),
            max(timestamps, default=None),
        )
        expected_audit.append(
            (
                record["workbook_id"],
                status,
                *(metrics if status == "ok" else [None] * 5),
            )
        )
        expected_lines += [
            (record["workbook_id"], *row.values(), row["quantity"] * row["price"])
            for row in clean_rows
        ]
    assert expected_lines
    assert_same_rows(ingest.workbook_audit(spark, str(data_dir)), expected_audit)
    assert_same_rows(ingest.clean_workbooks(spark, str(data_dir)), expected_lines)
