"""Pure-Python reference implementations of the business rules, processing one customer or file at a time."""

import io
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from xml.etree.ElementTree import fromstring

from spendcast.functions.dates import as_datetime
from spendcast.schemas import LINE_HEADERS
from spendcast.sources.workbooks import YEARLY_SHEETS
from tests.xlsx_writer import DOCUMENT_RELS_NS


def is_clean(row: dict) -> bool:
    is_positive = (row["quantity"] or 0) > 0 and (row["price"] or 0) > 0
    return (
        is_positive
        and row["customer_id"] is not None
        and not (row["invoice"] or "").startswith("C")
    )


def purchases_by_customer(rows: list[dict]) -> dict[int, list[dict]]:
    purchases = defaultdict(list)
    for row in rows:
        if is_clean(row) and row["invoice_ts"] is not None:
            purchases[row["customer_id"]].append(row)
    return purchases


def spend(purchases: list[dict], start: date, end: date):
    period_purchases = (
        row
        for row in purchases
        if as_datetime(start) <= row["invoice_ts"] < as_datetime(end)
    )
    return sum(row["quantity"] * row["price"] for row in period_purchases)


def labelled_features(rows: list[dict], cutoff: date, end: date) -> list[tuple]:
    features = []
    for customer_id, purchases in purchases_by_customer(rows).items():
        history = [row for row in purchases if row["invoice_ts"] < as_datetime(cutoff)]
        if history:
            ages_in_days = [
                (as_datetime(cutoff) - row["invoice_ts"]).days for row in history
            ]
            frequency = len({row["invoice"] for row in history} - {None})
            monetary = spend(history, date.min, cutoff)
            features.append(
                (
                    customer_id,
                    min(ages_in_days),
                    frequency,
                    monetary,
                    max(ages_in_days),
                    spend(purchases, cutoff, end),
                )
            )
    return features


def lapses(rows: list[dict], as_of: date, lapse_days: int) -> list[tuple]:
    results, as_of_ts = [], as_datetime(as_of)
    for customer_id, purchases in purchases_by_customer(rows).items():
        timestamps = sorted(
            {row["invoice_ts"] for row in purchases if row["invoice_ts"] < as_of_ts}
        )
        gaps = pairwise([*timestamps, None])
        results += [
            (customer_id, last_ts, next_ts)
            for last_ts, next_ts in gaps
            if (next_ts or as_of_ts) - last_ts > timedelta(days=lapse_days)
        ]
    return results


NUMERIC_CELL_CONVERTERS = {
    "quantity": lambda number: (
        int(number) if number.is_integer() and abs(number) < 2**31 else None
    ),
    "customer_id": lambda number: int(number) if number.is_integer() else None,
    "price": lambda number: Decimal(f"{number:.4f}"),
    "invoice_ts": lambda number: datetime(1899, 12, 30)
    + timedelta(seconds=round(number * 86400)),
}


def read_workbook(content: bytes) -> tuple[str, list[dict]]:
    """Load a workbook into memory and return its status and raw lines. Supports only the most common layout."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): fromstring(archive.read(name))
            for name in archive.namelist()
        }
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["_rels/workbook.xml.rels"]
    }
    sheets = {
        item.get("name"): item.get(f"{{{DOCUMENT_RELS_NS}}}id")
        for item in parts["workbook.xml"].iterfind(".//{*}sheet")
    }
    if not set(YEARLY_SHEETS) <= set(sheets):
        return "missing_sheet", []

    def parse_cell(cell, column=None):
        text = "".join(cell.itertext())
        if cell.get("t") is None:
            return (
                NUMERIC_CELL_CONVERTERS[column](float(text))
                if column in NUMERIC_CELL_CONVERTERS
                else text
            )
        if column not in NUMERIC_CELL_CONVERTERS:
            return (
                "".join(parts["sharedStrings.xml"][int(text)].itertext())
                if cell.get("t") == "s"
                else text
            )
        return None

    lines = []
    for name in YEARLY_SHEETS:
        header_row, *rows = parts[targets[sheets[name]]].iterfind(".//{*}row")
        column_letters = {parse_cell(cell): cell.get("r")[0] for cell in header_row}
        for row in rows:
            cells = {cell.get("r")[0]: cell for cell in row}
            cells_by_column = {
                column: cells.get(column_letters.get(header))
                for column, header in LINE_HEADERS.items()
            }
            lines.append(
                {
                    column: None if cell is None else parse_cell(cell, column)
                    for column, cell in cells_by_column.items()
                }
            )
    return "ok", lines
