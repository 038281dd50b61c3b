"""Builds small xlsx files in memory."""

import io
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.sax.saxutils import escape

from spendcast.schemas import LINE_HEADERS
from spendcast.sources.workbooks import YEARLY_SHEETS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
COLUMN_LETTERS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]


class RawCell(str):
    """Raw cell XML, written verbatim after the cell reference attribute."""


def build_sheet_rows(lines: list[dict], columns=tuple(LINE_HEADERS)) -> list[list]:
    """Return a header row followed by one row per invoice line."""
    return [
        [LINE_HEADERS[name] for name in columns],
        *([row.get(name) for name in columns] for row in lines),
    ]


def build_yearly_workbook(lines: list[dict], **options) -> bytes:
    """Build a valid workbook with half of ``lines`` on each sheet, reversing the column order on the second."""
    midpoint = len(lines) // 2
    sheets = build_sheet_rows(lines[:midpoint]), build_sheet_rows(
        lines[midpoint:], tuple(reversed(LINE_HEADERS))
    )
    return workbook(dict(zip(YEARLY_SHEETS, sheets, strict=True)), **options)


def workbook(
    sheets: dict[str, list[list]],
    *,
    inline: bool = False,
    settings: str = "",
    replace=None,
) -> bytes:
    """Serialize ``sheets`` to xlsx. ``replace`` overrides package parts by path; a None value omits the part."""
    shared_strings: dict[str, int] = {}

    def render_text(value: str) -> str:
        return '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str) and inline:
            return f't="inlineStr"><is>{render_text(value)}</is></c>'
        if isinstance(value, str):
            return f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return (
            f"><v>{float(value):.17g}</v></c>"
            if isinstance(value, float | Decimal)
            else f"><v>{value}</v></c>"
        )

    def render_row(row_number: int, values: list) -> str:
        cells = (
            f'<c r="{COLUMN_LETTERS[i]}{row_number}" {render_cell(value)}'
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationships(relationships: dict[str, tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    parts, relationships, sheets_xml = {}, {}, ""
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        sheet_path = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        parts[f"xl/{sheet_path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        relationships[f"rId{sheet_index}"] = (
            "worksheet",
            sheet_path if sheet_index else f"/xl/{sheet_path}",
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="rId{sheet_index}"/>'
    if shared_strings:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{render_text(s)}</si>" for s in shared_strings)}</sst>'
        )
        relationships["rIdText"] = ("sharedStrings", "sharedStrings.xml")
    workbook_body = f"{settings}<sheets>{sheets_xml}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_body}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(relationships)
    parts["_rels/.rels"] = render_relationships(
        {"rId1": ("officeDocument", "xl/workbook.xml")}
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in (parts | (replace or {})).items():
            if xml is not None:
                archive.writestr(name, xml)
    return buffer.getvalue()
