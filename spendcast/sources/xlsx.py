"""Extract columns by header from xlsx files inside a Spark task. Type casting is left to Spark."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Context, Decimal
from itertools import islice
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

import pyarrow as pa

OK = "ok"
MISSING_SHEET = "missing_sheet"
UNREADABLE = "unreadable"

CHUNK_BYTES = 16_384
ROWS_PER_BATCH = 10_000
# Days from Excel's default epoch (1899-12-30) to the 1904-01-01 epoch that some workbooks use.
DAYS_TO_1904 = 1462

# Errors the standard library raises for archives that are truncated, corrupt, encrypted or missing a part.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# Parses malformed numbers as NaN instead of raising.
_LENIENT_DECIMAL_CONTEXT = Context(traps=[])

Cell = str | Decimal | None


class _MissingSheet(Exception):
    pass


@dataclass(frozen=True)
class SheetDecoder:
    """A ``mapInArrow`` callable over ``workbook_id``, ``file_name``, ``content``, ``share`` and ``shares``.

    ``share`` is the split index and ``shares`` is the number of splits. Each split emits every ``shares``-th line of
    a valid workbook, starting at ``share``. Split 0 also emits the workbook's single ``status`` row; all splits read
    the whole file, so they compute the same status. ``headers`` maps output columns to sheet headers. Columns listed
    in ``numeric`` accept only numeric cells.
    """

    sheets: Sequence[str]
    headers: Mapping[str, str]
    numeric: Sequence[str]

    @property
    def schema(self) -> pa.Schema:
        """The output schema, with all cell values as strings."""
        string_fields = [
            (name, pa.string())
            for name in ("file_name", "status", "sheet", *self.headers)
        ]
        return pa.schema(
            [("workbook_id", pa.int64()), ("day_offset", pa.int32()), *string_fields]
        )

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_split in batch.to_pylist():
                yield from self._decode(**file_split)

    def _decode(
        self, workbook_id: int, file_name: str, content: bytes, share: int, shares: int
    ) -> list:
        """Decode one split, buffering its rows (at most 2**20 per sheet) so a failure emits no partial output."""
        try:
            lines = self._lines(content, share, shares)
            batches, status = (
                list(self._batches((workbook_id, *line) for line in lines)),
                OK,
            )
        except _MissingSheet:
            batches, status = [], MISSING_SHEET
        except _CORRUPT_FILE_ERRORS:
            batches, status = [], UNREADABLE
        if share == 0:
            status_row = {
                "workbook_id": workbook_id,
                "file_name": file_name,
                "status": status,
            }
            batches.append(pa.RecordBatch.from_pylist([status_row], self.schema))
        return batches

    def _batches(self, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=self.schema)

    def _lines(
        self, content: bytes, split_index: int, num_splits: int
    ) -> Iterator[tuple]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if corrupt_member := archive.testzip():
                raise zipfile.BadZipFile(corrupt_member)
            workbook_part = _read_relationships(archive, "")["officeDocument"]
            workbook = fromstring(archive.read(workbook_part))
            rels = _read_relationships(archive, workbook_part)
            sheets = {
                sheet.get("name"): sheet
                for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            }
            if not sheets.keys() >= set(self.sheets):
                raise _MissingSheet
            uses_1904_epoch = any(
                props.get("date1904") in ("1", "true")
                for props in workbook.iterfind("{*}workbookPr")
            )
            string_items = (
                _iter_children(archive, rels["sharedStrings"], "{*}sst")
                if "sharedStrings" in rels
                else ()
            )
            shared_strings = {
                str(index): _extract_text(item)
                for index, item in enumerate(string_items)
            }

            for name in self.sheets:
                (rel_id,) = (
                    value for key, value in sheets[name].items() if key.endswith("}id")
                )
                rows = _iter_children(archive, rels[rel_id], "*/{*}sheetData")
                header_row = _parse_cells(next(rows, Element("row")), shared_strings)
                if None in header_row.values():
                    raise LookupError(f"the text of a header of {name} is missing")
                header_positions = {
                    cell: column for column, cell in reversed(header_row.items())
                }
                column_specs = [
                    (
                        header_positions.get(header),
                        _as_number if column in self.numeric else _as_text,
                    )
                    for column, header in self.headers.items()
                ]
                for row in islice(rows, split_index, None, num_splits):
                    cells = _parse_cells(row, shared_strings)
                    yield DAYS_TO_1904 * uses_1904_epoch, None, None, name, *[
                        convert(cells.get(pos)) for pos, convert in column_specs
                    ]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of the element at ``parent_path``, keeping only one chunk of XML in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(CHUNK_BYTES):
            parser.feed(chunk)
            for parent_element in document.findall(parent_path):
                yield from parent_element[:-1]
                del parent_element[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _extract_text(item: Element) -> str:
    """Return the content of a plain or rich text item, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    return "".join(
        [
            element.findtext(namespace + "t", "")
            for element in (item, *item.findall(namespace + "r"))
        ]
    )


def _parse_cells(row: Element, shared_strings: Mapping[str, str]) -> dict[int, Cell]:
    """Return a row's non-empty cells keyed by column number. Error cells such as ``#N/A`` are treated as empty."""
    namespace = row.tag.removesuffix("row")
    value_tag, cells, column = namespace + "v", {}, 0
    for cell in row.findall(namespace + "c"):
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        column = _column_number(address) if address else column + 1
        if cell_type == "n" and value:
            cells[column] = Decimal(value, _LENIENT_DECIMAL_CONTEXT)
        elif cell_type == "s" and value:
            cells[column] = shared_strings.get(value)
        elif (
            cell_type == "inlineStr"
            and (item := cell.find(namespace + "is")) is not None
        ):
            cells[column] = _extract_text(item)
        elif cell_type != "e" and value:
            cells[column] = value
    return cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _as_number(cell: Cell) -> str | None:
    return str(cell) if isinstance(cell, Decimal) else None


def _as_text(cell: Cell) -> str | None:
    if not isinstance(cell, Decimal):
        return cell
    if not cell.is_finite():
        return None
    return f"{cell:.0f}" if float(cell).is_integer() else str(float(cell))
