"""Parse invoice lines from external CSV exports, in which any record may be malformed.

Parsing uses only built-in expressions, so it runs in the JVM and supports streaming. Each record gets a ``status``:
``field_count`` if it has the wrong number of fields, ``bad_value`` if a field cannot be parsed as its type, else ``ok``.
When whole files are read, the status can also be ``runaway``: an unclosed quote merged later records into this one.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    to_csv,
    transform,
    when,
)

from spendcast.errors import InvalidRequestError
from spendcast.functions.text import DAY_LAYOUT, customer_key, parse_exact
from spendcast.operators.frames import select_without_inlining
from spendcast.schemas import LINE_HEADERS, RAW_LINES_SCHEMA, STRING, make_schema
from spendcast.sources.csv_files import DIALECT

OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
RUNAWAY = "runaway"
HEADER = ",".join(LINE_HEADERS.values())

# Patterns that the non-string fields must match.
_INTEGER = r"[+-]?\d+"
_FIELD_PATTERNS = {
    "quantity": _INTEGER,
    "invoice_ts": rf"{DAY_LAYOUT} \d\d:\d\d:\d\d",
    "price": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?",
    "customer_id": _INTEGER,
}
_NUMERIC_COLUMNS = ("quantity", "price", "customer_id")
_MISSING_NUMBER = "NaN"

# A quote only opens at the start of a field, and runs to the end of the record if it is never closed. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_CONTENT}"?)?+[^,]*+)'
_QUOTED_PREFIX = rf'\A"({_QUOTED_CONTENT})"?'
# Matches a record with a quoted field that spans multiple lines and is still open at the end of the file.
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"(?=[^\n]*+\s++\S){_QUOTED_CONTENT}\z'
# Matches a multiline field containing another record's timestamp, meaning that a quote in a later record closed it.
_EMBEDDED_RECORD = (
    rf'(?s)\A(?=[^\n]*+\n).*?[,\n]"*+{_FIELD_PATTERNS["invoice_ts"]}"*+[,\r\n]'
)
_UNCLOSED_QUOTE_MESSAGE = "an unclosed quote has swallowed later records; mend the file, or read it with one record per line"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the CSV record in each row's ``csv_text``, adding ``status`` and the typed invoice line columns.

    Header records are dropped. The invoice line columns are null unless the status is ``ok``.
    """
    csv_text = col("csv_text")
    # Avoid from_csv: its parser leaks state from a malformed record into the next one.
    unquoted_fields = transform(
        regexp_extract_all(concat(lit(","), csv_text), lit(_FIELD)), _unquote
    )
    fields = when(csv_text.contains('"'), unquoted_fields).otherwise(
        split(csv_text, ",")
    )
    split_df = records.where(csv_text != HEADER).withColumn("fields", fields)
    raw_cols = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(RAW_LINES_SCHEMA.names)
    }
    is_complete = size("fields") == len(RAW_LINES_SCHEMA)
    return _cast_line_columns(
        select_without_inlining(
            split_df, records.columns, {**raw_cols, "complete": is_complete}
        ),
        records.columns,
    )


def read_export_files(
    spark: SparkSession, path: str, *, free_text: bool = True
) -> DataFrame:
    """Read CSV files into the output schema of :func:`parse_records`, keeping raw text only for malformed records.

    All files must have the same header, which may list columns in any order and include extra ones. With
    ``free_text``, fields may contain line breaks, which are normalised to line feeds. Without it, large files are
    split across tasks, and an unclosed quote corrupts only its own line.
    """
    options = {
        **DIALECT,
        "multiLine": free_text,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "_malformed",
    }
    headers = spark.read.options(**options).csv(path).columns
    if missing := [header for header in LINE_HEADERS.values() if header not in headers]:
        raise InvalidRequestError(
            f"the files at {path} lack the columns {', '.join(missing)}"
        )
    raw_df = (
        spark.read.schema(
            make_schema(**dict.fromkeys(headers, STRING), _malformed=STRING)
        )
        .options(**options)
        .csv(path)
    )
    lineage_cols = {
        "file_name": col("_metadata.file_path"),
        "csv_text": col("_malformed"),
        "fields": struct(*(col(f"`{header}`") for header in headers)),
    }
    raw_cols = {name: col(header) for name, header in LINE_HEADERS.items()} | {
        "complete": col("_malformed").isNull()
    }
    parsed_df = _cast_line_columns(
        select_without_inlining(raw_df, [], lineage_cols | raw_cols), list(lineage_cols)
    )
    to_csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    csv_text = coalesce(
        "csv_text", when(col("status") != OK, to_csv("fields", to_csv_options))
    )
    fields = (col("fields")[header] for header in headers)
    has_embedded_record = reduce(
        or_, (field.contains("\n") & field.rlike(_EMBEDDED_RECORD) for field in fields)
    )
    status = when(
        has_embedded_record | col("csv_text").rlike(_UNCLOSED_QUOTE), RUNAWAY
    ).otherwise(col("status"))
    return (
        parsed_df.withColumn("status", status)
        .withColumn("csv_text", csv_text)
        .drop("fields")
    )


def require_no_unclosed_quotes(parsed_df: DataFrame) -> None:
    """Refuse files in which records were lost to an unclosed quote, naming one of them."""
    if (
        corrupt_row := parsed_df.where(col("status") == RUNAWAY)
        .select("file_name")
        .first()
    ):
        raise InvalidRequestError(f"{corrupt_row.file_name}: {_UNCLOSED_QUOTE_MESSAGE}")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """The parsed records that are raw invoice lines. Reading them fails if some were lost to an unclosed quote."""
    is_valid = when(
        col("status") == RUNAWAY, raise_error(_UNCLOSED_QUOTE_MESSAGE)
    ).otherwise(col("status") == OK)
    return parsed_df.where(is_valid).drop("status", "file_name", "csv_text")


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return malformed records with their source file, raw text and error status."""
    return parsed_df.where(col("status") != OK).drop(*RAW_LINES_SCHEMA.names)


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, _QUOTED_PREFIX, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_line_columns(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Cast the invoice line columns and add ``status``. ``df`` must have a boolean ``complete`` column."""
    raw_cols = {name: col(name) for name in _FIELD_PATTERNS}
    raw_cols |= {name: nullif(name, lit(_MISSING_NUMBER)) for name in _NUMERIC_COLUMNS}
    clean_cols = raw_cols | {"customer_id": customer_key(raw_cols["customer_id"])}
    typed_cols = {
        name: parse_exact(clean_cols[name], pattern, RAW_LINES_SCHEMA[name].dataType)
        for name, pattern in _FIELD_PATTERNS.items()
    }
    typed_df = select_without_inlining(
        df, df.columns, {f"{name}_value": value for name, value in typed_cols.items()}
    )

    has_bad_value = reduce(
        or_,
        (
            raw_cols[name].isNotNull() & col(f"{name}_value").isNull()
            for name in _FIELD_PATTERNS
        ),
    )
    status = (
        when(~col("complete"), FIELD_COUNT).when(has_bad_value, BAD_VALUE).otherwise(OK)
    )
    sources = {
        name: f"{name}_value" if name in _FIELD_PATTERNS else name
        for name in RAW_LINES_SCHEMA.names
    }
    return typed_df.withColumn("status", status).select(
        *keep_cols,
        "status",
        *(
            when(col("status") == OK, col(source)).alias(name)
            for name, source in sources.items()
        ),
    )
