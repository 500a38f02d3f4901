"""Read the raw export, a Parquet or CSV dataset whose files all have the same columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.csv_lines import ends_inside_quotes, split_fields, unquote
from tillbook.functions.parsing import read_invoice_number
from tillbook.operators.columns import with_columns_no_pushdown
from tillbook.schema import FIELDS, RAW_TRANSACTION, TEXT, build_schema

# Maps standard export headers to field names, where the two differ.
STANDARD_HEADERS = {
    "Branch": "branch",
    "City": "city",
    "date": "sale_date",
    "time": "sale_time",
}

# Columns required to report revenue and profit over time.
REQUIRED_FIELDS = ("unit_price", "quantity", "sale_date", "profit_margin")

_CSV_OPTIONS = {"header": True, "escape": '"'}
_RAW_LINE_OPTIONS = {"header": True, "sep": "\x1f", "quote": ""}

_ESTIMATED_LINE_BYTES = 100


def read_export(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read raw transactions as Parquet if ``path`` ends in ``.parquet``, otherwise as CSV."""
    if _is_parquet(path):
        return spark.read.schema(RAW_TRANSACTION).parquet(path)
    return read_csv_export(spark, path, multi_line)


def read_csv_export(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw transactions from CSV, resolving columns by header name.

    By default each line is one record, so a large file is scanned once in parallel and a malformed
    line cannot corrupt adjacent records. A line with an unclosed quote or more fields than the
    header is preserved in ``misaligned_line`` for the cleaning step to quarantine.

    ``multi_line`` allows quoted fields to span lines. Each file is then read by a single task and
    its quoting is assumed to be valid.
    """
    headers = spark.read.csv(
        path, inferSchema=False, multiLine=multi_line, **_CSV_OPTIONS
    ).columns
    positions = {
        STANDARD_HEADERS.get(name, name): i
        for i, name in reversed([*enumerate(headers)])
    }
    if missing_fields := [field for field in REQUIRED_FIELDS if field not in positions]:
        raise ValueError(
            f"the export at {path} has no column for {', '.join(missing_fields)}"
        )

    line = col("line")
    if multi_line:
        records = _read_csv_records(
            spark, path, headers, multiLine=True, **_CSV_OPTIONS
        )
        is_malformed = size(split_fields(line)) > len(headers)
    else:
        records = with_columns_no_pushdown(
            _read_raw_lines(spark, path), {"cells": split_fields(line)}
        )
        is_malformed = (size("cells") > len(headers)) | ends_inside_quotes(line)

    def extract_field(field: str) -> Column:
        cell = (
            get("cells", positions[field])
            if field in positions
            else lit(None).cast(TEXT)
        )
        return cell if multi_line else when(cell != "", unquote(cell))

    columns = {"misaligned_line": when(is_malformed, line)} | {
        field: extract_field(field) for field in FIELDS
    }
    raw = records.select(
        inline(array(struct(*(v.alias(n) for n, v in columns.items()))))
    )
    raw = with_columns_no_pushdown(
        raw, {"invoice_id": read_invoice_number("invoice_id")}
    )
    return raw.select(*FIELDS, "misaligned_line")


def estimate_row_count(spark: SparkSession, path: str) -> int:
    """Estimate an export's row count from Parquet footers or CSV file sizes."""
    if _is_parquet(path):
        return read_export(spark, path).count()
    return (
        _list_files(spark, path).agg(F.sum("length")).first()[0] or 0
    ) // _ESTIMATED_LINE_BYTES


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the export's file metadata to detect changes without reading any content."""
    file_count, digest = (
        _list_files(spark, path)
        .agg(count("*"), bit_xor(xxhash64("path", "length", "modificationTime")))
        .first()
    )
    return f"{file_count}:{digest}"


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _read_csv_records(
    spark: SparkSession, path: str, headers: list[str], **csv_options: object
) -> DataFrame:
    """Read each record's ``cells``, plus the raw ``line`` if it has too few or too many fields.

    A file with a mismatched header fails the read. Column pruning is disabled because the reader
    only checks the field count when it parses all columns.
    """
    validation_options = {
        "enforceSchema": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": "uneven",
    }
    schema = build_schema(**dict.fromkeys([*headers, "uneven"], TEXT))
    cell_columns = [f"cell_{i}" for i in range(len(headers))]
    df = (
        spark.read.schema(schema)
        .options(**csv_options, **validation_options)
        .csv(path)
        .toDF(*cell_columns, "line")
    )
    return df.select(array(*cell_columns).alias("cells"), "line")


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` after the header. Unlike the text reader, this validates every header."""
    header = (
        spark.read.options(**_RAW_LINE_OPTIONS).csv(path, inferSchema=False).columns
    )
    lines = _read_csv_records(spark, path, header, **_RAW_LINE_OPTIONS)
    return lines.select(coalesce("line", get("cells", 0)).alias("line"))
