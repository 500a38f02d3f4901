"""Helpers for building and comparing small test tables. All names and sales are synthetic."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampType

from tillbook import schema
from tillbook.operators.cleaning import with_amounts

# The header of the standard export.
CSV_HEADER = (
    "invoice_id,Branch,City,category,unit_price,quantity,date,time,"
    "payment_method,rating,profit_margin"
)


def make_sale(**fields):
    """Build a typed transaction, overriding the defaults with ``fields``."""
    defaults = {
        "invoice_id": 1,
        "branch": "B1",
        "city": "Aston",
        "category": "Tea",
        "unit_price": 10,
        "quantity": 1,
        "sale_date": "2023-01-02",
        "sale_time": "10:00:00",
        "payment_method": "Cash",
        "rating": 7,
        "profit_margin": "0.25",
    }
    return defaults | fields


def make_raw_row(**fields):
    """Build a raw export row, overriding the defaults with ``fields``."""
    return (
        make_sale(unit_price="$10.00", quantity="1", sale_date="02/01/23", rating="7")
        | fields
    )


def make_message(message_id, sold_at="2026-02-02 10:00:00", delay=5, **fields):
    """Build a till message received ``delay`` seconds after the sale."""
    event_time = parse_utc(sold_at)
    time_fields = {
        "sale_date": f"{event_time:%d/%m/%y}",
        "sale_time": f"{event_time:%H:%M:%S}",
    }
    received_at = event_time + datetime.timedelta(seconds=delay)
    return (
        make_raw_row(message_id=message_id, received_at=received_at, **time_fields)
        | fields
    )


def make_correction(correction_id, invoice_id, day=1, **fields):
    """Build a correction issued on the given day of January 2024."""
    metadata = {
        "correction_id": correction_id,
        "issued_at": f"2024-01-{day:02}",
        "is_void": False,
    }
    return make_sale(invoice_id=invoice_id, **metadata) | fields


def make_void_correction(correction_id, invoice_id, day=1):
    """Build a correction that voids its invoice."""
    null_fields = dict.fromkeys(schema.RAW_TEXT_FIELDS)
    return make_correction(correction_id, invoice_id, day, is_void=True, **null_fields)


def parse_utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(rows, table_schema):
    """Convert rows to an Arrow table. Decimals, dates and timestamps may be given as strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, DateType):
            return datetime.date.fromisoformat(value)
        if isinstance(value, str) and isinstance(data_type, TimestampType):
            return parse_utc(value)
        return value

    records = [
        {f.name: coerce_value(row[f.name], f.dataType) for f in table_schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def make_df(spark, rows, table_schema):
    return spark.createDataFrame(make_arrow_table(rows, table_schema))


def make_sales_df(spark, rows):
    return with_amounts(make_df(spark, rows, schema.TRANSACTION))


def make_raw_df(spark, rows):
    return make_df(spark, rows, schema.RAW_TRANSACTION)


def evaluate_expression(spark, build_expression, texts):
    """Evaluate ``build_expression(column_name)`` on a string column of ``texts`` and return the values."""
    input_df = make_df(
        spark, [{"text": text} for text in texts], schema.build_schema(text=schema.TEXT)
    )
    return [value for (value,) in input_df.select(build_expression("text")).collect()]


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples in row order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        non_floats = [
            (value is None, value or 0) for value in row if not isinstance(value, float)
        ]
        normalised = [
            (is_null, v.normalize() if isinstance(v, Decimal) else v)
            for is_null, v in non_floats
        ]
        return [(is_null, str(value)) for is_null, value in normalised], floats

    def with_tolerance(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if tuple(actual_row) != tuple(expected_row):
            assert list(actual_row) == [
                with_tolerance(value) for value in expected_row
            ], f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
