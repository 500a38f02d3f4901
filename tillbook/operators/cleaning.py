"""Validate raw till rows, parse them into typed sales, and track dropped and rejected rows.

``validate_rows`` tags each raw row with an outcome, which other functions filter on or count.
Columns beyond the eleven transaction fields pass through, and nothing is deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from tillbook.functions.csv_lines import ends_inside_quotes
from tillbook.functions.parsing import (
    DAY_MONTH_YEAR,
    DOLLARS,
    NumberFormat,
    TextFormat,
    is_missing,
    read_text,
)
from tillbook.schema import (
    MARGIN,
    PROFIT,
    QUANTITY,
    RATING,
    RAW_TEXT_FIELDS,
    REVENUE,
    TEXT_WIDTHS,
)

KEPT = "kept"
DROPPED = "dropped"
TOO_MANY_FIELDS = "too_many_fields"
OPEN_QUOTE = "open_quote"

FORMATS: dict[str, TextFormat] = {
    "unit_price": DOLLARS,
    "quantity": NumberFormat(QUANTITY),
    "sale_date": DAY_MONTH_YEAR,
    "rating": NumberFormat(RATING),
    "profit_margin": NumberFormat(MARGIN),
}

# Rejection reason for each malformed field. Only the first match is reported.
MALFORMED_REASONS = {
    "unit_price": "bad_price",
    "quantity": "bad_quantity",
    "sale_date": "bad_date",
    "rating": "bad_rating",
    "profit_margin": "bad_margin",
}


def validate_rows(raw: DataFrame, **extra_checks: Column) -> DataFrame:
    """Add an ``outcome`` column: kept, dropped, or the rejection reason.

    A corrupt line or malformed price always rejects the row. Otherwise, a row with no price or
    quantity is dropped regardless of other errors. ``extra_checks`` maps job-specific rejection
    reasons to failure conditions, which are evaluated last.
    """
    price_error, *other_errors = (
        when(condition, reason)
        for reason, condition in (malformed_value_checks() | extra_checks).items()
    )
    line_errors = [
        when(condition, reason)
        for reason, condition in corrupt_line_checks(raw).items()
    ]
    outcomes = [
        *line_errors,
        price_error,
        when(is_missing_amount(), DROPPED),
        *other_errors,
    ]
    return raw.withColumn("outcome", coalesce(*outcomes, lit(KEPT)))


def corrupt_line_checks(raw: DataFrame) -> dict[str, Column]:
    """Return checks for lines that could not be split into fields, keyed by reason. CSV only."""
    if "misaligned_line" not in raw.columns:
        return {}
    line = col("misaligned_line")
    return {
        OPEN_QUOTE: ends_inside_quotes(line),
        TOO_MANY_FIELDS: ~ends_inside_quotes(line),
    }


def malformed_value_checks() -> dict[str, Column]:
    """Return checks for numbers and dates that are present but unparseable, keyed by reason."""
    return {
        reason: ~FORMATS[field].matches(col(field)) & ~is_missing(field)
        for field, reason in MALFORMED_REASONS.items()
    }


def name_length_checks() -> dict[str, Column]:
    """Return checks for names too long for a relational sales table, keyed by reason."""
    return {
        f"long_{field}": length(field) > max_length
        for field, max_length in TEXT_WIDTHS.items()
    }


def is_missing_amount() -> Column:
    """Return whether a raw row is missing the price or quantity needed to compute revenue."""
    return is_missing("unit_price") | is_missing("quantity")


def is_rejected() -> Column:
    """Return whether a validated row was rejected, rather than kept or dropped."""
    return ~col("outcome").isin(KEPT, DROPPED)


def parse_field(field: str) -> Column:
    """Parse a field of a valid row, returning null if it is missing."""
    text = read_text(field)
    return FORMATS[field].value(text) if field in FORMATS else text


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows with typed fields, revenue and profit."""
    valid_rows = validated.where(col("outcome") == KEPT).drop(
        "outcome", "misaligned_line"
    )
    return with_amounts(
        valid_rows.withColumns({field: parse_field(field) for field in RAW_TEXT_FIELDS})
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and a rejection ``reason``."""
    return validated.where(is_rejected()).withColumnRenamed("outcome", "reason")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions counting input, kept, dropped and rejected rows."""
    return [
        count("*").alias("rows_in"),
        count_if(col("outcome") == KEPT).alias("rows_kept"),
        count_if(col("outcome") == DROPPED).alias("rows_dropped"),
        count_if(is_rejected()).alias("rows_malformed"),
    ]


def clean(raw: DataFrame) -> DataFrame:
    """Parse raw rows into typed sales, filtering out invalid rows."""
    return get_valid_rows(validate_rows(raw))


def with_amounts(transactions: DataFrame) -> DataFrame:
    """Add the exact ``total_revenue`` and ``profit``; profit is null without a margin."""
    revenue = (col("unit_price") * col("quantity")).cast(REVENUE)
    profit = (col("total_revenue") * col("profit_margin")).cast(PROFIT)
    return transactions.withColumn("total_revenue", revenue).withColumn(
        "profit", profit
    )
