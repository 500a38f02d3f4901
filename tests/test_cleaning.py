"""Tests for raw row validation and cleaning. The malformed values are synthetic."""

import datetime
from decimal import Decimal

from tests.rows import make_raw_df, make_raw_row, collect_tuples
from tillbook.operators import cleaning
from tillbook.reports.audits import quality_report
from tillbook.schema import FIELDS, SALE

CLEANING_CASES = [
    ({}, "kept"),
    ({"sale_date": "NA", "rating": "", "profit_margin": None}, "kept"),
    ({"sale_time": "xx", "city": "x" * 500, "invoice_id": None}, "kept"),
    ({"unit_price": "-$1", "quantity": "0"}, "kept"),
    ({"unit_price": ""}, "dropped"),
    ({"quantity": "NaN"}, "dropped"),
    ({"unit_price": None, "quantity": "two", "sale_date": "32/01/19"}, "dropped"),
    ({"unit_price": "abc", "quantity": None}, "bad_price"),
    ({"quantity": " ", "sale_date": "32/01/19"}, "bad_quantity"),
    ({"sale_date": "29/02/23", "rating": "good"}, "bad_date"),
    ({"rating": "good", "profit_margin": "48%"}, "bad_rating"),
    ({"profit_margin": "48%"}, "bad_margin"),
]
RAW_ROWS = [make_raw_row(**fields) for fields, _ in CLEANING_CASES]


def test_validation_assigns_first_matching_outcome(spark):
    outcomes = collect_tuples(
        cleaning.validate_rows(make_raw_df(spark, RAW_ROWS)), "outcome"
    )
    assert outcomes == [(outcome,) for _, outcome in CLEANING_CASES]


def test_rejected_rows_preserve_raw_values(spark):
    rejected_df = cleaning.get_rejected_rows(
        cleaning.validate_rows(make_raw_df(spark, RAW_ROWS))
    )
    assert collect_tuples(rejected_df, *FIELDS) == [
        tuple(row[f] for f in FIELDS) for row in RAW_ROWS[7:]
    ]


def test_quality_report_accounts_for_every_row(spark):
    assert collect_tuples(quality_report(make_raw_df(spark, RAW_ROWS))) == [
        (12, 4, 3, 5, 2, 2, 25.0)
    ]


def test_clean_casts_types_derives_amounts_and_keeps_duplicates(spark):
    row = make_raw_row(
        unit_price="$74.69",
        quantity="7",
        sale_date="5/1/95",
        profit_margin="0.48",
        city="NA",
    )
    cleaned_df = cleaning.clean(make_raw_df(spark, [row, row]))
    assert cleaned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SALE
    ]
    expected = (None, datetime.date(1995, 1, 5), Decimal("522.83"), Decimal("250.9584"))
    assert (
        collect_tuples(cleaned_df, "city", "sale_date", "total_revenue", "profit")
        == [expected] * 2
    )


def test_max_values_multiply_without_precision_loss(spark):
    max_value = "9999999999.99"
    row = make_raw_row(unit_price=max_value, quantity=max_value, profit_margin="-99.99")
    amounts = collect_tuples(
        cleaning.clean(make_raw_df(spark, [row])), "total_revenue", "profit"
    )
    unscaled_revenue = 999_999_999_999**2
    assert amounts == [
        (Decimal(f"{unscaled_revenue}e-4"), Decimal(f"{unscaled_revenue * -9999}e-6"))
    ]
