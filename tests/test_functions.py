"""Test column expressions on edge cases and against Python's arithmetic and parsers."""

import csv
import datetime
import io
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, unix_seconds
from pyspark.sql.types import DecimalType

from tests.rows import (
    evaluate_expression,
    make_df,
    make_sale,
    make_sales_df,
    collect_tuples,
)
from tillbook.functions import bands, parsing
from tillbook.functions.csv_lines import split_fields, unquote
from tillbook.functions.dates import utc_date, utc_timestamp
from tillbook.functions.exact import rounded_ratio
from tillbook.functions.names import folded
from tillbook.schema import MARGIN, RATING, build_schema


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def read_price(field):
    return parsing.parse_field(field, parsing.DOLLARS)


def test_parses_valid_prices(session):
    cases = {
        "$74.69": "74.69",
        "$7$": "7",
        "7.500": "7.5",
        ".5": "0.5",
        "5.": "5",
        "-$2.49": "-2.49",
        " $ +3 ": "3",
        "1$2": "12",
        "9999999999.99": "9999999999.99",
        "0" * 60 + "1." + "0" * 60: "1",
    }
    assert_expression_results(
        session, read_price, {text: Decimal(value) for text, value in cases.items()}
    )


def test_invalid_prices_parse_to_null(session):
    texts = [
        "$1,249.00",
        "$3.999",
        "1e2",
        "$",
        ".",
        "-",
        "+.",
        "1 2",
        "- 1",
        "\t1",
        "1\n",
        "٣",
    ]
    texts += [
        "10000000000",
        "€4.20",
        "$NaN",
        "Infinity",
        "1d",
        "0x10",
        "1.2.3",
        "--1",
        "",
        None,
    ]
    assert_expression_results(session, read_price, dict.fromkeys(texts))


def test_parse_number_enforces_precision_and_scale(session):
    ratings = {
        "999.9": Decimal("999.9"),
        "7.10": Decimal("7.1"),
        "1000": None,
        "7.25": None,
    }
    assert_expression_results(
        session,
        lambda column: parsing.parse_number(column, RATING),
        ratings | {"$5": None},
    )
    margins = {"-99.99": Decimal("-99.99"), "100": None, "0.333": None}
    assert_expression_results(
        session, lambda column: parsing.parse_number(column, MARGIN), margins
    )


def test_date_parsing_matches_strptime(session):
    def parse_date_or_none(text):
        try:
            return datetime.datetime.strptime(text, "%d/%m/%y").date()
        except ValueError:
            return None

    parts = [
        (d, m, y)
        for d in range(33)
        for m in range(14)
        for y in (0, 18, 23, 24, 68, 69, 99)
    ]
    parts += [(29, 2, year) for year in range(100)]
    texts = [
        fmt.format(*p) for p in parts for fmt in ("{}/{}/{:02}", "{:02}/{:02}/{:02}")
    ]
    assert_expression_results(
        session, parsing.read_date, {text: parse_date_or_none(text) for text in texts}
    )


def test_malformed_dates_parse_to_null(session):
    texts = [
        " 9/3/24",
        "9/3/24 ",
        "9/3/24\n",
        "9/3/4",
        "9/3/2024",
        "2024-03-09",
        "009/3/24",
        "//",
    ]
    assert_expression_results(
        session,
        parsing.read_date,
        dict.fromkeys([*texts, "9/3/24/1", "+9/3/24", "9/3/-1"]),
    )


def test_time_parsing(session):
    valid = {"0:0:0": 0, "9:5:7": 32_707, "09:05:07": 32_707, "23:59:59": 86_399}
    invalid = [
        "24:00:00",
        "1:60:0",
        "1:0:60",
        "10:00",
        "1:2:3:4",
        "1:2:3\n",
        "001:2:3",
        None,
    ]
    assert_expression_results(
        session, parsing.read_second_of_day, valid | dict.fromkeys(invalid)
    )
    hours = {text: seconds // 3600 for text, seconds in valid.items()}
    assert_expression_results(
        session, parsing.read_hour, hours | dict.fromkeys(invalid)
    )


def test_missing_value_markers_require_exact_match(session):
    unchanged = {text: text for text in ["na", " NA", "none", " ", "Nan"]}
    assert_expression_results(
        session,
        parsing.read_text,
        unchanged | dict.fromkeys([*parsing.MISSING_MARKERS, None]),
    )


def test_invoice_number_parsing(session):
    cases = {
        "17": 17,
        "17.0": 17,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
    }
    assert_expression_results(session, parsing.read_invoice_number, cases)


def test_timestamps_use_utc_regardless_of_session_time_zone(session):
    epoch_seconds = {"1969-12-31": -84_600, "2018-11-04": 1_541_291_400}
    sales_df = make_sales_df(
        session,
        [make_sale(sale_date=day, sale_time="0:30:00") for day in epoch_seconds],
    )
    timestamp = utc_timestamp("sale_date", "sale_time")
    assert (
        dict(
            collect_tuples(
                sales_df, utc_date(timestamp).cast("string"), unix_seconds(timestamp)
            )
        )
        == epoch_seconds
    )


def test_time_of_day_and_rating_tier_boundaries(session):
    times = {
        "11:59:59": bands.MORNING,
        "12:00:00": bands.AFTERNOON,
        "16:59:59": bands.AFTERNOON,
    }
    times |= dict.fromkeys(["17:00:00", "xx", None], bands.EVENING)
    assert_expression_results(
        session, lambda column: bands.time_of_day(parsing.read_hour(column)), times
    )
    tiers = {"5.9": bands.LOW, "6": bands.MEDIUM, "7.9": bands.MEDIUM, "8": bands.HIGH}
    tiers |= {None: bands.HIGH}
    assert_expression_results(
        session, lambda column: bands.rating_tier(col(column).cast(RATING)), tiers
    )


def evaluate_rounded_ratios(spark, pairs):
    schema = build_schema(top=DecimalType(38, 6), bottom=DecimalType(34, 4))
    df = make_df(
        spark,
        [{"top": numerator, "bottom": denominator} for numerator, denominator in pairs],
        schema,
    )
    return [value for (value,) in collect_tuples(df, rounded_ratio("top", "bottom"))]


def test_rounded_ratio_avoids_double_rounding(session):
    pairs = [
        ("4999999999.9999", 10**12),
        (5, 1000),
        (-5, 1000),
        (5, -1000),
        ("1.005", 1),
        (1, 0),
    ]
    expected = [Decimal(value) for value in ("0", "0.01", "-0.01", "-0.01", "1.01")]
    assert evaluate_rounded_ratios(session, pairs) == [*expected, None]


@given(
    st.lists(
        st.tuples(st.integers(-(10**26), 10**26), st.integers(1, 10**20)), min_size=40
    )
)
def test_rounded_ratio_matches_fraction_arithmetic(spark, unscaled_pairs):
    def compute_expected_ratio(numerator, denominator):
        cents = math.floor(
            abs(Fraction(numerator) / Fraction(denominator)) * 100 + Fraction(1, 2)
        )
        return Decimal(f"{cents if numerator > 0 else -cents}e-2")

    pairs = [
        (Decimal(f"{numerator}e-6"), Decimal(f"{denominator}e-4"))
        for numerator, denominator in unscaled_pairs
    ]
    assert evaluate_rounded_ratios(spark, pairs) == [
        compute_expected_ratio(*pair) for pair in pairs
    ]


@given(
    st.lists(st.lists(st.text('a ,"\\é'), min_size=1), min_size=40),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    records = [*records, ['"long", ' * 50_000, "end"]]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    fields = evaluate_expression(
        spark, lambda column: transform(split_fields(col(column)), unquote), lines
    )
    assert fields == records


def test_folding_normalizes_only_case_and_accents(spark):
    variants = dict.fromkeys(["Vélmorra", "Vélmorra", "VELMORRA"], "velmorra")
    assert_expression_results(
        spark, folded, variants | {"Søby ": "søby ", "Straße": "straße", None: None}
    )
