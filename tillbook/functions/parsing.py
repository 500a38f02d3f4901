"""Parse the raw string fields of a till export.

Validation and conversion are separate steps. Validation uses only a regex, so validation-only
jobs do no conversion and other jobs convert just the fields they need. The ``read_`` and
``parse_`` functions do both: they take a string column name and return null for unparseable
values. Nothing here raises, regardless of the session's ANSI mode.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    expr,
    lit,
    pmod,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType

from tillbook.schema import PRICE

# Placeholder strings that spreadsheets and data tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Pivot year for two-digit years: 69 maps to 1969 and 68 maps to 2068.
FIRST_YEAR = 1969

# Valid calendar dates. From 1969 to 2068, every year divisible by four is a leap year.
_DATE_PATTERNS = (
    r"(?:0?[1-9]|1\d|2[0-8])/(?:0?[1-9]|1[0-2])/\d\d",
    r"(?:29|30)/(?:0?[13-9]|1[0-2])/\d\d",
    r"31/(?:0?[13578]|1[02])/\d\d",
    r"29/0?2/(?:[02468][048]|[13579][26])",
)
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"


@dataclass(frozen=True)
class NumberFormat:
    """Format for plain signed decimals that fit ``kind`` without loss of precision.

    Surrounding spaces and all occurrences of ``symbol``, such as a currency sign, are ignored.
    """

    kind: DecimalType
    symbol: str = ""

    def matches(self, text: Column) -> Column:
        """Return whether the string is valid, trying the faster common-case pattern first."""
        int_digits = self.kind.precision - self.kind.scale
        scale = self.kind.scale
        fast_pattern = rf"\d{{1,{int_digits}}}(?:\.\d{{0,{scale}}})?"
        full_pattern = (
            rf" *[+-]?(?=\.?\d)0*\d{{0,{int_digits}}}(?:\.\d{{0,{scale}}}0*)? *"
        )
        return _matches_any(self._bare(text), fast_pattern, full_pattern)

    def value(self, text: Column) -> Column:
        """Convert a validated string to a decimal."""
        return self._bare(text).try_cast(self.kind)

    def _bare(self, text: Column) -> Column:
        return replace(text, lit(self.symbol)) if self.symbol else text


class DateFormat:
    """Format for valid calendar dates written as day/month/year with a two-digit year."""

    def matches(self, text: Column) -> Column:
        """Return whether the string is a valid date in this format."""
        return _matches_any(text, *_DATE_PATTERNS)

    def value(self, text: Column) -> Column:
        """Convert a validated string using date arithmetic, since ``make_date`` can raise."""
        day, month, year = _split_three_ints(text, "/")
        months = pmod(year - FIRST_YEAR, 100) * 12 + month - 1
        return date_add(
            add_months(lit(datetime.date(FIRST_YEAR, 1, 1)), months), day - 1
        )


TextFormat = NumberFormat | DateFormat

DOLLARS = NumberFormat(PRICE, symbol="$")
DAY_MONTH_YEAR = DateFormat()


def is_missing(col_name: str) -> Column:
    """Return whether the value is null, empty or exactly one of ``MISSING_MARKERS``."""
    return expr(f"`{col_name}` IS NULL OR {_missing_marker_sql(col_name)}")


def read_text(col_name: str) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return expr(f"if({_missing_marker_sql(col_name)}, NULL, `{col_name}`)")


def parse_field(col_name: str, text_format: TextFormat) -> Column:
    """Parse a string column using the given format."""
    text = col(col_name)
    return when(text_format.matches(text), text_format.value(text))


def parse_number(col_name: str, decimal_type: DecimalType) -> Column:
    """Parse a plain decimal that fits ``decimal_type``."""
    return parse_field(col_name, NumberFormat(decimal_type))


def read_invoice_number(col_name: str) -> Column:
    """Parse an integer invoice number, accepting spreadsheet-style values such as ``17.0``."""
    return parse_number(col_name, DecimalType(19, 0)).try_cast("bigint")


def read_date(col_name: str) -> Column:
    """Parse a day/month/year string as a date."""
    return parse_field(col_name, DAY_MONTH_YEAR)


def read_hour(col_name: str) -> Column:
    """Extract the hour (0-23) from an hour:minute:second string."""
    return expr(hour_sql(col_name))


def hour_sql(col_name: str) -> str:
    """Return the SQL expression for ``read_hour``."""
    hour_expr = f"try_cast(substring_index(`{col_name}`, ':', 1) AS int)"
    return rf"if(`{col_name}` RLIKE r'\A{_TIME_PATTERN}\z', {hour_expr}, NULL)"


def read_second_of_day(col_name: str) -> Column:
    """Parse an hour:minute:second string as seconds since midnight."""
    hour, minute, second = _split_three_ints(col(col_name), ":")
    return when(is_time(col(col_name)), hour * 3600 + minute * 60 + second)


def is_time(text: Column) -> Column:
    """Return whether the string is a valid hour:minute:second time."""
    return _matches_any(text, _TIME_PATTERN)


def _missing_marker_sql(col_name: str) -> str:
    """Build a SQL IN predicate, which is much faster to pass to Spark than a literal per marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"`{col_name}` IN ({markers})"


def _matches_any(text: Column, *patterns: str) -> Column:
    # Anchor with \z because $ would also accept a trailing newline.
    return text.rlike(rf"\A(?:{'|'.join(patterns)})\z")


def _split_three_ints(text: Column, separator: str) -> list[Column]:
    first_two = substring_index(text, separator, 2)
    parts = (
        substring_index(text, separator, 1),
        substring_index(first_two, separator, -1),
        substring_index(text, separator, -1),
    )
    return [part.try_cast("tinyint").cast("int") for part in parts]
