"""Decimal arithmetic for monetary amounts.

Amounts stay decimal until the final step, so sums are independent of partitioning and ties
between branches are unaffected by floating-point error.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType


def round_amount(amount: Column | str) -> Column:
    """Round a decimal to two places using HALF_UP (ties away from zero)."""
    return F.round(amount, 2)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact quotient rounded HALF_UP to two places; null for a zero denominator.

    Spark rounds decimal division, which causes double rounding: 0.00499999 becomes 0.005 and
    then 0.01. Truncating the quotient to three decimal places first makes the division exact
    without crossing a rounding boundary.
    """
    dividend = _to_column(numerator).cast("decimal(37,7)")
    divisor = _to_column(denominator).cast("decimal(32,4)")
    remainder = try_mod(dividend, divisor * lit(Decimal("0.001")))
    return round_amount(try_divide(dividend - remainder, divisor))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double; null for a zero denominator."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def change_pct(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null unless ``base`` is positive."""
    return when(base > 0, 100 * ratio(value - base, base))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, as charting tools expect."""
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    decimal_cols = [
        f.name for f in positional_df.schema if isinstance(f.dataType, DecimalType)
    ]
    cast_df = positional_df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_cols}
    )
    return cast_df.toDF(*df.columns)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
