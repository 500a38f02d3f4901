"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown to avoid recomputing them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse a string again for every reference to its value. It does not push such a filter
    through a generator, and exploding a one-element array is a generator that preserves the rows.
    Adding one column at a time also keeps generated methods small enough for the JIT compiler.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df
