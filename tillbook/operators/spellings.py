"""Normalize names to emulate a case- and accent-insensitive database collation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, first

from tillbook.functions.names import folded
from tillbook.operators.sizing import broadcast_if_small
from tillbook.operators.totals import totals_by
from tillbook.schema import NAME_FIELDS


def normalize_spellings(sales: DataFrame) -> DataFrame:
    """Map case and accent variants of each name in sales or totals to one canonical spelling.

    The canonical spelling is the one with the most transactions; ties use code point order.
    """
    normalized = sales
    for field in (name for name in NAME_FIELDS if name in sales.columns):
        frequency_window = Window.partitionBy("folded").orderBy(
            desc("transaction_count"), field
        )
        spelling_lookup = (
            totals_by(sales, field)
            .withColumn("folded", folded(field))
            .select(field, first(field).over(frequency_window).alias("usual"))
            .where(col(field) != col("usual"))
        )
        joined = normalized.join(broadcast_if_small(spelling_lookup), field, "left")
        normalized = joined.withColumn(field, coalesce("usual", field)).select(
            *sales.columns
        )
    return normalized
