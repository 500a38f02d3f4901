"""Ranking helpers, and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
)

from tillbook.operators.joins import null_safe_join
from tillbook.session import reliable_checkpoint


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **measures: Column,
) -> DataFrame:
    """Add a running total ``<name>_so_far`` and a group total ``<name>_overall`` per measure.

    Running totals include the current row. Rows are range partitioned into roughly equal parts.
    Each partition is summed by its own task, then offset by the group's subtotals from preceding
    partitions, so groups can be any size and ``group_by`` can be empty. ``order_by`` must be
    unique within each group.
    """
    partitioned = reliable_checkpoint(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    keys = [*group_by, "slice"]

    group_window = Window.partitionBy(*group_by).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_so_far")
            for name in measures
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_overall")
            for name in measures
        ),
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(partitioned, offsets, keys)
        .withColumns(
            {
                f"{name}_so_far": coalesce(f"{name}_so_far", lit(0))
                + F.sum(expr).over(running_window)
                for name, expr in measures.items()
            }
        )
        .drop("slice")
    )


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``position`` column to a small, already sorted DataFrame."""
    indexed = sorted_df.withColumn("position", monotonically_increasing_id())
    position = row_number().over(Window.orderBy("position")).cast("bigint")
    return indexed.select(position.alias("position"), *sorted_df.columns)


def rank_by(order_by: Column, *group_by: str) -> Column:
    """Rank pre-aggregated rows within each group; ties share a rank and leave a gap."""
    return rank().over(Window.partitionBy(*group_by).orderBy(order_by)).cast("bigint")
