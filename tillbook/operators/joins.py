"""Join helpers for nullable or duplicate join keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators import sizing
from tillbook.session import reliable_checkpoint, configured

# A shuffled key is only a few bytes, so a default-sized task would hash many millions of keys.
_SHUFFLED_KEY_BYTES = 5

# Use small input splits because the rows matching a filter may be concentrated in a few files.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values present on both sides, deduplicating before the shuffle.

    The result is materialized eagerly, with parallelism scaled to the combined row count.
    """
    with key_join_parallelism(left, right, key):
        return reliable_checkpoint(
            left.select(key).distinct().join(right.select(key).distinct(), key)
        )


def key_join_parallelism(
    left: DataFrame, right: DataFrame, key: str
) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks by row count for joins shuffling mostly ``key``."""
    spark = left.sparkSession
    all_keys = left.select(key).union(right.select(key))
    task_bytes = sizing.TASK_ROWS * _SHUFFLED_KEY_BYTES
    settings = sizing.get_parallelism_settings(spark, all_keys.count()) | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(task_bytes // 2),
    }
    return configured(spark, settings | _SMALL_SPLIT_SETTINGS)
