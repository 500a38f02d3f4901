"""Choose execution strategies from measured intermediate sizes instead of optimizer estimates.

Spark estimates an aggregate to be about the size of its input. Without a hint, it would shuffle
an entire fact table before discovering that the other side of the join has only sixteen rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillbook.session import reliable_checkpoint

SMALL_LIMIT_SETTING = "spark.tillbook.smallResultBytes"
DEFAULT_SMALL_LIMIT = 64 * 1024 * 1024

# Target number of rows for a single task to sort or hash.
TASK_ROWS = 400_000

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedDataFrame:
    """A checkpointed DataFrame and whether it is small enough for a single task or broadcast."""

    rows: DataFrame
    is_small: bool

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small.

        Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
        """
        return broadcast(self.rows) if self.is_small else self.rows

    def for_finishing(self) -> DataFrame:
        """Coalesce to one partition if small, so ranking and sorting need no further shuffles."""
        return self.rows.coalesce(1) if self.is_small else self.rows


def checkpoint_and_measure(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df`` and estimate its size in bytes in the same pass, erring on the high side."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_LIMIT_SETTING, str(DEFAULT_SMALL_LIMIT))
    )
    size_exprs = [str(_BYTES_PER_FIELD * len(df.columns))] + [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    observation = Observation()
    checkpointed = reliable_checkpoint(
        df.observe(observation, expr(f"sum({' + '.join(size_exprs)}) AS bytes"))
    )
    return SizedDataFrame(
        checkpointed, (observation.get["bytes"] or 0) <= threshold_bytes
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint ``lookup`` and add a broadcast hint if its measured size is within the limit."""
    return checkpoint_and_measure(lookup).for_join()


def get_parallelism_settings(spark: SparkSession, row_count: float) -> dict[str, str]:
    """Return settings that raise scan and shuffle parallelism to one task per ``TASK_ROWS`` rows.

    Settings whose defaults are already high enough are omitted. Spark sizes tasks by compressed
    bytes, but a row can be 25 times larger in memory.
    """
    num_tasks = math.ceil(row_count / TASK_ROWS) if math.isfinite(row_count) else 0
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    return {
        setting: str(num_tasks)
        for setting, default in defaults.items()
        if num_tasks > default
    }
