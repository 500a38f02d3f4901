"""Streaming feed readers and transformations shared by the till jobs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.types import StructType

from tillbook.functions.dates import SECONDS_PER_DAY, utc_timestamp
from tillbook.operators.columns import with_columns_no_pushdown
from tillbook.schema import CORRECTION, TILL_MESSAGE
from tillbook.sources import files

# Micro-batch size limit, which bounds how much of a backlog is reprocessed after a failure.
BATCH_BYTES = 64 * 1024**3

# Sales that reach the server with a longer delay are excluded from the live metrics.
MAX_DELAY_SECONDS = SECONDS_PER_DAY

ON_TIME = "on_time"
LATE = "late"
EARLY = "early"
UNTIMED = "untimed"

_MESSAGE_KEY = ["message_id", "received_at"]


def read_till_feed(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream till messages from Parquet files as they arrive at ``path``.

    There is no watermark, so messages are processed and duplicates detected however late they
    arrive. The trade-off is one small key in the state store per message.
    """
    return _read_parquet_stream(spark, path, TILL_MESSAGE, batch_bytes)


def read_correction_feed(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream back-office corrections from Parquet files as they arrive at ``path``."""
    return _read_parquet_stream(spark, path, CORRECTION, batch_bytes)


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages, selecting ``message_id``, ``received_at`` and ``columns``.

    Duplicates are identical rows, so jobs filter first to keep the state small. Unlike a batch
    query, a stream shuffles every duplicate to the task that holds its key's state. Each Arrow
    batch is therefore deduplicated before the shuffle, so a till that keeps resending one message
    cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    projected = messages.select(*_MESSAGE_KEY, *columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates(
        _MESSAGE_KEY
    )


def with_timing(messages: DataFrame) -> DataFrame:
    """Add ``sold_at``, ``delay_seconds`` and ``timing`` to messages with a typed sale date."""
    delay = (unix_micros("received_at") - unix_micros("sold_at")) / 1_000_000
    return (
        with_columns_no_pushdown(
            messages, {"sold_at": utc_timestamp("sale_date", "sale_time")}
        )
        .withColumn("delay_seconds", delay)
        .withColumn("timing", _classify_timing(col("delay_seconds")))
    )


def _classify_timing(delay: Column) -> Column:
    return (
        when(delay.isNull(), UNTIMED)
        .when(delay < 0, EARLY)
        .when(delay > MAX_DELAY_SECONDS, LATE)
        .otherwise(ON_TIME)
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
