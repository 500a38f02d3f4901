"""Run streaming queries with exactly-once writes to warehouse tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import configured, is_local_mode
from tillbook.sources import upkeep
from tillbook.sources.tables import Table

# Every batch adds files to a table. Compact a partition once it exceeds this many writes.
MAX_WRITES = 500

# RocksDB keeps state on disk rather than on the heap, and checkpoints only each batch's changes.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each cached, non-empty batch and ID to ``handler``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until stopped;
    otherwise it processes the available data and exits. A batch may be replayed after a failure.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates every partition, which a stateful query needs to commit its state.
            if batch_df.count():
                with _enable_adaptive_execution(batch_df.sparkSession):
                    handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with configured(df.sparkSession, _get_state_store_config(df.sparkSession)):
        return writer.option("checkpointLocation", checkpoint).start()


def start_upserts(
    agg_df: DataFrame,
    checkpoint: str,
    table: Table,
    keys: Sequence[str],
    every: str | None,
    keep: Column | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Replaying a batch is idempotent."""
    return start(
        agg_df,
        checkpoint,
        lambda batch_df, _: table.upsert(batch_df, keys, keep),
        every,
    )


def is_new_batch(table: Table, stream_name: str, batch: int) -> bool:
    """Return whether ``batch`` exceeds the last batch ID this stream committed with its rows."""
    return batch > table.version().progress.get(stream_name, -1)


def append_batch_idempotently(
    table: Table, rows: DataFrame, stream_name: str, batch: int
) -> None:
    """Append a batch's rows unless an earlier attempt already committed them."""
    if is_new_batch(table, stream_name, batch):
        table.append(rows, **{stream_name: batch})
        compact_and_vacuum(table)


def compact_and_vacuum(table: Table) -> None:
    """Compact small files once enough accumulate, then vacuum obsolete files past retention."""
    if upkeep.compact(table, MAX_WRITES):
        upkeep.expire(table, upkeep.RETENTION)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings.

    Each state partition has its own store instance, so local mode uses one partition per core.
    """
    if not is_local_mode(spark):
        return _STATE_STORE
    cores = spark.sparkContext.defaultParallelism
    return _STATE_STORE | {"spark.sql.shuffle.partitions": str(cores)}


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE).

    Spark disables AQE for stateful queries, which then write a small file per state partition.
    Once a batch is cached its state is committed, so AQE is safe to use for the writes.
    """
    config_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
