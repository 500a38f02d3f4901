"""Apply NumPy functions to the text in Arrow batches, one slice at a time.

A task's working memory scales with the slice size or the longest text, whichever is larger,
and is independent of partition size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.session import add_package_to_worker_path

SLICE_BYTES = 256 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024

# Per-row overhead added to the text size, so slices of empty strings are also bounded.
_ROW_BYTES = 256


def prepare_session(spark: SparkSession) -> None:
    """Make the package importable on workers and cap the Arrow batch size unless already set."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def iter_row_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int
) -> Iterator[slice]:
    """Yield consecutive row slices of roughly ``slice_bytes`` each.

    Unused memory is released to the OS after the last slice. Workers are reused and would
    otherwise retain each allocator's peak memory across jobs.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each slice from ``iter_row_slices`` with its text values."""
    return (
        (row_slice, texts[row_slice].to_pylist())
        for row_slice in iter_row_slices(texts, slice_bytes)
    )


def with_text_columns(
    docs_df: DataFrame,
    compute: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` maps a list of texts to values by column name."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def text_columns(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for _, slice_texts in iter_text_slices(texts, slice_bytes):
            chunks.append(
                pa.record_batch(
                    dict(compute(slice_texts)), pa.schema(arrow_type)
                ).to_struct_array()
            )
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Catalyst does not copy it into filters and run it twice.
    return with_struct_fields(
        docs_df, text_columns.asNondeterministic()(text_bytes()), struct_type.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
