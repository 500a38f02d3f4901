"""Read batches of CSV files from till systems that differ in header names and column order.

A batch is loaded as a DataFrame of lines, so the work is distributed across the cluster even when
file sizes are skewed. Each file's header is parsed into one row of column positions, which is
joined to that file's records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.csv_lines import split_fields, unquote
from tillbook.functions.parsing import read_text
from tillbook.operators.columns import with_columns_no_pushdown
from tillbook.operators.sizing import broadcast_if_small
from tillbook.schema import FIELDS, HEADER_NAME
from tillbook.session import reliable_checkpoint
from tillbook.sources.exports import STANDARD_HEADERS


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as ``file_id``, ``line_no``, ``line_text`` and ``file_name``.

    The ID is a hash of the file's numbered lines, so files are identified by content rather than
    by name. Files with identical content are deduplicated.
    """
    lines = _read_numbered_lines(spark, folder)
    content_hash = bit_xor(xxhash64("line_no", "line_text"))
    file_ids = lines.groupBy("path").agg(content_hash.alias("file_id"))
    unique_files = broadcast_if_small(
        file_ids.groupBy("file_id").agg(F.min("path").alias("path"))
    )
    return lines.join(unique_files, "path").select(
        "file_id", "line_no", "line_text", "file_name"
    )


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and number each file's lines, offsetting each block by the preceding line count."""
    lines = reliable_checkpoint(
        spark.read.text(folder).select(
            xxhash64("_metadata.file_path").alias("path"),
            col("_metadata.file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("path", "block").agg(
        F.max("serial").alias("last_serial"), count("*").alias("line_count")
    )
    running_count = F.sum("line_count").over(
        Window.partitionBy("path").orderBy("block")
    )
    offsets = blocks.select(
        "path", "block", (running_count - col("last_serial")).alias("shift")
    )
    return lines.join(broadcast_if_small(offsets), ["path", "block"]).select(
        "path",
        (col("serial") + col("shift")).alias("line_no"),
        "line_text",
        "file_name",
    )


def standard_header_names(spark: SparkSession) -> DataFrame:
    """Return a lookup table mapping standard export headers and canonical names to fields."""
    header_to_field = {field: field for field in FIELDS} | STANDARD_HEADERS
    return spark.createDataFrame(list(header_to_field.items()), HEADER_NAME)


def get_file_layouts(lines: DataFrame, header_names: DataFrame) -> DataFrame:
    """Return the ``column_count`` and field positions (``place``) of each file with a header.

    Headers missing from ``header_names`` are ignored. If several map to the same field, the
    leftmost is used.
    """
    header = regexp_replace("line_text", "\\A\ufeff", "")
    columns = (
        lines.where(col("line_no") == 1)
        .select(
            "file_id", posexplode(split_fields(header)).alias("position", "header_name")
        )
        .withColumn("header_name", unquote(col("header_name")))
        .join(header_names, "header_name", "left")
    )
    positions = [
        F.min(when(col("field_name") == f, col("position"))).alias(f) for f in FIELDS
    ]
    layouts = columns.groupBy("file_id").agg(
        (F.max("position") + 1).alias("column_count"), struct(*positions).alias("place")
    )
    return broadcast_if_small(layouts)


def is_record() -> Column:
    """Return a predicate that matches non-empty lines after the header."""
    return (col("line_no") > 1) & (col("line_text") != "")


def read_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each record into the eleven string fields and a ``too_many_fields`` flag.

    A field is null if its file lacks the column, the line is too short or the value is a null
    marker. If a line has more fields than its header, none can be trusted and all are null.
    """
    records = (
        lines.where(is_record())
        .join(layouts, "file_id", "left")
        .withColumn("cells", split_fields(col("line_text")))
    )
    has_extra_fields = coalesce(size("cells") > col("column_count"), lit(False))
    extracted = records.select(
        "file_id",
        "line_no",
        *(
            when(~has_extra_fields, get("cells", col(f"place.{f}"))).alias(f)
            for f in FIELDS
        ),
        has_extra_fields.alias("too_many_fields"),
    )
    unquoted = with_columns_no_pushdown(
        extracted, {field: unquote(col(field)) for field in FIELDS}
    )
    return unquoted.withColumns({field: read_text(field) for field in FIELDS})
