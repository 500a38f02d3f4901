"""Read and write CSV exports in a dialect that round-trips losslessly.

Quotes are escaped by doubling, and leading and trailing whitespace is preserved. Null is written
as an empty field and an empty string as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tillbook.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain newlines, so files are not splittable. This limit keeps each near 128 MB.
_MAX_ROWS_PER_FILE = 1_000_000

# The reader replaces empty fields with nullValue, then converts every match to null. With the
# default nullValue (an empty string), quoted empty strings would also become null.
_NULL_SENTINEL = f"null-{uuid.uuid4().hex}"


def write_csv_folder(df: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with CSV files written in parallel, each with a header."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    ).csv(output_dir)


def write_csv_file(
    report: DataFrame, path: str, staging_root: str | None = None
) -> int:
    """Overwrite a single CSV file with an aggregated report, in order, and return the row count.

    The file is staged under ``staging_root`` (by default, next to ``path``) and moved into place
    when complete. Rows are numbered, coalesced to one partition and re-sorted, because coalescing
    does not preserve row order on a cluster.
    """
    spark = report.sparkSession
    indexed_df = report.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("n")
    )
    sorted_df = indexed_df.coalesce(1).sortWithinPartitions("n").select("row.*")
    observation = Observation()
    sorted_df = sorted_df.observe(observation, count("*").alias("rows"))
    with files.staging_folder(
        spark, staging_root or path.rpartition("/")[0] or "."
    ) as staging_dir:
        sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(staging_dir)
        (part_file,) = files.names(spark, staging_dir, "part-*")
        files.publish_file(spark, f"{staging_dir}/{part_file}", path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this module, failing on headers or values that don't match ``schema``."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )
