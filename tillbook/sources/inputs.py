"""Read a data folder's input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.operators.cleaning import with_amounts

INPUT_SCHEMAS = {
    "pos_export": schema.RAW_TRANSACTION,
    "sales_ledger": schema.TRANSACTION,
    "export_lines": schema.EXPORT_LINE,
    "header_names": schema.HEADER_NAME,
    "till_feed": schema.TILL_MESSAGE,
    "ledger_corrections": schema.CORRECTION,
    "stock_counts": schema.STOCK_COUNT,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sales ledger and add revenue and profit columns."""
    return with_amounts(read_input(spark, data_dir, "sales_ledger"))
