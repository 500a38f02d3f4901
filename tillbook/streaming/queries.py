"""Wrappers that run each streaming job as a query over a data directory.

Each query streams all available input into a new warehouse in the session's shared
directory and returns the contents of the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillbook.functions.exact import cast_decimals_to_double
from tillbook.plans.load import load_ledger
from tillbook.schema import OUTLET_KEYS, SALE
from tillbook.sources.inputs import input_path, read_ledger
from tillbook.sources.sales_table import SOURCE_CORRECTION
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import ingest, live_reports, monitors, spells
from tillbook.streaming.feeds import read_correction_feed, read_till_feed
from tillbook.streaming.runner import await_all


def stream_clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the till message stream, and return the resulting sales."""
    warehouse = Warehouse.scratch(spark)
    await_all(ingest.clean_and_load(_load_till_feed(spark, data_dir), warehouse))
    sales = warehouse.sales.read()
    return sales.select(
        col("source_id").alias("message_id"), "received_at", *SALE.names
    )


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streaming corrections to the stored ledger, and return totals by branch."""
    warehouse = Warehouse.scratch(spark)
    load_ledger(read_ledger(spark, data_dir), warehouse)
    feed = read_correction_feed(spark, input_path(data_dir, "ledger_corrections"))
    await_all(ingest.apply_corrections(feed, warehouse))
    agg_exprs = [
        count("*").alias("row_count"),
        count_if(col("source") == SOURCE_CORRECTION).alias("corrected_rows"),
        F.sum("total_revenue").alias("total_revenue"),
    ]
    return cast_decimals_to_double(
        warehouse.sales.read().groupBy(*OUTLET_KEYS).agg(*agg_exprs)
    )


def stream_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch performance report computed from the till message stream."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        live_reports.branch_performance(_load_till_feed(spark, data_dir), warehouse)
    )
    return cast_decimals_to_double(live_reports.branch_table(warehouse).read())


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sales metrics by category and hour of sale."""
    warehouse = Warehouse.scratch(spark)
    await_all(live_reports.hourly_revenue(_load_till_feed(spark, data_dir), warehouse))
    return cast_decimals_to_double(
        live_reports.hourly_table(warehouse).read().drop("sale_date")
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivery metrics per branch, showing late arrivals and clock skew."""
    warehouse = Warehouse.scratch(spark)
    await_all(monitors.late_arrivals(_load_till_feed(spark, data_dir), warehouse))
    return monitors.delivery_table(warehouse).read()


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches and seven-day windows whose mean rating is in the low tier."""
    warehouse = Warehouse.scratch(spark)
    await_all(monitors.low_rating_alerts(_load_till_feed(spark, data_dir), warehouse))
    return monitors.alert_table(warehouse).read()


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming sales with an unknown category or a price outside its range in the ledger."""
    warehouse = Warehouse.scratch(spark)
    ledger = read_ledger(spark, data_dir)
    await_all(
        monitors.start_price_check(_load_till_feed(spark, data_dir), ledger, warehouse)
    )
    return monitors.price_anomaly_table(warehouse).read()


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's sessions with at least three sales."""
    warehouse = Warehouse.scratch(spark)
    await_all(spells.track_spells(_load_till_feed(spark, data_dir), warehouse))
    return cast_decimals_to_double(spells.busy_spells(warehouse))


def _load_till_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_till_feed(spark, input_path(data_dir, "till_feed"))
