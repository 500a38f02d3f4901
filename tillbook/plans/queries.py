"""Batch jobs exposed as queries over a data directory.

A query runs its job against a new warehouse in the session's shared directory and returns
results read back from the job's output.
"""

import datetime
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
    map_values,
)

from tillbook.functions.dates import month_label
from tillbook.functions.exact import cast_decimals_to_double
from tillbook.operators import cleaning
from tillbook.operators.joins import null_safe_join
from tillbook.plans import (
    corrections,
    deliveries,
    incremental,
    load,
    maintenance,
    refresh,
    replenishment,
    report_files,
    star_schema,
    summaries,
)
from tillbook.reports.catalog import (
    CORE_REPORTS,
    CUSTOMER_REPORTS,
    REPORTS,
    build_reports,
)
from tillbook.schema import FIELDS
from tillbook.session import reliable_checkpoint
from tillbook.sources import export_files
from tillbook.sources.inputs import input_path, read_input, read_ledger
from tillbook.sources.sales_table import SOURCE_EXPORT, sold_between
from tillbook.sources.warehouse import Warehouse


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export into typed sales with revenue and profit."""
    return cleaning.clean(read_input(spark, data_dir, "pos_export"))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with differing headers into the common raw schema."""
    lines_df = read_input(spark, data_dir, "export_lines")
    layouts = export_files.get_file_layouts(
        lines_df, read_input(spark, data_dir, "header_names")
    )
    return export_files.read_records(lines_df, layouts)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    load.quarantine_rejected_rows(
        cleaning.validate_rows(read_input(spark, data_dir, "pos_export")), warehouse
    )
    return load.quarantine_table(warehouse).read().select(*FIELDS, "reason")


def strict_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export only if it passes every check, and return the check results."""
    return load.strict_load(
        read_input(spark, data_dir, "pos_export"), Warehouse.scratch(spark)
    )


def cleaned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export as CSV, read it back and aggregate by category."""
    warehouse = Warehouse.scratch(spark)
    load.export_cleaned_csv(clean_sales(spark, data_dir), warehouse)
    agg_exprs = [
        _row_count(),
        count_distinct("city").alias("city_count"),
        count("rating").alias("rated_count"),
        *_date_range(),
        *_amounts(),
    ]
    return cast_decimals_to_double(
        load.read_cleaned_csv(warehouse).groupBy("category").agg(*agg_exprs)
    )


def clean_and_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load step and aggregate the published sales table by month."""
    warehouse = Warehouse.scratch(spark)
    load.load_export(input_path(data_dir, "pos_export"), warehouse)
    return _by_month(
        warehouse.sales.read(),
        _row_count(),
        count_distinct("branch").alias("branch_count"),
        F.sum("quantity").alias("total_units"),
        *_amounts(),
    )


def strict_export_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered CSV file all-or-nothing and return the file audit records."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_input(spark, data_dir, "export_lines")
    deliveries.load_delivery(
        lines_df, read_input(spark, data_dir, "header_names"), warehouse
    )
    return cast_decimals_to_double(
        deliveries.file_audit_table(warehouse).read().drop("file_name")
    )


def core_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten core reports and return control totals for each file."""
    warehouse = Warehouse.scratch(spark)
    report_files.export_reports(read_ledger(spark, data_dir), CORE_REPORTS, warehouse)
    return cast_decimals_to_double(
        report_files.compute_control_totals(CORE_REPORTS, warehouse).drop(
            "report_group"
        )
    )


def customer_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four customer reports and return one row per exported data line."""
    warehouse = Warehouse.scratch(spark)
    report_files.export_reports(
        read_ledger(spark, data_dir), CUSTOMER_REPORTS, warehouse
    )
    lines_df = report_files.read_exported_lines(
        CUSTOMER_REPORTS, warehouse
    ).withColumns(
        {
            "transaction_count": col("figures")["transaction_count"].cast("bigint"),
            "last_figure": element_at(map_values("figures"), -1),
        }
    )
    return cast_decimals_to_double(lines_df.drop("figures"))


def dashboard_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two branch reports and compute the dashboard measures from the files."""
    warehouse = Warehouse.scratch(spark)
    report_dfs = build_reports(
        read_ledger(spark, data_dir), report_files.DASHBOARD_SOURCE_REPORTS
    )
    report_files.write_reports(report_dfs, warehouse)
    return cast_decimals_to_double(report_files.dashboard_measures(warehouse))


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return control totals for each of the fourteen report files."""
    warehouse = Warehouse.scratch(spark)
    refresh.run_refresh(input_path(data_dir, "pos_export"), warehouse)
    totals_df = report_files.compute_control_totals(
        list(REPORTS.values()), warehouse
    ).drop("last_label")
    rows_loaded = warehouse.sales.read().agg(count("*")).scalar()
    return cast_decimals_to_double(totals_df.withColumn("rows_loaded", rows_loaded))


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after its third report, resume it and return which run finished each stage."""
    export_path = input_path(data_dir, "pos_export")
    warehouse = Warehouse.scratch(spark)
    refresh.run_refresh(export_path, warehouse, stop_after="branch_performance")
    refresh.run_refresh(export_path, warehouse)
    return refresh.stage_summary(warehouse)


def sales_table_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger and run an example lookup on each of its five lookup columns."""
    sales_df = _ledger_warehouse(spark, data_dir).sales.read()
    predicates = {
        "branch": col("branch") == "BR000002",
        "city": col("city") == "Vélmorra",
        "category": col("category") == "Toys, games and puzzles",
        "sale_date": sold_between(
            datetime.date(2022, 11, 20), datetime.date(2022, 12, 10)
        ),
        "payment_method": col("payment_method") == "Gift voucher",
    }
    agg_exprs = [count("*").alias("transaction_count"), _revenue()]
    result_dfs = [
        sales_df.where(predicate).agg(lit(column).alias("lookup_column"), *agg_exprs)
        for column, predicate in predicates.items()
    ]
    return cast_decimals_to_double(reduce(DataFrame.unionByName, result_dfs))


def monthly_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the additive monthly summary and return its rows."""
    table = summaries.store_monthly_summary(
        read_ledger(spark, data_dir), Warehouse.scratch(spark)
    )
    return cast_decimals_to_double(
        table.read().withColumn("sales_month", month_label("sales_month"))
    )


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly invoice sketches and use them to estimate distinct invoices per period."""
    warehouse = Warehouse.scratch(spark)
    summaries.store_invoice_sketches(read_ledger(spark, data_dir), warehouse)
    return summaries.distinct_invoices(warehouse)


def append_new_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's new invoices to the stored ledger and aggregate the table by month."""
    warehouse = _ledger_warehouse(spark, data_dir)
    incremental.append_new_invoices(
        read_input(spark, data_dir, "pos_export"), warehouse
    )
    appended_count = count_if(col("source") == SOURCE_EXPORT).alias("appended_rows")
    return _by_month(warehouse.sales.read(), _row_count(), appended_count, _revenue())


def replace_exported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ledger's month partitions covered by the export and aggregate by month."""
    warehouse = _ledger_warehouse(spark, data_dir)
    before_df = _by_month(warehouse.sales.read(), count("*").alias("rows_before"))
    incremental.replace_exported_months(
        read_input(spark, data_dir, "pos_export"), warehouse
    )
    is_refreshed = bool_or(col("source") == SOURCE_EXPORT).alias("refreshed")
    after_df = _by_month(warehouse.sales.read(), is_refreshed, _row_count(), _revenue())
    joined_df = null_safe_join(after_df, before_df, ["sales_month"], "left").fillna(
        0, "rows_before"
    )
    return joined_df.select(
        "sales_month", "refreshed", "rows_before", "row_count", "total_revenue"
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into the stored ledger and return all its rows."""
    warehouse = _ledger_warehouse(spark, data_dir)
    corrections.merge_corrections(
        read_input(spark, data_dir, "ledger_corrections"), warehouse
    )
    return warehouse.sales.read().select(
        *FIELDS, col("source_id").alias("correction_id")
    )


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger's monthly totals, restate them for corrections and return the changes."""
    ledger_df = read_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    corrections.publish_monthly_totals(ledger_df, warehouse)
    corrections_df = read_input(spark, data_dir, "ledger_corrections")
    corrections.restate_monthly_totals(ledger_df, corrections_df, warehouse)
    output_columns = {
        "sales_month": month_label("sales_month"),
        "revenue_change": col("revenue_after") - col("revenue_before"),
    }
    return cast_decimals_to_double(
        corrections.monthly_totals_table(warehouse).read().withColumns(output_columns)
    )


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored ledger with corrections, then an export; return control totals per run."""
    warehouse = _ledger_warehouse(spark, data_dir)

    def apply_changes(run_number: int, **changes: DataFrame) -> DataFrame:
        incremental.refresh_incrementally(warehouse, **changes)
        totals_df = report_files.compute_control_totals(
            list(REPORTS.values()), warehouse
        ).select(
            lit(run_number).alias("run_no"),
            "report",
            "row_count",
            "first_label",
            "control_total",
            warehouse.sales.read().agg(count("*")).scalar().alias("table_rows"),
        )
        return reliable_checkpoint(cast_decimals_to_double(totals_df))

    first_run_df = apply_changes(
        1, corrections=read_input(spark, data_dir, "ledger_corrections")
    )
    return first_run_df.union(
        apply_changes(2, raw=read_input(spark, data_dir, "pos_export"))
    )


def shared_sales_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger, then the export, aggregating via the same catalog name after each load."""
    warehouse = _ledger_warehouse(spark, data_dir)
    table_name = f"sales_{uuid.uuid4().hex}"

    def summarize_load(load_number: int) -> DataFrame:
        grouped = spark.table(table_name).groupBy("category", "payment_method")
        totals_df = grouped.agg(_row_count(), *_date_range(), *_amounts())
        return reliable_checkpoint(
            cast_decimals_to_double(
                totals_df.select(lit(load_number).alias("load_no"), "*")
            )
        )

    warehouse.sales.share_as(table_name)
    first_load_df = summarize_load(1)
    load.replace_sales(read_input(spark, data_dir, "pos_export"), warehouse)
    return first_load_df.union(summarize_load(2))


def sales_table_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily till loads to the stored ledger, run table maintenance and aggregate by day."""
    warehouse = _ledger_warehouse(spark, data_dir)
    incremental.append_daily_loads(read_input(spark, data_dir, "till_feed"), warehouse)
    before_df = reliable_checkpoint(
        warehouse.sales.read().groupBy("sale_date").agg(count("*").alias("rows_before"))
    )
    maintenance.maintain_sales(warehouse, retention=datetime.timedelta(0))
    agg_exprs = [
        _row_count(),
        count_distinct("branch").alias("branch_count"),
        F.sum("quantity").alias("total_units"),
        _revenue(),
    ]
    after_df = warehouse.sales.read().groupBy("sale_date").agg(*agg_exprs)
    return cast_decimals_to_double(
        null_safe_join(before_df, after_df, ["sale_date"], "left")
    )


def replenishment_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders and uncounted stock tables, and return their union."""
    warehouse = Warehouse.scratch(spark)
    stock_counts_df = read_input(spark, data_dir, "stock_counts")
    replenishment.plan_orders(read_ledger(spark, data_dir), stock_counts_df, warehouse)
    orders_df = replenishment.orders_table(warehouse).read()
    uncounted_df = replenishment.uncounted_stock_table(warehouse).read()
    return cast_decimals_to_double(
        orders_df.unionByName(uncounted_df, allowMissingColumns=True)
    )


def dashboard_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger as a star schema and aggregate the facts by dimension member."""
    warehouse = Warehouse.scratch(spark)
    star_schema.publish_star_schema(read_ledger(spark, data_dir), warehouse)
    return cast_decimals_to_double(star_schema.member_totals(warehouse))


def _ledger_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load the ledger from ``data_dir`` into its sales table."""
    warehouse = Warehouse.scratch(spark)
    load.load_ledger(read_ledger(spark, data_dir), warehouse)
    return warehouse


def _by_month(stored: DataFrame, *agg_exprs: Column) -> DataFrame:
    monthly_df = stored.groupBy("sales_month").agg(*agg_exprs)
    return cast_decimals_to_double(
        monthly_df.withColumn("sales_month", month_label("sales_month"))
    )


def _row_count() -> Column:
    return count("*").alias("row_count")


def _revenue() -> Column:
    return F.sum("total_revenue").alias("total_revenue")


def _amounts() -> list[Column]:
    return [_revenue(), F.sum("profit").alias("total_profit")]


def _date_range() -> list[Column]:
    return [
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ]
