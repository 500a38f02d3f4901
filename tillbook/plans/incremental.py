"""Incrementally load new sales and corrections into an existing sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from tillbook.functions.dates import utc_date
from tillbook.functions.parsing import is_missing
from tillbook.operators.cleaning import KEPT, clean, validate_rows
from tillbook.operators.joins import find_common_keys
from tillbook.operators.sizing import broadcast_if_small
from tillbook.plans.corrections import record_ignored_corrections
from tillbook.plans.load import stage_sales, quarantine_table
from tillbook.plans.report_files import write_reports
from tillbook.reports.catalog import REPORTS, build_reports
from tillbook.session import get_shared_folder
from tillbook.sources.files import staging_folder
from tillbook.sources.sales_table import SOURCE_TILL, for_storage
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse


def append_new_invoices(raw: DataFrame, warehouse: Warehouse) -> None:
    """Append valid rows for invoices not yet in the table, keeping duplicates within the batch.

    Rows without an invoice id cannot be matched on later runs, so they are quarantined. New rows
    are committed atomically, which makes rerunning or resuming the load idempotent.

    Existing invoices are looked up by id alone, within the export's id range. Full rows are then
    anti joined against only the overlapping ids, which are usually few enough to broadcast.
    """
    invoice_id = col("invoice_id")
    table = warehouse.sales.snapshot()
    min_id, max_id, row_count = raw.agg(
        F.min(invoice_id), F.max(invoice_id), count("*")
    ).first()
    common_ids = find_common_keys(
        table.read().where(invoice_id.between(min_id, max_id)), raw, "invoice_id"
    )
    existing_ids = broadcast_if_small(common_ids.toDF("known_id"))

    def exclude_existing(validated: DataFrame) -> DataFrame:
        is_already_loaded = (invoice_id == col("known_id")) & (col("outcome") == KEPT)
        return validated.join(existing_ids, is_already_loaded, "left_anti")

    validated = validate_rows(raw, no_invoice_id=invoice_id.isNull())
    sales, _ = stage_sales(
        validated,
        table.sized_for(row_count),
        quarantine_table(warehouse),
        exclude_existing,
    )
    sales.append()


def replace_exported_months(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite only the month partitions for which the export has valid rows.

    Rows without a sale date have no month, so they are quarantined. Corrections are preserved.
    """
    _replace_months(raw, warehouse.sales, warehouse)


def refresh_incrementally(
    warehouse: Warehouse,
    corrections: DataFrame | None = None,
    raw: DataFrame | None = None,
) -> None:
    """Apply corrections, overwrite exported months, or both, then rebuild all fourteen reports.

    The sales table update is atomic and idempotent.
    """
    table = warehouse.loaded_sales()
    if corrections is not None:
        record_ignored_corrections(corrections, warehouse)
    if raw is not None:
        corrected = (
            table if corrections is None else table.with_corrections(corrections)
        )
        _replace_months(raw, corrected, warehouse)
    elif corrections is not None:
        table.correct(corrections)
    if table.needs_settling():
        table.settle()
    write_reports(build_reports(table.read(), list(REPORTS.values())), warehouse)


def append_daily_loads(messages: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate valid till messages and append them in one batch per UTC arrival date.

    The table tracks each row's source message, so messages already loaded are skipped. Rerunning
    or resuming is idempotent, and a day can be reprocessed with additional messages.
    """
    spark = warehouse.spark
    received_at = col("received_at")
    time_bounds = messages.agg(
        unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
    ).first()
    in_time_range = received_at.between(
        *(timestamp_micros(lit(bound).cast("bigint")) for bound in time_bounds)
    )
    existing_sales = warehouse.sales.read().where(
        (col("source") == SOURCE_TILL) & in_time_range
    )
    new_sales = (
        for_storage(
            clean(messages).dropDuplicates(["message_id"]), SOURCE_TILL, "message_id"
        )
        .join(existing_sales.select("source_id"), "source_id", "left_anti")
        .withColumn("day", utc_date(received_at))
    )
    with staging_folder(spark, get_shared_folder(spark)) as staging_path:
        new_sales.hint("rebalance", "day").write.partitionBy("day").parquet(
            staging_path
        )
        staged_sales = spark.read.schema(new_sales.schema).parquet(staging_path)
        for day, row_count in sorted(staged_sales.groupBy("day").count().collect()):
            warehouse.sales.sized_for(row_count, partitions=1).append(
                staged_sales.where(col("day") == day)
            )


def _replace_months(raw: DataFrame, table: Table, warehouse: Warehouse) -> None:
    validated = validate_rows(raw, no_sale_date=is_missing("sale_date"))
    sales, _ = stage_sales(
        validated, table.sized_for(raw.count()), quarantine_table(warehouse)
    )
    sales.replace_partitions()
