"""Load a delivery of CSV files with strict validation, accepting or rejecting each file whole."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.parsing import read_invoice_number
from tillbook.operators import cleaning
from tillbook.operators.sizing import broadcast_if_small
from tillbook.schema import TEXT, TOTAL, LONG, build_schema
from tillbook.session import reliable_checkpoint
from tillbook.sources.export_files import get_file_layouts, read_records
from tillbook.sources.exports import REQUIRED_FIELDS
from tillbook.sources.sales_table import SOURCE_FILE, for_storage
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"

FILE_LOAD_RESULT = build_schema(
    file_id=LONG,
    verdict=TEXT,
    record_count=LONG,
    rows_loaded=LONG,
    total_revenue=TOTAL,
    file_name=TEXT,
)


def file_audit_table(warehouse: Warehouse) -> Table:
    """Return the audit table of files delivered since the last full load.

    Each file's ``verdict`` is either ``loaded`` or its rejection reason.
    """
    generation = warehouse.sales.version().generation
    return warehouse.table(f"delivered_files/{generation}", FILE_LOAD_RESULT)


def load_delivery(
    lines: DataFrame, header_names: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append a delivery's valid files to the sales table and return each file's load result.

    The load is idempotent: the table tracks each row's source file, and files already loaded are
    reported as ``skipped``. Rerunning or resuming after a failure creates no duplicates, and a
    rejected file can be fixed and redelivered. Rejected files are listed first.
    """
    layouts = get_file_layouts(lines, header_names)
    validation_results = reliable_checkpoint(_validate_files(lines, layouts))

    table = warehouse.sales.snapshot()
    existing_sales = table.read().where(col("source") == SOURCE_FILE)
    existing_files = existing_sales.select(col("source_id").alias("file_id")).distinct()
    is_accepted = col("verdict") == LOADED
    is_skipped = is_accepted & col("present").isNotNull()
    load_results = reliable_checkpoint(
        validation_results.join(
            existing_files.withColumn("present", lit(True)), "file_id", "left"
        )
        .withColumns(
            {
                name: when(is_skipped, value).otherwise(col(name))
                for name, value in (
                    ("verdict", SKIPPED),
                    ("rows_loaded", 0),
                    ("total_revenue", 0),
                )
            }
        )
        .drop("present")
    )
    new_files = broadcast_if_small(load_results.where(is_accepted).select("file_id"))

    records = read_records(lines.join(new_files, "file_id", "left_semi"), layouts)
    records_with_ids = records.withColumn(
        "invoice_id", read_invoice_number("invoice_id")
    )
    sales = for_storage(cleaning.clean(records_with_ids), SOURCE_FILE, "file_id")
    is_rejected = ~col("verdict").isin(LOADED, SKIPPED)
    new_row_count, rejected_count, file_count = load_results.agg(
        zeroifnull(F.sum("rows_loaded")), count_if(is_rejected), count("*")
    ).first()
    table.sized_for(new_row_count).append(sales)
    file_audit_table(warehouse).upsert(validation_results, ["file_id"])
    log.info(
        "%d of %d files refused; %d sales loaded",
        rejected_count,
        file_count,
        new_row_count,
    )
    return load_results.orderBy(is_rejected.desc(), "verdict", "file_id")


def _validate_files(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    outcome = col("outcome")
    is_valid = outcome == cleaning.KEPT
    revenue = cleaning.parse_field("unit_price") * cleaning.parse_field("quantity")
    file_stats = (
        cleaning.validate_rows(read_records(lines, layouts))
        .groupBy("file_id")
        .agg(
            bool_or("too_many_fields").alias("too_many_fields"),
            bool_or(outcome == cleaning.MALFORMED_REASONS["unit_price"]).alias(
                "bad_price"
            ),
            bool_or(cleaning.is_rejected()).alias("bad_value"),
            count("*").alias("records"),
            count_if(is_valid).alias("usable"),
            F.sum(when(is_valid, revenue)).alias("revenue"),
        )
    )
    column_positions = array(*(col(f"place.{field}") for field in REQUIRED_FIELDS))
    status = coalesce(
        when(
            exists(column_positions, lambda position: position.isNull()),
            "missing_column",
        ),
        *(
            when(col(reason), reason)
            for reason in ("too_many_fields", "bad_price", "bad_value")
        ),
        lit(LOADED),
    )
    all_files = lines.drop("line_no", "line_text").distinct()
    return (
        all_files.join(layouts, "file_id", "left")
        .join(file_stats, "file_id", "left")
        .select(
            *all_files.columns,
            status.alias("verdict"),
            zeroifnull("records").alias("record_count"),
            zeroifnull(when(status == LOADED, col("usable"))).alias("rows_loaded"),
            zeroifnull(when(status == LOADED, col("revenue"))).alias("total_revenue"),
        )
    )
