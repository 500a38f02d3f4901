"""Full loads: clean a raw export and overwrite the sales table with it."""

import dataclasses
import datetime
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    inline,
    lit,
    struct,
    when,
)

from tillbook.operators import cleaning
from tillbook.schema import RAW_TEXT_FIELDS, RAW_TRANSACTION, SALE, TEXT, build_schema
from tillbook.session import reliable_checkpoint
from tillbook.sources import database
from tillbook.sources.csv_files import read_csv, write_csv_folder
from tillbook.sources.exports import read_export, estimate_row_count
from tillbook.sources.sales_table import (
    SOURCE_EXPORT,
    SOURCE_LEDGER,
    for_storage,
    sales_table,
)
from tillbook.sources.tables import Draft, Table
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINED_ROW = build_schema(RAW_TRANSACTION, reason=TEXT, misaligned_line=TEXT)

# Sentinel partition for staging rejected rows. Not a month start, so it can't collide with sales.
_QUARANTINE_SENTINEL_DATE = datetime.date(9999, 12, 31)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows rejected from the latest export, with rejection reasons."""
    return warehouse.table("quarantine", QUARANTINED_ROW)


def quarantine_rejected_rows(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the rejected rows and log row counts by outcome."""
    observation = Observation()
    observed_df = validated_df.observe(observation, *cleaning.outcome_counts())
    quarantine_table(warehouse).replace(cleaning.get_rejected_rows(observed_df))
    _log_outcomes(observation.get)


def stage_sales(
    validated_df: DataFrame,
    table: Table,
    rejects_table: Table,
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[Draft, dict[str, int]]:
    """Stage valid rows and overwrite ``rejects_table``; return the draft and outcome counts.

    The export is read and validated only once. The same write stages rejected rows, unmodified,
    in a partition that is never published, and they are copied to ``rejects_table`` from there.
    ``row_filter`` is applied after outcomes are counted.
    """
    observation = Observation()
    is_valid = col("outcome") == cleaning.KEPT
    line = (
        col("misaligned_line")
        if "misaligned_line" in validated_df.columns
        else lit(None)
    )
    columns = {
        field: when(is_valid, cleaning.parse_field(field)) for field in RAW_TEXT_FIELDS
    }
    columns["rejected"] = when(
        ~is_valid, struct(*RAW_TRANSACTION.names, "outcome", line)
    )
    staging_df = (
        validated_df.observe(observation, *cleaning.outcome_counts())
        .where(col("outcome") != cleaning.DROPPED)
        .transform(row_filter)
        .withColumns(columns)
        .transform(for_storage, SOURCE_EXPORT)
        .withColumn(
            "sales_month",
            when(is_valid, col("sales_month")).otherwise(_QUARANTINE_SENTINEL_DATE),
        )
    )
    staging_table = dataclasses.replace(
        table, schema=build_schema(table.schema, rejected=QUARANTINED_ROW)
    )
    draft = staging_table.draft(staging_df)
    rejected_df, sales_draft = draft.split_off(_QUARANTINE_SENTINEL_DATE.isoformat())
    rejects_table.replace(rejected_df.select("rejected.*"))

    # Spark discards observed metrics when a sorted write produces no rows.
    counts = observation.get if draft.folders else _count_outcomes(validated_df)
    _log_outcomes(counts)
    return sales_draft, counts


def export_cleaned_csv(sales_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the CSV copy of the cleaned transactions."""
    write_csv_folder(sales_df.select(*SALE.names), warehouse.cleaned_csv)


def read_cleaned_csv(warehouse: Warehouse) -> DataFrame:
    """Read the CSV copy of the cleaned transactions using the schema it was written with."""
    return read_csv(warehouse.spark, warehouse.cleaned_csv, SALE)


def replace_sales(
    raw_df: DataFrame, warehouse: Warehouse, estimated_rows: int | None = None
) -> dict[str, int]:
    """Overwrite the quarantine and sales tables, and return row counts by outcome.

    The sales table is committed atomically after the write, so a failure during cleaning leaves
    it unchanged. Pass ``estimated_rows`` to avoid counting the export first.
    """
    table = warehouse.sales.sized_for(
        raw_df.count() if estimated_rows is None else estimated_rows
    )
    sales_draft, counts = stage_sales(
        cleaning.validate_rows(raw_df), table, quarantine_table(warehouse)
    )
    sales_draft.replace_all()
    log.info("%d rows loaded into %s", counts["rows_kept"], warehouse.sales.path)
    return counts


def clean_and_load(
    raw_df: DataFrame, warehouse: Warehouse, estimated_rows: int | None = None
) -> dict[str, int]:
    """Run ``replace_sales``, then overwrite the table's CSV copy."""
    counts = replace_sales(raw_df, warehouse, estimated_rows)
    export_cleaned_csv(warehouse.sales.read(), warehouse)
    return counts


def load_export(
    path: str, warehouse: Warehouse, multi_line: bool = False
) -> dict[str, int]:
    """Read the CSV or Parquet export at ``path`` and run ``clean_and_load`` on it."""
    raw_df = read_export(warehouse.spark, path, multi_line)
    return clean_and_load(raw_df, warehouse, estimate_row_count(warehouse.spark, path))


def load_ledger(ledger_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the sales table with sales that are already typed."""
    sales_df = for_storage(ledger_df, SOURCE_LEDGER)
    warehouse.sales.measured_for(sales_df).replace(sales_df)


def run_load_checks(raw_df: DataFrame) -> DataFrame:
    """Validate an export against the table's types and length limits; return one row per check.

    Price and corrupt-line checks apply to all rows; other checks skip rows that would be dropped.
    A row may fail several checks, and ``load_allowed`` is true only if every check passes.
    """
    corruption_checks = cleaning.corrupt_line_checks(raw_df)
    checks = (
        cleaning.malformed_value_checks()
        | cleaning.name_length_checks()
        | corruption_checks
    )

    def summarize_check(name: str) -> Column:
        applies_to_all_rows = name in (
            cleaning.MALFORMED_REASONS["unit_price"],
            *corruption_checks,
        )
        is_checked = lit(True) if applies_to_all_rows else col("has_amount")
        has_failed = is_checked & col(name)
        return struct(
            lit(name).alias("check_name"),
            count_if(is_checked).alias("rows_checked"),
            count_if(has_failed).alias("rows_failed"),
            F.min(when(has_failed, col("invoice_id"))).alias("first_invoice_id"),
        )

    flagged_df = raw_df.withColumns(
        {**checks, "has_amount": ~cleaning.is_missing_amount()}
    )
    return flagged_df.agg(array(*map(summarize_check, checks)).alias("checks")).select(
        inline("checks"),
        forall("checks", lambda check: check.rows_failed == 0).alias("load_allowed"),
    )


def strict_load(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the sales table only if all ``run_load_checks`` pass; return the check results."""
    checks_df = reliable_checkpoint(run_load_checks(raw_df))
    results = checks_df.collect()
    if failures := [check for check in results if check.rows_failed]:
        details = ", ".join(
            f"{check.check_name} in {check.rows_failed} rows" for check in failures
        )
        log.warning("load refused, the sales table stays as it was: %s", details)
    else:
        table = warehouse.sales.sized_for(max(check.rows_checked for check in results))
        table.replace(for_storage(cleaning.clean(raw_df), SOURCE_EXPORT))
        log.info("all checks passed, %s replaced", warehouse.sales.path)
    return checks_df


def load_database(
    raw_df: DataFrame,
    warehouse: Warehouse,
    target: database.Database,
    table: str = "sales",
) -> int:
    """Overwrite a relational database table with the cleaned export and return its row count.

    Rows with names that exceed the column length are quarantined, never truncated. Cleaned rows
    are materialized first so that a retried insert sends identical rows.
    """
    validated_df = cleaning.validate_rows(raw_df, **cleaning.name_length_checks())
    staging_table = sales_table(
        warehouse.spark, f"{warehouse.root}/tables/database_outbox"
    )
    stage_sales(validated_df, staging_table, quarantine_table(warehouse))[
        0
    ].replace_all()
    row_count = database.replace_sales(staging_table.read(), target, table)
    log.info("%d rows loaded into database table %s", row_count, table)
    return row_count


def _count_outcomes(validated_df: DataFrame) -> dict[str, int]:
    return validated_df.agg(*cleaning.outcome_counts()).first().asDict()


def _log_outcomes(counts: dict[str, int]) -> None:
    log.info(
        "%(rows_in)d rows read, %(rows_dropped)d dropped for missing price or quantity, "
        "%(rows_malformed)d malformed and set aside",
        counts,
    )
