"""Apply back-office corrections to the sales table and the published monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from tillbook.functions.dates import month_start
from tillbook.operators.corrections import (
    get_corrected_invoices,
    is_applicable,
    get_replacement_rows,
    get_latest_corrections,
)
from tillbook.operators.totals import totals_by
from tillbook.schema import CORRECTION, DATE, TOTAL, LONG, build_schema
from tillbook.session import reliable_checkpoint
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

MONTHLY_TOTALS = build_schema(
    sales_month=DATE,
    count_before=LONG,
    count_after=LONG,
    revenue_before=TOTAL,
    revenue_after=TOTAL,
)


def ignored_corrections_table(warehouse: Warehouse) -> Table:
    """Return the table of corrections ignored because of a missing price or quantity."""
    return warehouse.table("ignored_corrections", CORRECTION)


def merge_corrections(corrections: DataFrame, warehouse: Warehouse) -> None:
    """Atomically upsert and delete invoices in the sales table.

    The table retains voids and issue times, so a late-arriving correction never overwrites a
    newer one, even across runs.
    """
    record_ignored_corrections(corrections, warehouse)
    warehouse.sales.correct(corrections)
    if warehouse.sales.needs_settling():
        warehouse.sales.settle()


def record_ignored_corrections(corrections: DataFrame, warehouse: Warehouse) -> None:
    """Record corrections that cannot be applied, skipping duplicates and those already stored."""
    table = ignored_corrections_table(warehouse).snapshot()
    ignored = corrections.where(~is_applicable()).distinct()
    table.append(
        ignored.join(table.read().select("correction_id"), "correction_id", "left_anti")
    )


def monthly_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of monthly row counts and revenue, before and after corrections."""
    return warehouse.table("monthly_figures", MONTHLY_TOTALS)


def publish_monthly_totals(ledger: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the monthly totals table with totals from the uncorrected ledger."""
    count = col("transaction_count")
    revenue = col("total_revenue")
    measures = {
        "count_before": count,
        "count_after": count,
        "revenue_before": revenue,
        "revenue_after": revenue,
    }
    monthly_totals_table(warehouse).replace(
        totals_by(ledger, "sales_month").withColumns(measures)
    )


def restate_monthly_totals(
    ledger: DataFrame, corrections: DataFrame, warehouse: Warehouse
) -> None:
    """Update the monthly totals with the count and revenue deltas from corrected invoices.

    ``corrections`` must include every correction issued against ``ledger``. Deltas are applied to
    the originally published totals, so it is safe to rerun with or without new corrections.
    """
    latest_corrections = reliable_checkpoint(get_latest_corrections(corrections))

    def to_deltas(sales: DataFrame, sign: int) -> DataFrame:
        return sales.select(
            month_start("sale_date").alias("sales_month"),
            lit(sign).alias("count_change"),
            (sign * col("total_revenue")).alias("revenue_change"),
        )

    removed = ledger.join(
        get_corrected_invoices(latest_corrections), "invoice_id", "left_semi"
    )
    deltas = to_deltas(removed, -1).union(
        to_deltas(get_replacement_rows(latest_corrections), 1)
    )
    count, revenue, count_change, revenue_change = (
        zeroifnull(F.sum(name))
        for name in ("count_before", "revenue_before", "count_change", "revenue_change")
    )
    restated = (
        monthly_totals_table(warehouse)
        .read()
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("sales_month")
        .agg(
            count.alias("count_before"),
            (count + count_change).alias("count_after"),
            revenue.alias("revenue_before"),
            (revenue + revenue_change).alias("revenue_after"),
        )
        .where(greatest("count_before", "count_after") > 0)
    )
    monthly_totals_table(warehouse).replace(restated)
