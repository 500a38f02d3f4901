"""Pre-aggregated summary tables that serve queries without rescanning transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from tillbook.operators.totals import totals_by
from tillbook.reports.estimates import (
    distinct_invoices_by_period,
    monthly_invoice_sketches,
)
from tillbook.schema import DATE, SERIES_KEYS, TEXT, TOTAL, LONG, build_schema
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

MONTHLY_SUMMARY = build_schema(
    branch=TEXT,
    city=TEXT,
    category=TEXT,
    sales_month=DATE,
    transaction_count=LONG,
    rated_count=LONG,
    total_units=TOTAL,
    unit_price_sum=TOTAL,
    rating_sum=TOTAL,
    total_revenue=TOTAL,
    total_profit=TOTAL,
)
INVOICE_SKETCHES = build_schema(sales_month=DATE, row_count=LONG, invoices=BinaryType())


def monthly_summary_table(warehouse: Warehouse) -> Table:
    """Return the table of totals by branch, city, category and month.

    Reports that need no other grouping key can use this table instead of the sales table.
    """
    return warehouse.table("monthly_summary", MONTHLY_SUMMARY)


def invoice_sketches_table(warehouse: Warehouse) -> Table:
    """Return the table of monthly row counts and invoice ID cardinality sketches."""
    return warehouse.table("invoice_sketches", INVOICE_SKETCHES)


def store_monthly_summary(sales_df: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the monthly summary table from ``sales_df`` and return it."""
    table = monthly_summary_table(warehouse)
    table.replace(totals_by(sales_df, *SERIES_KEYS, "sales_month"))
    return table


def store_invoice_sketches(sales_df: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the invoice sketches table from ``sales_df`` and return it."""
    table = invoice_sketches_table(warehouse)
    table.replace(monthly_invoice_sketches(sales_df))
    return table


def distinct_invoices(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct invoices per month, per year and overall from the stored sketches."""
    return distinct_invoices_by_period(invoice_sketches_table(warehouse).read())
