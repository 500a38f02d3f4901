"""Write each branch's replenishment orders and the stock it must count before ordering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from tillbook.reports.inventory import UNCOUNTED, replenishment_orders
from tillbook.schema import DATE, TEXT, TOTAL, LONG, build_schema
from tillbook.session import reliable_checkpoint
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

UNCOUNTED_STOCK = build_schema(
    branch=TEXT, category=TEXT, reorder_point=DoubleType(), status=TEXT
)
ORDER_LINE = build_schema(
    branch=TEXT,
    category=TEXT,
    reorder_point=DoubleType(),
    counted_on=DATE,
    sold_since=TOTAL,
    stock_position=TOTAL,
    order_units=LONG,
    status=TEXT,
)


def orders_table(warehouse: Warehouse) -> Table:
    """Return the table of order quantities per counted branch and category; 0 if stock suffices."""
    return warehouse.table("order_list", ORDER_LINE)


def uncounted_stock_table(warehouse: Warehouse) -> Table:
    """Return the table of branch and category pairs with sales but no valid stock count."""
    return warehouse.table("uncounted_stock", UNCOUNTED_STOCK)


def plan_orders(
    sales_df: DataFrame, stock_counts_df: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild the orders and uncounted stock tables from sales and branch stock counts."""
    orders_df = reliable_checkpoint(replenishment_orders(sales_df, stock_counts_df))
    is_uncounted = col("status") == UNCOUNTED
    orders_table(warehouse).replace(orders_df.where(~is_uncounted))
    uncounted_stock_table(warehouse).replace(orders_df.where(is_uncounted))
