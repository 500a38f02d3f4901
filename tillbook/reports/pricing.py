"""Pricing reports: branch price index and margin leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook.functions.exact import ratio
from tillbook.operators.joins import null_safe_join
from tillbook.operators.totals import filter_dated, totals_by
from tillbook.schema import OUTLET_KEYS

PROFITABLE = "profitable"


def branch_price_index(sales: DataFrame) -> DataFrame:
    """Compute each branch's price index, where 1.05 means 5% more revenue than at network prices.

    Units are valued at the network's average price for their category and month, to control for
    product mix and inflation. Returns and giveaways are excluded.
    """
    price_keys = ("category", "sales_month")
    paid_sales = filter_dated(sales).where(
        (col("unit_price") > 0) & (col("quantity") > 0)
    )
    monthly_totals = totals_by(paid_sales, *OUTLET_KEYS, *price_keys)
    network_price = ratio(F.sum("total_revenue"), F.sum("total_units")).alias(
        "network_price"
    )
    outlet_totals = (
        null_safe_join(
            monthly_totals,
            monthly_totals.groupBy(*price_keys).agg(network_price),
            price_keys,
        )
        .groupBy(*OUTLET_KEYS)
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum(col("total_units") * col("network_price")).alias(
                "revenue_at_network_prices"
            ),
        )
    )
    return outlet_totals.withColumn(
        "price_index", ratio("total_revenue", "revenue_at_network_prices")
    )


def margin_leakage(sales: DataFrame) -> DataFrame:
    """Aggregate sales by category and kind to show the cost of returns, giveaways and loss leaders.

    ``kind`` is the first match among ``return`` (negative quantity), ``refund`` (negative
    price), ``giveaway`` (price 0), ``unknown_margin``, ``below_cost`` and ``profitable``.
    ``pct_of_earnings`` is each kind's profit as a percentage of the profit from the category's
    profitable sales.
    """
    price = col("unit_price")
    margin = col("profit_margin")
    profit = col("total_profit")
    sale_kind = (
        when(col("quantity") < 0, "return")
        .when(price < 0, "refund")
        .when(price == 0, "giveaway")
        .when(margin.isNull(), "unknown_margin")
        .when(margin < 0, "below_cost")
        .otherwise(PROFITABLE)
    )
    baseline_profit = F.sum(when(col("kind") == PROFITABLE, profit)).over(
        Window.partitionBy("category")
    )
    return totals_by(sales.withColumn("kind", sale_kind), "category", "kind").select(
        "category",
        "kind",
        "transaction_count",
        "total_units",
        "total_revenue",
        profit,
        (100 * ratio(profit, baseline_profit)).alias("pct_of_earnings"),
    )
