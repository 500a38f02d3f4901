"""The ten core reports on products, branches and revenue, rounded and sorted for display.

Each accepts transactions, or pre-aggregated totals at a grain that includes its grouping keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from tillbook.functions.dates import month_label, weekday_name
from tillbook.functions.exact import round_amount, rounded_ratio
from tillbook.operators.ranking import rank_by
from tillbook.operators.totals import totals_by
from tillbook.schema import OUTLET_KEYS

TOP_CITIES = 15
INTERVENTION_LIST_SIZE = 15


def top_selling_products(sales: DataFrame) -> DataFrame:
    """Return categories ordered by units sold, net of returns, for stock planning."""
    report = totals_by(sales, "category").select(
        "category",
        col("total_units").alias("total_units_sold"),
        "transaction_count",
        round_amount("total_revenue").alias("total_revenue"),
    )
    return report.orderBy(desc("total_units_sold"), "category")


def highest_revenue_categories(sales: DataFrame) -> DataFrame:
    """Rank categories by unrounded revenue, with unit price averaged over transactions."""
    totals = totals_by(sales, "category").withColumn(
        "rank", rank_by(desc("total_revenue"))
    )
    report = totals.select(
        "category",
        round_amount("total_revenue").alias("total_revenue"),
        rounded_ratio("unit_price_sum", "transaction_count").alias("avg_unit_price"),
        col("rank").alias("revenue_rank"),
    )
    return report.orderBy(desc("total_revenue"), "category")


def compute_branch_metrics(outlet_totals: DataFrame) -> DataFrame:
    """Compute the unsorted ``branch_performance`` rows from totals by branch and city."""
    return outlet_totals.select(
        *OUTLET_KEYS,
        "transaction_count",
        round_amount("total_revenue").alias("total_revenue"),
        round_amount("total_profit").alias("total_profit"),
        rounded_ratio("total_revenue", "transaction_count").alias("avg_basket_value"),
        rounded_ratio("rating_sum", "rated_count").alias("avg_customer_rating"),
    )


def branch_performance(sales: DataFrame) -> DataFrame:
    """Return revenue, profit, basket value and rating per branch, highest revenue first."""
    return compute_branch_metrics(totals_by(sales, *OUTLET_KEYS)).orderBy(
        desc("total_revenue"), *OUTLET_KEYS
    )


def high_revenue_cities(sales: DataFrame, top: int = TOP_CITIES) -> DataFrame:
    """Return the top cities by revenue, with their average revenue per branch."""
    city_totals = (
        totals_by(sales, *OUTLET_KEYS)
        .groupBy("city")
        .agg(
            F.count("branch").alias("branch_count"),
            F.sum("total_revenue").alias("revenue"),
        )
    )
    report = city_totals.select(
        "city",
        "branch_count",
        round_amount("revenue").alias("total_revenue"),
        rounded_ratio("revenue", "branch_count").alias("revenue_per_branch"),
    )
    return report.orderBy(desc("total_revenue"), "city").limit(top)


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return revenue and transactions by month. Undated sales sort first, under a null month."""
    report = totals_by(sales, "sales_month").select(
        month_label("sales_month").alias("sales_month"),
        round_amount("total_revenue").alias("total_revenue"),
        "transaction_count",
        rounded_ratio("total_revenue", "transaction_count").alias(
            "avg_transaction_value"
        ),
    )
    return report.orderBy("sales_month")


def category_profitability(sales: DataFrame) -> DataFrame:
    """Return categories by profit margin. Sales with a null margin add revenue but no profit."""
    report = totals_by(sales, "category").select(
        "category",
        round_amount("total_revenue").alias("total_revenue"),
        round_amount("total_profit").alias("total_profit"),
        rounded_ratio(100 * col("total_profit"), "total_revenue").alias(
            "profit_margin_pct"
        ),
    )
    return report.orderBy(desc("profit_margin_pct"), "category")


def payment_method_trends(sales: DataFrame) -> DataFrame:
    """Return the transaction count, share and mean basket value for each payment method."""
    count = col("transaction_count")
    method_totals = totals_by(sales, "payment_method").withColumn(
        "all_transactions", F.sum(count).over(Window.partitionBy())
    )
    report = method_totals.select(
        "payment_method",
        count,
        rounded_ratio(100 * count, "all_transactions").alias("pct_of_all_transactions"),
        rounded_ratio("total_revenue", count).alias("avg_transaction_value"),
    )
    return report.orderBy(count.desc(), "payment_method")


def day_of_week_pattern(sales: DataFrame) -> DataFrame:
    """Return sales by weekday, from Sunday, for stock and staffing. Undated sales sort first."""
    report = totals_by(sales, "weekday").select(
        "weekday",
        weekday_name("weekday").alias("day_of_week"),
        "transaction_count",
        round_amount("total_revenue").alias("total_revenue"),
        rounded_ratio("total_revenue", "transaction_count").alias(
            "avg_transaction_value"
        ),
    )
    return report.orderBy("weekday").drop("weekday")


def branch_rank_within_city(sales: DataFrame) -> DataFrame:
    """Rank branches within each city by unrounded profit, with nulls last."""
    totals = totals_by(sales, *OUTLET_KEYS).withColumn(
        "rank", rank_by(desc("total_profit"), "city")
    )
    report = totals.select(
        "city",
        "branch",
        round_amount("total_profit").alias("total_profit"),
        col("rank").alias("profit_rank_in_city"),
    )
    return report.orderBy("city", "profit_rank_in_city", "branch")


def find_below_average_branches(outlet_totals: DataFrame) -> DataFrame:
    """Return below-average branches with ``network_avg_revenue`` and ``revenue_gap_vs_avg``.

    The average uses the rounded revenues that ``branch_performance`` publishes. The comparison
    cross-multiplies, so division error cannot misclassify a branch exactly at the average.
    """
    rounded_totals = outlet_totals.withColumn(
        "total_revenue", round_amount("total_revenue")
    )
    network_totals = rounded_totals.agg(
        struct(F.sum("total_revenue").alias("revenue"), F.count("*").alias("outlets"))
    )
    network_revenue = col("network.revenue")
    outlet_count = col("network.outlets")
    scaled_gap = col("total_revenue") * outlet_count - network_revenue
    return (
        rounded_totals.withColumn("network", network_totals.scalar())
        .where(scaled_gap < 0)
        .withColumn("network_avg_revenue", rounded_ratio(network_revenue, outlet_count))
        .withColumn("revenue_gap_vs_avg", rounded_ratio(scaled_gap, outlet_count))
        .drop("network")
    )


def underperforming_branches(
    sales: DataFrame, top: int = INTERVENTION_LIST_SIZE
) -> DataFrame:
    """Return the branches furthest below the network's average revenue, for intervention."""
    report = find_below_average_branches(totals_by(sales, *OUTLET_KEYS)).select(
        *OUTLET_KEYS, "total_revenue", "network_avg_revenue", "revenue_gap_vs_avg"
    )
    return report.orderBy("revenue_gap_vs_avg", *OUTLET_KEYS).limit(top)
