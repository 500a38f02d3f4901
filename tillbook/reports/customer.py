"""The four customer behaviour reports, rounded and sorted for display.

Each accepts transactions, or pre-aggregated totals at a grain that includes its grouping keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillbook.functions.bands import MIN_SAMPLE_SIZE
from tillbook.functions.exact import round_amount, rounded_ratio
from tillbook.operators.totals import totals_by
from tillbook.schema import OUTLET_KEYS

LOWEST_RATED_LIMIT = 10


def time_of_day_pattern(sales: DataFrame) -> DataFrame:
    """Return transaction count, basket value and rating for morning, afternoon and evening."""
    report = totals_by(sales, "time_of_day").select(
        "time_of_day",
        "transaction_count",
        rounded_ratio("total_revenue", "transaction_count").alias(
            "avg_transaction_value"
        ),
        rounded_ratio("rating_sum", "rated_count").alias("avg_rating"),
    )
    return report.orderBy("time_of_day")


def rating_vs_spend(sales: DataFrame) -> DataFrame:
    """Return mean basket value and size by rating tier, to compare satisfaction with spend."""
    report = totals_by(sales, "rating_tier").select(
        "rating_tier",
        "transaction_count",
        rounded_ratio("total_revenue", "transaction_count").alias(
            "avg_transaction_value"
        ),
        rounded_ratio("total_units", "transaction_count").alias("avg_items_per_basket"),
    )
    return report.orderBy("rating_tier")


def category_by_payment_method(sales: DataFrame) -> DataFrame:
    """Return transactions and revenue by payment method and category, for targeted promotions."""
    report = totals_by(sales, "payment_method", "category").select(
        "payment_method",
        "category",
        "transaction_count",
        round_amount("total_revenue").alias("total_revenue"),
    )
    return report.orderBy("payment_method", desc("total_revenue"), "category")


def lowest_rated_branches(
    sales: DataFrame,
    top: int = LOWEST_RATED_LIMIT,
    min_transactions: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Return the lowest rated branches with at least ``min_transactions`` sales, unrated first."""
    eligible_outlets = totals_by(sales, *OUTLET_KEYS).where(
        col("transaction_count") >= min_transactions
    )
    report = eligible_outlets.select(
        *OUTLET_KEYS,
        "transaction_count",
        rounded_ratio("rating_sum", "rated_count").alias("avg_rating")
    )
    return report.orderBy("avg_rating", *OUTLET_KEYS).limit(top)
