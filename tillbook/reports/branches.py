"""Detailed branch reports for the operations team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dayofweek,
    desc,
    explode,
    lit,
    max_by,
    nth_value,
    when,
)

from tillbook.functions.bands import MIN_HIGH_RATING, MIN_MEDIUM_RATING, MIN_SAMPLE_SIZE
from tillbook.functions.dates import weekday_name
from tillbook.functions.exact import change_pct, ratio, rounded_ratio
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import rank_by, with_running_totals
from tillbook.operators.totals import (
    filter_dated,
    filter_rated,
    filter_timed,
    totals_by,
)
from tillbook.reports.core import find_below_average_branches
from tillbook.schema import OUTLET_KEYS
from tillbook.session import reliable_checkpoint


def payment_mix_by_branch(sales: DataFrame) -> DataFrame:
    """Return each payment method's share of transactions per branch and across the network."""
    count = col("transaction_count")
    outlet_method_totals = reliable_checkpoint(
        totals_by(sales, *OUTLET_KEYS, "payment_method").select(
            *OUTLET_KEYS, "payment_method", count, "total_revenue"
        )
    )
    method_totals = outlet_method_totals.groupBy("payment_method").agg(
        F.sum(count).alias("transaction_count")
    )
    network_share = ratio(100 * count, F.sum(count).over(Window.partitionBy()))
    network_mix = method_totals.select(
        "payment_method", network_share.alias("pct_of_network")
    )
    branch_share = ratio(
        100 * count, F.sum(count).over(Window.partitionBy(*OUTLET_KEYS))
    )
    return null_safe_join(outlet_method_totals, network_mix, ["payment_method"]).select(
        *OUTLET_KEYS,
        "payment_method",
        count,
        branch_share.alias("pct_of_branch"),
        "pct_of_network",
        ratio("total_revenue", count).alias("avg_transaction_value"),
    )


def all_branches_below_average(sales: DataFrame) -> DataFrame:
    """Return all branches below the network's average revenue, ranked by ascending revenue."""
    outlet_totals = reliable_checkpoint(
        totals_by(sales, *OUTLET_KEYS).select(
            *OUTLET_KEYS,
            "total_revenue",
            "transaction_count",
            rounded_ratio("rating_sum", "rated_count").alias("avg_rating"),
        )
    )
    ranked = with_running_totals(
        find_below_average_branches(outlet_totals),
        [],
        ["total_revenue", *OUTLET_KEYS],
        outlets=lit(1),
    )
    return ranked.select(
        *OUTLET_KEYS,
        "total_revenue",
        "revenue_gap_vs_avg",
        F.min("outlets_so_far")
        .over(Window.partitionBy("total_revenue"))
        .alias("gap_rank"),
        "transaction_count",
        "avg_rating",
    )


def rating_leaders_and_laggards(
    sales: DataFrame, top: int = 10, min_ratings: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return each year's highest and lowest rated branches, with the year's overall mean rating."""
    keys = ("sales_year", *OUTLET_KEYS)
    yearly = reliable_checkpoint(
        totals_by(filter_rated(filter_dated(sales)), *keys).select(
            *keys, "rated_count", "rating_sum"
        )
    )
    network_ratings = yearly.groupBy("sales_year").agg(
        ratio(F.sum("rating_sum"), F.sum("rated_count")).alias("network_avg_rating")
    )

    # Use 20 decimal places to distinguish means that would be equal as doubles.
    precise_mean = col("rating_sum").cast("decimal(38,20)") / col("rated_count")
    candidates = (
        yearly.where(col("rated_count") >= min_ratings)
        .withColumn("side", explode(lit(["leader", "laggard"])))
        .withColumn(
            "score",
            when(col("side") == "leader", -precise_mean).otherwise(precise_mean),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("sales_year", "side").orderBy("score", *OUTLET_KEYS)
    )
    top_ranked = candidates.withColumn("place", row_number).where(col("place") <= top)
    return top_ranked.join(network_ratings, "sales_year").select(
        "sales_year",
        "side",
        col("place").cast("bigint").alias("position"),
        *OUTLET_KEYS,
        "rated_count",
        ratio("rating_sum", "rated_count").alias("avg_rating"),
        "network_avg_rating",
    )


def best_branch_in_multi_branch_city(sales: DataFrame) -> DataFrame:
    """Return each multi-branch city's most profitable branch and its lead, including ties."""
    valid_sales = sales.where(
        col("branch").isNotNull()
        & col("city").isNotNull()
        & col("profit_margin").isNotNull()
    )
    profit = col("total_profit")
    city_window = (
        Window.partitionBy("city")
        .orderBy(profit.desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    branch_profits = totals_by(valid_sales, *OUTLET_KEYS).select(
        "city",
        "branch",
        F.count("*").over(city_window).alias("branch_count"),
        profit,
        (profit - nth_value(profit, 2).over(city_window)).alias("lead_over_next"),
        F.sum(profit).over(city_window).alias("city_profit"),
        (profit == F.max(profit).over(city_window)).alias("is_best"),
    )
    return branch_profits.where(col("is_best") & (col("branch_count") >= 2)).drop(
        "is_best"
    )


def satisfaction_spend_uplift(sales: DataFrame) -> DataFrame:
    """Compare mean spend on high- and low-rated sales per branch. Unrated sales are ignored."""
    is_low_rated = col("rating") < MIN_MEDIUM_RATING
    is_high_rated = col("rating") >= MIN_HIGH_RATING
    outlet_totals = sales.groupBy(*OUTLET_KEYS).agg(
        count_if(is_low_rated).alias("low_count"),
        count_if(is_high_rated).alias("high_count"),
        F.sum(when(is_low_rated, col("total_revenue"))).alias("low_revenue"),
        F.sum(when(is_high_rated, col("total_revenue"))).alias("high_revenue"),
    )
    uplift = change_pct(
        col("high_revenue") * col("low_count"), col("low_revenue") * col("high_count")
    )
    return outlet_totals.select(
        *OUTLET_KEYS,
        "low_count",
        "high_count",
        ratio("low_revenue", "low_count").alias("avg_low_basket"),
        ratio("high_revenue", "high_count").alias("avg_high_basket"),
        uplift.alias("uplift_pct"),
    )


def top_categories_per_branch(sales: DataFrame, top: int = 3) -> DataFrame:
    """Return each branch's top categories by units sold; ties can yield more than ``top`` rows."""
    ranked = totals_by(sales, *OUTLET_KEYS, "category").select(
        *OUTLET_KEYS,
        "category",
        rank_by(desc("total_units"), *OUTLET_KEYS).alias("units_rank"),
        col("total_units").alias("total_units_sold"),
        "total_revenue",
    )
    return ranked.where(col("units_rank") <= top)


def branch_peak_hours(sales: DataFrame) -> DataFrame:
    """Return the peak hour for each branch and weekday, breaking ties by earliest hour.

    Grouping sets produce the hourly counts and the trading dates in one pass. Each output row
    then aggregates at most 24 hourly rows plus one row per date.
    """
    keys = [*OUTLET_KEYS, "weekday"]
    hour_and_date_counts = (
        filter_timed(filter_dated(sales))
        .withColumn("weekday", dayofweek("sale_date"))
        .groupingSets(
            [[*keys, "hour"], [*keys, "sale_date"]], *keys, "hour", "sale_date"
        )
        .agg(F.count("*").alias("sales"))
    )

    def when_hourly(value: Column) -> Column:
        return when(col("hour").isNotNull(), value)

    weekday_stats = hour_and_date_counts.groupBy(*keys).agg(
        F.sum(when_hourly(col("sales"))).alias("transaction_count"),
        max_by("hour", col("sales") * 24 - col("hour")).alias("peak_hour"),
        F.max(when_hourly(col("sales"))).alias("peak_count"),
        F.count("sale_date").alias("trading_days"),
    )
    return weekday_stats.select(
        *OUTLET_KEYS,
        weekday_name("weekday").alias("day_of_week"),
        "transaction_count",
        "peak_hour",
        "peak_count",
        "trading_days",
        ratio("peak_count", "trading_days").alias("peak_per_day"),
    )
