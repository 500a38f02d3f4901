"""Exact order statistics of basket value within a category.

Categories are skewed (one may hold a third of all sales), so none is sorted in a single task.
Rows are first counted by value, and ranks are derived from running totals over value ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, when

from tillbook.functions.bands import MIN_SAMPLE_SIZE
from tillbook.functions.exact import ratio
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.sizing import broadcast_if_small
from tillbook.operators.totals import filter_rated


def revenue_quartiles(sales: DataFrame) -> DataFrame:
    """Compute each category's lower and upper revenue quartiles by the nearest-rank method."""
    value_counts = sales.groupBy("category", "total_revenue").agg(
        F.count("*").alias("sales")
    )
    cumulative = with_running_totals(
        value_counts, ["category"], ["total_revenue"], rows=col("sales")
    )

    def quartile(n: int) -> Column:
        reaches_quartile = 4 * col("rows_so_far") >= n * col("rows_overall")
        return F.min(when(reaches_quartile, col("total_revenue")))

    return cumulative.groupBy("category").agg(
        quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile")
    )


def basket_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return sales more than ``iqr_multiplier`` IQRs outside their category's revenue quartiles."""
    lower = col("lower_quartile")
    upper = col("upper_quartile")
    fence_offset = iqr_multiplier * (upper - lower)
    fences = revenue_quartiles(sales).withColumns(
        {"low_fence": lower - fence_offset, "high_fence": upper + fence_offset}
    )
    revenue = col("total_revenue")
    side = when(revenue > col("high_fence"), "high").when(
        revenue < col("low_fence"), "low"
    )
    joined = null_safe_join(sales, broadcast_if_small(fences), ["category"])
    return joined.select(
        "invoice_id",
        "branch",
        "category",
        "sale_date",
        revenue,
        lower,
        upper,
        side.alias("side"),
    ).where(col("side").isNotNull())


def rating_spend_correlation(
    sales: DataFrame, min_ratings: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of rating and basket value per category.

    Values and ranks are centered on their category's mean before they are multiplied, which
    keeps the sums numerically stable and makes them exactly zero for a constant value.
    """
    scores = broadcast_if_small(_rating_scores(sales))
    score_cols = ("rating_value", "rating_rank")
    by_revenue = (
        null_safe_join(filter_rated(sales), scores, ["category", "rating"])
        .groupBy("category", "total_revenue")
        .agg(
            F.count("*").alias("sales"),
            *(F.sum(name).alias(name) for name in score_cols),
            *(
                F.sum(col(name) * col(name)).alias(f"{name}_squared")
                for name in score_cols
            ),
        )
    )
    sale_count = col("sales")
    revenue = col("total_revenue")
    cumulative = with_running_totals(
        by_revenue,
        ["category"],
        ["total_revenue"],
        rows=sale_count,
        spend=revenue * sale_count,
    )
    row_count = col("rows_overall")

    def correlation(rating_col: str, spend_score: Column) -> Column:
        sum_of_products = F.sum(col(rating_col) * spend_score)
        denominator_sq = F.sum(f"{rating_col}_squared") * F.sum(
            sale_count * spend_score * spend_score
        )
        clamped = greatest(
            lit(-1.0), least(lit(1.0), ratio(sum_of_products, sqrt(denominator_sq)))
        )
        return when(denominator_sq > 0, clamped)

    spend_value = _deviation_from_mean(revenue, col("spend_overall"), row_count)
    spend_rank = _centered_rank(sale_count, col("rows_so_far"), row_count)
    correlations = cumulative.groupBy("category").agg(
        F.sum(sale_count).alias("rated_count"),
        correlation("rating_value", spend_value).alias("pearson_r"),
        correlation("rating_rank", spend_rank).alias("spearman_r"),
    )
    return correlations.where(col("rated_count") >= min_ratings)


def _rating_scores(sales: DataFrame) -> DataFrame:
    """Return the mean-centered value and rank of each rating within its category.

    The rating type has low enough cardinality for a plain window function.
    """
    category_window = Window.partitionBy("category")
    count, rating = col("sales"), col("rating")
    row_count = F.sum(count).over(category_window)
    rating_counts = (
        filter_rated(sales)
        .groupBy("category", "rating")
        .agg(F.count("*").alias("sales"))
    )
    running_count = F.sum(count).over(category_window.orderBy(rating))
    return rating_counts.select(
        "category",
        rating,
        _deviation_from_mean(
            rating, F.sum(rating * count).over(category_window), row_count
        ).alias("rating_value"),
        _centered_rank(count, running_count, row_count).alias("rating_rank"),
    )


def _deviation_from_mean(value: Column, total: Column, row_count: Column) -> Column:
    return ratio(value * row_count - total, row_count)


def _centered_rank(
    tie_count: Column, running_count: Column, row_count: Column
) -> Column:
    """Return the mean rank of tied rows ending at ``running_count``, minus the overall mean rank."""
    return (2 * running_count - tie_count - row_count) / 2
