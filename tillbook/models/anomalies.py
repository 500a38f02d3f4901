"""Anomaly detection for daily branch revenue, payment mix and ratings."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    col,
    concat_ws,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    regr_slope,
    sinh,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.exact import ratio
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sizing import broadcast_if_small
from tillbook.operators.totals import filter_dated, totals_by_grains
from tillbook.schema import OUTLET_KEYS

ANOMALY_THRESHOLD = 4.0
MIN_TRADING_DAYS = 28

# Standard deviation floors, so that a very stable branch is not flagged for minor changes.
_MIN_RELATIVE_STDDEV = 0.06
_MIN_RATING_STDDEV = 0.5

# A branch's standard deviation is estimated from the range covering this fraction of its days.
# Outliers fall outside it, while events as frequent as a weekly bulk order count as normal.
_INLIER_FRACTION = 0.9
_INLIER_Z_SCORE = NormalDist().inv_cdf((1 + _INLIER_FRACTION) / 2)


def unusual_branch_days(
    sales: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    min_days: int = MIN_TRADING_DAYS,
) -> DataFrame:
    """Return trading days whose revenue, payment mix or ratings are far from the branch baseline.

    Each metric gets a z-score. ``reasons`` lists those that reach ``threshold`` and ``severity`` is
    the highest of them; baseline values are included alongside the observed ones. Branches with
    fewer than ``min_days`` trading days have no baseline yet and are excluded.
    A null branch or city forms its own group; only undated sales are dropped before aggregation.
    """
    scored = _with_rating_score(_with_revenue_score(_aggregate_branch_days(sales)))
    revenue_score = col("revenue_score")
    rating_score = col("rating_score")
    scores = {
        "high_revenue": revenue_score,
        "low_revenue": -revenue_score,
        "payment_mix": col("payment_score"),
        "high_ratings": rating_score,
        "low_ratings": -rating_score,
    }
    reasons = concat_ws(
        ",", *(when(s >= threshold, name) for name, s in scores.items())
    )
    return (
        scored.withColumns({"reasons": reasons, "severity": greatest(*scores.values())})
        .where((col("trading_days") >= min_days) & (col("severity") >= threshold))
        .select(
            *OUTLET_KEYS,
            "sale_date",
            "reasons",
            "severity",
            "transaction_count",
            "day_revenue",
            "usual_revenue",
            revenue_score,
            "overused_payment_method",
            "payment_score",
            "avg_rating",
            "usual_rating",
            rating_score,
        )
    )


def _aggregate_branch_days(sales: DataFrame) -> DataFrame:
    """Aggregate by branch and trading day, adding the payment score and other branches' volume.

    Totals by day and payment method are repartitioned by branch and sorted once. All window
    functions here and downstream reuse that partitioning and sort order.
    """
    sales = filter_dated(sales)
    payment_mix, network_totals = _compute_baselines(sales)
    count = col("sales")
    rating = col("rating").cast("double")
    payment_totals = sales.groupBy(*OUTLET_KEYS, "sale_date", "payment_method").agg(
        F.count("*").alias("sales"),
        F.sum("total_revenue").alias("day_revenue"),
        F.count(rating).alias("rated_count"),
        F.sum(rating).alias("rating_sum"),
        F.sum(rating * rating).alias("rating_squares"),
    )
    expected = col("usual_share") * F.sum(count).over(
        Window.partitionBy(*OUTLET_KEYS, "sale_date")
    )
    sum_columns = (
        "day_revenue",
        "rated_count",
        "rating_sum",
        "rating_squares",
        "surprise",
    )
    branch_days = (
        null_safe_join(payment_totals, payment_mix, [*OUTLET_KEYS, "payment_method"])
        .repartition(*OUTLET_KEYS)
        .withColumn("surprise", 2 * count * log(count / expected))
        .groupBy(*OUTLET_KEYS, "sale_date")
        .agg(
            F.sum(count).alias("transaction_count"),
            *(F.sum(name).alias(name) for name in sum_columns),
            *(F.max(name).alias(name) for name in ("methods", "usual_basket")),
            F.max(struct("surprise", "payment_method")).alias("most_surprising"),
        )
    )
    return branch_days.join(network_totals, "sale_date").withColumns(
        {
            "overused_payment_method": col("most_surprising.payment_method"),
            "payment_score": _chi_square_to_z_score(
                col("surprise"), col("methods") - 1
            ),
            "trade_elsewhere": log1p(col("network_sales") - col("transaction_count")),
        }
    )


def _compute_baselines(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each branch's payment mix and mean basket value, and daily network transactions."""
    count = col("transaction_count")
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    grains = [(*OUTLET_KEYS, "payment_method"), ("sale_date",)]
    totals = totals_by_grains(sales, grains, ["transaction_count", "total_revenue"])
    by_method, by_day = totals.values()
    payment_mix = by_method.select(
        *OUTLET_KEYS,
        "payment_method",
        (count / F.sum(count).over(outlet_window)).alias("usual_share"),
        F.count("*").over(outlet_window).alias("methods"),
        ratio(
            F.sum("total_revenue").over(outlet_window), F.sum(count).over(outlet_window)
        ).alias("usual_basket"),
    )
    network_totals = by_day.select("sale_date", count.alias("network_sales"))
    return broadcast_if_small(payment_mix), broadcast_if_small(network_totals)


def _chi_square_to_z_score(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-square statistic to a z-score using the Wilson-Hilferty approximation."""
    variance = ratio(lit(2), 9 * degrees_of_freedom)
    return (cbrt(ratio(statistic, degrees_of_freedom)) - 1 + variance) / sqrt(variance)


def _with_revenue_score(branch_days: DataFrame) -> DataFrame:
    """Score daily revenue against the branch's expected revenue, given other branches' volume.

    This controls for weekdays, seasonality and holidays at once. Revenue is transformed with the
    inverse hyperbolic sine, which is logarithmic for large amounts but smooth through zero, so
    one ordinary return on a low-volume day is not flagged.
    """
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    revenue_scale = greatest(col("usual_basket") / 2, lit(0.01))
    asinh_revenue = col("size")
    log_other_volume = col("trade_elsewhere")
    slope = zeroifnull(regr_slope(asinh_revenue, log_other_volume).over(outlet_window))
    inlier_bound = percentile(
        F.abs(asinh_revenue - col("usual")), _INLIER_FRACTION
    ).over(outlet_window)
    stddev = greatest(inlier_bound / _INLIER_Z_SCORE, lit(_MIN_RELATIVE_STDDEV))
    return (
        branch_days.withColumn("size", asinh(ratio("day_revenue", revenue_scale)))
        .withColumns(
            {
                "pull": slope * log_other_volume,
                "trading_days": F.count("*").over(outlet_window),
            }
        )
        .withColumn(
            "usual",
            col("pull")
            + percentile(asinh_revenue - col("pull"), 0.5).over(outlet_window),
        )
        .withColumn("usual_revenue", revenue_scale * sinh("usual"))
        .withColumn("revenue_score", ratio(asinh_revenue - col("usual"), stddev))
    )


def _with_rating_score(branch_days: DataFrame) -> DataFrame:
    """Score the daily mean rating against the branch mean, accounting for the day's sample size."""
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    rating_count = F.sum("rated_count").over(outlet_window)
    branch_mean = ratio(F.sum("rating_sum").over(outlet_window), rating_count)
    variance = (
        ratio(F.sum("rating_squares").over(outlet_window), rating_count)
        - branch_mean * branch_mean
    )
    std_error = sqrt(
        ratio(greatest(variance, lit(_MIN_RATING_STDDEV**2)), "rated_count")
    )
    daily_mean = ratio("rating_sum", "rated_count")
    return branch_days.withColumns(
        {
            "avg_rating": daily_mean,
            "usual_rating": branch_mean,
            "rating_score": ratio(daily_mean - branch_mean, std_error),
        }
    )
