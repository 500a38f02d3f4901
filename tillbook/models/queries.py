"""Query entry points that run each model against a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.exact import cast_decimals_to_double
from tillbook.models import (
    adjusted_ratings,
    anomalies,
    demand_index,
    forecast,
    low_ratings,
    regression,
    segments,
)
from tillbook.sources.inputs import read_ledger

# Predictive models are trained on data before this date and evaluated on the rest.
HOLDOUT_FROM = datetime.date(2023, 1, 1)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return regression.price_elasticity(read_ledger(spark, data_dir))


def spend_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress basket value on rating and on weekend and evening indicators."""
    return regression.spend_driver_regression(read_ledger(spark, data_dir))


def mix_adjusted_branch_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branch ratings adjusted for category mix."""
    return adjusted_ratings.mix_adjusted_branch_ratings(read_ledger(spark, data_dir))


def like_for_like_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly demand index adjusted for branch openings, closures and trading gaps."""
    return demand_index.like_for_like_demand_index(read_ledger(spark, data_dir))


def branch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches into four segments by category mix."""
    return segments.branch_segments(read_ledger(spark, data_dir))


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in which each branch sells less than similar branches."""
    return segments.assortment_recommendations(read_ledger(spark, data_dir))


def unusual_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose revenue, payment mix or ratings are far from the branch baseline."""
    return cast_decimals_to_double(
        anomalies.unusual_branch_days(read_ledger(spark, data_dir))
    )


def branch_demand_forecast(
    spark: SparkSession, data_dir: str, first_month: datetime.date = HOLDOUT_FROM
) -> DataFrame:
    """Return 12 months of forecast and actual units for each branch and category."""
    return cast_decimals_to_double(
        forecast.branch_demand_forecast(read_ledger(spark, data_dir), first_month)
    )


def low_rating_classifier(
    spark: SparkSession, data_dir: str, first_day: datetime.date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability of a low rating for each sale on or after ``first_day``."""
    return low_ratings.low_rating_classifier(read_ledger(spark, data_dir), first_day)
