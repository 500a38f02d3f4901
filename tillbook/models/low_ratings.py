"""Predict the probability of a low rating for each sale, including unrated sales."""

import datetime
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from tillbook.functions.bands import EVENING_START_HOUR, MIN_MEDIUM_RATING
from tillbook.functions.dates import is_weekend
from tillbook.functions.parsing import read_hour
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sizing import broadcast_if_small
from tillbook.operators.totals import filter_rated
from tillbook.session import reliable_checkpoint

CATEGORICAL_COLUMNS = ("branch", "category")

# Prior weight, in ratings, for smoothing target encodings towards the network's low-rating share.
TARGET_ENCODING_PRIOR = 12
MAX_BASKET_SIZE = 12


@dataclass(frozen=True)
class LowRatingModel:
    """A logistic regression on sale time, basket size, and target-encoded branch and category.

    Categorical values are encoded as the log odds of a low rating, so the model has only a few
    weights regardless of the number of branches. Unseen values fall back to the network rate.
    """

    low_share: float
    records: dict[str, DataFrame]
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, sales: DataFrame) -> "LowRatingModel":
        """Fit on the rated sales, grouping identical examples and weighting them by count."""
        context_features = _context_features()
        grouped_sales = reliable_checkpoint(
            filter_rated(sales)
            .withColumns(context_features)
            .withColumn("low", (col("rating") < MIN_MEDIUM_RATING).cast("int"))
            .groupBy(*CATEGORICAL_COLUMNS, *context_features, "low")
            .agg(F.count("*").alias("sales"))
        )
        low_count_expr = F.sum(col("low") * col("sales"))
        rated_count_expr = F.sum("sales")
        low_count, rated_count = (
            count or 0
            for count in grouped_sales.agg(low_count_expr, rated_count_expr).first()
        )
        low_share = (low_count + 0.5) / (rated_count + 1)
        if low_count in (0, rated_count):
            return cls(low_share, {}, math.log(low_share / (1 - low_share)), [])

        def count_ratings_by(column: str) -> DataFrame:
            aggregates = [
                low_count_expr.alias(f"{column}_lows"),
                rated_count_expr.alias(f"{column}_ratings"),
            ]
            return broadcast_if_small(grouped_sales.groupBy(column).agg(*aggregates))

        rating_history = {
            column: count_ratings_by(column) for column in CATEGORICAL_COLUMNS
        }
        # Use leave-one-out encoding to avoid target leakage. Including a sale's own rating would
        # make the encodings look more predictive than they are on unseen sales.
        features = _build_features(low_share, own_lows=col("low"), own_ratings=lit(1))
        training = _with_rating_history(grouped_sales, rating_history).select(
            array_to_vector(array(*features)).alias("features"), "low", "sales"
        )
        model = LogisticRegression(
            labelCol="low", weightCol="sales", regParam=1e-4
        ).fit(training)
        return cls(
            low_share,
            rating_history,
            model.intercept,
            model.coefficients.toArray().tolist(),
        )

    def score(self, sales: DataFrame) -> DataFrame:
        """Add ``low_probability``, which does not depend on the input's ratings or row counts."""
        features = _build_features(self.low_share, own_lows=lit(0), own_ratings=lit(0))
        log_odds = sum(
            (w * f for w, f in zip(self.weights, features)), lit(self.intercept)
        )
        enriched = _with_rating_history(sales, self.records).withColumns(
            _context_features()
        )
        return enriched.select(
            *sales.columns, (1 / (1 + exp(-log_odds))).alias("low_probability")
        )


def low_rating_classifier(sales: DataFrame, first_day: datetime.date) -> DataFrame:
    """Score sales on or after ``first_day`` with a model trained only on earlier sales."""
    model = LowRatingModel.fit(sales.where(col("sale_date") < first_day))
    return model.score(sales.where(col("sale_date") >= first_day)).select(
        "invoice_id", "branch", "category", "sale_date", "rating", "low_probability"
    )


def _context_features() -> dict[str, Column]:
    is_evening = read_hour("sale_time") >= EVENING_START_HOUR
    basket_size = least(greatest(F.round("quantity"), lit(0)), lit(MAX_BASKET_SIZE))
    return {
        "evening": when(is_evening, 1.0).otherwise(0.0),
        "weekend": when(is_weekend("sale_date"), 1.0).otherwise(0.0),
        "items": basket_size.cast("double"),
    }


def _with_rating_history(
    sales: DataFrame, rating_history: dict[str, DataFrame]
) -> DataFrame:
    for column, rating_counts in rating_history.items():
        sales = null_safe_join(sales, rating_counts, [column], "left")
    return sales


def _build_features(
    low_share: float, own_lows: Column, own_ratings: Column
) -> list[Column]:
    def target_encode(column: str) -> Column:
        low_count = (
            zeroifnull(f"{column}_lows") - own_lows + TARGET_ENCODING_PRIOR * low_share
        )
        rated_count = (
            zeroifnull(f"{column}_ratings") - own_ratings + TARGET_ENCODING_PRIOR
        )
        return log(low_count / (rated_count - low_count))

    return [*map(target_encode, CATEGORICAL_COLUMNS), *map(col, _context_features())]
