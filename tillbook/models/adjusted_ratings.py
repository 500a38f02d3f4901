"""Branch ratings adjusted for category mix."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from tillbook.functions.bands import MIN_SAMPLE_SIZE
from tillbook.functions.exact import ratio
from tillbook.operators import vectors
from tillbook.operators.joins import null_safe_join
from tillbook.operators.totals import filter_rated, totals_by
from tillbook.schema import OUTLET_KEYS
from tillbook.session import reliable_checkpoint

# Convergence tolerance for each category effect, in rating points.
_TOLERANCE = 1e-12
_MAX_STEPS = 1_000


def mix_adjusted_branch_ratings(
    sales: DataFrame, penalty: float = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return each branch's raw mean rating and adjusted rating (network mean plus branch effect).

    A rating is modelled as a category effect plus a branch effect. Branch effects have an L2
    ``penalty``, which shrinks a branch towards the mean as if it had that many extra average
    ratings. Given the category effects, each branch effect follows from the branch's own totals,
    so only the category effects are solved for and the branch data stays distributed.
    """
    branch_category_totals = reliable_checkpoint(
        totals_by(filter_rated(sales), *OUTLET_KEYS, "category").select(
            *OUTLET_KEYS, "category", "rated_count", "rating_sum"
        )
    )
    category_stats = struct(
        "slot", "rated_count", col("rating_sum").cast("double").alias("rating_sum")
    )
    outlets = reliable_checkpoint(
        null_safe_join(
            branch_category_totals,
            vectors.index_dimension(branch_category_totals, "category"),
            ["category"],
        )
        .groupBy(*OUTLET_KEYS)
        .agg(
            F.sum("rated_count").alias("rated_count"),
            F.sum("rating_sum").alias("rating_sum"),
            sort_array(collect_list(category_stats)).alias("categories"),
        )
    )
    penalized_count = col("rated_count") + float(penalty)
    category_effects = _fit_category_effects(outlets, penalized_count)
    network_mean = outlets.agg(
        ratio(F.sum("rating_sum"), F.sum("rated_count"))
    ).scalar()
    branch_effect = (
        col("rating_sum") - _expected_rating_sum(category_effects)
    ) / penalized_count
    return outlets.select(
        *OUTLET_KEYS,
        "rated_count",
        ratio("rating_sum", "rated_count").alias("avg_rating"),
        (network_mean + branch_effect).alias("adjusted_rating"),
    )


def _expected_rating_sum(category_effects: np.ndarray) -> Column:
    """Return the rating sum expected from a branch's category mix alone."""
    effects = vectors.array_literal(category_effects)
    return aggregate(
        "categories", lit(0.0), lambda acc, x: acc + x.rated_count * effects[x.slot]
    )


def _fit_category_effects(outlets: DataFrame, penalized_count: Column) -> np.ndarray:
    """Solve for the category effects that make each category's residuals sum to zero."""
    count = col("cell.rated_count")

    def sum_by_category(branch_effect: Column, *values: Column) -> np.ndarray:
        exploded = outlets.withColumn("effect", branch_effect).withColumn(
            "cell", explode("categories")
        )
        sums = (
            exploded.groupBy("cell.slot")
            .agg(*(F.sum(value) for value in values))
            .collect()
        )
        return np.array(sorted(sums), dtype=float).reshape(-1, len(values) + 1).T[1:]

    def matvec(category_effects: np.ndarray) -> np.ndarray:
        category_effect = vectors.array_literal(category_effects)[col("cell.slot")]
        return sum_by_category(
            _expected_rating_sum(category_effects) / penalized_count,
            count * (category_effect - col("effect")),
        )[0]

    rhs, diagonal = sum_by_category(
        col("rating_sum") / penalized_count,
        col("cell.rating_sum") - count * col("effect"),
        count * (1 - count / penalized_count),
    )
    return (
        _solve_conjugate_gradient(matvec, rhs, diagonal)
        if len(diagonal)
        else np.zeros(1)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with one Spark aggregation (``matvec``) per iteration."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = residual / diagonal
    rho = residual @ direction
    for _ in range(_MAX_STEPS):
        if np.abs(residual / diagonal).max() <= _TOLERANCE:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    raise RuntimeError(f"the category levels did not settle in {_MAX_STEPS} steps")
