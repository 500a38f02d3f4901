"""Least-squares regressions, each solved from sufficient statistics computed in a single pass."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    least,
    lit,
    log,
    struct,
    var_pop,
    when,
)

from tillbook.functions.bands import EVENING_START_HOUR, MIN_SAMPLE_SIZE
from tillbook.functions.dates import is_weekend
from tillbook.functions.exact import ratio
from tillbook.operators.totals import filter_dated, filter_rated, filter_timed
from tillbook.schema import OUTLET_KEYS

SPEND_TERMS = ("rating", "weekend", "evening")

# Terms are treated as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def price_elasticity(sales: DataFrame, min_rows: int = MIN_SAMPLE_SIZE) -> DataFrame:
    """Regress log quantity on log price for each category; the slope is the elasticity.

    Returns and free items are excluded because their logarithm is undefined. Coefficients are null
    for a category with a constant price, and ``r_squared`` is null if price or quantity is constant.
    """
    valid_sales = sales.where((col("unit_price") > 0) & (col("quantity") > 0))
    x, y = log("unit_price"), log("quantity")
    moments = valid_sales.groupBy("category").agg(
        count("*").alias("row_count"),
        (F.min("unit_price") < F.max("unit_price")).alias("prices_vary"),
        (F.min("quantity") < F.max("quantity")).alias("quantities_vary"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop(x).alias("xx"),
        var_pop(y).alias("yy"),
        covar_pop(x, y).alias("xy"),
    )
    both_vary = col("prices_vary") & col("quantities_vary")
    slope = when(both_vary, ratio("xy", "xx")).when(col("prices_vary"), 0.0)
    r_squared = least(ratio("xy", "xx") * ratio("xy", "yy"), lit(1.0))
    return moments.where(col("row_count") >= min_rows).select(
        "category",
        "row_count",
        slope.alias("elasticity"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        when(both_vary, r_squared).alias("r_squared"),
    )


def spend_driver_regression(sales: DataFrame) -> DataFrame:
    """Regress basket value on rating, weekend and evening, with branch-category fixed effects.

    Fitting an intercept per branch and category is equivalent to demeaning all values within
    their group. That leaves three normal equations regardless of the number of groups. The
    coefficients are null when the terms are collinear.
    """
    variables = (*SPEND_TERMS, "revenue")
    observations = filter_timed(filter_rated(filter_dated(sales))).select(
        *OUTLET_KEYS,
        "category",
        col("rating").cast("decimal(8,1)"),
        is_weekend("sale_date").cast("tinyint").alias("weekend"),
        (col("hour") >= EVENING_START_HOUR).cast("tinyint").alias("evening"),
        col("total_revenue").alias("revenue"),
    )
    pairs = [
        (a, b) for a, b in combinations_with_replacement(variables, 2) if a != "revenue"
    ]
    group_sums = observations.groupBy(*OUTLET_KEYS, "category").agg(
        count("*").cast("decimal(15,0)").alias("n"),
        *(F.sum(name).cast("decimal(32,4)").alias(name) for name in variables),
        *(F.sum(col(a) * col(b)).alias(f"{a}_{b}") for a, b in pairs),
    )
    # Subtract as decimals so that a term that is constant within a group gives exactly zero.
    scatter_exprs = {
        (a, b): F.sum(ratio(col("n") * col(f"{a}_{b}") - col(a) * col(b), "n"))
        for a, b in pairs
    }
    row_count, *sums = group_sums.agg(F.sum("n"), *scatter_exprs.values()).first()
    scatter = {frozenset(pair): value or 0.0 for pair, value in zip(pairs, sums)}
    equations = np.array(
        [[scatter[frozenset((a, b))] for b in variables] for a in SPEND_TERMS]
    )

    coefficients = [
        struct(lit(term).alias("term"), lit(value).cast("double").alias("coefficient"))
        for term, value in zip(
            SPEND_TERMS, _solve_normal_equations(equations[:, :-1], equations[:, -1])
        )
    ]
    return sales.sparkSession.range(1).select(
        inline(array(*coefficients)),
        lit(int(row_count or 0)).cast("bigint").alias("row_count"),
    )


def _solve_normal_equations(
    scatter_matrix: np.ndarray, rhs: np.ndarray
) -> list[float | None]:
    scale = np.sqrt(np.diag(scatter_matrix))
    if scale.all():
        correlation = scatter_matrix / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > _COLLINEARITY_TOLERANCE:
            return (np.linalg.solve(correlation, rhs / scale) / scale).tolist()
    return [None] * len(scale)
