"""A monthly demand index adjusted for branch openings, closures and trading gaps."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    transform,
)

from tillbook.functions.dates import month_label
from tillbook.operators import vectors
from tillbook.operators.totals import filter_dated, totals_by
from tillbook.schema import OUTLET_KEYS
from tillbook.session import reliable_checkpoint

# Newton's method converges quadratically, so iterating past a step this small adds no precision.
_STEP_TOLERANCE = 1e-7
_MAX_STEPS = 500


def like_for_like_demand_index(sales: DataFrame) -> DataFrame:
    """Return monthly transactions, active branch counts and a demand index with a mean of 1.

    A branch's transactions in an active month are modelled as a branch level times a month
    factor, fitted to reproduce every branch total and every month total.
    Branch-months without sales carry no information about demand and are excluded.
    """
    branch_months = reliable_checkpoint(
        totals_by(filter_dated(sales), *OUTLET_KEYS, "sales_month").select(
            *OUTLET_KEYS, "sales_month", "transaction_count"
        )
    )
    branch_months = branch_months.join(
        vectors.index_dimension(branch_months, "sales_month"), "sales_month"
    )
    monthly_totals = reliable_checkpoint(
        branch_months.groupBy("slot", "sales_month").agg(
            F.sum("transaction_count").alias("transaction_count"),
            count("*").alias("active_branches"),
        )
    )
    # Group branches with the same active months, since the fit only needs their combined total.
    activity_patterns = reliable_checkpoint(
        branch_months.groupBy(*OUTLET_KEYS)
        .agg(
            sort_array(collect_list("slot")).alias("open_months"),
            F.sum("transaction_count").alias("transactions"),
        )
        .groupBy("open_months")
        .agg(F.sum("transactions").alias("transactions"))
    )
    counts = np.array(
        [row.transaction_count for row in sorted(monthly_totals.collect())], dtype=float
    )
    factors = (
        _fit_month_factors(activity_patterns, counts) if len(counts) else np.ones(1)
    )
    return monthly_totals.select(
        month_label("sales_month").alias("sales_month"),
        "transaction_count",
        "active_branches",
        vectors.array_literal(factors / factors.mean())[col("slot")].alias(
            "demand_index"
        ),
    )


def _fit_month_factors(activity_patterns: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Fit the month factors in log space using Newton's method.

    Iterative proportional fitting would take thousands of passes when few branches link early
    and late months, whereas Newton's method takes only a few. Step lengths are damped
    logarithmically to prevent overshooting.
    """
    log_factors = np.log(counts)
    scale = np.sqrt(counts)
    for _ in range(_MAX_STEPS):
        overlap = _month_overlap_matrix(
            activity_patterns, np.exp(log_factors - log_factors.max())
        )
        expected = overlap.sum(axis=1)
        hessian = (np.diag(expected) - overlap) / np.outer(scale, scale)
        step = (
            np.linalg.lstsq(hessian, (counts - expected) / scale, rcond=1e-13)[0]
            / scale
        )
        step_length = np.ptp(step)
        if step_length < _STEP_TOLERANCE:
            return np.exp(log_factors + step - log_factors.max())
        log_factors = log_factors + step * np.log1p(step_length) / step_length
    raise RuntimeError(f"the demand index did not settle in {_MAX_STEPS} steps")


def _month_overlap_matrix(
    activity_patterns: DataFrame, factors: np.ndarray
) -> np.ndarray:
    """For each pair of months, sum transactions times both months' shares across branches."""
    factor_array = vectors.array_literal(factors)
    with_factors = activity_patterns.withColumn(
        "factors", transform("open_months", lambda slot: factor_array[slot])
    )
    with_factors = with_factors.withColumn(
        "scale",
        sqrt("transactions") / aggregate("factors", lit(0.0), lambda acc, x: acc + x),
    )
    shares = map_from_arrays(
        "open_months", transform("factors", lambda f: f * col("scale"))
    )
    return vectors.gram_matrix(
        with_factors.select(explode(array(shares)).alias("shares")),
        vectors.to_dense_array(col("shares"), len(factors)),
    )
