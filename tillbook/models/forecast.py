"""A 12-month demand forecast for every branch and category.

Most series sell only a few units a month, too few to estimate their own seasonality or trend.
The forecast therefore multiplies components, each estimated at a grain with enough data:

* the branch's run rate: its monthly transactions over the last year;
* the probability that the branch is still open, given how long it has been inactive;
* the series' units per branch transaction, shrunk towards the network's;
* the category's seasonality, shrunk towards the network's;
* the year-over-year growth of established branches.
"""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tillbook.functions.dates import month_label, month_index
from tillbook.functions.exact import ratio
from tillbook.operators import vectors
from tillbook.operators.joins import null_safe_join
from tillbook.operators.totals import filter_dated, totals_by
from tillbook.schema import OUTLET_KEYS, SERIES_KEYS
from tillbook.session import reliable_checkpoint

MONTHS_PER_YEAR = 12

# Prior weights, in transactions, for shrinking a series' mix, a category's seasonality and the
# growth rate.
MIX_PRIOR = 60
SEASON_PRIOR = 300
GROWTH_PRIOR = 2_000

MONTHLY_CLOSING_ODDS = 0.01


def branch_demand_forecast(sales: DataFrame, first_month: datetime.date) -> DataFrame:
    """Return 12 months of ``forecast_units`` from ``first_month``, fitted on earlier sales only.

    Every series with a sale in the preceding year gets a forecast. ``actual_units`` and
    ``last_year_units`` are included for backtesting.
    """
    step = col("step")
    monthly_totals = reliable_checkpoint(
        totals_by(filter_dated(sales), *SERIES_KEYS, "sales_month").select(
            *SERIES_KEYS,
            (month_index("sales_month") - month_index(lit(first_month))).alias("step"),
            col("transaction_count").alias("sales"),
            col("total_units").alias("units"),
        )
    )
    history = monthly_totals.where(step < 0)
    sales_by_step = dict(history.groupBy(step).agg(F.sum("sales")).collect())
    years_observed, network_seasonality = _estimate_network_seasonality(sales_by_step)

    series = reliable_checkpoint(_build_series_history(monthly_totals))
    category_factors = _estimate_category_factors(
        history, years_observed, network_seasonality, sum(sales_by_step.values())
    )
    mix = (col("units") + MIX_PRIOR * col("network_mix")) / (
        col("outlet_sales") + MIX_PRIOR
    )
    level = (
        _expected_monthly_transactions(network_seasonality)
        * greatest(mix, lit(0.0))
        * _year_over_year_growth(series)
    )

    def get_units(month_offset: Column) -> Column:
        return zeroifnull(try_element_at("units_by_step", month_offset))

    return (
        null_safe_join(
            series.where(col("recent_sales") > 0), category_factors, ["category"]
        )
        .withColumn("level", level)
        .withColumn("step", explode(lit(list(range(MONTHS_PER_YEAR)))))
        .select(
            *SERIES_KEYS,
            month_label(add_months(lit(first_month), step)).alias("sales_month"),
            get_units(step).alias("actual_units"),
            get_units(step - MONTHS_PER_YEAR).alias("last_year_units"),
            (col("level") * col("season")[step]).alias("forecast_units"),
        )
    )


def _build_series_history(monthly_totals: DataFrame) -> DataFrame:
    """Return one row per series with series and branch history. The forecast starts at step 0."""
    step = col("step")

    def mask_to_period(column: str, start: int | None = None, end: int = -1) -> Column:
        return when(
            step <= end if start is None else step.between(start, end), col(column)
        )

    units_entry = when(
        step.between(-MONTHS_PER_YEAR, MONTHS_PER_YEAR - 1), struct(step, "units")
    )
    series = monthly_totals.groupBy(*SERIES_KEYS).agg(
        map_from_entries(collect_list(units_entry)).alias("units_by_step"),
        F.sum(mask_to_period("units")).cast("double").alias("units"),
        F.sum(mask_to_period("sales")).alias("sales"),
        F.sum(mask_to_period("sales", -MONTHS_PER_YEAR)).alias("recent_sales"),
        F.sum(
            mask_to_period("sales", -2 * MONTHS_PER_YEAR, -MONTHS_PER_YEAR - 1)
        ).alias("earlier_sales"),
        F.min(mask_to_period("step")).alias("first_step"),
        F.max(mask_to_period("step")).alias("last_step"),
    )
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    return series.withColumns(
        {
            "outlet_sales": F.sum("sales").over(outlet_window),
            "outlet_recent_sales": F.sum("recent_sales").over(outlet_window),
            "opened": F.min("first_step").over(outlet_window),
            "silent_months": -1 - F.max("last_step").over(outlet_window),
        }
    )


def _estimate_network_seasonality(
    sales_by_step: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of years observed and the seasonal factor for each forecast month.

    Months with negligible volume, such as those from a till clock reset, do not count as observed.
    """
    years = np.zeros(MONTHS_PER_YEAR)
    sales = np.zeros(MONTHS_PER_YEAR)
    peak_count = max(sales_by_step.values(), default=0)
    for step, count in sales_by_step.items():
        years[step % MONTHS_PER_YEAR] += count >= peak_count / 100
        sales[step % MONTHS_PER_YEAR] += count
    observed = years > 0
    seasonality = np.ones(MONTHS_PER_YEAR)
    if observed.any():
        seasonality[observed] = (
            sales[observed]
            / years[observed]
            / np.mean(sales[observed] / years[observed])
        )
    return years, seasonality


def _estimate_category_factors(
    history: DataFrame,
    years_observed: np.ndarray,
    network_seasonality: np.ndarray,
    network_sales: int,
) -> DataFrame:
    """Return each category's units per network transaction and its 12 seasonal factors."""
    month = pmod("step", lit(MONTHS_PER_YEAR))
    units = [
        F.sum(when(month == m, col("units")).otherwise(0))
        for m in range(MONTHS_PER_YEAR)
    ]
    means = [
        ratio(greatest(u, lit(0)), lit(float(n))) for u, n in zip(units, years_observed)
    ]
    category_stats = history.groupBy("category").agg(
        ratio(F.sum("units"), lit(network_sales)).alias("network_mix"),
        (F.sum("sales") / (F.sum("sales") + SEASON_PRIOR)).alias("trust"),
        array(*means).alias("means"),
    )
    observed_means = array_compact("means")
    overall_mean = ratio(
        aggregate(observed_means, lit(0.0), lambda acc, x: acc + x),
        size(observed_means),
    )

    def shrink_to_network(mean: Column, network_factor: Column) -> Column:
        return network_factor + col("trust") * zeroifnull(
            ratio(mean, "usual") - network_factor
        )

    seasonality = zip_with(
        "means", vectors.array_literal(network_seasonality), shrink_to_network
    )
    return category_stats.withColumn("usual", overall_mean).select(
        "category", "network_mix", seasonality.alias("season")
    )


def _expected_monthly_transactions(network_seasonality: np.ndarray) -> Column:
    """Return the branch's seasonally adjusted run rate times the probability it is still open."""
    exposure_from_month = vectors.array_literal(
        np.cumsum(network_seasonality[::-1])[::-1]
    )
    months_open = exposure_from_month[greatest(col("opened") + MONTHS_PER_YEAR, lit(0))]
    run_rate = col("outlet_recent_sales") / months_open
    inactive_months = col("silent_months")
    closed_odds = (
        MONTHLY_CLOSING_ODDS
        * inactive_months
        * exp(least(run_rate * inactive_months, lit(50.0)))
    )
    return run_rate / (1 + closed_odds)


def _year_over_year_growth(series: DataFrame) -> Column:
    """Return the smoothed year-over-year transaction ratio for branches open in both full years."""
    established = series.where(
        (col("opened") <= -2 * MONTHS_PER_YEAR) & (col("silent_months") < 3)
    )
    last_year, prior_year = (
        zeroifnull(F.sum(name)) for name in ("recent_sales", "earlier_sales")
    )
    return established.agg(
        (last_year + GROWTH_PRIOR) / (prior_year + GROWTH_PRIOR)
    ).scalar()
