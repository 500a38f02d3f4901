"""Additive aggregations used as the first step of nearly every report.

All measures are sums and counts, so partial aggregation before the shuffle prevents hot keys
from causing skew. Totals can also be re-aggregated, which lets the same report run on
transactions, a stored summary or streaming aggregates. Catalyst prunes the measures that a
report does not use, along with their source columns in the scan. Revenue and profit are
recomputed from price, quantity and margin, which is faster than reading them.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, expr, grouping_id, year

from tillbook.functions.bands import rating_tier, time_of_day
from tillbook.functions.dates import month_start
from tillbook.functions.parsing import read_hour
from tillbook.operators.cleaning import with_amounts
from tillbook.operators.columns import with_columns_no_pushdown
from tillbook.operators.sizing import checkpoint_and_measure

Grain = tuple[str, ...]

# Grouping keys that are derived from transaction fields when missing from the input.
_DERIVED_KEYS: dict[str, Callable[[], Column]] = {
    "sales_year": lambda: year("sale_date"),
    "sales_month": lambda: month_start("sale_date"),
    "weekday": lambda: dayofweek("sale_date"),
    "time_of_day": lambda: time_of_day(read_hour("sale_time")),
    "rating_tier": lambda: rating_tier(col("rating")),
}

# Ratings are cast to a wider decimal because their sum would overflow at about a trillion rows.
_MEASURES = {
    "transaction_count": "count(*)",
    "rated_count": "count(rating)",
    "total_units": "sum(quantity)",
    "unit_price_sum": "sum(unit_price)",
    "rating_sum": "sum(cast(rating AS decimal(8,1)))",
    "total_revenue": "sum(total_revenue)",
    "total_profit": "sum(profit)",
}


def totals_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate all measures by ``keys``, including groups with null keys."""
    return (
        _prepare_for_aggregation(sales, keys)
        .groupBy(*keys)
        .agg(*_measure_expressions(sales))
    )


def totals_by_grains(
    sales: DataFrame, grains: Iterable[Grain], wanted: Sequence[str] = tuple(_MEASURES)
) -> dict[Grain, DataFrame]:
    """Aggregate the ``wanted`` measures at several grains in a single pass over ``sales``."""
    grains = list(dict.fromkeys(grains))
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    grouping_sets = {_grouping_id(keys, grain): list(grain) for grain in grains}
    totals = checkpoint_and_measure(
        _prepare_for_aggregation(sales, keys)
        .groupingSets(list(grouping_sets.values()), *keys)
        .agg(grouping_id().alias("grain"), *_measure_expressions(sales))
        .select("grain", *keys, *wanted)
    ).for_finishing()
    return {
        grain: totals.where(col("grain") == _grouping_id(keys, grain)).select(
            *grain, *wanted
        )
        for grain in grains
    }


def filter_dated(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null sale date."""
    return sales.where(col("sale_date").isNotNull())


def filter_rated(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null rating."""
    return sales.where(col("rating").isNotNull())


def filter_timed(sales: DataFrame) -> DataFrame:
    """Keep sales with a parseable sale time and add an ``hour`` column."""
    with_hour = with_columns_no_pushdown(sales, {"hour": read_hour("sale_time")})
    return with_hour.where(col("hour").isNotNull())


def _is_aggregated(sales: DataFrame) -> bool:
    return "transaction_count" in sales.columns


def _prepare_for_aggregation(sales: DataFrame, keys: Iterable[str]) -> DataFrame:
    existing_cols = sales.columns
    derived_cols = {
        key: _DERIVED_KEYS[key]()
        for key in keys
        if key in _DERIVED_KEYS and key not in existing_cols
    }
    return (sales if _is_aggregated(sales) else with_amounts(sales)).withColumns(
        derived_cols
    )


def _measure_expressions(sales: DataFrame) -> list[Column]:
    if _is_aggregated(sales):
        return [expr(f"sum({name}) AS {name}") for name in _MEASURES]
    return [expr(f"{aggregate} AS {name}") for name, aggregate in _MEASURES.items()]


def _grouping_id(keys: list[str], grain: Grain) -> int:
    """Compute Spark's ``grouping_id`` bitmask, with a bit set for each key not in ``grain``."""
    return sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain)
