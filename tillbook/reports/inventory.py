"""Inventory planning by branch and category: reorder points, orders and ABC/XYZ classes."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.dates import month_index
from tillbook.functions.exact import ratio
from tillbook.operators.joins import null_safe_join
from tillbook.operators.totals import filter_dated, totals_by
from tillbook.schema import OUTLET_KEYS, SERIES_KEYS
from tillbook.session import reliable_checkpoint

# Cumulative thresholds: class A covers the top 80% of a branch's revenue, class B the next 15%.
REVENUE_CLASS_PCT = {"A": 80, "B": 95}

# Maximum coefficient of variation (stddev / mean) of monthly units for classes X and Y.
DEMAND_CLASS_VARIATION = {"X": 0.5, "Y": 1.0}

# Branches with no sales within this many days of the network's latest sale get no orders.
TRADING_WINDOW_DAYS = 90
UNCOUNTED = "uncounted"

# Stock is tracked by branch code, regardless of city.
_STOCK_KEYS = ("branch", "category")


def reorder_points(
    sales: DataFrame, lead_days: int = 7, service_level: float = 0.95
) -> DataFrame:
    """Compute the reorder point per branch and category for a lead time of ``lead_days``.

    The reorder point is expected lead-time demand plus ``safety_stock``, which is sized to avoid
    a stockout with probability ``service_level``, assuming roughly normally distributed demand.
    """
    daily_totals = totals_by(filter_dated(sales), *SERIES_KEYS, "sale_date")
    return _reorder_points(daily_totals, OUTLET_KEYS, lead_days, service_level)


def replenishment_orders(
    sales: DataFrame,
    stock_counts: DataFrame,
    lead_days: int = 7,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute whole-case orders that restock each active branch's categories to the reorder point.

    The stock position is the latest valid count plus units on order at that time, minus units sold
    since. ``status`` is ``order``, ``enough`` or ``uncounted`` (null stock and order quantities).
    """
    sale_date = col("sale_date")
    position = col("stock_position")
    daily_totals = reliable_checkpoint(
        totals_by(filter_dated(sales), *_STOCK_KEYS, "sale_date").select(
            *_STOCK_KEYS, sale_date, "total_units", "total_revenue"
        )
    )
    is_recent = (
        datediff(daily_totals.agg(F.max(sale_date)).scalar(), sale_date)
        < TRADING_WINDOW_DAYS
    )
    active_branches = daily_totals.where(is_recent).select("branch").distinct()
    points = _reorder_points(daily_totals, ["branch"], lead_days, service_level)

    reorder_point = col("reorder_point").cast("decimal(30,6)")
    shortfall = greatest(ceil(reorder_point - position), lit(0))
    order_units = (shortfall + pmod(-shortfall, greatest("case_units", lit(1)))).cast(
        "bigint"
    )
    status = (
        when(position.isNull(), UNCOUNTED)
        .when(order_units > 0, "order")
        .otherwise("enough")
    )
    active_points = null_safe_join(points, active_branches, ["branch"], "left_semi")
    return null_safe_join(
        active_points, _stock_positions(daily_totals, stock_counts), _STOCK_KEYS, "left"
    ).select(
        *_STOCK_KEYS,
        "reorder_point",
        "counted_on",
        "sold_since",
        position,
        when(position.isNotNull(), order_units).alias("order_units"),
        status.alias("status"),
    )


def stock_classes(sales: DataFrame) -> DataFrame:
    """Classify each branch's categories by revenue (ABC) and demand variability (XYZ).

    AX categories suit tight, automatic replenishment; CZ categories are candidates for delisting.
    """
    monthly_totals = totals_by(filter_dated(sales), *SERIES_KEYS, "sales_month")
    clamped_revenue = greatest("total_revenue", lit(0))
    outlet_window = Window.partitionBy(*OUTLET_KEYS)
    cumulative_window = outlet_window.orderBy(desc("total_revenue"), "category")
    demand_stats = _compute_demand_stats(
        monthly_totals, OUTLET_KEYS, month_index("sales_month")
    ).withColumns(
        {
            "earned_ahead": F.sum(clamped_revenue).over(cumulative_window)
            - clamped_revenue,
            "earned_overall": F.sum(clamped_revenue).over(outlet_window),
            "variation": when(
                col("mean_units") > 0, ratio("units_deviation", "mean_units")
            ),
        }
    )
    revenue_class_exprs = [
        when(100 * col("earned_ahead") < pct * col("earned_overall"), label)
        for label, pct in REVENUE_CLASS_PCT.items()
    ]
    demand_class_exprs = [
        when(F.round("variation", 9) <= threshold, label)
        for label, threshold in DEMAND_CLASS_VARIATION.items()
    ]
    return demand_stats.select(
        *SERIES_KEYS,
        "total_revenue",
        coalesce(*revenue_class_exprs, lit("C")).alias("revenue_class"),
        "variation",
        coalesce(*demand_class_exprs, lit("Z")).alias("demand_class"),
    )


def _reorder_points(
    daily_totals: DataFrame,
    location_keys: Sequence[str],
    lead_days: int,
    service_level: float,
) -> DataFrame:
    demand_mean = col("mean_units")
    demand_stddev = col("units_deviation")
    safety_stock = NormalDist().inv_cdf(service_level) * lead_days**0.5 * demand_stddev
    return _compute_demand_stats(
        daily_totals, location_keys, unix_date("sale_date")
    ).select(
        *location_keys,
        "category",
        col("periods").alias("days_observed"),
        demand_mean.alias("daily_units"),
        demand_stddev.alias("daily_deviation"),
        safety_stock.alias("safety_stock"),
        (lead_days * greatest(demand_mean, lit(0.0)) + safety_stock).alias(
            "reorder_point"
        ),
    )


def _stock_positions(daily_totals: DataFrame, stock_counts: DataFrame) -> DataFrame:
    position_at_count = (col("on_hand") + zeroifnull("on_order")).alias("counted")
    latest_counts = (
        stock_counts.where(col("on_hand").isNotNull())
        .groupBy(*_STOCK_KEYS)
        .agg(
            F.max(
                struct("counted_on", "count_id", position_at_count, "case_units")
            ).alias("latest")
        )
        .select(*_STOCK_KEYS, "latest.*")
    )
    units_since_count = when(col("sale_date") > col("counted_on"), col("total_units"))
    return (
        null_safe_join(daily_totals, latest_counts, _STOCK_KEYS)
        .groupBy(*latest_counts.columns)
        .agg(zeroifnull(F.sum(units_since_count)).alias("sold_since"))
        .withColumn(
            "stock_position", greatest(col("counted") - col("sold_since"), lit(0))
        )
    )


def _compute_demand_stats(
    totals: DataFrame, location_keys: Sequence[str], period: Column
) -> DataFrame:
    """Compute the mean and standard deviation of units per period for each branch and category.

    All periods from the branch's first sale to its last are included. Periods without sales add
    nothing to the sums and only increase the period count, so no zero-filled rows are needed.
    """
    units = col("total_units")
    location_window = Window.partitionBy(*location_keys)
    series_totals = totals.groupBy(*location_keys, "category").agg(
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.sum(units).alias("units"),
        F.sum(units * units).alias("squares"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    period_count = (
        F.max("last_period").over(location_window)
        - F.min("first_period").over(location_window)
        + 1
    )
    scaled_variance = col("periods") * col("squares") - col("units") * col("units")
    return series_totals.withColumn("periods", period_count.cast("bigint")).withColumns(
        {
            "mean_units": ratio("units", "periods"),
            "units_deviation": ratio(sqrt(scaled_variance), "periods"),
        }
    )
