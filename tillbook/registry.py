"""Registry of analyses and queries that can be looked up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    adjusted_ratings,
    anomalies,
    demand_index,
    regression,
    segments,
)
from tillbook.models import queries as model_queries
from tillbook.models.forecast import branch_demand_forecast
from tillbook.models.low_ratings import low_rating_classifier
from tillbook.plans import queries as job_queries
from tillbook.reports import (
    audits,
    baskets,
    branch_trends,
    branches,
    categories,
    cities,
    dashboard,
    estimates,
    inventory,
    pricing,
)
from tillbook.reports import queries as report_queries
from tillbook.reports.catalog import REPORTS
from tillbook.streaming import queries as stream_queries


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Functions that take only the sales DataFrame.
ANALYSES = _index_by_name(
    *(report.build for report in REPORTS.values()),
    dashboard.kpi_overview,
    dashboard.top_branches_by_revenue,
    dashboard.dashboard_cube,
    dashboard.key_insights_digest,
    branches.payment_mix_by_branch,
    branches.all_branches_below_average,
    branches.rating_leaders_and_laggards,
    branches.best_branch_in_multi_branch_city,
    branches.satisfaction_spend_uplift,
    branches.top_categories_per_branch,
    branches.branch_peak_hours,
    branch_trends.rolling_branch_revenue,
    branch_trends.branch_yearly_decline,
    branch_trends.underperformance_streaks,
    branch_trends.branch_trading_gaps,
    categories.volume_vs_margin,
    categories.category_monthly_growth,
    categories.category_seasonality,
    categories.price_volume_bridge,
    inventory.reorder_points,
    inventory.stock_classes,
    pricing.branch_price_index,
    pricing.margin_leakage,
    cities.city_revenue_concentration,
    cities.city_revenue_ignoring_case,
    cities.linked_city_groups,
    baskets.basket_outliers,
    baskets.rating_spend_correlation,
    estimates.approx_basket_percentiles,
    estimates.frequent_price_points,
    estimates.sampled_category_revenue,
    audits.repeated_invoice_audit,
    regression.price_elasticity,
    regression.spend_driver_regression,
    adjusted_ratings.mix_adjusted_branch_ratings,
    demand_index.like_for_like_demand_index,
    segments.branch_segments,
    segments.assortment_recommendations,
    anomalies.unusual_branch_days,
)

# Functions that take the sales DataFrame and the prediction start date.
PREDICTIONS = _index_by_name(branch_demand_forecast, low_rating_classifier)

# Functions that take the loaded sales and a cleaned export.
COMPARISONS = _index_by_name(audits.export_ledger_reconciliation, audits.export_drift)

# Functions that take a SparkSession and a data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (job_queries, report_queries, stream_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
