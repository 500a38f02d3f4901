"""Registry of the fourteen dashboard reports exported by a refresh, in execution order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructType

from tillbook.operators.spellings import normalize_spellings
from tillbook.operators.totals import Grain, totals_by_grains
from tillbook.reports import core, customer
from tillbook.schema import OUTLET_KEYS, TEXT, LONG, build_schema

CORE = "core"
CUSTOMER = "customer"

_PRODUCT_GRAIN = ("payment_method", "category")
_TIME_GRAIN = ("sales_month", "weekday", "time_of_day", "rating_tier")


@dataclass(frozen=True)
class Report:
    """Definition of an exported report: its build function, input grain and output columns."""

    build: Callable[[DataFrame], DataFrame]
    group: str
    grain: Grain
    labels: Sequence[str]
    figures: Sequence[str]

    @property
    def name(self) -> str:
        """The report name, also used for its output file."""
        return self.build.__name__

    @property
    def schema(self) -> StructType:
        """The output schema: string labels, long counts and ranks, and decimal(38, 2) otherwise."""
        metric_types = {
            metric: (
                LONG
                if {"count", "rank"} & set(metric.split("_"))
                else DecimalType(38, 2)
            )
            for metric in self.figures
        }
        return build_schema(**dict.fromkeys(self.labels, TEXT), **metric_types)


CORE_REPORTS = (
    Report(
        core.top_selling_products,
        CORE,
        _PRODUCT_GRAIN,
        ["category"],
        ["total_units_sold", "transaction_count", "total_revenue"],
    ),
    Report(
        core.highest_revenue_categories,
        CORE,
        _PRODUCT_GRAIN,
        ["category"],
        ["total_revenue", "avg_unit_price", "revenue_rank"],
    ),
    Report(
        core.branch_performance,
        CORE,
        OUTLET_KEYS,
        OUTLET_KEYS,
        [
            "transaction_count",
            "total_revenue",
            "total_profit",
            "avg_basket_value",
            "avg_customer_rating",
        ],
    ),
    Report(
        core.high_revenue_cities,
        CORE,
        OUTLET_KEYS,
        ["city"],
        ["branch_count", "total_revenue", "revenue_per_branch"],
    ),
    Report(
        core.monthly_revenue_trend,
        CORE,
        _TIME_GRAIN,
        ["sales_month"],
        ["total_revenue", "transaction_count", "avg_transaction_value"],
    ),
    Report(
        core.category_profitability,
        CORE,
        _PRODUCT_GRAIN,
        ["category"],
        ["total_revenue", "total_profit", "profit_margin_pct"],
    ),
    Report(
        core.payment_method_trends,
        CORE,
        _PRODUCT_GRAIN,
        ["payment_method"],
        ["transaction_count", "pct_of_all_transactions", "avg_transaction_value"],
    ),
    Report(
        core.day_of_week_pattern,
        CORE,
        _TIME_GRAIN,
        ["day_of_week"],
        ["transaction_count", "total_revenue", "avg_transaction_value"],
    ),
    Report(
        core.branch_rank_within_city,
        CORE,
        OUTLET_KEYS,
        ["city", "branch"],
        ["total_profit", "profit_rank_in_city"],
    ),
    Report(
        core.underperforming_branches,
        CORE,
        OUTLET_KEYS,
        OUTLET_KEYS,
        ["total_revenue", "network_avg_revenue", "revenue_gap_vs_avg"],
    ),
)

CUSTOMER_REPORTS = (
    Report(
        customer.time_of_day_pattern,
        CUSTOMER,
        _TIME_GRAIN,
        ["time_of_day"],
        ["transaction_count", "avg_transaction_value", "avg_rating"],
    ),
    Report(
        customer.rating_vs_spend,
        CUSTOMER,
        _TIME_GRAIN,
        ["rating_tier"],
        ["transaction_count", "avg_transaction_value", "avg_items_per_basket"],
    ),
    Report(
        customer.category_by_payment_method,
        CUSTOMER,
        _PRODUCT_GRAIN,
        ["payment_method", "category"],
        ["transaction_count", "total_revenue"],
    ),
    Report(
        customer.lowest_rated_branches,
        CUSTOMER,
        OUTLET_KEYS,
        OUTLET_KEYS,
        ["transaction_count", "avg_rating"],
    ),
)

REPORTS = {report.name: report for report in CORE_REPORTS + CUSTOMER_REPORTS}


def build_reports(
    sales: DataFrame, reports: Sequence[Report], ignore_case: bool = False
) -> dict[str, DataFrame]:
    """Build the given reports in a single pass over the sales and return them keyed by name.

    With ``ignore_case``, names that differ only in case or accents are grouped together.
    """
    if not reports:
        return {}
    totals = totals_by_grains(sales, [report.grain for report in reports])
    if ignore_case:
        totals = {grain: normalize_spellings(df) for grain, df in totals.items()}
    return {report.name: report.build(totals[report.grain]) for report in reports}
