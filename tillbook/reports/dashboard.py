"""Dashboard metrics: KPI cards, measures and report headlines."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, grouping_id, lit

from tillbook.functions.exact import ratio, round_amount, rounded_ratio
from tillbook.operators.ranking import with_position
from tillbook.operators.totals import totals_by
from tillbook.reports import core
from tillbook.reports.catalog import REPORTS, build_reports
from tillbook.schema import OUTLET_KEYS

TOP_BRANCHES = 15


@dataclass(frozen=True)
class Headline:
    """A report's summary settings: its main metric column and an optional row limit."""

    figure: str
    rows: int | None = None


HEADLINES = {
    "top_selling_products": Headline("total_units_sold", 3),
    "branch_performance": Headline("total_revenue", 5),
    "high_revenue_cities": Headline("total_revenue", 5),
    "category_profitability": Headline("profit_margin_pct"),
    "underperforming_branches": Headline("revenue_gap_vs_avg", 5),
    "time_of_day_pattern": Headline("transaction_count"),
    "rating_vs_spend": Headline("avg_transaction_value"),
    "lowest_rated_branches": Headline("avg_rating"),
}


def kpi_overview(sales: DataFrame) -> DataFrame:
    """Return total revenue, total profit, average rating and branch count in one row."""
    return totals_by(sales, "branch").agg(
        round_amount(F.sum("total_revenue")).alias("total_revenue"),
        round_amount(F.sum("total_profit")).alias("total_profit"),
        rounded_ratio(F.sum("rating_sum"), F.sum("rated_count")).alias("avg_rating"),
        count("branch").alias("branch_count"),
    )


def top_branches_by_revenue(sales: DataFrame, top: int = TOP_BRANCHES) -> DataFrame:
    """Return the top rows of ``branch_performance`` with row numbers, for the overview chart."""
    return with_position(
        core.branch_performance(sales).limit(top).select(*OUTLET_KEYS, "total_revenue")
    )


def dashboard_cube(sales: DataFrame) -> DataFrame:
    """Compute the overview KPIs for every combination of city, category and year filters.

    ``rolled_up`` is the grouping ID bitmask (city = 4, category = 2, year = 1), which distinguishes
    subtotals from null dimension values. Sales are pre-aggregated by branch, so the cube's 8x row
    expansion applies to aggregates rather than transactions.
    """
    dimensions = ("city", "category", "sales_year")
    kpis = (
        totals_by(sales, *dimensions, "branch")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("transaction_count").alias("transaction_count"),
            count_distinct("branch").alias("branch_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_profit").alias("total_profit"),
            ratio(F.sum("rating_sum"), F.sum("rated_count")).alias("avg_rating"),
        )
    )
    return kpis.select(
        "rolled_up", *(name for name in kpis.columns if name != "rolled_up")
    )


def branch_measures(branch_performance: DataFrame) -> DataFrame:
    """Compute network revenue and transaction-weighted rating from the published branch report.

    Unrated branches add nothing to the numerator, but their transactions count in the denominator.
    """
    weighted_rating_sum = F.sum(col("avg_customer_rating") * col("transaction_count"))
    return branch_performance.agg(
        F.sum("total_revenue").alias("total_network_revenue"),
        ratio(weighted_rating_sum, F.sum("transaction_count")).alias(
            "avg_rating_weighted"
        ),
    )


def revenue_gap_pct(underperforming_branches: DataFrame) -> DataFrame:
    """Return the given branches' total revenue gap as a fraction of average branch revenue."""
    gap_ratio = ratio(F.sum("revenue_gap_vs_avg"), avg("network_avg_revenue"))
    return underperforming_branches.agg(gap_ratio.alias("revenue_gap_pct"))


def dashboard_measures(
    branch_performance: DataFrame, underperforming_branches: DataFrame
) -> DataFrame:
    """Return network revenue, revenue gap and weighted average rating in one row."""
    return branch_measures(branch_performance).select(
        "total_network_revenue",
        revenue_gap_pct(underperforming_branches).scalar().alias("revenue_gap_pct"),
        "avg_rating_weighted",
    )


def headline(sales: DataFrame, report_name: str) -> DataFrame:
    """Return a report's numbered headline rows, with its full row count as ``report_rows``."""
    return _headline_rows(
        report_name, build_reports(sales, [REPORTS[report_name]])[report_name]
    )


def key_insights_digest(sales: DataFrame) -> DataFrame:
    """Union all headline rows, each with its report name, position, label and main metric."""
    reports = build_reports(sales, [REPORTS[name] for name in HEADLINES])
    headline_dfs = [
        _headline_rows(name, report).select(
            lit(name).alias("report"),
            "position",
            col(REPORTS[name].labels[0]).alias("label"),
            col(HEADLINES[name].figure).cast("double").alias("figure"),
            "report_rows",
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, headline_dfs)


def _headline_rows(report_name: str, report: DataFrame) -> DataFrame:
    row_limit = HEADLINES[report_name].rows
    if row_limit is None:
        row_count = count("*").over(Window.partitionBy())
        return with_position(report).withColumn("report_rows", row_count)
    row_count = report.agg(count("*")).scalar()
    return with_position(report.limit(row_limit)).withColumn("report_rows", row_count)
