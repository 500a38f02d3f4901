"""Query entry points that run each report on a data directory, with decimals cast to double."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.exact import cast_decimals_to_double
from tillbook.operators.cleaning import clean
from tillbook.reports import (
    ad_hoc,
    audits,
    baskets,
    branch_trends,
    branches,
    categories,
    cities,
    core,
    customer,
    dashboard,
    estimates,
    inventory,
    pricing,
)
from tillbook.reports.catalog import REPORTS, build_reports
from tillbook.sources.inputs import read_input, read_ledger


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories ordered by units sold."""
    return cast_decimals_to_double(
        core.top_selling_products(read_ledger(spark, data_dir))
    )


def highest_revenue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories ranked by revenue, with their average unit price."""
    return cast_decimals_to_double(
        core.highest_revenue_categories(read_ledger(spark, data_dir))
    )


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, basket value and rating by branch."""
    return cast_decimals_to_double(
        core.branch_performance(read_ledger(spark, data_dir))
    )


def high_revenue_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by revenue."""
    return cast_decimals_to_double(
        core.high_revenue_cities(read_ledger(spark, data_dir))
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transaction count by month."""
    return cast_decimals_to_double(
        core.monthly_revenue_trend(read_ledger(spark, data_dir))
    )


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories ordered by profit margin."""
    return cast_decimals_to_double(
        core.category_profitability(read_ledger(spark, data_dir))
    )


def payment_method_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by payment method."""
    return cast_decimals_to_double(
        core.payment_method_trends(read_ledger(spark, data_dir))
    )


def day_of_week_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week."""
    return cast_decimals_to_double(
        core.day_of_week_pattern(read_ledger(spark, data_dir))
    )


def branch_rank_within_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by profit within each city."""
    return cast_decimals_to_double(
        core.branch_rank_within_city(read_ledger(spark, data_dir))
    )


def underperforming_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 branches furthest below average revenue."""
    return cast_decimals_to_double(
        core.underperforming_branches(read_ledger(spark, data_dir))
    )


def time_of_day_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by time of day: morning, afternoon and evening."""
    return cast_decimals_to_double(
        customer.time_of_day_pattern(read_ledger(spark, data_dir))
    )


def rating_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket value and size by rating tier."""
    return cast_decimals_to_double(
        customer.rating_vs_spend(read_ledger(spark, data_dir))
    )


def category_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by payment method and category."""
    return cast_decimals_to_double(
        customer.category_by_payment_method(read_ledger(spark, data_dir))
    )


def lowest_rated_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated branches with at least 30 transactions."""
    return cast_decimals_to_double(
        customer.lowest_rated_branches(read_ledger(spark, data_dir))
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four overview KPIs."""
    return cast_decimals_to_double(dashboard.kpi_overview(read_ledger(spark, data_dir)))


def top_branches_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 branches by revenue."""
    return cast_decimals_to_double(
        dashboard.top_branches_by_revenue(read_ledger(spark, data_dir))
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview KPIs for every combination of city, category and year."""
    return cast_decimals_to_double(
        dashboard.dashboard_cube(read_ledger(spark, data_dir))
    )


def key_insights_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all headline metrics in one DataFrame."""
    return cast_decimals_to_double(
        dashboard.key_insights_digest(read_ledger(spark, data_dir))
    )


def headline_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by units sold, with all their metrics."""
    sales = read_ledger(spark, data_dir)
    return cast_decimals_to_double(dashboard.headline(sales, "top_selling_products"))


def headline_top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five branches by revenue, with all their metrics."""
    sales = read_ledger(spark, data_dir)
    return cast_decimals_to_double(dashboard.headline(sales, "branch_performance"))


def headline_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by revenue, with all their metrics."""
    sales = read_ledger(spark, data_dir)
    return cast_decimals_to_double(dashboard.headline(sales, "high_revenue_cities"))


def headline_furthest_below_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of ``underperforming_branches``, with its full row count."""
    sales = read_ledger(spark, data_dir)
    return cast_decimals_to_double(
        dashboard.headline(sales, "underperforming_branches")
    )


def total_network_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue in the published branch report."""
    report = core.branch_performance(read_ledger(spark, data_dir))
    return cast_decimals_to_double(
        dashboard.branch_measures(report).select("total_network_revenue")
    )


def avg_rating_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the published branch ratings, weighted by transaction count."""
    report = core.branch_performance(read_ledger(spark, data_dir))
    return dashboard.branch_measures(report).select("avg_rating_weighted")


def revenue_gap_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underperforming branches' shortfall as a fraction of average branch revenue."""
    return dashboard.revenue_gap_pct(
        core.underperforming_branches(read_ledger(spark, data_dir))
    )


def payment_mix_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's payment method mix with the network's."""
    return cast_decimals_to_double(
        branches.payment_mix_by_branch(read_ledger(spark, data_dir))
    )


def all_branches_below_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all branches with below-average revenue, with transaction count and rating."""
    return cast_decimals_to_double(
        branches.all_branches_below_average(read_ledger(spark, data_dir))
    )


def rating_leaders_and_laggards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated and 10 lowest-rated branches per year."""
    return cast_decimals_to_double(
        branches.rating_leaders_and_laggards(read_ledger(spark, data_dir))
    )


def best_branch_in_multi_branch_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable branch in each city with multiple branches."""
    return cast_decimals_to_double(
        branches.best_branch_in_multi_branch_city(read_ledger(spark, data_dir))
    )


def satisfaction_spend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend uplift of high-rated over low-rated transactions, by branch."""
    return cast_decimals_to_double(
        branches.satisfaction_spend_uplift(read_ledger(spark, data_dir))
    )


def top_categories_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling categories per branch."""
    return cast_decimals_to_double(
        branches.top_categories_per_branch(read_ledger(spark, data_dir))
    )


def branch_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour for each branch and day of week."""
    return cast_decimals_to_double(
        branches.branch_peak_hours(read_ledger(spark, data_dir))
    )


def rolling_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily branch revenue with trailing 7-day and 28-day totals."""
    return cast_decimals_to_double(
        branch_trends.rolling_branch_revenue(read_ledger(spark, data_dir))
    )


def branch_yearly_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches whose revenue declined year over year."""
    return cast_decimals_to_double(
        branch_trends.branch_yearly_decline(read_ledger(spark, data_dir))
    )


def underperformance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches that were below average for at least three consecutive months."""
    return cast_decimals_to_double(
        branch_trends.underperformance_streaks(read_ledger(spark, data_dir))
    )


def branch_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least two weeks in which a branch reported no sales."""
    return cast_decimals_to_double(
        branch_trends.branch_trading_gaps(read_ledger(spark, data_dir))
    )


def volume_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's rank by units sold with its rank by margin."""
    return cast_decimals_to_double(
        categories.volume_vs_margin(read_ledger(spark, data_dir))
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category revenue with its growth and year-to-date total."""
    return cast_decimals_to_double(
        categories.category_monthly_growth(read_ledger(spark, data_dir))
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal index of units sold for each category and calendar month."""
    return cast_decimals_to_double(
        categories.category_seasonality(read_ledger(spark, data_dir))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue changes into price and volume effects."""
    return cast_decimals_to_double(
        categories.price_volume_bridge(read_ledger(spark, data_dir))
    )


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder point per branch and category for a 7-day lead time."""
    return inventory.reorder_points(read_ledger(spark, data_dir))


def stock_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's categories by revenue (ABC) and demand variability (XYZ)."""
    return cast_decimals_to_double(
        inventory.stock_classes(read_ledger(spark, data_dir))
    )


def branch_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's prices with the network's for the same categories and months."""
    return cast_decimals_to_double(
        pricing.branch_price_index(read_ledger(spark, data_dir))
    )


def margin_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit impact of returns, giveaways and below-cost sales by category."""
    return cast_decimals_to_double(pricing.margin_leakage(read_ledger(spark, data_dir)))


def branch_performance_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch report with case- and accent-insensitive grouping of names."""
    report_specs = [REPORTS["branch_performance"]]
    (report,) = build_reports(
        read_ledger(spark, data_dir), report_specs, ignore_case=True
    ).values()
    return cast_decimals_to_double(report)


def city_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's revenue share and the cumulative share."""
    return cast_decimals_to_double(
        cities.city_revenue_concentration(read_ledger(spark, data_dir))
    )


def city_revenue_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by city, ignoring case and accents."""
    return cast_decimals_to_double(
        cities.city_revenue_ignoring_case(read_ledger(spark, data_dir))
    )


def linked_city_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city names connected by shared branch codes."""
    return cast_decimals_to_double(
        cities.linked_city_groups(read_ledger(spark, data_dir))
    )


def basket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose basket value is an outlier for their category."""
    return cast_decimals_to_double(
        baskets.basket_outliers(read_ledger(spark, data_dir))
    )


def rating_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between rating and basket value per category."""
    return cast_decimals_to_double(
        baskets.rating_spend_correlation(read_ledger(spark, data_dir))
    )


def approx_basket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of basket value per city."""
    return cast_decimals_to_double(
        estimates.approx_basket_percentiles(read_ledger(spark, data_dir))
    )


def frequent_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent (category, price) pairs."""
    return estimates.frequent_price_points(read_ledger(spark, data_dir))


def sampled_category_revenue(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate category revenue from a 10% random sample of sales."""
    return estimates.sampled_category_revenue(read_ledger(spark, data_dir), seed=seed)


def repeated_invoice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice IDs in the ledger."""
    return cast_decimals_to_double(
        audits.repeated_invoice_audit(read_ledger(spark, data_dir))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, dropped and malformed rows in the raw export."""
    return audits.quality_report(read_input(spark, data_dir, "pos_export"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, unparseable and distinct values for each field of the raw export."""
    return audits.raw_field_profile(read_input(spark, data_dir, "pos_export"))


def export_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that differ between the raw export and the ledger."""
    export = clean(read_input(spark, data_dir, "pos_export"))
    return cast_decimals_to_double(
        audits.export_ledger_reconciliation(read_ledger(spark, data_dir), export)
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the raw export's sales distribution relative to the ledger."""
    export = clean(read_input(spark, data_dir, "pos_export"))
    return audits.export_drift(read_ledger(spark, data_dir), export)


def sql_text_report(
    spark: SparkSession, data_dir: str, statement: str = ad_hoc.PAYMENT_TRENDS_BY_MONTH
) -> DataFrame:
    """Run ad hoc SQL against ``sales``. Defaults to payment trends by month."""
    return cast_decimals_to_double(
        ad_hoc.run_sql(read_ledger(spark, data_dir), statement)
    )


def sql_sale_hour_report(
    spark: SparkSession,
    data_dir: str,
    statement: str = ad_hoc.SALES_BY_WEEKDAY_AND_HOUR,
) -> DataFrame:
    """Run ad hoc SQL that uses ``hour_of``. Defaults to sales by day of week and hour."""
    return sql_text_report(spark, data_dir, statement)
