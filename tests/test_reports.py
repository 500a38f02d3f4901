"""Edge case tests for reports, using datasets small enough to verify by hand."""

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from tests.rows import assert_same_rows, make_sale, make_sales_df, collect_tuples
from tillbook.functions.exact import cast_decimals_to_double
from tillbook.plans.summaries import store_monthly_summary
from tillbook.reports import (
    audits,
    baskets,
    branch_trends,
    branches,
    categories,
    cities,
    core,
    customer,
    dashboard,
)
from tillbook.reports.ad_hoc import run_sql
from tillbook.reports.catalog import REPORTS, build_reports


@pytest.fixture
def run(spark):
    def run_report(report, rows, *columns):
        return collect_tuples(
            cast_decimals_to_double(report(make_sales_df(spark, rows))), *columns
        )

    return run_report


def test_branch_rank_is_shared_on_ties_with_nulls_last(run):
    rows = [
        make_sale(branch="B"),
        make_sale(branch="A"),
        make_sale(branch="C", profit_margin="-0.1"),
    ]
    rows += [
        make_sale(branch="D", profit_margin=None),
        make_sale(branch="A", city=None),
    ]
    assert run(core.branch_rank_within_city, rows) == [
        (None, "A", 2.5, 1),
        ("Aston", "A", 2.5, 1),
        ("Aston", "B", 2.5, 1),
        ("Aston", "C", -1.0, 3),
        ("Aston", "D", None, 4),
    ]


def test_categories_rank_by_unrounded_revenue_but_sort_by_rounded(run):
    items = [
        ("A", 1, 1),
        ("B", "0.99", "1.01"),
        ("C", "3.03", "0.33"),
        ("Z", "1.43", "0.7"),
    ]
    rows = [
        make_sale(category=name, unit_price=price, quantity=units)
        for name, price, units in items
    ]
    ranks = run(
        core.highest_revenue_categories,
        rows,
        "category",
        "total_revenue",
        "revenue_rank",
    )
    assert ranks == [("A", 1.0, 2), ("B", 1.0, 3), ("C", 1.0, 3), ("Z", 1.0, 1)]


def test_underperforming_branches_excludes_branch_at_average(run):
    prices = {"A": "0.1", "B": "0.2", "C": "0.3"}
    rows = [make_sale(branch=name, unit_price=price) for name, price in prices.items()]
    assert run(core.underperforming_branches, rows) == [("A", "Aston", 0.1, 0.2, -0.1)]


def test_below_average_branches_share_rank_on_ties(run):
    rows = [
        make_sale(branch=name, unit_price=price)
        for name, price in zip("ABCD", [1, 1, 2, 100])
    ]
    ranks = run(branches.all_branches_below_average, rows, "branch", "gap_rank")
    assert_same_rows(ranks, [("A", 1), ("B", 1), ("C", 3)])


def test_division_by_zero_returns_null(run):
    rows = [make_sale(branch=None, unit_price=0)]
    assert run(core.category_profitability, rows) == [("Tea", 0.0, 0.0, None)]
    assert run(core.high_revenue_cities, rows) == [("Aston", 0, 0.0, None)]
    assert run(cities.city_revenue_concentration, rows) == [
        ("Aston", 1, 0.0, None, None)
    ]


def test_lowest_rated_requires_thirty_transactions_and_sorts_nulls_first(run):
    rows = [make_sale(branch="few", rating=1)] * 29 + [
        make_sale(branch="enough", rating=9)
    ] * 30
    rows += [make_sale(branch="unrated", rating=None)] * 30
    result = run(customer.lowest_rated_branches, rows, "branch", "avg_rating")
    assert result == [("unrated", None), ("enough", 9.0)]


def test_unrated_branch_lowers_weighted_rating(run):
    rows = [make_sale(branch="A", rating=8)] * 3 + [make_sale(branch="B", rating=None)]
    assert run(
        lambda df: dashboard.branch_measures(core.branch_performance(df)), rows
    ) == [(40, 6)]


def test_best_branch_includes_all_ties_with_zero_lead(run):
    rows = [
        make_sale(branch="A"),
        make_sale(branch="B"),
        make_sale(branch="C", unit_price=4),
        make_sale(city="Alone"),
    ]
    best_branches = run(branches.best_branch_in_multi_branch_city, rows)
    assert_same_rows(
        best_branches, [("Aston", name, 3, 2.5, 0.0, 6.0) for name in "AB"]
    )


def test_peak_hour_breaks_ties_by_earliest_hour(run):
    rows = [
        make_sale(sale_time=time)
        for time in ("18:00:00", "18:30:00", "9:00:00", "closed")
    ]
    rows += [make_sale(sale_time="9:59:59", sale_date="2023-01-09")]
    assert run(branches.branch_peak_hours, rows) == [
        ("B1", "Aston", "Monday", 4, 9, 2, 2, 1.0)
    ]


def test_trading_gap_requires_fourteen_days_without_sales(run):
    days = ["2023-01-01", "2023-01-15", "2023-01-30"]
    rows = [make_sale(sale_date=day) for day in days] + [
        make_sale(branch="B2", sale_date="2023-01-16")
    ]
    parse_date = datetime.date.fromisoformat
    expected = [
        ("B1", parse_date("2023-01-16"), parse_date("2023-01-29"), 14, False),
        ("B2", parse_date("2023-01-17"), parse_date("2023-01-30"), 14, True),
    ]
    assert_same_rows(run(branch_trends.branch_trading_gaps, rows), expected)


def test_month_without_sales_ends_underperformance_streak(run):
    months = ["2022-11", "2022-12", "2023-01", "2023-03", "2023-04"]
    rows = [
        make_sale(branch=branch, unit_price=price, sale_date=f"{month}-01")
        for month in months
        for branch, price in (("weak", 1), ("strong", 3))
    ]
    streaks = run(branch_trends.underperformance_streaks, rows)
    assert streaks == [("weak", "Aston", "2022-11", "2023-01", 3, 3.0)]


def test_yearly_decline_includes_closed_branches_and_excludes_future_years(run):
    rows = [
        make_sale(branch="closed", sale_date="2022-05-05", category=c)
        for c in ("Tea", None)
    ]
    declines = run(
        branch_trends.branch_yearly_decline, [*rows, make_sale(branch="open")]
    )
    assert declines == [("closed", "Aston", 2023, 20.0, 0.0, 100.0, None, 10.0)]


def test_growth_is_null_when_comparison_month_is_missing(run):
    prices = {"2022-03": 10, "2023-01": 10, "2023-03": 15, "2023-04": 30}
    rows = [
        make_sale(sale_date=f"{month}-01", unit_price=price)
        for month, price in prices.items()
    ]
    growth = run(categories.category_monthly_growth, rows)
    assert sorted(growth)[2:] == [
        ("Tea", "2023-03", 15.0, None, 50.0, 25.0),
        ("Tea", "2023-04", 30.0, 100.0, None, 55.0),
    ]


def test_outliers_exclude_sales_on_iqr_bounds(run):
    prices = ["6.99", 7, *[10] * 6, *[11] * 6, 14, "14.01"]
    rows = [make_sale(unit_price=price) for price in prices]
    outliers = run(baskets.basket_outliers, rows, "total_revenue", "side")
    assert_same_rows(outliers, [(6.99, "low"), (14.01, "high")])


def test_monotonic_increase_has_perfect_rank_correlation(run):
    rows = [
        make_sale(rating=Decimal(10 * n // 4) / 10, unit_price=n**3)
        for n in range(1, 31)
    ]
    rows += [make_sale(category="Flat", unit_price=n) for n in range(30)]
    correlations = {
        row[0]: row[2:] for row in run(baskets.rating_spend_correlation, rows)
    }
    assert correlations["Flat"] == (None, None)
    assert 0.9 < correlations["Tea"][0] < 0.95 and correlations["Tea"][1] == 1.0


def test_audit_classifies_duplicate_invoices(run):
    rows = [make_sale(invoice_id=1, rating=None)] * 2 + [
        make_sale(invoice_id=2, branch=b) for b in "AB"
    ]
    rows += [make_sale(invoice_id=3, quantity=q) for q in (1, 2, 2)] + [
        make_sale(invoice_id=None)
    ] * 2
    expected = [
        (1, 2, 1, 1, "copy", 10.0),
        (2, 2, 2, 2, "reused", 0.0),
        (3, 3, 2, 1, "mixed", 20.0),
    ]
    assert_same_rows(run(audits.repeated_invoice_audit, rows), expected)


def test_null_branch_does_not_link_cities(run):
    outlets = [("1", "C"), ("1", "B"), ("2", "B"), ("2", "A"), (None, "A"), (None, "Z")]
    groups = run(
        cities.linked_city_groups, [make_sale(branch=b, city=c) for b, c in outlets]
    )
    assert_same_rows(
        groups, [*((city, "A", 3, 2, 50.0) for city in "ABC"), ("Z", "Z", 1, 0, 10.0)]
    )


def test_reports_can_ignore_case_and_accents(run):
    report = REPORTS["payment_method_trends"]
    rows = [
        make_sale(payment_method=method)
        for method in ("Chèque", "Chèque", "CHEQUE", "Cash")
    ]
    shares = run(
        lambda df: build_reports(df, [report], ignore_case=True)[report.name], rows
    )
    assert shares == [("Chèque", 3, 75.0, 10.0), ("Cash", 1, 25.0, 10.0)]


def test_reports_match_on_monthly_summary_and_raw_sales(odd_sales, warehouse):
    summary_df = store_monthly_summary(odd_sales, warehouse).read()
    for report in (
        core.branch_performance,
        core.high_revenue_cities,
        core.highest_revenue_categories,
        core.category_profitability,
        core.monthly_revenue_trend,
        dashboard.kpi_overview,
    ):
        assert collect_tuples(report(summary_df)) == collect_tuples(report(odd_sales))


@pytest.mark.parametrize(
    "ending", ["", ";", " ;; \n", "; -- that's all", " -- one; two", "; /* done; */"]
)
def test_run_sql_allows_trailing_semicolon_or_comment(spark, ending):
    statement = "WITH s AS (SELECT * FROM sales) SELECT profit AS `Net; {x}`, '100%;' AS n FROM s"
    result_df = run_sql(make_sales_df(spark, [make_sale()]), statement + ending)
    assert result_df.columns == ["Net; {x}", "n"]
    assert collect_tuples(result_df) == [(Decimal("2.5"), "100%;")]


def test_run_sql_preserves_sort_order_and_supports_describe(spark):
    sales_df = make_sales_df(
        spark, [make_sale(invoice_id=n) for n in range(20)]
    ).repartition(4)
    invoice_ids = collect_tuples(
        run_sql(sales_df, "SELECT invoice_id FROM sales ORDER BY 1 DESC")
    )
    assert invoice_ids == [(n,) for n in reversed(range(20))]
    assert run_sql(sales_df, "DESCRIBE sales;").count() == len(sales_df.columns)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW sales",
        "SET x=1",
        "WITH s AS (SELECT 1) INSERT INTO t FROM s",
        "SELECT 1; SET x=1",
    ],
)
def test_run_sql_rejects_statements_with_side_effects(spark, statement):
    with pytest.raises(ParseException):
        run_sql(make_sales_df(spark, [make_sale()]), statement)


def test_run_sql_allows_duplicate_column_names_and_leading_comments(spark):
    sales_df = make_sales_df(spark, [make_sale()])
    self_join_sql = (
        "SELECT a.profit, b.profit FROM sales a JOIN sales b USING (invoice_id)"
    )
    result_df = cast_decimals_to_double(run_sql(sales_df, self_join_sql))
    assert result_df.dtypes == [("profit", "double")] * 2 and collect_tuples(
        result_df
    ) == [(2.5, 2.5)]
    assert run_sql(sales_df, "-- what is there\n/* ? */ DESCRIBE sales").count() == len(
        sales_df.columns
    )
