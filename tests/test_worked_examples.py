"""Query tests with hand-calculated results, covering ties, nulls and boundary values."""

import datetime
from decimal import Decimal

import pytest

from tests import odd_tables
from tests.rows import assert_same_rows, make_sale, make_sales_df, collect_tuples
from tillbook.operators.totals import totals_by
from tillbook.registry import QUERIES

# Revenues are 10, 10, -5, 0.005, 30 and 2. The default sale date, 2023-01-02, is a Monday.
SALES = [
    make_sale(),
    make_sale(),
    make_sale(
        unit_price=5,
        quantity=-1,
        sale_date="2023-01-01",
        payment_method="Card",
        rating="5.9",
    ),
    make_sale(
        category="Rice",
        unit_price="0.01",
        quantity="0.5",
        sale_date="2023-02-04",
        rating=None,
    ),
    make_sale(
        category=None, unit_price=30, branch="B2", city=None, sale_date=None, rating=8
    ),
    make_sale(
        category="Oil",
        unit_price=1,
        quantity=2,
        payment_method=None,
        profit_margin=None,
    ),
]

# One branch per city. Branch n has revenue n, except that the last two tie at 19.
CHAIN_SALES = [
    make_sale(branch=f"B{n:02}", city=f"C{n:02}", unit_price=min(n, 19))
    for n in range(1, 21)
]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query_name, sales, *columns, **tables):
        data_dir = odd_tables.write(
            tmp_path_factory.mktemp(query_name), {"sales_ledger": sales, **tables}
        )
        return collect_tuples(QUERIES[query_name](spark, data_dir), *columns)

    return run_query


def test_top_categories_break_ties_by_name_with_nulls_first(run):
    expected = [
        ("Oil", 2, 1, 2),
        (None, 1, 1, 30),
        ("Tea", 1, 3, 15),
        ("Rice", 0.5, 1, 0.01),
    ]
    assert run("top_selling_products", SALES) == expected
    headline = run("headline_top_categories", SALES, "category", "total_revenue")
    assert headline == [("Oil", 2), (None, 30), ("Tea", 15)]


def test_monthly_and_weekday_reports_sort_null_dates_first(run):
    expected_months = [
        (None, 30, 1, 30),
        ("2023-01", 17, 4, 4.25),
        ("2023-02", 0.01, 1, 0.01),
    ]
    assert run("monthly_revenue_trend", SALES) == expected_months
    assert run("day_of_week_pattern", SALES) == [
        (None, 1, 30, 30),
        ("Sunday", 1, -5, -5),
        ("Monday", 3, 22, 7.33),
        ("Saturday", 1, 0.01, 0.01),
    ]


def test_categories_sort_by_revenue_within_payment_method(run):
    assert run("category_by_payment_method", SALES) == [
        (None, "Oil", 1, 2),
        ("Card", "Tea", 1, -5),
        ("Cash", None, 1, 30),
        ("Cash", "Tea", 2, 20),
        ("Cash", "Rice", 1, 0.01),
    ]


def test_cube_distinguishes_totals_from_null_values(run):
    cube = {row[:4]: row[4:] for row in run("dashboard_cube", SALES)}
    assert len(cube) == 4 * 4 + 3 * 2 + 1
    assert cube[7, None, None, None] == pytest.approx((6, 2, 47.005, 11.25125, 6.98))
    assert cube[3, None, None, None] == (1, 1, 30, 7.5, 8)
    assert cube[0, "Aston", "Oil", 2023] == (1, 1, 2, None, 7)


def test_top_n_reports_break_ties_by_name_and_apply_limit(run):
    top_ids = [19, 20, *range(18, 5, -1)]
    expected = [
        (rank, f"B{n:02}", f"C{n:02}", min(n, 19)) for rank, n in enumerate(top_ids, 1)
    ]
    assert sorted(run("top_branches_by_revenue", CHAIN_SALES)) == expected
    assert run("headline_top_branches", CHAIN_SALES, "branch") == [
        (f"B{n}",) for n in top_ids[:5]
    ]
    assert run("headline_top_cities", CHAIN_SALES, "city") == [
        (f"C{n}",) for n in top_ids[:5]
    ]
    gaps = run(
        "headline_furthest_below_average",
        CHAIN_SALES,
        "revenue_gap_vs_avg",
        "report_rows",
    )
    assert gaps == [(gap, 10) for gap in (-9.45, -8.45, -7.45, -6.45, -5.45)]


def test_digest_includes_available_rows_from_each_report(run):
    digest = {row[:2]: row[2:] for row in run("key_insights_digest", SALES)}
    assert len(digest) == 3 + 2 + 2 + 1 + 4 + 1 + 3
    assert digest["top_selling_products", 2] == (None, 1, 4)
    assert digest["high_revenue_cities", 2] == ("Aston", 17.01, 2)
    assert digest["underperforming_branches", 1] == ("B1", -6.5, 1)
    assert digest["category_profitability", 4] == ("Oil", None, 4)
    assert digest["rating_vs_spend", 3] == ("3. High (8+)", 15, 3)


def test_payment_mix_includes_branch_and_network_shares(run):
    expected = [
        ("B1", "Aston", "Cash", 3, 60.0, 400 / 6, 20.005 / 3),
        ("B1", "Aston", "Card", 1, 20.0, 100 / 6, -5.0),
        ("B1", "Aston", None, 1, 20.0, 100 / 6, 2.0),
        ("B2", None, "Cash", 1, 100.0, 400 / 6, 30.0),
    ]
    assert_same_rows(run("payment_mix_by_branch", SALES), expected)


def test_leaders_and_laggards_require_thirty_ratings(run):
    rows = [
        make_sale(branch=name, rating=score)
        for name, score in (("A", 9), (None, 9), ("C", 3))
    ] * 30
    rows += [make_sale(branch="D", rating=1)] * 29 + [
        make_sale(branch="D", rating=None)
    ]
    columns = ("side", "position", "branch", "network_avg_rating")
    result = run("rating_leaders_and_laggards", rows, *columns)
    rankings = {"leader": [None, "A", "C"], "laggard": ["C", None, "A"]}
    expected = [
        (side, *entry, 659 / 119)
        for side in rankings
        for entry in enumerate(rankings[side], 1)
    ]
    assert_same_rows(result, expected)


def test_uplift_requires_both_tiers_and_positive_low_tier_spend(run):
    rating_prices = [("5.9", 10), (6, 99), ("7.9", 99), (8, 12), (10, 18), (None, 99)]
    rows = [
        make_sale(branch="U", rating=rating, unit_price=price)
        for rating, price in rating_prices
    ]
    expected = [
        ("U", "Aston", 1, 2, 10.0, 15.0, 50.0),
        ("B1", "Aston", 1, 1, -5.0, 10.0, None),
        ("B2", None, 0, 1, None, 30.0, None),
    ]
    assert_same_rows(
        run("satisfaction_spend_uplift", [*rows, *SALES, make_sale(rating=9)]), expected
    )


def test_top_categories_per_branch_includes_ties_at_rank_three(run):
    units = {"A": 5, "B": 4, "C": 3, None: 3, "E": 2}
    rows = [make_sale(category=name, quantity=count) for name, count in units.items()]
    result = run("top_categories_per_branch", rows, "category", "units_rank")
    assert_same_rows(result, [("A", 1), ("B", 2), ("C", 3), (None, 3)])


def test_rolling_totals_respect_7_and_28_day_window_bounds(run):
    prices = {1: 1, 7: 10, 8: 100, 28: 1000, 29: 10_000}
    rows = [
        make_sale(sale_date=f"2023-01-{day:02}", unit_price=price)
        for day, price in prices.items()
    ]
    result = sorted(
        row[3:]
        for row in run("rolling_branch_revenue", [*rows, make_sale(sale_date=None)])
    )
    assert result == [
        (1, 1, 1, 1),
        (10, 11, 11, 2),
        (100, 110, 111, 3),
        (1000, 1000, 1111, 4),
        (10_000, 11_000, 11_110, 4),
    ]


def test_volume_and_margin_ranks_handle_ties_and_nulls(run):
    expected = [
        ("Oil", 2.0, None, 1, None, None),
        (None, 1.0, 25.0, 2, 1, 1),
        ("Tea", 1.0, 25.0, 2, 1, 1),
        ("Rice", 0.5, 25.0, 4, 1, 3),
    ]
    assert_same_rows(run("volume_vs_margin", SALES), expected)


def test_seasonality_counts_months_without_sales_as_zero(run):
    units = {"2022-01-31": 4, "2023-01-01": 6, "2022-06-15": 3}
    result = run(
        "category_seasonality",
        [make_sale(sale_date=day, quantity=units[day]) for day in units],
    )
    nonzero_months = {1: (2, 5.0, 5.0), 6: (1, 3.0, 3.0)}
    assert_same_rows(
        result,
        [("Tea", m, *nonzero_months.get(m, (1, 0.0, 0.0))) for m in range(1, 13)],
    )


def test_price_volume_bridge_requires_positive_units_in_consecutive_years(run):
    sales_by_year = {
        2018: (1, 1),
        2020: (2, 10),
        2021: (3, 12),
        2022: (3, -1),
        2023: (3, 5),
    }
    rows = [
        make_sale(sale_date=f"{y}-12-31", unit_price=p, quantity=n)
        for y, (p, n) in sales_by_year.items()
    ]
    assert_same_rows(
        run("price_volume_bridge", rows), [("Tea", 2021, 2.0, 3.0, 16.0, 4.0, 12.0)]
    )


def test_frequent_price_points_require_at_least_one_in_a_thousand_rows(run):
    rows = (
        [make_sale()] * 2996
        + [make_sale(category=None)] * 3
        + [make_sale(unit_price="10.01")]
    )
    expected = [("Tea", 10, 2996, 3000), (None, 10, 3, 3000)]
    assert_same_rows(run("frequent_price_points", rows), expected)


def test_city_name_variants_are_grouped_under_most_frequent_spelling(run):
    outlets = [
        ("b1", "Évry"),
        ("B1", "evry"),
        ("B2", "evry"),
        (None, "EVRY"),
        ("B1", "evry "),
    ]
    outlets += [("B3", "oslo"), ("B3", "Oslo"), (None, None)]
    result = run(
        "city_revenue_ignoring_case", [make_sale(branch=b, city=c) for b, c in outlets]
    )
    expected = [
        ("evry", 3, 2, 4),
        ("evry ", 1, 1, 1),
        ("Oslo", 2, 1, 2),
        (None, 0, 0, 1),
    ]
    assert_same_rows(result, [(*row, 10.0 * row[-1]) for row in expected])


def test_replenishment_orders_whole_cases_for_active_branches_only(run):
    def make_stock_count(count_id, category, **overrides):
        defaults = {
            "branch": "B1",
            "counted_on": "2023-06-01",
            "on_hand": 5,
            "on_order": None,
        }
        item_fields = {
            "count_id": count_id,
            "category": category,
            "lead_days": 3,
            "case_units": 6,
        }
        return defaults | item_fields | overrides

    days = ("2023-06-01", "2023-06-02")
    rows = [
        make_sale(category=c, quantity=2, sale_date=d)
        for c in ("Tea", "Oil", "Rice")
        for d in days
    ]
    rows += [make_sale(branch="Open", sale_date="2023-03-05")]
    rows += [make_sale(branch="Shut", sale_date="2023-03-04")]
    stock_counts = [
        make_stock_count(1, "Tea", on_hand=99),
        *[make_stock_count(2, "Tea")] * 2,
        make_stock_count(3, "Tea", on_hand=None),
    ]
    stock_counts += [make_stock_count(4, "Oil", on_order=11)]
    stock_counts += [
        make_stock_count(5, "Tea", branch="Open", on_hand=-3, case_units=0)
    ]
    counted_on = datetime.date(2023, 6, 1)
    expected = [
        ("B1", "Tea", 14.0, counted_on, 2.0, 3.0, 12, "order"),
        ("B1", "Oil", 14.0, counted_on, 2.0, 14.0, 0, "enough"),
        ("B1", "Rice", 14.0, None, None, None, None, "uncounted"),
        ("Open", "Tea", 7.0, counted_on, 0.0, 0.0, 7, "order"),
    ]
    assert_same_rows(
        run("replenishment_orders_job", rows, stock_counts=stock_counts), expected
    )


def test_calendar_dimension_includes_every_day_and_null_member(run):
    members = {row[:3]: row[3:] for row in run("dashboard_model_job", SALES)}
    assert len(members) == 2 + 4 + 3 + (35 + 1)
    assert members["calendar", "2023-01-03", None] == (0, None, None)
    assert (
        members["calendar", None, None] == members["branch", "B2", None] == (1, 30, 7.5)
    )
    assert members["payment_method", None, None] == (1, 2, None)


def test_sql_sale_hour_is_null_for_unparseable_times(run):
    times = ["9:05:00", "09:05:00", "23:59:59", "24:00:00", "closed", "9:05:00\n", None]
    result = run("sql_sale_hour_report", [make_sale(sale_time=time) for time in times])
    counts_by_hour = {9: 2, 23: 1, None: 4}
    assert_same_rows(
        result, [("Monday", hour, n, 10.0 * n) for hour, n in counts_by_hour.items()]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_of_max_values_are_exact(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    max_sale = make_sale(
        unit_price="9999999999.99", quantity="9999999999.99", profit_margin="99.99"
    )
    (profit,) = (
        totals_by(make_sales_df(session, [max_sale] * 1200))
        .select("total_profit")
        .first()
    )
    assert profit == Decimal(f"{1200 * (10**12 - 1) ** 2 * 9999}e-6")
