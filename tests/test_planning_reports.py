"""Test the inventory, pricing and drift reports on datasets small enough to verify by hand."""

from tests.rows import assert_same_rows, make_sale, make_sales_df, collect_tuples
from tillbook.functions.exact import cast_decimals_to_double
from tillbook.reports.audits import export_drift
from tillbook.reports.inventory import reorder_points, stock_classes
from tillbook.reports.pricing import branch_price_index, margin_leakage

# Service level corresponding to a z-score of exactly 1.
ONE_SIGMA_PROBABILITY = 0.8413447460685429


def test_safety_stock_includes_zero_demand_days(spark):
    days = [f"2023-01-0{day}" for day in range(1, 5)]
    rows = [make_sale(sale_date=day, quantity=3) for day in days]
    rows += [make_sale(sale_date=day, quantity=6, category=None) for day in days[1:3]]
    rows += [make_sale(sale_date=None, quantity=1000)]
    reorder_points_df = reorder_points(
        make_sales_df(spark, rows), lead_days=4, service_level=ONE_SIGMA_PROBABILITY
    )
    expected = [("Tea", 4, 3.0, 0.0, 0.0, 12.0), (None, 4, 3.0, 3.0, 6.0, 18.0)]
    assert_same_rows(collect_tuples(reorder_points_df.drop("branch", "city")), expected)


def test_classifies_categories_by_revenue_and_demand_variability(spark):
    months = [f"2023-0{month}-01" for month in range(1, 5)]
    rows = [make_sale(sale_date=month, unit_price=20) for month in months]
    rows += [
        make_sale(category="Cake", sale_date=month, unit_price="7.5")
        for month in months[:2]
    ]
    rows += [
        make_sale(category="Jam", unit_price=5),
        make_sale(category="Returned", quantity=-1),
    ]
    classes_df = stock_classes(make_sales_df(spark, rows))
    expected = [
        ("Tea", "A", "X"),
        ("Cake", "B", "Y"),
        ("Jam", "C", "Z"),
        ("Returned", "C", "Z"),
    ]
    assert_same_rows(
        collect_tuples(classes_df, "category", "revenue_class", "demand_class"),
        expected,
    )


def test_price_index_controls_for_category_mix(spark):
    rows = [
        make_sale(branch="Cheap", unit_price=9),
        make_sale(branch="Dear", unit_price=11),
    ]
    rows += [make_sale(branch="Jeweller", category=None, unit_price=900)]
    rows += [make_sale(branch="Later", sale_date="2024-01-01", unit_price=30)]
    rows += [
        make_sale(branch="Cheap", unit_price=0),
        make_sale(branch="Dear", quantity=-1),
    ]
    actual = collect_tuples(
        branch_price_index(make_sales_df(spark, rows)), "branch", "price_index"
    )
    assert_same_rows(
        actual, [("Cheap", 0.9), ("Dear", 1.1), ("Jeweller", 1.0), ("Later", 1.0)]
    )


def test_margin_leakage_is_relative_to_profitable_sales(spark):
    rows = [
        make_sale(quantity=4),
        make_sale(quantity=-1),
        make_sale(profit_margin="-0.1"),
    ]
    rows += [make_sale(unit_price=0), make_sale(profit_margin=None)]
    leakage_df = cast_decimals_to_double(margin_leakage(make_sales_df(spark, rows)))
    assert dict(collect_tuples(leakage_df, "kind", "pct_of_earnings")) == {
        "profitable": 100,
        "return": -25,
        "below_cost": -10,
        "giveaway": 0,
        "unknown_margin": None,
    }


def test_detects_relabelled_payment_method_as_drift(spark):
    ledger_df = make_sales_df(
        spark, [make_sale(payment_method=m) for m in ("Cash", "Card")] * 2
    )
    export_df = make_sales_df(
        spark, [make_sale(payment_method=m) for m in ("Cash", "Card", "01", "01")]
    )
    drift = {
        dimension: metrics
        for dimension, *metrics in collect_tuples(export_drift(ledger_df, export_df))
    }
    assert drift.pop("payment_method") == [0.5, 1, "01", 0, 0.5]
    assert [metrics[:2] for metrics in drift.values()] == [[0, 0]] * 4
