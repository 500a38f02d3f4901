"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.rows import collect_tuples
from tillbook.plans.summaries import store_invoice_sketches
from tillbook.reports import estimates


def group_revenues_by(sales_df, key_column):
    groups = defaultdict(list)
    for key, revenue in collect_tuples(sales_df, key_column, "total_revenue"):
        groups[key].append(float(revenue))
    return groups


def test_approx_percentiles_are_within_rank_error_bound(any_sales):
    revenues_by_city = {
        city: sorted(values)
        for city, values in group_revenues_by(any_sales, "city").items()
    }
    actual = collect_tuples(
        estimates.approx_basket_percentiles(any_sales.repartition(5))
    )
    assert {city: count for city, count, *_ in actual} == {
        c: len(v) for c, v in revenues_by_city.items()
    }
    for city, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (
                bisect_left(revenues_by_city[city], value)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                bisect_right(revenues_by_city[city], value)
                >= (quantile - 0.001) * count - 1
            )


def test_stored_sketches_estimate_distinct_invoices_across_months(any_sales, warehouse):
    invoices_by_period = defaultdict(list)
    for invoice_id, sale_date in collect_tuples(
        any_sales.select("invoice_id", "sale_date").dropna()
    ):
        for period in (f"{sale_date:%Y-%m}", f"{sale_date:%Y}", "all"):
            invoices_by_period[period].append(invoice_id)

    sketches_df = store_invoice_sketches(any_sales, warehouse).read()
    actual = collect_tuples(estimates.distinct_invoices_by_period(sketches_df))
    assert {period: row_count for period, row_count, _ in actual} == {
        p: len(v) for p, v in invoices_by_period.items()
    }
    for period, _, estimate in actual:
        distinct_count = len(set(invoices_by_period[period]))
        assert abs(estimate - distinct_count) <= max(2, 0.04 * distinct_count)


def test_sampled_revenue_is_within_five_standard_errors(any_sales):
    revenues_by_category = group_revenues_by(any_sales, "category")
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(estimates.sampled_category_revenue(any_sales))
    }
    large_categories = {
        category: values
        for category, values in revenues_by_category.items()
        if len(values) >= 500
    }
    assert large_categories
    for category, values in large_categories.items():
        sample_size, estimated_revenue = actual[category]
        assert abs(sample_size - len(values) / 10) <= 1.5 * math.sqrt(len(values))
        assert abs(estimated_revenue - sum(values)) <= 15 * math.hypot(*values)


def test_sampling_is_deterministic_per_seed(sample_sales):
    baseline, same_seed_result, other_seed_result = (
        set(collect_tuples(estimates.sampled_category_revenue(sample_sales, seed=seed)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_result != other_seed_result
