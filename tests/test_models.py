"""Test the models against brute-force NumPy fits and on holdout data."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, when

from tests.rows import assert_same_rows, make_sale, make_sales_df, collect_tuples
from tillbook.functions.exact import cast_decimals_to_double
from tillbook.models import queries
from tillbook.models.adjusted_ratings import mix_adjusted_branch_ratings
from tillbook.models.anomalies import unusual_branch_days
from tillbook.models.demand_index import like_for_like_demand_index
from tillbook.models.forecast import branch_demand_forecast
from tillbook.models.low_ratings import low_rating_classifier
from tillbook.models.regression import price_elasticity, spend_driver_regression
from tillbook.models.segments import assortment_recommendations, branch_segments
from tillbook.sources.inputs import read_ledger

NEW_YEAR = datetime.date(2023, 1, 1)
OUTLET_COLUMNS = ["branch", "city"]


def to_pandas(df):
    """Convert to pandas, replacing null branch, city and category values with a placeholder."""
    key_columns = [name for name in (*OUTLET_COLUMNS, "category") if name in df.columns]
    return (
        cast_decimals_to_double(df).fillna("<null>", key_columns).toArrow().to_pandas()
    )


def test_elasticity_recovers_power_law(spark):
    rows = [make_sale(unit_price=2**n, quantity=4096 // 4**n) for n in range(6)] * 5
    rows += [make_sale(category="One price", quantity=n + 1) for n in range(30)]
    rows += [make_sale(category="One quantity", unit_price=n + 1) for n in range(30)]
    rows += [
        make_sale(quantity=-1),
        make_sale(unit_price=0),
        make_sale(category="Too few"),
    ]
    expected = [
        ("Tea", 30, -2.0, np.log(4096), 1.0),
        ("One price", 30, None, None, None),
        ("One quantity", 30, 0.0, 0.0, None),
    ]
    assert_same_rows(
        collect_tuples(price_elasticity(make_sales_df(spark, rows))), expected
    )


def test_spend_regression_matches_dummy_variable_ols(odd_sales):
    sales_pdf = to_pandas(odd_sales).dropna(subset=["rating", "sale_date", "sale_time"])
    sales_pdf = sales_pdf[
        sales_pdf.sale_time.str.fullmatch(r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d")
    ]
    is_weekend = pd.to_datetime(sales_pdf.sale_date).dt.dayofweek >= 5
    is_evening = sales_pdf.sale_time.str.split(":").str[0].astype(int) >= 17
    group_dummies = pd.get_dummies(
        sales_pdf.groupby([*OUTLET_COLUMNS, "category"]).ngroup()
    )
    design = np.column_stack(
        [sales_pdf.rating, is_weekend, is_evening, group_dummies]
    ).astype(float)
    coefficients = np.linalg.lstsq(design, sales_pdf.total_revenue)[0]
    expected = [
        (term, coef, len(sales_pdf))
        for term, coef in zip(("rating", "weekend", "evening"), coefficients)
    ]
    assert_same_rows(collect_tuples(spend_driver_regression(odd_sales)), expected)


def test_spend_regression_returns_null_coefficients_for_collinear_features(spark):
    weekend_evening = {"sale_date": "2023-01-07", "sale_time": "18:00:00"}
    time_overrides = [{}, weekend_evening, weekend_evening]
    rows = [
        make_sale(rating=n, unit_price=n * n, **time_overrides[n % 3]) for n in range(9)
    ]
    actual = collect_tuples(
        spend_driver_regression(make_sales_df(spark, rows)), "coefficient", "row_count"
    )
    assert actual == [(None, 9)] * 3


def test_adjusted_ratings_match_closed_form_ridge_fit(any_sales):
    sales_pdf = to_pandas(any_sales).dropna(subset=["rating"])
    outlets = sales_pdf.groupby(OUTLET_COLUMNS)
    design = np.column_stack(
        [pd.get_dummies(outlets.ngroup()), pd.get_dummies(sales_pdf.category)]
    )
    design = design.astype(float)
    penalty = 30 * np.diag(np.arange(design.shape[1]) < outlets.ngroups)
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ sales_pdf.rating)
    expected = [
        (*outlet, len(group), group.rating.mean(), sales_pdf.rating.mean() + effect)
        for (outlet, group), effect in zip(outlets, effects)
    ]
    assert_same_rows(
        to_pandas(mix_adjusted_branch_ratings(any_sales)).values.tolist(), expected
    )


def test_demand_index_reproduces_marginal_totals(any_sales):
    sales_pdf = to_pandas(any_sales).dropna(subset=["sale_date"])
    counts = pd.crosstab(
        [sales_pdf.branch, sales_pdf.city], sales_pdf.sale_date.map("{:%Y-%m}".format)
    )
    index_pdf = to_pandas(like_for_like_demand_index(any_sales)).set_index(
        "sales_month"
    )
    index_pdf = index_pdf.loc[counts.columns]

    factors = (counts > 0) * index_pdf.demand_index
    fitted_counts = factors.mul(counts.sum(axis=1) / factors.sum(axis=1), axis=0)
    np.testing.assert_allclose(fitted_counts.sum(), counts.sum(), rtol=1e-10)
    assert index_pdf.demand_index.mean() == pytest.approx(1)
    assert index_pdf.transaction_count.tolist() == counts.sum().tolist()
    assert index_pdf.active_branches.tolist() == (counts > 0).sum().tolist()


def test_demand_index_chains_growth_across_short_lived_branches(spark):
    """Each branch is active for two months and has three times as many sales in the second."""
    rows = [
        make_sale(branch=str(month), sale_date=datetime.date(2023, month + offset, 1))
        for month in range(1, 9)
        for offset in (0, 1, 1, 1)
    ]
    index_df = like_for_like_demand_index(make_sales_df(spark, rows)).orderBy(
        "sales_month"
    )
    growth = 3.0 ** np.arange(9)
    np.testing.assert_allclose(
        to_pandas(index_df).demand_index, growth / growth.mean(), rtol=1e-9
    )


def test_demand_index_handles_disconnected_months(spark):
    rows = [
        make_sale(sale_date=day) for day in ("2023-01-01", "2023-02-01", "2023-02-02")
    ]
    rows += [make_sale(branch="Lone", sale_date="1999-01-01")]
    index_df = like_for_like_demand_index(make_sales_df(spark, rows))
    index_by_month = dict(collect_tuples(index_df, "sales_month", "demand_index"))
    assert index_by_month["2023-02"] / index_by_month["2023-01"] == pytest.approx(2)
    assert index_by_month["1999-01"] > 0 and sum(
        index_by_month.values()
    ) == pytest.approx(3)


def test_segments_converge_and_explain_category_mix_variance(any_sales):
    sales_pdf = to_pandas(any_sales)
    counts = pd.crosstab([sales_pdf.branch, sales_pdf.city], sales_pdf.category)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments_pdf = (
        to_pandas(branch_segments(any_sales)).set_index(OUTLET_COLUMNS).sort_index()
    )
    assert segments_pdf.index.equals(profiles.index) and set(segments_pdf.segment) == {
        1,
        2,
        3,
        4,
    }

    centroids = profiles.groupby(segments_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]
    np.testing.assert_allclose(segments_pdf.distance, assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segment_inertia_is_stable_across_seeds(sample_sales):
    def compute_inertia(seed):
        distances = to_pandas(branch_segments(sample_sales, seed=seed)).distance
        return (distances**2).sum()

    assert compute_inertia(1) == pytest.approx(compute_inertia(100))


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_distinct_profiles_get_separate_segments_up_to_segment_limit(spark, profiles):
    rows = [
        make_sale(branch=str(branch), category="Tea" if n < branch else None)
        for branch in range(profiles)
        for n in range(30)
    ]
    rows += [
        make_sale(branch=f"copy {branch}", category=None) for branch in range(40)
    ] * 30
    assignments = collect_tuples(
        branch_segments(make_sales_df(spark, rows)), "segment", "distance"
    )
    assert {segment for segment, _ in assignments} == set(range(1, profiles + 1))
    assert max(distance for _, distance in assignments) < 1e-12


def test_recommendations_use_peers_from_same_segment(spark):
    category_mixes = {
        "town": {"Tea": 120, "Cake": 60, "Jam": 20},
        "farm": {"Seed": 150, "Rope": 50},
    }
    rows = [
        make_sale(branch=f"{branch_type} {number}", category=category)
        for branch_type, mix in category_mixes.items()
        for number in range(5)
        for category, count in mix.items()
        for _ in range(count)
        if (branch_type, number, category) != ("town", 0, "Jam")
    ]
    rows += [make_sale(branch=None), make_sale(category=None)]
    recommendations_df = assortment_recommendations(
        make_sales_df(spark, rows), segments=2
    ).drop("segment")
    assert_same_rows(
        collect_tuples(recommendations_df),
        [("town 0", "Aston", "Jam", 1, 4, 0.0, 0.1, 18.0, 180.0)],
    )


def test_recommendations_recover_held_out_category(sample_sales):
    high_volume_df = sample_sales.groupBy("branch").count().where("count >= 200")
    holdout_branches = sorted(
        branch for (branch,) in collect_tuples(high_volume_df, "branch")
    )[::6]
    is_holdout = col("branch").isin(holdout_branches) & (
        col("category") == "Paper and pens"
    )
    recommendations_df = assortment_recommendations(sample_sales.where(~is_holdout))
    assert (
        recommendations_df.where(is_holdout).count() >= 0.8 * len(holdout_branches) > 0
    )


def test_recommendations_include_branch_with_null_city(spark):
    peer_rows = [
        make_sale(branch=name, category=c)
        for name in "AB"
        for c in ("Tea", "Oil", None)
    ] * 50
    rows = [*peer_rows, *[make_sale(branch="C", city=None)] * 100]
    recommendations_df = assortment_recommendations(
        make_sales_df(spark, rows), segments=1
    )
    assert collect_tuples(
        recommendations_df.where("city IS NULL"), "branch", "category"
    ) == [("C", "Oil")]


def test_detects_injected_anomalies_and_ignores_network_wide_spike(spark):
    rng = random.Random(3)
    days = [NEW_YEAR + datetime.timedelta(n) for n in range(120)]
    injected_anomalies = {
        ("B1", days[20]): ({"quantity": 6}, "high_revenue"),
        ("B2", days[40]): ({"quantity": "0.1"}, "low_revenue"),
        ("B3", days[60]): ({"payment_method": "Voucher"}, "payment_mix"),
        ("B4", days[80]): ({"rating": 3}, "low_ratings"),
    }
    rows = [
        make_sale(
            branch=branch,
            sale_date=day,
            unit_price=rng.randint(5, 15),
            payment_method=rng.choice(["Cash", "Card", "Card", None]),
            rating=rng.choice([5, 6, 7, 8, 9, None]),
        )
        | injected_anomalies.get((branch, day), [{}])[0]
        for day in days
        for branch in ("B1", "B2", "B3", "B4", "B5")
        for _ in range(60 if day in days[100:107] else 20)
    ]
    rows += [
        make_sale(branch="New", unit_price=9999),
        make_sale(sale_date=None),
        make_sale(branch=None),
    ]
    actual = collect_tuples(
        unusual_branch_days(make_sales_df(spark, rows)),
        "branch",
        "sale_date",
        "reasons",
    )
    assert_same_rows(
        actual,
        [
            (*branch_day, reason)
            for branch_day, (_, reason) in injected_anomalies.items()
        ],
    )


def test_typical_return_in_low_volume_branch_is_not_anomalous(spark):
    days = [NEW_YEAR + datetime.timedelta(n) for n in range(60)]
    rows = [
        make_sale(sale_date=day, unit_price=5 * 2 ** (n % 5))
        for n, day in enumerate(days[2:])
    ]
    rows += [make_sale(sale_date=days[0], unit_price=20, quantity=-1)]
    rows += [make_sale(sale_date=days[1], unit_price=20, quantity=-30)]
    actual = collect_tuples(
        unusual_branch_days(make_sales_df(spark, rows)), "sale_date", "reasons"
    )
    assert actual == [(days[1], "low_revenue")]


def test_anomaly_rate_is_low(any_sales):
    branch_day_count = any_sales.select(*OUTLET_COLUMNS, "sale_date").distinct().count()
    assert 0 < unusual_branch_days(any_sales).count() < 0.1 * branch_day_count


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, size):
    forecast_pdf = to_pandas(
        queries.branch_demand_forecast(spark, str(data_root / size))
    )

    def sum_squared_errors(prediction):
        return ((prediction - forecast_pdf.actual_units) ** 2).sum()

    assert sum_squared_errors(forecast_pdf.forecast_units) < min(
        0.7 * sum_squared_errors(forecast_pdf.last_year_units), sum_squared_errors(0)
    )


def test_forecast_reports_actuals_without_data_leakage(odd_sales):
    keys = [*OUTLET_COLUMNS, "category", "sales_month"]
    forecast_pdf = (
        to_pandas(branch_demand_forecast(odd_sales, NEW_YEAR))
        .set_index(keys)
        .sort_index()
    )
    train_df = odd_sales.where(col("sale_date") < NEW_YEAR)
    train_only_forecast_pdf = (
        to_pandas(branch_demand_forecast(train_df, NEW_YEAR))
        .set_index(keys)
        .sort_index()
    )
    pd.testing.assert_series_equal(
        forecast_pdf.forecast_units,
        train_only_forecast_pdf.forecast_units,
        check_exact=True,
    )
    assert (
        np.isfinite(forecast_pdf.forecast_units).all()
        and (forecast_pdf.forecast_units >= 0).all()
    )

    sales_pdf = to_pandas(odd_sales).dropna(subset=["sale_date"])
    sales_pdf["sales_month"] = sales_pdf.sale_date.map("2023-{:%m}".format)
    for column, year in (("actual_units", 2023), ("last_year_units", 2022)):
        units_sold = (
            sales_pdf[pd.to_datetime(sales_pdf.sale_date).dt.year == year]
            .groupby(keys)
            .quantity.sum()
        )
        expected = units_sold.reindex(forecast_pdf.index).fillna(0)
        np.testing.assert_allclose(forecast_pdf[column], expected, atol=1e-9)
    assert len(forecast_pdf) == 12 * len(units_sold.groupby(keys[:3]))


def test_forecast_extends_steady_demand_and_is_near_zero_for_closed_branch(spark):
    months = [
        datetime.date(year, month, 1) for year in (2021, 2022) for month in range(1, 13)
    ]
    rows = [make_sale(branch="open", sale_date=day, quantity=2) for day in months] * 100
    rows += [
        make_sale(branch="closed", sale_date=day, quantity=2) for day in months[:15]
    ] * 5
    forecast_by_branch = to_pandas(
        branch_demand_forecast(make_sales_df(spark, rows), NEW_YEAR)
    ).groupby("branch")
    np.testing.assert_allclose(
        forecast_by_branch.get_group("open").forecast_units, 200, rtol=0.03
    )
    assert forecast_by_branch.get_group("closed").forecast_units.max() < 0.01


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_classifier_beats_base_rate_baseline(spark, data_root, size):
    sales_df = read_ledger(spark, str(data_root / size))
    is_low = (col("rating") < 6).cast("double")
    base_rate = sales_df.where(col("sale_date") < NEW_YEAR).agg(avg(is_low)).first()[0]
    brier_scores = [
        avg((prediction - is_low) ** 2)
        for prediction in (col("low_probability"), base_rate)
    ]
    model_error, baseline_error = (
        low_rating_classifier(sales_df, NEW_YEAR).agg(*brier_scores).first()
    )
    assert model_error < 0.92 * baseline_error


def test_classifier_scores_all_holdout_sales_without_label_leakage(odd_sales):
    is_holdout = col("sale_date") >= NEW_YEAR
    masked_df = odd_sales.withColumns(
        {"rating": when(~is_holdout, col("rating")), "invoice_id": -col("invoice_id")}
    )
    columns = ("branch", "category", "sale_date", "low_probability")
    scores = collect_tuples(low_rating_classifier(odd_sales, NEW_YEAR), *columns)
    masked_scores = collect_tuples(low_rating_classifier(masked_df, NEW_YEAR), *columns)
    assert_same_rows(scores, masked_scores)
    assert len(scores) == odd_sales.where(is_holdout).count()
    assert all(0 < score[-1] < 1 for score in scores)


@pytest.mark.parametrize("past_ratings", [[], [9], [1, 1], [1, 9]])
def test_classifier_handles_empty_or_minimal_training_data(spark, past_ratings):
    rows = [make_sale(sale_date="2022-06-01", rating=rating) for rating in past_ratings]
    rows += [
        make_sale(),
        make_sale(branch="New", category=None, sale_time=None, rating=None),
    ]
    scores = collect_tuples(
        low_rating_classifier(make_sales_df(spark, rows), NEW_YEAR), "low_probability"
    )
    assert len(scores) == 2 and all(0 <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize(
    "model",
    [
        queries.mix_adjusted_branch_ratings,
        queries.like_for_like_demand_index,
        queries.branch_segments,
        queries.assortment_recommendations,
        queries.unusual_branch_days,
        queries.branch_demand_forecast,
        queries.low_rating_classifier,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
