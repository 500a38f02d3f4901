"""Test the shared DataFrame operators against plain Python reference results."""

import random
from collections import Counter
from decimal import Decimal, localcontext
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, repeat

from tests.rows import (
    assert_same_rows,
    make_df,
    make_sale,
    make_sales_df,
    collect_tuples,
)
from tillbook.operators import components
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.sizing import SMALL_LIMIT_SETTING, checkpoint_and_measure
from tillbook.operators.spellings import normalize_spellings
from tillbook.operators.totals import totals_by, totals_by_grains
from tillbook.schema import TEXT, LONG, build_schema


def test_running_totals_accumulate_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    rows = [
        {"group": rng.choice(groups), "n": n, "size": rng.randint(-5, 9)}
        for n in range(600)
    ]
    input_df = make_df(session, rows, build_schema(group=TEXT, n=LONG, size=LONG))
    result_df = with_running_totals(input_df, ["group"], [desc("n")], sum=col("size"))

    totals, running_totals = Counter(), {}
    for row in reversed(rows):
        totals[row["group"]] += row["size"]
        running_totals[row["n"]] = totals[row["group"]]
    expected = [
        (row["n"], running_totals[row["n"]], totals[row["group"]]) for row in rows
    ]
    assert_same_rows(
        collect_tuples(result_df, "n", "sum_so_far", "sum_overall"), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, monkeypatch):
    path_nodes = list(range(1, 257))
    random.Random(2).shuffle(path_nodes)
    edges = [*pairwise(path_nodes), *((2000, leaf) for leaf in range(1000, 1200))]
    edges += [*pairwise([3000, 3002, 3001, 3000]), (4000, 4000), (3002, 3000)]
    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda df: iterations.append(1) or large_star(df)
    )

    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=LONG, b=LONG)
    )
    roots = collect_tuples(components.find_component_roots(edges_df))

    expected = [(node, 1) for node in range(2, 257)] + [(3001, 3000), (3002, 3000)]
    expected += [(node, 1000) for node in [*range(1001, 1200), 2000]]
    assert_same_rows(roots, expected)
    assert len(iterations) <= 10


def test_null_join_keys_match_only_nulls(spark):
    left_df = make_df(
        spark, [{"key": key} for key in (None, "", "a")], build_schema(key=TEXT)
    )
    right_df = left_df.where(col("key").isNull()).withColumn("found", lit(True))
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert_same_rows(collect_tuples(joined_df), [(None, True), ("", None), ("a", None)])


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(SMALL_LIMIT_SETTING, "10000")
    assert (
        checkpoint_and_measure(session.range(100)).is_small
        and checkpoint_and_measure(session.range(0).distinct()).is_small
    )
    assert not checkpoint_and_measure(
        session.range(2).withColumn("name", repeat(lit("x"), 9000))
    ).is_small


def two_place_decimals(precision):
    max_unscaled = 10**precision - 1
    edge_cases = st.sampled_from(
        [
            max_unscaled,
            -max_unscaled,
            0,
            1,
            -1,
            2**20 % max_unscaled,
            -(2**20 % max_unscaled),
        ]
    )
    return (edge_cases | st.integers(-max_unscaled, max_unscaled)).map(
        lambda n: Decimal(f"{n}e-2")
    )


@given(
    st.lists(
        st.tuples(
            two_place_decimals(12), two_place_decimals(12), two_place_decimals(4)
        ),
        min_size=60,
    )
)
def test_totals_are_exact_across_full_decimal_range(spark, sale_values):
    rows = [
        make_sale(unit_price=p, quantity=q, profit_margin=m) for p, q, m in sale_values
    ]
    rows.append(
        make_sale(unit_price=0, quantity=0, profit_margin=None, category="No margin")
    )
    metric_columns = ("unit_price_sum", "total_units", "total_revenue", "total_profit")
    totals_df = totals_by(make_sales_df(spark, rows), "category").orderBy("category")
    with localcontext(prec=60):
        expected = tuple(
            map(sum, zip(*((p, q, p * q, p * q * m) for p, q, m in sale_values)))
        )
    assert collect_tuples(totals_df, *metric_columns) == [(0, 0, 0, None), expected]


def test_multi_grain_totals_match_separate_aggregations(odd_sales):
    grains = [("branch", "city"), ("city",), ("sales_month", "time_of_day")]
    for grain, totals_df in totals_by_grains(odd_sales, grains).items():
        assert_same_rows(
            collect_tuples(totals_df), collect_tuples(totals_by(odd_sales, *grain))
        )


def test_reaggregated_totals_match_direct_aggregation(odd_sales):
    fine_grained_df = totals_by(odd_sales, "city", "category", "weekday")
    assert_same_rows(
        collect_tuples(totals_by(fine_grained_df, "weekday")),
        collect_tuples(totals_by(odd_sales, "weekday")),
    )


def test_normalizes_name_variants_to_most_frequent_spelling(spark):
    cities = ["Vélmorra", "Vélmorra", "VELMORRA", "Vélmorra ", None]
    methods = ["cash", "Cash", "Card", "Card", "card"]
    sales_df = make_sales_df(
        spark, [make_sale(city=c, payment_method=m) for c, m in zip(cities, methods)]
    )
    normalized_df = normalize_spellings(sales_df)
    assert normalized_df.columns == sales_df.columns
    expected = zip(["Vélmorra"] * 3 + ["Vélmorra ", None], ["Cash"] * 2 + ["Card"] * 3)
    assert_same_rows(
        collect_tuples(normalized_df, "city", "payment_method"), list(expected)
    )
