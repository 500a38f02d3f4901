"""Test the physical plan properties that let reports scale to large tables."""

from pathlib import Path

import pytest

from tests.plans import get_parquet_scans, get_executed_plan, walk_plan
from tests.rows import make_sale, make_sales_df, collect_tuples
from tillbook.operators.cleaning import clean
from tillbook.plans.load import load_database, load_ledger
from tillbook.plans.queries import read_export_files
from tillbook.reports import branch_trends, core, customer, dashboard, estimates
from tillbook.reports.audits import export_ledger_reconciliation
from tillbook.reports.catalog import REPORTS
from tillbook.sources.inputs import read_input

SINGLE_PASS_QUERIES = [
    *(report.build for report in REPORTS.values()),
    dashboard.kpi_overview,
    dashboard.dashboard_cube,
    branch_trends.underperformance_streaks,
    branch_trends.branch_trading_gaps,
    branch_trends.rolling_branch_revenue,
    estimates.frequent_price_points,
]


@pytest.mark.parametrize("report", SINGLE_PASS_QUERIES)
def test_sales_are_scanned_once_and_aggregated_before_shuffle(sample_sales, report):
    plan = get_executed_plan(report(sample_sales))
    assert len(get_parquet_scans(plan)) == 1
    for node in plan:
        assert not any(
            keyword in node.nodeName()
            for keyword in ("Python", "Cartesian", "NestedLoop")
        )
        if node.nodeName() == "Exchange":
            assert any(
                "Aggregate" in descendant.nodeName() for descendant in walk_plan(node)
            )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (core.top_selling_products, {"category", "unit_price", "quantity"}),
        (core.monthly_revenue_trend, {"sale_date", "unit_price", "quantity"}),
        (customer.lowest_rated_branches, {"branch", "city", "rating"}),
    ],
)
def test_scan_prunes_unused_columns(sample_sales, report, columns):
    (scan,) = get_parquet_scans(get_executed_plan(report(sample_sales)))
    assert set(scan.requiredSchema().fieldNames()) == columns


@pytest.mark.parametrize(
    "report",
    [
        core.high_revenue_cities,
        core.underperforming_branches,
        customer.lowest_rated_branches,
    ],
)
def test_top_n_reports_avoid_full_sort(sample_sales, report):
    node_names = {node.nodeName() for node in get_executed_plan(report(sample_sales))}
    assert "TakeOrderedAndProject" in node_names and "Sort" not in node_names


def test_cleaning_avoids_shuffles_and_parses_each_field_once(spark, sample_dir):
    plan = get_executed_plan(clean(read_input(spark, sample_dir, "pos_export")))
    assert "Exchange" not in {node.nodeName() for node in plan}
    # Exclude scans: their descriptions repeat the parent filter, which they do not evaluate.
    non_scan_nodes = [node for node in plan if node not in get_parquet_scans(plan)]
    assert sum(node.simpleString(1000).count("RLIKE") for node in non_scan_nodes) == 5


def test_cleaning_delivered_files_splits_each_line_once(spark, sample_dir):
    plan = get_executed_plan(clean(read_export_files(spark, sample_dir)))
    assert (
        sum(node.simpleString(1000).count("regexp_extract_all") for node in plan) == 1
    )


def test_reconciliation_prunes_month_partitions_absent_from_export(spark, warehouse):
    load_ledger(
        make_sales_df(spark, [make_sale(), make_sale(sale_date="2023-02-02")]),
        warehouse,
    )
    for file in Path(warehouse.sales.path).glob(
        "data/*/sales_month=2023-02-01/*.parquet"
    ):
        file.write_bytes(b"made unreadable for the test")
    result_df = export_ledger_reconciliation(
        warehouse.sales.read(), make_sales_df(spark, [make_sale()] * 2)
    )
    assert collect_tuples(result_df, "sales_month", "status") == [
        ("2023-01", "changed")
    ]
