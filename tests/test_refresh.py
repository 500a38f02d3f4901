"""Test full refresh outputs and resuming interrupted runs."""

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import make_arrow_table, make_raw_row, collect_tuples
from tillbook.operators.cleaning import clean
from tillbook.plans import refresh, report_files
from tillbook.plans.refresh import STAGES, RefreshRecord, run_refresh
from tillbook.reports.catalog import CUSTOMER_REPORTS, REPORTS, build_reports
from tillbook.reports.dashboard import HEADLINES
from tillbook.schema import RAW_TRANSACTION
from tillbook.sources import files
from tillbook.sources.exports import read_export
from tillbook.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def export(odd_dir):
    return f"{odd_dir}/pos_export.parquet"


@pytest.fixture(scope="module")
def unbroken(spark, export, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    assert run_refresh(export, warehouse) == list(STAGES)
    return warehouse


def read_report_bytes(warehouse):
    return {
        path.name: path.read_bytes()
        for path in Path(warehouse.root).glob("reports/[!.]*")
    }


def get_file_mtimes(warehouse):
    return {
        p: p.stat().st_mtime_ns for p in Path(warehouse.root).rglob("*") if p.is_file()
    }


@pytest.mark.parametrize("name", REPORTS)
def test_csv_file_matches_report_rows_in_order(spark, export, unbroken, name):
    report_df = REPORTS[name].build(clean(read_export(spark, export)))
    with open(unbroken.report_file(name), encoding="utf-8", newline="") as file:
        header, *csv_rows = csv.reader(file)

    def format_value(value):
        return (
            ""
            if value is None
            else f"{value:.2f}" if isinstance(value, Decimal) else str(value)
        )

    assert header == report_df.columns
    assert csv_rows == [
        [format_value(value) for value in row] for row in report_df.collect()
    ]


def test_stopped_refresh_resumes_without_rewriting_completed_outputs(
    export, warehouse, unbroken
):
    assert run_refresh(export, warehouse, stop_after="branch_performance") == list(
        STAGES[:4]
    )
    assert set(read_report_bytes(warehouse)) == {f"{name}.csv" for name in STAGES[1:4]}
    completed_mtimes = get_file_mtimes(warehouse)
    # Simulate a partial file left by a crashed writer.
    Path(warehouse.report_file("high_revenue_cities")).write_text("city,branch_co")

    assert run_refresh(export, warehouse) == list(STAGES[4:])
    assert completed_mtimes.items() <= get_file_mtimes(warehouse).items()
    assert read_report_bytes(warehouse) == read_report_bytes(unbroken)


def test_stage_failure_aborts_refresh_and_retry_runs_only_pending_stages(
    export, warehouse, unbroken, monkeypatch
):
    original_write = report_files.write_csv_file

    def fail_on_monthly_trend(report_df, path, staging_dir):
        if path.endswith("monthly_revenue_trend.csv"):
            raise OSError("disk full")
        return original_write(report_df, path, staging_dir)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(report_files, "write_csv_file", fail_on_monthly_trend)
        run_refresh(export, warehouse)

    pending_stages = [
        "monthly_revenue_trend",
        *(report.name for report in CUSTOMER_REPORTS),
    ]
    assert run_refresh(export, warehouse) == pending_stages
    assert read_report_bytes(warehouse) == read_report_bytes(unbroken)


def test_files_are_staged_outside_reports_directory(odd_sales, warehouse, monkeypatch):
    staged_paths = []
    monkeypatch.setattr(
        files,
        "publish_file",
        lambda spark, staged_path, path: staged_paths.append(staged_path),
    )
    report_files.write_reports(
        build_reports(odd_sales, CUSTOMER_REPORTS[:1]), warehouse
    )
    assert len(staged_paths) == 1 and not Path(warehouse.root, "reports").exists()


def test_completed_refresh_reruns_all_stages_idempotently(export, unbroken, capsys):
    reports_before = read_report_bytes(unbroken)
    row_count = unbroken.sales.read().count()
    assert run_refresh(export, unbroken) == list(STAGES)
    assert (
        read_report_bytes(unbroken) == reports_before
        and unbroken.sales.read().count() == row_count
    )
    stdout = capsys.readouterr().out
    assert all(headline.figure in stdout for headline in HEADLINES.values())


def test_refresh_restarts_when_export_or_table_changes(spark, warehouse, tmp_path):
    path = str(tmp_path / "export.parquet")
    pq.write_table(make_arrow_table([make_raw_row()], RAW_TRANSACTION), path)
    assert run_refresh(path, warehouse, stop_after="load") == ["load"]
    assert run_refresh(path, warehouse, stop_after="load") == []

    pq.write_table(
        make_arrow_table([make_raw_row(), make_raw_row(invoice_id=2)], RAW_TRANSACTION),
        path,
    )
    assert run_refresh(path, warehouse, stop_after="load") == ["load"]

    warehouse.sales.append(warehouse.sales.read())
    assert run_refresh(path, warehouse, stop_after="load") == ["load"]
    assert RefreshRecord.latest(warehouse).number == 3
    assert collect_tuples(refresh.stage_summary(warehouse)) == [("load", 1, 2)]
