"""Tests for merging corrections into the sales table and restating monthly totals."""

import dataclasses
import datetime
from pathlib import Path

import pytest

from tests.plans import recorded_tasks
from tests.rows import (
    CSV_HEADER,
    assert_same_rows,
    make_correction,
    make_df,
    make_raw_df,
    make_raw_row,
    make_sale,
    make_sales_df,
    collect_tuples,
    make_void_correction,
)
from tillbook.operators.sizing import SizedDataFrame
from tillbook.plans import corrections, incremental
from tillbook.plans.deliveries import load_delivery
from tillbook.plans.load import load_ledger
from tillbook.schema import CORRECTION
from tillbook.session import configured
from tillbook.sources import sales_table
from tillbook.sources.export_files import read_lines, standard_header_names
from tillbook.sources.sales_table import PENDING_CORRECTIONS

INITIAL_SALES = [
    make_sale(invoice_id=1),
    make_sale(invoice_id=1, sale_date="2023-02-02"),
    make_sale(invoice_id=2),
    make_sale(invoice_id=3, sale_date="2023-03-03"),
    make_sale(invoice_id=None, sale_date=None),
]
UNCHANGED_ROWS = [(3, 1, None), (None, 1, None)]


@pytest.fixture
def loaded(spark, warehouse):
    load_ledger(make_sales_df(spark, INITIAL_SALES), warehouse)
    return warehouse


def merge_correction_rows(warehouse, *correction_rows):
    corrections.merge_corrections(
        make_df(warehouse.spark, correction_rows, CORRECTION), warehouse
    )


def assert_sales_equal(sales_df, expected):
    assert_same_rows(
        collect_tuples(
            sales_df, "invoice_id", sales_df.quantity.cast("int"), "source_id"
        ),
        expected,
    )


def test_latest_valid_correction_replaces_all_invoice_rows(loaded):
    correction_rows = [
        make_correction(10, 1, day=2, quantity=5),
        make_correction(11, 1, day=2, quantity=6),
        make_correction(12, 1, day=1, quantity=7),
        *[make_correction(13, 1, day=3, quantity=None)] * 2,
        make_void_correction(20, 2),
        make_void_correction(30, 8, day=1),
        make_correction(31, 8, day=2, quantity=8),
        make_void_correction(40, 9),
    ]
    unaffected_files = set(loaded.sales.read(["2023-03-01", None]).inputFiles())
    merge_correction_rows(loaded, *correction_rows)
    files_after_first_merge = set(loaded.sales.read().inputFiles())
    merge_correction_rows(loaded, *correction_rows)

    assert_sales_equal(loaded.sales.read(), [(1, 6, 11), (8, 8, 31), *UNCHANGED_ROWS])
    assert collect_tuples(
        corrections.ignored_corrections_table(loaded).read(), "correction_id"
    ) == [(13,)]
    assert (
        unaffected_files
        < files_after_first_merge
        == set(loaded.sales.read().inputFiles())
    )


def test_late_arriving_correction_does_not_override_newer_one(loaded):
    merge_correction_rows(
        loaded,
        make_correction(1, 1, day=5, quantity=5),
        make_void_correction(2, 2, day=5),
    )
    merge_correction_rows(
        loaded, make_void_correction(3, 1, day=4), make_correction(4, 2, day=4)
    )
    assert_sales_equal(loaded.sales.read(), [(1, 5, 1), *UNCHANGED_ROWS])
    merge_correction_rows(
        loaded,
        make_void_correction(5, 1, day=6),
        make_correction(6, 2, day=6, quantity=6, sale_date=None),
    )
    assert_sales_equal(loaded.sales.read(), [(2, 6, 6), *UNCHANGED_ROWS])


def test_pending_corrections_are_merged_on_read(loaded):
    folders = loaded.sales.version().folders
    merge_correction_rows(
        loaded, make_correction(1, 1, quantity=5), make_void_correction(2, 2)
    )
    assert loaded.sales.version().folders == folders
    before_rewrite_df = loaded.sales.read()
    assert_sales_equal(before_rewrite_df, [(1, 5, 1), *UNCHANGED_ROWS])
    assert_sales_equal(
        loaded.sales.read(["2023-01-01", None]), [(1, 5, 1), (None, 1, None)]
    )

    assert loaded.sales.settle() == 2 and not loaded.sales.correction_folders(
        PENDING_CORRECTIONS
    )
    assert_same_rows(
        collect_tuples(loaded.sales.read()), collect_tuples(before_rewrite_df)
    )
    assert loaded.sales.partitions() == {"2023-01-01", "2023-03-01", None}


def test_settle_rewrites_only_affected_files_in_partition(spark, loaded):
    incremental.append_new_invoices(
        make_raw_df(spark, [make_raw_row(invoice_id=4)]), loaded
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    export_df = make_raw_df(
        session, [make_raw_row(invoice_id=5), make_raw_row(invoice_id=6)]
    )
    incremental.append_new_invoices(
        export_df, dataclasses.replace(loaded, spark=session)
    )
    merge_correction_rows(loaded, make_correction(1, 5, quantity=9))
    assert loaded.sales.settle() == 1 and len(loaded.sales.version().dropped_files) == 1
    january_rows = [(1, 1, None), (2, 1, None), (4, 1, None), (5, 9, 1), (6, 1, None)]
    assert_sales_equal(loaded.sales.read(["2023-01-01"]), january_rows)


@pytest.mark.parametrize("limit", ["MAX_PENDING_BATCHES", "MAX_PENDING_CORRECTIONS"])
def test_exceeding_pending_limit_triggers_rewrite(loaded, monkeypatch, limit):
    monkeypatch.setattr(sales_table, limit, 1)
    for invoice_id, pending_batches in ((1, 1), (2, 0)):
        merge_correction_rows(loaded, make_void_correction(invoice_id, invoice_id))
        assert (
            len(loaded.sales.correction_folders(PENDING_CORRECTIONS)) == pending_batches
        )
    assert_sales_equal(loaded.sales.read(), UNCHANGED_ROWS)


def test_replayed_or_superseded_correction_creates_no_new_version(loaded):
    merge_correction_rows(loaded, make_void_correction(1, 1, day=5))
    loaded.sales.settle()
    version_before = loaded.sales.version()
    merge_correction_rows(
        loaded, make_void_correction(1, 1, day=5), make_correction(2, 1, day=4)
    )
    assert loaded.sales.version() == version_before


@pytest.mark.parametrize(
    ("reload", "settled"),
    [("months", False), ("months", True), ("append", True), ("files", True)],
)
def test_corrections_persist_after_reload(spark, loaded, tmp_path, reload, settled):
    merge_correction_rows(
        loaded, make_void_correction(1, 1), make_correction(2, 7, quantity=7)
    )
    if settled:
        loaded.sales.settle()
    export_df = make_raw_df(
        spark, [make_raw_row(invoice_id=1), make_raw_row(invoice_id=2)]
    )
    if reload == "months":
        incremental.replace_exported_months(export_df, loaded)
    elif reload == "append":
        incremental.append_new_invoices(export_df, loaded)
    else:
        path = tmp_path / "again.csv"
        path.write_text(
            f"{CSV_HEADER}\n1,B1,Aston,Tea,$10,1,02/01/23,10:00:00,Cash,7,0.25"
        )
        load_delivery(
            read_lines(spark, str(path)), standard_header_names(spark), loaded
        )
    assert_sales_equal(loaded.sales.read(), [(2, 1, None), (7, 7, 2), *UNCHANGED_ROWS])

    merge_correction_rows(loaded, make_void_correction(3, 3))
    loaded.sales.settle()
    assert_sales_equal(loaded.sales.read(), [(2, 1, None), (7, 7, 2), (None, 1, None)])


def test_corrections_and_export_are_committed_in_single_version(spark, loaded):
    corrections_df = make_df(
        spark,
        [make_void_correction(1, 3), make_correction(2, 4, quantity=4)],
        CORRECTION,
    )
    export_df = make_raw_df(
        spark, [make_raw_row(invoice_id=4), make_raw_row(invoice_id=5)]
    )
    version_before = loaded.sales.version().number
    incremental.refresh_incrementally(loaded, corrections_df, export_df)
    assert loaded.sales.version().number == version_before + 1
    assert_sales_equal(
        loaded.sales.read(), [(1, 1, None), (4, 4, 2), (5, 1, None), (None, 1, None)]
    )
    assert len(list(Path(loaded.root).glob("reports/*.csv"))) == 14


def test_full_load_discards_previous_corrections(spark, loaded):
    merge_correction_rows(
        loaded, make_void_correction(1, 1, day=9), make_correction(2, 7)
    )
    load_ledger(
        make_sales_df(spark, [make_sale(invoice_id=1), make_sale(invoice_id=2)]), loaded
    )
    merge_correction_rows(loaded, make_void_correction(3, 2))
    assert_sales_equal(loaded.sales.read(), [(1, 1, None)])


def test_loaded_sales_raises_before_initial_load(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.loaded_sales()


def test_restatement_moves_sales_between_months_and_is_idempotent(spark, warehouse):
    ledger_df = make_sales_df(spark, INITIAL_SALES)
    corrections.publish_monthly_totals(ledger_df, warehouse)
    correction_rows = [make_correction(1, 1, sale_date="2023-05-05")]
    for new_rows in (
        [],
        [make_correction(2, 1, day=2, sale_date="2023-04-04", quantity=3)],
        [],
    ):
        correction_rows += new_rows
        corrections.restate_monthly_totals(
            ledger_df, make_df(spark, correction_rows, CORRECTION), warehouse
        )

    totals_by_month = {
        1: (2, 1, 20, 10),
        2: (1, 0, 10, 0),
        3: (1, 1, 10, 10),
        4: (0, 1, 0, 30),
    }
    expected = {
        (datetime.date(2023, month, 1), *totals)
        for month, totals in totals_by_month.items()
    }
    actual = collect_tuples(corrections.monthly_totals_table(warehouse).read())
    assert len(actual) == 5 and set(actual) == expected | {(None, 1, 1, 10, 10)}


def test_large_merge_bounds_rows_written_per_task(
    spark, warehouse, large_ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr(sales_table, "MAX_PENDING_CORRECTIONS", 0)
    voids = [
        make_void_correction(invoice_id, invoice_id)
        for invoice_id in range(0, large_ledger, 1000)
    ]
    with recorded_tasks(spark, tmp_path) as tasks:
        corrections.merge_corrections(make_df(spark, voids, CORRECTION), warehouse)
    rows_written = [task.rows_written for task in tasks]
    assert (
        warehouse.sales.read().count() == large_ledger - len(voids) <= sum(rows_written)
    )
    assert max(rows_written) <= 4_000


def test_file_lookup_avoids_shuffle_skew_on_hot_invoice_key(spark, warehouse, tmp_path):
    columns = "least(id, 100) AS invoice_id", "DATE '2024-01-01' AS sale_date"
    load_ledger(spark.range(50_000).selectExpr(*columns), warehouse)
    invoices = SizedDataFrame(spark.range(101).toDF("invoice_id"), is_small=False)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_broadcast_conf), recorded_tasks(spark, tmp_path) as tasks:
        matched_files = warehouse.sales._files_with(invoices)
    assert len(matched_files) == len(warehouse.sales.read().inputFiles())
    assert max(task.rows_shuffled for task in tasks) <= 1_000
