"""End-to-end CLI tests, from loading a CSV export to writing the dashboard files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import CSV_HEADER, make_arrow_table, make_message, make_void_correction
from tillbook import cli
from tillbook.reports.catalog import REPORTS
from tillbook.schema import CORRECTION, STOCK_COUNT, TILL_MESSAGE


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write_export_file(path: Path, *invoice_ids, price="$2.50", day="05/01/23") -> Path:
    path.parent.mkdir(exist_ok=True)
    lines = [
        f"{n},B{n},Aston,Tea,{price},{n},{day},13:08:00,Cash,9.1,0.48"
        for n in invoice_ids
    ]
    path.write_text("\n".join([CSV_HEADER, *lines]))
    return path


def get_invoice_ids(warehouse):
    return sorted(row.invoice_id for row in warehouse.sales.read().collect())


def test_pipeline_steps_run_individually(run, warehouse, tmp_path, capsys):
    run("load", write_export_file(tmp_path / "export.csv", 1, 3), warehouse.root)
    run("core-reports", warehouse.root)
    run("customer-reports", warehouse.root)
    assert {path.stem for path in Path(warehouse.root).glob("reports/*.csv")} == set(
        REPORTS
    )
    assert "Lowest rated branches" in capsys.readouterr().out

    run("measures", warehouse.root, "--output", tmp_path / "measures")
    (measures,) = pq.read_table(tmp_path / "measures").to_pylist()
    assert list(measures.values()) == [10, -0.5, 9.1]

    run("sql", warehouse.root, "SELECT sum(profit) AS earned FROM sales;")
    run("analyse", warehouse.root, "kpi_overview")
    run("predict", warehouse.root, "low_rating_classifier", "2023-01-01")
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("4.8", "branch_count", "low_probability"))


def test_all_write_commands_work_on_same_warehouse(run, warehouse, tmp_path):
    root = warehouse.root
    run(
        "refresh",
        write_export_file(tmp_path / "a.csv", 1, 2),
        root,
        "--stop-after",
        "load",
    )
    run("append", write_export_file(tmp_path / "b.csv", 2, 3, day="05/02/23"), root)
    run(
        "replace-months",
        write_export_file(tmp_path / "c.csv", 4, 5, day="06/02/23"),
        root,
    )
    run(
        "load-files", write_export_file(tmp_path / "delivery" / "d.csv", 6).parent, root
    )
    assert get_invoice_ids(warehouse) == [1, 2, 4, 5, 6]

    pq.write_table(
        make_arrow_table([make_message(1, invoice_id=7)], TILL_MESSAGE),
        tmp_path / "feed",
    )
    pq.write_table(
        make_arrow_table([make_void_correction(1, 1)], CORRECTION), tmp_path / "batch"
    )
    pq.write_table(
        make_arrow_table([make_void_correction(2, 4)], CORRECTION),
        tmp_path / "arriving",
    )
    run("stream", tmp_path / "feed", root, "load")
    run("correct", tmp_path / "batch", root)
    run("stream-corrections", tmp_path / "arriving", root)
    assert get_invoice_ids(warehouse) == [2, 5, 6, 7]

    run("append", write_export_file(tmp_path / "e.csv", 8), root)
    run("compact", root, "--max-writes", 1)
    assert get_invoice_ids(warehouse) == [2, 5, 6, 7, 8]
    assert len(warehouse.sales.version().folders) == len(warehouse.sales.partitions())


def test_shared_table_stays_current_and_supports_order_planning(
    spark, run, warehouse, tmp_path, capsys
):
    root = warehouse.root
    run("load", write_export_file(tmp_path / "a.csv", 1, 2), root, "--multi-line")
    run("share", root, "planned_sales")
    pq.write_table(
        make_arrow_table([make_void_correction(1, 1)], CORRECTION), tmp_path / "batch"
    )
    run("update", root, "--corrections", tmp_path / "batch")
    for n_messages in (1, 2):
        messages = [
            make_message(message_id, invoice_id=7 + message_id)
            for message_id in range(n_messages)
        ]
        pq.write_table(
            make_arrow_table(messages * 2, TILL_MESSAGE),
            tmp_path / f"feed {n_messages}",
        )
        run("load-days", tmp_path / f"feed {n_messages}", root)
    assert sorted(row.invoice_id for row in spark.table("planned_sales").collect()) == [
        2,
        7,
        8,
    ]

    pq.write_table(make_arrow_table([], STOCK_COUNT), tmp_path / "counts")
    run("plan-orders", tmp_path / "counts", root)
    run("publish-model", root)
    capsys.readouterr()
    run("show", root, "uncounted-stock")
    run("show", root, "dimension-totals")
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("uncounted", "calendar"))


def test_inspect_and_compare_report_on_export_without_loading(
    run, warehouse, tmp_path, capsys
):
    run("load", write_export_file(tmp_path / "old.csv", 1), warehouse.root)
    export_path = write_export_file(tmp_path / "new.csv", 1, 2, price="$3")
    run("inspect", export_path)
    run("compare", export_path, warehouse.root, "export_ledger_reconciliation")
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("rows_kept", "max_length", "changed", "only_export")
    )
    assert get_invoice_ids(warehouse) == [1]


def test_strict_load_exits_with_error_on_malformed_export(run, warehouse, tmp_path):
    run("load-strictly", write_export_file(tmp_path / "good.csv", 1), warehouse.root)
    with pytest.raises(SystemExit, match="refused"):
        run(
            "load-strictly",
            write_export_file(tmp_path / "bad.csv", 2, price="$1,249"),
            warehouse.root,
        )
    assert get_invoice_ids(warehouse) == [1]


def test_database_load_requires_jdbc_url(run, warehouse, tmp_path, monkeypatch):
    monkeypatch.delenv("TILLBOOK_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="TILLBOOK_JDBC_URL"):
        run(
            "load-database",
            write_export_file(tmp_path / "export.csv", 1),
            warehouse.root,
        )


def test_named_query_runs_on_data_directory(run, odd_dir, capsys):
    run("query", odd_dir, "quality_report")
    assert "rows_malformed" in capsys.readouterr().out


def test_show_supports_every_stored_result(run, warehouse, tmp_path, capsys):
    run("load", write_export_file(tmp_path / "export.csv", 1, 2), warehouse.root)
    run("summarise", warehouse.root)
    for name in cli.STORED_RESULTS:
        run("show", warehouse.root, name)
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("Aston", "|all", "max_delay_seconds"))
