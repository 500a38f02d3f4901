"""Test full, strict and incremental loads. All corrupted values are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import broadcast, raise_error

from tests.plans import recorded_tasks
from tests.rows import (
    assert_same_rows,
    make_df,
    make_raw_df,
    make_raw_row,
    make_sale,
    make_sales_df,
    collect_tuples,
)
from tillbook.plans import incremental, load
from tillbook.plans.deliveries import file_audit_table, load_delivery
from tillbook.schema import EXPORT_LINE, SALE
from tillbook.sources.export_files import read_lines, standard_header_names


def get_invoice_ids(warehouse):
    return sorted(
        invoice_id or 0
        for (invoice_id,) in collect_tuples(warehouse.sales.read(), "invoice_id")
    )


def get_quarantine_reasons(warehouse):
    return sorted(
        reason
        for (reason,) in collect_tuples(
            load.quarantine_table(warehouse).read(), "reason"
        )
    )


def test_full_load_overwrites_table_csv_and_quarantine(spark, warehouse, caplog):
    previous_rows = [
        make_raw_row(invoice_id=9, sale_date="1/1/20"),
        make_raw_row(rating="good"),
    ]
    load.clean_and_load(make_raw_df(spark, previous_rows), warehouse)
    export_rows = [
        make_raw_row(),
        make_raw_row(),
        make_raw_row(invoice_id=2, sale_date=None),
    ]
    export_rows += [make_raw_row(quantity="NA"), make_raw_row(unit_price="free")]
    with caplog.at_level("INFO", "tillbook"):
        counts = load.clean_and_load(make_raw_df(spark, export_rows), warehouse)

    assert counts == {
        "rows_in": 5,
        "rows_kept": 3,
        "rows_dropped": 1,
        "rows_malformed": 1,
    }
    assert "5 rows read, 1 dropped" in caplog.text and "3 rows loaded" in caplog.text
    assert get_invoice_ids(warehouse) == [1, 1, 2] and get_quarantine_reasons(
        warehouse
    ) == ["bad_price"]
    stored_rows = collect_tuples(warehouse.sales.read(), *SALE.names)
    assert_same_rows(collect_tuples(load.read_cleaned_csv(warehouse)), stored_rows)


def test_load_returns_counts_when_all_rows_are_valid(spark, warehouse):
    counts = load.clean_and_load(
        make_raw_df(spark, [make_raw_row()] * 3).repartition(2), warehouse
    )
    assert counts == {
        "rows_in": 3,
        "rows_kept": 3,
        "rows_dropped": 0,
        "rows_malformed": 0,
    }


def test_load_returns_counts_when_all_rows_are_dropped(spark, warehouse):
    counts = load.clean_and_load(
        make_raw_df(spark, [make_raw_row(quantity=None)] * 2), warehouse
    )
    assert counts == {
        "rows_in": 2,
        "rows_kept": 0,
        "rows_dropped": 2,
        "rows_malformed": 0,
    }


def test_cleaning_failure_preserves_existing_table(spark, warehouse):
    load.clean_and_load(make_raw_df(spark, [make_raw_row()]), warehouse)
    export_df = make_raw_df(spark, [make_raw_row(invoice_id=2)]).repartition(2)
    failing_df = export_df.withColumn("city", raise_error("torn").cast("string"))
    with pytest.raises(SparkRuntimeException):
        load.clean_and_load(failing_df, warehouse)
    assert (
        get_invoice_ids(warehouse) == [1]
        and load.read_cleaned_csv(warehouse).count() == 1
    )


def test_strict_load_publishes_only_when_all_checks_pass(spark, warehouse, caplog):
    droppable_row = make_raw_row(quantity=None, branch="x" * 21, sale_date="never")
    passed_checks_df = load.strict_load(
        make_raw_df(spark, [make_raw_row(branch="x" * 20), droppable_row]), warehouse
    )
    assert collect_tuples(passed_checks_df, "load_allowed") == [
        (True,)
    ] * 9 and get_invoice_ids(warehouse) == [1]

    export_rows = [
        make_raw_row(invoice_id=2),
        make_raw_row(invoice_id=3, branch="x" * 21, rating="?"),
    ]
    failed_checks_df = load.strict_load(
        make_raw_df(spark, export_rows), warehouse
    ).where("rows_failed > 0")
    assert_same_rows(
        collect_tuples(failed_checks_df),
        [(c, 2, 1, 3, False) for c in ("bad_rating", "long_branch")],
    )
    assert get_invoice_ids(warehouse) == [1] and "load refused" in caplog.text


def test_file_loads_are_atomic_idempotent_and_accept_corrected_files(spark, warehouse):
    header = "invoice_id,date,unit_price,quantity,profit_margin"

    def load_files(files):
        lines = [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, file_lines in files.items()
            for line_no, text in enumerate(file_lines, 1)
        ]
        load_delivery(
            make_df(spark, lines, EXPORT_LINE), standard_header_names(spark), warehouse
        )
        return dict(
            collect_tuples(file_audit_table(warehouse).read(), "file_id", "verdict")
        )

    files = {
        1: [header, "11,1/1/26,$2,1,0.5", "11,1/1/26,$2,1,0.5", "", "12,soon,,1"],
        2: [header, "21,1/1/26,$2,1,0.5", "22,soon,$2,1,0.5"],
        3: [header, "31,1/1/26,$2,1,0.5", header],
        4: [header, "41,1/1/26,$2,1,0.5,"],
        5: ["invoice_id,unit_price,quantity", "51,$2,1"],
        6: [header],
    }
    verdicts = [
        "loaded",
        "bad_value",
        "bad_price",
        "too_many_fields",
        "missing_column",
        "loaded",
    ]
    expected = dict(enumerate(verdicts, 1))
    for _ in range(2):
        assert load_files(files) == expected and get_invoice_ids(warehouse) == [11, 11]
    assert load_files({2: files[2][:2]}) == expected | {2: "loaded"}
    assert get_invoice_ids(warehouse) == [11, 11, 21]


def test_delivered_files_are_deduplicated_by_content(spark, warehouse, tmp_path):
    def write_and_load_file(name, *invoice_ids):
        lines = [f"{invoice_id},1/1/26,$2,1,0.5" for invoice_id in invoice_ids]
        path = tmp_path / name
        path.write_text(
            "\n".join(["invoice_id,date,unit_price,quantity,profit_margin", *lines])
        )
        audit_df = load_delivery(
            read_lines(spark, str(path)), standard_header_names(spark), warehouse
        )
        return collect_tuples(audit_df, "verdict", "rows_loaded")

    def get_audited_row_count():
        return sum(
            row_count
            for (row_count,) in collect_tuples(
                file_audit_table(warehouse).read(), "rows_loaded"
            )
        )

    assert write_and_load_file("export.csv", 1, 2) == [("loaded", 2)]
    assert write_and_load_file("export.csv", 3, 4, 5) == [("loaded", 3)]
    assert write_and_load_file("renamed.csv", 1, 2) == [("skipped", 0)]
    assert (
        get_invoice_ids(warehouse) == [1, 2, 3, 4, 5] and get_audited_row_count() == 5
    )
    load.load_ledger(make_sales_df(spark, [make_sale(invoice_id=9)]), warehouse)
    assert get_audited_row_count() == 0


def test_append_is_idempotent_and_preserves_existing_files(spark, warehouse):
    load.load_ledger(
        make_sales_df(spark, [make_sale(invoice_id=n) for n in (1, 2, None)]), warehouse
    )
    old_files = set(warehouse.sales.read().inputFiles())
    export_rows = [make_raw_row(invoice_id=n) for n in (2, 3, 3, None)] + [
        make_raw_row(invoice_id=4, rating="?")
    ]
    for _ in range(2):
        incremental.append_new_invoices(make_raw_df(spark, export_rows), warehouse)
        assert get_invoice_ids(warehouse) == [0, 1, 2, 3, 3]
        assert get_quarantine_reasons(warehouse) == ["bad_rating", "no_invoice_id"]
    assert old_files < set(warehouse.sales.read().inputFiles())


def test_append_skips_existing_invoices_when_all_rows_are_valid(spark, warehouse):
    load.load_ledger(make_sales_df(spark, [make_sale(invoice_id=1)]), warehouse)
    export_df = make_raw_df(
        spark, [make_raw_row(invoice_id=n) for n in (1, 2)]
    ).repartition(2)
    incremental.append_new_invoices(export_df, warehouse)
    assert get_invoice_ids(warehouse) == [1, 2]


def test_overwrites_only_month_partitions_with_valid_export_rows(spark, warehouse):
    days = ["2023-01-05", "2023-02-05", None]
    ledger_rows = [
        make_sale(invoice_id=invoice_id, sale_date=day)
        for invoice_id, day in enumerate(days, 1)
    ]
    load.load_ledger(make_sales_df(spark, ledger_rows), warehouse)
    unchanged_files = set(warehouse.sales.read(["2023-02-01", None]).inputFiles())
    export_rows = [
        make_raw_row(invoice_id=4, sale_date="31/01/23"),
        make_raw_row(invoice_id=5, sale_date="01/02/23", rating="?"),
        make_raw_row(invoice_id=6, sale_date="01/03/23"),
        make_raw_row(invoice_id=7, sale_date="NA"),
    ]
    for _ in range(2):
        incremental.replace_exported_months(make_raw_df(spark, export_rows), warehouse)
        assert get_invoice_ids(warehouse) == [2, 3, 4, 6]
        assert get_quarantine_reasons(warehouse) == ["bad_rating", "no_sale_date"]
    assert unchanged_files < set(warehouse.sales.read().inputFiles())


def test_append_limits_shuffled_rows_per_task(spark, warehouse, large_ledger, tmp_path):
    invoice_ids_df = spark.range(large_ledger + 10).toDF("invoice_id")
    export_df = invoice_ids_df.crossJoin(
        broadcast(make_raw_df(spark, [make_raw_row()]).drop("invoice_id"))
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        incremental.append_new_invoices(export_df, warehouse)
    assert warehouse.sales.read().count() == large_ledger + 10
    assert max(task.rows_shuffled for task in tasks) <= 4_000
