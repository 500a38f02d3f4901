"""Tests for atomic table writes and data skipping on the sales table."""

import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, pmod, raise_error, sha2, xxhash64

from tests.plans import recorded_tasks, count_scanned_rows
from tests.rows import assert_same_rows, make_df, collect_tuples, make_void_correction
from tillbook.plans.corrections import merge_corrections
from tillbook.plans.load import load_export, load_ledger
from tillbook.plans.maintenance import maintain_sales
from tillbook.schema import CORRECTION, DATE, TEXT, LONG, build_schema
from tillbook.sources.inputs import input_path, read_ledger
from tillbook.sources.sales_table import SOURCE_LEDGER, for_storage, sold_between
from tillbook.sources.tables import Table

TABLE_SCHEMA = build_schema(key=TEXT, value=LONG, day=DATE)
MONDAY, TUESDAY = "2024-01-01", "2024-01-02"
NO_RETENTION = datetime.timedelta(0)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, [dict(zip(TABLE_SCHEMA.names, row)) for row in records], TABLE_SCHEMA
    )


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("a name with spaces", TABLE_SCHEMA, "day")
    table.replace(rows(("a", 1, MONDAY), ("b", 2, TUESDAY), (None, 3, None)))
    return table


def values(df):
    return sorted(value for (value,) in collect_tuples(df, "value"))


def test_unwritten_table_is_empty(warehouse):
    empty_df = warehouse.table("new", TABLE_SCHEMA, "day").read()
    assert empty_df.schema == TABLE_SCHEMA and empty_df.count() == 0


def test_reads_have_snapshot_isolation(table, rows):
    before_df = table.read()
    table.replace(rows(("z", 9, MONDAY)))
    assert values(before_df) == [1, 2, 3] and values(table.read()) == [9]


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = (
        rows(("z", 9, MONDAY))
        .repartition(2)
        .withColumn("key", raise_error("disk full"))
    )
    for write in (table.replace, table.append, table.replace_partitions):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
    assert values(table.read()) == [1, 2, 3]


def test_concurrent_write_fails_if_it_commits_second(table, rows, monkeypatch):
    original_write = Table._write

    def write_with_concurrent_append(self, *args):
        monkeypatch.setattr(Table, "_write", original_write)
        self.append(rows(("other", 4, MONDAY)))
        return original_write(self, *args)

    monkeypatch.setattr(Table, "_write", write_with_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(rows(("mine", 5, MONDAY)))
    assert values(table.read()) == [1, 2, 3, 4]


def test_replace_partitions_preserves_files_in_other_partitions(table, rows):
    null_partition_files = table.read([None]).inputFiles()
    table.replace_partitions(rows(("z", 9, MONDAY)), also=[TUESDAY])
    assert values(table.read()) == [3, 9]
    assert table.partitions() == {MONDAY, None}
    assert table.read([None]).inputFiles() == null_partition_files


def test_upsert_updates_inserts_and_deletes_idempotently(table, rows):
    changes_df = rows((None, 30, None), ("c", 4, MONDAY), ("b", 0, TUESDAY))
    for _ in range(2):
        table.upsert(changes_df, ["key"], keep=col("value") > 0)
        assert_same_rows(
            collect_tuples(table.read(), "key", "value"),
            [("a", 1), ("c", 4), (None, 30)],
        )


def test_latest_version_is_resolved_beyond_999(table):
    for version_number in (999, 1000):
        table.publish(table.version().but(number=version_number))
        assert table.version().number == version_number


def build_name_filters(sales_df):
    outlets_df = (
        sales_df.groupBy("branch", "city").count().where("count between 300 and 1000")
    )
    sampled_outlets = sorted(collect_tuples(outlets_df, "branch", "city"))[::60]
    branch_filters = [col("branch") == branch for branch, _ in sampled_outlets]
    return branch_filters + [col("city") == city for _, city in sampled_outlets]


def test_filters_skip_most_of_sales_table(spark, data_root, warehouse):
    ledger_df = read_ledger(spark, str(data_root / "sf0.1"))
    load_ledger(ledger_df, warehouse)
    date_filter = sold_between(datetime.date(2022, 11, 20), datetime.date(2022, 12, 10))
    for predicate in [*build_name_filters(ledger_df), date_filter]:
        filtered_df = warehouse.sales.read().where(predicate).select("invoice_id")
        assert count_scanned_rows(filtered_df) < ledger_df.count() / 3, predicate
        assert (
            filtered_df.count()
            == for_storage(ledger_df, SOURCE_LEDGER).where(predicate).count()
            > 0
        )


def test_export_load_and_corrections_preserve_data_skipping(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.1")
    load_export(input_path(data_dir, "pos_export"), warehouse)
    max_invoices_df = (
        warehouse.sales.read().groupBy("sales_month").agg(F.max("invoice_id"))
    )
    voids = [
        make_void_correction(i, invoice_id)
        for i, (_, invoice_id) in enumerate(collect_tuples(max_invoices_df))
    ]
    merge_corrections(make_df(spark, voids, CORRECTION), warehouse)
    warehouse.sales.settle()

    stored_df = warehouse.sales.read()
    for predicate in build_name_filters(stored_df):
        assert (
            count_scanned_rows(stored_df.where(predicate).select("invoice_id"))
            < stored_df.count() / 3
        ), predicate


def test_write_to_stale_snapshot_fails(table, rows):
    snapshot = table.snapshot()
    table.append(rows(("other", 4, MONDAY)))
    assert values(snapshot.read()) == [1, 2, 3]
    with pytest.raises(FileExistsError):
        snapshot.replace_partitions(snapshot.read([MONDAY]))
    assert values(table.read()) == [1, 2, 3, 4]


def test_single_partition_write_is_split_across_tasks(spark, warehouse):
    key = sha2(col("id").cast("string"), 256)
    day = lit(MONDAY)
    single_day_df = spark.range(200_000, numPartitions=8).withColumns(
        {"key": key, "day": day}
    )
    table = warehouse.table("busy day", TABLE_SCHEMA, "day")
    table.sized_for(200_000).replace(single_day_df)
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 200_000


def test_large_write_limits_rows_per_task(spark, warehouse, tmp_path):
    key = sha2(col("id").cast("string"), 256)
    day = lit(MONDAY)
    single_day_df = spark.range(800_000, numPartitions=8).withColumns(
        {"key": key, "day": day}
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        warehouse.table("busy day", TABLE_SCHEMA, "day").replace(single_day_df)
    rows_per_task = [task.rows_written for task in tasks]
    assert sum(rows_per_task) == 800_000 and max(rows_per_task) <= 500_000


def test_all_five_filters_skip_most_data_with_large_monthly_partitions(
    spark, warehouse
):
    def hash_bucket(num_buckets, salt):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets)).cast("int")

    dimensions = {
        "branch": hash_bucket(200, 1),
        "category": hash_bucket(16, 2),
        "payment_method": hash_bucket(5, 3),
    }
    ledger_df = spark.range(400_000).withColumns(
        {
            **dimensions,
            "city": dimensions["branch"] % 90,
            "sale_date": date_add(lit(datetime.date(2024, 1, 1)), hash_bucket(91, 4)),
        }
    )
    load_ledger(ledger_df, warehouse)
    warehouse.sales.share_as("large_months")
    predicates = [f"{name} = '3'" for name in (*dimensions, "city")] + [
        "sale_date = '2024-02-03'"
    ]
    for stored_df in (warehouse.sales.read(), spark.table("large_months")):
        for predicate in predicates:
            count_df = stored_df.where(predicate).groupBy().count()
            assert count_scanned_rows(count_df) < 200_000, predicate
            assert count_df.first()[0] == ledger_df.where(predicate).count() > 0
