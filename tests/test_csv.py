"""Tests for reading and writing CSV. The edge-case strings and malformed lines are synthetic."""

import csv

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import desc

from tests.rows import CSV_HEADER, assert_same_rows, make_df, collect_tuples
from tillbook.operators.cleaning import clean, validate_rows
from tillbook.plans.load import load_export, quarantine_table
from tillbook.schema import SALE, TEXT, build_schema
from tillbook.sources.csv_files import read_csv, write_csv_file, write_csv_folder
from tillbook.sources.export_files import read_lines
from tillbook.sources.exports import compute_fingerprint, read_export
from tillbook.sources.warehouse import Warehouse

texts = st.none() | st.text(' a,"\\\r\n\t#é﻿\U0001f3ec')


@given(pairs=st.lists(st.tuples(texts, texts), min_size=40))
def test_arbitrary_text_round_trips(spark, tmp_path, pairs):
    pairs = [*pairs, ("", None), (None, None), ("NULL", "x" * 100_000)]
    table_schema = build_schema(first=TEXT, last=TEXT)
    df = make_df(
        spark, [dict(zip(table_schema.names, pair)) for pair in pairs], table_schema
    )
    write_csv_folder(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_tuples(read_csv(spark, str(tmp_path / "out"), table_schema)), pairs
    )


def test_sales_round_trip(spark, odd_sales, tmp_path):
    write_csv_folder(odd_sales, str(tmp_path / "out"))
    assert_same_rows(
        collect_tuples(read_csv(spark, str(tmp_path / "out"), SALE)),
        collect_tuples(odd_sales),
    )


def test_write_csv_file_overwrites_with_single_ordered_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = tmp_path / "report.csv"
    assert write_csv_file(session.range(500).orderBy(desc("id")), str(path)) == 500
    assert path.read_text().split() == ["id", *map(str, reversed(range(500)))]

    assert (
        write_csv_file(session.range(500).where("id < 0").orderBy("id"), str(path)) == 0
    )
    assert path.read_text() == "id\n"
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["report.csv"]


def test_csv_and_parquet_exports_match_after_cleaning(spark, sample_dir, tmp_path):
    raw_df = read_export(spark, f"{sample_dir}/pos_export.parquet")
    path = tmp_path / "export.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            row[::-1] for row in [CSV_HEADER.split(","), *collect_tuples(raw_df)]
        )
    assert_same_rows(
        collect_tuples(clean(read_export(spark, str(path)))),
        collect_tuples(clean(raw_df)),
    )


def test_pads_short_lines_and_rejects_lines_with_extra_fields(spark, tmp_path):
    line = '1,B1,"Aston, ""Old""",Tea,$2.50,2,05/01/19,13:08:00,Cash,9.1,0.48'
    lines = [
        CSV_HEADER,
        line,
        line.removesuffix(",9.1,0.48"),
        "",
        "2,B1",
        f"{line},extra",
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines))
    validated_df = validate_rows(read_export(spark, str(path)))
    assert collect_tuples(validated_df, "outcome") == [
        ("kept",),
        ("kept",),
        ("dropped",),
        ("too_many_fields",),
    ]
    assert collect_tuples(validated_df, "misaligned_line") == [(None,)] * 3 + [
        (lines[-1],)
    ]
    assert validated_df.first().city == 'Aston, "Old"'


def test_multi_line_mode_preserves_quoted_newlines(spark, tmp_path):
    line = '1,B1,"Aston,\n""Old""",Tea,$2.50,2,05/01/19,13:08:00,Cash,9.1,0.48'
    path = tmp_path / "export.csv"
    path.write_text("\n".join([CSV_HEADER, line, f"{line},extra", "2,B1", line]))
    validated_df = validate_rows(read_export(spark, str(path), multi_line=True))
    assert collect_tuples(validated_df, "outcome") == [
        ("kept",),
        ("too_many_fields",),
        ("dropped",),
        ("kept",),
    ]
    assert validated_df.first().city == 'Aston,\n"Old"'


def test_file_without_quoted_newlines_is_read_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    line = '1,B1,"Aston, ""Old""",32" screens,$2.50,2,05/01/19,13:08:00,Cash,9.1,0.48'
    path = tmp_path / "export.csv"
    path.write_text("\n".join([CSV_HEADER, *[line] * 30]))
    raw_df = read_export(session, str(path))
    assert raw_df.rdd.getNumPartitions() > 1
    assert collect_tuples(clean(raw_df), "category") == [('32" screens',)] * 30


@pytest.mark.parametrize(
    "cut", ['10,B1,Aston,"Toys, ga', '10,B1,Aston,Tea,$2,2,5/1/19,,,9,"0.4']
)
def test_unclosed_quote_quarantines_only_truncated_line(spark, tmp_path, cut):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    lines = [
        f'{n},B1,Aston,"Toys, games",$2,2,5/1/19,13:08:00,Cash,9,"0.48"'
        for n in range(1000)
    ]
    lines[10] = cut
    path = tmp_path / "export.csv"
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    path.write_text("\n".join([CSV_HEADER, *lines]))

    assert read_export(session, str(path)).rdd.getNumPartitions() > 1
    counts = load_export(str(path), warehouse)
    assert counts == {
        "rows_in": 1000,
        "rows_kept": 999,
        "rows_dropped": 0,
        "rows_malformed": 1,
    }
    assert warehouse.sales.read().where("category = 'Toys, games'").count() == 999
    quarantined_rows = collect_tuples(
        quarantine_table(warehouse).read(), "reason", "misaligned_line"
    )
    assert quarantined_rows == [("open_quote", cut)]


def test_export_needs_only_required_columns(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "till.note,unit_price,quantity,date,profit_margin\nx,$1,2,1/1/24,0.5\n"
    )
    assert collect_tuples(clean(read_export(spark, str(path))), "branch", "profit") == [
        (None, 1)
    ]
    path.write_text("quantity,date\n2,1/1/24\n")
    with pytest.raises(ValueError, match="unit_price, profit_margin"):
        read_export(spark, str(path))


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "unit_price,quantity,date,profit_margin\n1,2,1/1/24,0.5\n"
    )
    (tmp_path / "b.csv").write_text(
        "quantity,unit_price,date,profit_margin\n2,1,1/1/24,0.5\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    files = {
        "big.csv": [f"line {n}" if n % 7 else "" for n in range(1, 400)],
        "small.csv": ["one"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    lines_df = read_lines(session, str(tmp_path))
    assert_same_rows(
        collect_tuples(lines_df, "file_name", "line_no", "line_text"), expected
    )
    assert lines_df.select("file_id").distinct().count() == 2


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a")
    initial_fingerprint = compute_fingerprint(spark, str(tmp_path))
    assert compute_fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "a.csv").write_text("ab")
    assert compute_fingerprint(spark, str(tmp_path)) != initial_fingerprint
