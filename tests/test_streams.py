"""Tests that streaming results are independent of batch boundaries, input order and failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_distinct

from tests import duck
from tests.plans import recorded_tasks
from tests.rows import (
    make_arrow_table,
    assert_same_rows,
    make_correction,
    make_message,
    make_sale,
    make_sales_df,
    collect_tuples,
    make_void_correction,
)
from tillbook.functions.exact import cast_decimals_to_double
from tillbook.operators.sizing import SMALL_LIMIT_SETTING
from tillbook.plans import corrections
from tillbook.plans.load import load_ledger
from tillbook.schema import CORRECTION, FIELDS, SALE, TILL_MESSAGE
from tillbook.session import configured
from tillbook.sources import sales_table
from tillbook.sources.inputs import input_path
from tillbook.sources.tables import Table
from tillbook.streaming import ingest, live_reports, monitors, runner, spells
from tillbook.streaming.feeds import read_correction_feed, read_till_feed
from tillbook.streaming.runner import await_all


class FileStreamSource:
    """A directory-based streaming source that produces one micro-batch per file."""

    def __init__(self, warehouse, folder: Path):
        self.warehouse, self.folder = warehouse, folder
        folder.mkdir()

    def deliver(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def run(self, job, read_stream=read_till_feed):
        stream_df = read_stream(self.warehouse.spark, str(self.folder), batch_bytes=1)
        await_all(job(stream_df, self.warehouse))

    def send(self, job, messages):
        self.deliver(make_arrow_table(messages, TILL_MESSAGE))
        self.run(job)


@pytest.fixture
def feed(warehouse, tmp_path):
    return FileStreamSource(warehouse, tmp_path / "feed")


@pytest.fixture
def replay_roughly(feed, odd_dir, monkeypatch):
    """Replay a table in three out-of-order batches, injecting one failure right after a commit."""
    original_publish = Table.publish

    def publish_and_crash(table, version):
        original_publish(table, version)
        raise OSError("machine lost")

    def replay(job, table_name="till_feed", read_stream=read_till_feed):
        arrow_table = pq.read_table(input_path(odd_dir, table_name))
        shuffled_indices = random.Random(5).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        feed.deliver(arrow_table.take(shuffled_indices[0::3]))
        feed.run(job, read_stream)
        feed.deliver(arrow_table.take(shuffled_indices[1::3]))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "publish", publish_and_crash)
            feed.run(job, read_stream)
        feed.deliver(arrow_table.take(shuffled_indices[2::3]))
        feed.run(job, read_stream)

    return replay


def assert_matches_batch_result(query_name, data_dir, actual_df):
    assert_same_rows(
        duck.collect_utc_rows(actual_df),
        duck.run_reference_query(query_name, data_dir)[1],
    )


@pytest.mark.parametrize(
    ("name", "job", "read"),
    [
        (
            "stream_branch_performance",
            live_reports.branch_performance,
            lambda warehouse: live_reports.branch_table(warehouse).read(),
        ),
        (
            "stream_hourly_revenue",
            live_reports.hourly_revenue,
            lambda warehouse: live_reports.hourly_table(warehouse)
            .read()
            .drop("sale_date"),
        ),
        (
            "stream_late_arrivals",
            monitors.late_arrivals,
            lambda warehouse: monitors.delivery_table(warehouse).read(),
        ),
        (
            "stream_low_rating_alerts",
            monitors.low_rating_alerts,
            lambda warehouse: monitors.alert_table(warehouse).read(),
        ),
        ("stream_busy_spells", spells.track_spells, spells.busy_spells),
    ],
)
def test_streaming_reports_match_batch_after_recovery(
    replay_roughly, warehouse, odd_dir, name, job, read
):
    replay_roughly(job)
    assert_matches_batch_result(name, odd_dir, cast_decimals_to_double(read(warehouse)))


def test_ingestion_matches_batch_after_recovery(replay_roughly, warehouse, odd_dir):
    replay_roughly(ingest.clean_and_load)
    sales_df = warehouse.sales.read().select("source_id", "received_at", *SALE.names)
    assert_matches_batch_result("stream_clean_and_load", odd_dir, sales_df)

    counts_df = (
        ingest.message_counts_table(warehouse).read().drop("batch").groupBy().sum()
    )
    message_count, loaded_count, dropped_count, malformed_count = counts_df.first()
    assert (
        message_count == 700 and loaded_count == sales_df.count() and dropped_count > 0
    )
    assert (
        malformed_count
        == ingest.rejected_messages_table(warehouse).read().count()
        == 700 - loaded_count - dropped_count
    )


def test_price_check_matches_batch_after_recovery(
    replay_roughly, warehouse, odd_dir, odd_sales
):
    replay_roughly(
        lambda messages_df, target: monitors.start_price_check(
            messages_df, odd_sales, target
        )
    )
    anomalies_df = monitors.price_anomaly_table(warehouse).read()
    assert_matches_batch_result("stream_price_check", odd_dir, anomalies_df)


def test_corrections_match_batch_after_recovery(
    replay_roughly, warehouse, odd_dir, odd_sales
):
    load_ledger(odd_sales, warehouse)
    replay_roughly(ingest.apply_corrections, "ledger_corrections", read_correction_feed)
    merge_on_read_df = warehouse.sales.read()
    warehouse.sales.settle()
    for sales_df in (merge_on_read_df, warehouse.sales.read()):
        assert_matches_batch_result(
            "merge_corrections", odd_dir, sales_df.select(*FIELDS, "source_id")
        )
    ignored_ids = collect_tuples(
        corrections.ignored_corrections_table(warehouse).read(), "correction_id"
    )
    assert len(ignored_ids) == len(set(ignored_ids)) > 0


def test_late_sale_merges_two_sessions_across_midnight(feed, warehouse):
    def send_and_get_session_sizes(*events):
        feed.send(spells.track_spells, [make_message(*event) for event in events])
        return sorted(
            n
            for (n,) in collect_tuples(
                spells.busy_spells(warehouse), "transaction_count"
            )
        )

    evening_events = [
        (n, f"2026-02-02 23:{minute}:00") for n, minute in enumerate((20, 30, 40))
    ]
    assert send_and_get_session_sizes(
        *evening_events, (3, "2026-02-03 00:40:00"), (4, "2026-02-03 01:10:01")
    ) == [3]
    assert send_and_get_session_sizes((5, "2026-02-03 00:10:00")) == [5]


def test_alert_is_cleared_when_mean_rating_recovers(feed, warehouse):
    feed.send(
        monitors.low_rating_alerts, [make_message(n, rating="5.9") for n in range(30)]
    )
    assert monitors.alert_table(warehouse).read().count() == 7
    feed.send(monitors.low_rating_alerts, [make_message(30, rating="9", delay=10**6)])
    assert monitors.alert_table(warehouse).read().count() == 0


def test_late_early_and_untimed_sales_go_to_side_output_once(feed, warehouse):
    messages = [
        make_message(n, delay=delay)
        for n, delay in enumerate((0, 86_400, 86_400.5, -0.5))
    ]
    messages += [
        make_message(4, sale_time="closed"),
        make_message(5, delay=-1, quantity=None),
    ]
    feed.send(live_reports.hourly_revenue, messages * 2)
    assert collect_tuples(
        live_reports.hourly_table(warehouse).read(), "transaction_count"
    ) == [(2,)]
    side_output_rows = collect_tuples(
        live_reports.untimely_table(warehouse).read(), "message_id", "timing"
    )
    assert_same_rows(side_output_rows, [(2, "late"), (3, "early"), (4, "untimed")])


def test_messages_are_loaded_exactly_once_regardless_of_lateness(feed, warehouse):
    old_messages = [make_message(n, "2025-01-01 10:00:00") for n in range(20)]
    feed.send(
        ingest.clean_and_load, [*old_messages, make_message(20, "2026-02-01 10:00:00")]
    )
    feed.send(
        ingest.clean_and_load, [*old_messages, make_message(21, "2024-01-01 11:00:00")]
    )
    loaded_df = warehouse.sales.read()
    assert loaded_df.agg(count("*"), count_distinct("source_id")).first() == (22, 22)


def test_sales_table_reflects_corrections_after_each_batch(spark, feed, warehouse):
    load_ledger(
        make_sales_df(spark, [make_sale(invoice_id=n) for n in (1, 2, 3)]), warehouse
    )
    batches = [
        ([make_correction(1, 1, day=2)], [(1, 1), (2, None), (3, None)]),
        (
            [make_void_correction(2, 2), make_void_correction(3, 1, day=1)],
            [(1, 1), (3, None)],
        ),
        ([make_correction(4, 2, day=3), make_void_correction(5, 3)], [(1, 1), (2, 4)]),
    ]
    for batch, expected in batches:
        feed.deliver(make_arrow_table(batch, CORRECTION))
        feed.run(ingest.apply_corrections, read_correction_feed)
        assert_same_rows(
            collect_tuples(warehouse.sales.read(), "invoice_id", "source_id"), expected
        )


def test_small_batches_add_one_file_each_until_compaction(feed, warehouse, monkeypatch):
    monkeypatch.setattr(runner, "MAX_WRITES", 2)
    for batch_number, file_count in enumerate([1, 2, 1], start=1):
        feed.send(
            ingest.clean_and_load,
            [make_message(message_id) for message_id in range(100 * batch_number)],
        )
        stored_df = warehouse.sales.read()
        assert (stored_df.count(), len(stored_df.inputFiles())) == (
            100 * batch_number,
            file_count,
        )


def test_streamed_corrections_are_compacted_in_small_tasks(
    feed, warehouse, large_ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr(sales_table, "MAX_PENDING_CORRECTIONS", 0)
    voids = [
        make_void_correction(invoice_id, invoice_id)
        for invoice_id in range(0, large_ledger, 1000)
    ]
    feed.deliver(make_arrow_table(voids, CORRECTION))
    with recorded_tasks(warehouse.spark, tmp_path) as tasks:
        feed.run(ingest.apply_corrections, read_correction_feed)
    rows_per_task = [task.rows_written for task in tasks]
    assert (
        warehouse.sales.read().count()
        == large_ledger - len(voids)
        <= sum(rows_per_task)
    )
    assert max(rows_per_task) <= 4_000


def test_corrections_too_large_to_broadcast_are_shuffle_joined_in_small_tasks(
    spark, feed, warehouse, large_ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr(sales_table, "MAX_PENDING_CORRECTIONS", 0)
    # Also reduce the rewrite's task size to match the small test table.
    monkeypatch.setattr("tillbook.sources.tables._TASK_BYTES", (8_000, 8_000))
    settings = {
        SMALL_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    voids = [
        make_void_correction(invoice_id, invoice_id)
        for invoice_id in range(0, large_ledger, 1000)
    ]
    feed.deliver(make_arrow_table(voids, CORRECTION))
    with configured(spark, settings), recorded_tasks(spark, tmp_path) as tasks:
        feed.run(ingest.apply_corrections, read_correction_feed)
    remaining_ids = sorted(
        invoice_id
        for (invoice_id,) in collect_tuples(warehouse.sales.read(), "invoice_id")
    )
    assert remaining_ids == [
        invoice_id for invoice_id in range(large_ledger) if invoice_id % 1000
    ]
    assert not warehouse.sales.correction_folders(sales_table.PENDING_CORRECTIONS)
    assert max(task.rows_shuffled for task in tasks) <= 4_000
