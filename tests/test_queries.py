"""Compare every query that has reference SQL against the DuckDB result."""

import pytest

from tests import duck
from tests.rows import assert_same_rows
from tillbook.cross_check import has_sql
from tillbook.operators.sizing import SMALL_LIMIT_SETTING
from tillbook.registry import QUERIES
from tillbook.reports.catalog import REPORTS
from tillbook.session import run_concurrently

# Use an unusual time zone and force large-data query plans: no broadcasts, multiple partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    SMALL_LIMIT_SETTING: "-1",
}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(
    name, spark, sample_dir, odd_dir, empty_dir, monkeypatch
):
    monkeypatch.delenv("TILLBOOK_JDBC_URL", raising=False)

    def assert_matches_reference(data_dir):
        session = spark.newSession()
        for key, value in CLUSTER_LIKE_CONF.items() if data_dir == odd_dir else ():
            session.conf.set(key, value)
        expected_columns, expected_rows = duck.run_reference_query(name, data_dir)
        try:
            result_df = QUERIES[name](session, data_dir)
            assert result_df.columns == expected_columns
            assert_same_rows(
                duck.collect_utc_rows(result_df), expected_rows, ordered=name in REPORTS
            )
            assert expected_rows or data_dir == empty_dir
        except Exception as exc:
            exc.add_note(f"over {data_dir}")
            raise

    run_concurrently(spark, assert_matches_reference, [sample_dir, odd_dir, empty_dir])
