"""Run the DuckDB statements that queries are checked against."""

import datetime

import duckdb

from tillbook.cross_check import get_sql
from tillbook.sources.inputs import INPUT_SCHEMAS, input_path


def run_reference_query(name, data_dir):
    """The column names and rows that DuckDB computes for a query over a data folder."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        result = connection.sql(get_sql(name))
        return result.columns, result.fetchall()


def collect_utc_rows(result):
    """A DataFrame's rows with their moments in UTC, as DuckDB gives them."""

    def plain(value):
        if isinstance(value, datetime.datetime):
            return value.astimezone(datetime.UTC).replace(tzinfo=None)
        return value

    return [tuple(map(plain, row)) for row in result.collect()]
