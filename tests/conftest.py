"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests import odd_tables
from tillbook.plans.load import load_ledger
from tillbook.sources.inputs import read_ledger
from tillbook.sources.warehouse import Warehouse

# Each Hypothesis example runs a Spark job, so use few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The suite runs thousands of jobs too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small input tables containing edge-case rows."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_sales(spark, sample_dir):
    return read_ledger(spark, sample_dir)


@pytest.fixture(scope="session")
def odd_sales(spark, odd_dir):
    return read_ledger(spark, odd_dir)


@pytest.fixture(scope="session", params=["sample_sales", "odd_sales"])
def any_sales(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_ledger(spark, warehouse, monkeypatch):
    """Load a sales table that is large relative to 2,000-row tasks and return its row count."""
    row_count = 10_000 * spark.sparkContext.defaultParallelism
    sales_df = spark.range(row_count).selectExpr(
        "id AS invoice_id", "DATE '2024-01-01' AS sale_date"
    )
    load_ledger(sales_df, warehouse)
    monkeypatch.setattr("tillbook.operators.sizing.TASK_ROWS", 2_000)
    return row_count
