"""Export reports as the CSV files that the dashboard imports, and read them back."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from tillbook.reports import dashboard
from tillbook.reports.catalog import REPORTS, Report, build_reports
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import read_csv, write_csv_file
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Display limit for headlines that show an entire report. The exported file still has all rows.
MAX_DISPLAY_ROWS = 1_000

DASHBOARD_SOURCE_REPORTS = (
    REPORTS["branch_performance"],
    REPORTS["underperforming_branches"],
)


def export_reports(
    sales_df: DataFrame,
    reports: Sequence[Report],
    warehouse: Warehouse,
    ignore_case: bool = False,
) -> None:
    """Build ``reports`` in one scan of the sales, overwrite their files and print the headlines."""
    write_reports(build_reports(sales_df, reports, ignore_case), warehouse)
    show_headlines(reports, warehouse)


def write_reports(
    report_dfs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    when_written: Callable[[str, int], None] = lambda name, row_count: None,
) -> None:
    """Write reports concurrently, calling ``when_written`` after each file is committed."""

    def write_report(name: str) -> None:
        row_count = write_csv_file(
            report_dfs[name], warehouse.report_file(name), warehouse.drafts
        )
        log.info(
            "%s: %d rows written to %s", name, row_count, warehouse.report_file(name)
        )
        when_written(name, row_count)

    run_concurrently(warehouse.spark, write_report, report_dfs)


def read_report(report: Report, warehouse: Warehouse) -> DataFrame:
    """Read an exported report, preserving the file's row order."""
    return read_csv(warehouse.spark, warehouse.report_file(report.name), report.schema)


def show_headlines(reports: Iterable[Report], warehouse: Warehouse) -> None:
    """Print the reports' headline rows for the merchandising and operations teams."""
    for report in reports:
        if headline := dashboard.HEADLINES.get(report.name):
            print(report.name.replace("_", " ").capitalize())
            read_report(report, warehouse).show(
                headline.rows or MAX_DISPLAY_ROWS, truncate=False
            )


def dashboard_measures(warehouse: Warehouse) -> DataFrame:
    """Compute the dashboard measures from the rounded values in the exported files."""
    return dashboard.dashboard_measures(
        *(read_report(r, warehouse) for r in DASHBOARD_SOURCE_REPORTS)
    )


def read_exported_lines(reports: Sequence[Report], warehouse: Warehouse) -> DataFrame:
    """Return the row number, label and metrics map of every data line in the report files.

    Each file is read by a single task, so ``monotonically_increasing_id`` yields consecutive IDs
    in file order.
    """

    def read_lines(report: Report) -> DataFrame:
        metrics = array(*(col(name).cast("decimal(38,2)") for name in report.figures))
        return read_report(report, warehouse).select(
            lit(report.name).alias("report"),
            (monotonically_increasing_id() + 1).alias("position"),
            col(report.labels[0]).alias("label"),
            map_from_arrays(lit(list(report.figures)), metrics).alias("figures"),
        )

    return reduce(DataFrame.unionByName, map(read_lines, reports))


def compute_control_totals(
    reports: Sequence[Report], warehouse: Warehouse
) -> DataFrame:
    """Return each file's row count, first and last labels, and control total to reconcile imports.

    The control total is the sum of all metric values in the file.
    """
    metrics_df = read_exported_lines(reports, warehouse).select("*", explode("figures"))
    totals_df = metrics_df.groupBy("report").agg(
        F.max("position").alias("row_count"),
        min_by("label", "position").alias("first_label"),
        max_by("label", "position").alias("last_label"),
        F.sum("value").alias("control_total"),
    )
    group_by_report = create_map(
        *(lit(value) for r in reports for value in (r.name, r.group))
    )
    expected_df = warehouse.spark.range(1).select(
        explode(group_by_report).alias("report", "report_group")
    )
    return expected_df.join(totals_df, "report", "left").fillna(
        0, ["row_count", "control_total"]
    )
