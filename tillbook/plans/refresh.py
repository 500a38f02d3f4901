"""Full refresh: load the export, then write the core reports, then the customer reports.

Each stage writes a completion marker under ``state/refresh/<number>/``, but only after its output
is committed. A run that finds an incomplete refresh of the same export resumes it by running the
stages that have no marker. Otherwise it starts a new refresh.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, lit

from tillbook.plans.load import load_export
from tillbook.plans.report_files import (
    compute_control_totals,
    show_headlines,
    write_reports,
)
from tillbook.reports.catalog import (
    CORE_REPORTS,
    CUSTOMER_REPORTS,
    REPORTS,
    build_reports,
)
from tillbook.sources import files
from tillbook.sources.exports import compute_fingerprint
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD = "load"
STAGES = (LOAD, *REPORTS)


@dataclass(frozen=True)
class RefreshRecord:
    """Persistent state of one refresh, which may take several runs to complete."""

    warehouse: Warehouse
    number: int

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "RefreshRecord":
        """Return the most recently started refresh, or an empty record numbered 0 if none."""
        name = files.get_last_name(
            warehouse.spark, warehouse.state("refresh"), "[0-9]*"
        )
        return cls(warehouse, int(name or 0))

    def finished(self) -> dict[str, int]:
        """Map each completed stage to the number of the run that completed it."""
        markers = files.names(self.warehouse.spark, self._path("stages"), "*.json")
        return {
            stage: int(run)
            for stage, run, _ in (marker.split(".") for marker in markers)
        }

    def can_resume(self, inputs: dict) -> bool:
        """Return whether stages remain and both the inputs and the loaded table are unchanged."""
        completed = self.finished()
        if (
            not self._runs()
            or len(completed) == len(STAGES)
            or self._read("runs/0001") != inputs
        ):
            return False
        return LOAD not in completed or (
            self._read(f"stages/{LOAD}.{completed[LOAD]}")["table_version"]
            == self.warehouse.sales.version().number
        )

    def begin_run(self, inputs: dict) -> int:
        """Record the start of a run and return its number."""
        run_number = self._runs() + 1
        self._create(f"runs/{run_number:04}", inputs)
        return run_number

    def finish(self, stage: str, run_number: int, **metadata: int) -> None:
        """Write the completion marker for a stage."""
        self._create(f"stages/{stage}.{run_number}", metadata)

    def _runs(self) -> int:
        return len(files.names(self.warehouse.spark, self._path("runs"), "*.json"))

    def _read(self, name: str) -> dict:
        return files.read_json(self.warehouse.spark, self._path(f"{name}.json"))

    def _create(self, name: str, content: dict) -> None:
        files.create_json(self.warehouse.spark, self._path(f"{name}.json"), content)

    def _path(self, name: str) -> str:
        return f"{self.warehouse.state('refresh')}/{self.number:06}/{name}"


def run_refresh(
    export_path: str,
    warehouse: Warehouse,
    stop_after: str = STAGES[-1],
    ignore_case: bool = False,
    multi_line: bool = False,
) -> list[str]:
    """Run or resume a refresh through the ``stop_after`` stage and return the stages that ran.

    If a step fails, its exception propagates and later steps are not started.
    """
    spark = warehouse.spark
    requested = STAGES[: STAGES.index(stop_after) + 1]
    options = {"ignore_case": ignore_case, "multi_line": multi_line}
    inputs = {"export": compute_fingerprint(spark, export_path), **options}
    state = RefreshRecord.latest(warehouse)
    if not state.can_resume(inputs):
        state = RefreshRecord(warehouse, state.number + 1)
    run_number = state.begin_run(inputs)
    completed = state.finished()
    pending = [stage for stage in requested if stage not in completed]
    log.info(
        "refresh %d, run %d: %d of %d stages to do",
        state.number,
        run_number,
        len(pending),
        len(STAGES),
    )

    if LOAD in pending:
        counts = load_export(export_path, warehouse, multi_line)
        version = warehouse.sales.version().number
        state.finish(
            LOAD, run_number, row_count=counts["rows_kept"], table_version=version
        )

    reports = [REPORTS[stage] for stage in pending if stage != LOAD]
    report_dfs = build_reports(warehouse.sales.read(), reports, ignore_case)
    for group in (CORE_REPORTS, CUSTOMER_REPORTS):
        write_reports(
            {
                report.name: report_dfs[report.name]
                for report in group
                if report.name in report_dfs
            },
            warehouse,
            when_written=lambda name, row_count: state.finish(
                name, run_number, row_count=row_count
            ),
        )
        if group[-1].name in requested:
            show_headlines(group, warehouse)
    log.info("%d reports run", len(report_dfs))
    return pending


def stage_summary(warehouse: Warehouse) -> DataFrame:
    """Return the run number and current row count of each completed stage in the latest refresh."""
    completed = RefreshRecord.latest(warehouse).finished()
    counts_df = warehouse.sales.read().agg(
        lit(LOAD).alias("stage"), count("*").alias("row_count")
    )
    if reports := [REPORTS[stage] for stage in completed if stage != LOAD]:
        counts_df = counts_df.union(
            compute_control_totals(reports, warehouse).select("report", "row_count")
        )
    run_by_stage = create_map(
        *(lit(value) for entry in completed.items() for value in entry)
    )
    return counts_df.where(col("stage").isin(list(completed))).select(
        "stage",
        run_by_stage.cast("map<string,int>")[col("stage")].alias("finished_in_run"),
        "row_count",
    )
