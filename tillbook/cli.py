"""Load till exports, keep a sales table and report on it."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean
from tillbook.plans import (
    corrections,
    deliveries,
    incremental,
    load,
    maintenance,
    refresh,
    replenishment,
    report_files,
    star_schema,
    summaries,
)
from tillbook.registry import ANALYSES, COMPARISONS, PREDICTIONS, QUERIES
from tillbook.reports import audits
from tillbook.reports.ad_hoc import run_sql
from tillbook.reports.catalog import CORE_REPORTS, CUSTOMER_REPORTS
from tillbook.schema import CORRECTION, HEADER_NAME, STOCK_COUNT, TILL_MESSAGE
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.export_files import read_lines, standard_header_names
from tillbook.sources.exports import read_export
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import feeds, ingest, live_reports, monitors, spells
from tillbook.streaming.runner import await_all

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50

TILL_STREAMS = {
    "load": ingest.clean_and_load,
    "branch-performance": live_reports.branch_performance,
    "hourly-revenue": live_reports.hourly_revenue,
    "late-arrivals": monitors.late_arrivals,
    "low-rating-alerts": monitors.low_rating_alerts,
    "busy-spells": spells.track_spells,
    "price-check": lambda messages, warehouse, every: monitors.start_price_check(
        messages, warehouse.loaded_sales().read(), warehouse, every
    ),
}

STORED_RESULTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "quarantine": lambda warehouse: load.quarantine_table(warehouse).read(),
    "delivered-files": lambda warehouse: deliveries.file_audit_table(warehouse).read(),
    "ignored-corrections": lambda warehouse: corrections.ignored_corrections_table(
        warehouse
    ).read(),
    "order-list": lambda warehouse: replenishment.orders_table(warehouse).read(),
    "uncounted-stock": lambda warehouse: replenishment.uncounted_stock_table(
        warehouse
    ).read(),
    "dimension-totals": star_schema.member_totals,
    "monthly-summary": lambda warehouse: summaries.monthly_summary_table(
        warehouse
    ).read(),
    "distinct-invoices": summaries.distinct_invoices,
    "rejected-messages": lambda warehouse: ingest.rejected_messages_table(
        warehouse
    ).read(),
    "message-counts": lambda warehouse: ingest.message_counts_table(warehouse).read(),
    "branch-performance": lambda warehouse: live_reports.branch_table(warehouse).read(),
    "hourly-revenue": lambda warehouse: live_reports.hourly_table(warehouse).read(),
    "untimely-sales": lambda warehouse: live_reports.untimely_table(warehouse).read(),
    "late-arrivals": lambda warehouse: monitors.delivery_table(warehouse).read(),
    "low-rating-alerts": lambda warehouse: monitors.alert_table(warehouse).read(),
    "busy-spells": spells.busy_spells,
    "price-check": lambda warehouse: monitors.price_anomaly_table(warehouse).read(),
}

_HELP = {
    "export": "raw export: CSV with a header, or Parquet if the name ends in .parquet",
    "warehouse": "output folder, which all executors must be able to reach",
    "folder": "folder of CSV files",
    "corrections": "Parquet file or folder of back-office corrections",
    "feed": "folder in which Parquet files of till messages appear",
    "counts": "Parquet file or folder of stock counts",
    "catalog_name": "name for the table in Spark's catalog, such as retail.sales",
    "statement": "a reading SQL statement over the table 'sales'",
    "data_dir": "folder of input tables, each named <table>.parquet",
    "--output": "write the result to this new Parquet folder instead of showing it",
    "--every": "keep running, with a batch this often (such as '1 minute')",
    "--export": "raw export whose months replace those of the table",
    "--corrections": "Parquet file or folder of back-office corrections",
    "--header-names": "Parquet table of header_name and field_name (default: the standard ones)",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so that the process ends with an error status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(f"tillbook {args.command}")
    if "warehouse" in args:
        args.warehouse = Warehouse(spark, args.warehouse.rstrip("/"))
    args.run(spark, args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load an export and write all fourteen reports, or resume a run that was stopped."""
    options = {"ignore_case": args.ignore_case, "multi_line": args.multi_line}
    refresh.run_refresh(args.export, args.warehouse, args.stop_after, **options)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Replace the sales table and the cleaned CSV, setting malformed rows aside."""
    load.load_export(args.export, args.warehouse, args.multi_line)


def _load_strictly(spark: SparkSession, args: Arguments) -> None:
    """Replace the sales table only if every row of the export passes every check."""
    checks = load.strict_load(_read_export(spark, args), args.warehouse)
    checks.show()
    if not checks.first().load_allowed:
        raise SystemExit("the load was refused")


def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files with differing headers, each whole or not at all."""
    if args.header_names:
        header_names = spark.read.schema(HEADER_NAME).parquet(args.header_names)
    else:
        header_names = standard_header_names(spark)
    lines = read_lines(spark, args.folder)
    deliveries.load_delivery(lines, header_names, args.warehouse).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Replace a table in the database named by TILLBOOK_JDBC_URL with the cleaned export."""
    target = Database.from_environment()
    if target is None:
        raise SystemExit("TILLBOOK_JDBC_URL is not set")
    load.load_database(_read_export(spark, args), args.warehouse, target, args.table)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Add the invoices of an export that the sales table does not hold yet."""
    incremental.append_new_invoices(_read_export(spark, args), args.warehouse)


def _replace_months(spark: SparkSession, args: Arguments) -> None:
    """Replace only the months that an export covers."""
    incremental.replace_exported_months(_read_export(spark, args), args.warehouse)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge corrected, added and voided invoices into the sales table."""
    corrections.merge_corrections(_corrections(spark, args), args.warehouse)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Take in corrections, the months of an export or both, and write all fourteen reports."""
    issued = _corrections(spark, args) if args.corrections else None
    raw = _read_export(spark, args) if args.export else None
    incremental.refresh_incrementally(args.warehouse, issued, raw)


def _load_days(spark: SparkSession, args: Arguments) -> None:
    """Append the till messages that are not loaded yet, in one load for each day."""
    messages = spark.read.schema(TILL_MESSAGE).parquet(args.feed)
    incremental.append_daily_loads(messages, args.warehouse)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Settle corrections, merge the sales table's small files and list what may be removed."""
    retention = datetime.timedelta(days=args.retention_days)
    expiry = maintenance.maintain_sales(args.warehouse, retention, args.max_writes)
    print("The table no longer needs these paths, which earlier runs wrote:")
    print(*expiry.left, sep="\n")


def _share(spark: SparkSession, args: Arguments) -> None:
    """Offer the sales table to other tools under a catalog name that follows every change."""
    args.warehouse.loaded_sales().share_as(args.catalog_name)


def _publish_model(spark: SparkSession, args: Arguments) -> None:
    """Replace the dashboard's fact table and its four dimensions."""
    star_schema.publish_star_schema(_read_sales(args), args.warehouse)


def _plan_orders(spark: SparkSession, args: Arguments) -> None:
    """Replace the branches' order list, from the loaded sales and their stock counts."""
    counts = spark.read.schema(STOCK_COUNT).parquet(args.counts)
    replenishment.plan_orders(_read_sales(args), counts, args.warehouse)


def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Show what cleaning would make of an export, and profile its fields. Nothing is written."""
    raw = _read_export(spark, args)
    for audit in (audits.quality_report, audits.raw_field_profile):
        audit(raw).show(truncate=False)


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Compare an export with the loaded table before loading it."""
    _write_or_show(
        COMPARISONS[args.name](_read_sales(args), clean(_read_export(spark, args))),
        args,
    )


def _core_reports(spark: SparkSession, args: Arguments) -> None:
    """Export the ten product, branch and revenue reports of the loaded table."""
    report_files.export_reports(
        _read_sales(args), CORE_REPORTS, args.warehouse, args.ignore_case
    )


def _customer_reports(spark: SparkSession, args: Arguments) -> None:
    """Export the four shopper reports of the loaded table."""
    report_files.export_reports(
        _read_sales(args), CUSTOMER_REPORTS, args.warehouse, args.ignore_case
    )


def _measures(spark: SparkSession, args: Arguments) -> None:
    """Work out the dashboard's three measures from the exported report files."""
    _write_or_show(report_files.dashboard_measures(args.warehouse), args)


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Replace the monthly totals and invoice sketches that answer later questions quickly."""
    summaries.store_monthly_summary(_read_sales(args), args.warehouse)
    summaries.store_invoice_sketches(_read_sales(args), args.warehouse)


def _show(spark: SparkSession, args: Arguments) -> None:
    """Show what a job or a stream has stored beside the sales table."""
    _write_or_show(STORED_RESULTS[args.name](args.warehouse), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run your own SQL against the loaded table."""
    _write_or_show(run_sql(_read_sales(args), args.statement), args)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Run one report or model on the loaded table."""
    _write_or_show(ANALYSES[args.name](_read_sales(args)), args)


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Learn from the sales before a day, and predict those from it on."""
    _write_or_show(PREDICTIONS[args.name](_read_sales(args), args.first_day), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one named query straight on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run or resume a streaming job over till messages."""
    messages = feeds.read_till_feed(spark, args.feed)
    await_all(TILL_STREAMS[args.name](messages, args.warehouse, args.every))


def _stream_corrections(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to the sales table as they arrive."""
    arriving = feeds.read_correction_feed(spark, args.corrections)
    await_all(ingest.apply_corrections(arriving, args.warehouse, args.every))


def _read_sales(args: Arguments) -> DataFrame:
    return args.warehouse.loaded_sales().read()


def _read_export(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_export(spark, args.export, args.multi_line)


def _corrections(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(CORRECTION).parquet(args.corrections)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable[..., None], *parameters: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for parameter in parameters:
            subparser.add_argument(parameter, help=_HELP[parameter])
        if {"export", "--export"} & set(parameters):
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="let quoted CSV fields span lines",
            )
        return subparser

    def reporting(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--ignore-case",
            action="store_true",
            help="group names regardless of case and accents",
        )
        return subparser

    reporting(command(_refresh, "export", "warehouse")).add_argument(
        "--stop-after",
        choices=refresh.STAGES,
        default=refresh.STAGES[-1],
        metavar="STAGE",
    )
    for loader in (_load, _load_strictly, _append, _replace_months):
        command(loader, "export", "warehouse")
    command(_load_files, "folder", "warehouse", "--header-names")
    command(_load_database, "export", "warehouse").add_argument(
        "--table", default="sales"
    )
    command(_correct, "corrections", "warehouse")
    command(_update, "warehouse", "--corrections", "--export")
    command(_load_days, "feed", "warehouse")
    compact = command(_compact, "warehouse")
    compact.add_argument(
        "--max-writes",
        type=int,
        default=8,
        help="leave months alone that have no more writes",
    )
    compact.add_argument(
        "--retention-days",
        type=float,
        default=7,
        help="how long readers may use a past version",
    )
    command(_share, "warehouse", "catalog_name")
    command(_publish_model, "warehouse")
    command(_plan_orders, "counts", "warehouse")
    command(_inspect, "export")
    command(_compare, "export", "warehouse", "--output").add_argument(
        "name", choices=COMPARISONS
    )
    reporting(command(_core_reports, "warehouse"))
    reporting(command(_customer_reports, "warehouse"))
    command(_measures, "warehouse", "--output")
    command(_summarise, "warehouse")
    command(_show, "warehouse", "--output").add_argument("name", choices=STORED_RESULTS)
    command(_sql, "warehouse", "statement", "--output")
    command(_analyse, "warehouse", "--output").add_argument("name", choices=ANALYSES)
    predict = command(_predict, "warehouse", "--output")
    predict.add_argument("name", choices=PREDICTIONS)
    predict.add_argument(
        "first_day", type=datetime.date.fromisoformat, help="yyyy-mm-dd"
    )
    command(_query, "data_dir", "--output").add_argument("name", choices=QUERIES)
    stream = command(_stream, "feed", "warehouse", "--every")
    stream.add_argument("name", choices=TILL_STREAMS)
    command(_stream_corrections, "corrections", "warehouse", "--every")
    return parser
