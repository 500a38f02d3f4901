"""Data quality and reconciliation reports for raw exports and the sales ledger."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import month_label, month_start, weekday_name
from tillbook.functions.exact import ratio
from tillbook.functions.parsing import is_missing, is_time
from tillbook.operators import cleaning
from tillbook.operators.sizing import checkpoint_and_measure
from tillbook.operators.totals import totals_by
from tillbook.schema import FIELDS, RAW_TEXT_FIELDS
from tillbook.session import reliable_checkpoint

DRIFT_DIMENSIONS = (
    "category",
    "payment_method",
    "weekday",
    "time_of_day",
    "rating_tier",
)


def quality_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary that counts every raw row as kept, dropped or malformed."""
    counts = cleaning.validate_rows(raw).agg(
        *cleaning.outcome_counts(),
        count_if(is_missing("unit_price")).alias("missing_price"),
        count_if(is_missing("quantity")).alias("missing_quantity"),
    )
    return counts.withColumn("dropped_pct", ratio(100 * col("rows_dropped"), "rows_in"))


def raw_field_profile(raw: DataFrame) -> DataFrame:
    """Count missing, unparseable and distinct values for each text field of a raw export.

    Values are aggregated before validation, so each distinct string is parsed only once.
    """
    field = col("field_name")
    text = col("text")
    row_count = col("rows")
    value_counts = (
        raw.unpivot([], list(RAW_TEXT_FIELDS), "field_name", "text")
        .groupBy(field, text)
        .agg(F.count("*").alias("rows"))
    )
    zero_counts = raw.sparkSession.range(1).select(
        explode(lit(list(RAW_TEXT_FIELDS))).alias("field_name"), lit(0).alias("rows")
    )
    checks = {name: fmt.matches(text) for name, fmt in cleaning.FORMATS.items()}
    checks["sale_time"] = is_time(text)
    invalid = ~coalesce(
        *(when(field == name, is_valid) for name, is_valid in checks.items())
    )
    missing = is_missing("text")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(field)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(missing, row_count).otherwise(0)).alias("missing_count"),
            F.sum(when(~missing & invalid, row_count).otherwise(0)).alias(
                "unreadable_count"
            ),
            count_if(~missing).alias("distinct_count"),
            F.max(when(~missing, length(text))).cast("bigint").alias("max_length"),
        )
    )


def repeated_invoice_audit(sales: DataFrame) -> DataFrame:
    """Report duplicate invoice IDs and the excess revenue from exact duplicate rows.

    An ID is a ``copy`` if all its rows are identical, ``reused`` if all differ, else ``mixed``.
    A first pass over the IDs alone finds the duplicates. If that set is small, only its rows are
    compared field by field. Otherwise all rows are compared, to avoid a skewed shuffle join that
    would send every row of a heavily reused ID to one task.
    """
    invoice_rows = sales.where(col("invoice_id").isNotNull())
    duplicate_ids = checkpoint_and_measure(
        invoice_rows.groupBy("invoice_id").count().where("count > 1").drop("count")
    )
    if duplicate_ids.is_small:
        invoice_rows = invoice_rows.join(
            duplicate_ids.for_join(), "invoice_id", "left_semi"
        )
    versions = cleaning.with_amounts(
        invoice_rows.groupBy(*FIELDS).agg(F.count("*").alias("copies"))
    )
    row_count = F.sum("copies")
    version_count = F.count("*")
    repeat_kind = (
        when(version_count == 1, "copy")
        .when(version_count == row_count, "reused")
        .otherwise("mixed")
    )
    invoices = versions.groupBy("invoice_id").agg(
        row_count.alias("row_count"),
        version_count.alias("version_count"),
        count_distinct("branch").alias("branch_count"),
        repeat_kind.alias("repeat_kind"),
        F.sum((col("copies") - 1) * col("total_revenue")).alias("excess_revenue"),
    )
    return invoices.where(col("row_count") > 1)


def export_ledger_reconciliation(ledger: DataFrame, export: DataFrame) -> DataFrame:
    """Return invoices whose row count or revenue differs between the ledger and a cleaned export.

    Only months present in both are compared. Each side is read once, and the export's months are
    pushed down to the ledger scan as a filter, which prunes the other partitions and row groups.
    """
    export_rows = reliable_checkpoint(_invoice_rows(export))
    pruned_ledger = ledger.where(
        _month_filter(_collect_distinct_months(export_rows), ledger)
    )
    ledger_totals = reliable_checkpoint(
        _aggregate_by_invoice(_invoice_rows(pruned_ledger), "ledger")
    )
    export_totals = _aggregate_by_invoice(
        export_rows.where(
            col("sales_month").isin(_collect_distinct_months(ledger_totals))
        ),
        "export",
    )
    joined = ledger_totals.join(export_totals, ["sales_month", "invoice_id"], "full")
    ledger_count = col("ledger_rows")
    export_count = col("export_rows")
    is_changed = (ledger_count != export_count) | (
        col("ledger_revenue") != col("export_revenue")
    )
    status = (
        when(export_count.isNull(), "only_ledger")
        .when(ledger_count.isNull(), "only_export")
        .when(is_changed, "changed")
    )
    return joined.where(status.isNotNull()).select(
        month_label("sales_month").alias("sales_month"),
        "invoice_id",
        status.alias("status"),
        zeroifnull(ledger_count).alias("ledger_rows"),
        zeroifnull(export_count).alias("export_rows"),
        "ledger_revenue",
        "export_revenue",
    )


def export_drift(ledger: DataFrame, export: DataFrame) -> DataFrame:
    """Measure distribution drift between a cleaned export and the ledger in five dimensions.

    Rows mislabelled by a till pass validation and only show up as a shift in the distribution.
    ``shifted_share`` is the total variation distance: the fraction of export rows that would have
    to change value to match the ledger. The most shifted value is reported with both its shares.
    """
    sources = {"ledger_share": ledger, "export_share": export}
    ledger_shares, export_shares = (
        _dimension_shares(sales, name) for name, sales in sources.items()
    )
    shares = (
        ledger_shares.unionByName(export_shares, allowMissingColumns=True)
        .groupBy("dimension", "value")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in sources))
    )
    shift = F.abs(col("export_share") - col("ledger_share"))
    # Round so that shifts differing only by floating-point error tie; break ties by value name.
    largest_shift = F.min(struct(-F.round(shift, 12), "value", *sources))
    return shares.groupBy("dimension").agg(
        (F.sum(shift) / 2).alias("shifted_share"),
        count_if(col("ledger_share") == 0).alias("new_values"),
        largest_shift["value"].alias("most_moved_value"),
        *(largest_shift[name].alias(name) for name in sources),
    )


def _dimension_shares(sales: DataFrame, output_col: str) -> DataFrame:
    count = F.sum("transaction_count")
    return (
        totals_by(sales, *DRIFT_DIMENSIONS)
        .withColumn("weekday", weekday_name("weekday"))
        .unpivot("transaction_count", DRIFT_DIMENSIONS, "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            (count / F.sum(count).over(Window.partitionBy("dimension"))).alias(
                output_col
            )
        )
    )


def _invoice_rows(sales: DataFrame) -> DataFrame:
    invoice_rows = sales.where(col("invoice_id").isNotNull())
    month = month_start("sale_date").alias("sales_month")
    return invoice_rows.select(month, "invoice_id", "total_revenue")


def _collect_distinct_months(df: DataFrame) -> list[datetime.date]:
    """Collect the sorted distinct months to the driver; two-digit years limit them to 1,200."""
    return sorted(
        month for (month,) in df.select("sales_month").dropna().distinct().collect()
    )


def _month_filter(months: list[datetime.date], sales: DataFrame) -> Column:
    if "sales_month" in sales.columns:
        return col("sales_month").isin(months)
    predicates = [
        f"sale_date BETWEEN DATE '{month}' AND last_day(DATE '{month}')"
        for month in months
    ]
    return expr(" OR ".join(predicates) or "false")


def _aggregate_by_invoice(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("sales_month", "invoice_id").agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum("total_revenue").alias(f"{prefix}_revenue"),
    )
