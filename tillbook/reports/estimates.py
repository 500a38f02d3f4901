"""Approximate aggregations for tables too large to sort or count exactly in reasonable time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.exact import ratio
from tillbook.operators.totals import filter_dated

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# HyperLogLog (HLL) sketches with 2**14 registers take 8 KiB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_basket_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of basket value per city."""
    revenue = col("total_revenue").cast("double")
    percentiles = percentile_approx(revenue, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return sales.groupBy("city").agg(
        count("*").alias("transaction_count"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
    )


def monthly_invoice_sketches(sales: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of invoice IDs for each month."""
    invoiced_sales = filter_dated(sales).where(col("invoice_id").isNotNull())
    return invoiced_sales.groupBy(month_start("sale_date").alias("sales_month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("invoice_id", SKETCH_PRECISION).alias("invoices"),
    )


def distinct_invoices_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct invoices by month, year and overall (``all``)."""
    month = col("sales_month")
    periods = array(month_label(month), date_format(month, "yyyy"), lit("all"))
    return (
        sketches.withColumn("sales_period", explode(periods))
        .groupBy("sales_period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("invoices")).alias("distinct_invoices"),
        )
    )


def frequent_price_points(sales: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the (category, price) pairs that account for at least ``1 / one_in_n`` of all rows.

    Prices have low cardinality, so partial aggregation is as cheap as a sketch, and the counts
    merge in parallel whereas sketches would merge in one task. The result is therefore exact.
    """
    counts = sales.groupBy("category", "unit_price").agg(
        count("*").alias("estimated_count")
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_count")).scalar()
    )
    return with_total.where(col("estimated_count") * one_in_n >= col("total_rows"))


def sampled_category_revenue(
    sales: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate category revenue from a random sample, reproducible for the same seed and files."""
    return (
        sales.select("category", "unit_price", "quantity")
        .sample(fraction, seed)
        .groupBy("category")
        .agg(
            count("*").alias("sample_rows"),
            ratio(F.sum(col("unit_price") * col("quantity")), lit(fraction)).alias(
                "estimated_revenue"
            ),
        )
    )
