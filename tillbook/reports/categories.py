"""Detailed product category reports for stock planning and pricing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    when,
    year,
)

from tillbook.functions.dates import month_label, month_index
from tillbook.functions.exact import change_pct, ratio, rounded_ratio
from tillbook.operators.ranking import rank_by
from tillbook.operators.totals import filter_dated, totals_by
from tillbook.session import reliable_checkpoint


def volume_vs_margin(sales: DataFrame) -> DataFrame:
    """Rank categories by units sold and by profit margin to identify low-margin best sellers."""
    margin = col("profit_margin_pct")
    category_totals = totals_by(sales, "category").select(
        "category",
        col("total_units").alias("total_units_sold"),
        rounded_ratio(100 * col("total_profit"), "total_revenue").alias(
            "profit_margin_pct"
        ),
    )
    ranked = category_totals.withColumns(
        {
            "units_rank": rank_by(desc("total_units_sold")),
            "margin_rank": when(margin.isNotNull(), rank_by(margin.desc())),
        }
    )
    return ranked.withColumn("rank_gap", col("units_rank") - col("margin_rank"))


def category_monthly_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per category with MoM and YoY growth and the year-to-date total.

    The baseline is found by calendar month, not row offset, so growth is null if it is missing.
    """
    revenue = col("total_revenue")
    month_window = Window.partitionBy("category").orderBy("month_number")
    ytd_window = Window.partitionBy("category", year("sales_month")).orderBy(
        "month_number"
    )

    def growth_pct(lag_months: int) -> Column:
        baseline = F.max(revenue).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return change_pct(revenue, baseline)

    return (
        totals_by(filter_dated(sales), "category", "sales_month")
        .select("category", "sales_month", revenue)
        .withColumn("month_number", month_index("sales_month"))
        .withColumns(
            {"month_growth_pct": growth_pct(1), "year_growth_pct": growth_pct(12)}
        )
        .withColumn("year_to_date_revenue", F.sum(revenue).over(ytd_window))
        .withColumn("sales_month", month_label("sales_month"))
        .drop("month_number")
    )


def category_seasonality(sales: DataFrame) -> DataFrame:
    """Compute each category's mean units by calendar month, relative to its overall monthly mean.

    All categories use the same date range, and months without sales are filled with zero.
    """
    monthly = reliable_checkpoint(
        totals_by(filter_dated(sales), "category", "sales_month").select(
            "category", "total_units", month_index("sales_month").alias("month")
        )
    )
    month_range = monthly.agg(sequence(F.min("month"), F.max("month"))).scalar()
    month_spine = (
        monthly.select("category")
        .distinct()
        .withColumn("span", month_range)
        .select("category", lit(0).alias("total_units"), explode("span").alias("month"))
    )
    seasonal_totals = (
        monthly.unionByName(month_spine)
        .groupBy("category", (col("month") % 12 + 1).alias("month_of_year"))
        .agg(
            count_distinct("month").alias("months_observed"),
            F.sum("total_units").alias("units"),
        )
    )
    category_window = Window.partitionBy("category")
    overall_avg = ratio(
        F.sum("units").over(category_window),
        F.sum("months_observed").over(category_window),
    )
    avg_units = ratio("units", "months_observed")
    return seasonal_totals.select(
        "category",
        "month_of_year",
        "months_observed",
        avg_units.alias("avg_units"),
        when(overall_avg > 0, ratio(avg_units, overall_avg)).alias("seasonal_index"),
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume and price effects."""
    prev_year_window = (
        Window.partitionBy("category").orderBy("sales_year").rangeBetween(-1, -1)
    )
    revenue = col("total_revenue")
    units = col("total_units")
    prev_revenue = col("old_revenue")
    prev_units = col("old_units")
    yearly = totals_by(filter_dated(sales), "category", "sales_year").withColumns(
        {
            "old_revenue": F.max(revenue).over(prev_year_window),
            "old_units": F.max(units).over(prev_year_window),
        }
    )
    return yearly.where((units > 0) & (prev_units > 0)).select(
        "category",
        "sales_year",
        ratio(prev_revenue, prev_units).alias("previous_avg_price"),
        ratio(revenue, units).alias("avg_price"),
        (revenue - prev_revenue).alias("revenue_change"),
        ratio((units - prev_units) * prev_revenue, prev_units).alias("volume_effect"),
        ratio(revenue * prev_units - prev_revenue * units, prev_units).alias(
            "price_effect"
        ),
    )
