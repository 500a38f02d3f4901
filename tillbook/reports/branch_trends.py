"""Time series reports on branch sales.

Windows run over a branch's daily or monthly totals, so partition size is bounded by the date
range, even for a skewed branch with a third of all sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from tillbook.functions.dates import month_label, month_index
from tillbook.functions.exact import change_pct, ratio
from tillbook.operators.totals import filter_dated, totals_by
from tillbook.schema import OUTLET_KEYS
from tillbook.session import reliable_checkpoint


def rolling_branch_revenue(sales: DataFrame) -> DataFrame:
    """Return each branch's daily revenue with rolling totals over 7 and 28 calendar days."""
    date_window = Window.partitionBy(*OUTLET_KEYS).orderBy(unix_date("sale_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    window_28d = date_window.rangeBetween(-27, 0)
    return totals_by(filter_dated(sales), *OUTLET_KEYS, "sale_date").select(
        *OUTLET_KEYS,
        "sale_date",
        col("total_revenue").alias("day_revenue"),
        F.sum("total_revenue").over(window_7d).alias("revenue_7d"),
        F.sum("total_revenue").over(window_28d).alias("revenue_28d"),
        count("*").over(window_28d).alias("trading_days_28d"),
    )


def branch_yearly_decline(sales: DataFrame) -> DataFrame:
    """Return branches whose revenue fell year over year, with the category that declined most.

    Years without sales count as zero up to the latest year in the data, so closures are included.
    """
    keys = (*OUTLET_KEYS, "category", "sales_year")
    yearly = reliable_checkpoint(
        totals_by(filter_dated(sales), *keys).select(*keys, "total_revenue")
    )
    latest_year = yearly.agg(F.max("sales_year")).scalar()

    # Explode each row into two: one for its own year and one as the next year's baseline.
    year_offset = col("years_on")
    revenue = col("total_revenue")
    by_category = (
        yearly.withColumn("years_on", explode(lit([0, 1])))
        .groupBy(
            *OUTLET_KEYS,
            "category",
            (col("sales_year") + year_offset).alias("sales_year"),
        )
        .agg(
            F.sum(when(year_offset == 1, revenue).otherwise(0)).alias("before"),
            F.sum(when(year_offset == 0, revenue).otherwise(0)).alias("now"),
        )
    )
    change = (col("now") - col("before")).alias("change")
    by_outlet = by_category.groupBy(*OUTLET_KEYS, "sales_year").agg(
        F.sum("before").alias("previous_revenue"),
        F.sum("now").alias("total_revenue"),
        F.min(struct(change, "category")).alias("worst"),
    )
    prev_revenue = col("previous_revenue")
    has_declined = (
        (col("sales_year") <= latest_year)
        & (prev_revenue > 0)
        & (revenue < prev_revenue)
    )
    return by_outlet.where(has_declined).select(
        *OUTLET_KEYS,
        "sales_year",
        prev_revenue,
        revenue,
        (-change_pct(revenue, prev_revenue)).alias("decline_pct"),
        col("worst.category").alias("worst_category"),
        (-col("worst.change")).alias("worst_category_loss"),
    )


def underperformance_streaks(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a branch traded below the network average."""
    monthly = totals_by(filter_dated(sales), *OUTLET_KEYS, "sales_month")
    network_totals = monthly.groupBy("sales_month").agg(
        F.sum("total_revenue").alias("network_revenue"), count("*").alias("outlets")
    )
    scaled_shortfall = col("network_revenue") - col("total_revenue") * col("outlets")
    below_average = monthly.join(network_totals, "sales_month").where(
        scaled_shortfall > 0
    )

    # Gaps and islands: the month index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*OUTLET_KEYS).orderBy("sales_month")
    )
    streaks = (
        below_average.withColumn("streak", month_index("sales_month") - row_number)
        .groupBy(*OUTLET_KEYS, "streak")
        .agg(
            month_label(F.min("sales_month")).alias("first_month"),
            month_label(F.max("sales_month")).alias("last_month"),
            count("*").alias("month_count"),
            F.sum(ratio(scaled_shortfall, "outlets")).alias("total_shortfall"),
        )
    )
    return streaks.where(col("month_count") >= min_months).drop("streak")


def branch_trading_gaps(sales: DataFrame, min_days: int = 14) -> DataFrame:
    """Find long periods without sales per branch code, which indicate closures or missing exports.

    A gap with no later sale is flagged ``still_silent`` and ends on the latest date in the data.
    """
    trading_days = sales.select("branch", "sale_date").dropna().distinct()
    latest_date = (
        trading_days.select("sale_date").orderBy(desc("sale_date")).limit(1).scalar()
    )
    next_sale = lead("sale_date").over(
        Window.partitionBy("branch").orderBy("sale_date")
    )
    gaps = trading_days.withColumn("next_sale", next_sale).withColumn(
        "gap_end", coalesce(date_sub("next_sale", 1), latest_date)
    )
    return gaps.select(
        "branch",
        date_add("sale_date", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "sale_date").cast("bigint").alias("gap_days"),
        col("next_sale").isNull().alias("still_silent"),
    ).where(col("gap_days") >= min_days)
