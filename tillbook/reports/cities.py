"""City revenue reports, including grouping of cities split by spelling variants or branch moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from tillbook.functions.exact import ratio, round_amount
from tillbook.functions.names import folded
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.totals import totals_by
from tillbook.schema import OUTLET_KEYS
from tillbook.session import reliable_checkpoint


def city_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank cities by revenue, with each city's share and the cumulative share."""
    revenue = col("total_revenue")
    city_totals = totals_by(sales, "city").select("city", revenue)
    ranked = with_running_totals(
        city_totals, [], [revenue.desc(), "city"], cities=lit(1), revenue=revenue
    )
    return ranked.select(
        "city",
        col("cities_so_far").alias("position"),
        revenue,
        ratio(revenue, "revenue_overall").alias("revenue_share"),
        ratio("revenue_so_far", "revenue_overall").alias("cumulative_share"),
    )


def city_revenue_ignoring_case(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by city, emulating a case- and accent-insensitive collation.

    Each group is labelled with its most frequent spelling. Names are normalized after aggregation,
    so this runs once per branch rather than once per sale.
    """
    outlet_totals = reliable_checkpoint(
        totals_by(sales, *OUTLET_KEYS).select(
            folded("city").alias("place"),
            folded("branch").alias("branch"),
            "city",
            "transaction_count",
            "total_revenue",
        )
    )
    spelling_totals = outlet_totals.groupBy("place", "city").agg(
        F.sum("transaction_count").alias("sales"),
        F.sum("total_revenue").alias("revenue"),
    )
    city_totals = spelling_totals.groupBy("place").agg(
        min_by("city", struct(-col("sales"), "city")).alias("city"),
        count("city").alias("spelling_count"),
        F.sum("sales").alias("transaction_count"),
        round_amount(F.sum("revenue")).alias("total_revenue"),
    )
    branch_counts = outlet_totals.groupBy("place").agg(
        count_distinct("branch").alias("branch_count")
    )
    return null_safe_join(city_totals, branch_counts, ["place"]).select(
        "city", "spelling_count", "branch_count", "transaction_count", "total_revenue"
    )


def linked_city_groups(sales: DataFrame) -> DataFrame:
    """Group city names into connected components linked by shared branch codes.

    Each branch links its cities to the one that sorts first. This gives the same components as
    linking every pair, with only one edge per branch and city.
    """
    outlet_totals = reliable_checkpoint(
        totals_by(sales.where(col("city").isNotNull()), *OUTLET_KEYS).select(
            *OUTLET_KEYS, "total_revenue"
        )
    )
    first_cities = outlet_totals.groupBy("branch").agg(
        F.min("city").alias("first_city")
    )
    edges = outlet_totals.join(first_cities, "branch").select("city", "first_city")
    roots = find_component_roots(edges).withColumnRenamed("node", "city")

    members = outlet_totals.join(roots, "city", "left").withColumn(
        "group_city", coalesce("root", "city")
    )
    group_totals = members.groupBy("group_city").agg(
        count_distinct("city").alias("city_count"),
        count_distinct("branch").alias("branch_count"),
        F.sum("total_revenue").alias("group_revenue"),
    )
    city_to_group = members.select("city", "group_city").distinct()
    return city_to_group.join(group_totals, "group_city").select(
        "city", "group_city", "city_count", "branch_count", "group_revenue"
    )
