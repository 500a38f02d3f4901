"""Star schema with a sales fact table and four dimensions, for transaction-level drill-down.

Surrogate keys are hashes of each dimension member's natural key. Fact rows therefore get their
foreign keys without a join or shuffle, and keys are stable across runs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    dayofweek,
    explode,
    isnull,
    lit,
    month,
    sequence,
    unix_date,
    xxhash64,
    year,
)
from pyspark.sql.types import IntegerType, StructType

from tillbook.functions.dates import weekday_name
from tillbook.operators.totals import totals_by_grains
from tillbook.schema import DATE, OUTLET_KEYS, SALE, TEXT, LONG, build_schema
from tillbook.session import run_concurrently
from tillbook.sources.tables import Draft, Table
from tillbook.sources.warehouse import Warehouse

# Natural key columns of each dimension. The first column is the member's label.
DIMENSIONS = {
    "branch": OUTLET_KEYS,
    "category": ("category",),
    "payment_method": ("payment_method",),
    "calendar": ("sale_date",),
}

_CALENDAR = build_schema(
    sale_date=DATE, year=IntegerType(), month=IntegerType(), weekday=TEXT
)
_DIMENSION_COLUMNS = {column for columns in DIMENSIONS.values() for column in columns}

FACT = build_schema(
    build_schema(**{f"{name}_key": LONG for name in DIMENSIONS}),
    StructType([field for field in SALE if field.name not in _DIMENSION_COLUMNS]),
)


def fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table: one row per sale, with foreign keys replacing dimension columns."""
    return warehouse.table("sales_facts", FACT)


def dimension_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table for one of the ``DIMENSIONS``, keyed by ``<name>_key``."""
    attributes = (
        _CALENDAR
        if name == "calendar"
        else build_schema(**dict.fromkeys(DIMENSIONS[name], TEXT))
    )
    return warehouse.table(
        f"{name}_dimension",
        build_schema(build_schema(**{f"{name}_key": LONG}), attributes),
    )


def publish_star_schema(sales_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact and dimension tables.

    Null is a dimension member, and the calendar has no date gaps. Nothing is published until all
    five tables are staged and every dimension has passed a key collision check.
    """
    totals = totals_by_grains(sales_df, DIMENSIONS.values(), wanted=[])
    dimension_dfs = {name: totals[columns] for name, columns in DIMENSIONS.items()}
    dimension_dfs["calendar"] = _build_calendar_dimension(dimension_dfs["calendar"])
    keys = {
        f"{name}_key": _surrogate_key(columns) for name, columns in DIMENSIONS.items()
    }

    def stage_dimension(name: str) -> Draft:
        key = f"{name}_key"
        draft = dimension_table(warehouse, name).draft(
            dimension_dfs[name].withColumn(key, keys[key])
        )
        if not draft.read().groupBy(key).count().where("count > 1").isEmpty():
            raise RuntimeError(f"two members of the {name} dimension share a key")
        return draft

    drafts = run_concurrently(warehouse.spark, stage_dimension, DIMENSIONS)
    drafts.append(fact_table(warehouse).draft_as_they_lie(sales_df.withColumns(keys)))
    for draft in drafts:
        draft.replace_all()


def member_totals(warehouse: Warehouse) -> DataFrame:
    """Return the transaction count, revenue and profit for every member of each dimension."""
    dimension_by_key = {f"{name}_key": name for name in DIMENSIONS}
    totals_df = (
        fact_table(warehouse)
        .read()
        .withColumnsRenamed(dimension_by_key)
        .unpivot(["total_revenue", "profit"], list(DIMENSIONS), "dimension", "key")
        .groupBy("dimension", "key")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
    )

    def read_members(name: str) -> DataFrame:
        return (
            dimension_table(warehouse, name)
            .read()
            .select(
                lit(name).alias("dimension"),
                col(f"{name}_key").alias("key"),
                col(DIMENSIONS[name][0]).cast(TEXT).alias("label"),
                (col("city") if name == "branch" else lit(None).cast(TEXT)).alias(
                    "city"
                ),
            )
        )

    members_df = reduce(DataFrame.union, map(read_members, DIMENSIONS))
    joined_df = members_df.join(totals_df, ["dimension", "key"], "left")
    return joined_df.drop("key").fillna(0, "transaction_count")


def _surrogate_key(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def _build_calendar_dimension(sale_dates_df: DataFrame) -> DataFrame:
    date = col("sale_date")
    start_day = unix_date(F.min(date))
    end_day = unix_date(F.max(date))
    range_df = sale_dates_df.agg(sequence(start_day, end_day).alias("days"))
    dates_df = range_df.select(explode("days").alias("day")).select(
        date_from_unix_date("day")
    )
    calendar_df = sale_dates_df.where(date.isNull()).union(dates_df)
    return calendar_df.withColumns(
        {
            "year": year(date),
            "month": month(date),
            "weekday": weekday_name(dayofweek(date)),
        }
    )
