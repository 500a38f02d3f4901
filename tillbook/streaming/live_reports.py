"""Reports that are updated incrementally as till messages arrive.

Each report reads the feed once and rewrites only the partitions whose metrics have changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cleaning import clean, with_amounts
from tillbook.operators.totals import totals_by
from tillbook.reports.core import compute_branch_metrics
from tillbook.schema import (
    DATE,
    TIMESTAMP,
    OUTLET_KEYS,
    SALE,
    TEXT,
    TOTAL,
    LONG,
    build_schema,
)
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.feeds import ON_TIME, deduplicate_messages, with_timing
from tillbook.streaming.runner import (
    append_batch_idempotently,
    is_new_batch,
    start,
    start_upserts,
)

BRANCH_METRICS = build_schema(
    branch=TEXT,
    city=TEXT,
    transaction_count=LONG,
    total_revenue=TOTAL,
    total_profit=TOTAL,
    avg_basket_value=TOTAL,
    avg_customer_rating=TOTAL,
)
HOURLY_METRICS = build_schema(
    hour_start=TIMESTAMP,
    category=TEXT,
    transaction_count=LONG,
    total_units=TOTAL,
    total_revenue=TOTAL,
    sale_date=DATE,
)
UNTIMELY_SALE = build_schema(
    build_schema(message_id=LONG, received_at=TIMESTAMP), SALE, timing=TEXT
)


def branch_table(warehouse: Warehouse) -> Table:
    """Return the live branch performance table."""
    return warehouse.table("live_branch_performance", BRANCH_METRICS)


def hourly_table(warehouse: Warehouse) -> Table:
    """Return the table of sales metrics by category and hour of sale."""
    return warehouse.table("hourly_revenue", HOURLY_METRICS, "sale_date")


def untimely_table(warehouse: Warehouse) -> Table:
    """Return the table of late, early and untimed sales excluded from the hourly metrics."""
    return warehouse.table("untimely_sales", UNTIMELY_SALE)


def branch_performance(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the branch performance report from all valid messages, including late arrivals."""
    numeric_cols = ("unit_price", "quantity", "rating", "profit_margin")
    sales = with_amounts(
        deduplicate_messages(clean(messages), *OUTLET_KEYS, *numeric_cols)
    )
    metrics = compute_branch_metrics(totals_by(sales, *OUTLET_KEYS))
    checkpoint = warehouse.state("live_branch_performance")
    return [
        start_upserts(metrics, checkpoint, branch_table(warehouse), OUTLET_KEYS, every)
    ]


def hourly_revenue(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain hourly metrics for sales received within a day, and store the rest separately.

    Lateness is based on each message's sale and arrival timestamps rather than a watermark, so
    replaying a feed gives the same results as processing it live.
    """
    stream_name = "hourly_revenue"
    is_on_time = col("timing") == ON_TIME
    keys = ("hour_start", "category", "sale_date")
    sum_exprs = [
        F.sum(name).alias(name) for name in HOURLY_METRICS.names if name not in keys
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(
            table := hourly_table(warehouse).snapshot(), stream_name, batch_id
        ):
            new_rows = batch_df.where(is_on_time).select(
                window("sold_at", "1 hour")["start"].alias("hour_start"),
                "category",
                lit(1).alias("transaction_count"),
                col("quantity").alias("total_units"),
                "total_revenue",
                "sale_date",
            )
            grouped = (
                table.read(table.partitions_of(new_rows))
                .unionByName(new_rows)
                .groupBy(*keys)
            )
            table.replace_partitions(grouped.agg(*sum_exprs), **{stream_name: batch_id})
        append_batch_idempotently(
            untimely_table(warehouse),
            batch_df.where(~is_on_time),
            stream_name,
            batch_id,
        )

    sales = deduplicate_messages(
        with_timing(clean(messages)), *SALE.names, "sold_at", "timing"
    )
    return [start(sales, warehouse.state(stream_name), process_batch, every)]
