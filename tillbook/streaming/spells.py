"""Group each branch's sales into sessions (spells) for staff planning.

Spark's session windows emit a session only once a watermark has closed it, which would delay
open sessions and drop late sales. Sessions are therefore stored in a table, and each batch
is merged into the sessions it can affect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import utc_date
from tillbook.operators.cleaning import clean
from tillbook.schema import DATE, TIMESTAMP, TEXT, TOTAL, LONG, build_schema
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.feeds import ON_TIME, deduplicate_messages, with_timing
from tillbook.streaming.runner import is_new_batch, start

SESSION_GAP_SECONDS = 30 * 60
MIN_BUSY_SESSION_SALES = 3

SALES_SESSION = build_schema(
    branch=TEXT,
    first_sale_at=TIMESTAMP,
    last_sale_at=TIMESTAMP,
    transaction_count=LONG,
    total_revenue=TOTAL,
    last_day=DATE,
)

_STREAM_NAME = "spells"


def session_table(warehouse: Warehouse) -> Table:
    """Return the table of all sessions, including short ones a delayed sale may extend or merge."""
    return warehouse.table("spells", SALES_SESSION, "last_day")


def busy_spells(
    warehouse: Warehouse, min_sales: int = MIN_BUSY_SESSION_SALES
) -> DataFrame:
    """Return sessions with at least ``min_sales`` sales, including open sessions."""
    sessions = session_table(warehouse).read()
    return sessions.where(col("transaction_count") >= min_sales).drop("last_day")


def track_spells(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Sessionize sales received within a day, splitting on gaps over ``SESSION_GAP_SECONDS``."""
    table = session_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, _STREAM_NAME, batch_id):
            return
        lookback_start = timestamp_seconds(
            unix_seconds(F.min("sold_at")) - SESSION_GAP_SECONDS
        )
        first_day = batch_df.agg(utc_date(lookback_start).cast("string")).first()[0]
        days = {day for day in table.partitions() if day >= first_day}
        combined = _build_partial_sessions(batch_df).unionByName(
            table.read(days).drop("last_day")
        )
        sessions = _merge_sessions(combined).withColumn(
            "last_day", utc_date("last_sale_at")
        )
        table.replace_partitions(sessions, days, **{_STREAM_NAME: batch_id})

    timed_sales = with_timing(clean(messages))
    eligible_sales = timed_sales.where(
        (col("timing") == ON_TIME) & col("branch").isNotNull()
    )
    sales = deduplicate_messages(eligible_sales, "branch", "sold_at", "total_revenue")
    return [start(sales, warehouse.state(_STREAM_NAME), process_batch, every)]


def _build_partial_sessions(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales into one partial session per branch and half-hour bucket.

    No gap within a bucket can exceed the session gap. Bucketing limits the window in
    ``_merge_sessions`` to a few dozen rows per branch and day, regardless of sales volume.
    """
    time_bucket = floor(unix_seconds("sold_at") / SESSION_GAP_SECONDS).alias("slot")
    partial_sessions = sales.groupBy("branch", time_bucket).agg(
        F.min("sold_at").alias("first_sale_at"),
        F.max("sold_at").alias("last_sale_at"),
        count("*").alias("transaction_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return partial_sessions.drop("slot")


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each branch's sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    branch_window = Window.partitionBy("branch").orderBy("first_sale_at")
    prior_rows = branch_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = unix_seconds("first_sale_at") - unix_seconds(
        F.max("last_sale_at").over(prior_rows)
    )
    return (
        partial_sessions.withColumn("starts_spell", gap > SESSION_GAP_SECONDS)
        .withColumn("spell", count_if("starts_spell").over(branch_window))
        .groupBy("branch", "spell")
        .agg(
            F.min("first_sale_at").alias("first_sale_at"),
            F.max("last_sale_at").alias("last_sale_at"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .drop("spell")
    )
