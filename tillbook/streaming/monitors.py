"""Streaming jobs that monitor till messages for delays, low ratings and price anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from tillbook.functions.bands import MIN_MEDIUM_RATING, MIN_SAMPLE_SIZE
from tillbook.functions.dates import utc_date, utc_midnight
from tillbook.functions.exact import ratio
from tillbook.functions.parsing import read_date, read_text
from tillbook.operators.cleaning import clean
from tillbook.operators.sizing import broadcast_if_small
from tillbook.schema import DATE, PRICE, TEXT, LONG, build_schema
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.feeds import (
    EARLY,
    LATE,
    UNTIMED,
    deduplicate_messages,
    with_timing,
)
from tillbook.streaming.runner import append_batch_idempotently, start, start_upserts

ALERT_WINDOW_DAYS = 7

DELIVERY_METRICS = build_schema(
    branch=TEXT,
    received_day=DATE,
    message_count=LONG,
    untimed_count=LONG,
    early_count=LONG,
    late_count=LONG,
    max_delay_seconds=DoubleType(),
)
RATING_ALERT = build_schema(
    branch=TEXT,
    first_day=DATE,
    last_day=DATE,
    rated_count=LONG,
    avg_rating=DoubleType(),
)
PRICE_ANOMALY = build_schema(
    message_id=LONG,
    branch=TEXT,
    category=TEXT,
    unit_price=PRICE,
    min_known_price=PRICE,
    max_known_price=PRICE,
    finding=TEXT,
)


def delivery_table(warehouse: Warehouse) -> Table:
    """Return the table of message delivery metrics by branch and arrival date."""
    return warehouse.table("late_arrivals", DELIVERY_METRICS, "received_day")


def alert_table(warehouse: Warehouse) -> Table:
    """Return the table of active low-rating alerts."""
    return warehouse.table("low_rating_alerts", RATING_ALERT, "first_day")


def price_anomaly_table(warehouse: Warehouse) -> Table:
    """Return the table of sales with an unknown category or a price outside its known range."""
    return warehouse.table("price_findings", PRICE_ANOMALY)


def late_arrivals(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Count late, early and untimed messages per branch and day, including invalid messages.

    A message received before its sale time indicates clock skew: the till's clock is ahead.
    """
    parsed = messages.withColumns(
        {"branch": read_text("branch"), "sale_date": read_date("sale_date")}
    )
    metrics = (
        deduplicate_messages(with_timing(parsed), "branch", "timing", "delay_seconds")
        .groupBy("branch", utc_date("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("message_count"),
            *(
                count_if(col("timing") == t).alias(f"{t}_count")
                for t in (UNTIMED, EARLY, LATE)
            ),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )
    checkpoint = warehouse.state("late_arrivals")
    keys = ["branch", "received_day"]
    return [start_upserts(metrics, checkpoint, delivery_table(warehouse), keys, every)]


def low_rating_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    min_ratings: int = MIN_SAMPLE_SIZE,
) -> list[StreamingQuery]:
    """Maintain an alert for each branch and sliding seven-day window with a low-tier mean rating.

    An alert is deleted when later messages raise the mean out of the low tier.
    """
    required_cols = ["branch", "sale_date", "rating"]
    ratings = deduplicate_messages(
        clean(messages).dropna(subset=required_cols), *required_cols
    )
    sliding_window = window(
        utc_midnight("sale_date"), f"{ALERT_WINDOW_DAYS} days", "1 day"
    )
    metrics = (
        ratings.groupBy("branch", sliding_window)
        .agg(F.count("*").alias("rated_count"), F.sum("rating").alias("rating_sum"))
        .withColumn("first_day", utc_date("window.start"))
        .withColumn("last_day", date_add("first_day", ALERT_WINDOW_DAYS - 1))
        .withColumn("avg_rating", ratio("rating_sum", "rated_count"))
    )
    count = col("rated_count")
    is_alert = (count >= min_ratings) & (col("rating_sum") < MIN_MEDIUM_RATING * count)
    checkpoint = warehouse.state("low_rating_alerts")
    keys = ["branch", "first_day"]
    return [
        start_upserts(
            metrics, checkpoint, alert_table(warehouse), keys, every, keep=is_alert
        )
    ]


def start_price_check(
    messages: DataFrame,
    known_sales: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Flag sales with an unknown category or a price outside its range in ``known_sales``.

    Price ranges are computed once at startup and joined inside ``foreachBatch``, so the
    streaming state does not depend on them.
    """
    stream_name = "price_check"
    price = col("unit_price")
    price_ranges = broadcast_if_small(
        known_sales.groupBy("category").agg(
            F.min(price).alias("min_known_price"), F.max(price).alias("max_known_price")
        )
    )
    anomaly_type = (
        when(col("min_known_price").isNull(), "unknown_category")
        .when(price < col("min_known_price"), "below")
        .when(price > col("max_known_price"), "above")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined = batch_df.join(price_ranges, "category", "left").withColumn(
            "finding", anomaly_type
        )
        anomalies = joined.where(col("finding").isNotNull())
        append_batch_idempotently(
            price_anomaly_table(warehouse), anomalies, stream_name, batch_id
        )

    sales = clean(messages).where(col("category").isNotNull())
    deduplicated = deduplicate_messages(sales, "branch", "category", "unit_price")
    return [start(deduplicated, warehouse.state(stream_name), process_batch, every)]
