"""Streaming jobs that write to the sales table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import cleaning
from tillbook.plans.corrections import ignored_corrections_table, merge_corrections
from tillbook.schema import FIELDS, TEXT, TILL_MESSAGE, LONG, build_schema
from tillbook.sources.sales_table import SOURCE_TILL, for_storage
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.feeds import deduplicate_messages
from tillbook.streaming.runner import (
    append_batch_idempotently,
    start,
    compact_and_vacuum,
)

log = logging.getLogger(__name__)

REJECTED_MESSAGE = build_schema(TILL_MESSAGE, reason=TEXT)
BATCH_COUNTS = build_schema(
    batch=LONG, rows_in=LONG, rows_kept=LONG, rows_dropped=LONG, rows_malformed=LONG
)


def rejected_messages_table(warehouse: Warehouse) -> Table:
    """Return the table of raw malformed till messages and their rejection reasons."""
    return warehouse.table("rejected_messages", REJECTED_MESSAGE)


def message_counts_table(warehouse: Warehouse) -> Table:
    """Return the table counting each batch's new messages as kept, dropped or malformed."""
    return warehouse.table("message_counts", BATCH_COUNTS)


def clean_and_load(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid messages to the sales table exactly once, and record rejects and row counts."""
    stream_name = "till_load"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = for_storage(
            cleaning.get_valid_rows(batch_df), SOURCE_TILL, "message_id"
        )
        counts = batch_df.agg(lit(batch_id).alias("batch"), *cleaning.outcome_counts())
        append_batch_idempotently(
            warehouse.sales.sized_for(batch_df.count()), sales, stream_name, batch_id
        )
        append_batch_idempotently(
            rejected_messages_table(warehouse),
            cleaning.get_rejected_rows(batch_df),
            stream_name,
            batch_id,
        )
        append_batch_idempotently(
            message_counts_table(warehouse), counts, stream_name, batch_id
        )
        log.info("batch %d of till messages loaded", batch_id)

    validated = cleaning.validate_rows(deduplicate_messages(messages, *FIELDS))
    return [start(validated, warehouse.state(stream_name), process_batch, every)]


def apply_corrections(
    corrections: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Merge streaming corrections into the sales table, regardless of arrival order.

    Each merge is idempotent and immediately visible to readers, and its cost scales with the
    batch size. Accumulated batches are periodically compacted into the table's data files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_corrections(batch_df, warehouse)
        compact_and_vacuum(ignored_corrections_table(warehouse))
        log.info("batch %d of corrections applied", batch_id)

    return [start(corrections, warehouse.state("corrections"), process_batch, every)]
