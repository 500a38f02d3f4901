"""Maintenance for a sales table that receives daily loads and corrections."""

import logging
from datetime import timedelta

from tillbook.sources import files, upkeep
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def maintain_sales(
    warehouse: Warehouse, retention: timedelta = upkeep.RETENTION, max_writes: int = 1
) -> upkeep.Expiry:
    """Rewrite files affected by corrections, compact small files and expire superseded data.

    The table's rows are unchanged. Each step commits independently, so the table stays consistent
    if maintenance is interrupted. An immediate rerun rewrites nothing.
    """
    table = warehouse.loaded_sales()
    log.info(
        "before upkeep: %d files, %d bytes",
        *files.get_storage_usage(table.spark, table.path)
    )
    rewritten_count = table.settle()
    compacted_months = upkeep.compact(table, max_writes)
    log.info(
        "%d files rewritten for corrections, %d months merged",
        rewritten_count,
        len(compacted_months),
    )
    expiry = upkeep.expire(table, retention)
    log.info(
        "after upkeep: %d files, %d bytes",
        *files.get_storage_usage(table.spark, table.path)
    )
    return expiry
