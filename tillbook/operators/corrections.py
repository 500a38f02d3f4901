"""Rules for applying back-office corrections to sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct

from tillbook.operators.cleaning import with_amounts
from tillbook.operators.sizing import broadcast_if_small
from tillbook.schema import CORRECTION, FIELDS


def is_applicable() -> Column:
    """Return whether a correction is a void or has both a price and a quantity."""
    return col("is_void") | (
        col("unit_price").isNotNull() & col("quantity").isNotNull()
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest applicable correction per invoice, breaking ties by highest correction id.

    Using an aggregate lets each task partially aggregate its corrections before the shuffle.
    """
    latest = max_by(struct(*CORRECTION.names), struct("issued_at", "correction_id"))
    by_invoice = corrections.where(is_applicable()).groupBy("invoice_id")
    return by_invoice.agg(latest.alias("winner")).select("winner.*")


def filter_newer_corrections(
    latest_corrections: DataFrame, existing: DataFrame
) -> DataFrame:
    """Keep the corrections that are newer than all ``existing`` ones for the same invoice.

    A semi join first filters ``existing`` so that only rows for matching invoices are shuffled.
    """
    sort_key = struct("issued_at", "correction_id")
    matching = existing.join(
        get_corrected_invoices(latest_corrections), "invoice_id", "left_semi"
    )
    latest_existing = matching.groupBy("invoice_id").agg(
        F.max(sort_key).alias("to_beat")
    )
    joined = latest_corrections.join(latest_existing, "invoice_id", "left")
    return joined.where(isnull("to_beat") | (sort_key > col("to_beat"))).select(
        CORRECTION.names
    )


def get_corrected_invoices(latest_corrections: DataFrame) -> DataFrame:
    """Return the ids of invoices to replace or delete, with a broadcast hint if small."""
    return broadcast_if_small(latest_corrections.select("invoice_id"))


def get_replacement_rows(latest_corrections: DataFrame) -> DataFrame:
    """Return one replacement sales row for each non-void correction."""
    return with_amounts(
        latest_corrections.where(~col("is_void")).select(*FIELDS, "correction_id")
    )
