"""Fold assignment and bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillbook.llm.batches import text_bytes


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as text, modulo ``n_folds``, is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def in_hash_sample(column: str, fraction: float) -> Column:
    """Test if a value's hash falls in the lowest ``fraction`` of the hash range."""
    return xxhash64(column) / 2.0**64 + 0.5 <= fraction


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, binary ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored, and conflicting labels resolve to 1. Sampling is based on a hash of the id, so it does
    not depend on partitioning. The row limit makes the sampled labels safe to broadcast, so no
    text is shuffled.
    """
    valid = labels.select("doc_id", col("label").cast("int")).where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    # Downsample first, so the single task that applies the limit gets about twice the sample size.
    sampled = (
        valid.where(
            in_hash_sample("doc_id", 2 * (max_rows + 50) / max(valid.count(), 1))
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", text_bytes()).join(broadcast(sampled), "doc_id")
