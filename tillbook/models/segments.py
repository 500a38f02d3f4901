"""Cluster branches by category mix and recommend categories for each branch to stock more of."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tillbook.functions.bands import MIN_SAMPLE_SIZE
from tillbook.functions.exact import ratio
from tillbook.operators import vectors
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sizing import broadcast_if_small
from tillbook.operators.totals import totals_by
from tillbook.schema import OUTLET_KEYS
from tillbook.session import reliable_checkpoint, run_concurrently

NUM_SEGMENTS = 4

# A category is undersold when its share is below this fraction of the peer share, and the gap to
# the peer share exceeds this many standard errors.
UNDERSOLD_RATIO_THRESHOLD = 0.8
UNDERSOLD_Z_THRESHOLD = 2.0

# About one in four k-means runs converges to a poor local optimum, so keep the best of several.
_NUM_INITIALIZATIONS = 5


def branch_segments(
    sales: DataFrame,
    segments: int = NUM_SEGMENTS,
    min_transactions: int = MIN_SAMPLE_SIZE,
    seed: int = 1,
) -> DataFrame:
    """Return each branch's k-means ``segment`` and its ``distance`` from the centroid.

    The features are the branch's share of transactions in each category. Branches with fewer
    than ``min_transactions`` transactions are excluded.
    """
    return _assign_segments(_category_totals(sales), segments, min_transactions, seed)


def assortment_recommendations(
    sales: DataFrame,
    segments: int = NUM_SEGMENTS,
    min_transactions: int = MIN_SAMPLE_SIZE,
    seed: int = 1,
) -> DataFrame:
    """Return the categories that each branch sells significantly less of than its segment peers.

    ``missed_transactions`` is the number of extra sales the branch would make at the peer share,
    ``missed_revenue`` values them at the segment's average basket, and ``priority`` ranks each
    branch's categories by that revenue. Categories a branch has never sold are also candidates.
    Segments match ``branch_segments``, including null branches and cities. Sales with a null
    category count toward transaction totals but are never recommended, as they cannot be ordered.
    """
    category_totals = _category_totals(sales)
    assignments = reliable_checkpoint(
        _assign_segments(category_totals, segments, min_transactions, seed).drop(
            "distance"
        )
    )
    peer_counts = assignments.groupBy("segment").agg(
        (F.count("*") - 1).alias("peer_count")
    )
    segment_stats = broadcast_if_small(
        null_safe_join(
            category_totals.where(col("category").isNotNull()), assignments, OUTLET_KEYS
        )
        .groupBy("segment", "category")
        .agg(
            F.sum(col("sales") / col("transaction_count")).alias("share_sum"),
            ratio(F.sum("total_revenue"), F.sum("sales")).alias("basket"),
        )
        .join(peer_counts, "segment")
    )

    transaction_count = col("transaction_count")
    share = col("share")
    peer_share = col("peer_share")
    peer_comparison = (
        null_safe_join(
            assignments.join(segment_stats, "segment"),
            category_totals,
            [*OUTLET_KEYS, "category"],
            "left",
        )
        .withColumn("share", zeroifnull("sales") / transaction_count)
        .withColumn("peer_share", ratio(col("share_sum") - share, "peer_count"))
        .withColumn("missed_transactions", (peer_share - share) * transaction_count)
        .withColumn("missed_revenue", col("missed_transactions") * col("basket"))
    )
    undersold = peer_comparison.where(
        (share < UNDERSOLD_RATIO_THRESHOLD * peer_share)
        & (
            peer_share - share
            > UNDERSOLD_Z_THRESHOLD
            * sqrt(peer_share * (1 - peer_share) / transaction_count)
        )
        & (col("missed_revenue") > 0)
    )
    priority_window = Window.partitionBy(*OUTLET_KEYS).orderBy(
        desc("missed_revenue"), "category"
    )
    return undersold.select(
        *OUTLET_KEYS,
        "category",
        row_number().over(priority_window).alias("priority"),
        "segment",
        "peer_count",
        share,
        peer_share,
        "missed_transactions",
        "missed_revenue",
    )


def _category_totals(sales: DataFrame) -> DataFrame:
    return reliable_checkpoint(
        totals_by(sales, *OUTLET_KEYS, "category").select(
            *OUTLET_KEYS,
            "category",
            col("transaction_count").alias("sales"),
            "total_revenue",
        )
    )


def _build_branch_profiles(
    category_totals: DataFrame, min_transactions: int
) -> DataFrame:
    """Build category share vectors, sorted by branch so that seeded k-means is reproducible."""
    category_index = vectors.index_dimension(category_totals, "category")
    outlets = (
        null_safe_join(category_totals, category_index, ["category"])
        .groupBy(*OUTLET_KEYS)
        .agg(
            F.sum("sales").alias("transaction_count"),
            map_from_entries(collect_list(struct("slot", "sales"))).alias("by_slot"),
        )
        .where(col("transaction_count") >= min_transactions)
        .sortWithinPartitions(*OUTLET_KEYS)
    )
    counts = vectors.to_dense_array(col("by_slot"), category_index.count())
    profile = transform(counts, lambda count: count / col("transaction_count"))
    return reliable_checkpoint(
        outlets.select(*OUTLET_KEYS, "transaction_count", profile.alias("profile"))
    )


def _assign_segments(
    category_totals: DataFrame, segments: int, min_transactions: int, seed: int
) -> DataFrame:
    profiles = _build_branch_profiles(category_totals, min_transactions)
    num_clusters = profiles.select("profile").distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.drop("profile").withColumns(
            {"segment": lit(1), "distance": lit(0.0)}
        )

    profiles = profiles.withColumn("features", array_to_vector("profile"))
    predictions, centroids = _fit_best_clustering(profiles, num_clusters, seed)
    centroid_array = array(*(vectors.array_literal(centroid) for centroid in centroids))
    squared_diffs = zip_with(
        "profile", centroid_array[col("prediction")], lambda a, b: (a - b) * (a - b)
    )
    return predictions.select(
        *OUTLET_KEYS,
        "transaction_count",
        (col("prediction") + 1).alias("segment"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit_best_clustering(
    profiles: DataFrame, k: int, seed: int
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return predictions and centroids from the lowest-cost run with ``k`` non-empty clusters.

    Each centroid is recomputed as the exact mean of its cluster's members.
    """

    def fit(run_index: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + run_index, initSteps=4, maxIter=300, tol=1e-9
        ).fit(profiles)

    models = run_concurrently(profiles.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    for model in sorted(models, key=lambda model: round(model.summary.trainingCost, 9)):
        predictions = model.transform(profiles)
        cluster_means = (
            predictions.groupBy("prediction")
            .agg(Summarizer.mean(col("features")))
            .collect()
        )
        if len(cluster_means) == k:
            return predictions, [mean.toArray() for _, mean in sorted(cluster_means)]
    raise RuntimeError(
        f"k-means left a segment empty in each of {_NUM_INITIALIZATIONS} starts"
    )
