"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, the edge count never grows, and a
node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillbook.session import reliable_checkpoint


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the component's smallest node. Roots and isolated nodes get no row of their own.
    """
    edges = reliable_checkpoint(
        _orient_edges(edge_list.toDF("node", "root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where(col("node") != col("root")).select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("centre")).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges), col("root") == col("centre"), "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), col("node") == col("centre"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("side") == 0).alias("points_down")
    )
    return degrees.where(col("points_down") & (col("degree") > 1)).isEmpty()
