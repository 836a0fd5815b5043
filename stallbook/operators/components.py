"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stallbook.operators.frames import skew_safe_join
from stallbook.sources.scratch import materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node in the two-column ``edges``.

    A component is identified by one of its nodes. Each iteration maps every node to its
    lowest-hash neighbour, shrinking the graph by a constant factor regardless of topology. A chain
    thus takes O(log n) iterations, and the edges of a high-degree node are only ever aggregated.
    """
    mappings = []
    for seed in count():
        edges, edge_count = materialize_with_count(_deduplicate_edges(edges))
        if not edge_count:
            break
        mappings.append(_contraction_mapping(edges, seed))
        edges = _remap_nodes(_remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1])

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _remap_nodes(mapping, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative: itself or a neighbour, whichever has the lowest hash."""
    endpoints = (
        struct(xxhash64(lit(seed), side), col(side).alias("node")) for side in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _remap_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives, keeping unmapped nodes."""
    joined = skew_safe_join(df, mapping.toDF(node_col, "target"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("target", node_col)).select(*df.columns)
