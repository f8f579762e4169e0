"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest hash. The
graph never grows and loses a constant fraction of its nodes on average, so even a long chain takes
O(log n) iterations. Neighbours of high-degree nodes are only aggregated, never collected or paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected, two-column edge list with its ``component``."""
    edges = checkpoint(edges.toDF("a", "b"))
    mappings = [assign_merge_targets(edges, seed=0)]
    while not (edges := contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(assign_merge_targets(edges, seed=len(mappings)))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "merged_into"), "component", "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return labels


def assign_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` of the ``(a, b)`` edges to its target ``component`` for one iteration."""
    endpoints = (
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("node")
        )
        for endpoint in ("a", "b")
    )
    return checkpoint(
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Remap edge endpoints to their merge ``targets``, dropping self-loops and duplicates."""
    return checkpoint(
        edges.join(targets.toDF("a", "new_a"), "a")
        .join(targets.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
