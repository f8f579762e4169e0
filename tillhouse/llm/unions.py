"""Connected components, labelling each node with the smallest node id in its component."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.llm.shuffles import materialize
from tillhouse.llm.tasks import Batches
from tillhouse.operators.components import assign_merge_targets, contract_edges
from tillhouse.operators.skew import join_lookup

# Each edge takes 16 bytes.
EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the component's smallest node.

    ``edges`` must be a materialized two-column DataFrame. The graph is contracted in distributed
    passes, each removing a constant fraction of the nodes. Once at most ``edges_per_task`` edges
    remain, they are resolved by union-find in a single task.
    """

    def label_components(edges: DataFrame, seed: int) -> DataFrame:
        if edges.count() <= edges_per_task:
            return materialize(
                edges.coalesce(1).mapInArrow(
                    _local_components, "node long, component long"
                )
            )
        targets = assign_merge_targets(edges, seed)
        contracted_labels = label_components(
            contract_edges(edges, targets), seed + 1
        ).toDF("component", "later")
        joined = join_lookup(targets, contracted_labels, ["component"], "node", "left")
        labelled = materialize(
            joined.select("node", coalesce("later", "component").alias("label"))
        )
        component_ids = materialize(
            labelled.groupBy("label").agg(F.min("node").alias("component"))
        )
        return materialize(
            join_lookup(labelled, component_ids, ["label"], "node").drop("label")
        )

    return label_components(edges.toDF("a", "b"), seed=0)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _local_components(batches: Batches) -> Batches:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[find_component_roots(len(nodes), *endpoints.T)],
            }
        )
