"""Local (single-task) and distributed connected components for graphs with integer node ids."""

from collections.abc import Iterator
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from keelworks.operators.keyed import aggregate_by_key
from keelworks.scratch import materialize, materialize_with_count
from keelworks.tasks import Batches, map_batches

_EDGES_PER_BATCH = 1_000_000


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two columns of ``edges`` with the smallest reachable node as ``component_id``.

    In each pass, every task computes the components of its own edges, each node is merged into the lowest-ranked
    root that any task found for it, and the contracted graph feeds the next pass. Ranks are randomized between
    passes, so any graph shrinks by a constant factor and the number of passes is at worst logarithmic in the
    size of the largest component.
    """
    label_history = []
    for pass_number in count():
        local_roots = materialize(
            _find_local_roots(edges.toDF("left", "right"), pass_number)
        )
        component_id = min_by("root", "rank").alias("component_id")
        has_multiple_roots = F.min("root") != F.max("root")
        node_roots = local_roots.groupBy("node").agg(
            component_id, has_multiple_roots.alias("divided")
        )
        pass_labels, unresolved_count = materialize_with_count(
            node_roots, col("divided")
        )
        label_history.append(pass_labels.drop("divided"))
        if not unresolved_count:
            break
        edges = contract_edges(local_roots.select("node", "root"), label_history[-1])
    labels = label_history.pop()
    if not label_history:
        return labels
    for earlier_labels in reversed(label_history):
        labels = relabel_nodes(earlier_labels, "component_id", labels)
    labels = materialize(labels)
    min_nodes = aggregate_by_key(
        labels, ["component_id"], F.min("node").alias("smallest")
    )
    return materialize(relabel_nodes(labels, "component_id", min_nodes))


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each node with its label, then drop self-loops and duplicate edges."""
    relabeled = relabel_nodes(
        relabel_nodes(edges.toDF("left", "right"), "left", labels), "right", labels
    ).filter("left != right")
    return relabeled.select(
        greatest("left", "right").alias("left"), least("left", "right").alias("right")
    ).distinct()


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` using the (node, label) pairs in ``labels``. Unlabeled nodes are unchanged."""
    joined = df.join(labels.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _find_local_roots(edges: DataFrame, pass_number: int) -> DataFrame:
    """Return each node's lowest-``rank`` reachable ``root`` per batch of edges. The first pass ranks by node id."""
    odd_multiplier = Random(pass_number).getrandbits(63) | 1 if pass_number else 1

    def find_roots(batches: Batches) -> Batches:
        for endpoints in _iter_edge_batches(batches):
            ranks, first_indices, inverse = np.unique(
                endpoints.ravel() * odd_multiplier,
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints.ravel()[first_indices]
            roots = local_components(len(ranks), *inverse.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    return map_batches(
        edges.hint("rebalance", "right"), find_roots, "node long, root long, rank long"
    )


def _iter_edge_batches(batches: Batches) -> Iterator[np.ndarray]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        edge_count += len(batch)
        if edge_count >= _EDGES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield np.hstack(buffer)
