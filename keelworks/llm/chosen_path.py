"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

The root of each tree partitions all documents by the hash value at one position of their MinHash signature.
Each lower node samples its own positions, ``1 / threshold`` on average, and assigns each of its documents
to one child per position, keyed by the hash value there. A pair at the threshold therefore shares one
child on average, while less similar pairs are separated. Small nodes become leaves, where sketches are
compared pairwise. Independent trees are added until a pair at the threshold is found with the target recall.

All trees are built together, one level at a time, as rows of two integers. A node is only collected into
a single task once it is known to be small.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from keelworks.llm.batches import flatten_to_bytes, map_group_batches
from keelworks.llm.shingles import NUM_MINHASHES, MINHASH_BYTES
from keelworks.operators.components import local_components
from keelworks.operators.keyed import with_join_hint, aggregate_by_key
from keelworks.scratch import materialize, materialize_with_count
from keelworks.tasks import Batches

_HASH_RANGE = 2**20


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a Chosen Path search.

    A pair with Jaccard similarity ``threshold`` is found with probability at least ``recall``, even if
    all its nodes split down to ``max_depth``. A node with at most ``leaf_size`` documents becomes a leaf.
    """

    threshold: float = 0.75
    recall: float = 0.999
    leaf_size: int = 128
    max_depth: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall <= 0.99999
            and min(self.leaf_size, self.max_depth) > 0
        ):
            raise ValueError(
                "Give a threshold of 0.1 to 1, a recall of at most 0.99999, and positive sizes."
            )

    @property
    def branch_chances(self) -> list[float]:
        """Probabilities that a node samples a first signature position, a second one, and so on."""
        return [
            min(1.0, 1 / self.threshold - branch_index)
            for branch_index in range(ceil(1 / self.threshold))
        ]

    @cached_property
    def least_matches(self) -> int:
        """Minimum matching sketch positions for a candidate pair. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._match_chances), (1 - self.recall) / 10, side="right"
            )
        )

    @cached_property
    def trees(self) -> int:
        return next(
            num_trees
            for num_trees in count(1)
            if self.recall_of(num_trees) >= self.recall
        )

    def recall_of(self, num_trees: int) -> float:
        """Return the probability that a pair at the threshold shares a full-depth path and passes the sketch filter."""
        match_fraction = np.linspace(0, 1, NUM_MINHASHES + 1)
        survival_prob = np.ones_like(match_fraction)
        for _ in range(self.max_depth - 1):
            survival_prob = 1 - np.prod(
                [
                    1 - branch_prob * match_fraction * survival_prob
                    for branch_prob in self.branch_chances
                ],
                axis=0,
            )
        collision_prob = 1 - (1 - match_fraction * survival_prob) ** num_trees
        return float((self._match_chances * collision_prob)[self.least_matches :].sum())

    @cached_property
    def _match_chances(self) -> np.ndarray:
        n, p = NUM_MINHASHES, self.threshold
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def find_candidate_groups(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``group_id`` and ``doc_id`` rows such that similar documents share at least one group.

    Each leaf yields the connected components of its matching sketches. A node that is still oversized at
    maximum depth holds documents that splitting did not separate, and is emitted as a single group. Groups
    are identified by their smallest document id, so those found by multiple trees are merged.
    """
    leaves, oversized_groups = _build_forest(
        signatures.select("doc_id", "tokens"), config
    )
    leaf_sketches = leaves.join(signatures.select("doc_id", "sketch"), "doc_id")
    min_matches = config.least_matches
    leaf_groups = map_group_batches(
        leaf_sketches,
        "node",
        "doc_id",
        lambda batch: _compare_sketches(batch, min_matches),
        "group_id long, doc_id long",
    )
    return leaf_groups.union(oversized_groups).distinct()


def _build_forest(
    signatures: DataFrame, config: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the leaves at all levels, and the last level's oversized nodes as groups."""
    root_members = signatures.withColumn(
        "tree", explode(sequence(lit(1), lit(config.trees)))
    )
    children = root_members.select(
        xxhash64("tree", _minhash_at(col("tree"))).alias("node"), "doc_id"
    )
    is_oversized = col("size") > config.leaf_size
    levels = []
    for depth in range(1, config.max_depth + 1):
        node_stats = aggregate_by_key(
            children,
            ["node"],
            F.count("*").alias("size"),
            F.min("doc_id").alias("group_id"),
        )
        level, oversized_row_count = materialize_with_count(
            children.join(node_stats.filter("size > 1"), "node"), is_oversized
        )
        levels.append(level)
        if not oversized_row_count or depth == config.max_depth:
            break
        oversized_members = level.filter(is_oversized).select("node", "doc_id")
        children = materialize(
            _expand_child_nodes(
                signatures.join(
                    with_join_hint(oversized_members, oversized_row_count), "doc_id"
                ),
                config,
            )
        )
    leaves = reduce(DataFrame.union, levels).filter(~is_oversized)
    return leaves.select("node", "doc_id"), levels[-1].filter(is_oversized).select(
        "group_id", "doc_id"
    )


def _expand_child_nodes(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign members to child nodes. Sampling hashes the node id, so it is consistent across partitions."""
    uniform_sample = (
        pmod(xxhash64(lit("count"), "node"), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    num_branches = floor(1 / config.threshold + uniform_sample).cast("int")
    minhash = _minhash_at(xxhash64(lit("position"), "node", "branch"))
    exploded_df = members.withColumn("branch", explode(sequence(lit(1), num_branches)))
    return exploded_df.select(
        xxhash64("node", "branch", minhash).alias("node"), "doc_id"
    )


def _minhash_at(position: Column) -> Column:
    return substring(
        "tokens",
        pmod(position, lit(NUM_MINHASHES)).cast("int") * MINHASH_BYTES + 1,
        MINHASH_BYTES,
    )


def _compare_sketches(leaves: pa.RecordBatch, min_matches: int) -> Batches:
    """Compare sketches pairwise within each node, vectorized over the batch: rows one apart, then two, and so on."""
    nodes = leaves["node"].to_numpy()
    doc_ids = leaves["doc_id"].to_numpy()
    sketches = flatten_to_bytes(leaves["sketch"])[0].reshape(-1, NUM_MINHASHES)
    node_ends = np.searchsorted(nodes, nodes, side="right")
    row_indices = np.arange(len(nodes))
    left_indices = []
    right_indices = []
    for offset in count(1):
        row_indices = row_indices[row_indices + offset < node_ends[row_indices]]
        matched_indices = row_indices[
            (sketches[row_indices] == sketches[row_indices + offset]).sum(axis=1)
            >= min_matches
        ]
        left_indices.append(matched_indices)
        right_indices.append(matched_indices + offset)
        if not len(row_indices):
            break
    roots = local_components(
        len(nodes), np.concatenate(left_indices), np.concatenate(right_indices)
    )
    in_group = np.bincount(roots)[roots] > 1
    yield pa.record_batch(
        {"group_id": doc_ids[roots[in_group]], "doc_id": doc_ids[in_group]}
    )
