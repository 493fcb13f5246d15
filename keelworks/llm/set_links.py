"""Compute exact connected components under a Jaccard threshold for candidate groups of any size.

The result equals an all-pairs comparison of the full shingle sets within each group. Three steps
avoid that cost and keep task sizes bounded:

1. Compare each group in small blocks. A group that needs multiple blocks is hash-partitioned twice so
   that the blocks overlap. A large cluster of near duplicates merges into one component in linear time.
2. In multi-block groups, prune members with too many unique shingles to match any other member. This
   removes outliers and documents that only share a passage, also in linear time.
3. Compare members outside the group's largest component with all remaining members, one block pair (tile)
   at a time. Only this step is superlinear: it costs the number of those members times the group size.

Tasks emit one edge from each document to the root of its local component instead of every matching pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from keelworks.llm.batches import map_group_batches, runs
from keelworks.operators.components import (
    contract_edges,
    connected_components,
    local_components,
    relabel_nodes,
)
from keelworks.operators.keyed import aggregate_by_key
from keelworks.scratch import materialize, materialize_with_count
from keelworks.tasks import Batches, map_batches

DOCUMENTS_PER_BLOCK = 128

# Documents with more shingles count as multiple documents, which bounds block size in bytes as well as rows.
_SHINGLES_PER_DOCUMENT = 2048
_TARGET_BLOCK_COUNT = 32
_MAX_BLOCK_GROWTH = 4
_MAX_MATRIX_CELLS = 2**22


def verify_candidate_groups(
    members_df: DataFrame,
    sets_df: DataFrame,
    threshold: float,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``node`` and ``component_id`` for each document that matches another in one of its groups.

    ``members_df`` has ``group_id``, ``doc_id`` and ``n_shingles``; ``sets_df`` has ``doc_id`` and ``shingles``.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    block_load = block_documents * _SHINGLES_PER_DOCUMENT
    load = least(greatest("n_shingles", lit(_SHINGLES_PER_DOCUMENT)), lit(block_load))
    weighted_df = members_df.withColumn("load", load)
    group_stats_df = aggregate_by_key(
        weighted_df,
        ["group_id"],
        ceil(F.sum("load") / block_load).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    member_stats_df = materialize(weighted_df.join(group_stats_df, "group_id"))
    components_df = connected_components(
        _find_edges_in_tiles(
            _assign_overlapping_blocks(member_stats_df), sets_df, min_similarity
        )
    )

    candidates_df = _prune_by_similarity_bound(
        member_stats_df.filter("blocks > 1"), sets_df, min_similarity
    )
    labeled_df = materialize(
        relabel_nodes(
            candidates_df.withColumn("class", col("doc_id")), "class", components_df
        )
    )
    pending_df, pending_count = materialize_with_count(
        _assign_unmatched_tiles(labeled_df, block_load)
    )
    if not pending_count:
        return components_df
    merged_df = connected_components(
        contract_edges(
            _find_edges_in_tiles(pending_df, sets_df, min_similarity), components_df
        )
    )
    return (
        relabel_nodes(components_df, "component_id", merged_df)
        .union(merged_df)
        .distinct()
    )


def _assign_overlapping_blocks(members_df: DataFrame) -> DataFrame:
    first_tile, second_tile = (
        _tile_id(lit(salt), _block_id(salt, col("blocks"))) for salt in (0, 1)
    )
    tiles = when(col("blocks") > 1, array(first_tile, second_tile)).otherwise(
        array(first_tile)
    )
    return members_df.select("doc_id", tiles.alias("tiles"))


def _prune_by_similarity_bound(
    members_df: DataFrame, sets_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity within their group is below the threshold.

    The bound assumes the smallest possible partner that contains all of the member's non-unique shingles.
    """
    member_sets_df = sets_df.join(members_df, "doc_id", "left_semi")
    partial_counts_df = map_batches(
        member_sets_df,
        _count_shingle_frequencies,
        "shingle long, doc_id long, holders long",
    )
    frequencies_df = partial_counts_df.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    )
    unique_counts_df = (
        frequencies_df.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    shared_count = col("n_shingles") - col("own")
    min_union_size = col("own") + greatest(shared_count, "smallest")
    joined_df = members_df.join(unique_counts_df, "doc_id", "left").fillna({"own": 0})
    candidates_df = joined_df.filter(
        min_similarity.denominator * shared_count
        >= min_similarity.numerator * min_union_size
    )
    return candidates_df.select("group_id", "doc_id", "load")


def _count_shingle_frequencies(batches: Batches) -> Batches:
    """Pre-aggregate shingle counts per batch. Near duplicates share most shingles, so this shrinks the shuffle."""
    for batch in batches:
        shingle_lists = batch["shingles"]
        shingles, first_indices, doc_counts = np.unique(
            shingle_lists.flatten().to_numpy(), return_index=True, return_counts=True
        )
        doc_ids = batch["doc_id"].take(
            shingle_lists.value_parent_indices().take(first_indices)
        )
        yield pa.record_batch(
            {"shingle": shingles, "doc_id": doc_ids, "holders": doc_counts}
        )


def _assign_unmatched_tiles(members_df: DataFrame, min_block_load: int) -> DataFrame:
    """Pair each outer block (members outside the largest component) with every block of its group.

    Outer blocks are numbered first. Larger blocks reduce replication of each set, so the block size grows,
    up to a limit, once a group has enough blocks for parallelism.
    """
    growth_factor = F.sum("load") / (min_block_load * _TARGET_BLOCK_COUNT)
    block_load = min_block_load * least(
        greatest(growth_factor, lit(1)), lit(_MAX_BLOCK_GROWTH)
    )
    component_loads_df = members_df.groupBy("group_id", "class").agg(
        F.sum("load").alias("load")
    )
    group_stats_df = aggregate_by_key(
        component_loads_df,
        ["group_id"],
        F.max(struct("load", "class"))["class"].alias("largest"),
        ceil(F.max("load") / block_load).alias("inner_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    is_outside_largest = col("class") != col("largest")
    block = when(is_outside_largest, _block_id(2, outer_blocks)).otherwise(
        outer_blocks + _block_id(2, inner_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outside_largest, outer_blocks + inner_blocks).otherwise(outer_blocks)
        - 1,
    )
    tiles = transform(
        partner_blocks,
        lambda other: _tile_id(least(block, other), greatest(block, other)),
    )
    return members_df.join(group_stats_df.filter(outer_blocks > 0), "group_id").select(
        "doc_id", tiles.alias("tiles")
    )


def _block_id(salt: int, num_blocks: Column) -> Column:
    return pmod(xxhash64(lit(salt), "group_id", "doc_id"), num_blocks)


def _tile_id(*coordinates: Column) -> Column:
    """Hash the group id and tile coordinates. Colliding tiles are compared together, so no edges are lost."""
    return xxhash64("group_id", *coordinates)


def _find_edges_in_tiles(
    members_df: DataFrame, sets_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    def find_edges(batch: pa.RecordBatch) -> Batches:
        doc_ids = batch["doc_id"].to_numpy()
        shingle_lists = batch["shingles"]
        shingles = shingle_lists.values.to_numpy()
        offsets = shingle_lists.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        roots = [
            start
            + _cluster_sets(
                shingles[offsets[start] : offsets[end]],
                sizes[start:end],
                min_similarity,
            )
            for start, end in runs(batch["tile"].to_numpy())
        ]
        partner_ids = doc_ids[np.concatenate(roots)]
        has_edge = partner_ids != doc_ids
        yield pa.record_batch(
            {"doc_id": doc_ids[has_edge], "partner_id": partner_ids[has_edge]}
        )

    exploded_df = sets_df.join(members_df, "doc_id").select(
        explode("tiles").alias("tile"), "doc_id", "shingles"
    )
    return map_group_batches(
        exploded_df, "tile", "doc_id", find_edges, "doc_id long, partner_id long"
    )


def _cluster_sets(
    shingles: np.ndarray, sizes: np.ndarray, min_similarity: Fraction
) -> np.ndarray:
    """Return the index of the first set in each set's component. ``shingles`` holds the concatenated sets."""
    intersection_sizes = _compute_intersection_sizes(shingles, sizes)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = np.triu(
        min_similarity.denominator * intersection_sizes
        >= min_similarity.numerator * union_sizes,
        1,
    )
    return local_components(len(sizes), *np.nonzero(adjacency))


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Multiply the incidence matrix of sets and shared shingles by its transpose, in column chunks."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.append(False, sorted_shingles[1:] == sorted_shingles[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in runs(columns // (_MAX_MATRIX_CELLS // len(sizes))):
        matrix = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        matrix[set_indices[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)
    return intersection_sizes
