"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The dimensions are split into slices, and each slice ranks the candidates by partial score.

1. Score the local top-k candidates of each slice in full. The k-th best score is a safe cutoff,
   since k candidates are known to reach it.
2. Send the cutoff back to every slice. A candidate can reach it only if some slice contributes at least an
   equal share, so each slice returns only the entries above that uniform threshold.
3. Prune entries whose upper bound is below the cutoff, and compute exact scores for the rest.

Queries and candidates are paired in tiles of bounded size, so neither is broadcast or collected. All slices of
a tile run in the same task, so the many phase 2 entries are scored locally and never shuffled.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from keelworks.llm.batches import map_group_batches, runs
from keelworks.llm.corpus import deduplicate_by_id
from keelworks.scratch import materialize

VALUES_PER_BLOCK = 2**19

# Squared norms below this limit keep scores and their bounds well within int64.
MAX_SQUARED_NORM = 2**60

_NO_CUTOFF = -MAX_SQUARED_NORM
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float(MAX_SQUARED_NORM), floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_slices: int = 2,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a query never
    matches the candidate with the same id. Each side of a tile holds about ``values_per_block`` components.

    A row is dropped if its id, its vector or any component is null, or if its squared norm is at least
    ``MAX_SQUARED_NORM``. Shorter vectors, including empty ones, are zero-padded. Duplicate ids keep the
    maximum vector, and other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, num_slices, values_per_block) < 1:
        raise ValueError("k, the number of slices and the block size must be positive.")
    queries = materialize(_filter_valid_vectors(queries))
    candidates = materialize(
        _limit_duplicate_vectors(_filter_valid_vectors(candidates), k)
    )
    query_blocks, candidate_blocks = (
        _compute_block_count(df, values_per_block) for df in (queries, candidates)
    )

    def compute_top_k(
        query_df: DataFrame, select_pairs: Callable[["_Lists"], Pairs]
    ) -> DataFrame:
        tiles = _assign_tiles(query_df, candidates, query_blocks, candidate_blocks)
        scored_df = map_group_batches(
            tiles,
            "tile",
            "vec_id",
            lambda batch: (
                lists.best(*select_pairs(lists))
                for lists in _compute_local_top_k(batch, k, num_slices)
            ),
            "query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return scored_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    initial_top_k = compute_top_k(
        queries.withColumn("cutoff", lit(_NO_CUTOFF)), _Lists.leaders
    )
    cutoffs = initial_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    queries_with_cutoff = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", coalesce("cutoff", lit(_NO_CUTOFF))
    )
    return compute_top_k(queries_with_cutoff, _Lists.sufficient_entries)


class _Lists:
    """Per-slice scores for a query batch against one candidate block. Pairs are (query, candidate) row indices."""

    def __init__(
        self,
        queries: pa.RecordBatch,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        num_slices: int,
    ):
        self.query_ids = queries["vec_id"].to_numpy()
        self.cutoffs = queries["cutoff"].to_numpy()
        self.queries = _to_matrix(queries["vector"], vectors.shape[1])
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.slices = num_slices

    def leaders(self) -> Pairs:
        """Phase 1: select each query's top ``k`` candidates in every slice."""
        local_k = min(self.k, len(self.ids))
        is_top_k = np.zeros((len(self.queries), len(self.ids)), bool)
        for partial in self._partial_scores():
            np.put_along_axis(
                is_top_k, np.argpartition(partial, -local_k)[:, -local_k:], True, axis=1
            )
        return np.nonzero(is_top_k & (self.query_ids[:, None] != self.ids))

    def sufficient_entries(self) -> Pairs:
        """Phase 2: select the entries above the threshold whose upper bound reaches the cutoff.

        If a slice does not return a candidate, that partial score is below the threshold. Setting the threshold
        20% below an equal share returns more entries, but tightens the bound enough to prune most of them.
        """
        threshold = (self.cutoffs - np.abs(self.cutoffs) // 5) // self.slices
        unseen_bound = (threshold - 1)[:, None]
        upper_bound = np.repeat(self.slices * unseen_bound, len(self.ids), axis=1)
        for partial in self._partial_scores():
            query_idx, candidate_idx = np.nonzero(partial > unseen_bound)
            upper_bound[query_idx, candidate_idx] += (
                partial[query_idx, candidate_idx] - unseen_bound[query_idx, 0]
            )
        return np.nonzero(upper_bound >= self.cutoffs[:, None])

    def best(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> pa.RecordBatch:
        """Compute exact scores for the given pairs and return each query's top ``k`` at or above its cutoff."""
        scores = np.zeros(len(query_idx), np.int64)
        chunk_size = max(_SCORES_PER_BATCH // self.vectors.shape[1], 1)
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = np.einsum(
                "ij,ij->i",
                self.queries[query_idx[chunk]],
                self.vectors[candidate_idx[chunk]],
            )
        order = np.flatnonzero(scores >= self.cutoffs[query_idx])
        order = order[
            np.lexsort((candidate_idx[order], -scores[order], query_idx[order]))
        ]
        top = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return pa.record_batch(
            {
                "query_id": self.query_ids[query_idx[top]],
                "vec_id": self.ids[candidate_idx[top]],
                "score": scores[top],
            }
        )

    def _partial_scores(self) -> Iterator[np.ndarray]:
        """Yield one query-by-candidate score matrix per slice. Self-matches get the lowest possible score."""
        is_self_match = self.query_ids[:, None] == self.ids
        for left, right in zip(
            *(
                np.array_split(matrix, self.slices, axis=1)
                for matrix in (self.queries, self.vectors)
            )
        ):
            partial = _exact_matmul(left, right)
            partial[is_self_match] = _EXCLUDED_SCORE
            yield partial


def _compute_local_top_k(
    tiles: pa.RecordBatch, k: int, num_slices: int
) -> Iterator[_Lists]:
    for start, end in runs(tiles["tile"].to_numpy()):
        tile = tiles.slice(start, end - start)
        queries = tile.filter(tile["cutoff"].is_valid())
        candidates = tile.filter(tile["cutoff"].is_null())
        if not len(candidates):
            continue
        vectors = _to_matrix(
            candidates["vector"],
            max(tile["vector"].value_lengths().to_numpy().max(), 1),
        )
        chunk_size = max(_SCORES_PER_BATCH // len(candidates), 1)
        for offset in range(0, len(queries), chunk_size):
            yield _Lists(
                queries.slice(offset, chunk_size),
                candidates["vec_id"].to_numpy(),
                vectors,
                k,
                num_slices,
            )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly, using the much faster float64 path when all sums stay below 2**53."""
    max_sum = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = np.float64 if max_sum < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return deduplicate_by_id(typed_df, "vec_id", "vector").filter(
        squared_norm < float(MAX_SQUARED_NORM)
    )


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` copies of a vector, as no others can rank. Spark drops the rest before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _compute_block_count(df: DataFrame, values_per_block: int) -> int:
    count, width = df.agg(F.count("*"), F.max(size("vector"))).first()
    return max(min(ceil(count * (width or 1) / values_per_block), count), 1)


def _assign_tiles(
    queries: DataFrame, candidates: DataFrame, query_blocks: int, candidate_blocks: int
) -> DataFrame:
    """Replicate each row to every tile pairing its block with one from the other side. Candidates get a null cutoff."""

    def get_block_id(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks))

    def replicate(df: DataFrame, num_blocks: int) -> DataFrame:
        return df.withColumn(
            "other", explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))
        )

    other_block = col("other")
    query_tiles = replicate(queries, candidate_blocks).withColumn(
        "tile", get_block_id(query_blocks) * candidate_blocks + other_block
    )
    candidate_tiles = replicate(candidates, query_blocks).withColumn(
        "tile", other_block * candidate_blocks + get_block_id(candidate_blocks)
    )
    return query_tiles.unionByName(candidate_tiles, allowMissingColumns=True).drop(
        "other"
    )
