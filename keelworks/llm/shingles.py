"""Compute word shingle sets and MinHash signatures for documents.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the shingle
width yields one shingle of all its words; a text with no words yields none. Shingles are stored as 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from keelworks.llm.batches import map_text_batches

NUM_MINHASHES = 128
MINHASH_BYTES = 4

_SHINGLES_PER_BATCH = 1024


def compute_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with the sorted, distinct ``shingles`` of its full text."""

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in iter_shingle_sets(batch["text"], width)
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )

    return map_text_batches(
        texts_df, process_batch, "doc_id long, shingles array<long>"
    )


def compute_signatures(texts_df: DataFrame, width: int, seed: int) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, a 128-bit ``set_digest``, MinHash ``tokens`` and their low-byte ``sketch``."""
    multipliers = _generate_odd_multipliers(f"minwise {seed}", NUM_MINHASHES).astype(
        np.uint32
    )

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = list(iter_shingle_sets(batch["text"], width))
        signatures = [
            _compute_minhashes(shingles, multipliers) for shingles in shingle_sets
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "tokens": pa.array(
                    [signature.tobytes() for signature in signatures], pa.binary()
                ),
                "sketch": pa.array(
                    [signature.astype(np.uint8).tobytes() for signature in signatures],
                    pa.binary(),
                ),
            }
        )

    return map_text_batches(
        texts_df,
        process_batch,
        "doc_id long, n_shingles long, set_digest binary, tokens binary, sketch binary",
    )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    normalized_texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(normalized_texts)
    words = word_lists.values.cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    position_weights = _generate_odd_multipliers("place", width)
    for num_bytes, (start, end) in zip(
        pc.binary_length(normalized_texts).to_pylist(),
        pairwise(word_lists.offsets.to_pylist()),
    ):
        if not num_bytes:
            yield word_hashes[:0]
            continue
        shingles = np.sort(
            np.correlate(
                word_hashes[start:end], position_weights[: end - start], "valid"
            )
        )
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation. Each odd multiplier permutes the 32-bit integers."""
    keys = (shingles >> 32).astype(np.uint32)
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _SHINGLES_PER_BATCH):
        permuted = np.multiply.outer(
            multipliers, keys[start : start + _SHINGLES_PER_BATCH]
        )
        np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
    return minhashes


def _generate_odd_multipliers(salt: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(f"{salt} {i}".encode()) | 1 for i in range(count)], np.uint64
    )
