"""Running NumPy and Arrow code inside tasks, on portions of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keelworks.tasks import Batches, map_batches

PORTION_BYTES = 4 * 1024 * 1024


def map_text_batches(
    rows: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Transform rows that have a ``text``, never null, a few megabytes at a time."""
    return map_batches(
        rows, lambda batches: map(transform, split_batches_by_bytes(batches)), schema
    )


def map_group_batches(
    rows: DataFrame,
    key: str,
    order: str,
    transform: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Transform batches of whole groups, sorted by an integer key and then by ``order``.

    The caller bounds the size of a group. Many small ones share a batch and so the cost of a call.
    """

    def transform_all(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, key):
            yield from transform(batch)

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key, order), transform_all, schema
    )


def split_batches_by_bytes(batches: Batches) -> Batches:
    """Cut batches between rows, so that none has more text than ``PORTION_BYTES`` and one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in runs((np.cumsum(sizes) - sizes) // PORTION_BYTES):
            yield batch.slice(start, end - start)


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(keys)] if len(keys) else [])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets at which they start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_texts(
    texts: pa.Array, find_cuts: Callable[[np.ndarray], np.ndarray]
) -> pa.LargeListArray:
    """Each text as a list of non-empty parts that add up to it, without copying any.

    ``find_cuts`` gets the UTF-8 bytes of all texts and returns the offsets before which to cut.
    """
    data, bounds = flatten_to_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = is_cut[find_cuts(data)] = True
    cuts = np.flatnonzero(is_cut)
    parts = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(cuts, bounds), parts)


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Hold back the last group of each sorted batch, since the next batch may continue it."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or (held and held[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)
