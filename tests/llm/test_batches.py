from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keelworks.llm import batches


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 3)).map(sorted), st.lists(st.integers(0, 20)).map(sorted)
)
def test_alignment_never_splits_a_group_across_batches(keys, split_points):
    chunks = [keys[start:end] for start, end in pairwise([0, *split_points, None])]
    input_batches = (
        pa.record_batch({"key": pa.array(chunk, pa.int64())}) for chunk in chunks
    )
    aligned_batches = [
        batch["key"].to_pylist()
        for batch in batches._align_batches_to_groups(input_batches, "key")
    ]
    assert [key for batch in aligned_batches for key in batch] == keys
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(aligned_batches)
    )


def test_split_by_bytes_keeps_texts_intact_and_exceeds_limit_by_at_most_one_text(
    monkeypatch,
):
    monkeypatch.setattr(batches, "PORTION_BYTES", 4)
    batch = pa.record_batch({"text": ["", "abc", "é", "x" * 20, "d", ""]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in batches.split_batches_by_bytes(iter([batch, batch.slice(0, 0)]))
    ]
    assert chunks == [["", "abc", "é"], ["x" * 20], ["d", ""]]
