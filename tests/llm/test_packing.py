from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelworks.llm.packing import pack_documents, pack_shortest_first
from keelworks.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    get_reference_token_ids,
    generate_text,
)
from tests.support import collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=1)


def pack_sequentially(lengths, capacity):
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= capacity:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    return Counter(packs)


def unpack_documents(packing):
    """Reconstruct each document's token IDs from the padded sequences."""
    chunks_by_doc = defaultdict(dict)
    sequences = collect_sorted_rows(packing.sequences(pad_id=-1))
    assert [sequence[0] for sequence in sequences] == list(range(len(sequences)))
    for _, ids, size, doc_ids, starts, lengths in sequences:
        assert (
            len(ids) == packing.capacity
            and set(ids[size:]) <= {-1}
            and sum(lengths) == size
        )
        for doc_id, start, length in zip(doc_ids, starts, lengths):
            chunks_by_doc[doc_id][start], ids = ids[:length], ids[length:]
    return {
        doc_id: [token for start in sorted(chunks) for token in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    patterns = pack_shortest_first(histogram, capacity=24)
    packs = [pattern for pattern in patterns for _ in range(pattern.sequences)]
    assert Counter(pack.tokens for pack in packs) == pack_sequentially(
        Counter(histogram).elements(), 24
    )
    assert sum((Counter(dict(pack.runs)) for pack in packs), Counter()) == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_trillion_equal_length_chunks_produce_two_patterns():
    assert [
        (p.tokens, p.sequences) for p in pack_shortest_first({3: 10**12}, 10)
    ] == [(9, 10**12 // 3), (3, 1)]


def test_packs_each_token_once_contiguously_with_low_padding(
    spark, as_if_large, encoder
):
    texts = [generate_text(seed, seed % 90) for seed in range(400)] + [
        "one of many copies"
    ] * 200
    packing = pack_documents(documents(spark, texts), encoder, capacity=128)
    assert unpack_documents(packing) == get_reference_token_ids(
        BYTE_BPE, dict(enumerate(texts)), end_id=1
    )
    assert packing.padding_share < 0.02
    next_offsets = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packing.place(packing.pieces), "sequence_id", "offset", "length"
    ):
        assert offset == next_offsets[sequence_id]
        next_offsets[sequence_id] += length


def test_packs_edge_case_documents_without_loss_or_duplicates(spark, encoder):
    assert unpack_documents(
        pack_documents(create_edge_case_documents(spark), encoder)
    ) == get_reference_token_ids(BYTE_BPE, EDGE_CASE_TEXTS, end_id=1)


def test_empty_input_produces_no_sequences(spark, encoder):
    assert unpack_documents(pack_documents(documents(spark, []), encoder)) == {}
