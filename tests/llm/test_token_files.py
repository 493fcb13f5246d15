import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from keelworks.llm.token_files import TokenFileConfig, TokenFiles
from keelworks.llm.tokenizing import (
    DocumentEncoder,
    resolve_tokenizer_path,
    with_checksums,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    get_reference_token_ids,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows, count_scanned_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301aZ7.,'é×ßΣİ中😀",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_path(WORD_BPE), end_id=2)


@pytest.mark.parametrize("file_name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(
    spark, monkeypatch, file_name
):
    monkeypatch.setattr("keelworks.llm.tokenizing.WORD_CACHE_BYTES", 2000)
    word_encoder = DocumentEncoder(spark, resolve_tokenizer_path(file_name), end_id=1)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    reference_tokenizer.encode_special_tokens = True

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
            for text in texts
        ]
        assert (
            word_encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
            == expected
        )

    assert_matches_reference()


def test_prepend_normalizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(str(tmp_path / "marked.json"))
    encoded = DocumentEncoder(spark, str(tmp_path / "marked.json"), end_id=1).encode(
        pa.array(["one two three"])
    )
    assert encoded.to_pylist() == [[*tokenizer.encode("one two three").ids, 1]]


def test_edge_case_documents_round_trip_with_token_ids_offsets_and_checksums(
    spark, as_if_large, encoder, tmp_path
):
    files = TokenFiles(spark, str(tmp_path))
    files.write(create_edge_case_documents(spark), encoder)
    ids_by_doc = dict(
        sorted(get_reference_token_ids(WORD_BPE, EDGE_CASE_TEXTS, end_id=2).items())
    )
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert collect_sorted_rows(files.read()) == [
        (doc_id, start, len(ids_by_doc[doc_id]), ids_by_doc[doc_id])
        for doc_id, start in zip(ids_by_doc, starts)
    ]
    assert collect_sorted_rows(with_checksums(files.read()), "doc_id", "ids_crc32") == [
        (doc_id, zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for doc_id, token_ids in ids_by_doc.items()
    ]


@pytest.mark.parametrize(
    "id_encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_encoded_and_indexed_for_data_skipping(
    spark, as_if_large, encoder, tmp_path, id_encoding, stored_as
):
    texts = [generate_text(seed, 40) for seed in range(2000)]
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        documents(spark, texts).repartition(3),
        encoder,
        TokenFileConfig(id_encoding, 16_384, 8192, page_rows=16),
    )

    footers = [
        pq.read_metadata(path)
        for path in sorted(Path(files.path, "documents").glob("part-*"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    assert all(
        prev.column(0).statistics.max < curr.column(0).statistics.min
        for prev, curr in pairwise(row_groups)
    )
    assert all(
        stored_as in group.column(3).encodings and group.column(3).has_offset_index
        for group in row_groups
    )

    single_doc_df = files.read().filter("doc_id = 1234")
    assert (
        count_scanned_rows(single_doc_df)
        <= 32 + len(footers)
        < max(group.num_rows for group in row_groups)
    )
    assert (
        single_doc_df.first().token_ids
        == get_reference_token_ids(WORD_BPE, {0: texts[1234]}, end_id=2)[0]
    )
    assert "token_ids" not in get_physical_plan(files.read().select("doc_id", "start"))


def test_empty_input_writes_files_with_no_rows(spark, encoder, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), encoder)
    assert with_checksums(files.read()).count() == 0
