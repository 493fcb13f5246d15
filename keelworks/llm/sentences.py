"""Sentence splitting and prefix stemming on Arrow string arrays, for models that run on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelworks.llm.batches import split_texts

STEM_LENGTHS = range(3, 11)
WORD_END = "$"


def split_sentences(texts: pa.Array) -> pa.LargeListArray:
    """Split texts losslessly into sentences, each ending at a newline or a space after ``.``, ``!`` or ``?``."""
    return split_texts(texts, _find_sentence_starts)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into lowercase alphanumeric words. Returns each word's text index and the encoded words."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    return (
        word_lists.value_parent_indices().to_numpy(),
        word_lists.values.dictionary_encode(),
    )


def iter_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield an array of word prefixes for each stem length, with null where a word is too short.

    An end-of-word marker is appended first, so a complete word is distinct from the same prefix of a longer word.
    """
    terminated_words = pc.binary_join_element_wise(
        words.cast(pa.string()), WORD_END, ""
    )
    lengths = pc.utf8_length(terminated_words)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terminated_words, 0, length),
            None,
        )


def find_stems(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs of stems found in the texts, as two arrays."""
    text_indices, words = split_words(texts)
    stem_ids = np.array(
        [
            pc.index_in(stem, vocabulary).fill_null(-1).to_numpy()
            for stem in iter_stems(words.dictionary)
        ]
    )
    word_ids = words.indices.to_numpy()
    match_positions = np.flatnonzero((stem_ids >= 0).any(axis=0)[word_ids])
    matched_stem_ids = stem_ids[:, word_ids[match_positions]]
    vocab_size = max(len(vocabulary), 1)
    return np.divmod(
        np.unique(
            (text_indices[match_positions] * vocab_size + matched_stem_ids)[
                matched_stem_ids >= 0
            ]
        ),
        vocab_size,
    )


def _find_sentence_starts(data: np.ndarray) -> np.ndarray:
    is_end = data == ord("\n")
    prev_bytes = data[:-1]
    is_end[1:] |= (data[1:] == ord(" ")) & (
        (prev_bytes == ord(".")) | (prev_bytes == ord("!")) | (prev_bytes == ord("?"))
    )
    return np.flatnonzero(is_end) + 1
