"""Tokenize full texts on executors using a ``tokenizers`` JSON file."""

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from keelworks.llm.batches import split_texts, flatten_to_bytes
from keelworks.locations import Location
from keelworks.tasks import Batches, map_batches

# Above this size a worker evicts the newer half of its word cache, which holds the rarer words.
WORD_CACHE_BYTES = 48 * 1024 * 1024

_EMPTY_WORD_BATCH = pa.record_batch(
    {"word": pa.array([], pa.large_string()), "ids": pa.array([], pa.large_binary())}
)
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE_TEXT = (
    "It's  one, two \n three\t 45 6 ... 'été', e.g. a.com,é.\nΟΔΟΣ. \u0301x:\n\n end.  "
)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Characters with the lead byte 0xC3 are letters, except for the two that end with these bytes.
_LATIN_1_SYMBOL_BYTES = ("×".encode()[-1], "÷".encode()[-1])
_ASCII_LETTERS = tuple(ascii_letters.encode())


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{file_name}"


class DocumentEncoder:
    """Encodes each text as token ids followed by ``end_id``. Create it once on the driver and use it in tasks.

    No other special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Location(spark, path).read_text()
        )
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        token_ids, offsets = _get_word_encoder(self._definition.value).encode(texts)
        terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            pa.array(offsets + np.arange(len(offsets)), pa.int32()), terminated_ids
        )


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            token_lists = batch["token_ids"]
            ids = token_lists.values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(token_lists.offsets.to_pylist())
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return map_batches(
        df, compute_checksums, f"{df.drop('token_ids').schema.toDDL()}, ids_crc32 long"
    )


class _WordEncoder:
    """Tokenizes each distinct word once and assembles each text's token ids from the cached results.

    This matches full-text encoding as long as no token spans a word and the space or punctuation after it,
    as in byte-level and word-end BPE. Tokenizers that fail a probe for this fall back to full-text encoding.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._known = _EMPTY_WORD_BATCH
        words = split_texts(
            pa.array([_WHITESPACE_PROBE_TEXT]), _find_word_ends
        ).values.to_pylist()
        can_split_words = b"".join(self._packed_ids(words)) == next(
            self._packed_ids([_WHITESPACE_PROBE_TEXT])
        )
        self._find_cuts = (
            _find_word_ends if can_split_words else lambda data: np.zeros(0, np.int64)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        word_lists = split_texts(texts, self._find_cuts)
        words = word_lists.values.dictionary_encode()
        data, word_offsets = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return data.view(np.int32), word_offsets[word_lists.offsets.to_numpy()] // 4

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for distinct words, encoding and caching any cache misses."""
        if self._known.nbytes > WORD_CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._packed_ids(new_words.to_pylist()), pa.large_binary())
        ids = pa.concat_arrays([self._known["ids"].filter(indices.is_valid()), new_ids])
        self._known = pa.concat_batches(
            [self._known, pa.record_batch({"word": new_words, "ids": new_ids})]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _packed_ids(self, texts: list[str]) -> Iterator[bytes]:
        for chunk in batched(texts, _WORDS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                yield array("i", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> _WordEncoder:
    """Return the worker process's cached encoder. Parallelism defaults to off, as Spark already uses every core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(definition)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines after non-whitespace, and periods and commas after letters.

    A boundary is skipped if the preceding bytes are ambiguous. This is safe, as it only produces a longer word.
    """

    def find_delimiters(
        char_a: str, char_b: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = (
            np.flatnonzero((data[2:] == ord(char_a)) | (data[2:] == ord(char_b))) + 2
        )
        return offsets, data[offsets - 1], data[offsets - 2]

    space_offsets, prev_byte, prev2_byte = find_delimiters(" ", "\n")
    follows_space = (prev_byte <= ord(" ")) | (prev_byte >= 0x80) & np.isin(
        prev2_byte, _MULTIBYTE_SPACE_BYTES
    )
    punct_offsets, prev_byte, prev2_byte = find_delimiters(".", ",")
    follows_letter = np.isin(prev_byte, _ASCII_LETTERS) | (
        prev2_byte == 0xC3
    ) & ~np.isin(prev_byte, _LATIN_1_SYMBOL_BYTES)
    return np.concatenate(
        [space_offsets[~follows_space], punct_offsets[follows_letter]]
    )
