"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

Each document is split into full-length pieces and a remainder. Packing is planned on the histogram
of piece lengths, whose size depends only on the sequence length, and produces patterns with repeat
counts. The n-th piece of each length is then assigned to the n-th slot of that length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    struct,
)

from keelworks.layouts import TableSpec
from keelworks.llm.batches import map_text_batches
from keelworks.llm.corpus import get_document_texts
from keelworks.llm.tokenizing import DocumentEncoder
from keelworks.operators.literals import create_literal_df
from keelworks.operators.numbering import add_row_numbers
from keelworks.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids array<int>"
)
_SLOT_RANGES = TableSpec(
    dict.fromkeys(
        [
            "length",
            "first_rank",
            "last_rank",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ],
        "bigint",
    )
)


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences: ``runs`` of (piece length, count) totaling ``tokens`` tokens."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments.

    ``pieces`` has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``. ``places`` has
    ``doc_id``, ``start``, ``sequence_id`` and ``offset``. They are kept separate so that token ids are
    shuffled only when needed.
    """

    pieces: DataFrame
    places: DataFrame
    patterns: list[PackingPattern]
    capacity: int

    @property
    def padding_share(self) -> float:
        total_capacity = (
            sum(pattern.sequences for pattern in self.patterns) * self.capacity
        )
        return (
            1
            - sum(pattern.tokens * pattern.sequences for pattern in self.patterns)
            / total_capacity
            if total_capacity
            else 0.0
        )

    def place(self, pieces_df: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to pieces or rows derived from them, using a hash join to avoid a sort."""
        return pieces_df.join(self.places.hint("shuffle_hash"), ["doc_id", "start"])

    def sequences(self, pad_id: int) -> DataFrame:
        """Return each sequence's padded ``token_ids``, ``n_tokens``, and ordered ``doc_ids``, ``starts`` and ``lengths``."""
        piece = struct("offset", "doc_id", "start", "length", "token_ids")
        grouped_df = (
            self.place(self.pieces)
            .groupBy("sequence_id")
            .agg(sort_array(collect_list(piece)).alias("held"))
        )
        flattened_df = grouped_df.withColumn("ids", flatten("held.token_ids"))
        return flattened_df.select(
            "sequence_id",
            concat("ids", array_repeat(lit(pad_id), self.capacity - size("ids"))).alias(
                "token_ids"
            ),
            size("ids").cast("long").alias("n_tokens"),
            col("held.doc_id").alias("doc_ids"),
            col("held.start").alias("starts"),
            col("held.length").alias("lengths"),
        )


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = 2048
) -> PackingResult:
    """Tokenize documents and pack all tokens into sequences of at most ``capacity`` tokens, numbered from 0.

    A null or empty text yields one piece containing only the end token, and a long text spans multiple
    sequences. Pieces of equal length are assigned to slots in ``doc_id``, ``start`` order. Rows with a null
    id are dropped, duplicate ids keep the lexicographically greatest text, other columns are ignored, and
    empty input yields no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token.")
    pieces_df = materialize(
        map_text_batches(
            get_document_texts(docs),
            lambda batch: _tokenize_and_split(batch, encoder, capacity),
            _PIECES_SCHEMA,
        )
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    patterns = pack_shortest_first(histogram, capacity)
    slots_df = create_literal_df(
        docs.sparkSession, _iter_slot_ranges(patterns, histogram), _SLOT_RANGES
    )

    ranked_df = add_row_numbers(
        pieces_df.select("length", "doc_id", "start"),
        ["length", "doc_id", "start"],
        into="rank",
    )
    matched_df = ranked_df.join(broadcast(slots_df), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    assignments_df = matched_df.selectExpr(
        "doc_id",
        "start",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return PackingResult(pieces_df, assignments_df, patterns, capacity)


def pack_shortest_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest packs they fit in, opening new packs as needed.

    New packs hold as many pieces of the current length as fit, so very frequent lengths also pack well.
    Each length adds at most two patterns, so any corpus produces at most ``2 * capacity`` patterns.
    """
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].tokens + length <= capacity:
            shortest = heapq.heappop(packs)
            num_extended = min(shortest.sequences, remaining)
            heapq.heappush(packs, _extend_pattern(shortest, length, num_extended))
            if num_extended < shortest.sequences:
                heapq.heappush(
                    packs,
                    shortest._replace(sequences=shortest.sequences - num_extended),
                )
            remaining -= num_extended
        pieces_per_pack = capacity // length
        for num_pieces, num_sequences in (
            (pieces_per_pack, remaining // pieces_per_pack),
            (remaining % pieces_per_pack, 1),
        ):
            if num_pieces and num_sequences:
                heapq.heappush(
                    packs,
                    PackingPattern(
                        num_pieces * length, ((length, num_pieces),), num_sequences
                    ),
                )
    return sorted(packs, reverse=True)


def _extend_pattern(
    pattern: PackingPattern, length: int, num_sequences: int
) -> PackingPattern:
    piece_counts = Counter(dict(pattern.runs))
    piece_counts[length] += 1
    return PackingPattern(
        pattern.tokens + length, tuple(piece_counts.items()), num_sequences
    )


def _iter_slot_ranges(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_RANGES`` row per run of each pattern. Ranks are global and 1-based, shortest piece first."""
    next_rank, rank = {}, 1
    for length in sorted(histogram):
        next_rank[length], rank = rank, rank + histogram[length]
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += num_pieces * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ] - 1, num_pieces, first_sequence, offset
            offset += num_pieces * length
        first_sequence += pattern.sequences


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: DocumentEncoder, capacity: int
) -> pa.RecordBatch:
    token_ids = encoder.encode(batch["text"])
    doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * capacity
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": pa.ListArray.from_arrays(
                pa.array(piece_offsets, pa.int32()), token_ids.values
            ),
        }
    )
