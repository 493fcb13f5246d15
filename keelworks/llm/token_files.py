"""Store a tokenized corpus as Parquet files that support selective reads.

    <path>/documents/   one file per shard, sorted by ``doc_id``, with the token ids as a list column
    <path>/shards/      one row per shard: its ``doc_id`` range, size and global token offset

Row group and page sizes are configurable, and every page is indexed. Because the files are sorted, filters
on ``doc_id`` skip unrelated row groups and pages. Metadata-only queries never read the token ids.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from keelworks.llm.batches import split_batches_by_bytes
from keelworks.llm.corpus import get_document_texts
from keelworks.llm.tokenizing import DocumentEncoder
from keelworks.tasks import Batches, map_batches

_ENCODED_SCHEMA = (
    "doc_id long, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, tokens_before long"


@dataclass(frozen=True)
class TokenFileConfig:
    """Parquet encoding, row group and page settings for token files.

    Dictionary encoding bit-packs each token id to the width that a row group's vocabulary needs. Delta
    encoding avoids loading a dictionary before reading a page. The sorted metadata is always delta-encoded.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 1024

    def writer_options(self) -> dict[str, str | int | bool]:
        uses_dictionary = {"dictionary": True, "delta": False}[self.id_encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": uses_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """Reader and writer for the token files under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        config: TokenFileConfig = TokenFileConfig(),
    ) -> None:
        """Tokenize each document without truncation and write the files, which must not already exist.

        Texts are sorted before tokenization, so the token ids are never shuffled. The shard index is
        written last, and the corpus cannot be read without it.

        A null or empty text yields only the end token, and a very long text is stored as a single list.
        Rows with a null ``doc_id`` are dropped, duplicate ids keep the maximum text, and other columns are
        ignored. Empty input produces files with no rows.
        """

        def encode_shard(batches: Batches) -> Batches:
            token_count = 0
            for batch in split_batches_by_bytes(batches):
                token_ids = encoder.encode(batch["text"])
                offsets = token_count + token_ids.offsets.to_numpy().astype(np.int64)
                token_count = offsets[-1]
                span_columns = {
                    "start_in_shard": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **span_columns, "token_ids": token_ids}
                )

        sorted_df = (
            get_document_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded_df = map_batches(sorted_df, encode_shard, _ENCODED_SCHEMA).withColumn(
            "shard", spark_partition_id()
        )
        encoded_df.write.options(**config.writer_options()).parquet(
            f"{self.path}/documents"
        )
        self._list_shards().write.parquet(f"{self.path}/shards")

    def shards(self) -> DataFrame:
        """Return the shard index, with one row per document file."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        joined_df = self._documents().join(
            self.shards().select("shard", "tokens_before"), "shard"
        )
        start = (col("tokens_before") + col("start_in_shard")).alias("start")
        return joined_df.select("doc_id", start, "n_tokens", "token_ids")

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
            f"{self.path}/documents"
        )

    def _list_shards(self) -> DataFrame:
        shard_stats = (
            self._documents()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
            )
        )
        return shard_stats.withColumn(
            "tokens_before",
            F.sum("tokens").over(Window.orderBy("shard")) - col("tokens"),
        )
