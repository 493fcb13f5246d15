"""Near-duplicate detection: Chosen Path search over MinHash signatures, verified on the full shingle sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keelworks.llm.chosen_path import ForestConfig, find_candidate_groups
from keelworks.llm.corpus import get_document_texts, exclude_documents
from keelworks.llm.set_links import verify_candidate_groups
from keelworks.llm.shingles import compute_shingle_sets, compute_signatures
from keelworks.operators.components import relabel_nodes
from keelworks.operators.keyed import with_join_hint, aggregate_by_key
from keelworks.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 5


def near_duplicates(
    docs: DataFrame,
    config: ForestConfig = ForestConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents into connected components of pairs whose Jaccard similarity meets the threshold.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept`` (true for that document). Identical shingle sets are deduplicated before the
    search. Edges are verified exactly, never estimated; a pair is missed only if no tree puts both
    documents in the same candidate group (see ``ForestConfig``).

    Null, empty or whitespace-only texts have no shingles and remain singletons. Long texts are not
    truncated. Rows with a null id are dropped, duplicate ids keep the lexicographically greatest text,
    other columns are ignored, and empty input returns an empty result.
    """
    texts_df = get_document_texts(docs)
    signatures_df = materialize(
        compute_signatures(texts_df, shingle_words, config.seed)
    )
    non_empty_df = signatures_df.filter("n_shingles > 0")
    identical_df = with_join_hint(
        *materialize_with_count(_find_identical_sets(non_empty_df))
    )
    candidates_df = find_candidate_groups(
        non_empty_df.join(identical_df, "doc_id", "left_anti"), config
    )

    members_df, member_count = materialize_with_count(
        candidates_df.join(non_empty_df.select("doc_id", "n_shingles"), "doc_id")
    )
    candidate_texts_df = texts_df.join(
        with_join_hint(members_df.select("doc_id"), member_count), "doc_id", "left_semi"
    )
    sets_df = materialize(compute_shingle_sets(candidate_texts_df, shingle_words))
    components_df = verify_candidate_groups(
        members_df, sets_df, config.threshold, config.leaf_size
    )

    singletons_df = signatures_df.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    labeled_df = relabel_nodes(
        relabel_nodes(singletons_df, "component_id", identical_df),
        "component_id",
        components_df,
    )
    return labeled_df.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    config: ForestConfig = ForestConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one document per ``near_duplicates`` component, preserving all columns."""
    return exclude_documents(
        docs, near_duplicates(docs, config, shingle_words).filter("NOT kept")
    )


def _find_identical_sets(signatures_df: DataFrame) -> DataFrame:
    """Return documents whose shingle set duplicates a lower id's, with the lowest id as ``component_id``."""
    digests_df = aggregate_by_key(
        signatures_df,
        ["set_digest"],
        F.min("doc_id").alias("component_id"),
        count("*").alias("size"),
    )
    duplicates_df = signatures_df.join(digests_df.filter("size > 1"), "set_digest")
    return duplicates_df.filter("doc_id != component_id").select(
        "doc_id", "component_id"
    )
