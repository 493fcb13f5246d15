"""Build, refresh and search stored inverted indexes.

An index is range-partitioned by document id and then bucketed by term hash. A refresh indexes only the
changed documents and rewrites only their ranges. A search reads one bucket per term in each range, so even
the postings of a very common term are spread across many tasks.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from keelworks.jobs.merges import upsert_by_key
from keelworks.operators.fragments import LITERAL, Strategy, extract_fragments
from keelworks.operators.keyed import with_join_hint
from keelworks.operators.text_index import build_text_index, lookup_terms
from keelworks.scratch import materialize_with_count
from keelworks.sources.stored import StoredTable

FRAGMENT_KEY = ["header_id", "no"]


def build_document_index(documents: DataFrame, index: StoredTable) -> None:
    index.replace(build_text_index(documents, ["id"], "text"))


def refresh_document_index(
    changes: DataFrame, index: StoredTable, **notes: Any
) -> None:
    """Replace the postings of the changed documents. A document with no terms is removed from the index."""
    upsert_by_key(index, changes, build_text_index(changes, ["id"], "text"), **notes)


def build_fragment_index(fragments: DataFrame, index: StoredTable) -> None:
    index.replace(build_text_index(fragments, FRAGMENT_KEY, "fragment"))


def refresh_fragment_index(
    changes: DataFrame, index: StoredTable, strategy: Strategy = LITERAL
) -> None:
    """Replace all fragment postings of the changed documents with postings built from their new text."""
    postings = build_text_index(
        extract_fragments(changes, strategy), FRAGMENT_KEY, "fragment"
    )
    upsert_by_key(index, changes.selectExpr("id AS header_id"), postings)


def search_fragments(
    index: StoredTable, fragments: DataFrame, queries: Mapping[int, str]
) -> DataFrame:
    """Use the index to find the ``fragment`` texts that contain all terms of each query."""
    matches, match_count = materialize_with_count(lookup_terms(index.read(), queries))
    matched_fragments = fragments.join(
        with_join_hint(matches, match_count), FRAGMENT_KEY
    )
    return matched_fragments.select("search_no", *FRAGMENT_KEY, "fragment")
