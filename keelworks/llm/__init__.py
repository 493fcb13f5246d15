"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge-case rows as
described in ``corpus.get_document_texts``. No other part of the library imports this package.
"""
