"""DuckDB reference SQL for the index and search queries."""

from keelworks.plans.shared_sql import CHANGED_DOCUMENTS, literal_fragments


def _postings_sql(relation: str, key_cols: str, text_col: str) -> str:
    # DuckDB lowercases one character at a time, so handle the dotted capital I and final sigma explicitly.
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    word_expr = rf"regexp_replace(word, '([{cased_letters}])Σ([^{cased_letters}]|$)', '\1ς\2', 'g')"
    return rf"""
    SELECT lower(replace({word_expr}, 'İ', 'i' || chr(775))) AS term, {key_cols}, count(*) AS hits
    FROM (SELECT {key_cols}, unnest(regexp_extract_all({text_col}, '[\p{{L}}\p{{N}}]+')) AS word FROM {relation})
    GROUP BY ALL"""


_SEARCH_TERMS = """(
    SELECT search_no, len(terms) AS needed, unnest(terms) AS term
    FROM (VALUES (1, ['velmora']), (2, ['velmora', 'druskel']), (3, ['mürvéx', 'velmora']),
                 (4, ['velmora', 'qqqq'])) searches(search_no, terms))"""
_FRAGMENT_KEY = 'header_id, "no"'

DOCUMENT_POSTINGS = _postings_sql("lob_headers", "id", "text")
CHANGED_DOCUMENT_POSTINGS = _postings_sql(CHANGED_DOCUMENTS, "id", "text")
FRAGMENT_POSTINGS = _postings_sql(
    literal_fragments("lob_headers"), _FRAGMENT_KEY, "fragment"
)
CHANGED_FRAGMENT_POSTINGS = _postings_sql(
    literal_fragments(CHANGED_DOCUMENTS), _FRAGMENT_KEY, "fragment"
)

MATCHING_DOCUMENTS = f"""
SELECT search_no, id, sum(hits)::BIGINT AS hits
FROM ({DOCUMENT_POSTINGS}) JOIN {_SEARCH_TERMS} USING (term)
GROUP BY search_no, id, needed HAVING count(*) = needed
"""

MATCHING_FRAGMENTS = f"""
SELECT search_no, {_FRAGMENT_KEY}, fragment
FROM ({FRAGMENT_POSTINGS}) JOIN {_SEARCH_TERMS} USING (term)
JOIN {literal_fragments("lob_headers")} USING ({_FRAGMENT_KEY})
GROUP BY search_no, {_FRAGMENT_KEY}, fragment, needed HAVING count(*) = needed
"""
