"""DuckDB reference SQL that defines the expected results of the document queries."""

from keelworks.plans.shared_sql import (
    LATEST_CHANGES,
    literal_fragments,
    pattern_fragments,
    split_lines,
)


def _strategy_diff_sql(source_table: str) -> str:
    select_list = (
        'header_id, "no", left(fragment, 4000) AS fragment_prefix, fragment_len'
    )
    return f"""(
    WITH by_pattern AS (SELECT {select_list} FROM {pattern_fragments(source_table)}),
         by_literal AS (SELECT {select_list} FROM {literal_fragments(source_table)})
    SELECT 'ADD2' AS only_in, * FROM (FROM by_pattern EXCEPT FROM by_literal)
    UNION ALL
    SELECT 'ADD3', * FROM (FROM by_literal EXCEPT FROM by_pattern))"""


_MANIFEST = f"""(
    SELECT line_no, line, id, file_name, coalesce(fault, CASE WHEN id IS NOT NULL
               AND line_no > min(line_no) OVER (PARTITION BY id, fault) THEN 'repeated_id' END) AS reason
    FROM (SELECT line_no, line, try_cast(fields[1] AS BIGINT) AS id, fields[2] AS file_name,
                 CASE WHEN NOT well_quoted THEN 'quoting'
                      WHEN fields[1] IS NULL AND fields[2] IS NULL THEN 'empty'
                      WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'id'
                      WHEN fields[2] IS NOT NULL
                           AND fields[2] NOT IN (SELECT file_name FROM lob_files) THEN 'file'
                 END AS fault
          FROM {split_lines("lob_manifest")}))"""

ROUTED_MANIFEST = f"""
SELECT line_no, line,
       CASE WHEN reason IS NULL THEN 'accepted' WHEN reason = 'empty' THEN 'discarded' ELSE 'bad'
       END AS status, reason
FROM {_MANIFEST}
"""

LOADED_DOCUMENTS = f"""
SELECT coalesce(id, coalesce(max(id) OVER (), 0)
                    + row_number() OVER (PARTITION BY id ORDER BY line_no)) AS id,
       content AS text, NULL::BIGINT AS text_len, NULL::BIGINT AS fragment_count
FROM {_MANIFEST} LEFT JOIN lob_files USING (file_name)
WHERE reason IS NULL
"""

VERIFIED_LOAD = f"""
WITH loaded AS MATERIALIZED ({LOADED_DOCUMENTS}),
     stored AS MATERIALIZED (FROM {literal_fragments("loaded")}),
     differing AS MATERIALIZED (FROM {_strategy_diff_sql("loaded")})
SELECT * FROM (SELECT id FROM loaded) LEFT JOIN (
    SELECT id, length(text) AS text_len,
           (SELECT count(*) FROM stored WHERE header_id = id) AS fragment_count,
           (SELECT count(*) FROM stored WHERE header_id = id AND fragment IS NULL) AS empty_count,
           (SELECT count(*) FROM differing WHERE header_id = id AND only_in = 'ADD2') AS only_add2,
           (SELECT count(*) FROM differing WHERE header_id = id AND only_in = 'ADD3') AS only_add3
    FROM loaded WHERE length(text) <= 10000000) USING (id)
"""

NTH_FRAGMENTS = f"SELECT * FROM {pattern_fragments('lob_headers', 'ADD1', 'NULL')}"
PATTERN_FRAGMENTS = f"SELECT * FROM {pattern_fragments('lob_headers')}"
LITERAL_FRAGMENTS = f"SELECT * FROM {literal_fragments('lob_headers')}"
PAGE_FRAGMENTS = f"""
SELECT * FROM {pattern_fragments("(SELECT page_id AS id, html AS text FROM pages)")}
"""
_ALL_FRAGMENTS = (
    f"({NTH_FRAGMENTS} UNION ALL {PATTERN_FRAGMENTS} UNION ALL {LITERAL_FRAGMENTS})"
)

NUMBERED_FRAGMENTS = f"""
SELECT row_number() OVER (ORDER BY header_id, "no") AS id, * FROM ({LITERAL_FRAGMENTS})
"""

UPDATED_TOTALS = f"""
SELECT id, if(updated, length(text), text_len) AS text_len,
       if(updated, coalesce(found, 0), fragment_count) AS fragment_count, updated
FROM (SELECT *, coalesce(length(text) <= 10000000, false) AS updated FROM lob_headers)
LEFT JOIN (SELECT header_id AS id, count(*) AS found FROM ({LITERAL_FRAGMENTS}) GROUP BY 1) USING (id)
"""

FRAGMENT_INVENTORY = f"""
SELECT header_id, text_len, count(id) AS fragment_count, count(id) AS stored_fragments,
       coalesce(sum(fragment_len), 0)::BIGINT AS fragment_chars,
       min(id) AS first_id, max(id) AS last_id
FROM (SELECT id AS header_id, length(text) AS text_len FROM lob_headers)
LEFT JOIN ({NUMBERED_FRAGMENTS}) USING (header_id)
WHERE text_len <= 10000000
GROUP BY ALL
"""

MERGED_DOCUMENTS = f"""
SELECT *, if(id IN (SELECT id FROM lob_headers), 'updated', 'inserted') AS outcome
FROM {LATEST_CHANGES}
UNION ALL
SELECT *, 'kept' FROM lob_headers ANTI JOIN {LATEST_CHANGES} USING (id)
"""

REWRITTEN_DOCUMENTS = f"""
SELECT stored.* REPLACE (if(changes.id IS NULL, stored.text, changes.text) AS text)
FROM lob_headers stored LEFT JOIN {LATEST_CHANGES} changes ON changes.id = stored.id
"""

RESHREDDED_FRAGMENTS = f"""
WITH first_run AS MATERIALIZED ({NUMBERED_FRAGMENTS})
SELECT * FROM first_run WHERE header_id NOT IN (SELECT id FROM {LATEST_CHANGES})
UNION ALL
SELECT (SELECT count(*) FROM first_run) + row_number() OVER (ORDER BY header_id, "no"), *
FROM {literal_fragments(LATEST_CHANGES)}
"""

STRATEGY_MISMATCHES = f"SELECT * FROM {_strategy_diff_sql('lob_headers')}"

FRAGMENT_COUNTS = f"""
SELECT memo, header_id, count(*) AS fragments, count(*) FILTER (fragment_len = 0) AS zero_length,
       count(*) FILTER (fragment IS NULL) AS null_fragments
FROM {_ALL_FRAGMENTS} GROUP BY ALL
"""

NULL_FRAGMENTS = f"SELECT * FROM {_ALL_FRAGMENTS} WHERE fragment IS NULL"

DOCUMENT_LENGTHS = """
SELECT id, length(text) AS text_len, coalesce(length(text), 0) AS text_len_or_zero,
       strlen(text) AS text_bytes, coalesce(length(text) <= 10000000, false) AS within_limit
FROM lob_headers
"""

DOCUMENT_SLICES = """
SELECT id, amount, start_pos,
       if(amount > 0 AND start_pos BETWEEN 1 AND length(text), substr(text, start_pos, amount), NULL)
           AS piece
FROM (SELECT id, text, unnest([4000, 40000, 0, 10, 10]) AS amount,
             unnest([1, 1001, 1, 0, -5]) AS start_pos
      FROM lob_headers)
"""

TAG_POSITIONS = """
SELECT id, start_pos, if(tag = 0, 0, tag + start_pos - 1) AS literal_pos,
       if(from_match = '', 0, length(text) - length(from_match) + 1) AS pattern_pos
FROM (SELECT *, instr(substr(text, start_pos), '<p>') AS tag,
             regexp_extract(substr(text, start_pos), '(?i)<p>.*?</p>(?s:.*)') AS from_match
      FROM (SELECT id, text, unnest([1, 501]) AS start_pos FROM lob_headers))
"""

CLEANED_FRAGMENTS = rf"""
SELECT header_id, "no",
       nullif(replace(regexp_replace(trim(fragment, ' '), '\p{{Cc}}', '', 'g'), '"', ''), '') AS cleaned,
       nullif(substr(fragment, 5, 55), '') AS excerpt
FROM ({PATTERN_FRAGMENTS})
"""
