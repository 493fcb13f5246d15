"""DuckDB subqueries shared by the reference SQL modules.

They favor readability over performance and deliberately use different algorithms from the Spark code.
"""

LATEST_CHANGES = """(
    SELECT header.id, header.text, header.text_len, header.fragment_count
    FROM (SELECT batch_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS place
          FROM insert_batches)
    WHERE header.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY header.id ORDER BY batch_id DESC, place DESC) = 1)"""

CHANGED_DOCUMENTS = f"""(
    SELECT id, text FROM {LATEST_CHANGES}
    UNION ALL
    SELECT id, text FROM lob_headers ANTI JOIN {LATEST_CHANGES} USING (id))"""


def pattern_fragments(
    documents: str, memo: str = "ADD2", empty_length: str = "0"
) -> str:
    """Build SQL that extracts fragments by regex from a relation with ``id`` and ``text`` columns."""
    return f"""(
    SELECT id AS header_id, "no", nullif(piece, '') AS fragment,
           if(piece = '', {empty_length}, length(piece))::BIGINT AS fragment_len, '{memo}' AS memo
    FROM (SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS "no"
          FROM (SELECT id, regexp_extract_all(text, '(?i)<p>(.*?)</p>', 1) AS pieces
                FROM {documents} WHERE length(text) <= 10000000)))"""


def literal_fragments(documents: str) -> str:
    """Build SQL that extracts fragments by literal tag search from a relation with ``id`` and ``text`` columns.

    Each iteration of the recursive CTE extracts one fragment per document.
    """
    return f"""(
    WITH RECURSIVE scan(id, "no", piece, rest) AS (
        SELECT id, 0::BIGINT, NULL::VARCHAR, text FROM {documents} WHERE length(text) <= 10000000
        UNION ALL
        SELECT id, "no" + 1, left(inside, closes - 1), substr(inside, closes)
        FROM (SELECT *, coalesce(nullif(instr(inside, '</p>'), 0), instr(inside, '</P>')) AS closes
              FROM (SELECT id, "no", substr(rest, 3 + coalesce(
                        nullif(instr(rest, '<p>'), 0), nullif(instr(rest, '<P>'), 0))) AS inside
                    FROM scan))
        WHERE closes > 0)
    SELECT id AS header_id, "no", nullif(piece, '') AS fragment, length(piece) AS fragment_len,
           'ADD3' AS memo
    FROM scan WHERE "no" > 0)"""


def split_lines(lines: str) -> str:
    """Build SQL that parses a (``line_no``, ``line``) relation as CSV, adding ``fields`` and ``well_quoted``."""
    field_pattern = '( *"([^"]|"")*" *|[^",]*),'
    return f"""(
    SELECT line_no, line, regexp_full_match(line || ',', '({field_pattern})*') AS well_quoted,
           [nullif(if(contains(raw, '"'), replace(trim(raw, ' ')[2:-2], '""', '"'), trim(raw, ' ')), '')
            FOR raw IN regexp_extract_all(line || ',', '{field_pattern}', 1)] AS fields
    FROM {lines})"""


def grid_steps_sql(start_time: str, num_steps: int) -> str:
    """Build SQL that generates one row per 15-second step, from ``start_time`` rounded down to the grid."""
    grid_start = f"time_bucket(INTERVAL 15 SECOND, {start_time})"
    return f"unnest(generate_series({grid_start}, {grid_start} + INTERVAL {15 * num_steps} SECOND, INTERVAL 15 SECOND))"


SERIES_KEY = "metric, inst_id, queue_name, subscriber_name, other_label"

LABELED_SAMPLES = """(
    SELECT * REPLACE (coalesce(queue_name, '') AS queue_name,
                      coalesce(subscriber_name, '') AS subscriber_name,
                      coalesce(other_label, '') AS other_label)
    FROM metric_samples)"""


def samples(condition: str = "true") -> str:
    """Build SQL for the finite samples matching ``condition``, deduplicated by series and timestamp."""
    return f"""(
    SELECT {SERIES_KEY}, ts, max(value) AS value FROM {LABELED_SAMPLES}
    WHERE isfinite(value) AND {condition} GROUP BY ALL)"""


def instant_values_sql(deduplicated_samples: str, eval_time: str) -> str:
    """Build SQL for the latest sample of each series in the five minutes ending at ``eval_time``."""
    return f"""(
    SELECT {SERIES_KEY}, max(ts) AS ts, arg_max(value, ts) AS value FROM {deduplicated_samples}
    WHERE ts > {eval_time} - INTERVAL 5 MINUTE AND ts <= {eval_time} GROUP BY ALL)"""


EVALUATION_TIME = "TIMESTAMP '2024-03-01 00:25:00'"
