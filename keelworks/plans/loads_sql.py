"""DuckDB reference SQL that defines the expected results of the load and constraint queries."""

from keelworks.plans.shared_sql import literal_fragments, split_lines


def _unnest_batches_sql(list_column: str) -> str:
    return f"""(
    SELECT batch_id, generate_subscripts({list_column}, 1) AS ordinal,
           unnest({list_column}, max_depth := 2)
    FROM insert_batches)"""


def _insert_outcomes_sql(
    list_column: str, validation_clauses: str, existing_ids_sql: str
) -> str:
    """Build SQL that computes each batch's outcome sequentially, accumulating the committed IDs."""
    return f"""(
    WITH RECURSIVE calls AS (
        SELECT row_number() OVER (ORDER BY batch_id) AS turn, batch_id,
               len({list_column}) AS submitted,
               [element.id FOR element IN {list_column} IF element.id IS NOT NULL] AS ids,
               CASE {validation_clauses} WHEN list_unique(ids) < len(ids) THEN 'repeated_key' END AS fault
        FROM insert_batches WHERE {list_column} IS NOT NULL),
    applied(turn, outcome, taken) AS (
        SELECT 0::BIGINT, NULL::VARCHAR, coalesce({existing_ids_sql}, [])::BIGINT[]
        UNION ALL
        SELECT calls.turn,
               coalesce(fault, if(list_has_any(taken, ids), 'stored_key', 'committed')) AS decided,
               if(decided = 'committed', taken || ids, taken)
        FROM applied JOIN calls ON calls.turn = applied.turn + 1)
    SELECT batch_id, submitted, outcome FROM applied JOIN calls USING (turn))"""


_HEADER_OUTCOMES = _insert_outcomes_sql(
    "headers", "", "(SELECT list(id) FROM lob_headers)"
)
_RECORD_OUTCOMES = _insert_outcomes_sql(
    "records",
    """WHEN len(ids) < submitted THEN 'null_key'
       WHEN len([1 FOR r IN records IF strlen(r.item3) > 4000 OR 100 < greatest(
           strlen(r.item1), strlen(r.item2), strlen(r.created_by), strlen(r.updated_by))]) > 0
       THEN 'too_long'""",
    "[]",
)

INSERTED_HEADERS = f"""
SELECT coalesce(id, row_number() OVER (PARTITION BY id ORDER BY batch_id, ordinal) + (
           SELECT coalesce(max(id), 0)
           FROM (SELECT id FROM lob_headers UNION ALL SELECT id FROM {_unnest_batches_sql("headers")}))) AS id,
       text, text_len, fragment_count, batch_id
FROM {_unnest_batches_sql("headers")} JOIN {_HEADER_OUTCOMES} USING (batch_id)
WHERE outcome = 'committed'
"""

INSERTED_RECORDS = f"""
SELECT id, item1, item2, item3, created_at, created_by, updated_at, updated_by, batch_id
FROM {_unnest_batches_sql("records")} JOIN {_RECORD_OUTCOMES} USING (batch_id)
WHERE outcome = 'committed'
"""

RECORD_CALL_LOG = f"""
SELECT *, if(outcome = 'committed', submitted, 0) AS inserted FROM {_RECORD_OUTCOMES}
"""

CHUNK_BOUNDARIES = f"""
SELECT batch_id, (ordinal + 99) // 100 AS chunk_no, min(ordinal) AS first_pos,
       max(ordinal) AS last_pos, arg_max_null(id, ordinal) AS last_id
FROM {_unnest_batches_sql("records")} GROUP BY ALL
"""

SHARED_SEQUENCE_IDS = f"""
SELECT *, row_number() OVER (ORDER BY target, source_id, ordinal) AS id
FROM (SELECT 'fragment' AS target, header_id AS source_id, "no" AS ordinal
      FROM {literal_fragments("lob_headers")}
      UNION ALL
      SELECT 'record', batch_id, ordinal FROM {_unnest_batches_sql("records")})
"""

_DOCUMENTS_AFTER_INSERT = f"(SELECT id, text FROM lob_headers UNION ALL SELECT id, text FROM ({INSERTED_HEADERS}))"

TWICE_REBUILT_STORE = f"""
SELECT (SELECT count(*) FROM {literal_fragments("lob_headers")})
           + row_number() OVER (ORDER BY target DESC, source_id, ordinal) AS id, *
FROM (SELECT 'fragment' AS target, header_id AS source_id, "no" AS ordinal, fragment AS content
      FROM {literal_fragments(_DOCUMENTS_AFTER_INSERT)}
      UNION ALL
      SELECT 'record', batch_id, ordinal, item1 FROM {_unnest_batches_sql("records")})
"""

_SALES = rf"""(
    SELECT line_no, line,
           try_cast(fields[1] AS DECIMAL(10, 0)) AS sales_id,
           try_cast(fields[2] AS DECIMAL(10, 0)) AS product_id,
           CASE WHEN regexp_full_match(fields[4], '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND fields[4] >= '0001' THEN try_cast(fields[4] AS TIMESTAMP) END AS sale_date,
           try_cast(fields[5] AS DECIMAL(5, 0)) AS quantity_sold,
           try_cast(fields[6] AS DECIMAL(10, 2)) AS sale_amount,
           CASE WHEN sale_date < '2023-02-01' THEN 'sales_jan2023'
                WHEN sale_date < '2023-03-01' THEN 'sales_feb2023'
                WHEN sale_date < '2023-04-01' THEN 'sales_mar2023' END AS partition_name,
           [field FOR field IN list_select(fields, [1, 2, 5, 6]) IF field IS NOT NULL] AS numbers,
           CASE WHEN NOT well_quoted THEN 'quoting'
                WHEN len(numbers) = 0 AND fields[4] IS NULL THEN 'empty'
                WHEN false IN [regexp_full_match(n, '[+-]?[0-9]+(\.[0-9]+)?') FOR n IN numbers]
                    THEN 'number'
                WHEN list_count([sales_id, product_id, quantity_sold, sale_amount]) < len(numbers)
                    THEN 'overflow'
                WHEN fields[4] IS NOT NULL AND sale_date IS NULL THEN 'date'
                WHEN partition_name IS NULL THEN 'no_partition' END AS reason
    FROM {split_lines("sales_feed")})"""

LOADED_SALES = f"""
SELECT sales_id, product_id, sale_date, quantity_sold, sale_amount, partition_name
FROM {_SALES} WHERE reason IS NULL
"""

REJECTED_SALES = f"""
SELECT line_no, line, if(reason = 'empty', 'discarded', 'bad') AS status, reason
FROM {_SALES} WHERE reason IS NOT NULL
"""

ROLLED_SALES = f"""
WITH rolled AS (
    SELECT *, reason IS NULL OR (reason = 'no_partition' AND sale_date < '2023-05-01') IS TRUE AS loaded FROM {_SALES})
SELECT if(partition_name = 'sales_jan2023', 'archive', 'table') AS place,
       sales_id, product_id, sale_date, quantity_sold, sale_amount,
       coalesce(partition_name, 'sales_apr2023') AS partition_name
FROM rolled WHERE loaded
UNION ALL BY NAME
SELECT 'rejected' AS place, line, reason FROM rolled WHERE NOT loaded
"""

OVERFLOWING_NUMBERS = rf"""
SELECT line_no, column_name
FROM (SELECT line_no, unnest(list_select(fields, [1, 2, 5, 6])) AS number,
             unnest(['sales_id', 'product_id', 'quantity_sold', 'sale_amount']) AS column_name
      FROM {split_lines("sales_feed")} WHERE well_quoted)
WHERE regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?')
  AND CASE column_name WHEN 'quantity_sold' THEN try_cast(number AS DECIMAL(5, 0)) IS NULL
                       WHEN 'sale_amount' THEN try_cast(number AS DECIMAL(10, 2)) IS NULL
                       ELSE try_cast(number AS DECIMAL(10, 0)) IS NULL END
"""

_SALES_SUMS = """
    sum(quantity_sold)::BIGINT AS quantity_sold, sum(sale_amount)::DECIMAL(20, 2) AS sale_amount"""

SALES_PER_PRODUCT = f"""
SELECT partition_name, product_id, count(*) AS sale_count, {_SALES_SUMS}
FROM ({LOADED_SALES}) WHERE sale_date >= '2023-02-10' AND sale_date < '2023-03-15' GROUP BY 1, 2
"""

SALES_PER_DESTINATION = f"""
SELECT partition_name AS destination, count(*) AS line_count, {_SALES_SUMS}
FROM ({LOADED_SALES}
      UNION ALL BY NAME SELECT 'rejected' AS partition_name FROM ({REJECTED_SALES}))
GROUP BY 1
"""


def _tier_statuses_sql(tier: int, orphan_condition: str) -> str:
    return f"""(
    SELECT row_no, tier, id, coalesce(fault, if(
               id IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY id, fault),
               'repeated_id', 'loaded')) AS status
    FROM (SELECT *, CASE WHEN strlen(payload) > 255 THEN 'too_long'
                         WHEN parent_id IS NOT NULL AND {orphan_condition} THEN 'no_parent' END AS fault
          FROM staged_rows WHERE tier = {tier}))"""


def _missing_parent_filter(parent_table: str) -> str:
    return f"parent_id NOT IN (SELECT id FROM {parent_table} WHERE status = 'loaded' AND id IS NOT NULL)"


LINKED_ROW_STATUSES = f"""
WITH tier1 AS {_tier_statuses_sql(1, "false")},
     tier2 AS {_tier_statuses_sql(2, _missing_parent_filter("tier1"))},
     tier3 AS {_tier_statuses_sql(3, _missing_parent_filter("tier2"))}
SELECT row_no, tier,
       coalesce(id, CASE WHEN status = 'loaded' THEN coalesce(max(id) OVER (PARTITION BY tier), 0)
           + row_number() OVER (PARTITION BY tier, id, status ORDER BY row_no) END) AS id,
       status
FROM (FROM tier1 UNION ALL FROM tier2 UNION ALL FROM tier3)
"""

FILLED_IDENTITIES = """
SELECT row_no, tier,
       coalesce(id, coalesce(max(id) OVER (PARTITION BY tier), 0)
                    + row_number() OVER (PARTITION BY tier, id ORDER BY row_no)) AS id,
       id IS NULL AS is_generated
FROM staged_rows
"""

MISSING_VALUES = """
SELECT row_no, tier, 'id' AS column_name FROM staged_rows WHERE id IS NULL
UNION ALL SELECT row_no, tier, 'seq_no' FROM staged_rows WHERE seq_no IS NULL
UNION ALL SELECT row_no, tier, 'payload' FROM staged_rows WHERE coalesce(payload, '') = ''
UNION ALL SELECT row_no, tier, 'parent_id' FROM staged_rows WHERE parent_id IS NULL AND tier > 1
"""

OVERLONG_VALUES = f"""
SELECT 'insert_batches' AS source_table, batch_id AS source_id, ordinal, column_name,
       strlen(text) AS actual_bytes, if(column_name = 'item3', 4000, 100)::BIGINT AS max_bytes
FROM {_unnest_batches_sql("records")}
UNPIVOT (text FOR column_name IN (item1, item2, item3, created_by, updated_by))
WHERE actual_bytes > max_bytes
UNION ALL
SELECT 'staged_rows', row_no, 1, 'payload', strlen(payload), 255
FROM staged_rows WHERE strlen(payload) > 255
"""

PRIMARY_KEY_VIOLATIONS = f"""
WITH counted AS (SELECT batch_id, id, count(*) AS occurrences FROM {_unnest_batches_sql("headers")} GROUP BY ALL)
SELECT batch_id, id, 'null_key' AS violation, occurrences FROM counted WHERE id IS NULL
UNION ALL
SELECT batch_id, id, 'repeated', occurrences FROM counted WHERE id IS NOT NULL AND occurrences > 1
UNION ALL
SELECT batch_id, id, 'stored', occurrences FROM counted SEMI JOIN lob_headers USING (id)
"""

DUPLICATE_POSITIONS = """
SELECT tier, parent_id, seq_no, count(*) AS occurrences, min(row_no) AS first_row_no
FROM staged_rows WHERE parent_id IS NOT NULL OR seq_no IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS = """
WITH orphans AS (
    SELECT row_no, tier, parent_id, 'missing_parent' AS violation FROM staged_rows child
    WHERE tier IN (2, 3) AND parent_id IS NOT NULL AND NOT EXISTS (
        FROM staged_rows parent WHERE parent.tier = child.tier - 1 AND parent.id = child.parent_id))
SELECT * FROM orphans
UNION ALL
SELECT row_no, tier, parent_id, 'broken_chain' FROM staged_rows
WHERE tier = 3 AND parent_id IN (
    SELECT id FROM staged_rows WHERE tier = 2
    GROUP BY id HAVING bool_and(row_no IN (SELECT row_no FROM orphans)))
"""
