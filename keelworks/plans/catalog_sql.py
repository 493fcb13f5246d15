"""DuckDB reference SQL that defines the expected results of the catalog queries."""

REFERENCE_EDGES = """
SELECT fk.owner, fk.constraint_name, fk.table_name AS child, named.table_name AS parent
FROM catalog_constraints fk
JOIN catalog_constraints named
  ON named.owner = fk.owner AND named.constraint_name = fk.r_constraint_name
WHERE fk.constraint_type = 'R'
"""

_TABLES = """(
    SELECT owner, object_name AS table_name, comments, table_columns
    FROM catalog_objects WHERE object_type = 'TABLE')"""
_USER_TABLES = f"(SELECT owner, table_name FROM {_TABLES} WHERE NOT starts_with(table_name, 'DR$'))"
_COLUMNS = f"""(
    SELECT owner, table_name, generate_subscripts(table_columns, 1) AS place,
           unnest(table_columns, max_depth := 2)
    FROM {_TABLES})"""

ROOT_TABLES = f"""
SELECT * FROM {_USER_TABLES}
ANTI JOIN (FROM catalog_constraints WHERE constraint_type = 'R') USING (owner, table_name)
"""

_PATHS = f"""(
    WITH RECURSIVE paths(owner, table_name, parent, depth, path) AS (
        SELECT owner, table_name, NULL::VARCHAR, 1, [table_name] FROM ({ROOT_TABLES})
        UNION ALL
        SELECT paths.owner, child, edges.parent, depth + 1, list_append(path, child)
        FROM paths JOIN ({REFERENCE_EDGES}) edges
          ON edges.owner = paths.owner AND edges.parent = paths.table_name
        WHERE depth < 100 AND NOT list_contains(path, child))
    FROM paths)"""

PATH_ENDS = f"SELECT owner, table_name, parent, depth FROM {_PATHS}"

CYCLE_ROUTES = f"""
SELECT paths.owner, child AS table_name, edges.parent, depth + 1 AS depth,
       array_to_string(list_append(path, child), '>') AS route
FROM {_PATHS} paths JOIN ({REFERENCE_EDGES}) edges
  ON edges.owner = paths.owner AND edges.parent = paths.table_name
WHERE depth < 100 AND list_contains(path, child)
"""

CREATION_ORDER = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY depth, parent, table_name) AS create_rank,
           row_number() OVER (PARTITION BY owner ORDER BY depth DESC, parent DESC, table_name DESC)
               AS drop_rank
    FROM ({PATH_ENDS}
          QUALIFY row_number() OVER (PARTITION BY owner, table_name ORDER BY depth DESC, parent) = 1))
FULL JOIN {_USER_TABLES} USING (owner, table_name)
"""

TRANSITIVE_DEPENDENTS = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT owner, parent, child FROM ({REFERENCE_EDGES})),
spread(owner, table_name, distance, frontier, seen) AS (
    SELECT DISTINCT owner, parent, 0, [parent], [parent] FROM edges
    UNION ALL
    SELECT owner, table_name, distance + 1, list(DISTINCT child), seen || list(DISTINCT child)
    FROM (SELECT *, unnest(frontier) AS parent FROM spread) JOIN edges USING (owner, parent)
    WHERE NOT list_contains(seen, child)
    GROUP BY owner, table_name, distance, seen)
SELECT owner, table_name, unnest(frontier) AS dependent, distance FROM spread WHERE distance > 0
"""


def _column_list(names_expr: str) -> str:
    return (
        f"'(' || coalesce(list_aggregate({names_expr}, 'string_agg', ', '), '') || ')'"
    )


TABLE_DEFINITIONS = f"""
WITH items AS (
    SELECT owner, table_name, 1 AS kind, column_id, place,
           column_name || ' ' || data_type || if(nullable = false, ' NOT NULL', '') AS item
    FROM {_COLUMNS}
    UNION ALL BY NAME
    SELECT own.owner, own.table_name, 2 AS kind, own.constraint_name,
           'CONSTRAINT ' || own.constraint_name || CASE own.constraint_type
               WHEN 'P' THEN ' PRIMARY KEY ' || {_column_list("own.column_names")}
               WHEN 'U' THEN ' UNIQUE ' || {_column_list("own.column_names")}
               WHEN 'R' THEN ' FOREIGN KEY ' || {_column_list("own.column_names")} || ' REFERENCES '
                   || own.owner || '.' || named.table_name || ' ' || {_column_list("named.column_names")}
           END AS item
    FROM catalog_constraints own LEFT JOIN catalog_constraints named
      ON named.owner = own.owner AND named.constraint_name = own.r_constraint_name)
SELECT owner, table_name, 'CREATE TABLE ' || owner || '.' || table_name || ' (' || coalesce(
           string_agg(item, ', ' ORDER BY kind, column_id NULLS LAST, place, constraint_name), '')
       || ')' AS definition
FROM {_TABLES} LEFT JOIN items USING (owner, table_name)
GROUP BY owner, table_name
"""

_RESET_START_REGEX_ARGS = "'START WITH [0-9]+', 'START WITH 1', 'g'"

CLEAN_DEFINITIONS = rf"""
SELECT owner, object_type, object_name,
       nullif(if(object_type = 'SEQUENCE', regexp_replace(tidy, {_RESET_START_REGEX_ARGS}), tidy), '') AS definition
FROM (SELECT *, replace(regexp_replace(trim(ddl, ' '), '\p{{Cc}}', '', 'g'), '"', '') AS tidy
      FROM catalog_objects WHERE object_type IN ('INDEX', 'SEQUENCE'))
"""

_INDEXES = f"""(
    SELECT owner, table_name, object_type, object_name, ddl
    FROM (FROM catalog_objects WHERE object_type = 'INDEX' AND index_type <> 'LOB')
    ANTI JOIN (SELECT owner, constraint_name AS object_name FROM catalog_constraints)
        USING (owner, object_name)
    SEMI JOIN {_TABLES} USING (owner, table_name))"""

STANDALONE_INDEXES = f"""
SELECT owner, table_name,
       count(object_name) OVER (PARTITION BY owner, table_name ORDER BY object_name) AS ordinal,
       object_name AS index_name
FROM {_TABLES} LEFT JOIN {_INDEXES} USING (owner, table_name)
"""

COMMENT_STATEMENTS = f"""
SELECT owner, table_name,
       row_number() OVER (PARTITION BY owner, table_name
                          ORDER BY place > 0, column_id NULLS LAST, place) AS ordinal,
       'COMMENT ON ' || subject || ' IS ''' || replace(comments, '''', '''''') || ''';' AS statement
FROM (SELECT owner, table_name, place, column_id, comments,
             'COLUMN ' || table_name || '.' || column_name AS subject
      FROM {_COLUMNS}
      UNION ALL
      SELECT owner, table_name, 0, NULL, comments, 'TABLE ' || table_name FROM {_TABLES})
WHERE comments <> '' AND subject IS NOT NULL
"""

_USER_SEQUENCE_FILTER = (
    "object_type = 'SEQUENCE' AND NOT starts_with(object_name, 'ISEQ')"
)

OBJECT_DEFINITIONS = f"""
SELECT owner,
       row_number() OVER (PARTITION BY owner ORDER BY kind > 0, table_name, kind, object_name) AS ordinal,
       object_type, object_name, text || ';' AS statement
FROM (SELECT owner, 0 AS kind, '' AS table_name, object_type, object_name,
             regexp_replace(ddl, {_RESET_START_REGEX_ARGS}) AS text
      FROM catalog_objects WHERE {_USER_SEQUENCE_FILTER}
      UNION ALL SELECT owner, 1, table_name, 'TABLE', table_name, definition FROM ({TABLE_DEFINITIONS})
      UNION ALL SELECT owner, 2, table_name, object_type, object_name, ddl FROM {_INDEXES})
WHERE text IS NOT NULL AND NOT starts_with(table_name, 'DR$')
"""

SCHEMA_SCRIPT = f"""
WITH ranked AS MATERIALIZED (FROM ({CREATION_ORDER}) WHERE depth IS NOT NULL),
cleaned AS ({CLEAN_DEFINITIONS}),
sequences AS (
    SELECT *, row_number() OVER (ORDER BY object_name) AS turn FROM cleaned WHERE {_USER_SEQUENCE_FILTER}),
entries(owner, place, prompt, statement) AS (
    SELECT owner, [1, turn], 'DROP SEQUENCE ' || object_name, 'DROP SEQUENCE ' || object_name
    FROM sequences
    UNION ALL
    SELECT owner, [2, drop_rank], 'DROP TABLE ' || table_name,
           'DROP TABLE ' || table_name || ' CASCADE CONSTRAINTS'
    FROM ranked
    UNION ALL
    SELECT owner, [3, turn], 'CREATE SEQUENCE ' || object_name, definition FROM sequences
    UNION ALL
    SELECT owner, [4, create_rank, 0], 'CREATE TABLE ' || table_name, definition
    FROM ranked LEFT JOIN ({TABLE_DEFINITIONS}) USING (owner, table_name)
    UNION ALL
    SELECT owner, [4, create_rank, 1, ordinal], NULL, definition
    FROM ranked JOIN ({STANDALONE_INDEXES}) USING (owner, table_name)
    JOIN (SELECT owner, object_name AS index_name, definition FROM cleaned WHERE object_type = 'INDEX')
        USING (owner, index_name)
    UNION ALL
    SELECT owner, [4, create_rank, 2, ordinal], NULL, statement
    FROM ranked JOIN ({COMMENT_STATEMENTS}) USING (owner, table_name))
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY place, step) AS line_no, line
FROM (SELECT owner, place, unnest([1, 2, 3]) AS step,
             unnest(['PROM > ' || prompt, statement, if(statement IS NULL, NULL, '/')]) AS line
      FROM entries
      UNION ALL
      SELECT DISTINCT owner, [0], 0, 'SET TERMOUT ON' FROM catalog_objects)
WHERE line IS NOT NULL
"""
