"""DuckDB reference SQL for the workload queries."""

from keelworks.plans.shared_sql import (
    EVALUATION_TIME,
    grid_steps_sql,
    samples,
    instant_values_sql,
)

_RECENT_FILTER = "last_active_time >= TIMESTAMP '2024-03-01 00:20:00'"


def _percentiles_sql(value_col: str, suffix: str, condition: str = "true") -> str:
    """Build SQL for the nearest-rank p95 and p99 by indexing into the sorted list of values."""
    filter_clause = f"FILTER ({condition} AND {value_col} IS NOT NULL)"
    return ", ".join(
        f"list_sort(list({value_col}) {filter_clause})[({percentile} * count(*) {filter_clause} + 99) // 100]"
        f" AS p{percentile}_{suffix}"
        for percentile in (95, 99)
    )


LATENCY_PERCENTILES = f"""
SELECT inst_id, count(elapsed_time) FILTER ({_RECENT_FILTER}) AS statements,
       {_percentiles_sql("elapsed_time", "time_usecs", _RECENT_FILTER)}
FROM sql_stats GROUP BY inst_id
"""

ROW_PERCENTILES = f"""
SELECT inst_id, ceil(0.95 * nullif(count(*) FILTER ({_RECENT_FILTER}), 0))::BIGINT AS p95_rows,
       ceil(0.99 * nullif(count(*) FILTER ({_RECENT_FILTER}), 0))::BIGINT AS p99_rows,
       {_percentiles_sql("rows_processed", "returned", _RECENT_FILTER)}
FROM sql_stats GROUP BY inst_id
"""

SLIDING_LATENCY_PERCENTILES = f"""
SELECT inst_id, window_end, count(*) AS statements, {_percentiles_sql("elapsed_time", "time_usecs")}
FROM (SELECT inst_id, elapsed_time, last_active_time, {grid_steps_sql("last_active_time", 21)} AS window_end
      FROM sql_stats WHERE elapsed_time IS NOT NULL)
WHERE last_active_time >= window_end - INTERVAL 5 MINUTE AND last_active_time < window_end
GROUP BY inst_id, window_end
"""

TOP_STATEMENTS = """
SELECT inst_id,
       row_number() OVER (PARTITION BY inst_id ORDER BY elapsed_time DESC, sql_id)::INTEGER AS place,
       sql_id, elapsed_time / 1000000 AS elapsed,
       [left(sql_text, n) FOR n IN range(56) IF strlen(left(sql_text, n)) <= 55][-1] AS sql_text
FROM (FROM sql_stats WHERE elapsed_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY inst_id, sql_id
                                 ORDER BY elapsed_time DESC, sql_text NULLS LAST) = 1)
QUALIFY place <= 15
"""

TOP_SEGMENTS = """
SELECT inst_id, scope, segment_type,
       row_number() OVER (PARTITION BY inst_id, scope, segment_type
                          ORDER BY sum(bytes) DESC, segment_name)::INTEGER AS place,
       segment_name, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT 'user' AS scope, * FROM db_segments
      WHERE owner = 'APP' AND segment_type IN ('TABLE', 'TABLE PARTITION', 'CLUSTER')
      UNION ALL
      SELECT 'dba', * FROM db_segments WHERE segment_type IN ('TABLE', 'TABLE PARTITION'))
WHERE bytes IS NOT NULL
GROUP BY inst_id, scope, segment_type, segment_name
QUALIFY place <= 100
"""

PARTITIONED_TABLE_SIZES = """
SELECT inst_id, segment_name, count(*) AS segments, sum(bytes)::BIGINT AS total_bytes
FROM db_segments WHERE segment_type = 'TABLE PARTITION' GROUP BY ALL
"""

NUMBERED_SEGMENTS = """
SELECT ordinal, row_number() OVER (PARTITION BY inst_id ORDER BY ordinal) AS instance_ordinal,
       * EXCLUDE (ordinal)
FROM (SELECT *, row_number() OVER (ORDER BY bytes DESC NULLS FIRST, inst_id, owner, segment_name,
                                            segment_type, partition_name NULLS LAST) AS ordinal
      FROM db_segments)
"""

SYSTEM_METRICS = r"""
WITH numbers AS (FROM system_readings WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?'))
SELECT inst_id, metric, label_name, coalesce(name, '') AS label_value, max(reading) AS value
FROM (SELECT inst_id, 'db_system_value' AS metric, 'name' AS label_name, name,
             try_cast(value AS DOUBLE) AS reading
      FROM numbers
      WHERE view_name = 'parameter' AND name IN ('cpu_count', 'sga_max_size', 'pga_aggregate_limit')
      UNION ALL
      SELECT inst_id, 'cache_hit_ratio_value', 'cache_hit_type', name, try_cast(value AS DOUBLE)
      FROM numbers
      WHERE view_name = 'sysmetric' AND group_id = 2 AND metric_id IN (2000, 2050, 2110, 2112)
      UNION ALL
      SELECT inst_id, 'db_platform_value', 'platform_name', name, 1
      FROM system_readings WHERE view_name = 'database')
GROUP BY ALL
"""

EXPORTED_SAMPLES = f"""
SELECT metric, inst_id, coalesce(label_name, '') AS label_name,
       coalesce(label_value, '') AS label_value, coalesce(sql_text, '') AS sql_text,
       {EVALUATION_TIME} AS ts, value::DOUBLE AS value
FROM (SELECT 'slow_queries_' || name AS metric, inst_id, value
      FROM ({LATENCY_PERCENTILES}) UNPIVOT (value FOR name IN (p95_time_usecs, p99_time_usecs))
      UNION ALL BY NAME
      SELECT 'big_queries_' || name AS metric, inst_id, value
      FROM ({ROW_PERCENTILES}) UNPIVOT (value FOR name IN (p95_rows, p99_rows))
      UNION ALL BY NAME
      SELECT 'size_' || scope || '_segments_top100_' || replace(lower(segment_type), ' ', '_')
                 || '_bytes' AS metric,
             inst_id, 'segment_name' AS label_name, segment_name AS label_value, total_bytes AS value
      FROM ({TOP_SEGMENTS})
      UNION ALL BY NAME
      SELECT 'top_sql_elapsed' AS metric, inst_id, 'sql_id' AS label_name, sql_id AS label_value,
             sql_text, elapsed AS value
      FROM ({TOP_STATEMENTS})
      UNION ALL BY NAME
      FROM ({SYSTEM_METRICS}))
"""

HEALTH_REPORT = f"""
SELECT * FROM (SELECT inst_id FROM sql_stats UNION SELECT inst_id FROM db_segments
               UNION SELECT inst_id FROM system_readings UNION SELECT inst_id FROM metric_samples)
LEFT JOIN (SELECT inst_id, p95_time_usecs FROM ({LATENCY_PERCENTILES})) USING (inst_id)
LEFT JOIN (SELECT inst_id, sum(bytes)::BIGINT AS total_bytes FROM db_segments GROUP BY 1) USING (inst_id)
LEFT JOIN (SELECT inst_id, min(value) AS lowest_cache_ratio FROM ({SYSTEM_METRICS})
           WHERE metric = 'cache_hit_ratio_value' GROUP BY 1) USING (inst_id)
LEFT JOIN (SELECT inst_id, sum(value) AS queue_depth
           FROM {instant_values_sql(samples("metric = 'remained_msgs'"), EVALUATION_TIME)} GROUP BY 1) USING (inst_id)
"""
