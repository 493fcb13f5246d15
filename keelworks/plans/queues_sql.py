"""DuckDB reference SQL for the time-series and dashboard queries."""

from keelworks.plans.shared_sql import (
    LABELED_SAMPLES,
    EVALUATION_TIME,
    SERIES_KEY,
    grid_steps_sql,
    samples,
    instant_values_sql,
)

_LABELS = "inst_id, queue_name, subscriber_name, other_label"
_SERIES_WINDOW = f"(PARTITION BY {SERIES_KEY} ORDER BY ts)"
_COUNTER_FILTER = "metric IN ('enqueued_msgs', 'dequeued_msgs')"
_QUEUE_METRIC_FILTER = (
    f"({_COUNTER_FILTER} OR metric IN ('remained_msgs', 'message_latency_1'))"
)
_ON_TIME_FILTER = "received_at <= ts + INTERVAL 10 SECOND"
_DASHBOARD_RANGE_FILTER = (
    f"step_ts BETWEEN TIMESTAMP '2024-03-01 00:10:00' AND {EVALUATION_TIME}"
)
_RATE_SUMS = """sum(rate) FILTER (metric = 'enqueued_msgs') AS enqueue_rate,
       sum(rate) FILTER (metric = 'dequeued_msgs') AS dequeue_rate"""
_DRAIN_RATIO = "dequeue_rate / nullif(enqueue_rate, 0) AS drain_ratio"


def _status_and_color_sql(value_col: str) -> str:
    return f"""CASE WHEN {value_col} BETWEEN 1 AND 9999999 THEN 'ACTIVE' WHEN {value_col} = 0 THEN 'INACTIVE'
                    WHEN {value_col} IS NULL THEN 'N/A' END AS status,
               if({value_col} >= 80, 'red', 'green') AS color"""


def _rates_sql(counter_samples: str, step_expr: str = grid_steps_sql("ts", 12)) -> str:
    """Build SQL that computes counter rates from each window's list of samples, with times in microseconds."""
    return f"""(
    SELECT {SERIES_KEY}, step_ts,
           increase * (covered + end_gap + if(increase > 0 AND seen[1] >= 0,
               least(start_gap, covered * seen[1] / increase), start_gap)) / covered / 180 AS rate
    FROM (SELECT *, len(seen) - 1 AS gaps,
                 list_sum([if(seen[i + 1] < seen[i], seen[i + 1], seen[i + 1] - seen[i])
                           FOR i IN range(1, len(seen))]) AS increase,
                 if(10 * gaps * leading_gap >= 11 * covered, covered / gaps / 2, leading_gap) AS start_gap,
                 if(10 * gaps * trailing_gap >= 11 * covered, covered / gaps / 2, trailing_gap) AS end_gap
          FROM (SELECT {SERIES_KEY}, step_ts, list(value ORDER BY ts) AS seen,
                       epoch_us(max(ts)) - epoch_us(min(ts)) AS covered,
                       epoch_us(min(ts)) - epoch_us(step_ts) + 180000000 AS leading_gap,
                       epoch_us(step_ts) - epoch_us(max(ts)) AS trailing_gap
                FROM (SELECT *, {step_expr} AS step_ts FROM {counter_samples})
                WHERE ts > step_ts - INTERVAL 180 SECOND AND ts <= step_ts
                GROUP BY {SERIES_KEY}, step_ts HAVING count(*) >= 2)))"""


def _overview_sql(condition: str, eval_time: str) -> str:
    return f"""
    SELECT queue_name, sum(value) FILTER (metric = 'remained_msgs') AS queue_depth,
           sum(value) FILTER (metric = 'message_latency_1') AS message_latency, {_RATE_SUMS},
           sum(value) FILTER (metric = 'enqueued_msgs') AS enqueued_messages,
           sum(value) FILTER (metric = 'dequeued_msgs') AS dequeued_messages, {_DRAIN_RATIO}
    FROM (FROM {instant_values_sql(samples(f"{condition} AND {_QUEUE_METRIC_FILTER}"), eval_time)}
          UNION ALL BY NAME FROM {_rates_sql(samples(f"{condition} AND {_COUNTER_FILTER}"), eval_time)})
    GROUP BY queue_name"""


SELECTED_SERIES = f"""
SELECT {SERIES_KEY}, ts, value FROM {LABELED_SAMPLES}
WHERE metric = 'remained_msgs' AND other_label = ''
  AND regexp_full_match(queue_name, '(ORDER|BILLING)_[A-Z0-9_]+')
  AND regexp_full_match(subscriber_name, '(SUB_[0-9]+)?')
"""

INSTANT_VALUES = f"SELECT * FROM {instant_values_sql(samples(), EVALUATION_TIME)}"

GRID_VALUES = f"""
SELECT {SERIES_KEY}, step_ts, arg_max(value, ts) AS value
FROM (SELECT *, {grid_steps_sql("ts", 20)} AS step_ts FROM {samples()})
WHERE ts > step_ts - INTERVAL 5 MINUTE AND ts <= step_ts GROUP BY ALL
"""

COUNTER_RATES = f"SELECT * FROM {_rates_sql(samples(_COUNTER_FILTER))}"

INSTANCE_RATES = (
    f"SELECT inst_id, step_ts, {_RATE_SUMS} FROM ({COUNTER_RATES}) GROUP BY ALL"
)

DRAIN_RATIOS = f"""
SELECT queue_name, step_ts, {_RATE_SUMS}, {_DRAIN_RATIO} FROM ({COUNTER_RATES})
GROUP BY queue_name, step_ts HAVING count(DISTINCT metric) = 2
"""

QUEUE_TOTALS = f"""
SELECT metric, queue_name, step_ts, sum(value) AS total, count(*) AS series_count
FROM ({GRID_VALUES}) WHERE {_QUEUE_METRIC_FILTER} GROUP BY ALL
"""

QUEUE_OVERVIEW = _overview_sql("true", EVALUATION_TIME)

LATEST_QUEUE_OVERVIEW = _overview_sql(
    _ON_TIME_FILTER, f"(SELECT max(ts) FROM {samples(_ON_TIME_FILTER)})"
)

SUMMARY_PANELS = f"""
SELECT *, {_status_and_color_sql("total_queues")}
FROM (SELECT DISTINCT inst_id FROM metric_samples) LEFT JOIN (
    SELECT inst_id, sum(value) FILTER (metric = 'total_queues') AS total_queues,
           sum(value) FILTER (metric = 'total_subscribers') AS total_subscribers,
           sum(value) FILTER (metric = 'enqueued_msgs') AS enqueued_msgs,
           sum(value) FILTER (metric = 'dequeued_msgs') AS dequeued_msgs
    FROM (FROM ({GRID_VALUES}) WHERE {_DASHBOARD_RANGE_FILTER}
          QUALIFY step_ts = max(step_ts) OVER (PARTITION BY inst_id, metric))
    GROUP BY inst_id) USING (inst_id)
"""

SUBSCRIBER_PANELS = f"""
SELECT {_LABELS}, step_ts, max(value) FILTER (metric = 'enqueued_msgs') AS enqueued_msgs,
       max(value) FILTER (metric = 'dequeued_msgs') AS dequeued_msgs,
       max(value) FILTER (metric = 'remained_msgs') AS remained_msgs, {_RATE_SUMS}
FROM ({GRID_VALUES}) LEFT JOIN ({COUNTER_RATES}) USING ({SERIES_KEY}, step_ts)
WHERE {_DASHBOARD_RANGE_FILTER} AND ({_COUNTER_FILTER} OR metric = 'remained_msgs') GROUP BY ALL
"""

SELECTOR_OPTIONS = """
WITH enqueued AS (FROM metric_samples WHERE metric = 'enqueued_msgs')
SELECT DISTINCT * FROM (
    SELECT 'subscriber' AS selector, inst_id, queue_name, subscriber_name AS label_value
    FROM enqueued WHERE queue_name <> ''
    UNION ALL SELECT 'queue', inst_id, NULL, queue_name FROM enqueued
    UNION ALL SELECT 'instance', NULL, NULL, inst_id::VARCHAR FROM enqueued
    UNION ALL SELECT 'asm', NULL, NULL, regexp_extract(other_label, '(?s)^name=(.*)', 1)
    FROM metric_samples WHERE metric = 'asm_diskgroup_free'
    UNION ALL SELECT 'wait_class', NULL, NULL, regexp_extract(other_label, '(?s)^wait_class=(.*)', 1)
    FROM metric_samples WHERE metric = 'wait_class_total_waits')
WHERE label_value <> ''
"""

STATUS_PERIODS = f"""
SELECT {_LABELS}, min(ts) AS first_ts, max(ts) AS last_ts, status, color, count(*) AS samples
FROM (SELECT *, row_number() OVER {_SERIES_WINDOW}
                - row_number() OVER (PARTITION BY {SERIES_KEY}, status, color ORDER BY ts) AS island
      FROM (SELECT *, {_status_and_color_sql("value")} FROM {samples("metric = 'total_queues'")}))
GROUP BY {_LABELS}, status, color, island
"""

COUNTER_TOTALS = f"""
SELECT metric, queue_name, count(DISTINCT ({_LABELS})) AS series_count,
       coalesce(sum(if(value < earlier, value, value - earlier)), 0) AS increase,
       count(*) FILTER (value < earlier) AS resets
FROM (SELECT *, lag(value) OVER {_SERIES_WINDOW} AS earlier FROM {samples(_COUNTER_FILTER)})
GROUP BY metric, queue_name
"""

SCRAPE_GAPS = f"""
SELECT {SERIES_KEY}, gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(gap_start)) / 1000000 AS gap_seconds, gap_seconds > 300 AS went_stale
FROM (SELECT *, lag(ts) OVER {_SERIES_WINDOW} AS gap_start FROM {samples()})
WHERE gap_seconds > 25
"""

FIVE_MINUTE_ROLLUP = f"""
SELECT {SERIES_KEY}, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS latest_value
FROM {samples()} GROUP BY ALL
"""

DEPTH_FORECAST = f"""
SELECT {_LABELS}, count(*) AS samples, regr_slope(value, elapsed) AS slope,
       greatest(regr_intercept(value, elapsed) + 900 * slope, 0) AS predicted_depth
FROM (SELECT *, (epoch_us(ts) - epoch_us({EVALUATION_TIME})) / 1000000 AS elapsed
      FROM {samples("metric = 'remained_msgs'")})
WHERE elapsed > -900 AND elapsed <= 0 GROUP BY {_LABELS} HAVING count(*) >= 2
"""

INTERVAL_SAMPLES = f"""
SELECT {SERIES_KEY}, time_bucket(INTERVAL 15 SECOND, ts) AS interval_start, max(ts) AS ts,
       arg_max(value, ts) AS value
FROM {samples(_ON_TIME_FILTER)} GROUP BY {SERIES_KEY}, interval_start
"""

LATEST_VALUES = f"""
SELECT *, {_status_and_color_sql("value")}
FROM (SELECT DISTINCT {SERIES_KEY} FROM {LABELED_SAMPLES})
LEFT JOIN (SELECT {SERIES_KEY}, max(ts) AS ts, arg_max(value, ts) AS value FROM {samples()} GROUP BY ALL)
USING ({SERIES_KEY})
"""

ON_TIME_QUEUE_RATES = f"""
SELECT metric, queue_name, step_ts, sum(rate) AS rate
FROM {_rates_sql(samples(f"{_ON_TIME_FILTER} AND {_COUNTER_FILTER}"))} GROUP BY ALL
"""

BACKLOG_EPISODES = f"""
SELECT {_LABELS}, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples, max(value) AS peak_depth
FROM (SELECT *, count(*) FILTER (value < 80 OR ts >= earlier + INTERVAL 5 MINUTE) OVER {_SERIES_WINDOW}
                    AS episode
      FROM (SELECT *, lag(ts) OVER {_SERIES_WINDOW} AS earlier
            FROM {samples(f"{_ON_TIME_FILTER} AND metric = 'remained_msgs'")}))
WHERE value >= 80 GROUP BY {_LABELS}, episode
"""

SCRAPE_HEALTH = f"""
SELECT inst_id, time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, count(*) AS received,
       count(*) FILTER (NOT {_ON_TIME_FILTER}) AS late,
       count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS unusable
FROM metric_samples GROUP BY ALL
"""

SELECTED_DASHBOARDS = f"""
WITH selections(selection_no, instances, queues, subscribers) AS (
    VALUES (1, '1', 'ORDER_EVENTS', '(SUB_)?0'), (2, '[0-9]+', '(ORDER|BILLING)_[A-Z0-9_]+', '(SUB_[0-9]+)?')),
points AS MATERIALIZED (
    SELECT * FROM (SELECT {SERIES_KEY}, step_ts, value FROM ({GRID_VALUES})
                   UNION ALL
                   SELECT replace(metric, 'd_msgs', '_rate'), {_LABELS}, step_ts, rate FROM ({COUNTER_RATES}))
    JOIN selections ON regexp_full_match(inst_id::VARCHAR, instances) WHERE {_DASHBOARD_RANGE_FILTER})
SELECT selection_no, metric AS panel, {_LABELS}, step_ts, value FROM points
WHERE metric IN ('enqueued_msgs', 'dequeued_msgs', 'remained_msgs', 'enqueue_rate', 'dequeue_rate')
  AND regexp_full_match(queue_name, queues) AND regexp_full_match(subscriber_name, subscribers)
UNION ALL
SELECT selection_no, metric, {_LABELS}, max(step_ts), arg_max(value, step_ts) FROM points
WHERE metric IN ('total_queues', 'total_subscribers') GROUP BY ALL
UNION ALL
SELECT selection_no, 'overall_' || metric, NULL, NULL, NULL, NULL, step_ts, sum(value) FROM points
WHERE metric IN ('enqueued_msgs', 'dequeued_msgs', 'enqueue_rate', 'dequeue_rate')
GROUP BY selection_no, metric, step_ts
QUALIFY metric LIKE '%rate' OR step_ts = max(step_ts) OVER (PARTITION BY selection_no, metric)
"""
