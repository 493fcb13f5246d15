"""Point-in-time filtering of captures against a URL blocklist.

The blocklist is a timestamped change log. Each change has a ``pattern`` (a host with an optional path, which
also matches subdomains and subpaths) and an ``action``: ``block``, ``allow`` or ``remove`` the entry. The log is
converted to validity intervals, and an as-of join finds the entries that matched a capture at its fetch time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    substring_index,
    trim,
)

from keelworks.functions.clock import floor_timestamp, timestamp_literal, to_micros
from keelworks.llm.addresses import (
    build_url_key,
    build_ancestor_keys,
    host_labels,
    path_segments,
)
from keelworks.llm.corpus import quoted_columns
from keelworks.operators.keyed import aggregate_by_key
from keelworks.scratch import materialize

# In ascending precedence, to break ties between changes with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_BITS_PER_SCALE = 4
_VERDICT_COLUMNS = ["entry", "action", "valid_from", "valid_to"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log of ``pattern``, ``action`` and ``effective_at`` into entries with validity intervals.

    Returns ``entry`` (the canonical pattern), ``action``, ``valid_from`` and the exclusive ``valid_to``, which is
    null for active entries. Changes missing a host, a known action or a timestamp are ignored, and the rest are
    deduplicated. The window is partitioned by day to spread frequently changed patterns across tasks.
    """
    pattern = col("pattern")
    action = lower(trim("action"))
    valid_df = changes.filter(
        action.isin(*ACTIONS)
        & isnotnull("effective_at")
        & (size(host_labels(pattern)) > 0)
    )
    canonical_df = valid_df.select(
        build_url_key(host_labels(pattern), path_segments(pattern)).alias("entry"),
        array_position(lit(list(ACTIONS)), action).cast("int").alias("strength"),
        col("effective_at").alias("valid_from"),
    )
    deduplicated_df = (
        canonical_df.groupBy("entry", "valid_from")
        .agg(element_at(lit(list(ACTIONS)), F.max("strength")).alias("action"))
        .withColumn("day", floor_timestamp("valid_from", timedelta(days=1)))
    )
    first_of_next_day = lead(F.min("valid_from")).over(
        Window.partitionBy("entry").orderBy("day")
    )
    daily_df = deduplicated_df.groupBy("entry", "day").agg(
        first_of_next_day.alias("first_of_next_day")
    )
    next_in_day = lead("valid_from").over(
        Window.partitionBy("entry", "day").orderBy("valid_from")
    )
    intervals_df = deduplicated_df.join(daily_df, ["entry", "day"]).withColumn(
        "valid_to", coalesce(next_in_day, "first_of_next_day")
    )
    return intervals_df.filter("action != 'remove'").select(*_VERDICT_COLUMNS)


def screen_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each ``url`` against the blocklist as of ``fetched_at``. Both inputs use ``timestamp_ntz`` timestamps.

    Adds ``blocked`` and the best-matching ``entry`` with its ``action``, ``valid_from`` and ``valid_to``. Among
    the entries active at that time, the longest host takes precedence, then the longest path.

    All rows are preserved, including duplicates. A row with a null or unparseable URL or timestamp matches no
    entry and is not blocked, and an empty blocklist blocks nothing. URLs are matched without truncation. Other
    columns are preserved, except that the added columns overwrite any with the same name.
    """
    entries = materialize(
        build_validity_intervals(changes).withColumn("scale", _interval_scale())
    )
    capture_key = struct("url", "fetched_at").alias("capture")
    matches = _join_as_of(
        _explode_lookup_keys(captures.select(capture_key).distinct(), entries), entries
    )
    best_match = F.max(struct(*_specificity(), *_VERDICT_COLUMNS)).alias("deciding")
    verdicts = aggregate_by_key(matches, ["capture"], best_match)

    base_df = captures.drop("blocked", *_VERDICT_COLUMNS)
    joined_df = base_df.select(
        capture_key, struct(*quoted_columns(base_df)).alias("row")
    ).join(verdicts, "capture", "left")
    blocked = col("deciding.action").eqNullSafe("block").alias("blocked")
    return joined_df.select(
        "row.*",
        blocked,
        *[col("deciding")[name].alias(name) for name in _VERDICT_COLUMNS]
    )


def _explode_lookup_keys(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each capture into every ``entry`` key that could match it, up to the blocklist's maximum depth."""
    max_labels, max_depth = (
        lit(value or 0) for value in entries.agg(*map(F.max, _specificity())).first()
    )
    url = col("capture.url")
    parsed_df = captures.withColumns(
        {"labels": host_labels(url), "segments": path_segments(url, max_depth)}
    )
    keys = build_ancestor_keys(col("labels"), col("segments"), max_labels)
    return parsed_df.select("capture", explode(keys).alias("entry"))


def _join_as_of(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Run the as-of join as two equi-joins, so that adaptive query execution can split skewed keys.

    Each interval is assigned to the one or two time buckets it overlaps at its own scale, and a capture probes
    its bucket at every scale the entry uses. A bucket holds at most 18 intervals per entry, which bounds the
    join fan-out regardless of the length of the entry's history.
    """
    fetched_at = col("capture.fetched_at")
    scales = aggregate_by_key(entries, ["entry"], collect_set("scale").alias("scales"))
    bucketed_probes = (
        probes.join(scales, "entry")
        .withColumn("scale", explode("scales"))
        .withColumn("cell", _time_bucket(fetched_at))
    )
    bucketed_entries = entries.withColumn(
        "cell",
        explode(
            sequence(_time_bucket(col("valid_from")), _time_bucket(_interval_end()))
        ),
    )
    joined_df = bucketed_probes.join(bucketed_entries, ["entry", "scale", "cell"])
    return joined_df.filter(
        (col("valid_from") <= fetched_at)
        & (isnull("valid_to") | (fetched_at < col("valid_to")))
    )


def _interval_end() -> Column:
    return coalesce("valid_to", timestamp_literal(datetime.max))


def _interval_scale() -> Column:
    """Return the bit length of the interval's duration in microseconds, rounded up to whole hex digits."""
    return (
        length(F.hex(to_micros(_interval_end()) - to_micros("valid_from")))
        * _BITS_PER_SCALE
    )


def _time_bucket(timestamp: Column) -> Column:
    return call_function("shiftright", to_micros(timestamp), col("scale"))


def _specificity() -> list[Column]:
    """Return the number of host labels and the number of path segments in an entry."""
    host = substring_index("entry", "/", 1)
    return [
        size(split(host, r"\.")).alias("labels"),
        regexp_count("entry", lit("/")).alias("depth"),
    ]
