"""URL canonicalization, so that equivalent URLs match the same list entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    when,
)

# Matches an optional scheme, optional credentials, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//++)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:]*+)[^/?#]*+([^?#]*+)"


def host_labels(url: Column) -> Column:
    """Return the lowercased host labels, dropping empty labels and wildcards."""
    labels = split(lower(_extract_url_part(url, 1)), r"\.")
    return F.filter(labels, lambda label: ~label.isin("", "*"))


def path_segments(url: Column, max_depth: Column | None = None) -> Column:
    """Return the decoded path segments with ``.`` and ``..`` resolved, optionally truncated to ``max_depth``."""

    def build_state(resolved: Column, depth: Column) -> Column:
        return struct(resolved.alias("kept"), depth.alias("size"))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        depth = when(segment == "..", greatest(acc["size"] - 1, lit(0))).otherwise(
            acc["size"] + 1
        )
        resolved = F.slice(
            concat(acc["kept"], array(segment)),
            1,
            depth if max_depth is None else least(depth, max_depth),
        )
        return build_state(resolved, depth)

    segments = F.filter(
        split(_extract_url_part(url, 2), "/"), lambda segment: ~segment.isin("", ".")
    )
    return aggregate(
        segments, build_state(array().cast("array<string>"), lit(0)), resolve_segment
    )["kept"]


def build_url_key(labels: Column, segments: Column) -> Column:
    """Format host labels and path segments as a ``host/segment/segment`` key."""
    return concat_ws("/", array_join(labels, "."), segments)


def build_ancestor_keys(labels: Column, segments: Column, max_labels: Column) -> Column:
    """Return the keys of a URL and its ancestors: each host suffix (up to ``max_labels``) with each path prefix."""

    def build_keys_for_suffix(suffix_size: Column) -> Column:
        suffix = F.slice(labels, -suffix_size, suffix_size)
        depths = sequence(lit(0), size(segments))
        return transform(
            depths, lambda depth: build_url_key(suffix, F.slice(segments, 1, depth))
        )

    max_suffix_size = least(size(labels), max_labels)
    return when(
        max_suffix_size > 0,
        flatten(transform(sequence(lit(1), max_suffix_size), build_keys_for_suffix)),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    """Extract and percent-decode a ``_URL_PATTERN`` group, leaving it encoded if it has malformed escapes.

    As in browsers, surrounding whitespace is ignored and backslashes are treated as slashes.
    """
    normalized_url = replace(
        btrim(coalesce(url, lit("")), lit(" \t\r\n")), lit("\\"), lit("/")
    )
    raw_part = regexp_extract(normalized_url, _URL_PATTERN, group)
    return coalesce(try_url_decode(replace(raw_part, lit("+"), lit("%2B"))), raw_part)
