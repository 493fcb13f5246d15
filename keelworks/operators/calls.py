"""Atomic bulk-insert calls: each row has a ``batch_id`` and a list of records that commit or fail together."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    element_at,
    exists,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
)

from keelworks.functions.columns import first_matching_condition
from keelworks.operators.components import connected_components
from keelworks.operators.constraints import exceeds_byte_limits
from keelworks.operators.keyed import aggregate_by_key
from keelworks.operators.relational import explode_struct_array
from keelworks.scratch import materialize, materialize_with_count
from keelworks.tasks import Batches, map_batches

CHUNK_SIZE = 100

# A pass is slow if it resolves less than this fraction of the contested claims. One slow pass may still let the
# next resolve a hot key, so the parallel passes stop only after several consecutive slow ones.
_MIN_PROGRESS_RATIO = 0.25
_MAX_SLOW_PASSES = 2


def get_latest_changes(calls: DataFrame, list_column: str = "headers") -> DataFrame:
    """Return the latest element for each non-null ``id``, ordered by ``batch_id`` and then list position.

    Deduplicates on ids alone and then joins back to the elements, to avoid sorting the payloads.
    """
    ids = calls.select(
        "batch_id", posexplode(col(list_column)["id"]).alias("at", "id")
    ).filter(isnotnull("id"))
    position = struct("batch_id", (col("at") + 1).alias("ordinal"))
    latest_positions = (
        ids.groupBy("id")
        .agg(F.max(position).alias("last"))
        .select("last.*")
        .hint("shuffle_hash")
    )
    elements = explode_struct_array(calls, list_column, "batch_id")
    return elements.join(latest_positions, ["batch_id", "ordinal"], "left_semi").drop(
        "ordinal"
    )


def compute_batch_boundaries(
    calls: DataFrame, list_column: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Split each list into chunks and return their ``chunk_no``, ``first_pos``, ``last_pos`` and ``last_id``."""
    ids = calls.select("batch_id", col(list_column)["id"].alias("ids")).filter(
        size("ids") > 0
    )
    chunk_starts = sequence(lit(1), size("ids"), lit(chunk_size))
    last_pos = least(col("first_pos") + (chunk_size - 1), size("ids"))
    return ids.select("*", posexplode(chunk_starts).alias("at", "first_pos")).select(
        "batch_id",
        (col("at") + 1).cast("bigint").alias("chunk_no"),
        col("first_pos").cast("bigint"),
        last_pos.cast("bigint").alias("last_pos"),
        element_at("ids", last_pos).alias("last_id"),
    )


def compute_call_outcomes(
    calls: DataFrame,
    list_column: str,
    byte_limits: Mapping[str, int],
    stored_ids: DataFrame,
    ids_required: bool = True,
) -> DataFrame:
    """Compute the outcome of each call with a non-null list, as if calls were applied in ``batch_id`` order.

    Returns ``batch_id``, ``submitted`` (the element count), ``ids`` (the non-null ids) and ``outcome``,
    the first match among 'null_key', 'too_long', 'repeated_key', 'stored_key' and 'committed'.
    An id counts as stored if it is in ``stored_ids`` or in an earlier committed call. A failed call
    stores nothing, so it never blocks a later one.
    """
    elements = col(list_column)
    ids = array_compact(elements["id"])
    error_conditions = {
        "null_key": lit(ids_required) & (size(ids) < size(elements)),
        "too_long": exists(
            elements, lambda element: exceeds_byte_limits(element, byte_limits)
        ),
        "repeated_key": size(array_distinct(ids)) < size(ids),
    }
    checked = materialize(
        calls.filter(elements.isNotNull()).select(
            "batch_id",
            size(elements).cast("bigint").alias("submitted"),
            ids.alias("ids"),
            first_matching_condition(error_conditions).alias("fault"),
        )
    )
    claims = checked.filter(isnull("fault")).select(
        "batch_id", explode("ids").alias("id")
    )
    blocked = claims.join(stored_ids.select("id"), "id").select("batch_id").distinct()
    rejected = blocked.union(
        find_conflicting_calls(claims.join(blocked, "batch_id", "left_anti"))
    )
    outcome = coalesce("fault", "conflict", lit("committed")).alias("outcome")
    conflicts = rejected.withColumn("conflict", lit("stored_key"))
    return checked.join(conflicts, "batch_id", "left").select(
        "batch_id", "submitted", "ids", outcome
    )


def find_conflicting_calls(claims: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each call that claims an id already inserted by an earlier successful call.

    Whether the earlier call succeeded can depend on a still earlier one. Parallel passes first reject the calls
    that are certain to fail, which resolves hot keys and retries, and repeat until progress slows. The remaining
    conflicts are split into connected components, and the calls within each are applied sequentially.
    """
    contested, claim_count = materialize_with_count(_find_contested_claims(claims))
    rejected = contested.select("batch_id").limit(0)
    slow_passes = 0
    while claim_count and slow_passes < _MAX_SLOW_PASSES:
        blocked = materialize(_find_blocked_calls(contested).distinct())
        contested, remaining = materialize_with_count(
            _find_contested_claims(contested.join(blocked, "batch_id", "left_anti"))
        )
        slow_passes = (
            slow_passes + 1
            if claim_count - remaining < _MIN_PROGRESS_RATIO * claim_count
            else 0
        )
        rejected = rejected.union(blocked)
        claim_count = remaining
    if not claim_count:
        return rejected
    components = connected_components(contested.select("batch_id", "first_call")).toDF(
        "batch_id", "group"
    )
    return rejected.union(_apply_in_order(contested.join(components, "batch_id")))


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on ids shared by multiple calls, with the earliest of those calls as ``first_call``."""
    id_stats = aggregate_by_key(
        claims, ["id"], F.min("batch_id").alias("first_call"), count("*").alias("n")
    )
    contested = claims.select("batch_id", "id").join(id_stats.filter("n > 1"), "id")
    return contested.select("batch_id", "id", "first_call")


def _find_blocked_calls(contested: DataFrame) -> DataFrame:
    """Return the calls that are certain to fail because an earlier leader claims one of their ids.

    A leader is a call whose contested ids are guaranteed to be stored after it runs. A call with no earlier
    conflicting call is a leader, since it succeeds. So is a call with a single contested id, regardless of
    earlier calls: it either inserts that id or fails because the id is already stored.
    """
    is_leader = bool_and(col("batch_id") == col("first_call")) | (count("*") == 1)
    leaders = aggregate_by_key(
        contested, ["batch_id"], is_leader.alias("leads")
    ).filter("leads")
    leader_by_id = aggregate_by_key(
        contested.join(leaders, "batch_id", "left_semi"),
        ["id"],
        F.min("batch_id").alias("leader"),
    )
    return (
        contested.join(leader_by_id, "id")
        .filter("batch_id > leader")
        .select("batch_id")
    )


def _apply_in_order(claims: DataFrame) -> DataFrame:
    """Apply the calls of each ``group`` sequentially and return those that fail."""

    def find_failed_calls(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        failed_ids = (
            batch_id
            for _, group in groupby(rows, itemgetter(0))
            for batch_id in _iter_failed_calls(group)
        )
        yield pa.record_batch({"batch_id": pa.array(failed_ids, pa.int64())})

    sorted_claims = (
        claims.select("group", "batch_id", "id")
        .repartition("group")
        .sortWithinPartitions("group", "batch_id")
    )
    return map_batches(sorted_claims, find_failed_calls, "batch_id bigint")


def _iter_failed_calls(claims: Iterable[tuple[int, int, int]]) -> Iterator[int]:
    committed_ids = set()
    for batch_id, call_claims in groupby(claims, itemgetter(1)):
        ids = [claimed_id for _, _, claimed_id in call_claims]
        if committed_ids.isdisjoint(ids):
            committed_ids.update(ids)
        else:
            yield batch_id
