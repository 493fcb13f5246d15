"""Per-schema foreign-key graph: edges, paths, cycles, transitive closure and creation order.

Every join key includes both owner and table, never owner alone, so a large schema is distributed
across the cluster. Loops materialize each iteration to shared storage and collect only a row count.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from keelworks.operators.keyed import with_join_hint, aggregate_by_key
from keelworks.operators.numbering import add_row_numbers
from keelworks.operators.relational import exclude_by_pattern
from keelworks.scratch import materialize, materialize_with_count

MAX_DEPTH = 100
# Internal tables generated by text indexes.
GENERATED_TABLE_PATTERNS = ["DR$%"]
CREATION_ORDER = ("depth", "parent", "table_name")

_LEVELS_PER_PASS = 4
_LEVELS_PER_PRUNE = 4

_NEXT_LEVEL_EXPRS = ("owner", "child AS table_name", "parent", "depth + 1 AS depth")
_EXTENDED_PATH_EXPR = "array_append(path, child) AS path"
_NOT_VISITED_FILTER = "NOT array_contains(path, child)"


def objects_of_type(
    objects: DataFrame, object_type: str, name_alias: str, *extra_cols: str
) -> DataFrame:
    """Return ``owner``, the aliased name and ``extra_cols`` for catalog objects of the given type."""
    filtered = objects.filter(col("object_type") == object_type)
    return filtered.select("owner", col("object_name").alias(name_alias), *extra_cols)


def user_tables(objects: DataFrame) -> DataFrame:
    """Return ``owner`` and ``table_name`` for all tables except system-generated ones."""
    tables = objects_of_type(objects, "TABLE", "table_name")
    return exclude_by_pattern(tables, "table_name", GENERATED_TABLE_PATTERNS)


def resolve_foreign_keys(constraints: DataFrame) -> DataFrame:
    """Join each foreign key to its referenced key, adding ``parent`` and ``parent_columns``."""
    referenced_keys = constraints.select(
        "owner",
        col("constraint_name").alias("r_constraint_name"),
        col("table_name").alias("parent"),
        col("column_names").alias("parent_columns"),
    )
    return constraints.filter("constraint_type = 'R'").join(
        referenced_keys, ["owner", "r_constraint_name"]
    )


def reference_edges(constraints: DataFrame) -> DataFrame:
    """Return one edge per resolved foreign key: ``owner``, ``constraint_name``, ``child``, ``parent``."""
    child = col("table_name").alias("child")
    return resolve_foreign_keys(constraints).select(
        "owner", "constraint_name", child, "parent"
    )


def root_nodes(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return user tables that have no foreign keys, whether resolved or unresolved."""
    child_tables = (
        constraints.filter("constraint_type = 'R'")
        .select("owner", "table_name")
        .distinct()
    )
    return user_tables(objects).join(child_tables, ["owner", "table_name"], "left_anti")


def traverse_hierarchy(
    roots: DataFrame, edges: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return one row per acyclic path from a root. Parallel edges produce separate paths.

    The columns are ``owner``, ``table_name`` (the last table), ``parent``, ``depth`` and ``path``.
    """
    materialized_edges = materialize(edges.select("owner", "parent", "child"))

    def descend(level: DataFrame) -> DataFrame:
        return (
            _join_child_edges(level, materialized_edges)
            .filter(_NOT_VISITED_FILTER)
            .selectExpr(*_NEXT_LEVEL_EXPRS, _EXTENDED_PATH_EXPR)
        )

    return _all_levels(_root_level(roots), descend, max_depth)


def find_cycles(
    roots: DataFrame, edges: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each traversal step that revisits a table on its path, with the full ``route`` as a string.

    Only edges that can reach a cycle are traversed, which avoids enumerating the other paths.
    """
    pruned_edges = _prune_leaf_edges(edges.select("owner", "parent", "child"))
    back_edges = _join_child_edges(
        traverse_hierarchy(roots, pruned_edges, max_depth - 1), pruned_edges
    ).filter("array_contains(path, child)")
    return back_edges.selectExpr(
        *_NEXT_LEVEL_EXPRS, "concat_ws('>', path, child) AS route"
    )


def transitive_dependents(edges: DataFrame, reach: int | None = None) -> DataFrame:
    """Pair each ``table_name`` with every other table that depends on it and the shortest ``distance``.

    Each iteration doubles the distance covered by appending known paths to those of exactly ``d``
    edges, where ``d`` is the distance covered so far. Paths longer than ``reach`` may be omitted.
    """
    direct_dependents = edges.filter("parent <> child").selectExpr(
        "owner", "parent AS table_name", "child AS dependent", "1 AS distance"
    )
    pair_key = ["owner", "table_name", "dependent"]
    closure, frontier_count = materialize_with_count(direct_dependents.distinct())
    new_paths, covered_distance = closure, 1
    while frontier_count and (reach is None or covered_distance < reach):
        frontier = new_paths.filter(col("distance") == covered_distance).selectExpr(
            "owner", "table_name", "dependent AS via"
        )
        extended_paths = (
            frontier.join(
                closure.withColumnRenamed("table_name", "via"), ["owner", "via"]
            )
            .filter("table_name <> dependent")
            .groupBy(*pair_key)
            .agg((F.min("distance") + covered_distance).alias("distance"))
            .join(closure, pair_key, "left_anti")
        )
        covered_distance *= 2
        new_paths, frontier_count = materialize_with_count(
            extended_paths, col("distance") == covered_distance
        )
        closure = closure.union(new_paths)
    return closure


def max_depth_per_table(
    roots: DataFrame, edges: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each reachable table with its maximum ``depth`` and the minimum ``parent`` at that depth.

    A path can only revisit tables in its current cycle, so only those are tracked. Paths with the same
    tracked state are deduplicated, which prevents path explosion on chained diamond dependencies.
    """
    distinct_edges = materialize(
        edges.filter("parent <> child").select("owner", "parent", "child").distinct()
    )
    flagged_edges = with_join_hint(
        *materialize_with_count(_flag_cycle_edges(distinct_edges, max_depth))
    )
    visited_expr = (
        "IF(on_cycle, sort_array(array_append(path, child)), array(child)) AS path"
    )

    def descend(level: DataFrame) -> DataFrame:
        distinct_paths = level.drop("parent").distinct()
        return (
            _join_child_edges(distinct_paths, flagged_edges)
            .filter(_NOT_VISITED_FILTER)
            .selectExpr(*_NEXT_LEVEL_EXPRS, visited_expr)
        )

    levels = _all_levels(_root_level(roots), descend, max_depth)
    return levels.groupBy("owner", "table_name").agg(
        min_by("parent", struct(-col("depth"), "parent")).alias("parent"),
        F.max("depth").alias("depth"),
    )


def dependency_order(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Rank each owner's tables by ``create_rank`` (parents first) and ``drop_rank`` (children first).

    User tables unreachable from any root, such as those in an isolated cycle, have null ranks.
    """
    table_depths = max_depth_per_table(
        root_nodes(objects, constraints), reference_edges(constraints)
    )
    ranked = add_row_numbers(table_depths, CREATION_ORDER, ["owner"], "create_rank")
    table_counts = aggregate_by_key(ranked, ["owner"], count("*").alias("tables"))
    return (
        ranked.join(table_counts, "owner")
        .selectExpr(*ranked.columns, "tables + 1 - create_rank AS drop_rank")
        .join(user_tables(objects).distinct(), ["owner", "table_name"], "full")
    )


def _root_level(roots: DataFrame) -> DataFrame:
    return roots.selectExpr(
        "owner",
        "table_name",
        "string(NULL) AS parent",
        "1 AS depth",
        "array(table_name) AS path",
    )


def _join_child_edges(level: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = level.drop("parent").withColumnRenamed("table_name", "parent")
    return frontier.join(edges, ["owner", "parent"])


def _all_levels(
    level: DataFrame, descend: Callable[[DataFrame], DataFrame], max_depth: int
) -> DataFrame:
    """Union the root level with all levels below it, materializing several levels per job."""
    batches, pending_levels, depth = [], [level], 1
    while True:
        for depth in range(depth + 1, min(depth + _LEVELS_PER_PASS, max_depth) + 1):
            level = descend(level)
            pending_levels.append(level)
        is_frontier = col("depth") == depth
        batch, frontier_count = materialize_with_count(
            reduce(DataFrame.unionByName, pending_levels), is_frontier
        )
        batches.append(batch)
        if not frontier_count or depth >= max_depth:
            return reduce(DataFrame.union, batches)
        level = batch.filter(is_frontier)
        pending_levels = []


def _prune_leaf_edges(edges: DataFrame) -> DataFrame:
    """Repeatedly remove edges into leaf (unreferenced) tables until no such edges remain."""
    edges, edge_count = materialize_with_count(edges)
    while edge_count:
        previous_count = edge_count
        edges, edge_count = materialize_with_count(
            _filter_extendable_edges(edges, "child", "parent")
        )
        if edge_count == previous_count:
            break
    return edges


def _flag_cycle_edges(edges: DataFrame, max_depth: int) -> DataFrame:
    """Add ``on_cycle``, which is true when a path leads from the child back to the parent.

    A cycle edge can be extended indefinitely in both directions. Pruning edges near a leaf or a
    root first means the transitive closure is only computed on a small subgraph.
    """
    core_edges = _filter_extendable_edges(
        materialize(_filter_extendable_edges(edges, "child", "parent")),
        "parent",
        "child",
    )
    return_paths = transitive_dependents(core_edges, reach=max_depth).selectExpr(
        "owner", "dependent AS parent", "table_name AS child", "true AS on_cycle"
    )
    return edges.join(return_paths, ["owner", "parent", "child"], "left")


def _filter_extendable_edges(edges: DataFrame, end: str, start: str) -> DataFrame:
    """Keep edges that can be extended from their ``end`` by ``_LEVELS_PER_PRUNE`` more edges."""
    extendable = edges
    for _ in range(_LEVELS_PER_PRUNE):
        extendable = edges.join(
            extendable.select("owner", col(start).alias(end)),
            ["owner", end],
            "left_semi",
        )
    return extendable
