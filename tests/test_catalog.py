from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from keelworks.jobs.schema_export import export_definitions, export_script
from keelworks.layouts import CATALOG_CONSTRAINTS, CATALOG_OBJECTS
from keelworks.operators import dependencies
from keelworks.operators.dependencies import (
    max_depth_per_table,
    dependency_order,
    find_cycles,
    transitive_dependents,
    traverse_hierarchy,
)
from tests.support import create_df, collect_sorted_rows

HIERARCHY_COLUMNS = ("table_name", "depth", "parent")


def create_graph_dfs(spark, edges, roots=("root",), owner="APP"):
    return (
        create_df(
            spark, [(owner, name) for name in roots], "owner string, table_name string"
        ),
        create_df(
            spark,
            [(owner, *edge) for edge in edges],
            "owner string, parent string, child string",
        ),
    )


def iter_paths(edges, path=("root",)):
    yield path
    for parent, child in edges:
        if parent == path[-1] and child not in path:
            yield from iter_paths(edges, (*path, child))


@pytest.fixture
def catalog(spark):
    columns = [
        {"column_id": 1, "column_name": "ID", "data_type": "NUMBER", "nullable": False}
    ]
    objects = [
        (1, "APP", "TABLE", "PARENT", None, None, "it's first", columns),
        (2, "APP", "TABLE", "CHILD", None, None, None, columns),
        (
            3,
            "APP",
            "INDEX",
            "IX",
            "CHILD",
            "NORMAL",
            None,
            None,
            '\nCREATE INDEX "IX" ',
        ),
        (
            4,
            "APP",
            "INDEX",
            "PK",
            "PARENT",
            "NORMAL",
            None,
            None,
            "CREATE UNIQUE INDEX PK",
        ),
        (
            5,
            "APP",
            "SEQUENCE",
            "SEQ",
            None,
            None,
            None,
            None,
            "CREATE SEQUENCE SEQ START WITH 41",
        ),
    ]
    constraints = [
        ("APP", "PK", "P", "PARENT", None, ["ID"]),
        ("APP", "FK", "R", "CHILD", "PK", ["ID"]),
    ]
    return create_df(spark, objects, CATALOG_OBJECTS), create_df(
        spark, constraints, CATALOG_CONSTRAINTS
    )


def test_traversal_and_cycle_detection_stop_at_max_depth(spark):
    chain = ["root", *"abcdefg"]
    roots_df, edges_df = create_graph_dfs(
        spark, [*pairwise(chain), ("d", "a"), ("e", "a")]
    )
    assert collect_sorted_rows(
        traverse_hierarchy(roots_df, edges_df, max_depth=6), "depth", "table_name"
    ) == list(enumerate(chain[:6], 1))
    assert collect_sorted_rows(
        find_cycles(roots_df, edges_df, max_depth=6), "depth", "route"
    ) == [(6, "root>a>b>c>d>a")]


def test_cycle_detection_avoids_path_explosion_on_duplicate_edges(spark):
    chain = [*pairwise(["root", *(f"t{n}" for n in range(59))])] * 2
    assert find_cycles(*create_graph_dfs(spark, chain)).count() == 0
    assert (
        collect_sorted_rows(
            find_cycles(*create_graph_dfs(spark, [*chain, ("t0", "t0")])), "route"
        )
        == [("root>t0>t0",)] * 2
    )


def test_dependency_order_deduplicates_tables(catalog):
    objects_df, constraints_df = catalog
    ordered_df = dependency_order(objects_df.union(objects_df), constraints_df)
    assert collect_sorted_rows(
        ordered_df, "table_name", "create_rank", "drop_rank"
    ) == [("CHILD", 2, 1), ("PARENT", 1, 2)]


def test_finds_transitive_dependents_at_any_distance(spark):
    _, cycle_edges_df = create_graph_dfs(
        spark, [(str(n), str((n + 1) % 130)) for n in range(130)]
    )
    expected = sorted(
        (str(a), str(b), (b - a) % 130)
        for a in range(130)
        for b in range(130)
        if a != b
    )
    assert (
        collect_sorted_rows(
            transitive_dependents(cycle_edges_df), "table_name", "dependent", "distance"
        )
        == expected
    )


def test_max_depth_handles_dense_and_small_schemas_in_one_traversal(spark):
    layers = [
        ["root"],
        *([f"t{depth:02d}_{n}" for n in range(10)] for depth in range(2, 14)),
    ]
    edges = [
        (parent, child)
        for parents, children in pairwise(layers)
        for parent in parents
        for child in children
    ]
    expected = [
        (name, depth, parents[0])
        for depth, (parents, children) in enumerate(pairwise(layers), 2)
        for name in children
    ]
    small_graph = create_graph_dfs(spark, [("root", "child")], owner="SMALL")
    with patch.object(
        dependencies, "_all_levels", wraps=dependencies._all_levels
    ) as traversal_spy:
        depths_df = max_depth_per_table(
            *(
                dense_df.union(small_df)
                for dense_df, small_df in zip(
                    create_graph_dfs(spark, edges), small_graph
                )
            )
        )
    assert traversal_spy.call_count == 1
    assert collect_sorted_rows(
        depths_df.filter("owner = 'APP'"), *HIERARCHY_COLUMNS
    ) == [("root", 1, None), *expected]
    assert collect_sorted_rows(
        depths_df.filter("owner = 'SMALL'"), *HIERARCHY_COLUMNS
    ) == [("child", 2, "root"), ("root", 1, None)]


def test_max_depth_on_cyclic_graph_matches_full_path_enumeration(spark):
    rng = Random(3)
    edges = [("root", "a0"), ("root", "a3"), ("a1", "b2"), ("a4", "b0"), ("b3", "leaf")]
    for cluster in "ab":
        edges += [(f"{cluster}{n}", f"{cluster}{(n + 1) % 6}") for n in range(6)]
        edges += [
            (f"{cluster}{rng.randrange(6)}", f"{cluster}{rng.randrange(6)}")
            for _ in range(14)
        ]
    ranked_paths = sorted(
        iter_paths(set(edges)), key=lambda path: (-len(path), path[-2:])
    )
    expected = {
        path[-1]: (path[-1], len(path), (None, *path)[-2])
        for path in reversed(ranked_paths)
    }
    assert len(expected) > 10
    assert collect_sorted_rows(
        max_depth_per_table(*create_graph_dfs(spark, edges)), *HIERARCHY_COLUMNS
    ) == sorted(expected.values())


def test_export_script_omits_drops_and_prompts_when_disabled(
    catalog, as_if_large, tmp_path
):
    script_df = export_script(
        *catalog, str(tmp_path / "out"), drops=False, prompts=False
    )
    lines = [line for _, line in collect_sorted_rows(script_df, "line_no", "line")]
    files = sorted(tmp_path.glob("out/owner=APP/part-*"))
    assert (
        len(files) > 1
        and "".join(path.read_text() for path in files).splitlines() == lines
    )
    assert lines[0] == "SET TERMOUT ON" and set(lines[2::2]) == {"/"}
    assert lines[1::2] == [
        "CREATE SEQUENCE SEQ START WITH 1",
        "CREATE TABLE APP.PARENT (ID NUMBER NOT NULL, CONSTRAINT PK PRIMARY KEY (ID))",
        "COMMENT ON TABLE PARENT IS 'it''s first';",
        "CREATE TABLE APP.CHILD (ID NUMBER NOT NULL, CONSTRAINT FK FOREIGN KEY (ID) REFERENCES APP.PARENT (ID))",
        "CREATE INDEX IX",
    ]


def test_export_definitions_writes_returned_statements_in_order(catalog, tmp_path):
    statements = collect_sorted_rows(
        export_definitions(*catalog, str(tmp_path / "out")), "ordinal", "statement"
    )
    written_ddl = "".join(
        path.read_text() for path in sorted(tmp_path.glob("out/owner=APP/part-*"))
    )
    assert len(statements) == 4
    assert written_ddl == "".join(f"{statement}\n" for _, statement in statements)
