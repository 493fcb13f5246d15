"""Tests for URL blocklist and allowlist screening. All URLs and list entries are synthetic."""

from datetime import datetime
from random import Random

from keelworks.llm.url_lists import screen_captures, build_validity_intervals
from tests.llm.support import with_conflicting_columns
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows

CHANGES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz"
CAPTURES_SCHEMA = "id int, url string, fetched_at timestamp_ntz"
SECONDS_PER_DAY = 86_400


def test_validity_intervals_handle_multiple_days_ties_and_invalid_rows(spark):
    changes = [
        ("a.example", "block", at(0)),
        ("a.example", "block", at(0)),
        ("HTTPS://*.A.example./", " Remove", at(10)),
        ("a.example", "remove", at(3 * SECONDS_PER_DAY)),
        ("a.example", "allow", at(3 * SECONDS_PER_DAY)),
        ("a.example", "block", at(9 * SECONDS_PER_DAY)),
        ("a.example", "shrug", at(5)),
        ("a.example", None, at(5)),
        ("a.example", "remove", None),
        (None, "block", at(0)),
        ("/no/host", "block", at(0)),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(
            with_conflicting_columns(create_df(spark, changes, CHANGES_SCHEMA))
        )
    ) == [
        ("a.example", "allow", at(3 * SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY)),
        ("a.example", "block", at(0), at(10)),
        ("a.example", "block", at(9 * SECONDS_PER_DAY), None),
    ]


def test_normalized_urls_match_most_specific_entry(spark):
    entries = {
        "bad.example": "block",
        "bad.example/ok": "allow",
        "x.bad.example": "block",
        "[::1]": "block",
    }
    expected = {
        " HTTP://user:pw@WWW.Bad.Example.:8080/?q=/ok#/ok": "bad.example",
        "bad.example/ok/deeper": "bad.example/ok",
        "//bad.example//./%6fk": "bad.example/ok",
        "https://bad.example/a/b/../../ok": "bad.example/ok",
        "https://bad.example/ok/../secret": "bad.example",
        "https://bad.example/okay/%zz": "bad.example",
        "https://bad.example\\@good.example/": "bad.example",
        "https://x.bad.example/ok": "x.bad.example",
        "http://[::1]:80/": "[::1]",
        f"https://{'a.' * 20_000}bad.example/ok/{'b/' * 50_000}": "bad.example/ok",
        "https://bad.example@good.example/bad.example": None,
        "https://notbad.example/": None,
        "https://bad.example.org/": None,
    }
    changes_df = create_df(
        spark, [(*entry, at(0)) for entry in entries.items()], CHANGES_SCHEMA
    )
    screened_df = screen_captures(
        create_df(
            spark, [(n, url, at(0)) for n, url in enumerate(expected)], CAPTURES_SCHEMA
        ),
        changes_df,
    )
    assert collect_sorted_rows(screened_df, "id", "entry", "blocked") == [
        (n, entry, entries.get(entry) == "block")
        for n, entry in enumerate(expected.values())
    ]


def test_screening_matches_changelog_replay_as_of_fetch_time(spark, as_if_large):
    rng = Random(4)
    patterns = ["hot.example", "hot.example/a", "www.hot.example"]
    change_times = [
        at(rng.choice([1e-6, 1, SECONDS_PER_DAY]) * rng.randint(-300, 300))
        for _ in range(300)
    ]
    change_times += [datetime(1950, 1, 1), datetime(2900, 1, 1)]
    changes = {
        (rng.choice(patterns), time): rng.choice(["block", "allow", "remove", "remove"])
        for time in change_times
    }
    fetch_times = [
        *change_times,
        *(at(rng.uniform(-400, 400) * SECONDS_PER_DAY) for _ in range(200)),
        datetime(1900, 1, 1),
    ]

    def get_expected_match(fetched_at):
        state = {
            pattern: changes[pattern, time]
            for pattern, time in sorted(changes)
            if time <= fetched_at
        }
        return next(
            (
                (p, state[p])
                for p in reversed(patterns)
                if state.get(p, "remove") != "remove"
            ),
            (None, None),
        )

    screened_df = screen_captures(
        create_df(
            spark,
            [
                (n, "https://www.hot.example/a/b", time)
                for n, time in enumerate(fetch_times)
            ],
            CAPTURES_SCHEMA,
        ),
        create_df(
            spark,
            [(pattern, action, time) for (pattern, time), action in changes.items()],
            CHANGES_SCHEMA,
        ),
    )
    assert collect_sorted_rows(screened_df, "id", "entry", "action") == [
        (n, *get_expected_match(time)) for n, time in enumerate(fetch_times)
    ]
    assert not any(
        operator in get_physical_plan(screened_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_preserves_edge_case_captures_and_input_columns(spark):
    rows = [
        (None, "a.example", at(1)),
        (None, "a.example", at(1)),
        (1, None, at(1)),
        (2, "", at(1)),
        (3, "a.example"),
    ]
    captures_df = with_conflicting_columns(
        create_df(spark, rows, f"{CAPTURES_SCHEMA}, blocked string, entry int")
    )
    screened_df = screen_captures(
        captures_df, create_df(spark, [("a.example", "block", at(0))], CHANGES_SCHEMA)
    )
    assert collect_sorted_rows(screened_df, "id", "blocked") == [
        (None, True),
        (None, True),
        (1, False),
        (2, False),
        (3, False),
    ]
    assert set(screened_df.columns) == {
        *captures_df.columns,
        "action",
        "valid_from",
        "valid_to",
    }


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = create_df(spark, [(1, "a.example", at(1))], CAPTURES_SCHEMA)
    changes_df = create_df(spark, [], CHANGES_SCHEMA)
    assert collect_sorted_rows(screen_captures(captures_df, changes_df), "blocked") == [
        (False,)
    ]
    assert screen_captures(captures_df.filter("false"), changes_df).count() == 0
