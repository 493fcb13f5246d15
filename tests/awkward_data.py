"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed markup and corrupt lines.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from keelworks.sources.inputs import INPUT_LAYOUTS
from tests.support import create_arrow_table

NOW = datetime(2024, 3, 1, 0, 25)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 59, 1)
TAGS = ["<p>", "</p>", "<P>", "</P>"]
NOISE_TOKENS = [
    "<p class='x'>",
    "<",
    "p>",
    "</",
    "\n",
    "\r",
    "\u2028",
    "\x85",
    " ",
    '"',
    "\t",
    "_",
    "😀",
]
WORDS = [
    "velmora",
    "DRUSKEL",
    "Mürvéx",
    "İstanbul",
    "ΟΔΟΣ",
    "e\u0301",
    "漢字",
    "𝒳½",
    "x" * 170,
]
FILE_NAMES = [
    *(
        "a.txt",
        "A.txt",
        "_hidden",
        ".dot",
        "with space",
        " padded ",
        "a,b",
        'q"q',
        "50%20+",
        "c:d",
    ),
    *(
        "*",
        "[1]{2}",
        "back\\slash",
        "é😀.txt",
        "packed.gz",
        "..",
        "../up",
        "",
        "n" * 300,
        "nl\nx",
    ),
]
OBJECT_NAMES = [
    "A",
    "B",
    "a",
    "Z9",
    "é",
    "～",
    "😀",
    "",
    "A B",
    "A>B",
    "A_",
    "DR$1",
    "DRX",
    "ISEQ1",
    "x'y",
]


def write_tables(data_dir: Path, seed: int | None) -> str:
    """Write every input table as Parquet, with rows generated from ``seed``, or empty if it is ``None``."""
    tables = {} if seed is None else _generate_tables(Random(seed))
    for name, layout in INPUT_LAYOUTS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), layout),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_malformed_html(rng: Random) -> str | None:
    if rng.random() < 0.05:
        return None
    tags = rng.sample(TAGS, rng.randint(2, 4))
    return "".join(
        rng.choices(tags * 6 + NOISE_TOKENS + WORDS, k=rng.choice([0, 3, 10, 30, 60]))
    )


def _generate_tables(rng: Random) -> dict[str, list]:
    objects, constraints = _generate_catalog(rng)
    tables = {
        "lob_headers": _documents(rng),
        "pages": [(n, None, generate_malformed_html(rng)) for n in range(-5, 40)],
        "lob_files": [(name, _generate_file_content(rng)) for name in FILE_NAMES],
        "lob_manifest": [
            (3 * n - 40, _generate_manifest_line(rng)) for n in range(200)
        ],
        "insert_batches": _generate_calls(rng),
        "staged_rows": _generate_staged_rows(rng),
        "sales_feed": [(2 * n - 9, _generate_sales_line(rng)) for n in range(600)],
        "catalog_objects": objects,
        "catalog_constraints": constraints,
        "sql_stats": _generate_statement_stats(rng),
        "db_segments": _generate_segments(rng),
        "system_readings": _generate_system_readings(rng),
        "metric_samples": _generate_samples(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["sales_feed"].insert(0, (5000, "\ufeff1,2,,2023-02-11,3,4"))
    return tables


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.15):
    return rng.choice(edge_cases) if rng.random() < share else default


def _documents(rng: Random) -> list[tuple]:
    rows = [
        (
            n,
            generate_malformed_html(rng),
            _maybe_edge_case(rng, 7, None),
            _maybe_edge_case(rng, 3, None, -1),
        )
        for n in range(-20, 130)
    ]
    long_common_prefix_html = f"<p>{'é' * 4000}\nx</p><p>{'é' * 4000}yx</p>"
    return [
        *rows,
        (2**60 + 1, long_common_prefix_html, None, None),
        (-(2**63), "<p></p>", None, None),
    ]


def _generate_file_content(rng: Random) -> str:
    return rng.choice(["", "", "\ufeff", "\x00\r\n"]) + (
        generate_malformed_html(rng) or ""
    )


def _generate_csv_field(rng: Random, text: str) -> str:
    quoted = '"' + text.replace('"', '""') + '"'
    well_formed = rng.choice([text, text, f" {text}  ", quoted, f" {quoted} "])
    return _maybe_edge_case(
        rng,
        well_formed,
        f'"{text}',
        f"{quoted}x",
        f"\t{text}",
        f'" {text}"',
        share=0.03,
    )


def _generate_manifest_line(rng: Random) -> str:
    edge_case_ids = ("", "", "", "007", "-1", "9" * 18, "9" * 19, "٣", "1\n")
    raw_id = _maybe_edge_case(rng, str(rng.randint(0, 90)), *edge_case_ids, share=0.4)
    file_name = _maybe_edge_case(rng, rng.choice(FILE_NAMES), "", "absent", "A.TXT")
    fields = [raw_id, file_name, "more"][: rng.choice([1, 2, 2, 2, 3])]
    return ",".join(_generate_csv_field(rng, text) for text in fields)


def _generate_sales_line(rng: Random) -> str:
    def random_number() -> str:
        edge_cases = (
            "",
            "+7",
            "-0.5",
            "2.5",
            "1.005",
            "99999.5",
            "99999999.995",
            "9999999999.49",
            "1e3",
            ".5",
            "5.",
        )
        return _maybe_edge_case(
            rng,
            str(rng.randint(1, 9)),
            *edge_cases,
            "0" * 50 + "1",
            "9" * 50,
            "1." + "4" * 60,
            "1\n",
        )

    edge_case_dates = (
        *(
            "",
            "2023-02-29",
            "2023-2-1",
            "2023-04-01",
            "2023-03-31 23:59:59",
            "2023-02-01 24:00:00",
        ),
        *(
            "2023-02-10",
            "2023-03-15",
            "2023-02-01T00:00:00",
            "0001-01-01",
            "0000-01-01",
            "1582-10-10",
        ),
        *("2023-03-12 02:30:00", "2023-01-01 00:00:60", "2023-01-01\n"),
    )
    date = _maybe_edge_case(
        rng,
        f"2023-0{rng.randint(1, 3)}-1{rng.randint(0, 9)}",
        *edge_case_dates,
        share=0.3,
    )
    note = rng.choice(["", "", "web", "web", "a,b", 'say "hi"', "cr\r", "two\r\nlines"])
    fields = [
        random_number(),
        random_number(),
        note,
        date,
        random_number(),
        random_number(),
        "more\r",
    ]
    fields = _maybe_edge_case(
        rng, fields[: rng.choice([4, 6, 6, 6, 7])], [""], ["", "", "note"], share=0.03
    )
    return ",".join(_generate_csv_field(rng, text) for text in fields)


def _generate_calls(rng: Random) -> list[tuple]:
    def random_header() -> dict | None:
        key = _maybe_edge_case(rng, rng.randint(120, 220), None, share=0.3)
        return _maybe_edge_case(
            rng,
            {"id": key, "text": generate_malformed_html(rng), "text_len": 1},
            None,
            share=0.05,
        )

    def make_record(key: int | None) -> dict:
        item = _maybe_edge_case(
            rng, "ok", "", None, "é" * 50, "é" * 50 + "x", share=0.1
        )
        payload = _maybe_edge_case(rng, None, "x" * 4000, "x" * 4001, share=0.05)
        return {
            "id": key,
            "item1": item,
            "item3": payload,
            "created_at": datetime(1500, 1, 1),
        }

    def random_list(element_factory) -> list | None:
        return _maybe_edge_case(
            rng, [element_factory() for _ in range(rng.randint(0, 4))], None
        )

    def random_record() -> dict | None:
        return _maybe_edge_case(
            rng, make_record(rng.randint(-30, 90)), None, make_record(None), share=0.04
        )

    calls = [
        (2 * n - 10, NOW, random_list(random_header), random_list(random_record))
        for n in range(120)
    ]
    overlapping_calls = [
        (300 + n, NOW, None, [make_record(1000 + n), make_record(1001 + n)])
        for n in range(15)
    ]
    return calls + overlapping_calls


def _generate_staged_rows(rng: Random) -> list[tuple]:
    def random_key() -> int | None:
        return _maybe_edge_case(rng, rng.randint(-5, 70), None)

    def random_payload() -> str | None:
        return _maybe_edge_case(
            rng, "ok", None, "", " ", "x" * 255, "é" * 128, share=0.4
        )

    def make_row(n: int) -> tuple:
        tier = _maybe_edge_case(rng, rng.randint(1, 3), 0, 4)
        return (
            3 * n - 50,
            tier,
            None if tier == 4 else random_key(),
            random_key(),
            _maybe_edge_case(rng, n % 3, None),
            random_payload(),
        )

    return [make_row(n) for n in range(400)]


def _generate_catalog(rng: Random) -> tuple[list[dict], list[tuple]]:
    def random_comment() -> str | None:
        return rng.choice([None, "", " ", "it's", "two\nlines", "%s \\"])

    def random_column() -> dict | None:
        column = {
            "column_id": _maybe_edge_case(rng, rng.randint(1, 3), None),
            "column_name": _maybe_edge_case(rng, rng.choice(OBJECT_NAMES), None),
            "data_type": _maybe_edge_case(rng, "NUMBER", None, ""),
            "nullable": rng.choice([True, False, None]),
            "comments": random_comment(),
        }
        return _maybe_edge_case(rng, column, None, share=0.05)

    ddl_samples = [
        None,
        "",
        ' "\x01" ',
        ' \n "a"\tb ',
        "X START WITH 42 START WITH -3",
        'START "WITH" 7\x85',
    ]
    objects, constraints = [], []
    for owner in ["APP", "app", "", "é/😀", "A=B%", "P", "Q", "ONLY_KEYS"]:
        for object_type in ["TABLE", "INDEX", "SEQUENCE", "VIEW"] * (
            owner != "ONLY_KEYS"
        ):
            objects += [
                {
                    "owner": owner,
                    "object_type": object_type,
                    "object_name": name,
                    "table_name": _maybe_edge_case(rng, rng.choice(OBJECT_NAMES), None),
                    "index_type": _maybe_edge_case(rng, "NORMAL", None, "LOB", "lob"),
                    "comments": random_comment(),
                    "table_columns": _maybe_edge_case(
                        rng, [random_column() for _ in range(rng.randint(0, 4))], None
                    ),
                    "ddl": rng.choice(ddl_samples),
                }
                for name in rng.sample(OBJECT_NAMES, 13)
            ]
        constraint_names = [
            *rng.sample(OBJECT_NAMES, 3),
            *(f"K{n}" for n in range(rng.randint(20, 45))),
        ]
        for name in constraint_names:
            columns = _maybe_edge_case(
                rng, rng.sample(["ID", "NO", None, ""], 2), None, []
            )
            referenced_name = _maybe_edge_case(
                rng, rng.choice(constraint_names), None, "ABSENT", share=0.05
            )
            constraints.append(
                (
                    owner,
                    name,
                    rng.choice("RRRRRPUCr"),
                    rng.choice(OBJECT_NAMES),
                    referenced_name,
                    columns,
                )
            )
    return [{"object_id": n, **row} for n, row in enumerate(objects)], constraints


def _generate_statement_stats(rng: Random) -> list[tuple]:
    def random_count() -> int | None:
        return _maybe_edge_case(
            rng, rng.choice([rng.randint(0, 5), rng.randint(0, 10**6)]), None, -7
        )

    sql_texts = [
        None,
        "",
        "x" * 54 + "a",
        "x" * 54 + "é",
        "😀" * 20,
        "漢" * 30,
        " select\n1 ",
        "～",
    ]
    rows = [
        (
            rng.choice([1, 1, 1, 2, -3]),
            f"s{rng.randint(0, 25)}",
            rng.choice(sql_texts),
            _maybe_edge_case(
                rng,
                random_count(),
                2**63 - 1,
                2**63 - 2,
                -(2**63),
                10**6,
                10**6,
                share=0.08,
            ),
            *(random_count() for _ in range(4)),
            _maybe_edge_case(
                rng,
                NOW + timedelta(seconds=rng.randint(-40, 5) * 10),
                None,
                PRE_EPOCH_TIMESTAMP,
            ),
            NOW + timedelta(seconds=rng.randint(0, 900)),
        )
        for _ in range(700)
    ]
    return [*rows, *rows[:40], (9, "idle", *[None] * 7, NOW)]


def _generate_segments(rng: Random) -> list[tuple]:
    segment_types = [
        "TABLE",
        "TABLE",
        "TABLE",
        "TABLE PARTITION",
        "CLUSTER",
        "INDEX",
        "TABLE ",
        "table",
    ]
    rows = [
        (
            rng.choice([1, 1, 1, 5]),
            rng.choice(["APP", "APP", "app", "OTHER"]),
            _maybe_edge_case(rng, f"S{rng.randint(0, 200)}", *OBJECT_NAMES),
            rng.choice([None, "", "P1"]),
            rng.choice(segment_types),
            _maybe_edge_case(rng, rng.randint(1, 4) * 8192, None, 0, -5, 2**55 + 1),
        )
        for _ in range(900)
    ]
    return rows + rows[:1] * 400


def _generate_system_readings(rng: Random) -> list[tuple]:
    return [
        (
            rng.randint(1, 7),
            rng.choice(["parameter", "sysmetric", "database", "Parameter"]),
            rng.choice([2, 2, 3, None]),
            rng.choice([2000, 2050, 2110, 2112, 2001, None]),
            rng.choice(["cpu_count", "sga_max_size", "CPU_COUNT", "", None]),
            rng.choice(
                ["8", "-1.5", "097.50", "+1", "1e3", "4\n", " 4", "NaN", "", None]
            ),
        )
        for _ in range(200)
    ]


def _generate_samples(rng: Random) -> list[tuple]:
    metrics = ["enqueued_msgs", "dequeued_msgs", "remained_msgs"] * 2 + [
        "message_latency_1",
        "total_queues",
    ]
    metrics += ["total_subscribers", "asm_diskgroup_free", "wait_class_total_waits"]
    start_times = [
        datetime(1969, 12, 31, 23, 55),
        datetime(2023, 3, 12, 1, 55),
        datetime(2023, 11, 5, 1, 55),
    ]
    gaps = [
        0,
        0.000001,
        1,
        5,
        16.5,
        25,
        25.000001,
        165,
        180,
        299.999999,
        300,
        301,
        4000,
    ]
    rows = []
    for metric in metrics * 5:
        labels = (
            rng.choice([1, 2, 8]),
            rng.choice(
                ["ORDER_A", "ORDER_A", "BILLING_1", "ORDER_A\n", "XORDER_A", "", None]
            ),
            rng.choice(["SUB_1", "SUB_", "", None]),
            _maybe_edge_case(
                rng,
                rng.choice(["", None]),
                "name=a=b",
                "name=",
                "wait_class=I/O\n",
                share=0.4,
            ),
        )
        ts = _maybe_edge_case(
            rng, NOW - timedelta(minutes=rng.randint(5, 40)), *start_times
        )
        value = 70.0
        for _ in range(rng.choice([1, 2, 60, 120])):
            ts += timedelta(seconds=_maybe_edge_case(rng, 15, *gaps[:-1], share=0.2))
            ts += timedelta(seconds=_maybe_edge_case(rng, 0, gaps[-1], share=0.005))
            value = _maybe_edge_case(
                rng,
                value + rng.choice([0, 0, 0.5, 10]),
                0.0,
                0.5,
                79.0,
                80.0,
                -4.0,
                1e7,
                share=0.08,
            )
            reading = _maybe_edge_case(
                rng, value, None, float("nan"), float("inf"), float("-inf"), share=0.05
            )
            delay = _maybe_edge_case(rng, rng.uniform(0, 10), 10, 10.000001, 900, -7200)
            rows.append((metric, *labels, ts, reading, ts + timedelta(seconds=delay)))
    return [*rows, *rows[:50], ("silent", 11, None, None, None, NOW, None, NOW)]
