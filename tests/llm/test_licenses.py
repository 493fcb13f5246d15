"""Tests for license detection. Copyright holders and the licenses named ``Test`` are fictional."""

import textwrap
from importlib import resources

import pytest

from keelworks.llm.licenses import LICENSE_CATALOG, load_builtin_licenses, scan_licenses
from tests.llm.support import LONG_TEXT, documents, create_edge_case_documents
from tests.support import create_df, get_physical_plan, collect_sorted_rows

FINDING_COLUMNS = ("doc_id", "license_id", "notices", "category")


@pytest.fixture(scope="module")
def standard_texts(spark):
    untitled_df = load_builtin_licenses(spark).filter(
        "length(text) > 100 AND startswith(text, '\n')"
    )
    return dict(collect_sorted_rows(untitled_df, "license_id", "text"))


def test_detects_standard_licenses_regardless_of_wrapping_case_and_copyright_header(
    spark, standard_texts
):
    def generate_variants(text):
        yield text
        yield f"Copyright (c) 2031 Jo Doe\nAll rights reserved.\n{text.upper()}".replace(
            "\n", "\r\n"
        )
        yield textwrap.indent(f"© Example Ltd\n(C) 1999 Jo Doe\n{text}", " * ").replace(
            '"', "”"
        )
        yield text.replace("icense", "icence").replace("HOLDER", "OWNER")
        yield text.replace(" and ", " & ").replace("\n1.", "\n(a)")
        for width in range(40, 70):
            yield "\n".join(
                textwrap.fill(line, width, break_long_words=False)
                for line in text.splitlines()
            )

    cases = [
        (license_id, variant)
        for license_id, text in standard_texts.items()
        for variant in generate_variants(text)
    ]
    result_df = scan_licenses(documents(spark, [text for _, text in cases]))
    assert len(standard_texts) >= 7
    assert collect_sorted_rows(result_df, "doc_id", "license_id") == [
        (i, license_id) for i, (license_id, _) in enumerate(cases)
    ]
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "SortMergeJoin")
    )


def test_long_licenses_are_matched_on_full_text(spark):
    copyleft = [
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
        "CC-BY-SA-4.0",
    ]
    categories = {
        "Apache-2.0": "permissive",
        "CC0-1.0": "permissive",
        **dict.fromkeys(copyleft, "copyleft"),
    }
    cases = []
    for license_id, category in categories.items():
        text = (
            resources.files("keelworks.llm")
            .joinpath(f"license_texts/{license_id}.txt")
            .read_text(encoding="utf-8")
        )
        equivalent_texts = [
            text,
            text.upper().replace("\n", "\r\n"),
            textwrap.indent(text, " * "),
            text.split("END OF TERMS")[0],
        ]
        cases += [(variant, license_id, category) for variant in equivalent_texts]
        # A synthetic change to the license terms, which must not match.
        cases.append((text.replace(" not ", " "), None, None))
    result_df = scan_licenses(documents(spark, [text for text, _, _ in cases]))
    assert collect_sorted_rows(result_df, "doc_id", "license_id", "category") == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_modified_or_extended_license_text_does_not_match(spark, standard_texts):
    text = standard_texts["MIT"]
    modified_texts = [
        text.replace("free of charge", "for a fee"),
        f"{text}\nNot for resale.",
        "Not licensed under MIT.",
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, modified_texts)), *FINDING_COLUMNS
    ) == [(i, None, [], None) for i in range(3)]


def test_detects_notices_on_any_line_and_reports_strictest_category(spark):
    texts = [
        f"Released under the MIT licence\n{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
        "// SPDX-License-Identifier: GPL-3.0-only\ncode()\n# SPDX-License-Identifier: MIT",
        "Some text.\nCopyright 2031 Jo Doe. All Rights Reserved.",
        "All rights reserved.",
    ]
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    assert collect_sorted_rows(
        scan_licenses(documents(spark, texts)), *FINDING_COLUMNS
    ) == [
        (0, None, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (1, None, ["GPL-3.0-only", "MIT"], "copyleft"),
        (2, None, [rights_reserved_id], "restricted"),
        (3, rights_reserved_id, [rights_reserved_id], "restricted"),
    ]


def test_custom_catalog_tolerates_duplicate_texts_and_nulls(spark):
    catalog_rows = [
        ("Test-B", "permissive", "Do as you like."),
        ("Test-A", "secret", "do as you like"),
    ]
    catalog_rows += [("Test-C", None, "..."), (None, None, None)]
    result_df = scan_licenses(
        documents(spark, ["DO as\nyou like!", ""]),
        create_df(spark, catalog_rows, LICENSE_CATALOG),
    )
    assert collect_sorted_rows(result_df, *FINDING_COLUMNS) == [
        (0, "Test-A", [], "secret"),
        (1, None, [], None),
    ]


def test_edge_case_rows_are_deduplicated_and_match_no_license(spark):
    actual = collect_sorted_rows(
        scan_licenses(create_edge_case_documents(spark)), *FINDING_COLUMNS
    )
    assert actual == [(doc_id, None, [], None) for doc_id in (-6, 1, 2, 3, 4, 5)]


def test_empty_inputs_return_no_findings(spark):
    assert (
        scan_licenses(
            documents(spark, []), create_df(spark, [], LICENSE_CATALOG)
        ).count()
        == 0
    )
