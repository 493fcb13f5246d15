"""License detection by digest of the canonicalized text.

Texts are canonicalized following the SPDX matching guidelines, which ignore differences with no legal
meaning: case, punctuation, whitespace, list markers, copyright lines and equivalent spellings.
The digest of the canonical form is then looked up among the digests of known licenses. Matching is exact:
a text with a single word changed or added does not match.
"""

import json
import tomllib
from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keelworks.layouts import TableSpec
from keelworks.llm.corpus import get_document_texts
from keelworks.operators.keyed import with_join_hint, aggregate_by_key
from keelworks.scratch import materialize_with_count

LICENSE_CATALOG = TableSpec(
    {"license_id": "string", "category": "string", "text": "string"}
)

# Ordered from least to most restrictive. Any other category in a catalog ranks as stricter than these.
LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted")

# Maps spelling variants to their standard form, with whitespace and punctuation removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A one-line notice consists of one phrase from each tuple, followed by a license name.
NOTICE_PARTS = (
    ("", "This work is", "This file is", "This software is", "This project is"),
    ("licensed", "released", "distributed"),
    ("under", "under a", "under the", "under the terms of the"),
)

_KNOWN_LICENSES_SCHEMA = "array<struct<license_id: string, category: string, names: array<string>, texts: array<string>>>"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n©]*+"
_YEAR_PATTERN = r"(?:\d{4}|year|yyyy)"
_COPYRIGHT_LINE_PATTERN = rf"(?:copyright{_SEPARATOR_PATTERN}(?:©|c\)|{_YEAR_PATTERN})|©|c\){_SEPARATOR_PATTERN}{_YEAR_PATTERN}).*?(?=all rights reserved|$)"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-h])[.)](?=[ \t]++\S)"
_IGNORED_PREFIX_PATTERN = (
    rf"(?md)^{_SEPARATOR_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
)
_ALL_RIGHTS_RESERVED = "allrightsreserved"
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonicalize_lines(text: Column) -> Column:
    """Convert text to canonical form, preserving newlines."""
    cleaned = replace(
        regexp_replace(lower(text), _IGNORED_PREFIX_PATTERN, ""), lit("&"), lit("and")
    )
    canonical = regexp_replace(cleaned, r"[^\p{L}\p{N}\n]++", "")
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(standard))
    return canonical


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalog: long licenses, short ones with and without a title, one-line notices and SPDX tags."""
    licenses = tomllib.loads(
        resources.files(__package__).joinpath("known_licenses.toml").read_text()
    )
    licenses_json = json.dumps(
        [
            {"license_id": name, "names": [], "texts": [], **entry}
            for name, entry in licenses.items()
        ]
    )
    licenses_df = spark.range(1).select(
        inline(from_json(lit(licenses_json), _KNOWN_LICENSES_SCHEMA))
    )

    def concat_combinations(
        prefixes: Column, separator: str, suffixes_col: str
    ) -> Column:
        def append_suffixes(prefix: Column) -> Column:
            return transform(
                suffixes_col, lambda suffix: concat_ws(separator, prefix, suffix)
            )

        return flatten(transform(prefixes, append_suffixes))

    text_variants = concat(
        array(concat(lit("SPDX-License-Identifier: "), "license_id")),
        concat_combinations(
            lit([" ".join(parts) for parts in product(*NOTICE_PARTS)]), " ", "names"
        ),
        concat_combinations(array_prepend("names", ""), "\n", "texts"),
    )
    full_text_rows = [
        {"license_id": name, "category": licenses[name]["category"], "text": text}
        for name, text in _read_full_license_texts()
    ]
    short_texts_df = licenses_df.select(
        "license_id", "category", explode(text_variants).alias("text")
    )
    return short_texts_df.union(
        spark.createDataFrame(pa.Table.from_pylist(full_text_rows))
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each full text, and each of its lines, against a catalog of ``license_id``, ``category`` and ``text``.

    Returns one row per document with ``doc_id``, its ``canonical_sha256``, the ``license_id`` matching the full
    text, the sorted ``notices`` matching individual lines, and the strictest ``category`` among all matches. If
    two licenses share a canonical text, the stricter one is used, with ties broken by the greater id.

    Null and empty texts never match, and long texts are scanned in full. Rows with a null id are dropped,
    duplicate ids resolve to the greatest text, other columns are ignored, and empty input produces an
    empty result.
    """
    digest_lookup = _build_digest_lookup(
        load_builtin_licenses(docs.sparkSession) if catalog is None else catalog
    )
    canonical_df = get_document_texts(docs).select(
        "doc_id", canonicalize_lines(col("text")).alias("lines")
    )
    candidates = concat(array(_unwrap_lines(col("lines"))), split("lines", "\n"))
    digests = canonical_df.select(
        "doc_id", posexplode(candidates).alias("line", "candidate")
    ).select(
        "doc_id",
        (col("line") == 0).alias("is_entire"),
        sha2("candidate", 256).alias("digest"),
    )
    is_full_text = col("is_entire")
    license_id = col("license.license_id")
    joined_df = digests.join(digest_lookup, "digest", "left").filter(
        is_full_text | isnotnull("license")
    )
    return joined_df.groupBy("doc_id").agg(
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        F.max(when(is_full_text, license_id)).alias("license_id"),
        sort_array(collect_set(when(~is_full_text, license_id))).alias("notices"),
        F.max("license")["category"].alias("category"),
    )


def _read_full_license_texts() -> Iterator[tuple[str, str]]:
    """Yield the id and text of each long license, both with and without its "how to apply" appendix."""
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            terms, end_marker, _ = text.partition(_END_OF_TERMS)
            for variant in dict.fromkeys([text, terms + end_marker, terms]):
                yield file.name.removesuffix(".txt"), variant.strip()


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    rank = array_position(lit(list(LICENSE_CATEGORIES)), col("category"))
    strictness = (
        when(rank > 0, rank).otherwise(len(LICENSE_CATEGORIES) + 1).alias("strictness")
    )
    canonical_df = catalog.filter(isnotnull("license_id")).select(
        struct(strictness, "license_id", "category").alias("license"),
        canonicalize_lines(col("text")).alias("lines"),
    )
    digests = canonical_df.withColumn(
        "digest", sha2(nullif(_unwrap_lines(col("lines")), lit("")), 256)
    )
    return with_join_hint(
        *materialize_with_count(
            aggregate_by_key(digests, ["digest"], F.max("license").alias("license"))
        )
    )


def _unwrap_lines(lines: Column) -> Column:
    """Join canonical lines into a single string so that line wrapping does not affect matching.

    "Copyright owner", the only two-word spelling variant, is replaced again because it may span a line break.
    "All rights reserved" is removed as part of the copyright line, unless it is the entire text.
    """
    joined = replace(
        replace(lines, lit("\n")), lit("copyrightowner"), lit("copyrightholder")
    )
    return when(joined == _ALL_RIGHTS_RESERVED, _ALL_RIGHTS_RESERVED).otherwise(
        replace(joined, lit(_ALL_RIGHTS_RESERVED))
    )
