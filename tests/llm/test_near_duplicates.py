import re
from itertools import combinations
from random import Random

import pytest

from keelworks.llm.chosen_path import ForestConfig, find_candidate_groups
from keelworks.llm.near_duplicates import drop_near_duplicates, near_duplicates
from keelworks.llm.set_links import verify_candidate_groups
from keelworks.llm.shingles import compute_signatures
from keelworks.scratch import materialize
from tests.llm.support import documents, create_edge_case_documents, generate_text
from tests.support import create_df, collect_sorted_rows


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    return find_connected_components(
        len(shingle_sets),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 75 * len(a | b)
        ],
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_matches_brute_force_on_dense_clusters_chains_shared_passages_and_boundary_cases(
    spark, as_if_large
):
    vocabulary = [f"w{n}" for n in range(400)]
    texts = [
        *(
            apply_random_edits(generate_text(1, 120), seed, seed % 7)
            for seed in range(260)
        ),
        *(
            f"{generate_text(2, 80)} {generate_text(100 + seed, 25)}"
            for seed in range(120)
        ),
        *(" ".join(vocabulary[start : start + 60]) for start in range(0, 240, 6)),
        "a b c d e f g h",
        "A\tB\x0bc d\r\ne  f g ",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6",
        *(
            "short one",
            "SHORT  one",
            "one short",
            "É",
            "é",
            "no\xa0break",
            "no break",
            None,
            "",
            " ",
        ),
    ]
    Random(0).shuffle(texts)
    shingle_sets = [get_shingles(text) for text in texts]
    expected = [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(brute_force_clusters(shingle_sets))
    ]
    assert (
        collect_sorted_rows(
            near_duplicates(documents(spark, texts), ForestConfig(leaf_size=8))
        )
        == expected
    )


def test_blockwise_verification_matches_all_pairs_comparison(spark):
    rng = Random(5)
    shingle_sets = [set(rng.sample(range(24), rng.randint(14, 17))) for _ in range(150)]
    shingles_df = create_df(
        spark, enumerate(map(sorted, shingle_sets)), "doc_id long, shingles array<long>"
    )
    candidates_df = shingles_df.selectExpr(
        "0L AS group_id", "doc_id", "bigint(size(shingles)) AS n_shingles"
    )
    actual = collect_sorted_rows(
        verify_candidate_groups(candidates_df, shingles_df, 0.75, block_documents=6)
    )
    labels = brute_force_clusters(shingle_sets)
    assert 10 < len(set(labels)) < 140
    assert actual == [
        (i, label) for i, label in enumerate(labels) if labels.count(label) > 1
    ]


def test_recall_at_similarity_threshold_matches_prediction_at_full_depth(spark):
    num_pairs = 1500
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, 35 + shift))
        for pair in range(num_pairs)
        for shift in (0, 5)
    ]
    config = ForestConfig(recall=0.9, leaf_size=1)
    signatures_df = materialize(
        compute_signatures(
            documents(spark, texts).select("doc_id", "text"), width=1, seed=config.seed
        )
    )
    num_detected = (
        find_candidate_groups(signatures_df, config)
        .filter("doc_id = group_id + 1")
        .count()
    )
    assert config.recall_of(config.trees - 1) < 0.9 <= config.recall_of(config.trees)
    assert num_detected / num_pairs == pytest.approx(
        config.recall_of(config.trees), abs=0.025
    )


def test_keeps_blank_documents_and_deduplicates_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (-6,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
