import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from keelworks.llm.mixing import (
    OTHER_VALUES,
    sample_mixture,
    fit_mixture,
    infer_keyword_topic,
    mix_documents,
    rake,
    compute_temperature_targets,
)
from tests.llm.support import DOCUMENTS_LAYOUT, documents, create_edge_case_documents
from tests.support import create_df, collect_sorted_rows

TARGET_WEIGHTS = {
    "source": {"web": 2, "books": 1, OTHER_VALUES: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def profiles(spark):
    """Provide a corpus skewed toward one source, with language and topic correlated with the source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 < 6, 'web', if(id % 10 < 8, 'books', if(id % 10 = 8, 'site' || id, NULL))) AS source",
        "if(id % 7 < if(id % 10 < 6, 5, 3), 'en', 'de') AS lang",
        "string(if(id % 10 = 6, 0, id % 3)) AS topic",
        "1 + id % 101 AS n_tokens",
    )


def compute_token_shares(sampled_df, dimension, weight_col):
    group_key = when(
        col(dimension).isin(*filter(None, TARGET_WEIGHTS[dimension])), col(dimension)
    )
    token_counts = dict(
        sampled_df.groupBy(group_key)
        .agg(F.sum(col(weight_col) * col("n_tokens")))
        .collect()
    )
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


@pytest.mark.parametrize("budget_share, max_epochs", [(0.5, 1), (2, 5)])
def test_marginals_match_targets_in_expectation_and_approximately_in_sample(
    profiles, budget_share, max_epochs
):
    mixture = fit_mixture(profiles, TARGET_WEIGHTS, budget_share, max_epochs)
    sampled_df = sample_mixture(profiles, mixture)
    assert mixture.gap < 1e-5
    for dimension, weights in TARGET_WEIGHTS.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(sampled_df, dimension, "rate") == pytest.approx(
            expected, abs=1e-5
        )
        assert compute_token_shares(sampled_df, dimension, "copies") == pytest.approx(
            expected, abs=0.01
        )
    token_share, max_copies = sampled_df.selectExpr(
        "sum(rate * n_tokens) / sum(n_tokens)", "max(copies)"
    ).first()
    assert (
        token_share == pytest.approx(budget_share, abs=1e-5)
        and max_copies <= max_epochs
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(profiles):
    mixture = fit_mixture(profiles, TARGET_WEIGHTS, 0.5)
    subset_df = profiles.filter("doc_id < 200")
    assert collect_sorted_rows(
        sample_mixture(subset_df, mixture)
    ) == collect_sorted_rows(sample_mixture(subset_df.repartition(7), mixture))
    assert collect_sorted_rows(
        sample_mixture(subset_df, mixture)
    ) != collect_sorted_rows(sample_mixture(subset_df, mixture, seed=1))


def test_class_shortfall_is_redistributed_and_reported_as_gap():
    [factors], gap = rake(
        [np.arange(4)],
        np.array([10.0, 100, 100, 100]),
        [np.array([2.0, 1, 1, 0])],
        100,
        max_rate=1,
    )
    assert np.minimum(factors, 1) == pytest.approx([1, 0.45, 0.45, 0])
    assert gap == pytest.approx(0.4)


def test_conflicting_targets_yield_finite_factors_and_nonzero_gap():
    class_ids = np.arange(2)
    factors, gap = rake(
        [class_ids, class_ids],
        np.full(2, 1e6),
        [np.array([9.0, 1]), np.array([1.0, 9])],
        10,
        max_rate=1,
    )
    assert np.isfinite(factors).all() and gap > 0.3


def test_temperature_targets_assign_weight_to_each_value(profiles):
    weights = dict(
        compute_temperature_targets(
            profiles.withColumn("n_tokens", lit(3)), ["source"]
        )["source"].collect()
    )
    site_weights = {f"site{doc_id}": 3**0.5 for doc_id in range(8, 60_000, 10)}
    assert weights == pytest.approx(
        {
            "web": 108_000**0.5,
            "books": 36_000**0.5,
            OTHER_VALUES: 18_000**0.5,
            **site_weights,
        }
    )


def test_dominant_source_share_is_proportional_to_square_root_of_size(spark):
    sizes = {"hot": 999, **{f"site{i}": 2 for i in range(999)}}
    rows = [
        (doc_id, "word " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    scale_factor = 0.5 * sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    rates = dict(
        collect_sorted_rows(
            mix_documents(create_df(spark, rows, DOCUMENTS_LAYOUT)), "source", "rate"
        )
    )
    assert rates == pytest.approx(
        {source: scale_factor / size**0.5 for source, size in sizes.items()}
    )


@pytest.mark.parametrize(
    "languages", [{"en": 3, OTHER_VALUES: 2}, {"en": 1, "absent": 1}, {"absent": 1}]
)
def test_join_based_raking_matches_in_memory_raking(
    profiles, as_if_large, monkeypatch, languages
):
    subset_df = profiles.filter("doc_id < 2000 OR source IN ('web', 'books')")
    targets = {**compute_temperature_targets(subset_df, ["source"]), "lang": languages}
    in_memory_fit = fit_mixture(subset_df, targets, 0.3)
    monkeypatch.setattr("keelworks.llm.mixing.MAX_ROWS_IN_MEMORY", 0)
    monkeypatch.delattr("keelworks.llm.mixing.rake")
    join_based_fit = fit_mixture(subset_df, targets, 0.3)
    actual, expected = (
        dict(collect_sorted_rows(sample_mixture(subset_df, fit), "doc_id", "rate"))
        for fit in (join_based_fit, in_memory_fit)
    )
    assert actual == pytest.approx(
        expected, rel=1e-9
    ) and join_based_fit.gap == pytest.approx(in_memory_fit.gap)


def test_rejects_negative_weight(profiles):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(profiles, {"lang": {"en": 1, "de": -1}}, 0.5)


def test_texts_with_same_top_keyword_share_topic(spark):
    texts = [
        "harbour anchors harbour the the the",
        "Harbour",
        "anchors harbour",
        "anchors",
        "a few short words",
        None,
    ]
    topics_df = documents(spark, texts).select(
        "doc_id", infer_keyword_topic(col("text"), topics=1000)
    )
    harbour, capitalized, tied, anchors, short, null = (
        topic for _, topic in collect_sorted_rows(topics_df)
    )
    assert harbour == capitalized != tied == anchors and short is null is None


def test_edge_case_documents_get_one_sampling_rate_each(spark):
    sampled_rows = collect_sorted_rows(
        mix_documents(create_edge_case_documents(spark)),
        "doc_id",
        "n_tokens",
        "rate",
        "copies",
    )
    assert [row[:2] for row in sampled_rows] == [
        (-6, 150_000),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 4),
        (5, 3),
    ]
    assert all(
        0 <= rate <= 1 and copies in (0, 1) for _, _, rate, copies in sampled_rows
    )


def test_empty_input_returns_empty_mixture(spark):
    assert mix_documents(documents(spark, [])).count() == 0
