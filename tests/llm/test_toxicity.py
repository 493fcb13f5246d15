from math import prod
from random import Random

import pytest

from keelworks.llm import toxicity
from keelworks.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults. Each appears in the corpus with varying suffixes.
INSULTS = ("zorb", "gwyx", "ñuft")


def generate_corpus(count):
    """Yield synthetic texts, inserting an insult at a random position in every fifth one."""
    rng = Random(1)
    for seed in range(count):
        words = generate_text(seed, rng.randint(10, 300)).split()
        if seed % 5 == 0:
            words.insert(
                rng.randrange(len(words)), rng.choice(INSULTS) + generate_text(-seed, 1)
            )
        yield " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on the first 400 of 600 texts, including a few flipped and invalid labels."""
    labels = [(n, int(n % 5 == 0) ^ (n % 97 == 1)) for n in range(400)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity(
        documents(spark, generate_corpus(600)), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_unlabelled_documents_are_classified_correctly(spark, model):
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, generate_corpus(600)), model).filter(
            "doc_id >= 400"
        ),
        "doc_id",
        "score",
    )
    assert sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores) >= 196


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    text = "Ça va. Fine 😀!\nWhat a GWYXing thing? Fine again."
    spans = (
        score_toxicity(documents(spark, ["First. Text.", text]), model)
        .filter("doc_id = 1")
        .first()
        .offending
    )
    assert [text[span.start : span.start + span.length] for span in spans] == [
        "What a GWYXing thing? "
    ]


def test_score_is_noisy_or_of_sentences_and_independent_of_length(spark):
    mild_model = ToxicityModel({"zorb": 3.5}, leak=0.0)
    texts = ["zorb. zorb zorb. fine. zorb", LONG_TEXT, f"{LONG_TEXT} zorb", "zorb"]
    repeated_row, clean_row, long_row, short_row = collect_sorted_rows(
        score_toxicity(documents(spark, texts), mild_model, sentence_threshold=0.1)
    )
    assert len(repeated_row[2]) == 3 and repeated_row[1] == pytest.approx(
        1 - prod(1 - span.score for span in repeated_row[2])
    )
    assert clean_row[1] == 0 and long_row[1] == short_row[1] < 0.5 < repeated_row[1]


def test_edge_case_documents_are_scored_once_and_retained(spark):
    docs_df = create_edge_case_documents(spark)
    strict_model = ToxicityModel({"great": 9.0, "less": 9.0}, leak=0.01)
    filtered_df = drop_toxic(docs_df, strict_model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [(-6,), (1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [None]), strict_model)
    ) == [(0, pytest.approx(0.01, abs=1e-4), [])]


def test_training_handles_edge_cases_single_class_and_empty_input(spark):
    labels_df = create_df(spark, [(n, n % 2) for n in range(1, 6)], LABELS_SCHEMA)
    empty_df = documents(spark, [])
    assert train_toxicity(create_edge_case_documents(spark), labels_df).weights == {}
    assert train_toxicity(
        create_edge_case_documents(spark), labels_df.filter("toxic = 1")
    ) == ToxicityModel({}, 0.0)
    untrained_model = train_toxicity(empty_df, labels_df)
    assert score_toxicity(empty_df, untrained_model).count() == 0
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["any text"]), untrained_model)
    ) == [(0, 0.0, [])]


@pytest.mark.parametrize(
    "training, size",
    [(TrainingConfig(max_documents=7), 7), (TrainingConfig(max_bytes=30), 10)],
)
def test_training_sample_respects_limits_and_is_deduplicated(spark, training, size):
    texts_df = documents(spark, [f"{n % 50:03d}" for n in range(200)]).select(
        "doc_id", "text"
    )
    sample = collect_sorted_rows(
        toxicity._sample_labelled_texts(
            texts_df, texts_df.selectExpr("doc_id", "0 AS toxic"), training
        ),
        "text",
    )
    assert len(sample) == len(set(sample)) == size
