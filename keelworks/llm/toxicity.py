"""Toxicity scoring with multiple-instance learning: labels are per document and scores are per sentence.

A sentence's evidence is the sum of its word stem weights. Its probability of being toxic is a logistic
function of the evidence, rescaled so that no evidence gives zero. A document is toxic if any sentence is
(noisy-OR), with a small learned leak probability for toxicity that no sentence explains. As a result, length
alone never makes a document toxic, and a single toxic sentence is not diluted by a long text.

Probabilities are represented as hazards, ``-log(1 - p)``, which turns noisy-OR into a sum.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    log,
    octet_length,
    when,
    xxhash64,
)

from keelworks.layouts import TableSpec
from keelworks.llm.batches import map_text_batches
from keelworks.llm.corpus import get_document_texts, exclude_documents
from keelworks.llm.sentences import find_stems, split_sentences, split_words, iter_stems
from keelworks.operators.literals import create_literal_df
from keelworks.scratch import materialize

# Prior log-odds of a toxic sentence. Evidence of about this magnitude raises the probability above 0.5.
_PRIOR_LOG_ODDS = -4.0
_MIN_LOG_PENALTY = -13.0
_SAMPLED_LABELS = TableSpec({"doc_id": "bigint", "toxic": "int"})
_SCORES_SCHEMA = "doc_id long, score double, offending array<struct<start: long, length: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters, and limits that bound the size of the fit regardless of corpus size.

    The sample takes distinct labelled texts in hash order, untruncated, until ``max_documents`` or
    ``max_bytes`` is reached. Candidate features are the ``max_stems`` stems most associated with toxic
    documents, among those with an odds ratio of at least ``min_odds_ratio``. ``penalty`` is the L1 regularization
    strength, which drives most weights to zero. It decays for stems whose log-likelihood ratio exceeds
    ``beyond_chance``, so an insult is learned even if it always co-occurs with others.
    """

    max_documents: int = 10_000
    max_bytes: int = 32 * 1024 * 1024
    max_stems: int = 2_000
    min_odds_ratio: float = 4.0
    penalty: float = 0.6
    beyond_chance: float = 10.0
    steps: int = 600
    step_size: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """JSON-serializable model parameters: stem weights and the leak (hazard of a document with no weighted stems)."""

    weights: dict[str, float]
    leak: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1). Features come from the text only.

    Other label values, including null, and labels with no matching document are ignored. Duplicate labels for
    a document keep the maximum. If either class is missing, the model is empty and scores every text as 0.
    """
    sample = materialize(
        _sample_labelled_texts(get_document_texts(docs), labels, config)
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel({}, 0.0)
    candidates = _select_candidate_stems(
        sample, class_counts[1], class_counts[0], config
    )
    vocabulary = list(candidates)
    llrs = np.fromiter(candidates.values(), float)
    penalties = config.penalty * np.exp(
        np.clip(config.beyond_chance - llrs, _MIN_LOG_PENALTY, 0)
    )
    bags = map_text_batches(
        sample,
        lambda batch: _build_stem_bags(batch, vocabulary),
        "doc_id long, toxic int, bag array<array<int>>",
    )
    weights, leak = _fit(bags.toArrow().sort_by("doc_id"), penalties, config)
    return ToxicityModel(
        {
            stem: float(weight)
            for stem, weight in zip(vocabulary, weights)
            if weight > 0
        },
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, toxicity ``score`` from 0 to 1, and ``offending`` sentences.

    A sentence is offending if its own score is at least ``sentence_threshold``. Each has a zero-based ``start``,
    a ``length`` in characters and a ``score``.

    A null or empty text gets the baseline score of a text with no evidence, and long texts are not truncated.
    Rows with a null ``doc_id`` are dropped, duplicate ids keep the maximum text, and other columns are
    ignored. Empty input produces an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentence_lists = split_sentences(batch["text"])
        sentences = sentence_lists.values
        offsets = sentence_lists.offsets.to_numpy()
        doc_idx = sentence_lists.value_parent_indices().to_numpy()
        sentence_idx, stem_idx = find_stems(
            sentences, pa.array(list(model.weights), pa.string())
        )
        weights = np.fromiter(model.weights.values(), float)
        hazards = _evidence_to_hazard(
            np.bincount(sentence_idx, weights[stem_idx], len(sentences))
        )

        lengths = pc.utf8_length(sentences).to_numpy()
        starts = np.cumsum(lengths) - lengths
        toxic_idx = np.flatnonzero(
            _hazard_to_probability(hazards) >= sentence_threshold
        )
        spans = [
            starts[toxic_idx] - starts[offsets[doc_idx[toxic_idx]]],
            lengths[toxic_idx],
            _hazard_to_probability(hazards[toxic_idx]),
        ]
        offending = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(toxic_idx, offsets), pa.int32()),
            pa.StructArray.from_arrays(spans, ["start", "length", "score"]),
        )
        scores = _hazard_to_probability(
            model.leak + np.bincount(doc_idx, hazards, len(batch))
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "offending": offending}
        )

    return map_text_batches(get_document_texts(docs), score_batch, _SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(col("score") >= threshold)
    )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample deduplicated texts, so that ordinary words in a heavily duplicated toxic text don't look toxic."""
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    hashed_df = texts.select(
        "doc_id", xxhash64("text").alias("draw"), octet_length("text").alias("bytes")
    )
    deduplicated_df = (
        hashed_df.join(valid_labels, "doc_id")
        .groupBy("draw", "bytes", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    rows = deduplicated_df.orderBy("draw", "doc_id").take(config.max_documents)
    byte_offsets = accumulate((row.bytes for row in rows), initial=0)
    sampled_labels = [
        (row.doc_id, row.toxic)
        for row, offset in zip(rows, byte_offsets)
        if offset < config.max_bytes
    ]
    return texts.join(
        broadcast(
            create_literal_df(texts.sparkSession, sampled_labels, _SAMPLED_LABELS)
        ),
        "doc_id",
    )


def _select_candidate_stems(
    sample: DataFrame, toxic_total: int, clean_total: int, config: TrainingConfig
) -> dict[str, float]:
    """Return the top stems with their log-likelihood ratios (LLR), dropping any with a higher-scoring prefix."""
    counts = map_text_batches(
        sample, _count_stems, "stem string, toxic long, holders long"
    ).groupBy("stem")
    totals = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders")
    )
    toxic = col("toxic")
    clean = col("holders") - col("toxic")
    odds_ratio = (
        (toxic + 0.5)
        / (toxic_total - toxic + 0.5)
        / ((clean + 0.5) / (clean_total - clean + 0.5))
    )
    doc_fraction = col("holders") / (toxic_total + clean_total)
    llr = sum(
        when(observed > 0, observed * log(observed / (doc_fraction * total))).otherwise(
            0.0
        )
        for observed, total in ((toxic, toxic_total), (clean, clean_total))
    )
    candidates = totals.filter(
        (toxic > 1) & (odds_ratio >= config.min_odds_ratio)
    ).select("stem", llr.alias("ratio"))
    top_stems = dict(
        candidates.orderBy(desc("ratio"), "stem").limit(config.max_stems).collect()
    )
    return {
        stem: score
        for stem, score in top_stems.items()
        if all(top_stems.get(stem[:end], 0) <= score for end in range(len(stem)))
    }


def _count_stems(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each stem's document frequency in the batch, both overall and among toxic documents."""
    doc_idx, words = split_words(batch["text"])
    doc_words = pa.table(
        {"owner": doc_idx, "toxic": batch["toxic"].take(doc_idx), "word": words.indices}
    )
    doc_words = _drop_duplicate_rows(doc_words)
    stem_counts = []
    for stem in iter_stems(words.dictionary):
        doc_stems = _drop_duplicate_rows(
            doc_words.drop_columns("word")
            .append_column("stem", stem.take(doc_words["word"]))
            .drop_null()
        )
        stem_counts.append(
            doc_stems.group_by("stem", use_threads=False).aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            )
        )
    table = pa.concat_tables(stem_counts)
    columns = {"stem": "stem", "toxic": "toxic_sum", "holders": "toxic_count"}
    return pa.record_batch(
        {name: table[source].combine_chunks() for name, source in columns.items()}
    )


def _drop_duplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _build_stem_bags(batch: pa.RecordBatch, vocabulary: list[str]) -> pa.RecordBatch:
    """List each document's candidate stems by sentence. Sentences with none have zero hazard and are omitted."""
    sentence_lists = split_sentences(batch["text"])
    sentence_idx, stem_idx = find_stems(
        sentence_lists.values, pa.array(vocabulary, pa.string())
    )
    matched_sentences, starts = np.unique(sentence_idx, return_index=True)
    instances = pa.ListArray.from_arrays(
        np.append(starts, len(stem_idx)).astype(np.int32), stem_idx.astype(np.int32)
    )
    bags = pa.ListArray.from_arrays(
        np.searchsorted(matched_sentences, sentence_lists.offsets).astype(np.int32),
        instances,
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "bag": bags}
    )


def _fit(
    examples: pa.Table, penalties: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Maximize the L1-penalized log-likelihood with Adam, constraining the weights to be non-negative."""
    is_toxic = examples["toxic"].to_numpy() == 1
    bags = examples["bag"].combine_chunks()
    instances = bags.flatten()
    doc_idx = bags.value_parent_indices().to_numpy()
    sentence_idx = instances.value_parent_indices().to_numpy()
    stem_idx = instances.flatten().to_numpy()

    def compute_gradient(weights: np.ndarray, log_leak: float) -> np.ndarray:
        evidence = np.bincount(sentence_idx, weights[stem_idx], len(instances))
        hazards = np.exp(log_leak) + np.bincount(
            doc_idx, _evidence_to_hazard(evidence), len(bags)
        )
        doc_grad = np.where(is_toxic, 1 - 1 / _hazard_to_probability(hazards), 1.0)
        sentence_grad = doc_grad[doc_idx] / (1 + np.exp(-_PRIOR_LOG_ODDS - evidence))
        stem_grad = (
            np.bincount(stem_idx, sentence_grad[sentence_idx], len(penalties))
            + penalties
        )
        return np.append(stem_grad, doc_grad.sum() * np.exp(log_leak))

    # The last parameter is the log of the leak, capped so that the leak alone cannot flag a text as toxic.
    zero_weights = np.zeros_like(penalties)
    lower_bounds = np.append(zero_weights, -12.0)
    upper_bounds = np.append(zero_weights + np.inf, -1.0)
    parameters = np.append(zero_weights, -3.0)
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        grad = compute_gradient(parameters[:-1], parameters[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        learning_rate = config.step_size * min(1.0, 2 * (1 - step / config.steps))
        parameters = np.clip(
            parameters - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
            upper_bounds,
        )
    return parameters[:-1], float(np.exp(parameters[-1]))


def _evidence_to_hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _PRIOR_LOG_ODDS + evidence) - np.logaddexp(
        0, _PRIOR_LOG_ODDS
    )


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)
