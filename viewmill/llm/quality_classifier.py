"""A multiple-instance quality classifier that treats documents as bags of passages and trains on document labels.

Each passage is encoded with character-class, repetition and hashed word features. Gated attention learns
how to weight the passages, so a low-quality passage affects the score even if most of the document is clean.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmill.llm.attention import GatedAttention, train
from viewmill.llm.batches import (
    CHARACTER_CLASSES,
    TokenizedTexts,
    count_character_classes,
    to_list_array,
    positions_within_runs,
    count_cooccurrences,
    make_text_udf,
)
from viewmill.llm.columns import with_struct_fields

log = logging.getLogger(__name__)

PASSAGE_WORDS = 64
_WORD_BUCKETS = 128
_NUM_SHAPE_FEATURES = len(CHARACTER_CLASSES) + 5
_NUM_FEATURES = _NUM_SHAPE_FEATURES + _WORD_BUCKETS


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words
    produces a single all-zero row.
    """
    words = TokenizedTexts(texts)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    local_passage_ids = (
        positions_within_runs(words.counts)
        * counts[words.owner]
        // words.counts[words.owner]
    )
    passage_ids = (np.cumsum(counts) - counts)[words.owner] + local_passage_ids
    num_passages = counts.sum()

    def sum_by_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, num_passages)

    lengths = np.bincount(passage_ids, minlength=num_passages)
    inv_lengths = 1 / np.maximum(lengths, 1)
    class_counts = np.column_stack(
        [
            sum_by_passage(column[words.codes])
            for column in count_character_classes(words.vocabulary).T
        ]
    )
    char_counts = class_counts.sum(axis=1)
    adjacent_repeats = np.zeros(len(passage_ids))
    adjacent_repeats[1:] = (words.codes[1:] == words.codes[:-1]) & (
        passage_ids[1:] == passage_ids[:-1]
    )
    buckets = (words.vocabulary_hashes() % _WORD_BUCKETS).astype(np.int64)
    bucket_counts = count_cooccurrences(
        passage_ids, buckets[words.codes], (num_passages, _WORD_BUCKETS)
    )
    shape_features = [
        *(class_counts / np.maximum(char_counts, 1)[:, None]).T,
        sum_by_passage(words.in_repeated_window(3)) * inv_lengths,
        sum_by_passage(adjacent_repeats) * inv_lengths,
        bucket_counts.max(axis=1) * inv_lengths,
        np.tanh(char_counts * inv_lengths / 16),
        lengths / PASSAGE_WORDS,
    ]
    return (
        np.column_stack(
            [
                *(3 * np.sqrt(shape_features)),
                np.sqrt(bucket_counts * inv_lengths[:, None]),
            ]
        ),
        counts,
    )


def _extract_flat_features(texts: pa.Array) -> dict:
    features, counts = extract_passage_features(texts)
    return {
        "features": to_list_array(
            features.astype(np.float32).ravel(), counts * _NUM_FEATURES
        )
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> GatedAttention | None:
    """Train a model to predict the ``quality`` label (0 or 1) from document ``text``, joined on ``doc_id``.

    Training uses a seeded sample of whole documents that stops at ``max_examples`` or once it reaches
    ``max_bytes``. Features are collected to the driver, but the text is not. Null labels and labels
    with no matching document are dropped before sampling. If an id has several labels, the lowest is used.
    Logs a warning and returns None if there are no training examples.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sort_cols = ("draw", "text")
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .orderBy(*sort_cols)
        .limit(max_examples)
    )
    preceding_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    features_udf = make_text_udf(
        lambda: _extract_flat_features, "features array<float>"
    )
    examples = (
        sample.withColumn("before", F.coalesce(preceding_bytes, F.lit(0)))
        .filter(F.col("before") < max_bytes)
        .select("quality", features_udf("text")["features"].alias("features"))
        .toArrow()
    )
    if not len(examples):
        log.warning("no document has a label, so there is no quality model")
        return None
    bags = examples["features"].combine_chunks()
    # Individual words are a weak signal, so regularize their weights more strongly on smaller training sets.
    weight_decay = np.where(
        np.arange(_NUM_FEATURES) < _NUM_SHAPE_FEATURES, 1e-4, 1e-4 + 0.1 / len(examples)
    )
    features = bags.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    counts = bags.value_lengths().to_numpy() // _NUM_FEATURES
    return train(
        features,
        counts,
        examples["quality"].to_numpy().astype(float),
        weight_decay,
        seed,
    )


def score_quality(
    docs: DataFrame, model: GatedAttention | None, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= threshold) and per-passage ``attention`` weights.

    Only ``text`` is read, without truncation. A text that is null or has no words is scored as one empty
    passage. Identical texts get identical scores. If ``model`` is None, every document scores 1.
    Other columns pass through unless an output column has the same name. Empty input produces empty
    output. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, counts = extract_passage_features(texts)
        if model is None:
            scores = np.ones(len(counts))
            attention = np.repeat(1 / counts, counts)
        else:
            scores, attention = model.predict(features, counts)
        # Round off floating-point noise that depends on the other texts in the batch.
        scores = scores.round(9)
        return {
            "score": scores,
            "predicted": (scores >= threshold).astype(np.int32),
            "attention": to_list_array(attention.astype(np.float32), counts),
        }

    score_udf = make_text_udf(
        lambda: score_batch, "score double, predicted int, attention array<float>"
    )
    return with_struct_fields(docs, score_udf("text"))
