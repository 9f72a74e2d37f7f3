"""A sentence-level toxicity model trained on document labels (multiple-instance learning).

Each sentence has a logistic score ``p``, and a document is toxic if any sentence is: its score
is the noisy-or ``1 - prod(1 - p)``. Maximising the likelihood of the document labels lets the
model identify toxic sentences without sentence-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from reqsift.llm.frames import add_text_batch_columns, document_key, whole_text
from reqsift.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    counts_to_bounds,
    mix64,
    run_starts,
)
from reqsift.validation import require_columns

FEATURE_BITS = 21
_STEM_BYTES = (4, 6, 8)
_ENDS_SENTENCE = bytes(byte in b".!?\n" for byte in range(256))
_DOCUMENTS_PER_STEP = 32
_PRIOR_DOCUMENTS = 4
_INITIAL_WEIGHT = 3.0

_RESULT_SCHEMA = (
    "score double, n_sentences long, "
    "offending_sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Settings for training on the Spark driver with a bounded sample of labelled documents.

    The sample takes whole documents in hash order, up to ``max_documents`` and ``max_bytes``.
    AdaGrad runs for at least ``steps`` updates and at least ``epochs`` passes.
    """

    max_documents: int = 20_000
    max_bytes: int = 32 << 20
    epochs: int = 6
    steps: int = 600
    learning_rate: float = 1.0
    l1_penalty: float = 0.3


class ToxicityModel(NamedTuple):
    """Weights of hashed words and stems, and the bias (log-odds of a sentence with no features)."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """A sentence batch; sentence ``i`` spans words ``bounds[i]:bounds[i + 1]`` of text ``rows[i]``.

    ``features`` concatenates the distinct hashed words and stems of each sentence, and
    ``sizes`` holds the number of features per sentence.
    """

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    texts: int

    @staticmethod
    def of(words: Words) -> Sentences:
        delimiters = np.flatnonzero(
            np.frombuffer(words.data.translate(_ENDS_SENTENCE), dtype=bool)
        )
        bounds = np.searchsorted(words.starts, delimiters)
        bounds = bounds[run_starts(bounds)]
        sentence_bits = np.repeat(
            np.arange(len(bounds) - 1) << FEATURE_BITS, np.diff(bounds)
        )
        hashes = [
            words.hashes,
            *(mix64(words.heads << 64 - 8 * size) for size in _STEM_BYTES),
        ]
        packed_keys = (
            (np.stack(hashes) >> 64 - FEATURE_BITS).view(np.int64) | sentence_bits
        ).ravel()
        packed_keys.sort()
        packed_keys = packed_keys[run_starts(packed_keys)]
        features = (packed_keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
        sizes = np.bincount(packed_keys >> FEATURE_BITS)
        return Sentences(
            features, sizes, bounds, words.rows[bounds[:-1]], len(words.counts)
        )

    def hazards(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Return ``-log(1 - p)`` per sentence and per text; on this scale noisy-or is a sum."""
        margins = np.add.reduceat(
            model.weights.take(self.features), counts_to_bounds(self.sizes)[:-1]
        )
        hazards = np.logaddexp(0, margins.astype(np.float64) + model.bias)
        return hazards, np.bincount(self.rows, hazards, minlength=self.texts).astype(
            np.float64
        )


# A mini-batch: global feature ids, sentences with features indexed into them, and document labels.
_Batch = tuple[np.ndarray, Sentences, np.ndarray]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train the model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values and nulls are ignored, and a document with conflicting labels counts as toxic.
    Without toxic examples the model flags nothing. Training is deterministic for the same rows.
    """
    texts, is_toxic = _collect_labelled_sample(documents, labels, settings)
    if not is_toxic.any():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), -np.inf)
    batches = []
    for start in range(0, len(texts), _DOCUMENTS_PER_STEP):
        chunk = slice(start, start + _DOCUMENTS_PER_STEP)
        sentences = Sentences.of(Words(texts[chunk], ALPHANUMERIC_TABLE))
        feature_ids, local_ids = np.unique(sentences.features, return_inverse=True)
        batches.append(
            (
                feature_ids,
                sentences._replace(features=local_ids.astype(np.int32)),
                is_toxic[chunk],
            )
        )
    initial_weights = _initialize_weights(batches, is_toxic.mean())
    weights = initial_weights.copy()
    # The L1 penalty applies at or above the initial weight, split evenly over a feature's batches.
    batch_counts = np.zeros_like(weights)
    for feature_ids, _, _ in batches:
        batch_counts[feature_ids] += 1
    n_sentences = sum(len(sentences.rows) for _, sentences, _ in batches)
    bias = np.log(is_toxic.sum() / max(n_sentences, 1))
    bias_grad_sq_sum = 1.0
    grad_sq_sums = np.ones_like(weights)
    for _ in range(max(settings.epochs, -(-settings.steps // len(batches)))):
        for feature_ids, sentences, batch_labels in batches:
            logit_grads = _compute_logit_gradients(
                sentences, ToxicityModel(weights[feature_ids], bias), batch_labels
            )
            gradient = np.bincount(
                sentences.features, np.repeat(logit_grads, sentences.sizes)
            )
            grad_sq_sums[feature_ids] += gradient**2
            penalty = (
                settings.l1_penalty
                * (weights[feature_ids] >= initial_weights[feature_ids])
                / batch_counts[feature_ids]
            )
            update = (gradient + penalty) / np.sqrt(grad_sq_sums[feature_ids])
            # Keep weights non-negative so that benign words cannot offset toxic ones.
            weights[feature_ids] = np.maximum(
                weights[feature_ids] - settings.learning_rate * update, 0
            )
            bias_grad_sq_sum += logit_grads.sum() ** 2
            bias -= (
                settings.learning_rate * logit_grads.sum() / np.sqrt(bias_grad_sq_sum)
            )
    return ToxicityModel(weights, float(bias))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted``, ``n_sentences`` and ``offending_sentences`` from the text only.

    A sentence ends at ``.``, ``!``, ``?`` or a newline. A text without words scores 0, and a score
    at or above the threshold is predicted 1. A flagged document lists its highest-scoring sentence
    and all others that meet the threshold, with spans as zero-based code point offsets.
    """
    require_columns(documents, ["text"], "the documents")
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = Words(texts, ALPHANUMERIC_TABLE)
        sentences = Sentences.of(words)
        sentence_scores, doc_scores = (
            -np.expm1(-h)
            for h in sentences.hazards(ToxicityModel(broadcast_weights.value, bias))
        )
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.rows, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[sentences.rows])
        first_words = sentences.bounds[flagged]
        spans = words.character_spans(first_words, sentences.bounds[flagged + 1] - 1)
        scored_spans = pa.StructArray.from_arrays(
            [*spans, sentence_scores[flagged]], ["start", "end", "score"]
        )
        return {
            "score": doc_scores,
            "n_sentences": words.per_text(sentences.bounds[:-1]),
            "offending_sentences": pa.ListArray.from_arrays(
                counts_to_bounds(words.per_text(first_words)), scored_spans
            ),
        }

    scored = add_text_batch_columns(
        documents, whole_text(), _RESULT_SCHEMA, lambda: score_batch
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _initialize_weights(batches: list[_Batch], base_rate: float) -> np.ndarray:
    """Assign positive initial weights to features whose toxic rate is well above the base rate.

    Noisy-or needs only one toxic term per document, so zero initialisation would miss the others.
    """
    doc_counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.float32)
    for feature_ids, sentences, batch_labels in batches:
        has_feature = np.zeros((sentences.texts, len(feature_ids)), dtype=bool)
        has_feature[np.repeat(sentences.rows, sentences.sizes), sentences.features] = (
            True
        )
        doc_counts[:, feature_ids] += has_feature.sum(axis=0), has_feature[
            batch_labels
        ].sum(axis=0)
    smoothed_rate = (doc_counts[1] + _PRIOR_DOCUMENTS * base_rate) / (
        doc_counts[0] + _PRIOR_DOCUMENTS
    )
    excess_rate = (smoothed_rate - base_rate) / max(1 - base_rate, 0.01)
    return np.where(excess_rate > 0.5, _INITIAL_WEIGHT * excess_rate, 0).astype(
        np.float32
    )


def _compute_logit_gradients(
    sentences: Sentences, model: ToxicityModel, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the gradient of the document log loss with respect to each sentence's logit."""
    sentence_hazards, doc_hazards = sentences.hazards(model)
    hazard_grads = np.where(is_toxic, -1 / np.expm1(np.clip(doc_hazards, 1e-12, 50)), 1)
    return hazard_grads[sentences.rows] * -np.expm1(-sentence_hazards)


def _collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, settings: ToxicityTrainingSettings
) -> tuple[pa.Array, np.ndarray]:
    require_columns(documents, ["doc_id", "text"], "the documents")
    require_columns(labels, ["doc_id", "toxic"], "the labels")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_documents)
    )
    sampling_key = xxhash64(document_key()).alias("draw")
    texts = documents.select("doc_id", sampling_key, whole_text().alias("text"))
    sizes = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("draw", "toxic", octet_length("text").cast("long").alias("size"))
        .filter(col("size") <= settings.max_bytes)
        .distinct()
        .orderBy("draw")
        .limit(settings.max_documents)
        .toArrow()
    )
    within_budget = sizes.filter(
        np.cumsum(sizes["size"].to_numpy()) <= settings.max_bytes
    )
    selected_keys = broadcast(documents.sparkSession.createDataFrame(within_budget))
    sample = (
        texts.join(selected_keys, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()
