"""A quality classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented
by the mean of its embeddings, and a softmax layer maps that to class probabilities. Both layers are trained
by stochastic gradient descent, as in Joulin et al., "Bag of Tricks for Efficient Text Classification".

Training runs in a single task on a bounded sample of the labelled documents. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import Column, arrow_udf, col

from rookhouse.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    rebatch_by_bytes,
)
from rookhouse.llm.columns import select_id_and_text
from rookhouse.llm.words import shingle_hashes, word_hashes
from rookhouse.operators.frames import project, summarize
from rookhouse.operators.joins import broadcast_if_small

THRESHOLD = 0.3

_NUM_CLASSES = 2
# Every example updates the whole output layer, so it uses a lower learning rate than the embeddings.
_OUTPUT_LR_SCALE = 0.1
_BATCH_BYTES = 128 << 10
_OPENING, _CLOSING = "\x02", "\x03"
_REPEAT_MARKER = np.uint64(1)

_Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class QualitySettings:
    """Feature extraction settings and training hyperparameters."""

    bucket_bits: int = 18
    dimensions: int = 8
    word_ngrams: tuple[int, ...] = (1, 2)
    character_ngrams: tuple[int, ...] = (2, 4)
    learning_rate: float = 0.2
    epochs: int = 5
    min_steps: int = 10_000
    """Minimum number of SGD steps. Small training sets run extra epochs to reach it."""
    max_examples: int = 10_000
    """Maximum sample size. The labelled documents with the smallest id hashes are selected."""
    max_example_bytes: int = 24 << 20
    """Total text budget for the sample, which ends with the document that reaches it. Texts are never truncated."""
    seed: int = 0

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield embedding indices and per-text offsets for each n-gram type. Even an empty text has one index per type.

        A word that repeats the previous one is replaced by a repeat marker, so what the model learns
        about repetition generalizes to every word.
        """
        shift = np.uint64(64 - self.bucket_bits)
        words, word_offsets = word_hashes(*flatten_bytes(texts))
        run_starts = run_offsets(words, offsets_to_parent_indices(word_offsets))[:-1]
        marked_words = np.full(len(words), _REPEAT_MARKER)
        marked_words[run_starts] = words[run_starts]
        for ngram_size in self.word_ngrams:
            hashes, offsets = shingle_hashes(marked_words, word_offsets, ngram_size)
            yield (hashes >> shift).view(np.int64), offsets

        max_ngram_size = max(self.character_ngrams, default=0)
        strings = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        padded = "".join(
            _OPENING + text + _CLOSING * max_ngram_size for text in strings
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(
            np.uint64
        ) + np.uint64(1)
        counts = np.fromiter(map(len, strings), np.int64) + 1
        is_ngram_start = np.ones(len(code_points), bool)
        is_ngram_start[
            lengths_to_offsets(counts + max_ngram_size)[1:, None]
            - np.arange(1, max_ngram_size + 1)
        ] = False
        rolling_hashes = np.zeros(len(code_points), np.uint64)
        for step in range(max_ngram_size):
            rolling_hashes[: len(code_points) - step] += code_points[step:]
            rolling_hashes *= GOLDEN_GAMMA
            if step + 1 in self.character_ngrams:
                yield (rolling_hashes[is_ngram_start] >> shift).view(
                    np.int64
                ), lengths_to_offsets(counts)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return np.divide(counts, counts.sum(), dtype=np.float32)


def _iter_examples(
    batches: Iterator[pa.RecordBatch], settings: QualitySettings
) -> Iterator[_Example]:
    """Yield each sampled document's distinct embedding indices, their n-gram counts and its label."""
    remaining_bytes = settings.max_example_bytes
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "text"):
        if remaining_bytes <= 0:
            continue
        features, sizes = list(settings.features(batch["text"])), np.diff(
            flatten_bytes(batch["text"])[1]
        )
        for row in np.flatnonzero(lengths_to_offsets(sizes)[:-1] < remaining_bytes):
            ngrams = np.concatenate(
                [
                    buckets[offsets[row] : offsets[row + 1]]
                    for buckets, offsets in features
                ]
            )
            indices, counts = np.unique(ngrams.astype(np.int32), return_counts=True)
            yield indices, counts.astype(np.min_scalar_type(counts.max())), batch[
                "label"
            ][row].as_py()
        remaining_bytes -= int(sizes.sum())


def _train_sgd(
    examples: list[_Example], settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, _NUM_CLASSES)
    ).astype(np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    if not examples:
        return embeddings, output, bias

    # A mean over thousands of embeddings barely changes at the base learning rate, so scale their
    # rate such that a typical document's mean takes a full gradient step.
    embedding_lr_scale = 1 / float(
        np.median(
            [np.square(_normalize_counts(counts)).sum() for _, counts, _ in examples]
        )
    )
    epochs = max(settings.epochs, math.ceil(settings.min_steps / len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for i, lr in zip(
        order,
        np.linspace(settings.learning_rate, 0, len(order), endpoint=False).tolist(),
    ):
        indices, counts, label = examples[i]
        vectors = embeddings.take(indices, axis=0)
        weights = _normalize_counts(counts)
        mean = weights @ vectors
        error = _softmax(mean @ output + bias)
        error[label] -= 1
        embeddings[indices] = vectors - np.outer(
            weights,
            lr * min(embedding_lr_scale, 1 / (weights @ weights)) * (output @ error),
        )
        output -= _OUTPUT_LR_SCALE * lr * np.outer(mean, error) / (1 + mean @ mean)
        bias -= _OUTPUT_LR_SCALE * lr * error
    return embeddings, output, bias


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) on a sample of document texts, joined on ``doc_id``.

    Null ids, other label values and ids with conflicting labels are ignored, and duplicate ids count once.
    With no training examples, the model scores everything 0.5. Training is deterministic for the same rows.
    """
    valid_labels = project(
        labels.filter("quality IN (0, 1)"), "quality", doc_id="CAST(doc_id AS BIGINT)"
    )
    labels_by_id = summarize(
        valid_labels,
        ["doc_id"],
        label="CAST(min(quality) AS INT)",
        agreed="min(quality) = max(quality)",
    )
    texts = select_id_and_text(documents)
    matched_labels = labels_by_id.filter("agreed").join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    candidates = project(
        matched_labels, "doc_id", "label", draw=f"xxhash64(doc_id, {settings.seed})"
    )
    sample = broadcast_if_small(
        candidates.orderBy("draw").limit(settings.max_examples), settings.max_examples
    )
    sampled_texts = summarize(
        texts.join(sample, "doc_id"), ["draw", "label"], text="min(text)"
    )
    examples = sampled_texts.repartition(1).sortWithinPartitions("draw")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _train_sgd(list(_iter_examples(batches, settings)), settings)
        yield pa.record_batch({"layer": [layer.tobytes() for layer in weights]})

    layers = [
        np.frombuffer(row.layer, np.float32)
        for row in examples.mapInArrow(fit, "layer BINARY").collect()
    ]
    embeddings, output, bias = layers or _train_sgd([], settings)
    return QualityModel(
        settings,
        embeddings.reshape(-1, settings.dimensions),
        output.reshape(-1, _NUM_CLASSES),
        bias,
    )


def _build_score_column(model: QualityModel) -> Column:
    """Build a column with the probability of label 1 for the ``text`` column.

    The layers are linear and binary classification needs only the logit difference, so tasks receive one
    precomputed weight per embedding.
    """
    settings = model.settings
    bias = float(model.bias[1] - model.bias[0])
    weights = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": texts})], _BATCH_BYTES, "text"
        ):
            features = list(settings.features(batch["text"]))
            total = sum(
                np.add.reduceat(weights.take(indices).astype(np.float64), offsets[:-1])
                for indices, offsets in features
            )
            logits = total / sum(np.diff(offsets) for _, offsets in features) + bias
            scores.append(
                _softmax(np.stack([np.zeros_like(logits), logits], axis=1))[:, 1]
            )
        return pa.array(np.concatenate(scores))

    return score(col("text").cast("string"))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the ``score`` (0 to 1) of the full text, and ``predicted`` for each input row.

    ``predicted`` is 1 at or above the threshold. The score depends only on the text, and null text is scored
    as empty. Duplicate rows and null ids are preserved, and other columns are dropped.
    """
    scored = select_id_and_text(documents).select(
        "doc_id", _build_score_column(model).alias("score")
    )
    return project(scored, "*", predicted=f"IF(score >= {threshold}D, 1, 0)")


def drop_low_quality_documents(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, preserving all columns regardless of name."""
    return documents.filter(_build_score_column(model) >= threshold)
