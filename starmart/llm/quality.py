"""Score document quality with a factorisation machine.

The model uses hashed words, text structure statistics and row metadata as features, along with all
pairwise interactions. For example, heavy capitalisation can be acceptable in a short text but
indicate low quality in a long one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from numbers import Number

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.corpus import bounded_sample, first_rows, row_hash, unused_column_name
from starmart.llm.factorisation import FactorisationMachine, SparseRow
from starmart.llm.text import (
    CharClass,
    code_points,
    classify_code_points,
    ngram_hashes,
    chunk_text,
    word_hashes,
)
from starmart.llm.workers import batched_udf
from starmart.storage.scratch import materialize

WORD_BITS = 15
WORD_FEATURES = 2**WORD_BITS
METADATA_FEATURES = 2**12
NUM_STATISTICS = len(CharClass) + 7
NUM_FEATURES = WORD_FEATURES + METADATA_FEATURES + NUM_STATISTICS
# Statistics are scaled to units of this many standard deviations, then clipped to [-2, 2].
DEVIATIONS_PER_UNIT = 2.5
MIN_DEVIATION = 0.05
# Small training sets get extra epochs, up to these step and epoch limits.
SMALL_SET_STEPS = 4_000
SMALL_SET_EPOCHS = 100
_FEATURES_SCHEMA = (
    "struct<features:array<int>,values:array<float>,statistics:array<double>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine, its ``metadata`` columns, and the mean and scale of each statistic."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    middles: np.ndarray
    units: np.ndarray

    def score(self, text: str | None, *metadata: object) -> float:
        row = _build_feature_row(
            *_extract_features(text, *metadata), self.middles, self.units
        )
        return self.machine.probability(*row)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    sample_size: int = 6_000,
    rank: int = 8,
    epochs: int = 4,
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``sample_size`` documents are sampled by id hash, and their texts are not truncated.
    Null ids and labels are ignored. Multiple labels for an id are averaged, and documents sharing
    an id are deduplicated with a row hash as the tiebreaker. ``metadata`` names additional feature
    columns of ``docs``: numbers are bucketed by order of magnitude, and all other values, including
    null, are treated as categorical.

    With no labelled documents the model scores everything 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = F.broadcast(bounded_sample(doc_labels, "doc_id", sample_size))

    input_cols = ["text", *(f"metadata_{i}" for i in range(len(metadata)))]
    training_docs = (
        docs.select("doc_id", "text", *metadata)
        .toDF("doc_id", *input_cols)
        .join(sample, "doc_id")
    )
    features_udf = batched_udf(docs.sparkSession, _extract_features, _FEATURES_SCHEMA)
    with_features = training_docs.select(
        "doc_id",
        "label",
        row_hash(training_docs).alias("tie"),
        features_udf(*input_cols).alias("description"),
    )
    examples = first_rows(with_features, "doc_id", "tie").select(
        "doc_id", "label", "description.*"
    )
    examples = examples.toArrow().sort_by("doc_id")

    features, values, statistics = (
        [entry.values.to_numpy() for entry in examples[name]]
        for name in ("features", "values", "statistics")
    )
    training_stats = np.array(statistics or [np.zeros(NUM_STATISTICS)])
    means = training_stats.mean(axis=0)
    scales = DEVIATIONS_PER_UNIT * np.maximum(training_stats.std(axis=0), MIN_DEVIATION)
    rows = [
        _build_feature_row(*example, means, scales)
        for example in zip(features, values, statistics)
    ]
    steps = max(epochs * len(rows), min(SMALL_SET_STEPS, SMALL_SET_EPOCHS * len(rows)))
    machine = FactorisationMachine.fit(
        rows, examples["label"].to_pylist(), NUM_FEATURES, rank, steps
    )
    return QualityModel(machine, tuple(metadata), means, scales)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality as ``output_col``.

    Each row is scored only on its full text and metadata, so null ids and duplicate rows are
    preserved, and identical rows get identical scores. A null text is treated as empty. An existing
    ``output_col`` is replaced; all other columns are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = batched_udf(
        docs.sparkSession, lambda *row: broadcast_model.value.score(*row), "double"
    )
    return docs.withColumn(output_col, score_udf("text", *model.metadata))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    score_col = unused_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _hash_metadata_feature(column_index: int, value: object) -> int:
    if isinstance(value, Number) and math.isfinite(value):
        value = (value > 0, value < 0, math.frexp(value)[1])
    return (
        WORD_FEATURES
        + xxh3_64_intdigest(repr(value).encode(), column_index) % METADATA_FEATURES
    )


def _extract_features(
    text: str | None, *metadata: object
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row's hashed word and metadata feature indexes, their values, and text statistics."""
    words = word_hashes(text)
    unique_words, counts = np.unique(words, return_counts=True)
    word_buckets = _distinct(unique_words >> np.uint64(64 - WORD_BITS))
    metadata_buckets = sorted(
        {_hash_metadata_feature(*entry) for entry in enumerate(metadata)}
    )
    features = np.append(word_buckets, metadata_buckets).astype(np.int32)
    values = np.ones(len(features), np.float32)
    values[: len(word_buckets)] /= math.sqrt(len(word_buckets) or 1)
    return features, values, _text_statistics(text or "", words, counts)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _text_statistics(text: str, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute character class frequencies, word count and length, and five repetition metrics."""
    class_counts = sum(
        np.bincount(classify_code_points(code_points(chunk)), minlength=len(CharClass))
        for chunk in chunk_text(text)
    )
    n_words = max(len(words), 1)
    trigrams = ngram_hashes(words, 3)
    lines = [line for line in text.split("\n") if line]
    return np.array(
        [
            *np.sqrt(class_counts / max(len(text), 1)),
            math.log(n_words),
            math.log1p(class_counts[: CharClass.DIGIT + 1].sum() / n_words),
            (len(words) - len(counts)) / n_words,
            (counts.max(initial=1) - 1) / n_words,
            np.count_nonzero(words[1:] == words[:-1]) / n_words,
            (len(trigrams) - len(_distinct(trigrams))) / n_words,
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        ]
    )


def _build_feature_row(
    features: np.ndarray,
    values: np.ndarray,
    statistics: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
) -> SparseRow:
    scaled = np.clip((statistics - means) / scales, -2, 2)
    statistic_indexes = np.arange(NUM_FEATURES - NUM_STATISTICS, NUM_FEATURES)
    return np.append(features, statistic_indexes), np.append(values, scaled)
