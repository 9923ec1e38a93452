"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import bounded_sample
from starmart.llm.text import (
    CharClass,
    code_points,
    classify_code_points,
    ngram_hashes,
    chunk_text,
)
from starmart.llm.workers import batched_udf, iter_arrow_rows, ship_library

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
KMEANS_ITERATIONS = 8
_PREDICTION_SCHEMA = "struct<lang:string,nearest:string,score:double>"
_CENTROIDS_SCHEMA = "lang string, radius double, centroid array<float>"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose ``centroids`` has one unit column per entry of ``langs`` and ``radii``."""

    rarity: np.ndarray
    langs: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def verdict(self, text: str | None) -> tuple[str, str, float]:
        features, weights = _tfidf_vector(text, self.rarity)
        if not len(features) or not self.langs:
            return UNDETERMINED, UNDETERMINED, 0.0
        similarities = weights @ self.centroids.take(features, axis=0)
        best = similarities.argmax()
        nearest = self.langs[best]
        score = min(float(similarities[best]), 1.0)
        return (
            nearest if 1 - score <= self.radii[best] else UNDETERMINED,
            nearest,
            score,
        )


def train_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    coverage: float = 0.99,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the ``docs`` that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all training rows. Each language's centroids are fitted
    with spherical k-means on up to ``sample_per_language`` distinct full texts. Its radius is the
    ``coverage`` quantile of those texts' cosine distances to their nearest centroid.

    The model is broadcast to every worker and takes 256 KiB per centroid, so more than
    ``max_languages`` languages raises ``ValueError``.
    """
    ship_library(docs.sparkSession)
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled_df = docs.filter(is_valid).select("lang", "text")
    partial_counts_df = labelled_df.select("text").mapInArrow(
        _count_document_frequencies, "feature long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    idf = (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)

    fit = partial(_fit_language, idf, centroids_per_language, coverage)
    sample_df = bounded_sample(
        labelled_df, "text", sample_per_language, "lang", max_languages
    )
    fitted = sample_df.groupBy("lang").applyInArrow(
        lambda texts: fit(texts), _CENTROIDS_SCHEMA
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    langs = fitted["lang"].to_pylist()
    radii = fitted["radius"].to_numpy()
    return LanguageModel(idf, langs, np.ascontiguousarray(centroids.T), radii)


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add ``output_col`` to ``docs``, holding a struct of ``lang``, ``nearest`` and ``score``.

    ``nearest`` is the language of the nearest centroid, with ties broken alphabetically, and
    ``score`` is the cosine similarity to it. ``lang`` equals ``nearest``, or ``und`` if the text is
    outside that language's radius. Texts that are null, empty or contain no letters get ``und`` in
    both fields and a score of 0, as do all texts if the model was trained on no rows.

    Each row is classified only on its full text, so null ids and duplicate rows are preserved.
    Only ``output_col`` is overwritten, if it exists.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = batched_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.verdict(text),
        _PREDICTION_SCHEMA,
    )
    return docs.withColumn(output_col, predict_udf("text"))


def _ngram_counts(text: str | None) -> SparseVector:
    """Count hashed character n-grams of length 1 to 3, including word boundaries."""
    return reduce(_add_sparse_vectors, map(_chunk_ngram_counts, chunk_text(text)))


def _add_sparse_vectors(one: SparseVector, other: SparseVector) -> SparseVector:
    counts = np.bincount(*map(np.concatenate, zip(one, other)))
    return np.flatnonzero(counts), counts[counts > 0]


def _chunk_ngram_counts(piece: str) -> SparseVector:
    char_codes = code_points(f" {unicodedata.normalize('NFC', piece).lower()} ")
    char_classes = classify_code_points(char_codes)
    if char_classes.min() > CharClass.UPPER:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    in_word = char_classes <= CharClass.MARK.value
    letters = np.where(in_word, char_codes, ord(" ")).astype(np.uint64)
    ngrams = [
        ngram_hashes(letters, 1)[in_word],
        ngram_hashes(letters, 2)[in_word[:-1] | in_word[1:]],
        ngram_hashes(letters, 3)[in_word[1:-1]],
    ]
    features = np.concatenate(ngrams) >> np.uint64(64 - FEATURE_BITS)
    return np.unique(features.astype(np.uint32), return_counts=True)


def _tfidf_vector(text: str | None, rarity: np.ndarray) -> SparseVector:
    """Return a text's L2-normalised sparse TF-IDF vector, given the IDF weights in ``rarity``."""
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * rarity.take(features)
    return features, weights / (np.linalg.norm(weights) or 1)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies in one partition. An extra last feature holds the row count."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for (text,) in iter_arrow_rows(batch["text"]):
            doc_freqs[_ngram_counts(text)[0]] += 1
    features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _sum_by_cluster(vectors: list[SparseVector], clusters: np.ndarray) -> np.ndarray:
    sums = np.zeros((clusters.max() + 1, NUM_FEATURES), np.float32)
    for (features, weights), cluster in zip(vectors, clusters):
        sums[cluster, features] += weights
    return np.ascontiguousarray(sums.T)


def _fit_language(
    rarity: np.ndarray, count: int, coverage: float, texts: pa.Table
) -> pa.Table:
    """Fit spherical k-means to one language's sample, initialised by distinct feature count."""
    vectors = [
        _tfidf_vector(text, rarity)
        for (text,) in iter_arrow_rows(texts.sort_by("text")["text"])
    ]
    vectors.sort(key=lambda vector: len(vector[0]))
    assignments = np.arange(len(vectors)) * count // len(vectors)
    for _ in range(KMEANS_ITERATIONS):
        clusters = np.unique(assignments, return_inverse=True)[1]
        sums = _sum_by_cluster(vectors, clusters)
        norms = np.maximum(np.linalg.norm(sums, axis=0), 1)
        similarities = _cosine_similarities(vectors, sums) / norms
        assignments = similarities.argmax(axis=1)
        if (assignments == clusters).all():
            break

    # Leave-one-out: exclude each text from its own centroid so that it is scored like unseen data.
    assigned_idx = np.arange(len(vectors)), clusters
    dot_product = similarities[assigned_idx] * norms[clusters]
    norm = norms[clusters]
    similarities[assigned_idx] = (dot_product - 1) / np.sqrt(
        np.maximum(norm**2 - 2 * dot_product + 1, 1)
    )
    radius = float(np.quantile(1 - similarities.max(axis=1), coverage))
    return pa.table(
        {
            "lang": pa.repeat(texts["lang"][0], len(norms)),
            "radius": pa.repeat(radius, len(norms)),
            "centroid": pa.array(list((sums / norms).T), pa.list_(pa.float32())),
        }
    )
