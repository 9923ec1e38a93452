"""Benchmark decontamination: detect training documents that leak benchmark items.

Each passage of each document is used to query a BM25 index of the items. Retrieved candidates are
then verified by measuring question and answer overlap within a single window of the passage.
If the benchmark fits in one index, the corpus is scanned without a shuffle.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bm25 import Bm25Index, CorpusStatistics
from starmart.llm.corpus import document_key, unused_column_name, join_document_values
from starmart.llm.text import ngram_hashes, word_hashes
from starmart.llm.workers import batched_udf
from starmart.operators.frames import union_all
from starmart.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maximum length of a match relative to the item's length, to allow for inserted words.
WINDOW_LENGTH_FACTOR = 1.5
# Keeps a lower bound below its exact value despite floating-point rounding.
_TOLERANCE_FACTOR = 1 - 1e-9
_LEAKS_SCHEMA = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. Matching ignores case, punctuation, whitespace and Unicode form.

    Index terms are n-grams of ``term_words`` words. The overlap of a question or answer is the
    fraction of its words covered by n-grams that also occur in the passage. An item has leaked if
    both overlaps reach ``joint_overlap``, if either reaches ``lone_overlap`` with at least
    ``lone_words`` matched words, or if ``quoted_words`` consecutive words match. An item's
    retrieval threshold is the lower of ``threshold`` and the minimum score that a leak of it can
    have, so retrieval has no false negatives.

    In scripts written without spaces, such as Chinese, Japanese and Thai, each letter is a word.
    Items with fewer than ``min_words`` words are skipped because they would match by chance. The
    number of skipped items is logged as a warning.

    Each index is built from at most roughly ``index_bytes`` of text. A larger benchmark is sharded
    and requires one pass over the corpus per shard. Each pass materializes only the leaks it finds.
    All shards are scored with global statistics, so sharding does not affect the results.
    """

    term_words: int = 3
    threshold: float = 0.15
    joint_overlap: float = 0.5
    lone_overlap: float = 0.8
    lone_words: int = 10
    quoted_words: int = 13
    min_words: int = 5
    index_bytes: int = 16 * 2**20


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col`` to ``docs``, holding an array of the items that each document leaks.

    Each leak has the ``item_id`` and the ``score``, ``question_overlap`` and ``answer_overlap`` of
    the best-matching passage. Leaks are sorted by descending score, then by ascending id.

    ``items`` must have an ``item_id`` and either ``question`` and ``answer`` columns or a ``text``
    column, whose two halves are treated as question and answer. A null or empty part is not
    required to match, and its overlap is null. Items are deduplicated, and an empty benchmark
    produces no leaks.

    Each row of ``docs`` is evaluated only on its full text, so null ids and duplicate rows are
    preserved. Null and empty texts have no leaks. Only ``output_col`` is overwritten, if it exists.
    """
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    items = items.select(
        F.col("item_id").cast("long"), F.array(*text_cols).alias("parts")
    ).distinct()
    item_bytes = F.octet_length(F.array_join("parts", " ")) + 8
    num_items, total_bytes = items.agg(F.count("*"), F.sum(item_bytes)).first()
    num_shards = math.ceil((total_bytes or 1) / settings.index_bytes)
    items = items.withColumn(
        "share", F.pmod(F.xxhash64("item_id", "parts"), num_shards)
    )
    get_statistics = (
        _compute_corpus_statistics(items, settings)
        if num_shards > 1
        else lambda _: None
    )
    indexed_counts = []

    def build_leaks_column(shard_id: int) -> Column:
        shard_df = (
            items.where(F.col("share") == shard_id)
            .drop("share")
            .orderBy("item_id", "parts")
        )
        index = _BenchmarkIndex(shard_df.collect(), settings, get_statistics(shard_id))
        indexed_counts.append(len(index))
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        return batched_udf(
            docs.sparkSession,
            lambda text: broadcast_index.value.leaks(text),
            _LEAKS_SCHEMA,
        )("text")

    def find_shard_leaks(shard_id: int) -> DataFrame:
        scored_df = docs.select(
            document_key().alias("key"), build_leaks_column(shard_id).alias("leaks")
        )
        return materialize(scored_df.where(F.size("leaks") > 0).distinct())

    temp_col = unused_column_name(docs.withColumn(output_col, F.lit(None)), "found")
    if num_shards == 1:
        docs = docs.withColumn(temp_col, build_leaks_column(0))
    else:
        by_document = union_all(map(find_shard_leaks, range(num_shards))).groupBy("key")
        leaks_df = materialize(
            by_document.agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
        )
        docs = join_document_values(docs, leaks_df, temp_col).withColumn(
            temp_col, F.coalesce(temp_col, F.array())
        )
    if num_skipped := num_items - sum(indexed_counts):
        min_words = max(settings.min_words, settings.term_words)
        message = (
            "%d of %d benchmark items have under %d words and are not searched for"
        )
        log.warning(message, num_skipped, num_items, min_words)
    sortable_leaks = F.transform(
        temp_col, lambda leak: F.struct(-leak.score, leak.alias("leak"))
    )
    return docs.withColumn(output_col, F.sort_array(sortable_leaks)["leak"]).drop(
        temp_col
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that leak a benchmark item, preserving all columns."""
    leaks_col = unused_column_name(docs, "leaks")
    return (
        find_leaks(docs, items, settings, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _hash_words(text: str | None) -> np.ndarray:
    return word_hashes(text, split_unspaced=True)


def _item_terms(
    parts: Sequence[str | None], settings: LeakSettings
) -> tuple[np.ndarray, int]:
    """Return an item's term hashes (empty if it is too short) and its question's word count."""
    first, *rest = map(_hash_words, parts)
    words = np.concatenate([first, *rest])
    indexed_words = words if len(words) >= settings.min_words else words[:0]
    return ngram_hashes(indexed_words, settings.term_words), (
        len(first) if rest else (len(words) + 1) // 2
    )


def _compute_corpus_statistics(
    items: DataFrame, settings: LeakSettings
) -> Callable[[int], CorpusStatistics]:
    """Compute global statistics and return a function that collects them for one shard's terms."""

    def compute_signed_hashes(parts: list[str | None]) -> np.ndarray:
        return _item_terms(parts, settings)[0].view(np.int64)

    terms = batched_udf(items.sparkSession, compute_signed_hashes, "array<long>")(
        "parts"
    )
    hashed_df = materialize(items.select("share", terms.alias("terms")))
    num_terms = F.size("terms")
    totals = (
        hashed_df.where(num_terms > 0)
        .agg(F.count("*"), F.sum(num_terms), F.max(num_terms))
        .fillna(0)
        .first()
    )
    item_terms_df = hashed_df.select(
        "share", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freqs_df = item_terms_df.groupBy("term").agg(
        F.count("*").alias("n"), F.collect_set("share").alias("of")
    )
    cross_shard_df = materialize(doc_freqs_df.where(F.size("of") > 1))

    def get_statistics(shard_id: int) -> CorpusStatistics:
        shard_terms = (
            cross_shard_df.where(F.array_contains("of", shard_id)).drop("of").toArrow()
        )
        doc_freqs = pd.Series(
            shard_terms["n"].to_numpy(), shard_terms["term"].to_numpy().view(np.uint64)
        )
        return CorpusStatistics(*totals, doc_freqs)

    return get_statistics


class _BenchmarkIndex:
    """An index of benchmark items. Passages overlap by 50%, and any match fits in one stride."""

    def __init__(
        self,
        items: Sequence[tuple[int, list[str]]],
        settings: LeakSettings,
        whole: CorpusStatistics | None = None,
    ):
        self._settings = settings
        self._ids = []
        self._question_words = []
        terms = []
        for item_id, parts in items:
            hashes, question_words = _item_terms(parts, settings)
            if len(hashes):
                self._ids.append(item_id)
                self._question_words.append(question_words)
                terms.append(hashes)
        self._index = Bm25Index(terms, whole=whole)
        max_length = whole.longest if whole else max(map(len, terms), default=0)
        self._stride = math.ceil(WINDOW_LENGTH_FACTOR * max(max_length, 1))
        self._index.set_bars(np.array([self._bar(item) for item in range(len(terms))]))

    def __len__(self) -> int:
        return len(self._ids)

    def leaks(self, text: str | None) -> list[tuple]:
        best_matches = {}
        terms = self._index.terms(
            ngram_hashes(_hash_words(text), self._settings.term_words)
        )
        for passage in self._passages(terms):
            query = passage[passage >= 0].tolist()
            for item, score in self._index.search(query):
                is_better = item not in best_matches or score > best_matches[item][0]
                if is_better and (overlaps := self._verified(item, passage)):
                    best_matches[item] = (round(score, 9), *overlaps)
        return [(self._ids[item], *leak) for item, leak in best_matches.items()]

    def _bar(self, item: int) -> float:
        """Return a lower bound on the item's score in any passage that ``_verified`` accepts."""
        settings = self._settings
        weights = self._index.shares_of(item)
        ngram_offset = settings.term_words - 1
        question_words = self._question_words[item]

        def count_required_words(overlap: float, num_words: int) -> int:
            return math.ceil(overlap * num_words * _TOLERANCE_FACTOR)

        def compute_min_score(num_words: int, term_weights: np.ndarray) -> float:
            return np.sort(term_weights)[
                : math.ceil(num_words / settings.term_words)
            ].sum()

        part_sizes = question_words, len(weights) + ngram_offset - question_words
        min_joint_words = sum(
            count_required_words(settings.joint_overlap, size) for size in part_sizes
        )
        scores = [
            settings.threshold,
            compute_min_score(max(min_joint_words, settings.min_words), weights),
        ]
        for size, part_weights in zip(
            part_sizes,
            (
                weights[:question_words],
                weights[max(question_words - ngram_offset, 0) :],
            ),
        ):
            min_part_words = max(
                count_required_words(settings.lone_overlap, size), settings.lone_words
            )
            if min_part_words <= size:
                scores.append(compute_min_score(min_part_words, part_weights))
        if (run_length := max(settings.quoted_words - ngram_offset, 1)) <= len(weights):
            scores.append(np.convolve(weights, np.ones(run_length), "valid").min())
        return max(min(scores), weights.min()) * _TOLERANCE_FACTOR

    def _passages(self, terms: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passages in which WAND can find a first pivot, using a vectorised prefilter."""
        positions = np.flatnonzero(terms >= 0)
        stride_bounds = np.bincount(
            positions // self._stride, self._index.bounds[terms[positions]], minlength=2
        )
        for i in np.flatnonzero(stride_bounds[:-1] + stride_bounds[1:] >= 1):
            yield terms[i * self._stride : (i + 2) * self._stride]

    def _verified(self, item: int, passage: np.ndarray) -> list[float | None] | None:
        """Return the overlaps for the best window of ``passage`` that leaks the item, or None."""
        terms = self._index.terms_of(item)
        if not self._overlaps(item, np.isin(terms, passage)):
            return None
        overlaps = (
            self._overlaps(item, np.isin(terms, window))
            for window in _candidate_windows(passage, terms)
        )
        return next(filter(None, overlaps), None)

    def _overlaps(self, item: int, match_mask: np.ndarray) -> list[float | None] | None:
        """Return the question and answer overlaps, or None if the matched terms are not a leak."""
        settings = self._settings
        covered = np.convolve(match_mask, np.ones(settings.term_words)) > 0
        parts = np.split(covered, [self._question_words[item]])
        non_empty_parts = [part for part in parts if len(part)]
        is_joint_match = all(
            part.mean() >= settings.joint_overlap for part in non_empty_parts
        )
        is_part_match = any(
            part.mean() >= settings.lone_overlap and part.sum() >= settings.lone_words
            for part in non_empty_parts
        )
        longest_run = np.diff(np.flatnonzero(np.r_[True, ~match_mask, True])).max() - 1
        is_quoted = longest_run + settings.term_words - 1 >= settings.quoted_words
        if (
            is_part_match
            or is_quoted
            or (is_joint_match and covered.sum() >= settings.min_words)
        ):
            return [float(part.mean()) if len(part) else None for part in parts]
        return None


def _candidate_windows(passage: np.ndarray, terms: np.ndarray) -> Iterator[np.ndarray]:
    """Return windows of ``passage`` slightly longer than ``terms``, most distinct matches first.

    Each window starts at a matching term. Windows whose hits all fall in another are skipped.
    """
    width = math.ceil(WINDOW_LENGTH_FACTOR * len(terms))
    positions = np.flatnonzero(np.isin(passage, terms))
    hits = list(zip(positions.tolist(), passage[positions].tolist()))
    window_counts = Counter()
    left = 0
    distinct_by_start = Counter()
    for position, term in hits:
        window_counts[term] += 1
        while hits[left][0] <= position - width:
            evicted_term = hits[left][1]
            window_counts[evicted_term] -= 1
            if not window_counts[evicted_term]:
                del window_counts[evicted_term]
            left += 1
        distinct_by_start[hits[left][0]] = len(window_counts)
    return (
        passage[start : start + width] for start, _ in distinct_by_start.most_common()
    )
