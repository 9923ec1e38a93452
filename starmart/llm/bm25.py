"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Scores are normalised by each item's self-score, so 1 means the query contains all of its terms.
Each item can have its own score threshold. Its posting weights are divided by that threshold,
which keeps WAND exact.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import fsum, inf
from operator import attrgetter

import numpy as np
import pandas as pd

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 32


@dataclass(frozen=True)
class CorpusStatistics:
    """Item count, total length and maximum item length across all index shards.

    ``holders`` maps term hashes to document frequencies. Terms unique to one shard may be omitted.
    """

    count: int
    length: int
    longest: int
    holders: pd.Series


class Bm25Index:
    """An inverted index of items, given as arrays of term hashes and identified by list position.

    When indexing a shard, pass the global statistics as ``whole`` to get the same scores as a
    single index over all items.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        block_size: int = BLOCK_POSTINGS,
        whole: CorpusStatistics | None = None,
    ):
        lengths = np.array([len(terms) for terms in items], np.int64)
        hashes = np.concatenate([np.empty(0, np.uint64), *items])
        vocabulary, self._item_terms = np.unique(hashes, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._item_starts = np.r_[0, np.cumsum(lengths)]

        num_items = max(len(items), 1)
        item_ids = np.repeat(np.arange(len(items)), lengths)
        postings, posting_indices, term_freqs = np.unique(
            self._item_terms * num_items + item_ids,
            return_inverse=True,
            return_counts=True,
        )
        terms, self._items = np.divmod(postings, num_items)
        local_doc_freqs = np.bincount(terms)
        doc_freqs = local_doc_freqs
        total_length = len(hashes)
        if whole:
            global_doc_freqs = whole.holders.reindex(
                vocabulary, fill_value=0
            ).to_numpy()
            doc_freqs = np.maximum(local_doc_freqs, global_doc_freqs)
            total_length = whole.length
            num_items = whole.count
        idf = np.log1p((num_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (
            1 - B + B * lengths[self._items] * num_items / max(total_length, 1)
        )
        weights = idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self._weights = weights / np.bincount(self._items, weights)[self._items]
        self._shares = (self._weights / term_freqs)[posting_indices]

        self._block_postings = block_size
        self._starts = np.r_[0, np.cumsum(local_doc_freqs)]
        self._opens_block = (
            np.arange(len(terms)) - self._starts[terms]
        ) % block_size == 0
        self._block_starts = np.r_[0, np.cumsum(-(-local_doc_freqs // block_size))]
        self._bars = np.ones(len(items))
        self.set_bars(self._bars)

    def set_bars(self, item_thresholds: np.ndarray) -> None:
        """Set positive per-item thresholds, the units for search thresholds and ``bounds``."""
        self._weights *= (self._bars / item_thresholds)[self._items]
        self._bars = item_thresholds
        self._block_bounds = np.maximum.reduceat(
            self._weights, np.flatnonzero(self._opens_block)
        )
        self.bounds = np.maximum.reduceat(self._weights, self._starts[:-1])

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to term ids, using -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(hashes)

    def terms_of(self, item: int) -> np.ndarray:
        return self._item_terms[self._item_starts[item] : self._item_starts[item + 1]]

    def shares_of(self, item: int) -> np.ndarray:
        """Return each ``terms_of`` entry's score contribution. Repeats split the term's weight."""
        return self._shares[self._item_starts[item] : self._item_starts[item + 1]]

    def search(
        self, terms: Iterable[int], threshold: float = 1
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item reaching ``threshold`` times its own threshold."""
        cursors = [self._cursor(term) for term in sorted(set(terms))]
        while True:
            cursors.sort(key=attrgetter("item"))
            prefix_bounds = zip(cursors, accumulate(cursor.bound for cursor in cursors))
            pivot = next(
                (cursor.item for cursor, bound in prefix_bounds if bound >= threshold),
                inf,
            )
            if pivot == inf:
                return
            active = [cursor for cursor in cursors if cursor.item <= pivot]
            block_bounds, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in active)
            )
            if sum(block_bounds) < threshold:
                next_item = (
                    cursors[len(active)].item if len(active) < len(cursors) else inf
                )
                target = min(*block_ends, next_item)
            elif active[0].item < pivot:
                target = pivot
            else:
                if (score := fsum(cursor.weight() for cursor in active)) >= threshold:
                    yield int(pivot), float(score * self._bars[pivot])
                target = pivot + 1
            for cursor in active:
                cursor.advance(target)

    def _cursor(self, term: int) -> "_Cursor":
        postings = slice(*self._starts[term : term + 2])
        block_bounds = self._block_bounds[slice(*self._block_starts[term : term + 2])]
        items = self._items[postings]
        weights = self._weights[postings]
        return _Cursor(
            items, weights, self.bounds[term], block_bounds, self._block_postings
        )


class _Cursor:
    """A cursor over one term's posting list. ``item`` is infinite once the list is exhausted."""

    def __init__(
        self,
        items: np.ndarray,
        weights: np.ndarray,
        bound: float,
        block_bounds: np.ndarray,
        size: int,
    ):
        self.item = items[0]
        self.bound = bound
        self._at = 0
        self._items = items
        self._weights = weights
        self._blocks = block_bounds
        self._size = size

    def weight(self) -> float:
        return self._weights[self._at]

    def advance(self, item: float) -> None:
        self._at = bisect_left(self._items, item, self._at)
        self.item = self._items[self._at] if self._at < len(self._items) else inf

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the max weight and exclusive end item of the block that would hold ``item``."""
        position = bisect_left(self._items, item, self._at)
        if position == len(self._items):
            return 0.0, inf
        block = position // self._size
        return self._blocks[block], self._items[: (block + 1) * self._size][-1] + 1
