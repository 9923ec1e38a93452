"""Compute per-source targets for a data mix and assign blocks to shard slots.

Slot assignment is deterministic given the seed and the source sizes, so any task can compute any
shard, and a retried task produces the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FEISTEL_ROUNDS = 6
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    A capped source's shortfall is redistributed to the others, also by weight. If every source with
    a positive weight is exhausted, the targets sum to less than ``total``.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    weighted_sources = [
        (i, Fraction(weight)) for i, weight in enumerate(weights) if weight
    ]
    for i, weight in sorted(
        weighted_sources, key=lambda source: sizes[source[0]] / source[1]
    ):
        target = min(
            remaining * weight / remaining_weight, Fraction(max_epochs) * sizes[i]
        )
        targets[i] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - weight
    return targets


def permute_indexes(indexes: np.ndarray, count: int, seed: Sequence[int]) -> np.ndarray:
    """Map ``indexes`` through a pseudorandom permutation of ``range(count)``.

    Uses a Feistel network over a slightly larger range, reapplying it to out-of-range results
    (cycle walking). The permutation is never held in memory.
    """
    half_bits = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    round_keys = np.random.SeedSequence(seed).generate_state(FEISTEL_ROUNDS, np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(1) << half_bits)
        for key in round_keys:
            hashed = (right + key) * _HASH_MULTIPLIERS[0]
            hashed = (hashed ^ (hashed >> np.uint64(31))) * _HASH_MULTIPLIERS[1]
            left, right = right, left ^ (hashed >> (np.uint64(64) - half_bits))
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _capped_multinomial(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Randomly allocate ``n_slots`` in proportion to ``quotas``, resampling any overflow."""
    counts = np.zeros_like(quotas)
    while remaining_slots := n_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining_slots, capacity / capacity.sum()), capacity
        )
    return counts


@dataclass(frozen=True)
class Schedule:
    """Schedule for sampling ``words`` from sources of given ``sizes``, in blocks, into equal shards.

    Blocks are sampled without replacement within each epoch of a source. Each epoch reshuffles the
    full blocks and ends with the partial block. A source's final sampled block is truncated to meet
    its target.

    Large numbers of sources are scheduled in groups that fill the same shards. In that case,
    ``group`` is this group's index, ``first_source`` is the index of its first source, and
    ``group_quotas`` holds the total block count of every group.
    """

    sizes: tuple[int, ...]
    words: tuple[int, ...]
    block_words: int
    shard_blocks: int
    seed: int
    group: int = 0
    first_source: int = 0
    group_quotas: tuple[int, ...] = ()

    @property
    def quotas(self) -> np.ndarray:
        """The number of blocks to sample from each source."""
        sizes = np.array(self.sizes, np.int64)
        epochs, remainder = np.divmod(
            np.array(self.words, np.int64), np.maximum(sizes, 1)
        )
        return epochs * self._blocks_in(sizes) + self._blocks_in(remainder)

    @property
    def shards(self) -> int:
        return -(-int(self._all_quotas().sum()) // self.shard_blocks)

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source, epoch, block and word count of this group's slots in ``shard``."""
        offsets, counts, group_counts = self._counts(shard)
        sources = np.flatnonzero(counts).tolist() or [0]
        samples = (self._draws(i, offsets[i] + np.arange(counts[i])) for i in sources)
        epoch, block, length = map(np.concatenate, zip(*samples))
        slot_order = np.random.default_rng([self.seed, 1, shard]).permutation(
            group_counts.sum()
        )
        return {
            "shard": np.full(len(block), shard),
            "slot": slot_order[group_counts[: self.group].sum() :][: len(block)],
            "source_number": self.first_source
            + np.repeat(np.arange(len(counts)), counts),
            "epoch": epoch,
            "block": block,
            "length": length,
        }

    def _blocks_in(self, n_words: np.ndarray | int) -> np.ndarray | int:
        return -(-n_words // self.block_words)

    def _all_quotas(self) -> np.ndarray:
        return np.array(self.group_quotas or [self.quotas.sum()], np.int64)

    def _counts(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return block counts per source before ``shard``, per source in it, and per group in it.

        Repeatedly bisects the shard range, splitting the quotas between the halves with a
        multinomial draw. Per-shard counts are therefore random, but sum to the quotas.
        """
        counts = self.quotas
        group_counts = self._all_quotas()
        offsets = np.zeros_like(counts)
        low = 0
        high = self.shards
        while high - low > 1:
            mid = (low + high) // 2
            shared_rng = np.random.default_rng([self.seed, 4, mid])
            lower_group_counts = _capped_multinomial(
                shared_rng, (mid - low) * self.shard_blocks, group_counts
            )
            rng = np.random.default_rng([self.seed, 2, mid + self.group * self.shards])
            lower_counts = _capped_multinomial(
                rng, lower_group_counts[self.group], counts
            )
            if shard < mid:
                counts = lower_counts
                group_counts = lower_group_counts
                high = mid
            else:
                offsets = offsets + lower_counts
                counts = counts - lower_counts
                low = mid
                group_counts = group_counts - lower_group_counts
        return offsets, counts, group_counts

    def _draws(self, source: int, draw_indexes: np.ndarray) -> tuple[np.ndarray, ...]:
        size = self.sizes[source]
        epochs, positions = np.divmod(draw_indexes, self._blocks_in(size))
        blocks = positions.copy()
        n_full_blocks = size // self.block_words
        for epoch in np.unique(epochs).tolist():
            shuffle_mask = (epochs == epoch) & (positions < n_full_blocks)
            seed = [self.seed, 3, self.first_source + source, epoch]
            blocks[shuffle_mask] = permute_indexes(
                positions[shuffle_mask], n_full_blocks, seed
            )
        remaining_words = (
            np.minimum(size, self.words[source] - epochs * size)
            - positions * self.block_words
        )
        return epochs, blocks, np.minimum(remaining_words, self.block_words)
