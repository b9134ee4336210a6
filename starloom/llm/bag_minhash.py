"""Bags (multisets) of word shingles, and signatures that give an unbiased estimate of weighted Jaccard similarity.

The signatures follow Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (KDD 2018).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_texts,
    mix64,
    parent_indices,
    concat_ranges,
    split_words,
)

# Inter-arrival times are fixed-point integers, so their sums are exact regardless of how bags are batched.
_TIME_SCALE = 2.0**40
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Bags:
    """The sorted shingle hashes of each text, including duplicates."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Build a bag of lowercased word shingles for each text.

        A text with fewer than `shingle_words` words yields one shingle, or an empty bag if it has no words.
        """
        words = split_words(pc.utf8_lower(texts))
        n_words = np.diff(words.bounds)
        starts = lengths_to_offsets(n_words + shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = hash_texts(words.vocabulary)[
            words.codes
        ]
        sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
        positions = concat_ranges(starts[:-1], sizes)
        hashes = np.zeros(len(positions), np.uint64)
        for word_index in range(shingle_words):
            hashes = mix64(hashes + padded[word_index:][positions])
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        return cls(hashes, offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per bag. Equal bags have equal fingerprints."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end].tobytes())
            for start, end in pairwise(self.bounds)
        ]

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, hash and count of each distinct shingle in each bag."""
        bag_ids = parent_indices(self.bounds)
        is_first = np.ones(len(bag_ids), bool)
        is_first[1:] = (self.hashes[1:] != self.hashes[:-1]) | (
            bag_ids[1:] != bag_ids[:-1]
        )
        first_indices = np.flatnonzero(is_first)
        return (
            bag_ids[first_indices],
            self.hashes[first_indices],
            np.diff(first_indices, append=len(bag_ids)),
        )

    def occurrences(self) -> np.ndarray:
        """Hash each shingle with its occurrence index, so that set intersection equals multiset intersection."""
        _, _, weights = self.weighted()
        return (
            self.hashes
            + concat_ranges(np.zeros_like(weights), weights).view(np.uint64)
            * GOLDEN_GAMMA
        )


@dataclass
class _Processes:
    """Poisson processes, one per shingle and weight tier: (0, 1], (1, 2], (2, 4], (4, 8] and so on.

    A tier's `rate` is its width. Each point descends the tier's binary tree, using one random bit per level, to a unit
    of weight, and is accepted if that unit is among the bag's `held` units. The seed depends only on the shingle and
    the tier, so two bags generate the same points on the units they share.
    """

    bag: np.ndarray
    seed: np.ndarray
    rate: np.ndarray
    held: np.ndarray
    drawn: np.ndarray
    clock: np.ndarray

    @classmethod
    def of(cls, bags: Bags) -> "_Processes":
        bag_ids, hashes, weights = bags.weighted()
        n_tiers = np.frexp(weights - 1)[1] + 1
        shingle_ids = parent_indices(lengths_to_offsets(n_tiers))
        floor = (1 << concat_ranges(np.zeros_like(weights), n_tiers)) >> 1
        seed = mix64(hashes[shingle_ids] ^ floor.view(np.uint64))
        return cls(
            bag_ids[shingle_ids],
            seed,
            floor.clip(1),
            weights[shingle_ids] - floor,
            0 * floor,
            0 * floor,
        )

    def only(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(values[indices] for values in vars(self).values()))

    def advance(self, n_draws: np.ndarray, minima: np.ndarray) -> None:
        """Draw each process's next points. Each accepted point updates one random slot of its bag's `minima`."""
        offsets = lengths_to_offsets(n_draws)
        process_ids = parent_indices(offsets)
        bits = mix64(
            self.seed[process_ids]
            + concat_ranges(self.drawn, n_draws).view(np.uint64) * GOLDEN_GAMMA
        )
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        elapsed = lengths_to_offsets((np.log(uniform) * -_TIME_SCALE).astype(np.int64))
        arrival_times = elapsed[1:] + (self.clock - elapsed[offsets[:-1]])[process_ids]
        self.drawn, self.clock = self.drawn + n_draws, arrival_times[offsets[1:] - 1]

        bits = mix64(bits)
        rate = self.rate[process_ids]
        n_slots = minima.shape[1]
        slot = ((bits >> np.uint64(32)).view(np.int64) * n_slots) >> 32
        unit = (bits & _LOW_32_MASK).view(np.int64) & (rate - 1)
        times = np.where(unit < self.held[process_ids], arrival_times / rate, np.inf)
        np.minimum.at(minima.ravel(), self.bag[process_ids] * n_slots + slot, times)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute BagMinHash signatures: the earliest arrival time per bag and slot, or infinity for an empty bag.

    Two bags match in a slot with probability equal to their weighted Jaccard similarity. A process stops once it
    passes its bag's largest slot minimum, so a bag of n shingles needs about n + n_slots * log(n_slots) points.
    """
    minima = np.full((len(bags.sizes), n_slots), np.inf)
    processes = _Processes.of(bags)
    horizon = _TIME_SCALE * n_slots * np.log(n_slots + 1) / bags.sizes.clip(1)
    while len(processes.bag):
        expected_draws = (
            horizon[processes.bag] * processes.rate - processes.clock
        ) / _TIME_SCALE
        processes.advance(expected_draws.clip(0).astype(np.int64) + 1, minima)
        stop_times = minima.max(axis=1)
        processes = processes.only(
            processes.clock / processes.rate < stop_times[processes.bag]
        )
        horizon = np.minimum(stop_times, 1.25 * horizon)
    return minima


def compute_band_keys(bags: Bags, n_bands: int, slots_per_band: int) -> np.ndarray:
    """Compute an LSH key per bag and band by hashing the band index with its slice of the signature."""
    bands = (
        compute_signatures(bags, n_bands * slots_per_band)
        .view(np.uint64)
        .reshape(-1, n_bands, slots_per_band)
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(slots_per_band):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, slot])
    return keys.view(np.int64)
