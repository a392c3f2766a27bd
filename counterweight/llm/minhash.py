"""MinHash and its compact b-bit variant (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from counterweight.llm.words import GOLDEN, mix64


def compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return the minimum 32-bit hash of each non-empty shingle segment at ``starts``, one row per hash function."""
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN).astype(np.uint32)
        | 1
    )
    values = shingles.astype(np.uint32) | 1
    hashed = np.empty_like(values)
    minhashes = np.empty((n_hashes, len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, minhashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=hashed), starts, out=row
        )
    return minhashes


def binomial_lower_bound(trials: int, success_prob: float, miss_rate: float) -> int:
    """Return the largest count that a binomial variable falls below with probability at most ``miss_rate``."""
    if success_prob >= 1:
        return trials
    cdf = 0.0
    for count in range(trials):
        log_prob = count * math.log(success_prob) + (trials - count) * math.log1p(
            -success_prob
        )
        cdf += math.exp(math.log(math.comb(trials, count)) + log_prob)
        if cdf > miss_rate:
            return count
    return trials


@dataclass(frozen=True)
class BBitMinHash:
    """Computes LSH band keys for candidate generation and packed b-bit signatures for similarity estimation.

    Banding and estimation each miss a pair whose similarity is exactly ``threshold`` with probability at most
    ``miss_rate``. More similar pairs are missed far less often.
    """

    threshold: float
    bits: int = 2
    band_rows: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.bits not in (1, 2, 4, 8):
            raise ValueError(
                "threshold must be above 0 and at most 1, and bits 1, 2, 4 or 8"
            )

    @cached_property
    def n_bands(self) -> int:
        """Number of LSH bands needed to achieve ``miss_rate``."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def n_hashes(self) -> int:
        """Number of hash functions needed for all bands, rounded up to fill whole 64-bit words."""
        hashes_per_word = 64 // self.bits
        return (
            math.ceil(self.n_bands * self.band_rows / hashes_per_word) * hashes_per_word
        )

    @cached_property
    def cutoff(self) -> float:
        """Lowest estimated similarity at which a pair may still meet the threshold."""
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        return self._corrected(
            binomial_lower_bound(self.n_hashes, match_prob, self.miss_rate)
        )

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return band keys and packed signatures, each with one row of 64-bit words per set."""
        minhashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint64)
        non_empty = offsets[:-1] < offsets[1:]
        minhashes[non_empty] = compute_minhashes(
            shingles, offsets[:-1][non_empty], self.n_hashes
        ).T
        # The low bits of a product depend only on the low bits of its factors, so rehash the minima first.
        minhashes = mix64(
            minhashes + np.arange(self.n_hashes, dtype=np.uint64) * GOLDEN
        )
        bands = minhashes[:, : self.n_bands * self.band_rows].reshape(
            len(minhashes), self.n_bands, self.band_rows
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minhashes & (2**self.bits - 1)).reshape(
            len(minhashes), self.n_hashes // len(shifts), len(shifts)
        )
        return bands.sum(axis=2), (low_bits << shifts).sum(axis=2)

    def similarity(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one signature to each of the others by counting differing bit fields."""
        diff_bits = others ^ signature
        for level in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**level
        field_lsb_mask = (2**64 - 1) // (2**self.bits - 1)
        return self._corrected(
            self.n_hashes - np.bitwise_count(diff_bits & field_lsb_mask).sum(axis=-1)
        )

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for low-bit collisions (probability ``1 / 2**bits``)."""
        collision_prob = 1 / 2**self.bits
        return (n_matches / self.n_hashes - collision_prob) / (1 - collision_prob)
