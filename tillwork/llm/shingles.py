"""Word shingles, MinHash signatures and odd sketches for estimating Jaccard similarity.

An odd sketch flips one bit per MinHash sample (Mitzenmacher, Pagh and Pham, 2014). Samples shared
by two sets cancel when their sketches are XORed, leaving all bits to measure the few that differ.
The estimate is therefore most accurate at high similarities, where it matters most.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from xxhash import xxh3_64_intdigest

from tillwork.llm.arrays import lengths_to_offsets, splitmix64_mix

# Number of low bits in an LSH band key reserved for the band index.
BAND_BITS = 10

# The estimate's lower tail is heavier than a normal distribution's, so scale sigma by this factor.
_SKEW = 1.1


@dataclass(frozen=True)
class Sketcher:
    """Builds LSH bands and sketches sized for a false negative rate of ``miss`` at ``threshold``.

    The false negative rate is much lower for pairs above the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_samples: int = 5
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not (0 < self.threshold < 1 and 0 < self.miss < 1)
            or self.bands >= 1 << BAND_BITS
        ):
            raise ValueError(
                "The threshold must lie between 0 and 1; a low one needs short bands."
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss) / math.log1p(-(self.threshold**self.band_samples))
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def bits(self) -> int:
        """Return the sketch size: about eight bits per differing sample at the threshold."""
        return 64 * max(round(self.samples * (1 - self.threshold) / 4), 1)

    @property
    def least_estimate(self) -> float:
        """Return the ``miss`` quantile of the similarity estimate for a pair at the threshold.

        Accounts for variance from both MinHash sampling and bit collisions in the sketch.
        """
        sampling_var = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / self.bits
        collision_var = self.bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        return NormalDist(
            self.threshold, _SKEW * math.sqrt(sampling_var + collision_var)
        ).inv_cdf(self.miss)

    def shingles(self, data: bytes) -> np.ndarray:
        """Return a text's distinct shingles as sorted 64-bit hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few
        words for a full shingle produces a single shorter one.
        """
        words = data.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        hashes = word_hashes[:count].copy()
        for step in range(1, width):
            hashes ^= hashes >> 29
            hashes *= 0x9E3779B97F4A7C15
            hashes += word_hashes[step : step + count]
        hashes.sort()
        is_duplicate = hashes[1:] == hashes[:-1]
        return (
            np.delete(hashes, is_duplicate.nonzero()[0])
            if is_duplicate.any()
            else hashes
        )

    def min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per shingle set. The sets must be non-empty."""
        values = (splitmix64_mix(np.concatenate(shingle_sets)) >> 32).astype(
            np.uint32
        ) | 1
        starts = lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])[
            :-1
        ]
        factors = self._sample_seeds().astype(np.uint32) | 1
        return np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors]
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        hashes = (
            self._tagged(signatures)
            .reshape(len(signatures), self.bands, -1)
            .sum(axis=2)
        )
        return (hashes << BAND_BITS | np.arange(self.bands, dtype=np.uint64)).view(
            np.int64
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each MinHash signature into a parity bitmap, packed as 64-bit words."""
        bit_indices = (self._tagged(signatures) % self.bits).astype(np.int64)
        bit_indices += np.arange(len(signatures))[:, None] * self.bits
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(signatures) * self.bits
        )
        return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(signatures), -1)

    def estimate(self, popcounts: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from the population count of two sketches' XOR."""
        parity_bias = np.maximum(1 - 2 * np.asarray(popcounts) / self.bits, 1e-9)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return overlap / (len(left) + len(right) - overlap) >= self.threshold

    def _sample_seeds(self) -> np.ndarray:
        return splitmix64_mix(
            np.arange(1, self.samples + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )

    def _tagged(self, signatures: np.ndarray) -> np.ndarray:
        return splitmix64_mix(signatures + self._sample_seeds())
