"""MinHash signatures computed from one hash per element, and LSH banding.

One-permutation hashing (Li, Owen and Zhang, 2012) partitions a set's elements into bins and keeps the
minimum of each. Small sets leave some bins empty. Optimal densification (Shrivastava, 2017) fills each
empty bin from the first non-empty bin in its own random probe order, so that two sets collide in any
given bin with probability equal to their Jaccard similarity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tenorline.llm.words import mix64

MAX_BINS = 256

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    """An LSH scheme with ``bands`` bands of ``rows`` bins each. Sets that agree on an entire band share a bucket."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, max_miss: float) -> "Banding":
        """Choose the longest bands within ``MAX_BINS`` whose miss rate at ``similarity`` is at most ``max_miss``."""

        def build_banding(rows_per_band: int) -> "Banding":
            collision_probability = min(
                max(similarity**rows_per_band, 1e-12), 1 - max_miss
            )
            return cls(
                math.ceil(math.log(max_miss) / math.log1p(-collision_probability)),
                rows_per_band,
            )

        candidates = (
            banding
            for banding in map(build_banding, range(16, 1, -1))
            if banding.bins <= MAX_BINS
        )
        return next(candidates, build_banding(1))

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    def buckets(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one bucket key per band for each set of 64-bit hashes. All sets must be non-empty."""
        bands = compute_signatures(hash_sets, self.bins).reshape(
            len(hash_sets), self.bands, self.rows
        )
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + bands[:, :, row])
        return keys.view(np.int64)


def compute_signatures(hash_sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Return a MinHash signature of ``bins`` values for each set of 64-bit hashes. All sets must be non-empty."""
    min_hashes = np.full((len(hash_sets), bins), _EMPTY_BIN)
    if len(hash_sets):
        hashes = np.concatenate(hash_sets).view(np.uint64) >> np.uint64(1)
        set_indices = np.repeat(
            np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
        )
        np.minimum.at(
            min_hashes.reshape(-1),
            set_indices * bins + (hashes % np.uint64(bins)).view(np.int64),
            hashes,
        )

    signatures, (rows, columns) = min_hashes.copy(), np.nonzero(
        min_hashes == _EMPTY_BIN
    )
    for probe_bins in _densification_probe_order(bins):
        if not len(rows):
            break
        signatures[rows, columns] = probed_values = min_hashes[
            rows, probe_bins[columns]
        ]
        rows = rows[probed_values == _EMPTY_BIN]
        columns = columns[probed_values == _EMPTY_BIN]
    return signatures


@cache
def _densification_probe_order(bins: int) -> np.ndarray:
    """Return the bins to probe, indexed by [attempt, bin]. Each column is a permutation of all bins."""
    return (
        mix64(np.arange(1, bins * bins + 1, dtype=np.uint64))
        .reshape(bins, bins)
        .argsort(axis=0)
    )
