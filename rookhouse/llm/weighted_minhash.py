"""Weighted MinHash using improved consistent weighted sampling (ICWS).

Two vectors produce the same sample with a probability equal to their weighted Jaccard similarity.
See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching".
"""

from __future__ import annotations

import math

import numpy as np

from rookhouse.llm.arrays import GOLDEN_GAMMA, mix64

_TABLE_BITS = 16
_FEATURE_BATCH_SIZE = 256


def compute_num_bands(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the fewest LSH bands whose false negative rate at ``similarity`` is at most ``miss_probability``."""
    if not 0 < similarity <= 1 or not 0 < miss_probability < 1 or rows_per_band < 1:
        raise ValueError(
            "Expected a similarity in (0, 1], a miss probability in (0, 1) and a row per band at least."
        )
    return (
        1
        if similarity == 1
        else math.ceil(
            math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
        )
    )


class WeightedMinHash:
    """Compute LSH band keys for sparse vectors with positive weights.

    Each feature needs two Gamma(2, 1) variates and one uniform variate per sample. These come from lookup
    tables indexed by a hash of the feature and sample, so tasks sample consistently without a shared vocabulary.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        table_size = 1 << _TABLE_BITS
        self._bands = bands
        self._samples = np.arange(bands * rows_per_band)
        self._multipliers = rng.integers(
            0, 1 << 64, (len(self._samples), 1), np.uint64
        ) | np.uint64(1)
        self._r = rng.gamma(2, 1, table_size).astype(np.float32)
        self._beta = rng.random(table_size, np.float32)
        self._log_c = np.log(rng.gamma(2, 1, table_size)).astype(np.float32)

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one hash per sample of the selected feature and its quantized weight."""
        features = mix64(features)
        log_weights = np.log(weights).astype(np.float32)
        min_log_a = np.full(len(self._samples), np.inf)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            hashes = (
                self._multipliers * features[batch] >> np.uint64(64 - 2 * _TABLE_BITS)
            ).view(np.int64)
            table_indices = hashes >> _TABLE_BITS
            r = self._r.take(table_indices)
            beta = self._beta.take(table_indices)
            quantized = np.floor(log_weights[batch] / r + beta)
            log_a = self._log_c.take(hashes & ((1 << _TABLE_BITS) - 1)) - r * (
                quantized - beta + 1
            )

            min_indices = self._samples, log_a.argmin(axis=1)
            sampled = (
                features[batch][min_indices[1]]
                + quantized[min_indices].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
            )
            signature = np.where(log_a[min_indices] < min_log_a, sampled, signature)
            min_log_a = np.minimum(log_a[min_indices], min_log_a)
        return mix64(signature ^ self._multipliers[:, 0])

    def band_keys(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one key per band. Two vectors share a key if all their samples in that band match."""
        return (
            self.samples(features, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
