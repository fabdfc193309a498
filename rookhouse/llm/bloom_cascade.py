"""Bloom filter cascade for exact set membership over a known key universe, using a few bits per member.

The first Bloom filter stores the members. The second stores the first filter's false positives from the
universe, the third stores the second's false positives among the members, and so on until a level has none.
The first level that rejects a key determines its membership. See Larisch et al., "CRLite".
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from rookhouse.llm.arrays import GOLDEN_GAMMA, mix64
from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.iteration import materialize_iteration

MAX_BYTES = 128 << 20
"""Default size limit for a cascade, which is sent to every task. Fits about 50 million members."""

_DEEP_LEVEL_FPP = 1 / 32


@dataclass(frozen=True)
class _BloomFilter:
    seed: int
    probes: int
    size: int
    words: np.ndarray | None = None

    def bits(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash probe."""
        hashes = np.array(
            [
                xxh3_64_intdigest(key, self.seed)
                for key in keys.cast(pa.binary()).to_pylist()
            ],
            np.uint64,
        )
        for _ in range(self.probes):
            hashes += GOLDEN_GAMMA
            word_indices, bit_offsets = np.divmod(
                mix64(hashes) % np.uint64(64 * self.size), np.uint64(64)
            )
            yield word_indices.view(np.int64), np.uint64(1) << bit_offsets

    def accepts(self, keys: pa.Array) -> np.ndarray:
        return np.logical_and.reduce(
            [
                self.words[word_indices] & masks != 0
                for word_indices, masks in self.bits(keys)
            ]
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact within the universe it was built from and probabilistic for other keys."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if an odd number of levels accept it before any rejects it."""
        encoded_keys = keys.dictionary_encode()
        is_member = np.zeros(len(encoded_keys.dictionary), bool)
        candidates = np.arange(len(encoded_keys.dictionary))
        for level in self.levels:
            candidates = candidates[
                level.accepts(encoded_keys.dictionary.take(candidates))
            ]
            is_member[candidates] ^= True
        return is_member[encoded_keys.indices.to_numpy()]


def _populate_filter(empty_filter: _BloomFilter, keys_df: DataFrame) -> _BloomFilter:
    """Return a filter containing the keys. Bits are ORed on the executors, so only the filter's words are collected."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_indices, masks in empty_filter.bits(batch["key"]):
                yield pa.record_batch(
                    {"place": word_indices, "bits": masks.view(np.int64)}
                )

    word_table = summarize(
        keys_df.mapInArrow(compute_bit_masks, "place BIGINT, bits BIGINT"),
        ["place"],
        bits="bit_or(bits)",
    ).toArrow()
    words = np.zeros(empty_filter.size, np.uint64)
    words[word_table["place"].to_numpy()] = (
        word_table["bits"].to_numpy().view(np.uint64)
    )
    return _BloomFilter(
        empty_filter.seed, empty_filter.probes, empty_filter.size, words
    )


def _filter_accepted_keys(bloom_filter: _BloomFilter, keys_df: DataFrame) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            yield pa.record_batch(
                {"key": distinct_keys.filter(bloom_filter.accepts(distinct_keys))}
            )

    return keys_df.mapInArrow(filter_batches, "key STRING")


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade from the string column ``key`` of both DataFrames, allowing duplicates and ignoring nulls.

    The universe is scanned but not shuffled: only the few keys accepted by the first level are passed downstream.
    Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    universe_df = universe_df.select("key").dropna()
    include_df, metrics = materialize_iteration(
        members_df.select("key").dropna().distinct(), keys="count(*)"
    )
    fpp = min(0.5, metrics["keys"] / (math.sqrt(2) * max(universe_df.count(), 1)))
    levels, exclude_df = [], universe_df
    while metrics["keys"]:
        num_probes = math.ceil(-math.log2(fpp))
        empty_filter = _BloomFilter(
            len(levels),
            num_probes,
            math.ceil(metrics["keys"] * num_probes / math.log(2) / 64),
        )
        if 8 * sum(level.size for level in (*levels, empty_filter)) > max_bytes:
            raise ValueError(f"The cascade would need more than {max_bytes} bytes.")
        levels.append(_populate_filter(empty_filter, include_df))

        false_positives_df = _filter_accepted_keys(levels[-1], exclude_df)
        if exclude_df is universe_df:
            combined_df = union_by_name(
                [
                    project(false_positives_df, "key", member="false"),
                    project(include_df, "key", member="true"),
                ]
            )
            false_positives_df = (
                summarize(combined_df, ["key"], member="any(member)")
                .filter("NOT member")
                .select("key")
            )
        exclude_df, fpp = include_df, _DEEP_LEVEL_FPP
        include_df, metrics = materialize_iteration(false_positives_df, keys="count(*)")
    return BloomCascade(tuple(levels))
