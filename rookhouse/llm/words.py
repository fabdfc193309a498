"""Vectorized 64-bit hashing of words and shingles for batches of texts."""

from __future__ import annotations

import numpy as np

from rookhouse.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and their per-text offsets. Words are delimited by ASCII whitespace."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_word_start[text_starts] = in_word[text_starts]

    word_bytes = data[in_word]
    word_starts = np.flatnonzero(is_word_start[in_word])
    positions = np.arange(len(word_bytes)) - np.repeat(
        word_starts, np.diff(word_starts, append=len(word_bytes))
    )
    byte_hashes = mix64((positions + 1) << 8 | word_bytes)
    return mix64(np.add.reduceat(byte_hashes, word_starts)), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``shingle_size`` words and their per-text offsets.

    A shorter text, including an empty one, is padded to a single shingle.
    """
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words

    rolling_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - shingle_size]
    counts = np.diff(padded_offsets) - shingle_size + 1
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
    ), lengths_to_offsets(counts)
