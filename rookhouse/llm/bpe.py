"""Byte-pair encoding (BPE) using an index of pair positions, and the corresponding decoding.

Each task concatenates the distinct words in its texts and maps every mergeable pair to its positions.
It then processes merge ranks in ascending order, merging all occurrences of a pair at once and indexing
the resulting pairs. No shuffle is needed, and a repeated word is merged only once.

Vocabularies are loaded from ``tokenizer.json`` files. The file's normaliser and pre-tokenizer are reused
because results depend on their Unicode tables; merging and decoding are implemented here.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from rookhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    run_offsets,
    rebatch_by_bytes,
)
from rookhouse.llm.columns import select_id_and_text
from rookhouse.operators.frames import project

ID_TYPE = np.dtype("<u4")

_MAX_INDEXED_BYTES = 16 << 20
_BATCH_BYTES = 1 << 20
_CHUNKS_PER_BATCH = 1 << 16
_NONE = -1
# Special tokens are represented as single-character words, starting at this code point.
_FIRST_SPECIAL = 0x200

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), 0x100)
)
# Lookup table of bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class BpeVocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix."""

    normalizer: Normalizer | None
    splitter: PreTokenizer
    special_tokens: list[str]
    letter_ids: np.ndarray
    """Token id of each character within a word (row 0) and at the end of a word (row 1), indexed by code point."""
    merges: np.ndarray
    """The (left, right, merged) token ids of each merge rule, indexed by rank."""
    spellings: pa.BinaryArray
    """Decoded bytes of each token, indexed by token id."""
    separator: bytes

    @classmethod
    def load(cls, path: str) -> BpeVocabulary:
        """Load a ``tokenizer.json``, raising ``ValueError`` if its encoding cannot be reproduced exactly."""
        content = Path(path).read_text(encoding="utf-8")
        settings = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _validate_tokenizer_settings(settings)
        _validate_splits_on_spaces(tokenizer)
        token_to_id = settings["model"]["vocab"]
        suffix = settings["model"].get("end_of_word_suffix") or ""
        special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["model"]["merges"]
        )
        merges = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        ).reshape(-1, 3)
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | special_ids).items()
        }
        merge_rank_by_id = np.full(max(id_to_token) + 1, _NONE)
        merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
        if (
            merge_rank_by_id[merges[:, :2]].max(axis=1) >= np.arange(len(merges))
        ).any():
            raise ValueError("Every merge must come after those that make its parts.")

        char_ids = np.zeros((2, _FIRST_SPECIAL + len(special_ids)), np.int32)
        char_ids[:, _FIRST_SPECIAL:] = list(special_ids.values())
        for code_point in _CHAR_TO_BYTE:
            char_ids[:, code_point] = (
                token_to_id[chr(code_point)],
                token_to_id[chr(code_point) + suffix],
            )

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = settings["decoder"] and all(
                ord(char) in _CHAR_TO_BYTE for char in token
            )
            return (
                token.translate(_CHAR_TO_BYTE).encode("latin-1")
                if is_byte_level
                else token.encode()
            )

        token_bytes = pa.array(
            [
                token_to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(len(merge_rank_by_id))
            ],
            pa.binary(),
        )
        separator = b"" if settings["decoder"] else b" "
        preprocessors = tokenizer.normalizer, tokenizer.pre_tokenizer
        return cls(
            *preprocessors, list(special_ids), char_ids, merges, token_bytes, separator
        )


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    byte_level_steps = [
        step
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if step.get("type") == "ByteLevel"
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or not byte_level_steps
        or byte_level_steps[0]["add_prefix_space"]
    ):
        raise ValueError(
            "Only byte-level BPE without an added prefix space is supported."
        )
    if options := [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]:
        raise ValueError(f"The BPE options {options} are not supported.")
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        raise ValueError("Only a byte-level decoder, or none, is supported.")
    for token in settings["added_tokens"]:
        is_normalized = token["normalized"] and settings["normalizer"]
        if (
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or is_normalized
        ):
            raise ValueError(
                f"The added token {token['content']!r} must match literally and hold no space."
            )


def _validate_splits_on_spaces(tokenizer: Tokenizer) -> None:
    chunks = ["It's", " 12", " o'clock, ", " (they)", " say!\n", " Yes"]
    full_text_ids, *chunk_token_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("".join(chunks), *chunks)
    )
    if full_text_ids != sum(chunk_token_ids, []):
        raise ValueError(
            "The tokenizer must encode a text as it does its words, each with the space before it."
        )


class _PairIndex:
    """An index of pair positions by merge rank, over words stored as doubly linked lists of token ids."""

    def __init__(self, merges: np.ndarray, tokens: np.ndarray, offsets: np.ndarray):
        self._merges = merges
        self._tokens = tokens
        self._offsets = offsets
        pair_keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._keys = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

        self._next = np.arange(1, len(tokens) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NONE
        self._positions: dict[int, bytearray] = {}
        self._active: list[int] = []
        for start in range(0, len(tokens), _CHUNKS_PER_BATCH):
            self._file(
                np.arange(
                    start, min(start + _CHUNKS_PER_BATCH, len(tokens)), dtype=np.int32
                )
            )

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in rank order and return the resulting token ids and word offsets."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        remaining_pos = np.flatnonzero(self._tokens != _NONE)
        return self._tokens[remaining_pos], np.searchsorted(
            remaining_pos, self._offsets
        )

    def _file(self, left_pos: np.ndarray) -> None:
        """Index the pairs starting at the given positions by merge rank."""
        left_pos = left_pos[self._next[left_pos] != _NONE]
        pair_keys = (
            self._tokens[left_pos].astype(np.int64) << 32
            | self._tokens[self._next[left_pos]]
        )
        key_indices = np.searchsorted(self._keys, pair_keys)
        is_mergeable = self._keys[key_indices] == pair_keys
        ranks = self._ranks[key_indices[is_mergeable]]
        left_pos = left_pos[is_mergeable]
        order = np.argsort(ranks)
        ranks = ranks[order]
        positions = left_pos[order].data
        rank_offsets = run_offsets(ranks).tolist()
        for rank, start, end in zip(
            ranks[rank_offsets[:-1]].tolist(), rank_offsets, rank_offsets[1:]
        ):
            if rank not in self._positions:
                self._positions[rank] = bytearray()
                heapq.heappush(self._active, rank)
            self._positions[rank] += positions[start:end]

    def _merge(self, rank: int) -> None:
        left_id, right_id, merged_id = self._merges[rank].tolist()
        candidates = np.frombuffer(self._positions.pop(rank), np.int32)
        # Lazy deletion: entries invalidated by earlier merges are filtered out here.
        successors = self._next[candidates]
        left_pos = candidates[
            (self._tokens[candidates] == left_id)
            & (successors != _NONE)
            & (self._tokens[successors] == right_id)
        ]
        if not len(left_pos):
            return
        if left_id == right_id:
            left_pos = self._without_overlaps(np.sort(left_pos))

        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        self._tokens[left_pos], self._tokens[right_pos] = merged_id, _NONE
        self._next[left_pos] = next_pos
        self._previous[next_pos[next_pos != _NONE]] = left_pos[next_pos != _NONE]
        prev_pos = self._previous[left_pos]
        affected_pos = np.sort(np.concatenate([prev_pos[prev_pos != _NONE], left_pos]))
        self._file(affected_pos[run_offsets(affected_pos)[:-1]])

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical tokens, keeping every other pair starting from the left."""
        indices = np.arange(len(left_pos))
        overlaps_prev = np.append(False, self._next[left_pos[:-1]] == left_pos[1:])
        return left_pos[
            (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2
            == 0
        ]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each word's leading space and return the chunks and the chunk count per text.

    Every supported pre-tokenizer also splits at these positions.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(data == 0x20, False)
    is_boundary[:-2] &= ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.diff(np.searchsorted(boundaries, offsets))


def _pre_tokenize(vocabulary: BpeVocabulary, chunks: pa.Array) -> pa.ListArray:
    """Normalise each chunk and split it into words in the vocabulary's byte-level alphabet."""
    placeholders = {
        token: chr(code_point)
        for code_point, token in enumerate(vocabulary.special_tokens, _FIRST_SPECIAL)
    }
    special_token_pattern = (
        "|".join(map(re.escape, sorted(placeholders, key=len, reverse=True))) or "(?!)"
    )
    split_on_special_tokens = re.compile(f"({special_token_pattern})").split
    normalize = (
        vocabulary.normalizer.normalize_str
        if vocabulary.normalizer is not None
        else str
    )
    split_words = vocabulary.splitter.pre_tokenize_str

    words, offsets = [], [0]
    for chunk in chunks.to_pylist():
        for part in split_on_special_tokens(chunk.decode(errors="replace")):
            words += (
                [placeholders[part]]
                if part in placeholders
                else [word for word, _ in split_words(normalize(part))]
            )
        offsets.append(len(words))
    return list_array(pa.array(words, pa.string()), np.array(offsets))


def _gather_token_ids(
    token_ids: np.ndarray,
    token_offsets: np.ndarray,
    segment_indices: np.ndarray,
    segment_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the token ids for each list of segments (words or chunks), returning flat ids and offsets."""
    starts = token_offsets[segment_indices]
    lengths = token_offsets[segment_indices + 1] - starts
    return (
        token_ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[segment_offsets],
    )


def _get_initial_token_ids(
    vocabulary: BpeVocabulary, words: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character-level token ids and word offsets before any merges."""
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    token_ids = vocabulary.letter_ids[0][code_points]
    token_ids[offsets[1:] - 1] = vocabulary.letter_ids[1][code_points[offsets[1:] - 1]]
    return token_ids, offsets


def _encode_chunks(
    vocabulary: BpeVocabulary, chunks: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    batch_starts = range(0, len(chunks) + 1, _CHUNKS_PER_BATCH)
    word_lists = pa.concat_arrays(
        [
            _pre_tokenize(vocabulary, chunks[start : start + _CHUNKS_PER_BATCH])
            for start in batch_starts
        ]
    )
    words = word_lists.flatten().dictionary_encode()
    token_ids, token_offsets = _PairIndex(
        vocabulary.merges, *_get_initial_token_ids(vocabulary, words.dictionary)
    ).merge_all()
    return _gather_token_ids(
        token_ids.astype(ID_TYPE),
        token_offsets,
        words.indices.to_numpy(),
        word_lists.offsets.to_numpy(),
    )


def _encode_batch(
    vocabulary: BpeVocabulary, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    chunks, chunk_counts = zip(
        *(
            _split_into_chunks(sub_batch["text"])
            for sub_batch in rebatch_by_bytes([batch], _BATCH_BYTES, "text")
        )
    )
    chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    encoded_chunks = _encode_chunks(vocabulary, chunks.dictionary)
    chunk_indices = chunks.indices.to_numpy()
    chunk_offsets = lengths_to_offsets(np.concatenate(chunk_counts))
    for start, end in iter_chunk_bounds(chunk_offsets, _CHUNKS_PER_BATCH):
        bounds = chunk_offsets[start : end + 1]
        token_ids, offsets = _gather_token_ids(
            *encoded_chunks, chunk_indices[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][start:end],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(token_ids, offsets),
            }
        )


def _decode(vocabulary: BpeVocabulary, packed_ids: pa.Array) -> pa.StringArray:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError(f"Packed ids must take {ID_TYPE.itemsize} bytes each.")
    tokens = list_array(
        vocabulary.spellings.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
    )
    joined = pc.binary_join(tokens, pa.scalar(vocabulary.separator))
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode_documents(
    documents_df: DataFrame, vocabulary: BpeVocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers).

    Texts are not truncated; null or empty texts produce no tokens. Special tokens are not added, but any
    already in a text map to their ids. Duplicate rows and null document ids are preserved, and other columns
    are dropped. ``decode_again`` adds the ``decoded`` column of :func:`decode_documents` in the same pass.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _MAX_INDEXED_BYTES, "text"):
            for encoded in _encode_batch(vocabulary, batch):
                yield (
                    encoded.append_column(
                        "decoded", _decode(vocabulary, encoded["ids"])
                    )
                    if decode_again
                    else encoded
                )

    schema = "doc_id BIGINT, n_tokens BIGINT, ids BINARY" + (
        ", decoded STRING" if decode_again else ""
    )
    return select_id_and_text(documents_df).mapInArrow(encode_partition, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode each row's packed ``ids``, including special tokens, returning ``doc_id`` and ``decoded``.

    Null ``ids`` decode to an empty string, invalid UTF-8 is replaced with U+FFFD, and an out-of-range token
    id raises an error. If the vocabulary has no decoder, tokens are joined with spaces.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode(vocabulary, batch["ids"]),
                }
            )

    return project(encoded_df, "ids", doc_id="CAST(doc_id AS BIGINT)").mapInArrow(
        decode_partition, "doc_id BIGINT, decoded STRING"
    )
