"""Count unigram tokens without materializing the token sequence.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recurrence
tracks only the best score and its token count, so it needs no lattice or backtracking. Pieces never
cross word boundaries, so counts are cached per word within each task. No shuffle is required.

BPE vocabularies don't segment by maximizing the total score. Their counts are derived from the same
matches using the merge rule in :mod:`rookhouse.llm.merge_order`.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rookhouse.llm.arrays import rebatch_by_bytes
from rookhouse.llm.columns import select_id_and_text
from rookhouse.llm.merge_order import MergeOrder

SPACE = "▁"
"""The marker that represents a space in a vocabulary."""

UNKNOWN_PENALTY = 10.0
"""Penalty that unigram tokenizers subtract from the lowest piece score to score an unknown character."""

_WORD_PATTERN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BATCH_BYTES = 1 << 20
_MAX_CACHED_CHARS = 8_000_000
_COUNT_BITS = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    Unknown characters count as one token per UTF-8 byte with ``byte_fallback``, or one per run otherwise.
    Without a ``normalizer``, text is prefixed with a space and all spaces are replaced with :data:`SPACE`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: SentencePieceProcessor | None = None

    def __post_init__(self) -> None:
        if not self.scores or not all(map(_WORD_PATTERN.fullmatch, self.scores)):
            raise ValueError(
                "A vocabulary needs pieces, and none may be empty or reach into a second word."
            )

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load the regular pieces, scores and normalizer from a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model)

    @property
    def has_merge_ranks(self) -> bool:
        """Whether the scores are integer merge ranks from BPE training rather than log probabilities."""
        return all(score == round(score) for score in self.scores.values())

    def normalize(self, text: str) -> str:
        """Normalize text to the form used by the vocabulary."""
        if self.normalizer is not None:
            return self.normalizer.normalize(text)
        return text and SPACE + text.replace(" ", SPACE)


class _PieceCountCache(dict):
    """Size-bounded cache of piece counts per word, computed on first access.

    The BPE count is packed into the upper 32 bits of each value, so a single sum aggregates both counts.
    """

    def __init__(self, vocabulary: UnigramVocabulary, with_merges: bool):
        super().__init__()
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._merge_order = MergeOrder(vocabulary.scores) if with_merges else None
        self._letters_held = 0
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if self._letters_held > _MAX_CACHED_CHARS:
            self.clear()
            self._letters_held = 0
        self._letters_held += len(word)
        unknown_chars = (
            () if self._alphabet.issuperset(word) else set(word) - self._alphabet
        )
        count, longest_matches = self._viterbi(word, unknown_chars)
        if self._merge_order:
            count += (
                self._tokens_in(
                    self._merge_order.pieces(longest_matches), unknown_chars
                )
                << _COUNT_BITS
            )
        self[word] = count
        return count

    def _viterbi(
        self, word: str, unknown_chars: Collection[str]
    ) -> tuple[int, list[str]]:
        """Return the best segmentation's piece count and the longest match starting at each position.

        Matches with the same end position arrive longest first, so the longer match wins ties.
        """
        matches = self._automaton.iter(word)
        unknown_score = self._unknown_score
        if unknown_chars:
            unknown_matches = (
                (i, (char, 1, unknown_score))
                for i, char in enumerate(word)
                if char in unknown_chars
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        best_scores = [0.0] + [-math.inf] * len(word)
        piece_counts = [0] * (len(word) + 1)
        longest_matches = [""] * len(word)
        unknown_run_end = None
        for last_index, (piece, length, score) in matches:
            end = last_index + 1
            start = end - length
            longest_matches[start], total_score = piece, best_scores[start] + score
            if total_score <= best_scores[end]:
                continue
            best_scores[end] = total_score
            if score != unknown_score:
                piece_counts[end] = piece_counts[start] + 1
            elif self._byte_fallback:
                piece_counts[end] = piece_counts[start] + len(piece.encode())
            else:
                piece_counts[end], unknown_run_end = (
                    piece_counts[start] + (unknown_run_end != start),
                    end,
                )
        return piece_counts[-1], longest_matches

    def _tokens_in(self, pieces: list[str], unknown_chars: Collection[str]) -> int:
        if not unknown_chars:
            return len(pieces)
        if self._byte_fallback:
            return sum(
                len(piece.encode()) if piece in unknown_chars else 1 for piece in pieces
            )
        return len(pieces) - sum(
            left in unknown_chars and right in unknown_chars
            for left, right in pairwise(pieces)
        )


def count_tokens(
    documents: DataFrame, vocabulary: UnigramVocabulary, with_merges: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each input row, using the best segmentation of its full text.

    Scores are summed in double precision and ties go to the longer final piece, matching the unigram
    model in the tokenizers library. ``with_merges`` adds ``n_merged_tokens``, the token count that
    SentencePiece produces for a BPE-trained vocabulary.

    Null or empty text has zero tokens. Duplicate rows and null IDs are preserved; other columns are dropped.
    """
    shifts = (
        {"n_tokens": 0, "n_merged_tokens": _COUNT_BITS}
        if with_merges
        else {"n_tokens": 0}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_pieces = _PieceCountCache(vocabulary, with_merges).__getitem__
        normalize = vocabulary.normalize
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "text"):
            texts = (
                text.decode(errors="replace")
                for text in batch["text"].cast(pa.binary()).to_pylist()
            )
            packed_counts = np.array(
                [
                    sum(map(count_pieces, _WORD_PATTERN.findall(normalize(text))))
                    for text in texts
                ],
                np.int64,
            )
            counts = {
                name: (packed_counts >> shift) % (1 << _COUNT_BITS)
                for name, shift in shifts.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    return select_id_and_text(documents).mapInArrow(
        count_partition, ", ".join(f"{name} BIGINT" for name in ("doc_id", *shifts))
    )
