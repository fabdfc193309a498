"""BPE tokenization by backtracking over vocabulary matches instead of applying merges to the whole word.

SentencePiece BPE repeatedly merges the adjacent pair that forms the highest-scoring token, leftmost first
on ties, until no merge applies. A token sequence is the BPE result if and only if every adjacent pair is
the BPE result for its own characters. See Berglund and van der Merwe, "Formalizing BPE Tokenization".
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 17


class _MergeStep(NamedTuple):
    """The first and last symbols of a partially merged token, and the score of its next merge."""

    first: str
    last: str
    score: float


class MergeOrder:
    """Backtracking BPE tokenizer that uses vocabulary scores as merge priorities."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history, self._shorter = cache(self._history), cache(self._shorter)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)

    def pieces(self, longest_matches: Sequence[str]) -> list[str]:
        """Tokenize a word, given the longest vocabulary match at each position (or the character if none).

        Greedily takes the longest token compatible with the previous one and backtracks if there is none.
        Only one valid token sequence reaches each position, so no position is visited twice.
        """
        is_valid_pair = self._may_follow
        longest_prefix = self._shorter
        word_length = len(longest_matches)
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while True:
            while not token:
                position -= len(tokens[-1])
                token = longest_prefix(tokens.pop())
            if not is_valid_pair(tokens[-1], token):
                token = longest_prefix(token)
                continue
            tokens.append(token)
            position += len(token)
            if position == word_length:
                return tokens[1:]
            token = longest_matches[position]

    def _shorter(self, token: str) -> str:
        """Return the longest proper prefix that is a token or single character, or an empty string if none."""
        prefix = token[:-1]
        return (
            prefix
            if len(prefix) < 2 or prefix in self._scores
            else self._shorter(prefix)
        )

    def _history(self, token: str) -> list[_MergeStep]:
        """Return the merge steps from running BPE on the token's characters in isolation."""
        symbols, steps = list(token), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                _MergeStep(
                    symbols[0], symbols[-1], max(scores, default=_NO_MERGE_SCORE)
                )
            )
            if steps[-1].score == _NO_MERGE_SCORE:
                return steps
            index = scores.index(steps[-1].score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _may_follow(self, previous: str, token: str) -> bool:
        """Return whether BPE forms ``token`` without merging into ``previous``, which is empty at word start."""
        history = self._history(token)
        is_reachable = history[-1].first == token
        if not is_reachable or not previous:
            return is_reachable
        left_steps = iter(self._history(previous))
        right_steps = iter(history)
        left, right = next(left_steps), next(right_steps)
        while True:
            boundary_score = self._scores.get(left.last + right.first, _NO_MERGE_SCORE)
            if left.score < boundary_score >= right.score:
                return False
            if left.score == right.score == _NO_MERGE_SCORE:
                return True
            left, right = (
                (next(left_steps), right)
                if left.score >= right.score
                else (left, next(right_steps))
            )
