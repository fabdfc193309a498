"""Sums and cumulative sums over array columns, for sequences contained in a single document."""

from __future__ import annotations

_BLOCK_SIZE = 64


def total(values: str, zero: str) -> str:
    """Sum an array, starting from a ``zero`` of the element type. Return null on overflow."""
    return f"aggregate({values}, {zero}, (so_far, term) -> try_add(so_far, term))"


def _add_with_overflow(acc: str, term: str, overflow_value: str) -> str:
    fallback = f"IF({acc} IS NULL OR {term} IS NULL, coalesce({acc}, {term}), {overflow_value})"
    return f"coalesce(try_add(nullif({acc}, {overflow_value}), {term}), {fallback})"


def running_sums(values: str, overflow_value: str = "NULL") -> str:
    """Compute the prefix sums of an array. Nulls are skipped, and an all-null prefix sums to null.

    Once a sum overflows, it and all later sums are ``overflow_value``. Appending copies the array, so sums
    are accumulated in small blocks, each seeded with the last sum of the previous block.
    """
    empty_array = f"slice(array(get({values}, 0)), 1, 0)"
    merge_lambda = f"(sums, term) -> concat(sums, array({_add_with_overflow('element_at(sums, -1)', 'term', overflow_value)}))"
    block_seed = "array(try_element_at(done, -1))"
    block_sums = f"slice(aggregate(slice({values}, first, {_BLOCK_SIZE}), {block_seed}, {merge_lambda}), 2, {_BLOCK_SIZE})"
    block_starts = f"sequence(1, greatest(size({values}), 1), {_BLOCK_SIZE})"
    return f"aggregate({block_starts}, {empty_array}, (done, first) -> concat(done, {block_sums}))"


def suffix_sums(values: str, overflow_value: str = "NULL") -> str:
    """Compute the suffix sums of an array, handling nulls and overflow as in :func:`running_sums`."""
    return f"reverse({running_sums(f'reverse({values})', overflow_value)})"
