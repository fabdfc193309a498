"""Tests for rebatching and grouping Arrow batches. A retried task must see the same batches and groups."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from rookhouse.llm.arrays import ROW_BYTES, rebatch_by_bytes, iter_sorted_groups


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(19)
    texts = [
        rng.choice([None, "", "é" * 40, "x" * 900, "long" * 5000]) for _ in range(500)
    ]
    return pa.table({"key": sorted(rng.choices(range(20), k=500)), "text": texts})


@pytest.mark.parametrize("batch_rows", [1, 7, 499])
def test_rebatching_respects_byte_limit_and_is_independent_of_input_batch_size(
    rows, batch_rows
):
    actual = list(rebatch_by_bytes(rows.to_batches(batch_rows), 4000, "text"))
    assert pa.Table.from_batches(actual) == rows
    assert actual == list(rebatch_by_bytes(rows.to_batches(), 4000, "text"))
    for batch in actual:
        batch_bytes = sum(
            ROW_BYTES + len((text or "").encode()) for text in batch["text"].to_pylist()
        )
        assert batch_bytes <= 4000 or len(batch) == 1


@pytest.mark.parametrize("batch_rows", [1, 7, 500])
def test_groups_are_not_split_at_batch_boundaries(rows, batch_rows):
    actual = [
        group.to_pylist()
        for group in iter_sorted_groups(rows.to_batches(batch_rows), "key")
    ]
    assert actual == [
        list(group) for _, group in groupby(rows.to_pylist(), lambda row: row["key"])
    ]
