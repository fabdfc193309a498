"""Tests for paragraph diffs decoded from fingerprints, using exact set differences as the reference."""

import random
from collections import Counter
from hashlib import sha256

from rookhouse.llm.fingerprints import fingerprint_documents, hash_paragraphs
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().splitlines()))
    )


def compute_signed_digests(text):
    return {
        digest - (digest >> 63 << 64)
        for digest in hash_paragraphs((text or "").encode())
    }


def test_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(3)

    def generate_text(num_lines):
        return "\n".join(
            f"paragraph {rng.randrange(2 * num_lines)}" for _ in range(num_lines)
        )

    pairs = [
        (generate_text(size), generate_text(size + rng.randrange(3)))
        for size in [*range(40), 3000]
        for _ in range(3)
    ]
    pairs += [
        (base, other) for base in EDGE_CASE_TEXTS for other in EDGE_CASE_TEXTS[:5]
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], ", other STRING"
    )
    result_df = fingerprint_documents(documents_df, ["other", "text"])
    actual = result_df.collect()
    assert len(actual) == len(pairs)
    for row in actual:
        (base, other), (diff, self_diff) = pairs[row.doc_id], row.versions
        union_size = (count_paragraphs(base) | count_paragraphs(other)).total()
        assert diff.likeness == (
            (count_paragraphs(base) & count_paragraphs(other)).total() / union_size
            if union_size
            else 1
        )
        assert diff.removed == sorted(
            compute_signed_digests(base) - compute_signed_digests(other)
        )
        assert diff.added == sorted(
            compute_signed_digests(other) - compute_signed_digests(base)
        )
        assert diff.sha256 == sha256((other or "").encode()).hexdigest()
        assert (diff.fingerprint == row.fingerprint) == (diff.likeness == 1)
        assert (self_diff.fingerprint, self_diff.likeness, self_diff.cells) == (
            row.fingerprint,
            1,
            24,
        )
        assert (row.n_chars, row.n_paragraphs) == (
            len(base or ""),
            count_paragraphs(base).total(),
        )
    assert "Exchange" not in get_physical_plan(result_df)


def test_cell_count_scales_with_diff_size_not_text_size(spark):
    lines = [f"line {i}" for i in range(5000)]
    rows = [
        (num_removed, "\n".join(lines), "\n".join(lines[num_removed:]))
        for num_removed in (3, 1000)
    ]
    result_df = fingerprint_documents(
        make_documents_df(spark, rows, ", other STRING"), ["other"]
    )
    cell_counts = dict(result_df.selectExpr("doc_id", "versions[0].cells").collect())
    assert cell_counts[3] == 24
    assert 1000 < cell_counts[1000] <= 3072


def test_every_row_gets_fixed_size_fingerprint(spark):
    actual = fingerprint_documents(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert len({len(row.fingerprint) for row in actual}) == 1
