"""Tests for the license scan, using brute-force shingle containment as the reference."""

import random

import pytest
import regex

from rookhouse.llm.license_notices import NOTICES, Notice
from rookhouse.llm.licenses import (
    choose_lsh_params,
    min_window_similarity,
    scan_licenses,
)
from tests.llm.builders import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    get_physical_plan,
    generate_words,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_scan(text):
    text_shingles = shingles(text)
    scores = [
        (
            len(shingles(notice.text) & text_shingles) / len(shingles(notice.text)),
            notice,
        )
        for notice in NOTICES
    ]
    matches = sorted(
        (-containment, notice.license, notice.family)
        for containment, notice in scores
        if containment >= 0.8
    )
    best_rank_by_family = {family: rank for rank, _, family in reversed(matches)}
    names = list(
        dict.fromkeys(
            name
            for rank, name, family in matches
            if rank == best_rank_by_family[family]
        )
    )
    return names, names[0] if names else None, -matches[0][0] if matches else 0


def test_scan_matches_brute_force(spark):
    rng, texts = random.Random(11), []
    for notice in NOTICES:
        words = notice.text.split()
        other_words = rng.choice(NOTICES).text.split()
        for passage in (
            words,
            replace_random_words(rng, words, 1),
            words[:-1],
            other_words + words,
        ):
            texts.append(
                " ".join(
                    generate_words(rng, rng.randrange(20))
                    + passage
                    + generate_words(rng, rng.randrange(20))
                )
            )
    texts.append(
        " ".join(generate_words(rng, 50_000)) + "\n * ALL   RIGHTS\n * RESERVED"
    )
    actual = scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    assert {row.doc_id: row[1:] for row in actual} == dict(
        enumerate(map(brute_force_license_scan, texts))
    )


def test_long_notices_use_multi_row_bands_and_match_despite_edits(spark):
    rng = random.Random(17)
    notice_words = [generate_words(rng, 202) for _ in range(40)]
    num_bands, rows_per_band = choose_lsh_params(
        similarity := min_window_similarity(200, 0.8), 1e-4
    )
    assert rows_per_band > 1 and (1 - similarity**rows_per_band) ** num_bands <= 1e-4

    notices = [
        Notice(str(i), str(i), " ".join(words)) for i, words in enumerate(notice_words)
    ]
    texts = [
        " ".join(generate_words(rng, 100) + replace_random_words(rng, words, num_edits))
        for num_edits in (13, 60)
        for words in notice_words
    ]
    actual = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), notices).collect()
    )
    assert [row.license for row in actual] == [notice.license for notice in notices] + [
        None
    ] * 40


def test_distinguishes_similar_licenses(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 3": [
            "LGPL-3.0"
        ],
        "Released under the MIT License. All rights reserved.": [
            "LicenseRef-AllRightsReserved",
            "MIT",
        ],
        "The general public has rights, and a license to drive at MIT.": [],
    }
    actual = scan_licenses(make_documents_df(spark, enumerate(cases))).collect()
    assert [row.licenses for row in sorted(actual)] == list(cases.values())


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark):
    result_df = scan_licenses(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (5, "the MIT license"),
                (5, "the MIT license"),
                (5, ""),
            ],
        )
    )
    expected = {(doc_id, None) for doc_id, _ in make_edge_case_rows()} | {
        (5, "MIT"),
        (5, None),
    }
    actual = [(row.doc_id, row.license) for row in result_df.collect()]
    assert set(actual) == expected and len(actual) == len(expected)
    assert not regex.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_documents_df(spark, []), [Notice("Short", "Short", "two words")]
        )
