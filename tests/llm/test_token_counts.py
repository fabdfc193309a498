"""Tests for Viterbi (unigram) and BPE token counts, using the tokenizers and SentencePiece libraries as references."""

import random
from collections import Counter
from itertools import groupby, pairwise, product
from pathlib import Path
from struct import pack

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rookhouse.llm import jobs
from rookhouse.llm.inputs import SENTENCEPIECE_FILE, get_tokenizer_path
from rookhouse.llm.token_counts import SPACE, UnigramVocabulary, count_tokens
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)


def assert_counts_match_library(spark, vocabulary, rows):
    min_score = min(vocabulary.scores.values())
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, min_score) for piece in reserved_pieces),
        *vocabulary.scores.items(),
    ]
    tokenizer = Unigram(pieces, 0, vocabulary.byte_fallback)
    expected = Counter(
        (doc_id, len(tokenizer.tokenize(vocabulary.normalize(text or ""))))
        for doc_id, text in rows
    )
    result_df = count_tokens(make_documents_df(spark, rows), vocabulary)
    assert Counter(map(tuple, result_df.collect())) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_counts_match_tokenizers_library_with_real_vocabulary(spark, data_root):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(SENTENCEPIECE_FILE))
    assert_counts_match_library(
        spark, vocabulary, [*enumerate(texts), *make_edge_case_rows()]
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_handles_ties_and_unknown_characters(spark, byte_fallback):
    rng = random.Random(2)
    ngrams = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product("abé", repeat=length)
    ]
    pieces = [
        prefix + piece
        for piece in ngrams
        for prefix in ("", SPACE)
        if piece != "é" and rng.random() < 0.6
    ]
    scores = {
        piece: -float(len(piece) + rng.randrange(2))
        for piece in [*pieces, SPACE, SPACE * 2]
    }
    rows = [
        (doc_id, "".join(rng.choices("aaabbbé東 ", k=rng.randrange(30))))
        for doc_id in range(2000)
    ]
    assert_counts_match_library(spark, UnigramVocabulary(scores, byte_fallback), rows)


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens(spark):
    scores = {SPACE: -1.0, "a": -1.0, "bc": -2.0, f"{SPACE}ab": -3.0, "c": -1.0}
    assert (
        count_tokens(make_documents_df(spark, [(1, "abc")]), UnigramVocabulary(scores))
        .first()
        .n_tokens
        == 3
    )


def test_unigram_counts_match_sentencepiece(spark, data_root, tmp_path):
    # SentencePiece sums scores in float32, where the model's -1e9 score for spaces rounds away all other scores,
    # so replace it with a moderately low score. The appended field sets the trainer's model type to unigram.
    model_bytes = (
        Path(get_tokenizer_path(SENTENCEPIECE_FILE))
        .read_bytes()
        .replace(pack("<f", -1e9), pack("<f", -32_000))
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(model_bytes + b"\x12\x02\x18\x01")
    texts = (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS[1:]
    )
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)), UnigramVocabulary.load(str(path))
    )
    assert dict(counts_df.collect()) == dict(
        enumerate(map(len, SentencePieceProcessor(str(path)).encode(texts)))
    )


def test_bpe_counts_match_sentencepiece(spark, data_root, tmp_path):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = [
        *enumerate(
            texts
            + [f"a{' ' * num_spaces}gap{' ' * num_spaces}" for num_spaces in range(40)]
        ),
        *make_edge_case_rows(10_000),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = SentencePieceProcessor(get_tokenizer_path(SENTENCEPIECE_FILE))
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )
    actual = jobs.unigram_token_counts(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.n_merged_tokens) for row in actual) == expected


def apply_bpe_merges(text, scores):
    pieces = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(pieces))
        if a + b in scores
    ]:
        _, i = min(merges)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_bpe_handles_ties_unknown_characters_and_unreachable_pieces(
    spark, byte_fallback
):
    rng = random.Random(5)
    ngrams = [
        "".join(letters)
        for length in (1, 2, 3, 4, 5)
        for letters in product("abé", repeat=length)
    ]
    pieces = [
        prefix + piece
        for piece in ngrams
        for prefix in ("", SPACE)
        if piece != "é" and rng.random() < 0.6
    ]
    vocabulary = UnigramVocabulary(
        {piece: -rng.randrange(6) for piece in [*pieces, SPACE, SPACE * 2]},
        byte_fallback,
    )
    texts = [
        "".join(rng.choices("aaabbbé東 ", k=rng.randrange(30))) for _ in range(2000)
    ]

    def compute_expected_count(text):
        runs = groupby(
            apply_bpe_merges(vocabulary.normalize(text), vocabulary.scores),
            vocabulary.scores.__contains__,
        )
        return sum(
            (
                len([*run])
                if in_vocab
                else len("".join(run).encode()) if byte_fallback else 1
            )
            for in_vocab, run in runs
        )

    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)), vocabulary, with_merges=True
    )
    assert dict(counts_df.drop("n_tokens").collect()) == dict(
        enumerate(map(compute_expected_count, texts))
    )


def test_log_probabilities_are_not_treated_as_merge_ranks():
    assert not UnigramVocabulary({"a": -1.0, "b": -2.5}).has_merge_ranks


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError):
        UnigramVocabulary({f"of{SPACE}the": -1.0})
