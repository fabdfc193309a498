"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rookhouse.llm.bpe import BpeVocabulary, decode_documents, encode_documents
from rookhouse.llm.inputs import BPE_FILE, get_tokenizer_path
from tests.llm.builders import make_documents_df, make_edge_case_rows, get_physical_plan

FRAGMENTS = [
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "'s", "'LL", "'"),
    *("don't", "aaaa", "a", "ha", "!!!", "</w>", "the", "The"),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u1680",
        "\x85",
        "\x1f",
        "\u200b",
        "\u0301",
        "\u0338",
    ),
    *(
        "Σ",
        "İ",
        "ß",
        "é",
        "2024",
        "²",
        "東",
        "😀",
        "각",
        "\u1100\u1161",
        "…",
        "\U0001e4d0",
    ),
]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BPE_FILE, "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, data_root, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    texts += pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts.append(
        "".join(
            chr(code_point)
            for code_point in range(0, 0x30000, 7)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    rows = [*enumerate(texts), *make_edge_case_rows(10_000)]

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )

    result_df = encode_documents(
        make_documents_df(spark, rows),
        BpeVocabulary.load(get_tokenizer_path(name)),
        decode_again=True,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = BpeVocabulary.load(get_tokenizer_path("byte_bpe_50k.json"))
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, make_edge_case_rows()), vocabulary),
        vocabulary,
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decodes_partial_character_and_null_ids(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    partial_ids = Tokenizer.from_file(path).encode("😀").ids[:1]
    encoded_df = spark.createDataFrame(
        [(1, pack_token_ids(partial_ids)), (2, None)], "doc_id INT, ids BINARY"
    )
    assert dict(decode_documents(encoded_df, BpeVocabulary.load(path)).collect()) == {
        1: "\ufffd",
        2: "",
    }


@pytest.mark.parametrize(
    "change", [{"dropout": 0.1}, {"merges": [["in", "g"], ["i", "n"]]}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(Path(get_tokenizer_path(BPE_FILE)).read_text())
    config["model"] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        BpeVocabulary.load(str(tmp_path / "changed.json"))
