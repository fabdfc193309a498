"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pytest import MonkeyPatch

from rookhouse.llm.tiles import map_tiles

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  margins  and   gaps \n\n between\u00a0words\u2003too ",
    "ΟΔΟΣ İstanbul e\u0301 ǅ ﬁ ½ ٣ 東京 😀😀 \x00\x1c\x85\ufeff",
    "a" * 70_001,
    "again and " * 5_000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score size node ids kept copies key content rule digest host path row_hash x _key _ORDER a.b".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "map('k', 1) AS unhashable",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text, ...) plus conflicting columns that operators must tolerate."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id BIGINT, text STRING{extra_schema}")
    )


def make_edge_case_rows(start_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start_id),
        (-1, "twice"),
        (-1, "twice"),
        (-2, "this"),
        (-2, "that"),
        (None, "no id"),
    ]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(["ka", "lo", "mi", "ne", "su", "ta", "ré", "zu"], k=3))
        for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def compute_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component, using naive relabeling."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def record_tile_shuffle_counts(
    monkeypatch: MonkeyPatch, operator_module: ModuleType
) -> list[int]:
    """Spy on the module's `map_tiles` and return a list that records the number of rows shuffled by each call."""
    shuffle_counts = []

    def map_tiles_spy(members_df: DataFrame, *args: object) -> DataFrame:
        shuffle_counts.append(members_df.selectExpr("explode(partners)").count())
        return map_tiles(members_df, *args)

    monkeypatch.setattr(operator_module, "map_tiles", map_tiles_spy)
    return shuffle_counts


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
