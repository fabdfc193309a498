"""License notice detection using only built-in Spark functions.

A notice is a small part of a document, so whole-document MinHash would miss it. Documents are split into
overlapping windows of shingles and templates into half-window chunks, so every chunk fits entirely
inside some window. A template becomes a candidate when one of its chunks shares a MinHash LSH band with
a window. Candidates are verified by exact containment: the fraction of their shingles in the document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rookhouse.llm.columns import select_id_and_text
from rookhouse.llm.license_notices import NOTICES, Notice
from rookhouse.llm.weighted_minhash import compute_num_bands
from rookhouse.operators.frames import create_literal_df, project, summarize

SHINGLE_WORDS = 3
MAX_CATALOGUE_CHARACTERS = 200_000
"""Limits the size of the catalogue's LSH index, which is broadcast."""

_TEMPLATE_CHUNK_SIZE = 4
_WINDOW_SIZE = 2 * _TEMPLATE_CHUNK_SIZE
_HASH_BUDGET = 128


def _with_shingles(df: DataFrame, *keep_columns: str, only: str = "true") -> DataFrame:
    """Return ``keep_columns`` and the hashed word shingles of ``text`` that satisfy ``only``, in order.

    Wrapping each step in ``explode(array(...))`` stops Spark from inlining and re-evaluating it.
    """
    tokenized = project(
        df,
        *keep_columns,
        words=r"explode(array(array_remove(split(lower(text), r'[^\p{L}\p{N}]+'), '')))",
    )
    hash_expr = f"xxhash64({', '.join(f'get(words, at + {offset})' for offset in range(SHINGLE_WORDS))})"
    shingles_expr = f"slice(transform(words, (word, at) -> {hash_expr}), 1, greatest(size(words) - {SHINGLE_WORDS - 1}, 0))"
    return project(
        tokenized,
        *keep_columns,
        shingles=f"explode(array(filter({shingles_expr}, shingle -> {only})))",
    )


def choose_lsh_params(similarity: float, miss_probability: float) -> tuple[int, int]:
    """Return (bands, rows per band) with a false negative rate of at most ``miss_probability`` at ``similarity``.

    Uses the most rows per band that fit the hash budget, falling back to one. A catalogue with a
    single-shingle notice gets one row per band; longer notices allow more selective bands.
    """
    candidates = [
        (compute_num_bands(similarity, rows, miss_probability), rows)
        for rows in (4, 3, 2, 1)
    ]
    return next(
        (params for params in candidates if math.prod(params) <= _HASH_BUDGET),
        candidates[-1],
    )


def _band_keys(window: str, num_bands: int, rows_per_band: int) -> str:
    minhashes = (
        f"array_min(transform({window}, shingle -> xxhash64(shingle, band, {row})))"
        for row in range(rows_per_band)
    )
    return (
        f"transform(sequence(1, {num_bands}), band -> xxhash64({', '.join(minhashes)}))"
    )


def min_window_similarity(template_shingles: int, containment: float) -> float:
    """Return a lower bound on the best window-to-chunk Jaccard similarity for a passage at this containment.

    Some chunk has at least the average number of matching shingles; the rest of its window may not match.
    """
    chunk_size = min(_TEMPLATE_CHUNK_SIZE, template_shingles)
    overlap = math.ceil(
        math.ceil(containment * template_shingles - 1e-9)
        / math.ceil(template_shingles / _TEMPLATE_CHUNK_SIZE)
    )
    return overlap / (_WINDOW_SIZE + chunk_size - overlap)


def _build_templates(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    if (
        not notices
        or sum(len(notice.text) for notice in notices) > MAX_CATALOGUE_CHARACTERS
    ):
        raise ValueError(
            f"A catalogue holds 1 to {MAX_CATALOGUE_CHARACTERS} characters of notices."
        )
    notices_df = create_literal_df(
        spark,
        ["template", *Notice._fields],
        [(i, *notice) for i, notice in enumerate(notices)],
    )
    return _with_shingles(notices_df, "template", "license", "family")


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each document's ``doc_id``, detected ``licenses``, and the best match's ``license`` and ``containment``.

    A notice matches if the fraction of its three-word shingles in the text is at least ``containment``,
    ignoring case and punctuation. The band count keeps the worst-case false negative rate within
    ``miss_probability``. Within a license family, only the matches with the highest containment are kept.
    Licenses are sorted by descending containment, then by name.

    Null or unmatched texts get no licenses, a null license and containment 0. Duplicate rows are
    reported once, null ids are preserved and other columns are dropped.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must lie in (0, 1].")
    templates = _build_templates(documents.sparkSession, notices)
    template_shingles = [row.shingles for row in templates.collect()]
    if not all(template_shingles):
        raise ValueError(f"A notice needs at least {SHINGLE_WORDS} words.")
    min_similarity = min(
        min_window_similarity(len(shingles), containment)
        for shingles in template_shingles
    )
    band_keys = _band_keys(
        "window", *choose_lsh_params(min_similarity, miss_probability)
    )
    starts = f"sequence(1, greatest(size(shingles), 1), {_TEMPLATE_CHUNK_SIZE})"
    chunks = project(
        templates,
        "template",
        window=f"explode(transform({starts}, at -> slice(shingles, at, {_TEMPLATE_CHUNK_SIZE})))",
    )
    lsh_index = project(chunks, "template", key=f"explode({band_keys})")

    # Drop shingles that appear in no template before windowing, since they can only mask LSH collisions.
    known_shingles = ", ".join(
        f"{shingle}L" for shingle in sorted(set().union(*template_shingles))
    )
    shingled = _with_shingles(
        select_id_and_text(documents), "doc_id", only=f"shingle IN ({known_shingles})"
    )
    shingled = project(shingled, "*", content="explode(array(xxhash64(shingles)))")
    window_expr = f"struct(IF(at = 1, array_distinct(shingles), NULL) AS found, slice(shingles, at, {_WINDOW_SIZE}) AS window)"
    windows = project(
        shingled,
        "doc_id",
        "content",
        f"inline(transform({starts}, at -> {window_expr}))",
    )
    probes = project(
        windows,
        "* EXCEPT (window)",
        key=f"explode_outer(IF(size(window) > 0, {band_keys}, NULL))",
    )

    document_keys = ["doc_id", "content"]
    hits = probes.join(broadcast(lsh_index), "key", "left")
    candidate_sets = summarize(
        hits,
        document_keys,
        found="first(found, true)",
        candidates="collect_set(template)",
    )
    candidates = project(
        candidate_sets, *document_keys, "found", template="explode_outer(candidates)"
    )
    containment_expr = "try_divide(size(array_intersect(shingles, found)), size(array_distinct(shingles)))"
    scored = project(
        candidates.join(broadcast(templates), "template", "left"),
        "*",
        share=containment_expr,
    )
    match_expr = f"IF(template IS NOT NULL AND share >= {containment}D, struct(-share AS rank, license, family), NULL)"
    matches = summarize(
        scored, document_keys, matches=f"array_sort(collect_set({match_expr}))"
    )
    has_better_family_match = (
        "exists(matches, other -> other.family = one.family AND other.rank < one.rank)"
    )
    return project(
        matches,
        "doc_id",
        licenses=f"array_distinct(filter(matches, one -> NOT {has_better_family_match}).license)",
        license="get(matches, 0).license",
        containment="coalesce(-get(matches, 0).rank, 0)",
    )
