"""Set similarity search with MinHash LSH, avoiding an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.joins import lookup
from rookhouse.session import pin

_HASHES_PER_BAND = 5
_MISS_RATE = 0.02
_TILE_ROWS = 1000
_ITEMS_PER_CHUNK = 1000
_FINGERPRINT = "struct(count(*), bit_xor(xxhash64(item)), bit_xor(xxhash64(1, item)))"


def _find_candidate_pairs(rows: DataFrame, bucket: str) -> DataFrame:
    """Return the pairs ``a`` < ``b`` of (owner, size) structs that share a bucket.

    Most buckets hold a single row and are dropped before the self-join. Large buckets are split into
    tiles that are joined in separate tasks, which avoids stragglers without capping the bucket size.
    """
    bucket_sizes = summarize(rows, [bucket], crowd="count(*)").filter("crowd > 1")
    tiled = pin(
        project(
            lookup(rows, bucket_sizes, [bucket], "inner"),
            bucket,
            member="struct(owner, size)",
            tiles=f"ceil(crowd / {_TILE_ROWS})",
            tile="pmod(xxhash64(owner), tiles)",
        )
    )
    all_tiles_expr = "explode(sequence(0L, tiles - 1))"
    left = project(tiled, bucket, a="member", tile_a="tile", tile_b=all_tiles_expr)
    right = project(tiled, bucket, b="member", tile_b="tile", tile_a=all_tiles_expr)
    return project(
        left.join(right, [bucket, "tile_a", "tile_b"]).filter("a.owner < b.owner"),
        "a",
        "b",
    )


def _compute_band_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Compute enough MinHash band signatures per set that two sets at the threshold very likely share one.

    Minima are computed over arrays, so sets rather than items are replicated per band. Large sets are chunked.
    """
    num_bands = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-(threshold**_HASHES_PER_BAND))
    )
    chunk_expr = f"pmod(token, ceil(size / {_ITEMS_PER_CHUNK}))"
    tokens = project(items, "owner", "size", token="xxhash64(item)", part=chunk_expr)
    chunks = summarize(tokens, ["owner", "size", "part"], tokens="collect_list(token)")
    multipliers = (
        np.random.default_rng(0).integers(1 << 62, size=num_bands * _HASHES_PER_BAND)
        * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_minhashes(token_lists: pa.Array) -> pa.Array:
        flat = token_lists.flatten().to_numpy()
        lengths = token_lists.value_lengths().to_numpy()
        minima = np.stack(
            [
                np.minimum.reduceat(flat * factor, np.cumsum(lengths) - lengths)
                for factor in multipliers
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(token_lists) + 1) * len(multipliers), minima.T.ravel()
        )

    sketches = chunks.select(
        "owner", "size", compute_minhashes("tokens").alias("minima")
    )
    banded = project(sketches, "*", band=f"explode(sequence(0, {num_bands - 1}))")
    minhash_exprs = ", ".join(
        f"min(minima[band * {_HASHES_PER_BAND} + {i}])" for i in range(_HASHES_PER_BAND)
    )
    return summarize(
        banded, ["owner", "size", "band"], signature=f"xxhash64({minhash_exprs})"
    )


def _compute_jaccard_similarity(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact ``shared`` item count and ``similarity`` of each candidate pair (``set_a``, ``set_b``)."""
    left_items = lookup(
        project(candidates, "*", owner="a.owner"), members, ["owner"], "inner"
    )
    intersection = project(left_items, "a", "b", "item", owner="b.owner").join(
        members, ["owner", "item"], "left_semi"
    )
    return project(
        summarize(intersection, ["a", "b"], shared="count(*)"),
        "shared",
        similarity="shared / (a.size + b.size - shared)",
        set_a="a.owner",
        set_b="b.owner",
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` whose ``item`` sets have Jaccard ``similarity`` >= ``threshold``.

    Identical sets are deduplicated first. MinHash LSH then generates candidates, missing about 2%
    of the pairs exactly at the threshold and far fewer above it, and each candidate's ``shared``
    items are counted exactly. Sets are never collected into a single row, so they can be any size.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1.")
    members = pin(project(members, "owner", "item").distinct())
    owners = summarize(
        members, ["owner"], size="count(*)", fingerprint=_FINGERPRINT
    ).filter(f"size >= {min_size}")
    owners = pin(
        lookup(
            owners,
            summarize(owners, ["fingerprint"], stand_in="min(owner)"),
            ["fingerprint"],
        )
    )

    canonical_owners = project(owners.filter("owner = stand_in"), "owner", "size")
    signatures = _compute_band_signatures(
        lookup(members, canonical_owners, ["owner"], "inner"), threshold
    )
    size_filter = f"least(a.size, b.size) / greatest(a.size, b.size) >= {threshold}"
    candidates = (
        _find_candidate_pairs(signatures, "signature").filter(size_filter).distinct()
    )
    similar = _compute_jaccard_similarity(candidates, members).filter(
        f"similarity >= {threshold}"
    )

    for side in "ab":
        owner_mapping = project(owners, f"owner AS {side}", f"stand_in AS set_{side}")
        similar = lookup(similar, owner_mapping, [f"set_{side}"], "inner")
    identical = project(
        _find_candidate_pairs(owners, "fingerprint"),
        shared="a.size",
        similarity="1D",
        a="a.owner",
        b="b.owner",
    )
    pairs = union_by_name([similar, identical])
    return project(
        pairs,
        "least(a, b) AS owner_a",
        "greatest(a, b) AS owner_b",
        "shared",
        "similarity",
    )
