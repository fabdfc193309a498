"""Blocked all-pairs comparison within groups, with bounded task size regardless of group size.

Members are partitioned into blocks, and a *tile* is a pair of blocks or a single block. Members of the same
``component`` are already connected, so blocks of a group's largest component are never compared with each
other. For a group with one large component and a few outliers, the cost is thus linear rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from rookhouse.llm.arrays import iter_sorted_groups
from rookhouse.operators.frames import project, repartition_for_compute, summarize
from rookhouse.operators.joins import lookup


def plan_blocks(
    members: DataFrame, group_cols: Sequence[str], size_expr: str, block_size: int
) -> DataFrame:
    """Return each group's ``largest`` component and the block counts for it (``inner``) and the rest (``outer``)."""
    return summarize(
        summarize(members, [*group_cols, "component"], places=f"sum({size_expr})"),
        group_cols,
        largest="max(struct(places, component)).component",
        inner=f"ceil(max(places) / {block_size})",
        outer=f"ceil((sum(places) - max(places)) / {block_size})",
    )


def assign_blocks(
    members: DataFrame, plans: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each ``node``'s ``block`` and the blocks to compare it with (``partners``). Groups with no plan get one block."""
    return project(
        lookup(members, plans, group_cols).fillna({"inner": 0, "outer": 1}),
        *members.columns,
        block="IF(component = largest, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))",
        partners="IF(outer = 0, NULL, sequence(0L, outer + IF(component = largest, 0, inner) - 1))",
    )


def map_tiles(
    assignments: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's rows, which include the tile's ``low`` and ``high`` block ids."""
    tile_cols = [*group_cols, "low", "high"]
    exploded = project(assignments, "* EXCEPT (partners)", partner="explode(partners)")
    tiles = project(
        exploded,
        "* EXCEPT (partner)",
        low="least(block, partner)",
        high="greatest(block, partner)",
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(None, map(func, iter_sorted_groups(batches, *tile_cols)))

    return (
        repartition_for_compute(tiles, tile_cols)
        .sortWithinPartitions(*tile_cols)
        .mapInArrow(process_partition, schema)
    )
