"""Evaluate a recurrence over per-key histories of any length."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from rookhouse.operators.frames import project
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import lookup
from rookhouse.session import stage_as_parquet

BLOCK_ROWS = 20_000


def apply_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    initial_col: str,
    step_fn: Callable[..., np.ndarray],
    input_cols: Sequence[str],
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``, equal to ``initial_col`` on each key's row 1 and ``step_fn(previous, *inputs)`` after that.

    ``step_fn`` must be vectorized, because a task advances all its histories together, one row at a time.
    Long histories are split into blocks that run in parallel, seeded first with an estimate and then with
    the preceding block's final value, until no seed changes. The result is then bitwise identical to
    sequential evaluation. If the effect of the initial value decays, this takes about two passes.
    """
    block_keys = [*keys, "_block"]
    blocks_df, metrics = materialize_iteration(
        project(df, "*", _block=f"({row_number_col} - 1) div {block_rows}"),
        last="max(_block)",
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Evaluate the recurrence on rows sorted by offset within the block, then by block hash."""
        current_offset, current_results = 0, []
        for batch in batches:
            offsets = batch["_place"].to_numpy()
            block_hashes = batch["_lane"].to_numpy()
            seeds, initial_values, *inputs = (
                np.asarray(batch[name], np.float64)
                for name in ("_start", initial_col, *input_cols)
            )
            values = np.empty(len(batch))
            boundaries = np.flatnonzero(np.diff(offsets, prepend=-1, append=-1))
            for segment in map(slice, boundaries, boundaries[1:]):
                if offsets[segment.start] != current_offset:
                    current_offset = offsets[segment.start]
                    previous_results = list(map(np.concatenate, zip(*current_results)))
                    current_results = []
                previous_values = (
                    previous_results[1][
                        np.searchsorted(previous_results[0], block_hashes[segment])
                    ]
                    if current_offset
                    else seeds[segment]
                )
                next_values = step_fn(
                    previous_values, *(column[segment] for column in inputs)
                )
                values[segment] = (
                    next_values
                    if current_offset
                    else np.where(
                        np.isnan(previous_values), initial_values[segment], next_values
                    )
                )
                current_results.append((block_hashes[segment], values[segment]))
            yield batch.append_column(output_col, pa.array(values))

    def evaluate_blocks(input_df: DataFrame, seeds_df: DataFrame | None) -> DataFrame:
        seeded_df = (
            project(input_df, "*", _start="CAST(NULL AS DOUBLE)")
            if seeds_df is None
            else lookup(input_df, seeds_df, block_keys)
        )
        indexed_df = project(
            seeded_df,
            "*",
            _place=f"({row_number_col} - 1) % {block_rows}",
            _lane=f"xxhash64({', '.join(block_keys)})",
        )
        schema = StructType([*indexed_df.schema, StructField(output_col, DoubleType())])
        return (
            indexed_df.repartition(*block_keys)
            .sortWithinPartitions("_place", "_lane")
            .mapInArrow(scan_partition, schema)
        )

    seeds_df = None
    if metrics["last"]:
        predecessor_keys_df = project(
            blocks_df.filter(f"({row_number_col} - 1) % {block_rows} = 0"),
            *keys,
            _block="_block - 1",
        )
        non_final_blocks_df = stage_as_parquet(
            lookup(
                blocks_df,
                predecessor_keys_df.filter("_block >= 0"),
                block_keys,
                "left_semi",
            )
        )
        converged = False
        while not converged:
            block_ends_df = evaluate_blocks(non_final_blocks_df, seeds_df).filter(
                f"{row_number_col} % {block_rows} = 0"
            )
            previous_seeds_df, seeds_df = seeds_df, stage_as_parquet(
                project(block_ends_df, *keys, _block="_block + 1", _start=output_col)
            )
            converged = (
                previous_seeds_df is not None
                and seeds_df.exceptAll(previous_seeds_df).isEmpty()
            )
    return evaluate_blocks(blocks_df, seeds_df).drop(
        "_block", "_start", "_place", "_lane"
    )
