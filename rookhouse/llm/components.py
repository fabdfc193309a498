"""Connected components over the graph of verified duplicate pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rookhouse.operators.frames import project, summarize
from rookhouse.operators.graphs import connected_components
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import lookup

_LINKS_PER_TASK = 1_000_000


def compute_component_labels(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``size`` - 1 with the smallest node in their component, given the edges (left, right)."""
    labels = np.arange(size)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded batches, emitting an edge from each node to the smallest in its local component."""

    def to_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            [links["source"].to_numpy(), links["target"].to_numpy()],
            return_inverse=True,
        )
        return pa.record_batch(
            {
                "source": nodes,
                "target": nodes[
                    compute_component_labels(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= 2 * _LINKS_PER_TASK:
            yield to_star_edges(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield to_star_edges(pa.concat_batches(buffered))


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another node, with the smallest node it is connected to as ``component``.

    ``links`` holds integer (``source``, ``target``) edges. Edges found together are co-located, so each task
    first contracts its own. Iterative joins run only if the local results give a node conflicting labels.
    """
    edges_df, metrics = materialize_iteration(
        links.select("source", "target").filter("source != target"), links="count(*)"
    )
    contracted_df = edges_df.coalesce(
        1 + metrics["links"] // _LINKS_PER_TASK
    ).mapInArrow(_contract_edges, "source LONG, target LONG")
    candidate_labels_df = summarize(
        contracted_df,
        ["source"],
        component="min(target)",
        disputed="min(target) != max(target)",
    )
    labels_df, metrics = materialize_iteration(
        candidate_labels_df, disputes="count_if(disputed)"
    )
    return (
        connected_components(contracted_df)
        if metrics["disputes"]
        else project(labels_df, "source AS node", "component")
    )


def with_component_representative(
    nodes: DataFrame, labels: DataFrame, id_column: str
) -> DataFrame:
    """Add ``first_id``, the smallest id in each node's component (nulls last), and the matching ``first_node``."""
    labelled_df = project(
        nodes.join(labels, "node", "left"),
        *nodes.columns,
        component="coalesce(component, node)",
    )
    sort_key = f"struct({id_column} IS NULL, {id_column} AS id, node)"
    representatives_df = summarize(
        labels.join(nodes, "node"), ["component"], _first=f"min({sort_key})"
    )
    return project(
        lookup(labelled_df, representatives_df, ["component"]),
        *nodes.columns,
        first_id=f"coalesce(_first.id, {id_column})",
        first_node="coalesce(_first.node, node)",
    )
