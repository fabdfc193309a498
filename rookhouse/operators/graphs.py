"""Graph algorithms on a DataFrame of edges (``source``, ``target``).

A node's neighbours are never collected in one task. Each step is a splittable join followed by an
aggregation with a map-side combine, so a high-degree node costs no more than its share of the edges.
"""

from __future__ import annotations

from itertools import count, cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.iteration import solve_fixed_point, materialize_iteration
from rookhouse.operators.joins import lookup
from rookhouse.session import new_scratch_path, stage_as_parquet

_SCANS_PER_REWRITE = 3


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbour_df = project(
        summarize(links, ["high"], least="min(low)"), "high AS low", "least"
    )
    return project(
        lookup(links, min_neighbour_df, ["low"]),
        "high",
        "coalesce(least, low) AS low",
        moved="least IS NOT NULL",
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest lower neighbour, and reconnect its other lower neighbours to that one."""
    joined_df = lookup(links, summarize(links, ["high"], least="min(low)"), ["high"])
    return project(
        joined_df,
        "low != least AS moved",
        "IF(low = least, high, low) AS high",
        "least AS low",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond", until every component is a star. This takes about log n iterations even on a path
    graph, and never increases the edge count.
    """
    canonical_edges_df = project(
        edges_df.filter("source != target"),
        high="greatest(source, target)",
        low="least(source, target)",
    )
    links_df = stage_as_parquet(canonical_edges_df.distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired_df = summarize(
            next(steps)(links_df), ["high", "low"], moved="any(moved)"
        )
        links_df, metrics = materialize_iteration(rewired_df, moves="count_if(moved)")
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    roots_df = project(links_df, node="low", component="low").distinct()
    return union_by_name([roots_df, project(links_df, node="high", component="low")])


def shortest_hops(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from an origin, its distance in ``hops`` and its smallest predecessor (``via``).

    Runs a breadth-first search. ``edges_df`` must contain both directions and is scanned once per hop, so
    materialize it first. Edges of visited nodes are pruned once rescanning them has cost as much as a
    rewrite, so a long path only scans the few remaining edges. A new level can only overlap the two
    previous levels, so only those are read.
    """
    levels_path = new_scratch_path(edges_df.sparkSession)
    frontier_df = stage_as_parquet(
        project(origins_df, "node", via="nullif(node, node)"), f"{levels_path}/hops=0"
    )
    previous_frontier_df = frontier_df
    edge_count = edges_df.count()
    visited_edge_count = 0
    rescanned_edge_count = 0
    for hops in count(1):
        outgoing_df = lookup(
            edges_df, project(frontier_df, source="node"), ["source"], "left_semi"
        )
        observation = Observation()
        outgoing_df = outgoing_df.observe(observation, F.count("*").alias("edges"))
        candidates_df = union_by_name(
            [
                project(outgoing_df, node="target", via="source", is_new="true"),
                frontier_df,
                previous_frontier_df,
            ]
        )
        reached_df = summarize(
            candidates_df, ["node"], via="min(via)", is_new="every(is_new <=> true)"
        )
        previous_frontier_df = frontier_df
        frontier_df, metrics = materialize_iteration(
            reached_df.filter("is_new").drop("is_new"),
            f"{levels_path}/hops={hops}",
            nodes="count(*)",
        )
        if not metrics["nodes"]:
            break
        rescanned_edge_count = rescanned_edge_count + visited_edge_count
        visited_edge_count = visited_edge_count + observation.get["edges"]
        if rescanned_edge_count >= _SCANS_PER_REWRITE * edge_count:
            visited_df = project(
                edges_df.sparkSession.read.parquet(levels_path).filter(
                    f"hops < {hops}"
                ),
                source="node",
            )
            edges_df = stage_as_parquet(
                lookup(edges_df, visited_df, ["source"], "left_anti")
            )
            edge_count = edge_count - visited_edge_count
            visited_edge_count = 0
            rescanned_edge_count = 0
    return project(
        edges_df.sparkSession.read.parquet(levels_path),
        "node",
        "CAST(hops AS INT) AS hops",
        "via",
    )


def page_rank(edges_df: DataFrame, damping: float, relative_error: float) -> DataFrame:
    """Compute PageRank on edges with a ``weight``, returning ``node``, ``weight_in``, ``weight_out`` and ``rank``.

    Redistributing the rank of dangling nodes uniformly only rescales the solution of
    x = 1 + damping * (x propagated along the edges), so that is solved and then normalised. If no
    residual exceeds e, the relative error is at most e for each x and about 2e for each rank.
    """
    links_df = stage_as_parquet(
        summarize(edges_df, ["source", "target"], weight="sum(weight)")
    )
    endpoints_df = links_df.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes_df = stage_as_parquet(
        summarize(
            endpoints_df,
            ["node"],
            weight_in="sum(weight_in)",
            weight_out="sum(weight_out)",
        )
    )
    with_totals_df = lookup(
        links_df, project(nodes_df, "node AS source", "weight_out"), ["source"]
    )
    transitions_df = stage_as_parquet(
        project(with_totals_df, "source", "target", share="weight / weight_out")
    )

    def propagate_values(values_df: DataFrame) -> DataFrame:
        """Propagate two hops to halve the materialized iterations. A node with no first-hop messages has value 1."""
        messages_df = lookup(
            transitions_df,
            project(values_df, "node AS source", "value"),
            ["source"],
            "inner",
        )
        received_df = summarize(
            messages_df, ["target"], arrived="sum(value * share)"
        ).withColumnRenamed("target", "source")
        first_hop_value = f"(1 + {damping}D * coalesce(arrived, 0))"
        return project(
            lookup(transitions_df, received_df, ["source"]),
            node="target",
            amount=f"{first_hop_value} * share",
        )

    tolerance = relative_error / (2 + relative_error)
    converged_df = solve_fixed_point(
        project(nodes_df, "*", value="1D"),
        "node",
        propagate_values,
        f"1 + {damping}D * received",
        tolerance,
        "1 / (1 + weight_in)",
    )
    total = summarize(converged_df, [], total="sum(value)").scalar()
    return project(
        converged_df.withColumn("total", total), *nodes_df.columns, rank="value / total"
    )
