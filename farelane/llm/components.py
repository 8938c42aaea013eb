"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelane.functions.sql import aliased_columns, select_expressions
from farelane.llm.scratch import ScratchDirectory


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id in its closed neighbourhood and its lower- and higher-id neighbour counts."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    aggregates = aliased_columns(
        least="min(low)", below="count_if(low < node)", above="count_if(low = node)"
    )
    return endpoints.groupBy("node").agg(*aggregates)


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component. Edges must point from ``high``
    to a smaller ``low``.

    The number of iterations is logarithmic in component size. Each step is a partial aggregation and a join of
    materialized tables, which Spark can split, so skew from high-degree nodes does not overload a single task.
    """
    edges = scratch.store(edges.select("high", "low").distinct(), "edges")
    while True:
        nodes, n_unconverged = scratch.store_counted(
            _neighbourhoods(edges), "nodes", "below > 0 AND below + above > 1"
        )
        if not n_unconverged:
            return select_expressions(edges, node="high", root="low")
        large_star_edges = edges.join(
            select_expressions(nodes, low="node", least="least"), "low"
        )
        large_star_edges = scratch.store(
            select_expressions(large_star_edges, high="high", low="least"), "lifted"
        )
        min_neighbours = scratch.store(
            large_star_edges.groupBy("high").agg(*aliased_columns(least="min(low)")),
            "lowest",
        )
        small_star_edges = select_expressions(
            large_star_edges.join(min_neighbours, "high"),
            high="if(low = least, high, low)",
            low="least",
        )
        edges = scratch.store(small_star_edges.distinct(), "edges")
