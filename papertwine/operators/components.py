"""Connected components by iterative graph contraction.

Each pass maps every node to the member of its neighbourhood with the lowest random priority.
This shrinks any component by a constant factor, long chains included, so the number of passes is
logarithmic (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018). Components contracted to one node are dropped from the graph; in record
linkage most are dropped in the first pass. Neighbourhoods are only aggregated, never collected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from papertwine.runtime import materialize, materialize_iteration

# At or below this edge count, single-task union-find is faster than further contraction passes.
MAX_UNION_FIND_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_tail_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return ``node, component`` for each endpoint (``a``, ``b``) of the undirected ``edges``."""
    mappings = []
    for seed in itertools.count():
        mappings.append(materialize(_choose_targets(edges, seed)))
        edges = materialize_iteration(_contract_edges(edges, mappings[-1]))
        num_edges = edges.count()
        if num_edges <= max_tail_edges:
            if num_edges:
                mappings.append(_run_union_find(edges))
            break
    # Compose the mappings in reverse order to keep all but the final join small.
    result = mappings.pop()
    for mapping in reversed(mappings):
        final_targets = result.toDF("target", "final")
        result = mapping.join(final_targets, "target", "left").selectExpr(
            "node", "coalesce(final, target) AS target"
        )
    return materialize(result.toDF("node", "component"))


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    target_sql = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{target_sql} AS target")
        .groupBy("node")
        .agg(expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        edges.join(targets.toDF("a", "new_a"), "a")
        .join(targets.toDF("b", "new_b"), "b")
        .where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"], strict=True):
                parents[find_root(a)] = find_root(b)
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parents], columns=["node", "target"]
        )

    return edges.coalesce(1).mapInPandas(
        union_find, edges.toDF("node", "target").schema
    )
