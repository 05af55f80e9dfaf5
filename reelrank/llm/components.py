"""Connected components for deduplication operators that keep one row per cluster. Node ids are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from reelrank.operators.sizing import MeasuredTable, SizedTable, measure
from reelrank.operators.skew import HotKeys, lookup_join
from reelrank.sources.scratch import ScratchWorkspace


def connected_components(
    edge_list: DataFrame, workspace: ScratchWorkspace
) -> MeasuredTable:
    """Map each non-root `node` of a two-column edge list to its `component`, the smallest node id it can reach.

    In each iteration a node picks its smallest neighbor as its parent, moves its other edges to that parent, and
    shortcuts to its grandparent (Liu and Tarjan, 2019). The edge count never grows and path lengths halve, so the
    algorithm converges in a few iterations.
    """

    def deduplicate_edges(pairs: DataFrame) -> MeasuredTable:
        oriented = pairs.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component", "moved"
        )
        deduplicated = oriented.groupBy("node", "component").agg(
            F.max("moved").alias("moved")
        )
        return measure(deduplicated, workspace.store, moves="count_if(moved)")

    edges = deduplicate_edges(edge_list.toDF("a", "b").withColumn("moved", lit(True)))
    while edges.totals["moves"]:
        parents = edges.frame.groupBy("node").agg(F.min("component").alias("parent"))
        edges_with_parent = lookup_join(
            edges.frame, SizedTable(parents, edges.size), "node", skew_from=edges
        )
        grandparents = SizedTable(parents.toDF("component", "onward"), edges.size)
        edges = deduplicate_edges(
            lookup_join(
                edges_with_parent, grandparents, "component", "left", skew_from=edges
            ).selectExpr(
                "if(component = parent, node, parent) AS a",
                "coalesce(onward, component) AS b",
                "component != parent OR onward IS NOT NULL AS moved",
            )
        )
    return MeasuredTable(edges.frame.drop("moved"), edges.size, edges.rows, {})


def with_components(
    df: DataFrame, components: MeasuredTable, skew_from: MeasuredTable | HotKeys
) -> DataFrame:
    """Add the `component` of each row's `node`. Root and isolated nodes use their own id."""
    joined = lookup_join(df, components, "node", "left", skew_from)
    return joined.withColumn("component", coalesce("component", "node"))


def with_component_totals(
    table: MeasuredTable,
    components: MeasuredTable,
    workspace: ScratchWorkspace,
    **aggregates: str,
) -> DataFrame:
    """Add the named per-component aggregates. They are null for single-row components and rows with a null `node`."""
    labeled = with_components(table.frame, components, skew_from=table)
    agg_columns = (
        expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    )
    component_stats = (
        labeled.groupBy("component")
        .agg(expr("count(1) AS count"), *agg_columns)
        .filter("count > 1")
    )
    component_stats, hot_keys = materialize_with_hot_keys(
        component_stats, "component", workspace
    )
    return lookup_join(labeled, component_stats, "component", "left", hot_keys).drop(
        "count"
    )


def materialize_with_hot_keys(
    key_counts: DataFrame, key: str, workspace: ScratchWorkspace, **aggregates: str
) -> tuple[MeasuredTable, HotKeys]:
    """Materialize a table that has a row `count` per `key`, and return it with its hot keys."""
    materialized = measure(
        key_counts, workspace.store, heaviest="coalesce(max(count), 0)", **aggregates
    )
    return materialized, HotKeys.among(
        materialized.frame, key, materialized.totals["heaviest"]
    )


def build_pending_tiles(
    members: DataFrame,
    hot_buckets: HotKeys,
    components: MeasuredTable,
    block_weight: int,
    workspace: ScratchWorkspace,
) -> tuple[DataFrame, DataFrame] | None:
    """Partition the remaining pairwise comparisons among bucket `members` (bucket, node, weight) into tiles.

    Members of the same component need no comparison. Only rows outside `main`, the bucket's largest component by
    weight, must be compared with the other members, so a bucket of known duplicates adds no work. Returns those rows
    and all members of their buckets, each labeled with its `component` and replicated once per assigned `tile`. Every
    such pair shares a tile, and a tile holds about `block_weight` from each side. Returns None if no pairs remain.
    """
    labeled = with_components(members, components, skew_from=HotKeys("node", {}))
    component_weights = labeled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("bucket").agg(
        expr("max_by(component, struct(weight, component)) AS main"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS height"),
        expr(f"ceil(sum(weight) / {block_weight}) AS width"),
    )
    grids = measure(grids.filter("height > 0"), workspace.store)
    if not grids.rows:
        return None
    members_with_grid = workspace.store(
        lookup_join(labeled, grids, "bucket", skew_from=hot_buckets)
    )

    def assign_tiles(df: DataFrame, row_expr: str, column_expr: str) -> DataFrame:
        replicated = df.selectExpr(
            "*", f"{row_expr} AS down", f"{column_expr} AS across"
        )
        return replicated.select(
            xxhash64("bucket", "down", "across").alias("tile"), *labeled.columns, "main"
        )

    return (
        assign_tiles(
            members_with_grid.filter("component != main"),
            "pmod(xxhash64(node), height)",
            "explode(sequence(0L, width - 1))",
        ),
        assign_tiles(
            members_with_grid,
            "explode(sequence(0L, height - 1))",
            "pmod(xxhash64(node), width)",
        ),
    )


def local_connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable id, computed in memory. Edges `src` and `dst` are indices into `nodes`."""
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    return min_node_ids[roots]
