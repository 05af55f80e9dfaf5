"""Near-duplicate embedding detection: partition vectors into spherical k-means cells and compare them blockwise.

Identical vectors are first collapsed into one node. Each node is assigned to several nearest cells to catch pairs
that cross a cell boundary, and a pair is counted only in its lowest-numbered shared cell. Tasks emit link counts and
a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, xxhash64

from reelrank.llm.batches import to_numpy_mask, to_list_array
from reelrank.llm.components import (
    connected_components,
    materialize_with_hot_keys,
    local_connected_components,
    with_component_totals,
)
from reelrank.llm.frames import with_batch_results
from reelrank.llm.vectors import (
    l2_normalize,
    is_valid_vector,
    top_k_by_inner_product,
    to_padded_matrix,
    sample_matrix,
    spherical_kmeans,
)
from reelrank.operators.arrays import to_matrix
from reelrank.operators.sizing import MeasuredTable, measure
from reelrank.operators.skew import lookup_join
from reelrank.settings import require_at_least, require_between
from reelrank.sources.scratch import ScratchWorkspace
from reelrank.sources.tables import create_local_df

_EDGE_SUMMARY_SCHEMA = "node bigint, component bigint, links bigint"


@dataclass(frozen=True)
class EmbeddingDedupParams:
    """Deduplication settings. Vectors that share a cell are linked if their cosine similarity is at least `cosine`.

    The number of cells is the square root of the distinct vector count, and the centroids are fitted on at most
    `sample_size` vectors. Each vector is assigned to `cells_per_vector` cells. With 6 of 1,000 cells in 64 dimensions,
    recall exceeds 99% for pairs at a similarity of exactly 0.9 and is close to 100% for more similar pairs. Each task
    compares blocks of about `block_vectors` vectors.
    """

    cosine: float = 0.9
    cells_per_vector: int = 6
    sample_size: int = 32_768
    block_vectors: int = 2048

    def __post_init__(self) -> None:
        require_between("cosine", self.cosine, -1, 1)
        for name in ("cells_per_vector", "sample_size", "block_vectors"):
            require_at_least(name, getattr(self, name), 1)


def find_similar_vectors(
    vectors_df: DataFrame, params: EmbeddingDedupParams = EmbeddingDedupParams()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors_df` (vec_id, embedding).

    `n_links` is the number of other rows directly linked to the row, `component_id` is the smallest id in its
    connected component, and `kept` is true if that is the row's own id. Cosine similarity is computed in double
    precision, with shorter vectors zero-padded. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links. Null ids sort last. Duplicate rows are linked to each other and get the same result.
    """
    keyed_df = vectors_df.select(
        "vec_id",
        "embedding",
        when(is_valid_vector("embedding"), xxhash64("embedding")).alias("node"),
    )
    with ScratchWorkspace(vectors_df.sparkSession, "embedding-dedup") as workspace:
        row_nodes = measure(keyed_df.drop("embedding"), workspace.store)
        deduplicated = keyed_df.filter("node IS NOT NULL").groupBy("node")
        deduplicated = deduplicated.agg(
            expr("first(embedding) AS embedding"), expr("count(1) AS copies")
        )
        nodes = measure(deduplicated, workspace.store, width="max(size(embedding))")
        edges_df = workspace.store(_find_edges_in_cells(nodes, params, workspace))
        components = connected_components(
            edges_df.select("node", "component"), workspace
        )
        duplicate_links_df = nodes.frame.filter("copies > 1").selectExpr(
            "node", "copies - 1 AS links"
        )
        link_counts_df = (
            edges_df.drop("component")
            .union(duplicate_links_df)
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        clustered_df = with_component_totals(
            row_nodes, components, workspace, first="min(vec_id)"
        )
        result_df = lookup_join(
            clustered_df,
            measure(link_counts_df, workspace.store),
            "node",
            "left",
            skew_from=row_nodes,
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(first, vec_id) AS component_id",
        )
        return workspace.result(result_df).selectExpr(
            "*", "vec_id <=> component_id AS kept"
        )


def _find_edges_in_cells(
    nodes: MeasuredTable, params: EmbeddingDedupParams, workspace: ScratchWorkspace
) -> DataFrame:
    """Return each linked `node` per tile, with its count of linked rows and the smallest node in its local component.

    Each cell is hash-partitioned into blocks according to its size, and each pair of blocks forms a tile.
    """
    if not nodes.rows:
        return create_local_df(nodes.frame.sparkSession, [], _EDGE_SUMMARY_SCHEMA)
    dim = nodes.totals["width"]
    sample = sample_matrix(
        nodes.frame.withColumnRenamed("node", "key"),
        nodes.rows,
        params.sample_size,
        dim,
    )
    centroids = spherical_kmeans(l2_normalize(sample), math.isqrt(nodes.rows))

    def assign_cells(batch: pa.Array) -> dict:
        return {
            "cells": to_list_array(
                top_k_by_inner_product(
                    l2_normalize(to_padded_matrix(batch, dim)),
                    centroids,
                    params.cells_per_vector,
                )
            )
        }

    assigned_df = workspace.store(
        with_batch_results(nodes.frame, "embedding", assign_cells, "cells array<int>")
    )
    members_df = assigned_df.selectExpr("*", "explode(cells) AS cell")
    cell_sizes, hot_keys = materialize_with_hot_keys(
        members_df.groupBy("cell").count(), "cell", workspace
    )
    num_blocks_sql = f"ceil(count / {params.block_vectors})"
    tiles_df = (
        lookup_join(members_df, cell_sizes, "cell", skew_from=hot_keys)
        .selectExpr(
            "*",
            f"pmod(node, {num_blocks_sql}) AS block",
            f"explode(sequence(0L, {num_blocks_sql} - 1)) AS facing",
        )
        .selectExpr(
            *members_df.columns,
            "least(block, facing) AS down",
            "greatest(block, facing) AS across",
            "block <= facing AS on_left",
            "block >= facing AS on_right",
        )
    )
    return tiles_df.groupBy("cell", "down", "across").applyInArrow(
        lambda tile: _compare_tile(tile, dim, params), _EDGE_SUMMARY_SCHEMA
    )


def _compare_tile(tile: pa.Table, dim: int, params: EmbeddingDedupParams) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cells = to_matrix(tile["cells"], np.int32)
    left = np.flatnonzero(to_numpy_mask(tile["on_left"]))
    right = np.flatnonzero(to_numpy_mask(tile["on_right"]))
    unit_vectors = l2_normalize(to_padded_matrix(tile["embedding"], dim))
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= params.cosine) & (
        left[:, None] != right
    )

    left_has_edge = adjacency.any(axis=1)
    right_has_edge = adjacency.any(axis=0)
    left = left[left_has_edge]
    right = right[right_has_edge]
    adjacency = adjacency[np.ix_(left_has_edge, right_has_edge)]
    shared_cells = np.intersect1d(cells[left], cells[right])
    for earlier_cell in shared_cells[shared_cells < tile["cell"][0].as_py()]:
        adjacency[
            np.ix_(
                (cells[left] == earlier_cell).any(axis=1),
                (cells[right] == earlier_cell).any(axis=1),
            )
        ] = False

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    component_ids = local_connected_components(
        nodes, *_select_spanning_edges(adjacency, left, right)
    )
    return pa.table(
        {"node": nodes, "component": component_ids, "links": link_counts}
    ).filter(link_counts > 0)


def _select_spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subset of edges that preserves connectivity. A tile of near-duplicates can have millions of edges."""
    labels = np.arange(len(right))
    edges = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbour_labels = np.flatnonzero(np.bincount(labels[adjacency[row]]))
        edges.append(
            np.stack(
                [np.full(len(neighbour_labels), left[row]), right[neighbour_labels]]
            )
        )
        if len(neighbour_labels) > 1:
            labels[np.isin(labels, neighbour_labels)] = neighbour_labels[0]
    return tuple(np.concatenate(edges, axis=1))
