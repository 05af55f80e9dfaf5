"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by the ordered list of its nearest pivots, and is stored with that pivot's position in
each pivot's posting list. A query scans only the posting lists of its own nearest pivots, ranks vectors by the
Spearman footrule distance between the two permutations, and reranks the closest candidates exactly. The index is
sharded, each shard has its own inverted index, and every query block is searched against every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reelrank.llm.batches import to_list_array
from reelrank.llm.frames import with_batch_results
from reelrank.llm.vectors import (
    l2_normalize,
    is_valid_vector,
    top_k_by_inner_product,
    to_padded_matrix,
    sample_matrix,
)
from reelrank.operators.arrays import to_matrix, spans
from reelrank.operators.sizing import measure
from reelrank.operators.skew import top_per_group
from reelrank.session import get_shuffle_partitions
from reelrank.settings import require_at_least, require_between
from reelrank.sources.scratch import store
from reelrank.sources.tables import create_local_df

_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CALIBRATION_QUERIES = 150
_RERANK_FRACTIONS = np.geomspace(0.005, 1, 16)
_NORM_BAND_RATIO = 1.1


@dataclass(frozen=True)
class IndexParams:
    """Parameters for building and searching a permutation index.

    At most `pivots` + `shard_vectors` vectors are sampled, and up to half of them become pivots. The rest form a
    calibration shard, used to estimate the fraction of a shard that must be reranked to reach `recall` on the
    brute-force top `neighbours`. Each vector is indexed under its `posted_pivots` nearest pivots, and each query
    scans the posting lists of its `query_pivots` nearest pivots.
    """

    neighbours: int = 20
    recall: float = 0.97
    pivots: int = 4096
    posted_pivots: int = 32
    query_pivots: int = 256
    shard_vectors: int = 8192
    block_queries: int = 2048

    def __post_init__(self) -> None:
        require_between("recall", self.recall, 0, 1)
        require_at_least("query_pivots", self.query_pivots, self.posted_pivots)
        for name in (
            "neighbours",
            "pivots",
            "posted_pivots",
            "shard_vectors",
            "block_queries",
        ):
            require_at_least(name, getattr(self, name), 1)


@dataclass(frozen=True)
class PermutationIndex:
    """An index of valid vectors and their pivot permutations, with the fraction of each shard to rerank per query.

    Rows with a null id and vectors that are null, empty, all zero or contain a null or non-finite component are
    dropped from both the index and the queries. Duplicate ids are resolved by keeping the lexicographically largest
    vector. Shorter vectors are zero-padded.
    """

    entries: DataFrame
    size: int
    pivots: np.ndarray
    reranked_share: float
    params: IndexParams

    @classmethod
    def build(
        cls, vectors: DataFrame, params: IndexParams = IndexParams()
    ) -> PermutationIndex:
        """Build an index from `vectors` (vec_id, embedding)."""
        corpus = measure(_deduplicate_vectors(vectors), width="max(size(embedding))")
        if not corpus.rows:
            return cls(corpus.frame, 0, np.empty((0, 0)), 1.0, params)
        sample = sample_matrix(
            corpus.frame,
            corpus.rows,
            params.pivots + params.shard_vectors,
            corpus.totals["width"],
        )
        pivots = l2_normalize(sample[: min(params.pivots, math.ceil(len(sample) / 2))])
        entries = store(
            _with_pivots(corpus.frame, pivots, params.posted_pivots),
            "permutation-index",
        )
        return cls(
            entries,
            corpus.rows,
            pivots,
            _calibrate_rerank_fraction(sample[len(pivots) :], pivots, params),
            params,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate nearest neighbours (query_id, rank, vec_id, score) of `queries` (vec_id, embedding).

        `score` is the exact inner product in double precision, and ties are broken by the smaller id. The vector
        with the query's own id is excluded. If fewer than `neighbours` other vectors exist, all are returned.
        """
        spark = queries.sparkSession
        params = self.params
        dim = self.pivots.shape[1]
        rerank_fraction = self.reranked_share
        if not self.size:
            return create_local_df(spark, [], _NEIGHBOUR_SCHEMA)
        encoded_queries = measure(
            _with_pivots(
                _deduplicate_vectors(queries), self.pivots, params.query_pivots
            )
        )
        num_shards = math.ceil(self.size / params.shard_vectors)
        num_blocks = encoded_queries.rows // params.block_queries + 1

        def group_by_shard_and_block(
            df: DataFrame, shard_sql: str, block_sql: str
        ) -> DataFrame:
            keyed_df = df.selectExpr(
                "*", f"{shard_sql} AS shard", f"{block_sql} AS block"
            )
            return keyed_df.repartition(
                get_shuffle_partitions(spark), "shard", "block"
            ).groupBy("shard", "block")

        def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            if not entries.num_rows or not query_block.num_rows:
                return pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            shard, (ids, vectors, permutations) = _IndexShard(
                *_columns(entries, dim)
            ), _columns(query_block, dim)
            neighbour_ids, scores = zip(
                *(
                    shard.search(*query, rerank_fraction, params.neighbours)
                    for query in zip(ids, vectors, permutations)
                )
            )
            query_ids = np.repeat(
                ids, [len(neighbours) for neighbours in neighbour_ids]
            )
            return pa.table(
                {
                    "query_id": query_ids,
                    "vec_id": np.concatenate(neighbour_ids),
                    "score": np.concatenate(scores),
                }
            )

        index_groups = group_by_shard_and_block(
            self.entries,
            f"int(pmod(hash(key), {num_shards}))",
            f"explode(sequence(0, {num_blocks - 1}))",
        )
        query_groups = group_by_shard_and_block(
            encoded_queries.frame,
            f"explode(sequence(0, {num_shards - 1}))",
            f"int(pmod(hash(key), {num_blocks}))",
        )
        candidates = index_groups.cogroup(query_groups).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        top_k = top_per_group(
            candidates,
            ["query_id"],
            [desc("score"), "vec_id"],
            params.neighbours,
            "rank",
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


class _IndexShard:
    """An in-memory shard of vectors with an inverted index over their pivots."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, permutations: np.ndarray
    ) -> None:
        by_id = np.argsort(ids)
        self._ids = ids[by_id]
        self._points = vectors[by_id]
        pivot_ids = permutations[by_id].ravel()
        by_pivot = np.argsort(pivot_ids, kind="stable")
        self._pivot, (self._row, self._position) = pivot_ids[by_pivot], np.divmod(
            by_pivot, permutations.shape[1]
        )
        # Pivots capture direction only, so rerank candidates are selected within bands of similar norm.
        log_norms = np.log(
            np.einsum("ij,ij->i", self._points, l2_normalize(self._points))
        )
        bands = (log_norms.max() - log_norms) // math.log(_NORM_BAND_RATIO)
        self._bands = [np.flatnonzero(bands == band) for band in np.unique(bands)]

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        permutation: np.ndarray,
        rerank_fraction: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank the `rerank_fraction` of vectors closest by footrule distance and return the top `k` ids and scores."""
        sort_keys = self._footrule(permutation) * len(self._ids) + np.arange(
            len(self._ids)
        )
        rerank_counts = (
            min(len(band), max(k + 1, math.ceil(rerank_fraction * len(band))))
            for band in self._bands
        )
        candidates = np.concatenate(
            [
                band[sort_keys[band].argpartition(n - 1)[:n]]
                for band, n in zip(self._bands, rerank_counts)
            ]
        )
        candidates = candidates[self._ids[candidates] != query_id]
        ids = self._ids[candidates]
        scores = (self._points[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance from the query, minus the distance when no pivots are shared.

        A pivot missing from either permutation is assigned the position just past the end of the query's permutation.
        """
        query_positions, posting_idx = spans(
            np.searchsorted(self._pivot, permutation),
            np.searchsorted(self._pivot, permutation, side="right"),
        )
        positions = self._position[posting_idx]
        deltas = (
            np.abs(query_positions - positions)
            - (len(permutation) - query_positions)
            - (len(permutation) - positions)
        )
        return np.bincount(self._row[posting_idx], deltas, len(self._ids))


def _calibrate_rerank_fraction(
    vectors: np.ndarray, pivots: np.ndarray, params: IndexParams
) -> float:
    """Return the smallest rerank fraction that reaches the target recall on `vectors`, measured against brute force."""
    if len(vectors) <= 2 * params.neighbours:
        return 1.0
    permutations = top_k_by_inner_product(
        l2_normalize(vectors), pivots, params.posted_pivots
    )
    shard = _IndexShard(np.arange(len(vectors)), vectors, permutations)
    query_vectors = vectors[:_CALIBRATION_QUERIES]
    queries = list(
        zip(
            range(len(query_vectors)),
            query_vectors,
            top_k_by_inner_product(
                l2_normalize(query_vectors), pivots, params.query_pivots
            ),
        )
    )
    kth_scores = [
        np.sort(np.delete((vectors * query).sum(axis=1), query_id))[-params.neighbours]
        for query_id, query, _ in queries
    ]
    for fraction in _RERANK_FRACTIONS:
        hits = [
            shard.search(*query, fraction, params.neighbours)[1] >= kth_score
            for query, kth_score in zip(queries, kth_scores)
        ]
        if np.mean(hits) >= params.recall:
            break
    return float(fraction)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("key")).agg(
        F.max("embedding").alias("embedding")
    )


def _with_pivots(vectors: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    def find_nearest_pivots(batch: pa.Array) -> dict:
        return {
            "pivots": to_list_array(
                top_k_by_inner_product(
                    l2_normalize(to_padded_matrix(batch, pivots.shape[1])), pivots, k
                )
            )
        }

    return with_batch_results(
        vectors, "embedding", find_nearest_pivots, "pivots array<int>"
    )


def _columns(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        table["key"].to_numpy(),
        to_padded_matrix(table["embedding"], dim),
        to_matrix(table["pivots"], np.int32),
    )
