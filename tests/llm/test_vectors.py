"""Test embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from reelrank.llm import jobs
from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.embedding_dedup import EmbeddingDedupParams, find_similar_vectors
from reelrank.llm.permutation_index import IndexParams, PermutationIndex
from reelrank.session import configured
from tests.llm.support import (
    find_connected_components,
    min_non_null_id,
    create_vectors_df,
    add_colliding_columns,
)
from tests.support import LARGE_SCALE_CONF, LARGE_ID, collect_sorted_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


@pytest.mark.parametrize(
    ("settings", "block"),
    [({}, 2048), (LARGE_SCALE_CONF, 25)],
    ids=["as it is", "as if huge"],
)
def test_edge_counts_and_duplicate_groups_match_brute_force(spark, settings, block):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(size=(90, 16)) * rng.uniform(
        0, 0.5, (90, 1)
    )
    arc = np.zeros((12, 16))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(12) * 0.4), np.sin(np.arange(12) * 0.4)
    vectors = np.vstack(
        [cluster, arc, rng.normal(size=(100, 16)), cluster[:1].repeat(20, axis=0)]
    )
    ids = [
        None,
        *(LARGE_ID - i for i in range(1, len(vectors) - 1)),
        LARGE_ID - len(vectors) + 2,
    ]
    input_vectors = vectors.tolist()
    input_vectors[91:94] = [
        (vectors[91] * 1e200).tolist(),
        (vectors[92] * 1e-200).tolist(),
        vectors[93, :2].tolist(),
    ]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    min_ids = [
        min_non_null_id(ids[member] for member in components[i])
        for i in range(len(vectors))
    ]
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(2 * len(INVALID_EMBEDDINGS))
    ]

    vectors_df = add_colliding_columns(
        create_vectors_df(
            spark, [*zip(ids, input_vectors), *enumerate(INVALID_EMBEDDINGS * 2)]
        ),
        "n_links",
        "cells",
    )
    with configured(spark, settings):
        actual = find_similar_vectors(
            vectors_df, EmbeddingDedupParams(block_vectors=block)
        ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_input_without_valid_vectors_returns_no_matches(spark):
    assert find_similar_vectors(create_vectors_df(spark, [])).collect() == []
    for vectors_df in (
        create_vectors_df(spark, []),
        create_vectors_df(spark, enumerate(INVALID_EMBEDDINGS)),
    ):
        neighbours_df = PermutationIndex.build(vectors_df).search(vectors_df)
        assert (
            neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
            and neighbours_df.isEmpty()
        )


def recall(results, vectors, query_ids):
    """Return mean recall@20, asserting that scores are exact and sorted in descending order."""
    hits = 0
    for query_id in query_ids:
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        dot_products = vectors @ vectors[query_id]
        assert (
            ranks == tuple(range(1, 21))
            and query_id not in ids
            and list(scores) == sorted(scores, reverse=True)
        )
        np.testing.assert_allclose(scores, dot_products[list(ids)], rtol=1e-12)
        dot_products[query_id] = -np.inf
        hits += len(set(np.argsort(-dot_products)[:20]) & set(ids))
    return hits / 20 / len(query_ids)


def test_search_job_reaches_90_percent_recall(spark, small_data):
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                read_corpus_table(spark, small_data, "embeddings")
            )
        ]
    )
    results = collect_sorted_rows(jobs.nearest_neighbours(spark, small_data))
    query_ids = range(0, len(vectors), 20)
    assert (
        len(results) == 20 * len(query_ids)
        and recall(results, vectors, query_ids) >= 0.9
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_sharded_index_maintains_recall_with_low_rerank_fraction(
    spark, spread_of_lengths
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 24))
    vectors *= rng.lognormal(0, spread_of_lengths, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(
        vectors_df, IndexParams(pivots=1024, shard_vectors=1500, block_queries=40)
    )
    assert index.reranked_share < 0.25
    assert (
        recall(
            collect_sorted_rows(index.search(vectors_df.filter("vec_id % 40 = 0"))),
            vectors,
            range(0, 4000, 40),
        )
        >= 0.9
    )


def test_search_breaks_ties_by_smaller_id_and_ignores_invalid_rows(spark):
    valid_vector_rows = [
        (20, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (8, [2.0]),
        (8, [2.0]),
        (7, [-1.0, 0.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = add_colliding_columns(
        create_vectors_df(spark, [*valid_vector_rows, *enumerate(INVALID_EMBEDDINGS)]),
        "key",
        "pivots",
        "score",
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (20, 1, 8, 2.0),
        (20, 2, 9, 2.0),
        (20, 3, 7, -1.0),
    ]


def test_search_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = create_vectors_df(
        spark, [(vec_id, [0.3, 0.7]) for vec_id in range(300)]
    )
    neighbours_df = PermutationIndex.build(
        vectors_df, IndexParams(shard_vectors=100)
    ).search(vectors_df.filter("vec_id = 5"))
    assert [row[2] for row in collect_sorted_rows(neighbours_df)] == [
        vec_id for vec_id in range(21) if vec_id != 5
    ]
