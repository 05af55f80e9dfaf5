"""Tests for scoring and ranking within a single retrieval task, using synthetic users and movies."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import cell_ranking, cell_scoring
from reelrank.operators.arrays import to_nullable_array
from reelrank.operators.cell_ranking import RankingRequest, CandidateSource, rank_cell


def test_rank_cell_does_not_flatten_seen_movies_for_all_users_at_once():
    movies = pa.table(
        {"movie_id": range(1000), "taste": [[float(movie)] for movie in range(1000)]}
    )
    schema = pa.schema({"user_id": pa.int64(), "movie_id": pa.int64()})
    request = RankingRequest(
        {"taste": (False, None)},
        [CandidateSource("best", "taste")],
        1,
        schema,
        is_whole_catalog=True,
    )

    def measure_peak_bytes(num_users):
        users = pa.table(
            {
                "user_id": range(num_users),
                "taste": [[1.0]] * num_users,
                "seen": [[]] * num_users,
            }
        )
        seen = pa.table(
            {
                "user_id": range(num_users),
                "taste": [[]] * num_users,
                "seen": [np.arange(500)] * num_users,
            }
        )
        rows = pa.concat_tables([users, seen], promote_options="permissive")
        tracemalloc.start()
        try:
            assert (
                rank_cell(rows, movies, request)["movie_id"].to_pylist()
                == [999] * num_users
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(8000) < 1.5 * measure_peak_bytes(1000)


@pytest.mark.parametrize("scale", [1, 1e9, 1e17, np.inf])
def test_candidates_are_sorted_by_row_then_descending_score_then_movie(scale):
    rng = np.random.default_rng(0)
    flat_indices = rng.permutation(900)
    scores = rng.choice([-2.0, -1, 1, 3], 900) * scale
    expected = sorted(
        range(900), key=lambda i: (flat_indices[i] // 30, -scores[i], flat_indices[i])
    )
    assert (
        cell_ranking._argsort_candidates(
            flat_indices, scores, 30, are_whole=True
        ).tolist()
        == expected
    )


def test_score_threshold_selects_fewest_groups_covering_requested_movie_count():
    rng = np.random.default_rng(1)
    group_sizes = rng.integers(1, 9, 40)
    requested_counts = rng.integers(1, 200, 300)
    values = rng.choice([np.nan, -3.7, -0.1, 0.0, 0.1, 0.3, 12.9], (300, 40))
    groups = cell_scoring._MovieGroups(
        np.arange(group_sizes.sum()), np.repeat(np.arange(40), group_sizes)
    )
    for row, count, threshold in zip(
        values, requested_counts, groups.level_holding(values, requested_counts)
    ):
        expected_threshold = max(
            (value for value in row if group_sizes[row >= value].sum() >= count),
            default=-np.inf,
        )
        np.testing.assert_array_equal(row >= threshold, row >= expected_threshold)


def test_dense_top_k_selection_copies_scores_only_once():
    rng = np.random.default_rng(2)
    scorer = cell_scoring.DenseScorer(rng.random((100, 3)), rng.random((5000, 3)))
    scorer.turn_to(slice(0, 100))
    tracemalloc.start()
    try:
        flat_indices, _ = scorer.contenders(None, np.ones(5000), np.zeros(0, int), 10)
        assert (
            len(flat_indices) == 100 * 10
            and tracemalloc.get_traced_memory()[1] < 1.5 * 8 * 100 * 5000
        )
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("kind", [pa.int32(), pa.int64(), pa.float64()])
@pytest.mark.parametrize("values", [[], [7, -1], [np.nan, 3, 0] * 5])
def test_to_nullable_array_converts_nan_to_null_like_arrow(values, kind):
    assert to_nullable_array(np.array(values), kind).equals(
        pa.array(np.array(values), kind, from_pandas=True)
    )
