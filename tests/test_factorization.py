"""Tests that factor models recover synthetic preferences and do not depend on input partitioning."""

import time
import tracemalloc
from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.fold_in import fold_in_users
from reelrank.sources.scratch import dropping_shuffles
from tests.support import (
    LARGE_ID,
    assert_same_rows,
    append_table_file,
    collect_sorted_rows,
    table,
    generate_clustered_ratings,
)


@pytest.fixture(scope="module")
def ratings(spark):
    return table(spark, "ratings", generate_clustered_ratings())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tastes")
    append_table_file(
        data_dir,
        "ratings",
        [
            *generate_clustered_ratings(),
            (None, LARGE_ID, 4.0, 1),
            (LARGE_ID, LARGE_ID, 7.0, 1),
        ],
    )
    return str(data_dir)


def collect_factor_vectors(model):
    return np.array(
        [
            vector
            for factors_df in (model.users, model.movies)
            for _, vector in collect_sorted_rows(factors_df)
        ]
    )


def list_shuffle_files(spark):
    (local_dir,) = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return set(Path(local_dir.getPath()).glob("*/shuffle_*.data"))


def shuffle_bytes_since(spark, baseline_files):
    # Spark deletes shuffle files asynchronously.
    time.sleep(0.5)
    return sum(
        path.stat().st_size for path in list_shuffle_files(spark) - baseline_files
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(dropping_shuffles(spark))
    cleanup_conf = spark.conf.getAll
    first_stack.close()
    assert spark.conf.getAll == cleanup_conf != original_conf
    second_stack.close()
    assert spark.conf.getAll == original_conf


def test_save_overwrites_previous_model_and_preserves_predictions(spark, tmp_path):
    movie_factors_df = table(spark, "movie_factors", [(LARGE_ID, [0.1, 0.7])])
    FactorModel(table(spark, "user_factors", [(1, [1.0, 1.0])]), movie_factors_df).save(
        str(tmp_path)
    )
    model = FactorModel(
        table(spark, "user_factors", [(LARGE_ID + 1, [0.3, 2.0])]), movie_factors_df
    )
    model.save(str(tmp_path))
    pairs_df = table(
        spark,
        "seen_pairs",
        [(1, LARGE_ID), (LARGE_ID + 1, LARGE_ID), (LARGE_ID + 1, 0)],
    )
    assert_same_rows(
        FactorModel.load(spark, str(tmp_path)).with_predictions(pairs_df),
        model.with_predictions(pairs_df),
    )
    assert model.predict(pairs_df).collect() == [
        (LARGE_ID + 1, LARGE_ID, pytest.approx(1.43))
    ]


def test_folded_in_user_factors_satisfy_kkt_conditions(spark, any_scale):
    rng = np.random.default_rng(2)
    movie_vectors = (
        np.vstack([np.zeros(6), rng.random((11, 6))]).astype(np.float32).astype(float)
    )
    rating_counts = {LARGE_ID: 300, 1: 1, 2: 4, 3: 40}
    movies_by_user = {
        user: rng.integers(12, size=size) for user, size in rating_counts.items()
    } | {4: np.array([0])}
    ratings_by_user = {
        user: rng.integers(1, 11, len(movie_ids)) / 2
        for user, movie_ids in movies_by_user.items()
    }
    ratings = [
        (user, int(m), float(r), 0)
        for user in movies_by_user
        for m, r in zip(movies_by_user[user], ratings_by_user[user])
    ]
    movie_factors_df = table(spark, "movie_factors", enumerate(movie_vectors.tolist()))
    unknown_movie_ratings = [(1, 99, 5.0, 0), (5, 99, 5.0, 0)]
    user_factors = fold_in_users(
        table(spark, "ratings", ratings + unknown_movie_ratings), movie_factors_df, 0.08
    ).collect()
    assert sorted(row.user_id for row in user_factors) == sorted(movies_by_user)
    for user, count, features, loss in user_factors:
        x = np.array(features)
        rated_vectors = movie_vectors[movies_by_user[user]]
        residuals = rated_vectors @ x - ratings_by_user[user]
        gradient = rated_vectors.T @ residuals + 0.08 * count * x
        assert count == len(rated_vectors) and loss == pytest.approx(
            residuals @ residuals + 0.08 * count * x @ x
        )
        assert x.min() >= 0 and gradient.min() > -1e-7 and abs(gradient @ x) < 1e-7
