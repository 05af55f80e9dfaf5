"""Tests comparing blocked top-k retrieval with brute-force ranking of all user-movie pairs."""

from itertools import cycle

import numpy as np
import pytest

from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.cell_ranking import CandidateSource
from reelrank.operators.cell_scoring import (
    ClusteredScorer,
    SparseEntries,
    SharedVectorScorer,
)
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.retrieval import VectorSpace, retrieve_top_movies
from reelrank.operators.sizing import measure
from reelrank.operators.tags import TagModel
from reelrank.session import configured
from tests.support import LARGE_ID, collect_sorted_rows, table

SOURCES = [
    CandidateSource("near", "dense", reach=6),
    CandidateSource("shared", "sparse"),
    CandidateSource("boosted", "sparse", boost="fame"),
]


class RetrievalTestData:
    """Test data with small integer-valued vectors, so exact score ties are common. Every table is missing some ids."""

    def __init__(self):
        rng = np.random.default_rng(3)
        self.users = [LARGE_ID + i for i in range(120)]
        self.movies = [-5, *(LARGE_ID + i for i in range(50))]

        def generate_for_sampled_ids(ids, value_factory):
            return {
                entity_id: value_factory() for entity_id in ids if rng.random() < 0.85
            }

        def generate_term_weights():
            return {
                f"t{term}": float(rng.integers(1, 3))
                for term in rng.choice(60, rng.integers(1, 9))
            }

        id_lists = (self.users, self.movies)
        self.dense = [
            generate_for_sampled_ids(
                ids, lambda: rng.integers(0, 3, 3).astype(float).tolist()
            )
            for ids in id_lists
        ]
        self.sparse = [
            generate_for_sampled_ids(ids, generate_term_weights) for ids in id_lists
        ]
        self.fame = generate_for_sampled_ids(
            self.movies, lambda: int(rng.integers(1, 4))
        )
        pairs = [(user, movie) for user in self.users for movie in self.movies]
        self.seen = {
            pair for pair in pairs if rng.random() < 0.3 or pair[0] == LARGE_ID
        }
        self.labels = {
            pair: 2 for pair in pairs if pair not in self.seen and rng.random() < 0.02
        } | {(7, 8): 3}

    def score(self, space, user, movie):
        user_vectors, movie_vectors = getattr(self, space)
        if user not in user_vectors or movie not in movie_vectors:
            return None
        if space == "dense":
            return float(np.dot(user_vectors[user], movie_vectors[movie]))
        return (
            sum(
                weight * movie_vectors[movie].get(term, 0)
                for term, weight in user_vectors[user].items()
            )
            or None
        )

    def best(self, source, user, k):
        scores = {movie: self.score(source.space, user, movie) for movie in self.movies}
        boosts = self.fame if source.boost else dict.fromkeys(self.movies, 1)
        ranked = sorted(
            (-scores[movie] * boosts[movie], movie)
            for movie in boosts
            if scores[movie] is not None
        )
        unseen = [
            (neg_score, movie)
            for neg_score, movie in ranked[: source.reach]
            if (user, movie) not in self.seen
        ]
        return {
            (user, movie): (-neg_score, rank)
            for rank, (neg_score, movie) in enumerate(unseen[:k], 1)
        }

    def pool(self, k):
        candidates_by_source = [
            {p: v for user in self.users for p, v in self.best(source, user, k).items()}
            for source in SOURCES
        ]
        rows = []
        for pair in sorted(set(self.labels).union(*candidates_by_source)):
            scores, ranks = zip(
                *(
                    candidates.get(pair, (None, None))
                    for candidates in candidates_by_source
                )
            )
            extra_values = (
                self.score("dense", *pair),
                self.fame.get(pair[1]),
                self.labels.get(pair, 0),
            )
            rows.append((*pair, *scores, *ranks, *extra_values))
        return rows


@pytest.mark.parametrize("shared", [False, True], ids=["own vectors", "shared vectors"])
@pytest.mark.parametrize(("k", "shard_bytes"), [(4, 10**6), (4, 3_000), (70, 700)])
def test_candidate_pool_matches_brute_force(spark, k, shard_bytes, shared):
    data = RetrievalTestData()
    if shared:
        data.sparse[1] = dict(
            zip(data.sparse[1], cycle(list(data.sparse[1].values())[:7]))
        )

    def build_vector_space(name, features_type):
        user_vectors, movie_vectors = getattr(data, name)
        return VectorSpace(
            name,
            table(
                spark, f"user_id bigint, features {features_type}", user_vectors.items()
            ),
            table(
                spark,
                f"movie_id bigint, features {features_type}",
                movie_vectors.items(),
            ),
            shared,
        )

    seen_rows = [
        *data.seen,
        *data.seen,
        (None, LARGE_ID),
        (LARGE_ID + 1, None),
        (99, LARGE_ID),
        (LARGE_ID + 2, 12345),
    ]
    label_rows = [(*pair, label) for pair, label in data.labels.items()]
    with configured(spark, {"spark.reelrank.catalogShardBytes": str(shard_bytes)}):
        candidates_df = retrieve_top_movies(
            [
                build_vector_space("dense", "array<float>"),
                build_vector_space("sparse", "map<string, double>"),
            ],
            SOURCES,
            k,
            table(spark, "seen_pairs", seen_rows),
            labelled=table(
                spark, "user_id bigint, movie_id bigint, label int", label_rows
            ),
            movie_facts=table(spark, "movie_id bigint, fame bigint", data.fame.items()),
            keep=["dense", "fame"],
        )
        assert collect_sorted_rows(candidates_df) == data.pool(k)


def test_floating_point_error_beyond_nine_decimals_does_not_break_ties(spark):
    users_df = table(
        spark, "user_id bigint, features array<double>", [(1, [1.0]), (2, [0.0])]
    )
    movies_df = table(
        spark,
        "movie_id bigint, features array<double>",
        [(7, [0.1 + 0.2]), (6, [0.3]), (5, [0.2])],
    )
    assert collect_sorted_rows(FactorModel(users_df, movies_df).recommend(1)) == [
        (1, 6, 0.3, 1),
        (2, 5, 0.0, 1),
    ]


def test_recommend_excludes_seen_pairs_with_int32_ids(spark):
    users_df = table(spark, "user_factors", [(user, [1.0]) for user in range(200)])
    movies_df = table(
        spark, "movie_factors", [(movie, [float(movie)]) for movie in range(9)]
    )
    seen_df = table(
        spark,
        "user_id int, movie_id int",
        [(user, movie) for user in range(200) for movie in range(4, 9)],
    )
    with configured(spark, {"spark.reelrank.catalogShardBytes": "200"}):
        assert (
            collect_sorted_rows(
                FactorModel(users_df, movies_df).recommend(1, seen_df), "movie_id"
            )
            == [(3,)] * 200
        )


def test_recommend_returns_no_rows_for_empty_factors_and_rejects_zero_k(spark):
    users_df = table(spark, "user_factors", [(1, [1.0])])
    movies_df = table(spark, "movie_factors", [(1, [1.0])])
    assert FactorModel(users_df.limit(0), movies_df).recommend(3).isEmpty()
    assert FactorModel(users_df, movies_df.limit(0)).recommend(3).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        FactorModel(users_df, movies_df).recommend(0)


def test_retrieval_matches_users_and_movies_with_only_rare_terms(spark):
    user_terms = [
        (1, "common", 0.5),
        (1, "rare", 0.5),
        (2, "rare", 1.0),
        (3, "unused", 1.0),
    ]
    movie_terms = [
        (10, "common", 1.0),
        (11, "common", 0.5),
        (11, "rare", 0.25),
        (12, "common", 0.1),
        (13, "rare", 0.5),
    ]
    schema = "{} bigint, term string, weight double"
    term_dfs = (
        table(spark, schema.format(key), rows)
        for key, rows in zip(USER_MOVIE_KEY, (user_terms, movie_terms))
    )
    with configured(spark, {"spark.reelrank.vectorTerms": "1"}):
        candidates_df = retrieve_top_movies(
            [TagModel(*map(measure, term_dfs)).space("tags")],
            [CandidateSource("tag", "tags")],
            3,
        )
    assert collect_sorted_rows(candidates_df) == [
        (1, 10, 0.5, 1),
        (1, 11, 0.375, 2),
        (1, 13, 0.25, 3),
        (2, 11, 0.25, 2),
        (2, 13, 0.5, 1),
    ]


def test_shared_vector_scorer_prunes_most_of_a_large_catalog():
    rng, num_movies = np.random.default_rng(1), 20_000
    users = SparseEntries(
        np.repeat(np.arange(10), 20), np.tile(np.arange(20), 10), rng.random(200)
    )
    scorer = SharedVectorScorer(
        users,
        SparseEntries(
            np.arange(num_movies),
            rng.integers(20, size=num_movies),
            np.ones(num_movies),
        ),
        num_movies,
    )
    scorer.turn_to(slice(0, 10))
    boosts = rng.lognormal(size=num_movies)
    flat_indices, _ = scorer.contenders("fame", boosts, np.zeros(0, int), 50)
    scores = (
        scorer.products(np.arange(10 * num_movies)).reshape(10, num_movies) * boosts
    )
    assert (
        np.isin(
            np.flatnonzero(scores >= np.sort(scores)[:, -50, None]), flat_indices
        ).all()
        and len(flat_indices) < 10 * 200
    )


@pytest.mark.parametrize("shape", [np.positive, np.abs], ids=["signed", "non-negative"])
def test_cluster_probing_has_high_recall_on_unit_vectors_and_scores_fewer_pairs(
    monkeypatch, shape
):
    vectors = shape(np.random.default_rng(2).normal(size=(4200, 16)))
    users, movies = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [200]
    )
    scorer = ClusteredScorer(users, movies, 2.25)
    original_products = ClusteredScorer.products
    scored_indices = []
    monkeypatch.setattr(
        ClusteredScorer,
        "products",
        lambda self, indices: scored_indices.extend(indices)
        or original_products(self, indices),
    )
    scorer.turn_to(slice(0, 200))
    flat_indices, _ = scorer.contenders(None, np.ones(4000), np.zeros(0, int), 10)
    exact_scores = users @ movies.T
    assert (
        np.isin(
            np.flatnonzero(exact_scores >= np.sort(exact_scores)[:, -10, None]),
            flat_indices,
        ).mean()
        >= 0.9
    )
    assert len(scored_indices) < exact_scores.size / 2
