"""Tests for metrics, features and score blending, using cases small enough to verify by hand."""

from math import log, log2, sqrt

import pytest
from pytest import approx

from reelrank.operators import blending, candidates, tags
from reelrank.plans import profiles
from reelrank.plans.shared_sql import TFIDF_CTE
from tests.support import collect_sorted_rows, run_sql, table

RANKED_SCHEMA = "user_id bigint, movie_id bigint, rec_rank int"


def test_merge_keeps_best_score_and_rank_per_source_and_positives_get_zero_scores(
    spark,
):
    candidate_rows = [
        (1, 1, "als", -0.2, 9),
        (1, 1, "als", -0.5, 4),
        (1, 1, "recent", None, None),
    ]
    merged_df = candidates.merge_sources(
        table(spark, "candidate_lists", candidate_rows)
    )
    columns = [
        "movie_id",
        "als_candidate_score",
        "als_candidate_rank",
        "tag_candidate_score",
        "candidate_source_count",
    ]
    assert collect_sorted_rows(merged_df, *columns) == [(1, -0.2, 4, None, 2)]
    with_positives_df = candidates.with_known_positives(
        merged_df, table(spark, "seen_pairs", [(1, 1), (1, 2)])
    )
    assert collect_sorted_rows(with_positives_df, *columns) == [
        (1, 0.0, 4, 0.0, 2),
        (2, 0.0, None, 0.0, 0),
    ]


def test_constant_scores_normalize_to_one_only_if_positive(spark):
    rows = [
        (1, 1, 2.0, -3.0),
        (1, 2, 2.0, -3.0),
        (2, 1, None, 1.0),
        (2, 2, -1.0, 5.0),
        (2, 3, 3.0, 2.0),
    ]
    scores_df = table(
        spark,
        "user_id bigint, movie_id bigint, cf_score double, content_score double",
        rows,
    )
    hybrid_scores = [
        row[-1]
        for row in collect_sorted_rows(blending.compute_hybrid_scores(scores_df))
    ]
    assert hybrid_scores == approx([0.7, 0.7, 0.7 * 0.25, 0.3, 0.7 + 0.3 * 0.25])


def test_idf_counts_movies_whose_tags_have_no_tokens(spark):
    rows = [
        (1, 1, "café, café", 0),
        (1, 2, "caf x solo", 0),
        (2, 3, "!", 0),
        (2, 4, "夜", 0),
    ]
    tags_df = table(spark, "movie_tags", rows)
    (movie_tfidf_df,) = tags.tfidf(tags_df, "movie_id")
    assert collect_sorted_rows(
        movie_tfidf_df.dropna(), "movie_id", "term", "tfidf"
    ) == [
        (1, "caf", approx(2 * log(5 / 3))),
        (2, "caf", approx(log(5 / 3))),
        (2, "solo", 0.0),
    ]
    assert collect_sorted_rows(
        tags.build_hashed_vectors(tags_df).filter("side = 'user' AND entity_id = 2")
    ) == [("user", 2, 0, [], [])]


def test_hashed_vectors_approximate_exact_tfidf(spark, rough_data):
    validation_sql = f"""WITH {TFIDF_CTE},
        words AS (
            SELECT 'movie' AS side, movie_id AS entity_id, term_count, tfidf FROM movie_words
            UNION ALL SELECT 'user', user_id, term_count, tfidf FROM user_words),
        exact AS (SELECT side, entity_id, count(*) AS n, sum(term_count) AS tokens, sum(tfidf) AS total
                  FROM words GROUP BY ALL)
        SELECT bool_and(token_count IS NOT DISTINCT FROM coalesce(tokens, 0)), sum(len(buckets)) >= 0.99 * sum(n),
               bool_and(buckets = list_sort(list_distinct(buckets))), max(list_max(buckets)) < 65536,
               avg((abs(list_sum(weights) - total) < 1e-6)::INT) > 0.8
        FROM found FULL JOIN exact USING (side, entity_id)"""
    vectors_df = profiles.hashed_tag_vectors(spark, rough_data)
    assert all(
        run_sql(rough_data, validation_sql, found=vectors_df).to_pylist()[0].values()
    )


def test_grid_search_sizes_partitions_for_all_weight_combinations(spark, monkeypatch):
    partition_sizes = []
    original_top_per_group = blending.top_per_group

    def record_partition_sizes(df, *args):
        partition_counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in partition_counts_df.collect())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(blending, "top_per_group", record_partition_sizes)
    score_exprs = (
        f"double(id) AS {name}"
        for name in ("cf_score", "content_genre_score", "content_tag_score")
    )
    scores_df = spark.range(100_000).selectExpr(
        "id div 20 AS user_id", "id % 20 AS movie_id", *score_exprs
    )
    blending.grid_search_weights(
        scores_df, scores_df.filter("movie_id = 3").select("user_id", "movie_id"), 10
    )
    assert max(partition_sizes) <= 500_000 and sum(partition_sizes) == 24 * 100_000
