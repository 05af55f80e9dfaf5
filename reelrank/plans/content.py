"""Jobs for content-based scoring of candidate pairs, using genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.scores import blend_content_score
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.pair_scoring import score_pairs
from reelrank.operators.profiles import distinct_pairs
from reelrank.operators.tags import TagModel
from reelrank.plans.inputs import build_genre_model
from reelrank.plans.preparation import clean_tags
from reelrank.session import run_concurrently
from reelrank.sources.scratch import checkpoint
from reelrank.sources.tables import read_table


def _load_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(distinct_pairs(read_table(spark, data_dir, "candidate_lists")))


def genre_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair's genre affinity score and the movie's genres that the user likes."""
    candidates_df = read_table(spark, data_dir, "candidate_lists")
    return score_pairs(
        distinct_pairs(candidates_df),
        build_genre_model(spark, data_dir).scorer(),
        skew_from=candidates_df,
    )


def tag_cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair by the cosine similarity of the user's and movie's tag TF-IDF vectors."""
    model, pairs_df = run_concurrently(
        spark,
        lambda: TagModel.of_words(clean_tags(spark, data_dir)),
        lambda: _load_candidate_pairs(spark, data_dir),
    )
    return model.scores(pairs_df)


def tag_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair by the dot product of the user's and movie's weights for frequent whole tags."""
    model, pairs_df = run_concurrently(
        spark,
        lambda: TagModel.of_whole_tags(clean_tags(spark, data_dir)),
        lambda: _load_candidate_pairs(spark, data_dir),
    )
    return model.scores(pairs_df)


def blended_content_scores(
    spark: SparkSession, data_dir: str, tag_weight: float = 0.3, use_tags: bool = True
) -> DataFrame:
    """Score each candidate pair by a weighted mean of genre affinity and tag cosine similarity."""
    pairs_df, genre_model, tag_model = run_concurrently(
        spark,
        lambda: _load_candidate_pairs(spark, data_dir),
        lambda: build_genre_model(spark, data_dir).stored(),
        lambda: TagModel.of_words(clean_tags(spark, data_dir)) if use_tags else None,
    )
    tag_scores_df = (
        tag_model.scores(pairs_df)
        if use_tags
        else pairs_df.selectExpr("*", "0d AS content_tag_score")
    )
    scored_df = score_pairs(tag_scores_df, genre_model.scorer(), skew_from=pairs_df)
    content_score = blend_content_score(tag_weight).alias("content_score")
    return scored_df.select(
        *USER_MOVIE_KEY, "content_genre_score", "content_tag_score", content_score
    )


def content_scores_without_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blended content scores for deployments without tag data, setting the tag score to 0."""
    return blended_content_scores(spark, data_dir, use_tags=False)
