"""Jobs that build user and movie profiles from ratings, genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.operators import genres, profiles, tags
from reelrank.plans.inputs import load_split_ratings, load_valid_ratings
from reelrank.plans.preparation import clean_movies, clean_tags
from reelrank.session import run_concurrently
from reelrank.sources.scratch import new_scratch_path, store
from reelrank.sources.tables import write_table


def movie_genre_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per movie and listed genre."""
    return genres.explode_genres(clean_movies(spark, data_dir))


def movie_genre_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's distinct genres, with equal weights that sum to 1."""
    return genres.movie_genre_weights(clean_movies(spark, data_dir))


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre preferences from how far their ratings exceed the midpoint of the scale."""
    return genres.user_genre_profiles(
        load_valid_ratings(spark, data_dir), clean_movies(spark, data_dir)
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and time range of each user's valid ratings."""
    return profiles.user_profiles(load_valid_ratings(spark, data_dir))


def movie_ranking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity, approval, recency and novelty features for each rated movie."""
    return profiles.movie_features(load_valid_ratings(spark, data_dir))


def implicit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retrieval model's input: liked pairs with a preference derived from their highest rating."""
    return profiles.implicit_feedback(load_valid_ratings(spark, data_dir))


def movie_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's frequent tags, with log-scaled weights that sum to 1."""
    return tags.movie_tag_weights(clean_tags(spark, data_dir))


def user_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's frequent tags, with log-scaled weights that sum to 1."""
    return tags.user_tag_weights(clean_tags(spark, data_dir))


def movie_tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the tokens in each movie's tags."""
    (tfidf_df,) = tags.tfidf(clean_tags(spark, data_dir), "movie_id")
    return tfidf_df.filter("term IS NOT NULL").withColumnRenamed("term", "token")


def user_tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the tokens in each user's tags, using the IDF computed over movies."""
    (tfidf_df,) = tags.tfidf(clean_tags(spark, data_dir), "user_id")
    return (
        tfidf_df.filter("term IS NOT NULL")
        .withColumnRenamed("term", "token")
        .drop("idf")
    )


def hashed_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fixed-size sparse vectors for movies and users with tags. Feature hashing avoids a vocabulary."""
    return tags.build_hashed_vectors(clean_tags(spark, data_dir))


def publish_user_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write user profiles and seen pairs for the train and val splits, and summarize those tables per user."""
    artifacts_dir = output_dir or new_scratch_path(spark, "artifacts")
    history_df = store(
        load_split_ratings(spark, data_dir).filter("split <> 'test'").drop("split"),
        "history",
    )
    profiles_df, seen_df = run_concurrently(
        spark,
        lambda: write_table(
            profiles.user_profiles(history_df), artifacts_dir, "user_profiles"
        ),
        lambda: write_table(
            profiles.seen_pairs(history_df), artifacts_dir, "seen_pairs"
        ),
    )
    return profiles_df.join(
        seen_df.groupBy("user_id").agg(expr("count(1) AS seen_movies")), "user_id"
    )
