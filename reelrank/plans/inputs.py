"""Input loaders shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import USER_MOVIE_KEY, cleaning
from reelrank.operators.genres import GenreModel
from reelrank.operators.splitting import split_by_time
from reelrank.sources.tables import read_optional_table, read_table


def load_valid_ratings(
    spark: SparkSession, data_dir: str, table: str = "ratings"
) -> DataFrame:
    """Load ratings that have no missing fields and are on the rating scale, without deduplicating."""
    return cleaning.filter_valid_ratings(read_table(spark, data_dir, table))


def load_cleaned_ratings(spark: SparkSession, data_dir: str) -> cleaning.CleanedRatings:
    """Load and clean the ratings, allowing an empty result."""
    return cleaning.clean_by_user_or_empty(read_table(spark, data_dir, "ratings"))


def load_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ratings with their `split` column. Any or all of the splits may be empty."""
    return split_by_time(load_cleaned_ratings(spark, data_dir))


def build_genre_model(spark: SparkSession, data_dir: str) -> GenreModel:
    """Fit a model of users' genre preferences on all valid ratings."""
    return GenreModel.fit(
        load_valid_ratings(spark, data_dir),
        cleaning.clean_movies(read_table(spark, data_dir, "movies")),
    )


def rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the user-movie pairs in `ratings` and `seen_pairs`. Either table may be missing."""
    rated_df = read_optional_table(spark, data_dir, "ratings").select(USER_MOVIE_KEY)
    return rated_df.union(read_optional_table(spark, data_dir, "seen_pairs"))
