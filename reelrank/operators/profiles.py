"""Rating aggregates per user, movie and user-movie pair. All functions expect validated ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p

from reelrank.functions.dates import SECONDS_PER_DAY, utc_date
from reelrank.functions.ratings import relevance_grade, like_ratio, popularity_score
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.sizing import measure, repartition_by_row_count
from reelrank.settings import POSITIVE_RATING_THRESHOLD


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `movie_id`) pairs, excluding null keys."""
    return (
        df.select(USER_MOVIE_KEY)
        .filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .distinct()
    )


def seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return the `distinct_pairs` of a materialized ratings table, with a bounded number of rows per task.

    Duplicates are rare, so map-side deduplication would buffer a task's entire input and barely reduce the shuffle.
    """
    return distinct_pairs(
        repartition_by_row_count(
            ratings.select(USER_MOVIE_KEY), ratings.count(), *USER_MOVIE_KEY
        )
    )


def liked_pairs(
    ratings: DataFrame, positive_threshold: float = POSITIVE_RATING_THRESHOLD
) -> DataFrame:
    """Return the distinct pairs rated at or above `positive_threshold`."""
    return distinct_pairs(ratings.filter(col("rating") >= positive_threshold))


def max_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the highest `rating` for each user-movie pair."""
    return ratings.groupBy(*USER_MOVIE_KEY).agg(F.max("rating").alias("rating"))


def implicit_feedback(
    ratings: DataFrame, positive_threshold: float = POSITIVE_RATING_THRESHOLD
) -> DataFrame:
    """Return each positively rated pair with the relevance grade of its highest rating as `preference`."""
    max_ratings = max_rating_per_pair(
        ratings.filter(col("rating") >= positive_threshold)
    )
    return max_ratings.select(
        *USER_MOVIE_KEY,
        relevance_grade("rating", positive_threshold)
        .cast("double")
        .alias("preference"),
    )


def user_profiles(
    ratings: DataFrame, positive_threshold: float = POSITIVE_RATING_THRESHOLD
) -> DataFrame:
    """Compute each user's rating count, mean, positive rate, standard deviation and time range. Supports streaming."""
    return ratings.groupBy("user_id").agg(
        expr("avg(rating) AS avg_rating"),
        expr("count(1) AS num_ratings"),
        like_ratio(positive_threshold).alias("user_positive_rate"),
        expr("stddev_pop(rating) AS user_rating_stddev"),
        expr("min(ts) AS first_rating_ts"),
        expr("max(ts) AS last_rating_ts"),
    )


def daily_movie_activity(
    ratings: DataFrame, positive_threshold: float = POSITIVE_RATING_THRESHOLD
) -> DataFrame:
    """Aggregate ratings by movie and UTC date. Supports streaming."""
    return ratings.groupBy("movie_id", utc_date("ts").alias("event_date")).agg(
        expr("count(1) AS rating_count"),
        expr("avg(rating) AS avg_rating"),
        like_ratio(positive_threshold).alias("positive_rate"),
        expr("max(ts) AS last_ts"),
    )


def movie_features(
    ratings: DataFrame, positive_threshold: float = POSITIVE_RATING_THRESHOLD
) -> DataFrame:
    """Compute popularity, positive rate, novelty and recency features for each rated movie.

    Recency is relative to the latest rating in the dataset, so the result does not depend on wall-clock time.
    """
    movie_stats = ratings.groupBy("movie_id").agg(
        expr("count(1) AS item_interaction_count"),
        expr("avg(rating) AS item_avg_rating"),
        like_ratio(positive_threshold).alias("item_positive_rate"),
        expr("min(ts) AS item_first_interaction_ts"),
        expr("max(ts) AS item_last_interaction_ts"),
    )
    movies = measure(movie_stats, newest="coalesce(max(item_last_interaction_ts), 0)")
    recency_days_sql = f"(double({movies.totals['newest']}) - item_last_interaction_ts) / {SECONDS_PER_DAY}"
    return movies.frame.withColumns(
        {
            "item_popularity_log": log1p("item_interaction_count"),
            "item_popularity_score": popularity_score(
                "item_interaction_count", "item_positive_rate"
            ),
            "item_novelty_score": expr("1 / ln(2 + item_interaction_count)"),
            "item_recency_days": expr(recency_days_sql),
            "item_recent_score": expr(f"1 / (1 + {recency_days_sql})"),
        }
    )
