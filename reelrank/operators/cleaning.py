"""Clean raw ratings, movies and tags for training."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reelrank.errors import EmptyDataError
from reelrank.functions.ratings import is_valid_rating
from reelrank.functions.text import fill_missing_genres, normalize_tag
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.quantiles import exact_quantiles
from reelrank.operators.sizing import (
    MAX_ROWS_PER_TASK,
    SizedTable,
    measure,
    estimate_or_measure_size,
    repartition_by_row_count,
)
from reelrank.operators.skew import HotKeys, lookup_join, with_hot_totals
from reelrank.session import run_concurrently
from reelrank.settings import MAX_RATING, MIN_RATING, ActivityMinimums
from reelrank.sources.scratch import checkpoint, store

# Ratings more than this many interquartile ranges below Q1 or above Q3 are outliers.
_IQR_MULTIPLIER = 1.5

_EVENT_COLUMNS = [*USER_MOVIE_KEY, "ts", "rating"]
_ITERATIONS_PER_CHECKPOINT = 4


def clean_movies(movies: DataFrame) -> DataFrame:
    """Drop movies without an id or title and deduplicate by id, keeping the first row by title and genres."""
    entry = struct("title", fill_missing_genres("genres").alias("genres"))
    valid_movies = movies.filter("movie_id IS NOT NULL AND title IS NOT NULL")
    return (
        valid_movies.groupBy("movie_id")
        .agg(F.min(entry).alias("entry"))
        .select("movie_id", "entry.*")
    )


def clean_tags(tags: DataFrame) -> DataFrame:
    """Drop incomplete rows and blank tags, and normalize the rest. Duplicates are kept because they carry signal."""
    is_valid = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND trim(tag) <> ''"
    return tags.filter(is_valid).select(
        *USER_MOVIE_KEY, normalize_tag("tag").alias("tag"), "ts"
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep complete ratings that are on the rating scale, including duplicates. Supports streaming DataFrames."""
    return ratings.filter(is_valid_rating())


class OutlierBounds(NamedTuple):
    """The rating quartiles and the outlier bounds derived from them."""

    q1: float
    q3: float
    lower_bound: float
    upper_bound: float

    def contains(self, rating_col: str) -> Column:
        return col(rating_col).between(self.lower_bound, self.upper_bound)


def compute_outlier_bounds(
    valid_ratings: DataFrame, weight_expr: str = "1"
) -> OutlierBounds:
    """Compute exact IQR bounds, counting each row `weight_expr` times. Raises `EmptyDataError` on empty input."""
    quartiles = exact_quantiles(
        valid_ratings, "rating", [0.25, 0.75], MIN_RATING, MAX_RATING, weight_expr
    )
    if not quartiles:
        raise EmptyDataError("no rating is valid")
    q1, q3 = quartiles
    margin = _IQR_MULTIPLIER * (q3 - q1)
    return OutlierBounds(
        q1, q3, max(MIN_RATING, q1 - margin), min(MAX_RATING, q3 + margin)
    )


class CleanedRatings(NamedTuple):
    """Cleaned ratings, split in two so that downstream per-user operations need no extra shuffle.

    `ordinary` is lazy and partitioned by user. `hot` is a materialized table of the few skewed users, such as a
    shared guest account, with too many rows for one task; it is None if there are no such users.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def clean_by_user(
    ratings: DataFrame, thresholds: ActivityMinimums = ActivityMinimums()
) -> CleanedRatings:
    """Drop invalid ratings, outliers, and low-activity users and movies, then deduplicate events.

    User and movie activity are counted once, on the same rows. Among ratings with the same user, movie and
    timestamp, the highest is kept. All counts come from one scan, and the ratings are shuffled and sorted once.
    Raises `EmptyDataError` if no rating is valid.
    """
    valid_ratings = filter_valid_ratings(ratings).select(_EVENT_COLUMNS)
    counts = valid_ratings.groupingSets(
        [["movie_id", "rating"], ["user_id"]], *USER_MOVIE_KEY, "rating"
    ).count()
    user_count_expr = "if(user_id IS NULL, 0, count)"
    counts = measure(
        counts,
        heaviest=f"coalesce(max({user_count_expr}), 0)",
        ratings=f"coalesce(sum({user_count_expr}), 0)",
    )
    movie_rating_counts = counts.frame.filter("user_id IS NULL")
    user_counts = counts.frame.filter("user_id IS NOT NULL")
    bounds, hot_users = run_concurrently(
        ratings.sparkSession,
        lambda: compute_outlier_bounds(movie_rating_counts, "count"),
        lambda: HotKeys.among(
            user_counts, "user_id", counts.totals["heaviest"], MAX_ROWS_PER_TASK
        ),
    )
    inliers = valid_ratings.filter(bounds.contains("rating"))
    movie_counts = (
        movie_rating_counts.filter(bounds.contains("rating"))
        .groupBy("movie_id")
        .agg(expr("sum(count) AS count"))
    )
    rare_movies = estimate_or_measure_size(
        movie_counts.filter(f"count < {thresholds.per_movie}").drop("count")
    )
    hot_movies = (
        None if rare_movies.is_small else HotKeys.among(movie_counts, "movie_id")
    )

    def filter_by_activity(df: DataFrame) -> DataFrame:
        active_user_ratings = df.filter(f"activity >= {thresholds.per_user}")
        return lookup_join(
            active_user_ratings, rare_movies, "movie_id", "left_anti", hot_movies
        ).select(_EVENT_COLUMNS)

    regular_ratings, hot_ratings = hot_users.split(inliers)
    regular_ratings = repartition_by_row_count(
        regular_ratings, counts.totals["ratings"], "user_id"
    )
    regular_events = _deduplicate_events(regular_ratings, ["user_id"])
    if hot_ratings is None:
        return CleanedRatings(filter_by_activity(regular_events))
    hot_ratings = filter_by_activity(
        with_hot_totals(hot_ratings, "user_id", activity="count(1)")
    )
    hot_events = _deduplicate_events(
        repartition_by_row_count(
            hot_ratings, hot_users.hot_rows, *USER_MOVIE_KEY, "ts"
        ),
        [*USER_MOVIE_KEY, "ts"],
    )
    return CleanedRatings(
        filter_by_activity(regular_events),
        store(hot_events.select(_EVENT_COLUMNS), "hot-users"),
    )


def _deduplicate_events(ratings: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Keep each event's highest rating and add `activity`, the row count per `partition_keys` including duplicates.

    The sort makes duplicates adjacent and matches the order a temporal split needs, so a task buffers its rows once.
    """
    window_spec = (
        f"PARTITION BY {', '.join(partition_keys)} ORDER BY ts, movie_id, rating DESC"
    )
    activity_expr = f"count(1) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS activity"
    is_duplicate_expr = f"lag(ts) OVER ({window_spec}) <=> ts AND lag(movie_id) OVER ({window_spec}) <=> movie_id AS repeats"
    return (
        ratings.selectExpr("*", activity_expr, is_duplicate_expr)
        .filter("NOT repeats")
        .drop("repeats")
    )


def clean_by_user_or_empty(
    ratings: DataFrame, thresholds: ActivityMinimums = ActivityMinimums()
) -> CleanedRatings:
    """Like `clean_by_user`, but return an empty result instead of raising. For reports, where no rows is valid."""
    try:
        return clean_by_user(ratings, thresholds)
    except EmptyDataError:
        return CleanedRatings(ratings.select(_EVENT_COLUMNS).limit(0))


def clean_ratings(
    ratings: DataFrame, thresholds: ActivityMinimums = ActivityMinimums()
) -> DataFrame:
    """Materialize the rows of `clean_by_user`. Raises `EmptyDataError` if no rows remain."""
    return require_ratings(
        store(clean_by_user(ratings, thresholds).rows, "clean-ratings"), thresholds
    )


def require_ratings(
    cleaned_ratings: DataFrame, thresholds: ActivityMinimums
) -> DataFrame:
    """Return a materialized table of cleaned ratings unchanged, or raise `EmptyDataError` if it is empty."""
    if cleaned_ratings.isEmpty():
        raise EmptyDataError(f"no rating is left with {thresholds}")
    return cleaned_ratings


def compute_k_core(
    valid_ratings: DataFrame, thresholds: ActivityMinimums = ActivityMinimums()
) -> DataFrame:
    """Return the users and movies of the k-core, the largest set of ratings in which all meet their threshold.

    The result has `side`, `entity_id` and `rating_count`. Entities below their threshold are removed iteratively
    until convergence.
    """
    below_threshold = {
        "user_id": f"side = 'user' AND rating_count < {thresholds.per_user}",
        "movie_id": f"side = 'movie' AND rating_count < {thresholds.per_movie}",
    }
    pairs = checkpointed_pairs = checkpoint(
        valid_ratings.groupBy(*USER_MOVIE_KEY).count()
    )
    for iteration in count(1):
        unpivoted = pairs.selectExpr(
            "stack(2, 'user', user_id, 'movie', movie_id) AS (side, entity_id)", "count"
        )
        totals = unpivoted.groupBy("side", "entity_id").agg(
            expr("sum(count) AS rating_count")
        )
        activity = measure(
            totals,
            **{
                key: f"count_if({condition})"
                for key, condition in below_threshold.items()
            },
        )
        ids_to_remove = {
            key: SizedTable.of_ids(
                activity.frame.filter(below_threshold[key]).selectExpr(
                    f"entity_id AS {key}"
                ),
                num_ids,
            )
            for key, num_ids in activity.totals.items()
            if num_ids
        }
        if not ids_to_remove:
            return activity.frame
        for key, ids in ids_to_remove.items():
            pairs = lookup_join(pairs, ids, key, "left_anti", checkpointed_pairs)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or not all(
            ids.is_small for ids in ids_to_remove.values()
        ):
            pairs = checkpointed_pairs = checkpoint(pairs)
