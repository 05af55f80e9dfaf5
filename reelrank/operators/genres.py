"""Movie genre vectors, user genre preferences, and the affinity between them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr, sort_array

from reelrank.functions.text import split_genres
from reelrank.operators.pair_scoring import PairScorer
from reelrank.operators.retrieval import VectorSpace
from reelrank.operators.skew import lookup_join
from reelrank.settings import NEUTRAL_RATING
from reelrank.sources.scratch import checkpoint


def explode_genres(catalog: DataFrame) -> DataFrame:
    """Return one row per movie and listed `genre`. Duplicate genres are preserved."""
    return catalog.withColumn("genre", explode(split_genres("genres")))


def movie_genre_vectors(catalog: DataFrame) -> DataFrame:
    """Return each movie's sorted, distinct genres as a `features` map of equal weights that sum to 1."""
    genre_names = sort_array(array_distinct(split_genres("genres")))
    return catalog.select("movie_id", genre_names.alias("names")).selectExpr(
        "movie_id",
        "map_from_arrays(names, array_repeat(1d / size(names), size(names))) AS features",
    )


def movie_genre_weights(catalog: DataFrame) -> DataFrame:
    """Explode `movie_genre_vectors` into one row per movie and `genre`."""
    return movie_genre_vectors(catalog).selectExpr(
        "movie_id", "explode(features) AS (genre, movie_genre_weight)"
    )


def _genre_strengths(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user and genre, so later steps can safely group by user despite skew."""
    movie_genres = catalog.select("movie_id", split_genres("genres").alias("listed"))
    events = lookup_join(ratings, movie_genres, "movie_id").selectExpr(
        "user_id",
        "explode(listed) AS genre",
        f"greatest(rating - {NEUTRAL_RATING}d, 0d) AS signal",
    )
    agg_exprs = expr("count(1) AS genre_events"), expr(
        "sum(signal) AS total_genre_signal"
    )
    return (
        events.groupBy("user_id", "genre")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "total_genre_signal / genre_events AS avg_genre_signal",
            "total_genre_signal * log1p(genre_events) AS genre_strength",
        )
    )


def user_genre_profiles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each user's preference strength per genre and its share of the user's total.

    Only the amount by which a rating exceeds the neutral rating counts as positive signal.
    """
    share_expr = (
        "try_divide(genre_strength, sum(genre_strength) OVER (PARTITION BY user_id))"
    )
    return _genre_strengths(ratings, catalog).selectExpr(
        "*", f"coalesce({share_expr}, 0d) AS genre_weight"
    )


@dataclass(frozen=True)
class GenreModel:
    """Users and movies as maps from genre to weight. Their dot product is the user's affinity."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, catalog: DataFrame) -> GenreModel:
        """Fit the model on valid ratings and a cleaned catalog. Call `stored` if it is used more than once."""
        liked_genres_by_user = (
            _genre_strengths(ratings, catalog)
            .filter("genre_strength > 0")
            .groupBy("user_id")
        )
        users = liked_genres_by_user.agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(genre, genre_strength)))) AS strengths"
            ),
            expr("sum(genre_strength) AS total"),
        )
        features_expr = "transform_values(strengths, (genre, strength) -> strength / total) AS features"
        return cls(
            users.selectExpr("user_id", features_expr), movie_genre_vectors(catalog)
        )

    def stored(self) -> GenreModel:
        """Return the model with its user vectors checkpointed to avoid recomputation."""
        return GenreModel(checkpoint(self.users), self.movies)

    def space(self, name: str) -> VectorSpace:
        """Return a vector space whose dot product is the genre affinity."""
        return VectorSpace(name, self.users, self.movies, shared=True)

    def overlap_space(self, name: str) -> VectorSpace:
        """Return a vector space whose dot product is the number of the movie's genres that the user likes."""
        binary_features = expr("transform_values(features, (genre, weight) -> 1d)")
        return GenreModel(
            *(
                df.withColumn("features", binary_features)
                for df in (self.users, self.movies)
            )
        ).space(name)

    def scorer(self) -> PairScorer:
        """Build a scorer for `content_genre_score` (affinity) and `matched_genres` (the movie's liked genres)."""
        weight_sum_expr = "aggregate(listed, 0d, (total, genre) -> total + coalesce(taste[genre], 0d))"
        matched_expr = "filter(listed, genre -> taste[genre] IS NOT NULL)"
        return PairScorer(
            self.users.withColumnRenamed("features", "taste"),
            self.movies.selectExpr("movie_id", "map_keys(features) AS listed"),
            {
                "content_genre_score": expr(
                    f"coalesce({weight_sum_expr} / size(listed), 0d)"
                ),
                "matched_genres": expr(f"coalesce({matched_expr}, array())"),
            },
        )
