"""Latent factor model that scores a user-movie pair by the dot product of their vectors."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, size

from reelrank.functions.scores import dot_product
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.candidates import COLLABORATIVE_SOURCE
from reelrank.operators.pair_scoring import PairScorer, score_pairs
from reelrank.operators.retrieval import VectorSpace, retrieve_top_movies
from reelrank.sources import files
from reelrank.sources.tables import read_table, write_table

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class FactorModel:
    """User and movie factors. `users` has `user_id` and `features`; `movies` has `movie_id` and `features`."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FactorModel:
        """Load the model from the `user_factors` and `movie_factors` tables in `model_dir`."""
        return cls(
            read_table(spark, model_dir, "user_factors"),
            read_table(spark, model_dir, "movie_factors"),
        )

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        first_row = self.movies.select(size("features")).first()
        return first_row[0] if first_row else 1

    def save(self, model_dir: str, metadata: dict | None = None) -> None:
        """Overwrite the model in `model_dir`. `metadata`, such as training settings, is saved alongside it."""
        write_table(self.users, model_dir, "user_factors")
        write_table(self.movies, model_dir, "movie_factors")
        metadata_json = json.dumps({"rank": self.rank, **(metadata or {})})
        files.write_text(
            self.users.sparkSession,
            files.join(model_dir, _METADATA_FILE),
            metadata_json,
        )

    def space(self, name: str) -> VectorSpace:
        """Return the factors as a vector space for retrieval."""
        return VectorSpace(name, self.users, self.movies)

    def scorer(self, name: str, unknown: float | None = 0.0) -> PairScorer:
        """Build a scorer for column `name`: the dot product, or `unknown` if the user or movie has no factors."""
        user_col = f"{name}_user"
        movie_col = f"{name}_movie"
        return PairScorer(
            self.users.withColumnRenamed("features", user_col),
            self.movies.withColumnRenamed("features", movie_col),
            {name: coalesce(dot_product(user_col, movie_col, self.rank), lit(unknown))},
        )

    def with_predictions(self, ratings: DataFrame) -> DataFrame:
        """Add `prediction`, which is null for unknown users and movies."""
        return score_pairs(ratings, self.scorer("prediction", unknown=None))

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add `prediction`, and drop the rows of unknown users and movies."""
        return score_pairs(ratings, self.scorer("prediction"), how="inner")

    def recommend(
        self,
        k: int,
        seen: DataFrame | None = None,
        users: DataFrame | None = None,
        reach: int | None = None,
        rounded: bool = True,
        probe: float | None = None,
        relevant_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top `k` unseen movies for all users, or only for `users`, with `als_score` and `rec_rank`.

        If `reach` is set, only each user's top `reach` movies, seen or not, are considered. If `rounded`, scores
        are compared to nine decimals. Setting `probe` enables approximate search; see `VectorSpace`. Passing
        distinct `relevant_pairs` adds an `is_relevant` flag, which avoids shuffling the results for a later join.
        """
        source = COLLABORATIVE_SOURCE._replace(reach=reach, rounded=rounded)
        space = VectorSpace(source.space, self.users, self.movies, probe=probe)
        labelled = (
            None
            if relevant_pairs is None
            else relevant_pairs.selectExpr(*USER_MOVIE_KEY, "1 AS label").dropna()
        )
        recommendations = retrieve_top_movies(
            [space], [source], k, seen, only=users, labelled=labelled
        )
        columns = [
            *USER_MOVIE_KEY,
            f"{source.score} AS als_score",
            f"{source.rank} AS rec_rank",
        ]
        if relevant_pairs is None:
            return recommendations.selectExpr(*columns)
        return recommendations.selectExpr(*columns, "label > 0 AS is_relevant").filter(
            "rec_rank IS NOT NULL"
        )
