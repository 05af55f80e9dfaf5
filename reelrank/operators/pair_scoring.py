"""Score user-movie pairs using per-user and per-movie lookup tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from reelrank.operators.sizing import estimate_or_measure_size
from reelrank.operators.skew import lookup_join
from reelrank.session import run_concurrently


@dataclass(frozen=True)
class PairScorer:
    """Lookup tables keyed by `user_id` and `movie_id`, and the score expressions computed from them.

    Expressions receive nulls when a lookup has no match. Columns in `passed_on` are passed through unchanged.
    """

    users: DataFrame
    movies: DataFrame
    columns: dict[str, Column] = field(default_factory=dict)
    passed_on: tuple[str, ...] = ()


def score_pairs(
    pairs: DataFrame,
    scorer: PairScorer,
    how: str = "left",
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add the scorer's columns to `pairs`. With `how="inner"`, keep only rows that match both lookups.

    Users are joined first because that join may need a shuffle, which is cheaper while rows are still narrow.
    """
    users, movies = run_concurrently(
        pairs.sparkSession,
        lambda: estimate_or_measure_size(scorer.users),
        lambda: estimate_or_measure_size(scorer.movies),
    )
    joined = lookup_join(pairs, users, "user_id", how, skew_from or pairs)
    joined = lookup_join(joined, movies, "movie_id", how, skew_from or pairs)
    return joined.withColumns(scorer.columns).selectExpr(
        *pairs.columns, *scorer.passed_on, *scorer.columns
    )
