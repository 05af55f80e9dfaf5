"""Solve for user factors against fixed movie factors, so that new users and ratings need no retraining."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.arrays import to_matrix
from reelrank.operators.least_squares import Pairs, non_negative_minimum
from reelrank.operators.sizing import (
    measure,
    estimate_or_measure_size,
    repartition_for_parallelism,
)
from reelrank.operators.skew import HotKeys, lookup_join

_SOLUTION_SCHEMA = (
    "user_id bigint, rating_count bigint, features array<double>, loss double"
)
_NORMAL_EQUATIONS_SCHEMA = (
    "user_id bigint, ratings bigint, squares double, equations array<double>"
)


def fold_in_users(
    ratings: DataFrame, movie_factors: DataFrame, reg_param: float
) -> DataFrame:
    """Each user's `rating_count`, the non-negative `features` of least regularized error, and that `loss`.

    Ratings of movies without factors are left out. Ordinary users are gathered and solved in one step. A hot user
    is summed wherever the pairs already lie, and only the sums are shuffled.
    """

    def aggregate_and_solve(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _solve_normal_equations(*sums)
            for rows in _rebatch_by_user(batches)
            for sums in _build_normal_equations(rows, reg_param)
        )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *totals, equations in (
            sums
            for batch in filter(len, batches)
            for sums in _build_normal_equations(batch, reg_param)
        ):
            columns = [*totals, list(equations.reshape(len(equations), -1))]
            yield pa.record_batch(
                columns, ["user_id", "ratings", "squares", "equations"]
            )

    def merge_and_solve(partial_sums: pa.Table) -> pa.Table:
        totals = (
            partial_sums[name].to_numpy().sum(keepdims=True)
            for name in ("ratings", "squares")
        )
        equations = to_matrix(partial_sums["equations"]).sum(axis=0)
        rank = int(np.sqrt(len(equations)))
        return pa.table(
            _solve_normal_equations(
                partial_sums["user_id"].to_numpy()[:1],
                *totals,
                equations.reshape(1, rank, -1),
            )
        )

    agg_exprs = [
        "count(1) AS ratings",
        "sum(rating) AS stars",
        "sum(rating * rating) AS squares",
    ]
    pairs = measure(ratings.groupBy(*USER_MOVIE_KEY).agg(*map(expr, agg_exprs)))
    movies = estimate_or_measure_size(movie_factors)

    def join_movie_factors(df: DataFrame) -> DataFrame:
        return lookup_join(df, movies, "movie_id", skew_from=pairs)

    regular_pairs, hot_pairs = HotKeys.find(pairs, "user_id").split(pairs.frame)
    if movies.is_small:
        partitioned = join_movie_factors(
            repartition_for_parallelism(regular_pairs, "user_id")
        )
    else:
        partitioned = join_movie_factors(regular_pairs).repartition("user_id")
    solutions = partitioned.sortWithinPartitions("user_id").mapInArrow(
        aggregate_and_solve, _SOLUTION_SCHEMA
    )
    if hot_pairs is None:
        return solutions
    partial_sums = join_movie_factors(hot_pairs).mapInArrow(
        compute_partial_sums, _NORMAL_EQUATIONS_SCHEMA
    )
    return solutions.unionByName(
        partial_sums.groupBy("user_id").applyInArrow(merge_and_solve, _SOLUTION_SCHEMA)
    )


def _rebatch_by_user(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by user so that no user spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        user_ids = batch["user_id"].to_numpy()
        if last_user_start := np.searchsorted(user_ids, user_ids[-1]):
            yield pa.Table.from_batches([*buffered, batch[:last_user_start]])
            buffered = []
        buffered.append(batch[last_user_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_normal_equations(
    rows: pa.Table | pa.RecordBatch, reg_param: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, rating counts, sums of squared ratings and normal equations for each chunk of users."""
    user_ids, rating_counts, rating_sums, sum_squares = (
        rows[name].to_numpy() for name in ("user_id", "ratings", "stars", "squares")
    )
    pairs = Pairs.of(
        user_ids, np.arange(len(user_ids)), rating_counts, rating_counts, rating_sums
    )
    sum_squares = np.bincount(np.searchsorted(pairs.ids, user_ids), sum_squares)
    for chunk, equations in pairs.equations(to_matrix(rows["features"]), reg_param):
        yield pairs.ids[chunk], pairs.ratings[chunk], sum_squares[chunk], equations


def _solve_normal_equations(
    user_ids: np.ndarray,
    rating_counts: np.ndarray,
    sum_squares: np.ndarray,
    equations: np.ndarray,
) -> pa.RecordBatch:
    x = non_negative_minimum(equations)
    loss = (
        np.einsum("ni,nij,nj->n", x, equations[:, :, :-1], x)
        - 2 * (x * equations[:, :, -1]).sum(axis=1)
        + sum_squares
    )
    return pa.record_batch(
        {
            "user_id": user_ids,
            "rating_count": rating_counts,
            "features": list(x),
            "loss": loss,
        }
    )
