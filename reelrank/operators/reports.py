"""Dashboard metrics for published recommendations, ratings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
)

from reelrank.functions.text import genre_labels, split_genres, stripped
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.genres import explode_genres
from reelrank.operators.skew import get_top_n_rows
from reelrank.settings import require_at_least, require_between
from reelrank.sources.scratch import checkpoint
from reelrank.sources.tables import create_local_df

_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

_SUMMARY_AGGREGATES = [
    "count(1) AS recommendation_rows",
    "count(DISTINCT user_id) AS users_covered",
    "count(DISTINCT movie_id) AS movies_recommended",
]


def unpivot_metrics(metrics_df: DataFrame, value_type: str = "double") -> DataFrame:
    """Unpivot a single-row DataFrame into one (`metric`, `value`) row per column."""
    stack_args = ", ".join(
        f"'{name}', cast({name} AS {value_type})" for name in metrics_df.columns
    )
    return metrics_df.selectExpr(
        f"stack({len(metrics_df.columns)}, {stack_args}) AS (metric, value)"
    )


def summarize_recommendations(recs: DataFrame, *avg_columns: str) -> DataFrame:
    """Return one row with the row, user and movie counts and the mean of each of `avg_columns` (0 if no values)."""
    return recs.selectExpr(
        *_SUMMARY_AGGREGATES,
        *(f"coalesce(avg({name}), 0d) AS avg_{name}" for name in avg_columns),
    )


def coverage(recs: DataFrame, active_users: int, active_movies: int) -> DataFrame:
    """Return one row with user, catalog and genre coverage and the mean recommendation scores."""
    genres = recs.select(explode(split_genres("genres")).alias("genre")).filter(
        "trim(genre) <> ''"
    )
    summary = summarize_recommendations(
        recs, "final_score", "als_score", "content_score"
    )
    return summary.withColumn(
        "genres_covered", genres.agg(count_distinct("genre")).scalar()
    ).selectExpr(
        f"{active_users}L AS active_users",
        f"{active_movies}L AS active_movies",
        "*",
        f"coalesce(try_divide(users_covered, {active_users}), 0d) AS user_coverage_ratio",
        f"coalesce(try_divide(movies_recommended, {active_movies}), 0d) AS catalog_coverage_ratio",
        "coalesce(try_divide(recommendation_rows, users_covered), 0d) AS avg_recommendations_per_user",
    )


def long_tail(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row with the share of recommendations whose movie has no more ratings than the median rated movie."""
    rec_counts = recs.groupBy("movie_id").agg(expr("count(1) AS shown"))
    rating_counts = ratings.groupBy("movie_id").agg(expr("count(1) AS rated"))
    movie_counts = checkpoint(rec_counts.join(rating_counts, "movie_id", "full"))
    median = int(
        movie_counts.selectExpr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY rated)"
        ).first()[0]
        or 0
    )
    return movie_counts.selectExpr(
        f"{median}L AS popularity_median_interactions",
        "coalesce(sum(shown), 0) AS recommendation_rows",
        f"coalesce(sum(if(rated > {median}, 0, shown)), 0) AS long_tail_rows",
    ).withColumn(
        "long_tail_recommendation_share",
        expr("coalesce(try_divide(long_tail_rows, recommendation_rows), 0d)"),
    )


def score_quantiles(recs: DataFrame) -> DataFrame:
    """Return the approximate median and 90th percentile of `final_score` (0 if there are no scores)."""
    percentiles = recs.selectExpr(
        "count(final_score) AS scores",
        f"percentile_approx(final_score, array(0.5, 0.9), {_QUANTILE_ACCURACY}) AS at",
    )
    return percentiles.selectExpr(
        """stack(2, 'p50_final_score', scores, coalesce(at[0], 0d), 'p90_final_score', scores, coalesce(at[1], 0d))
           AS (metric, score_count, value)"""
    )


def approximate_reach(recs: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct user and movie counts, per genre and overall."""
    scopes = array_union(array(lit("")), coalesce(genre_labels("genres"), array()))
    placeholder_df = create_local_df(
        recs.sparkSession,
        [(None, None, "")],
        "user_id bigint, movie_id bigint, genre string",
    )
    by_genre = (
        recs.select(*USER_MOVIE_KEY, explode(scopes).alias("genre"))
        .union(placeholder_df)
        .groupBy("genre")
    )
    return by_genre.agg(
        expr("count(user_id) AS recommendation_rows"),
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(user_id, {_SKETCH_BITS})) AS approx_users"
        ),
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(movie_id, {_SKETCH_BITS})) AS approx_movies"
        ),
    ).selectExpr("if(genre = '', 'all', 'genre') AS scope", "*")


def genre_exposure(recs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recommended genres with their mean score and share of all genre occurrences."""
    require_between("limit", limit, 1, 50)
    agg_exprs = [
        "count(1) AS listings",
        "count(final_score) AS scores",
        "sum(final_score) AS total",
    ]
    combination_stats = recs.groupBy("genres").agg(*map(expr, agg_exprs))
    genre_stats = checkpoint(
        combination_stats.withColumn("genre", explode(genre_labels("genres")))
        .groupBy("genre")
        .agg(
            expr("sum(listings) AS recommendation_count"),
            expr("try_divide(sum(total), sum(scores)) AS avg_final_score"),
        )
    )
    share = (
        col("recommendation_count")
        / genre_stats.agg(F.sum("recommendation_count")).scalar()
    )
    order = [desc("recommendation_count"), desc_nulls_last("avg_final_score"), "genre"]
    return get_top_n_rows(genre_stats.withColumn("share", share), order, limit)


def movie_exposure(recs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recommended movies with their mean score and rank."""
    require_between("limit", limit, 1, 100)
    movie_stats = recs.groupBy("movie_id", "title", "genres").agg(
        expr("count(1) AS exposure_count"),
        expr("avg(final_score) AS avg_final_score"),
        expr("avg(rec_rank) AS avg_rank"),
    )
    tiebreakers = map(asc_nulls_last, ["avg_rank", "movie_id", "title", "genres"])
    order = [desc("exposure_count"), desc_nulls_last("avg_final_score"), *tiebreakers]
    return get_top_n_rows(movie_stats, order, limit).select(
        "list_position", *movie_stats.columns
    )


def top_genre_combinations(recs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recommended genre combinations (unsplit `genres` strings)."""
    counts = recs.groupBy("genres").agg(expr("count(1) AS recommendation_count"))
    order = [desc("recommendation_count"), asc_nulls_last("genres")]
    return get_top_n_rows(counts, order, limit).select("list_position", *counts.columns)


def top_scored(recs: DataFrame, limit: int = 50) -> DataFrame:
    """Return the highest-scoring recommendations across all users."""
    scored = recs.filter("final_score IS NOT NULL").select(
        *USER_MOVIE_KEY, "title", "rec_rank", "final_score"
    )
    return get_top_n_rows(scored, [desc("final_score"), *USER_MOVIE_KEY], limit)


def catalog_top_genres(catalog: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent genres in the cleaned catalog."""
    counts = (
        explode_genres(catalog).groupBy("genre").agg(expr("count(1) AS movie_count"))
    )
    return get_top_n_rows(
        counts.filter(stripped("genre") != ""), [desc("movie_count"), "genre"], limit
    )


def score_histogram(recs: DataFrame, bins: int = 10) -> DataFrame:
    """Count `final_score` in equal-width, right-closed bins. If all scores are equal, use a single bin."""
    require_between("bins", bins, 3, 30)
    min_score, max_score = recs.selectExpr(
        "min(final_score)", "max(final_score)"
    ).first()
    edges = _compute_bin_edges(
        min_score, max_score, 1 if min_score == max_score else bins
    )
    return _build_histogram(
        recs.selectExpr("final_score", "1L AS count"),
        "final_score",
        edges,
        ">",
        "score_count",
    )


def rating_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Count `rating` in equal-width, left-closed bins. If all ratings are equal, pad the range by 0.5 on each side."""
    require_at_least("bins", bins, 1)
    rating_counts = checkpoint(ratings.groupBy("rating").count())
    min_rating, max_rating = rating_counts.selectExpr(
        "min(rating)", "max(rating)"
    ).first()
    if min_rating is not None and min_rating == max_rating:
        min_rating = min_rating - 0.5
        max_rating = max_rating + 0.5
    return _build_histogram(
        rating_counts,
        "rating",
        _compute_bin_edges(min_rating, max_rating, bins),
        ">=",
        "rating_count",
    )


def _compute_bin_edges(
    min_value: float | None, max_value: float | None, bins: int
) -> list[float]:
    return (
        []
        if min_value is None
        else [
            *(min_value + (max_value - min_value) * i / bins for i in range(bins)),
            max_value,
        ]
    )


def _build_histogram(
    df: DataFrame,
    column: str,
    edges: list[float],
    comparison_op: str,
    count_column: str,
) -> DataFrame:
    """Sum `count` by bin. Values are compared directly with the reported edges, so rounding cannot misplace them."""
    bin_no_sql = " + ".join(
        ["1", *(f"int({column} {comparison_op} {edge!r}d)" for edge in edges[1:-1])]
    )
    binned = df.filter(f"{column} IS NOT NULL").selectExpr(
        f"{bin_no_sql} AS bin_no", "count"
    )
    empty_bins = create_local_df(
        df.sparkSession,
        [(i, 0) for i in range(1, len(edges))],
        "bin_no int, count bigint",
    )
    edges_sql = (
        f"cast(array({', '.join(f'{edge!r}d' for edge in edges)}) AS array<double>)"
    )
    counts = (
        binned.union(empty_bins)
        .groupBy("bin_no")
        .agg(F.sum("count").alias(count_column))
    )
    bound_exprs = (
        f"get({edges_sql}, bin_no - 1) AS bin_start",
        f"get({edges_sql}, bin_no) AS bin_end",
    )
    return counts.selectExpr("bin_no", *bound_exprs, count_column)
