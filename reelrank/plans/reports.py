"""Reporting jobs for the catalog, quality and overview dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.operators import reports, run_history
from reelrank.plans.inputs import load_cleaned_ratings, load_valid_ratings
from reelrank.plans.preparation import clean_movies
from reelrank.session import run_concurrently
from reelrank.sources import files, run_log
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.tables import read_table, table_path, write_table


def recommendation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, distinct users and distinct movies in the published recommendations."""
    return reports.summarize_recommendations(
        read_table(spark, data_dir, "published_recs")
    )


def coverage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active-user coverage, catalog coverage and mean scores for the published recommendations."""
    user_count, movie_count = run_concurrently(
        spark,
        lambda: load_cleaned_ratings(spark, data_dir)
        .rows.select("user_id")
        .distinct()
        .count(),
        lambda: clean_movies(spark, data_dir).count(),
    )
    return reports.unpivot_metrics(
        reports.coverage(
            read_table(spark, data_dir, "published_recs"), user_count, movie_count
        )
    )


def long_tail_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of published recommendations for movies at or below the median rating count."""
    return reports.long_tail(
        read_table(spark, data_dir, "published_recs"),
        load_valid_ratings(spark, data_dir),
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 90th percentile of the published scores."""
    return reports.score_quantiles(read_table(spark, data_dir, "published_recs"))


def approx_recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts in the published recommendations, overall and per genre."""
    return reports.approximate_reach(read_table(spark, data_dir, "published_recs"))


def genre_exposure(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most frequently recommended genres."""
    return reports.genre_exposure(read_table(spark, data_dir, "published_recs"), limit)


def movie_exposure(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most frequently recommended movies."""
    return reports.movie_exposure(read_table(spark, data_dir, "published_recs"), limit)


def top_genre_combinations(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequently recommended genre combinations."""
    return reports.top_genre_combinations(
        read_table(spark, data_dir, "published_recs"), limit
    )


def top_scored_recommendations(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the highest-scoring published recommendations across all users."""
    return reports.top_scored(read_table(spark, data_dir, "published_recs"), limit)


def final_score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Build a histogram of the published scores with 3 to 30 equal-width bins."""
    return reports.score_histogram(read_table(spark, data_dir, "published_recs"), bins)


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Build a histogram of the cleaned ratings with equal-width bins."""
    return reports.rating_histogram(load_cleaned_ratings(spark, data_dir).rows, bins)


def catalog_top_genres(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most common genres in the catalog."""
    return reports.catalog_top_genres(clean_movies(spark, data_dir), limit)


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric metrics of the latest training run."""
    return run_history.latest_metrics(read_table(spark, data_dir, "run_history"))


def metric_history(
    spark: SparkSession, data_dir: str, points: int = 100, name: str | None = None
) -> DataFrame:
    """Return the most recent values of every metric, or only of `name` if given, for trend charts."""
    return run_history.metric_trends(
        read_table(spark, data_dir, "run_history"), points, name
    )


def recent_run_metric_rows(
    spark: SparkSession, data_dir: str, runs: int = 20
) -> DataFrame:
    """Return one row per run and metric for the most recent runs, for comparison tables."""
    return run_history.recent_metrics(read_table(spark, data_dir, "run_history"), runs)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's metrics and timestamp, filling in missing totals from the published recommendations."""
    history_df = read_table(spark, data_dir, "run_history")
    recs_df = read_table(spark, data_dir, "published_recs")
    return run_history.overview(history_df, recs_df)


def append_run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the published recommendation totals as a new run, and return each metric with its run count.

    If the output directory has no run history, it is initialized from the one in `data_dir`.
    """
    target_dir = output_dir or new_scratch_path(spark, "run-log")
    if not files.exists(spark, table_path(target_dir, "run_history")):
        write_table(
            read_table(spark, data_dir, "run_history"), target_dir, "run_history"
        )
    totals = reports.summarize_recommendations(
        read_table(spark, data_dir, "published_recs"), "final_score"
    ).first()
    run_log.record_run(spark, target_dir, totals.asDict())
    history_df = run_history.metric_rows(
        run_log.records(read_table(spark, target_dir, "run_history"))
    )
    run_counts_df = history_df.groupBy("metric").agg(expr("count(1) AS history_points"))
    return read_table(spark, target_dir, "metrics").join(run_counts_df, "metric")
