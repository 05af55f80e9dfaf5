"""Jobs that clean the inputs and split the ratings chronologically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from reelrank.functions.dates import calendar_fields
from reelrank.operators import cleaning, splitting
from reelrank.operators.reports import unpivot_metrics
from reelrank.plans.inputs import load_split_ratings, load_valid_ratings
from reelrank.sources.scratch import checkpoint
from reelrank.sources.tables import read_table


def input_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the three raw input tables, for comparison with the cleaned data."""

    def get_table_size(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.selectExpr(
            f"'{table}' AS dataset",
            "count(1) AS row_count",
            f"{len(df.columns)} AS column_count",
        )

    return (
        get_table_size("ratings")
        .union(get_table_size("movies"))
        .union(get_table_size("movie_tags"))
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie that has a title, filling missing genres with a placeholder."""
    return cleaning.clean_movies(read_table(spark, data_dir, "movies"))


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tags, lowercased and trimmed."""
    return cleaning.clean_tags(read_table(spark, data_dir, "movie_tags"))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove invalid rows, outliers, low-activity users and movies, and duplicate events from the ratings."""
    return cleaning.clean_ratings(read_table(spark, data_dir, "ratings"))


def rating_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating quartiles, the IQR outlier bounds used in cleaning, and the row count within bounds."""
    valid_df = load_valid_ratings(spark, data_dir)
    bounds = cleaning.compute_outlier_bounds(valid_df)
    bound_cols = (lit(value).alias(name) for name, value in bounds._asdict().items())
    inlier_count = count_if(bounds.contains("rating")).alias("kept_rows")
    return valid_df.agg(expr("count(1) AS valid_rows"), *bound_cols, inlier_count)


def stable_activity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies in the k-core, found by repeating the activity filter until it converges."""
    return cleaning.compute_k_core(load_valid_ratings(spark, data_dir))


def prepare_training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned ratings with their split and calendar fields. Raises on an empty split or data leakage."""
    splits = splitting.prepare_splits(read_table(spark, data_dir, "ratings"))
    splits.check()
    return splits.rows.withColumns(calendar_fields("ts"))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's split sizes and boundary timestamps. Raises if a user's splits overlap in time."""
    audit_df = checkpoint(splitting.leakage_audit(load_split_ratings(spark, data_dir)))
    splitting.audited_sizes(audit_df)
    return audit_df


def tags_in_training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags created by the end of each user's training period, to prevent temporal leakage."""
    train_df = load_split_ratings(spark, data_dir).filter("split = 'train'")
    return splitting.tags_known_by(clean_tags(spark, data_dir), train_df)


def preparation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, movie, rating and tag counts after cleaning, and the size of each split."""
    count_dfs = [
        load_split_ratings(spark, data_dir).selectExpr(
            "count(DISTINCT user_id) AS active_users",
            "count(DISTINCT movie_id) AS active_movies",
            "count(1) AS clean_ratings_rows",
            *(
                f"count_if(split = '{name}') AS {name}_rows"
                for name in splitting.SPLITS
            ),
        ),
        clean_movies(spark, data_dir).selectExpr("count(1) AS clean_movies_rows"),
        clean_tags(spark, data_dir).selectExpr("count(1) AS clean_tags_rows"),
    ]
    rating_metrics_df, movie_metrics_df, tag_metrics_df = (
        unpivot_metrics(df, "bigint") for df in count_dfs
    )
    return rating_metrics_df.union(movie_metrics_df).union(tag_metrics_df)
