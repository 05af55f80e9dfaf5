"""Incremental batch merges and streaming jobs that keep tables up to date between training runs.

When rerun with the same `output_dir`, each job resumes from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators import merging
from reelrank.operators.profiles import distinct_pairs
from reelrank.plans.inputs import rated_pairs, load_valid_ratings
from reelrank.plans.preparation import clean_movies
from reelrank.sources import files
from reelrank.sources.csv_files import parse_lines
from reelrank.sources.increments import IncrementalTable
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.tables import SCHEMAS, read_table
from reelrank.streaming import live_tables
from reelrank.streaming.running import read_stream


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return files.join(output_dir, name) if output_dir else new_scratch_path(spark, name)


def merge_seen_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch of new ratings into the table of seen user-movie pairs and return the table."""
    table = IncrementalTable(
        spark, _folder(spark, output_dir, "seen_pairs"), merging.SEEN_PAIRS_SCHEMA
    )
    table.replace(
        "start",
        distinct_pairs(load_valid_ratings(spark, data_dir)).withColumn(
            "first_delivery_no", lit(0)
        ),
    )
    merging.merge_seen_pairs(
        table, load_valid_ratings(spark, data_dir, "later_ratings")
    )
    return table.read()


def merge_movie_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored movie statistics with each batch of new ratings, without rescanning the history."""
    table = IncrementalTable(
        spark,
        _folder(spark, output_dir, "movie_totals"),
        merging.MOVIE_TOTALS_SCHEMA,
        ["movie_id"],
    )
    table.replace("start", merging.movie_totals(load_valid_ratings(spark, data_dir)))
    merging.merge_movie_totals(
        table, load_valid_ratings(spark, data_dir, "later_ratings")
    )
    return merging.movie_statistics(table.read())


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming catalog files into the stored catalog and return it with each row's change type."""
    catalog_df = clean_movies(spark, data_dir)
    table = IncrementalTable(
        spark, _folder(spark, output_dir, "catalog"), SCHEMAS["movies"], ["movie_id"]
    )
    table.replace("start", catalog_df)
    merging.upsert_catalog(
        table, parse_lines(read_table(spark, data_dir, "csv_lines"), "movies")
    )
    return merging.with_change_type(table.read(), catalog_df)


def stream_clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append streaming ratings to a table, dropping invalid rows and duplicates."""
    ratings_df = read_stream(spark, data_dir, "later_ratings")
    return live_tables.deduplicate_ratings(
        ratings_df, _folder(spark, output_dir, "clean_ratings")
    )


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each user's rating profile from the ratings stream."""
    ratings_df = read_stream(spark, data_dir, "ratings")
    return live_tables.user_profiles(
        ratings_df, _folder(spark, output_dir, "user_profiles")
    )


def stream_daily_movie_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily aggregates per movie. A late-arriving rating updates the row for its event date."""
    ratings_df = read_stream(spark, data_dir, "later_ratings")
    return live_tables.daily_movie_activity(
        ratings_df, _folder(spark, output_dir, "daily_movie_activity")
    )


def stream_movie_tag_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the weights of each movie's frequent tags from the tag stream."""
    tags_df = read_stream(spark, data_dir, "movie_tags")
    return live_tables.movie_tag_weights(
        tags_df, _folder(spark, output_dir, "movie_tag_weights")
    )


def stream_recommendation_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track how often the published recommendations at each rank are rated, and how often positively."""
    ratings_df = read_stream(spark, data_dir, "later_ratings")
    recs_df = read_table(spark, data_dir, "published_recs")
    return live_tables.recommendation_hits(
        ratings_df, recs_df, _folder(spark, output_dir, "recommendation_hits")
    )


def stream_request_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve streaming lookup requests from the published recommendations, with one response per request."""
    requests_df = read_stream(spark, data_dir, "lookup_requests")
    recs_df = read_table(spark, data_dir, "published_recs")
    target_dir = _folder(spark, output_dir, "request_answers")
    return live_tables.request_answers(
        requests_df, recs_df, rated_pairs(spark, data_dir), target_dir
    )
