"""Jobs that ingest raw CSV files and new ratings into Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelrank.errors import MissingInputError
from reelrank.functions.dates import calendar_fields
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.cleaning import filter_valid_ratings
from reelrank.session import run_concurrently
from reelrank.sources import csv_files, files
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.tables import (
    read_parquet,
    read_table,
    create_local_df,
    table_path,
    write_table,
)


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the rating CSV files into a typed table. Malformed fields become null and their rows are kept."""
    return _ingest(spark, data_dir, output_dir, "ratings", "ratings")


def ingest_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the movie CSV files into a typed table, preserving quoted and accented titles."""
    return _ingest(spark, data_dir, output_dir, "movies", "movies")


def ingest_tags_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the tag CSV files into a typed table, preserving the tag text exactly as entered."""
    return _ingest(spark, data_dir, output_dir, "tags", "movie_tags")


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: str, table: str
) -> DataFrame:
    landing_dir = new_scratch_path(spark, "delivery")
    csv_files.write_lines_as_csv(
        read_table(spark, data_dir, "csv_lines").filter(col("dataset") == dataset),
        landing_dir,
    )
    csv_dir = csv_files.get_dataset_folder(landing_dir, dataset)
    if not files.exists(spark, csv_dir):
        raise MissingInputError(
            f"no {dataset} files in {table_path(data_dir, 'csv_lines')}"
        )
    return write_table(
        csv_files.read_csv(spark, csv_dir, dataset),
        output_dir or new_scratch_path(spark, "ingested"),
        table,
    )


def load_inputs_read_through(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each dataset twice through a read-through Parquet cache, and report each load's source and size."""
    landing_dir = new_scratch_path(spark, "delivery")
    cache_dir = output_dir or new_scratch_path(spark, "copies")
    csv_files.write_lines_as_csv(read_table(spark, data_dir, "csv_lines"), landing_dir)
    csv_dirs = {
        dataset: csv_files.get_dataset_folder(landing_dir, dataset)
        for dataset in csv_files.DATASET_SCHEMAS
    }
    cached_datasets = files.list_complete_folders(spark, cache_dir)
    available_datasets = [
        dataset
        for dataset, csv_dir in csv_dirs.items()
        if dataset in cached_datasets or files.exists(spark, csv_dir)
    ]
    if not available_datasets:
        raise MissingInputError(
            f"no files in {table_path(data_dir, 'csv_lines')}, and no copies in {cache_dir}"
        )

    def load_dataset(load_no: int, dataset: str) -> tuple:
        df, read_from = csv_files.load_with_parquet_cache(
            spark, csv_dirs[dataset], files.join(cache_dir, dataset), dataset
        )
        return load_no, dataset, read_from, df.count(), len(df.columns)

    report_rows = []
    for load_no in (1, 2):
        report_rows += run_concurrently(
            spark,
            *(
                partial(load_dataset, load_no, dataset)
                for dataset in available_datasets
            ),
        )
    schema = "load_no int, dataset string, read_from string, row_count bigint, column_count int"
    return create_local_df(spark, report_rows, schema)


def write_ratings_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ratings partitioned by year, append later ratings, and return monthly counts and averages."""
    path = files.join(
        output_dir or new_scratch_path(spark, "archive"), "ratings_by_year"
    )
    for table, mode in (("ratings", "overwrite"), ("later_ratings", "append")):
        ratings_df = filter_valid_ratings(
            read_table(spark, data_dir, table)
        ).withColumns(calendar_fields("ts"))
        output_df = ratings_df.select(
            *USER_MOVIE_KEY, "rating", "ts", "event_month", "event_year"
        )
        files.write_parquet(output_df, path, mode, partition_by=["event_year"])
    by_month = read_parquet(spark, path, output_df.schema).groupBy(
        "event_year", "event_month"
    )
    return by_month.agg(
        expr("count(1) AS row_count"), expr("avg(rating) AS avg_rating")
    )
