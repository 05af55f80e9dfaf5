"""Schemas and I/O for the tables in a data folder, each stored as a `<name>.parquet` file or folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from reelrank.errors import MissingColumnError, MissingInputError
from reelrank.sources import files

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "later_ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, delivery_no int",
    "movies": "movie_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, ts bigint",
    "csv_lines": "line_id bigint, dataset string, file_name string, line_no int, line_text string",
    "run_history": "line_id bigint, line_text string",
    "lookup_requests": "request_id bigint, user_id bigint, top_k int, requested_at timestamp",
    "candidate_lists": "user_id bigint, movie_id bigint, source_name string, score double, source_rank int",
    "pair_scores": """user_id bigint, movie_id bigint, cf_score double, explicit_als_score double,
        content_score double, content_genre_score double, content_tag_score double, final_score double,
        matched_genres array<string>""",
    "published_recs": """user_id bigint, movie_id bigint, title string, genres string, rec_rank int,
        als_score double, explicit_als_score double, content_score double, content_genre_score double,
        content_tag_score double, final_score double, candidate_source_count int,
        als_candidate_score double, content_candidate_score double, tag_candidate_score double,
        popular_candidate_score double, recent_candidate_score double,
        source_als_candidate int, source_content_candidate int, source_tag_candidate int,
        source_popular_candidate int, source_recent_candidate int, explanation string""",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "seen_pairs": "user_id bigint, movie_id bigint",
    "user_profiles": """user_id bigint, avg_rating double, num_ratings bigint, user_positive_rate double,
        user_rating_stddev double, first_rating_ts bigint, last_rating_ts bigint""",
    "metrics": "metric string, value double",
}

# Maps lowercase aliases accepted in inputs to canonical column names.
_COLUMN_ALIASES = {"userid": "user_id", "movieid": "movie_id", "timestamp": "ts"}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def find_column_positions(
    path: str, source_cols: Sequence[str], required_cols: Sequence[str]
) -> dict[str, list[int]]:
    """Map each required column to its indices in `source_cols`, resolving aliases. Raises if one is missing."""
    canonical_cols = [
        _COLUMN_ALIASES.get(name, name)
        for name in (name.strip().lower() for name in source_cols)
    ]
    if missing_cols := [name for name in required_cols if name not in canonical_cols]:
        raise MissingColumnError(
            f"{path} has no column {', '.join(missing_cols)}; its columns are {', '.join(source_cols)}"
        )
    return {
        name: [
            index for index, col_name in enumerate(canonical_cols) if col_name == name
        ]
        for name in required_cols
    }


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    mixed: bool = False,
    reader: DataFrameReader | DataStreamReader | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Read the `schema` columns of a Parquet file or folder by name. Raises if the path or a column is missing.

    With `mixed`, file schemas are merged so that files may use different column aliases. Streaming callers pass
    their own `reader` and glob `pattern`.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"no table at {path}")
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_files = spark.read.schema(target_schema).parquet(str(path)).inputFiles()
    source_schema = (
        spark.read.option("mergeSchema", mixed).parquet(str(path)).schema
        if input_files
        else target_schema
    )
    positions = find_column_positions(path, source_schema.names, target_schema.names)
    read_schema = StructType()
    select_exprs = []
    for field in target_schema:
        source_fields = [source_schema[index] for index in positions[field.name]]
        for source_field in source_fields:
            # Timestamps without a time zone are interpreted as UTC, regardless of the session time zone.
            read_schema.add(
                source_field.name,
                (
                    TimestampType()
                    if source_field.dataType == TimestampNTZType()
                    else source_field.dataType
                ),
            )
        cast_exprs = (
            f"try_cast(`{source_field.name}` AS {field.dataType.simpleString()})"
            for source_field in source_fields
        )
        select_exprs.append(f"coalesce({', '.join(cast_exprs)}) AS {field.name}")
    return (
        (reader or spark.read)
        .schema(read_schema)
        .parquet(str(pattern or path))
        .selectExpr(*select_exprs)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` using its schema in `SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, or return an empty DataFrame with its schema if it does not exist."""
    try:
        return read_table(spark, data_dir, name)
    except MissingInputError:
        return empty_table(spark, name)


def write_table(
    df: DataFrame, data_dir: str, name: str, mode: str = "overwrite"
) -> DataFrame:
    """Write the columns of `df` declared in `SCHEMAS` to the named table, then read the table back."""
    files.write_parquet(
        df.selectExpr(*StructType.fromDDL(SCHEMAS[name]).names),
        table_path(data_dir, name),
        mode,
    )
    return read_table(df.sparkSession, data_dir, name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema."""
    return create_local_df(spark, [], SCHEMAS[name])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so that reading it launches no tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
