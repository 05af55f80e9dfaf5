"""Read CSV deliveries of ratings, movies and tags, with a Parquet cache to avoid parsing them again."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_csv, lit, nullif, when
from pyspark.sql.types import StructType

from reelrank.errors import MissingInputError
from reelrank.functions.text import decimal_number, whole_number
from reelrank.session import limit
from reelrank.sources import files
from reelrank.sources.tables import (
    SCHEMAS,
    find_column_positions,
    read_parquet,
    create_local_df,
)

# DDL schema of each dataset.
DATASET_SCHEMAS = {
    "ratings": SCHEMAS["ratings"],
    "movies": SCHEMAS["movies"],
    "tags": SCHEMAS["movie_tags"],
}

# Embedded quotes are escaped by doubling, short rows are padded with nulls and extra fields are ignored.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "encoding": "UTF-8"}

_PARSERS_BY_TYPE = {
    "bigint": whole_number,
    "double": decimal_number,
    "string": lambda field: nullif(field, lit("")),
}


class LoadedDataset(NamedTuple):
    """A loaded dataset and its source format, either 'csv' or 'parquet'."""

    rows: DataFrame
    read_from: str


def read_input(
    spark: SparkSession, path: str, dataset: str, cache_dir: str | None = None
) -> DataFrame:
    """Read a training input as Parquet if its path ends in .parquet, and as CSV otherwise.

    If `cache_dir` is set, CSV files are read through a Parquet cache in that folder.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, DATASET_SCHEMAS[dataset], mixed=True)
    if cache_dir:
        return load_with_parquet_cache(
            spark, path, files.join(cache_dir, dataset), dataset
        ).rows
    return read_csv(spark, path, dataset, non_finite=True)


def read_csv(
    spark: SparkSession, path: str, dataset: str, non_finite: bool = False
) -> DataFrame:
    """Read a CSV file or folder, resolving columns from each file's own header. Raises if a column is missing.

    Malformed fields become null and the row is kept. NaN and infinities are malformed unless `non_finite` is set.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"no {dataset} files at {path}")

    def read_file_group(header: str, paths: list[str]) -> DataFrame:
        header_names = next(csv.reader([header.removeprefix("\ufeff")]))
        positions = find_column_positions(
            paths[0], header_names, StructType.fromDDL(DATASET_SCHEMAS[dataset]).names
        )
        schema = ", ".join(f"field{index} string" for index in range(len(header_names)))
        raw_df = spark.read.csv(str(path), schema, header=True, **_CSV_OPTIONS)
        if len(header_groups) > 1:
            raw_df = raw_df.filter(col("_metadata.file_path").isin(paths))
        return raw_df.selectExpr(
            *(f"field{indices[0]} AS {name}" for name, indices in positions.items())
        )

    header_groups = _group_files_by_header(spark, path)
    if not header_groups:
        return create_local_df(spark, [], DATASET_SCHEMAS[dataset])
    return _cast_to_schema(
        reduce(DataFrame.union, (read_file_group(*group) for group in header_groups)),
        dataset,
        non_finite,
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Return each distinct header line with the paths of its files. Only the first split of each file is scanned."""

    def extract_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_files = set()
        for batch in batches:
            for file_path in set(batch["file_path"].unique().to_pylist()) - seen_files:
                seen_files.add(file_path)
                yield batch.slice(batch["file_path"].index(file_path).as_py(), 1)

    lines_df = spark.read.text(str(path)).filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    )
    lines_df = lines_df.select("value", "_metadata.file_path")
    headers_df = (
        lines_df.limit(1)
        if len(lines_df.inputFiles()) == 1
        else lines_df.mapInArrow(extract_headers, lines_df.schema)
    )
    return [
        (header, [row[1] for row in rows])
        for header, rows in groupby(sorted(headers_df.collect()), itemgetter(0))
    ]


def parse_lines(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Parse a table of raw CSV lines like `read_csv`, assuming schema column order. Rows keep their `line_id`."""
    body_df = lines_df.filter(
        (col("dataset") == dataset) & expr("line_no > 1 AND line_text <> ''")
    )
    parsed_df = body_df.select(
        "line_id",
        from_csv("line_text", _build_string_schema(dataset), _CSV_OPTIONS).alias(
            "fields"
        ),
    )
    return _cast_to_schema(parsed_df.select("line_id", "fields.*"), dataset)


def load_with_parquet_cache(
    spark: SparkSession, csv_path: str, cache_path: str, dataset: str
) -> LoadedDataset:
    """Read the Parquet cache, building it from the CSV files first if it is missing or incomplete."""
    read_from = "parquet" if files.is_complete(spark, cache_path) else "csv"
    if read_from == "csv":
        files.write_parquet(read_csv(spark, csv_path, dataset), cache_path)
    return LoadedDataset(
        read_parquet(spark, cache_path, DATASET_SCHEMAS[dataset]), read_from
    )


def get_dataset_folder(folder: str, dataset: str) -> str:
    """Return the partition folder that `write_lines_as_csv` writes a dataset to."""
    return files.join(folder, f"dataset={dataset}")


def write_lines_as_csv(lines_df: DataFrame, folder: str) -> None:
    """Write a table of raw lines as CSV files, with one folder per dataset (see `get_dataset_folder`).

    Large files are split into parts that each repeat the header, so that multiple tasks can write them.
    """
    lines_per_part = limit(lines_df.sparkSession, "csvPartLines")
    headers_df = (
        lines_df.groupBy("dataset", "file_name")
        .agg(
            expr("max(if(line_no = 1, line_text, NULL)) AS line_text"),
            expr("max(line_no) AS lines"),
        )
        .withColumn("part", expr(f"explode(sequence(0, lines div {lines_per_part}))"))
        .selectExpr("dataset", "file_name", "part", "1 AS line_no", "line_text")
    )
    # CSV readers skip whitespace-only lines. Quoting preserves such lines without changing the field value.
    line_text_sql = r"""if(line_text RLIKE '^[\\x00- ]+$', concat('"', line_text, '"'), line_text) AS line_text"""
    body_df = lines_df.filter("line_no > 1").selectExpr(
        "dataset",
        "file_name",
        f"line_no div {lines_per_part} AS part",
        "line_no",
        line_text_sql,
    )
    partition_cols = ["dataset", "file_name", "part"]
    parts_df = (
        headers_df.unionByName(body_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    parts_df.drop("line_no").write.mode("overwrite").partitionBy(*partition_cols).text(
        folder
    )


def _build_string_schema(dataset: str) -> str:
    return ", ".join(
        f"{name} string" for name in StructType.fromDDL(DATASET_SCHEMAS[dataset]).names
    )


def _parse_double_allow_non_finite(field: str) -> Column:
    non_finite_value = when(
        col(field).rlike(r"(?i)^\s*(nan|[+-]?inf(inity)?)\s*$"),
        col(field).try_cast("double"),
    )
    return coalesce(decimal_number(field), non_finite_value)


def _cast_to_schema(
    raw_df: DataFrame, dataset: str, non_finite: bool = False
) -> DataFrame:
    parsers = _PARSERS_BY_TYPE | (
        {"double": _parse_double_allow_non_finite} if non_finite else {}
    )
    columns = [
        parsers[field.dataType.simpleString()](field.name).alias(field.name)
        for field in StructType.fromDDL(DATASET_SCHEMAS[dataset])
    ]
    return raw_df.select(*({"line_id"} & set(raw_df.columns)), *columns)
