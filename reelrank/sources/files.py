"""Path and file helpers for any Hadoop-compatible file system configured on the session."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_SUCCESS"


def join(folder: str | os.PathLike, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    mark: bool = True,
) -> None:
    """Write Parquet, with a `_SUCCESS` marker if `mark` is set. Large partitions are split into multiple files."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", mark)
    writer.parquet(str(path), mode=mode, partitionBy=partition_by)


def mark_complete(spark: SparkSession, path: str) -> None:
    write_text(spark, join(path, _COMPLETE), "")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, join(path, _COMPLETE))


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in `parent` that have a `_SUCCESS` marker."""
    fs, pattern = resolve_hadoop_path(spark, join(parent, "*", _COMPLETE))
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )
