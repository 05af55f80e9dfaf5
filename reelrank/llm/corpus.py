"""Helpers for reading corpus tables and assigning documents to folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reelrank.errors import MissingInputError
from reelrank.sources import files
from reelrank.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, keeping all of its columns.

    The jobs use `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `embeddings` (vec_id,
    embedding).
    """
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"no table at {path}")
    return spark.read.parquet(path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
