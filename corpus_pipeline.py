"""Corpus pipeline from raw documents to token ids: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the output of the previous stage and the data directory. All stages except the
last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.frames import pack_rows, row_hash, unpack_rows
from reelrank.llm.jobs import fit_toxicity_model
from reelrank.llm.line_dedup import deduplicate_lines
from reelrank.llm.minhash import drop_near_duplicates
from reelrank.llm.mixing import mix_sources
from reelrank.llm.pieces import load_codec
from reelrank.operators.skew import salted_join
from reelrank.session import configured
from reelrank.sources.scratch import ScratchWorkspace

# Each Arrow batch is copied several times, in Python and in off-heap JVM memory. Idle workers retain that memory
# through later stages, so every stage that calls Python uses small batches.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "384k"}


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table. Null text is treated as empty.

    Scoring is eager because the Arrow batch size is read at execution time. Only the keys of non-toxic rows are
    materialized, since a copy of the texts would stay on disk through all later stages.
    """
    doc_key = row_hash("doc_id", "text")
    with configured(spark, _SMALL_BATCHES), ScratchWorkspace(
        spark, "harmless"
    ) as workspace:
        non_toxic_docs = fit_toxicity_model(spark, sf_dir).drop_toxic(docs)
        non_toxic_keys = workspace.result(
            non_toxic_docs.select(doc_key.alias("doc_key")).distinct()
        )
    return unpack_rows(
        salted_join(
            pack_rows(docs, doc_key=doc_key), non_toxic_keys, "doc_key", "left_semi"
        )
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank pass through unchanged.
    """
    deduplicated = deduplicate_lines(
        pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    output_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduplicated.filter(r"n_removed = 0 OR text RLIKE r'\S'"), **output_columns
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts are never clustered."""
    with configured(spark, _SMALL_BATCHES):
        return drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to reach the target source weights. Documents without words are dropped."""
    return mix_sources(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing `text` with `ids`, `round_trip` and `n_tokens`. Null text has null ids.

    The result is materialized eagerly because the Arrow batch size is read at execution time.
    """
    with configured(spark, _SMALL_BATCHES), ScratchWorkspace(
        spark, "token-ids"
    ) as workspace:
        encoded = load_codec().encode(docs).drop("text")
        return workspace.result(
            encoded.withColumn("n_tokens", expr("bigint(coalesce(array_size(ids), 0))"))
        )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchWorkspace(spark, "corpus-pipeline") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
