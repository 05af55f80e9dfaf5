"""Jobs that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.llm.corpus import in_fold, read_corpus_table
from reelrank.llm.embedding_dedup import find_similar_vectors
from reelrank.llm.language_id import LanguageIdentifier
from reelrank.llm.language_model import LanguageModel
from reelrank.llm.line_dedup import deduplicate_lines
from reelrank.llm.minhash import find_near_duplicates
from reelrank.llm.mixing import plan_mix
from reelrank.llm.permutation_index import PermutationIndex
from reelrank.llm.pieces import load_codec
from reelrank.llm.pii import pseudonymise
from reelrank.llm.toxicity import ToxicityModel

log = logging.getLogger(__name__)

# Spark redacts config keys containing "secret" in its logs.
PSEUDONYM_SECRET_CONF = "spark.reelrank.pseudonym.secret"
_DEMO_KEY = "public key for trial runs"


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on `data_dir`, holding out one fifth of the labels."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(0, 5)
    )
    return ToxicityModel.fit(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results, training on four fifths of the corpus."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions_df = (
        LanguageIdentifier.fit(docs_df.filter(~held_out))
        .predict(docs_df)
        .withColumn("held_out", held_out)
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "nearest_language AS lang_pred",
        "similarity AS score",
        "rejected",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, and flag the one to keep per cluster."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.75 on five-word shingles, and flag the one to keep per cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under GRU and unigram models fitted on six sevenths of the corpus."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    model = LanguageModel.fit(docs_df.filter("NOT held_out"))
    count_exprs = "n_tokens", "n_known", f"{model.train_tokens}L AS train_tokens"
    return model.score(docs_df).selectExpr(
        "doc_id", "held_out", *count_exprs, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded_df = load_codec(model_path).encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
        "ids",
        "round_trip",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key in `spark.reelrank.pseudonym.secret`."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    pseudonymised_df = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), key.encode()
    )
    return pseudonymised_df.selectExpr(
        "doc_id", "text", "bigint(size(spans)) AS n_replaced", "spans"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


JOBS = (
    toxicity_scores,
    document_languages,
    embedding_duplicates,
    nearest_neighbours,
    near_duplicate_documents,
    language_model_scores,
    source_mix,
    encoded_documents,
    pseudonymised_documents,
    documents_without_repeated_lines,
)
