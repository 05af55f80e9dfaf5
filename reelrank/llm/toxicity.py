"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The built-in lexicons are English-only. To cover other languages and slang, training first learns word stems from
the toxic examples that have no lexicon matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from reelrank.llm.abuse_features import (
    FEATURE_NAMES,
    extract_abuse_features,
    normalize_words,
)
from reelrank.llm.batches import (
    TokenizedTexts,
    distinct,
    build_list_array,
    slices,
    to_list_array,
)
from reelrank.llm.calibrated_trees import BoostingParams, CalibratedTrees
from reelrank.llm.frames import pack_rows, unpack_rows, with_batch_results
from reelrank.llm.vectors import to_padded_matrix
from reelrank.operators.sizing import MeasuredTable, measure
from reelrank.settings import require_at_least
from reelrank.sources.scratch import ScratchWorkspace

_STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class ToxicityParams:
    """Training parameters. At most `sample_size` labelled documents are used, sampled by a hash of their ids.

    Up to `stems` stems are selected from the `stem_candidates` most predictive ones. A stem is selected only if its
    precision is at least `stem_precision` and its log-likelihood ratio is at least `stem_evidence`.
    """

    sample_size: int = 30_000
    stem_candidates: int = 5_000
    stems: int = 500
    stem_precision: float = 0.3
    stem_evidence: float = 13.0
    boosting: BoostingParams = BoostingParams()

    def __post_init__(self) -> None:
        require_at_least("sample_size", self.sample_size, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made up of learned stems and calibrated trees. Scores depend only on the text."""

    stems: tuple[str, ...]
    classifier: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: ToxicityParams = ToxicityParams(),
    ) -> ToxicityModel:
        """Train on the `docs` (doc_id, text) that have `labels` (doc_id, toxic as 0 or 1).

        Label rows containing nulls are ignored. Identical texts are deduplicated into one example, which is toxic if
        any of its labels is. If a doc_id has several texts, the lexicographically greatest is used. With only one
        class, the model predicts that class for every text; with no labels, it predicts 0.
        """
        valid_labels_df = labels.selectExpr("doc_id", "int(toxic) AS toxic").dropna()
        sampled_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max("toxic").alias("toxic")
        )
        sampled_labels_df = sampled_labels_df.orderBy(
            xxhash64("doc_id"), "doc_id"
        ).limit(params.sample_size)
        examples_df = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels_df), "doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
            .groupBy("text")
            .agg(expr("max(toxic) > 0 AS toxic"))
        )
        with ScratchWorkspace(docs.sparkSession, "toxicity") as workspace:
            no_lexicon_match = (
                f"features[{FEATURE_NAMES.index('abusive_words')}] = 0 AS unexplained"
            )
            flagged_df = _with_features(examples_df, ()).selectExpr(
                "text", "toxic", no_lexicon_match
            )
            sample = measure(
                flagged_df,
                workspace.store,
                toxic_share="avg(if(unexplained, int(toxic), NULL))",
            )
            stems = _learn_stems(sample, params)
            train_data = _with_features(sample.frame, stems).selectExpr(
                "xxhash64(text) AS draw", "toxic", "features"
            )
            train_data = train_data.toArrow().sort_by("draw")
        features = to_padded_matrix(train_data["features"], len(FEATURE_NAMES))
        targets = train_data["toxic"].to_numpy().astype(float)
        return cls(stems, CalibratedTrees.fit(features, targets, params.boosting))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full `text` is toxic. Null text is scored as an empty string."""

        def score_batch(texts: pa.Array) -> dict:
            return {
                "score": self.classifier.predict(
                    extract_abuse_features(texts, self.stems)
                )
            }

        return with_batch_results(docs, "text", score_batch, "score double")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return unpack_rows(
            self.score(pack_rows(docs, text=col("text"))).filter(
                col("score") < threshold
            )
        )


def _with_features(docs: DataFrame, stems: Sequence[str]) -> DataFrame:
    def featurize_batch(texts: pa.Array) -> dict:
        return {"features": to_list_array(extract_abuse_features(texts, stems))}

    return with_batch_results(docs, "text", featurize_batch, "features array<double>")


def _learn_stems(sample: MeasuredTable, params: ToxicityParams) -> tuple[str, ...]:
    """Greedily select the stems that best cover the toxic examples not yet matched by a lexicon or stem.

    Covered examples are excluded from later rounds, so benign words in a heavily duplicated toxic text are not learned.
    """
    base_rate = sample.totals["toxic_share"]
    examples_df = sample.frame.filter("unexplained")
    if base_rate is None or not 0 < base_rate < 1:
        return ()
    counts_df = examples_df.mapInArrow(
        _count_stems, "stem string, toxic bigint, clean bigint"
    ).groupBy("stem")
    counts_df = counts_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    enrichment_score = expr(
        f"(toxic - {base_rate}d * (toxic + clean)) / sqrt(toxic + clean)"
    )
    eligible_df = counts_df.filter(
        f"toxic > 2 AND toxic >= {params.stem_precision}d * (toxic + clean)"
    )
    candidates = (
        eligible_df.orderBy(enrichment_score.desc(), "stem")
        .limit(params.stem_candidates)
        .toArrow()
    )
    stems = candidates["stem"].combine_chunks()
    clean_counts = candidates["clean"].to_numpy()

    def match_candidate_stems(texts: pa.Array) -> dict:
        matches = []
        for stem_vocab, text_indices, codes in _iter_stem_postings(texts):
            stem_indices = (
                pc.index_in(stem_vocab, stems).fill_null(-1).to_numpy()[codes]
            )
            matches.append((text_indices << 32 | stem_indices)[stem_indices >= 0])
        matches = distinct(np.concatenate(matches))
        return {
            "held": build_list_array(
                matches.astype(np.int32),
                np.bincount(matches >> 32, minlength=len(texts)),
            )
        }

    toxic_df = with_batch_results(
        examples_df.filter("toxic"), "text", match_candidate_stems, "held array<int>"
    )
    matches = toxic_df.select("held").toArrow()["held"].combine_chunks()
    text_indices, stem_indices, selected_stems = (
        pc.list_parent_indices(matches).to_numpy(),
        matches.flatten().to_numpy(),
        [],
    )
    while len(stem_indices) and len(selected_stems) < params.stems:
        llr = _log_likelihood_ratio(
            np.bincount(stem_indices, minlength=len(stems)),
            clean_counts,
            base_rate,
            params.stem_precision,
        )
        best_index = llr.argmax()
        if llr[best_index] < params.stem_evidence:
            break
        selected_stems.append(stems[best_index].as_py())
        uncovered = ~np.isin(text_indices, text_indices[stem_indices == best_index])
        text_indices, stem_indices = text_indices[uncovered], stem_indices[uncovered]
    return tuple(selected_stems)


def _log_likelihood_ratio(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
    min_precision: float,
) -> np.ndarray:
    """Return each stem's log-likelihood ratio against `base_rate`, or -inf if its precision is too low."""
    precision = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-9, 1 - 1e-9
    )
    llr = toxic_counts * np.log(precision / base_rate) + clean_counts * np.log(
        (1 - precision) / (1 - base_rate)
    )
    return np.where(precision >= max(base_rate, min_precision), llr, -np.inf)


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            for texts in slices(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                for stems, _, codes in _iter_stem_postings(texts):
                    doc_freq = np.bincount(codes, minlength=len(stems))
                    yield pa.record_batch(
                        {
                            "stem": stems,
                            "toxic": doc_freq * is_toxic,
                            "clean": doc_freq * (not is_toxic),
                        }
                    )


def _iter_stem_postings(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each stem length, yield the stem vocabulary and distinct (text index, stem index) pairs as two arrays."""
    tokens = TokenizedTexts.of(texts)
    normalized_words, _ = normalize_words(tokens.spellings)
    word_postings = distinct(tokens.owners() << 32 | tokens.codes)
    for length in _STEM_LENGTHS:
        is_long_enough = pc.greater_equal(pc.utf8_length(normalized_words), length)
        stems = pc.if_else(
            is_long_enough, pc.utf8_slice_codeunits(normalized_words, 0, length), None
        ).dictionary_encode()
        codes = stems.indices.fill_null(-1).to_numpy()[word_postings.astype(np.int32)]
        stem_postings = distinct((word_postings >> 32 << 32 | codes)[codes >= 0])
        yield stems.dictionary, stem_postings >> 32, stem_postings.astype(np.int32)
