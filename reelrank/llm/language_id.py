"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector over the hashed byte n-grams of its lower-cased words.
Spherical k-means clusters each language's examples, so different registers, scripts and lengths get separate
centroids. A text is rejected if it is much further from its nearest centroid than is typical for examples of its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from reelrank.llm.batches import (
    to_numpy_mask,
    build_list_array,
    to_list_array,
    utf8_bytes,
)
from reelrank.llm.frames import with_batch_results
from reelrank.llm.vectors import spherical_kmeans
from reelrank.operators.arrays import to_matrix
from reelrank.operators.sizing import measure
from reelrank.operators.skew import top_per_group
from reelrank.settings import require_at_least, require_between
from reelrank.sources.scratch import ScratchWorkspace

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 1 << 19
_SAMPLING_HASH_RANGE = 1 << 40
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CENTROID_SCHEMA = "lang string, centroid array<float>, usual array<double>"
_RESULT_SCHEMA = (
    "language string, nearest_language string, similarity double, rejected boolean"
)

# Lookup table that maps non-letter ASCII bytes to a space and leaves all other bytes unchanged.
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageParams:
    """Settings for the language classifier.

    Training uses at most `sample_per_language` distinct texts per language, for up to `most_languages` languages.
    N-grams of up to `longest_gram` bytes are hashed to `slot_bits` bits. A text is rejected if its similarity is
    below `rejection_share` times the median for that language's examples with a similar number of distinct n-grams.
    """

    sample_per_language: int = 1_000
    most_languages: int = 500
    centroids: int = 4
    longest_gram: int = 4
    slot_bits: int = 14
    rejection_share: float = 0.5

    def __post_init__(self) -> None:
        require_between("longest_gram", self.longest_gram, 1, 4)
        require_between("slot_bits", self.slot_bits, 4, 18)
        for name in ("sample_per_language", "centroids"):
            require_at_least(name, getattr(self, name), 1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted classifier. Stores each centroid's language, unit vector and the language's median similarity by size."""

    languages: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray
    idf: np.ndarray
    params: LanguageParams

    @classmethod
    def fit(
        cls, examples_df: DataFrame, params: LanguageParams = LanguageParams()
    ) -> LanguageIdentifier:
        """Fit on `examples_df` (text, lang), dropping duplicates and rows with a null language or no letters."""

        def to_sparse_counts(texts: pa.Array) -> dict:
            counts = _count_ngrams(texts, params)
            rows, slots = np.nonzero(counts)
            lengths = np.bincount(rows, minlength=len(texts))
            return {
                "slots": build_list_array(slots.astype(np.int32), lengths),
                "counts": build_list_array(counts[rows, slots], lengths),
            }

        with ScratchWorkspace(examples_df.sparkSession, "language-id") as workspace:
            sample_df = _sample_per_language(examples_df, params, workspace)
            schema = "slots array<int>, counts array<float>"
            vectors = with_batch_results(
                sample_df, "text", to_sparse_counts, schema, _SLICE_BYTES
            )
            vectors = measure(vectors.drop("text"), workspace.store)
            doc_freq = np.zeros(1 << params.slot_bits, np.float32)
            if not vectors.rows:
                reject_all_baseline = np.ones((1, params.slot_bits + 1))
                return cls(
                    np.array([UNDETERMINED]),
                    doc_freq[None],
                    reject_all_baseline,
                    doc_freq + 1,
                    params,
                )
            slot_counts = (
                vectors.frame.selectExpr("explode(slots) AS slot")
                .groupBy("slot")
                .count()
                .toArrow()
            )
            doc_freq[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
            idf = 1 + np.log((1 + vectors.rows) / (1 + doc_freq))
            fitted = vectors.frame.groupBy("lang").applyInArrow(
                lambda group: _fit_centroids(group, idf, params), _CENTROID_SCHEMA
            )
            fitted = fitted.toArrow().sort_by("lang")
        languages = np.array(fitted["lang"].to_pylist(), object)
        return cls(
            languages,
            to_matrix(fitted["centroid"], np.float32),
            to_matrix(fitted["usual"]),
            idf,
            params,
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Classify the full `text`, adding `nearest_language`, its cosine `similarity`, `rejected` and `language`.

        `language` is the nearest language, or "und" if the text is rejected. Ties are broken by language name. Texts
        that are null or contain no letters are rejected, with "und" in both language columns and a similarity of 0.
        The same applies to every text if the model was fitted on no examples.
        """
        return with_batch_results(
            docs_df, "text", self._classify, _RESULT_SCHEMA, _SLICE_BYTES
        )

    def _classify(self, texts: pa.Array) -> dict:
        counts = _count_ngrams(texts, self.params)
        has_letter = to_numpy_mask(pc.match_substring_regex(texts, _LETTER_PATTERN))
        size_buckets = _size_buckets(counts)
        cosines = _apply_tfidf_in_place(counts, self.idf) @ self.centroids.T
        best_centroid = cosines.argmax(axis=1)
        similarity = np.clip(cosines.max(axis=1).astype(float), 0, 1) * has_letter
        rejected = ~has_letter | (
            similarity
            < self.params.rejection_share * self.usual[best_centroid, size_buckets]
        )
        nearest_language = np.where(
            has_letter, self.languages[best_centroid], UNDETERMINED
        )
        language = np.where(rejected, UNDETERMINED, nearest_language)
        return {
            "language": language,
            "nearest_language": nearest_language,
            "similarity": similarity,
            "rejected": rejected,
        }


def _sample_per_language(
    examples_df: DataFrame, params: LanguageParams, workspace: ScratchWorkspace
) -> DataFrame:
    """Sample each language's lowest-hash texts. A pre-filter limits the shuffle to a few times the sample size."""
    examples_df = examples_df.selectExpr("text", "string(lang) AS lang").filter(
        "lang IS NOT NULL"
    )
    language_counts = measure(examples_df.groupBy("lang").count(), workspace.store)
    if language_counts.rows > params.most_languages:
        raise ValueError(
            f"there are {language_counts.rows} languages, but most_languages is {params.most_languages}"
        )
    hash_sql = f"pmod(xxhash64(text), {_SAMPLING_HASH_RANGE})"
    candidates_df = examples_df.join(broadcast(language_counts.frame), "lang").filter(
        expr(
            f"{hash_sql} / {_SAMPLING_HASH_RANGE} * count < {3 * params.sample_per_language + 100}"
        )
        & col("text").rlike(_LETTER_PATTERN)
    )
    distinct_df = candidates_df.selectExpr(
        "lang", f"{hash_sql} AS draw", "text"
    ).distinct()
    return top_per_group(
        distinct_df, ["lang"], ["draw"], params.sample_per_language, "seat"
    ).drop("draw")


def _fit_centroids(
    examples: pa.Table, idf: np.ndarray, params: LanguageParams
) -> pa.Table:
    """Fit the centroids and the baseline similarity per size bucket for one language's sample."""
    examples = examples.sort_by("seat")
    slots = examples["slots"].combine_chunks()
    counts = np.zeros((examples.num_rows, len(idf)), np.float32)
    indices = pc.list_parent_indices(slots).to_numpy(), slots.flatten().to_numpy()
    counts[indices] = pc.list_flatten(examples["counts"]).to_numpy()
    size_buckets = _size_buckets(counts)
    vectors = _apply_tfidf_in_place(counts, idf)
    centroids = spherical_kmeans(vectors, params.centroids)
    similarity = _leave_one_out_similarity(vectors, centroids)
    observed_buckets = np.unique(size_buckets)
    baseline = np.interp(
        np.arange(params.slot_bits + 1),
        observed_buckets,
        [np.median(similarity[size_buckets == bucket]) for bucket in observed_buckets],
    )
    # Extrapolate below the shortest examples: half as many n-grams can match only half as much of a centroid's weight.
    baseline[: observed_buckets[0]] /= np.sqrt(
        2.0 ** np.arange(observed_buckets[0], 0, -1)
    )
    language = examples["lang"].take([0] * len(centroids))
    return pa.table(
        {
            "lang": language,
            "centroid": to_list_array(centroids),
            "usual": to_list_array([baseline] * len(centroids)),
        }
    )


def _leave_one_out_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each example's highest similarity after removing its own contribution from its assigned centroid."""
    cosines = (vectors @ centroids.T).astype(float)
    assignments = cosines.argmax(axis=1)
    assigned_cosine = cosines.max(axis=1)
    cluster_norm = np.bincount(assignments, assigned_cosine)[assignments]
    leave_one_out_norm = np.sqrt(
        np.maximum(cluster_norm**2 - 2 * cluster_norm * assigned_cosine + 1, 1)
    )
    cosines[np.arange(len(vectors)), assignments] = (
        cluster_norm * assigned_cosine - 1
    ) / leave_one_out_norm
    return cosines.max(axis=1)


def _count_ngrams(texts: pa.Array, params: LanguageParams) -> np.ndarray:
    """Return a (texts, hash slots) matrix of n-gram counts. N-grams include the spaces around words."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")).cast(pa.string()), "", " "
    )
    data, offsets = utf8_bytes(padded)
    counts = np.zeros((len(texts), 1 << params.slot_bits), np.float32)
    for row, (start, end) in zip(counts, pairwise(offsets)):
        letters = _LETTER_BYTES[data[start:end]]
        in_word = letters != ord(" ")
        letters = letters[np.append(True, in_word[1:] | in_word[:-1])]
        for chunk_start in range(0, len(letters), _SLICE_BYTES):
            ngrams_by_size = [
                letters[
                    chunk_start : chunk_start + _SLICE_BYTES + params.longest_gram
                ].astype(np.uint32)
            ]
            for size in range(1, params.longest_gram):
                ngrams_by_size.append(
                    ngrams_by_size[-1][:-1] << 8 | ngrams_by_size[0][size:]
                )
            hashes = (
                np.concatenate([ngrams[:_SLICE_BYTES] for ngrams in ngrams_by_size])
                * _HASH_MULTIPLIER
            )
            row += np.bincount(
                hashes >> (32 - params.slot_bits), minlength=len(row)
            ).astype(np.float32)
    return counts


def _size_buckets(counts: np.ndarray) -> np.ndarray:
    return np.log2((counts > 0).sum(axis=1)).round().astype(int)


def _apply_tfidf_in_place(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to L2-normalised TF-IDF weights in place."""
    weights = np.log1p(counts, out=counts)
    weights *= idf
    weights /= np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]
    return weights
