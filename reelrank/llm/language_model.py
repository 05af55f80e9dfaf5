"""Document scoring with a GRU language model trained on the full corpus.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-sequence (EOS) token. EOS
and the most frequent words get dedicated token IDs. Other words are hashed by prefix into groups that share an ID, and
each group's probability is divided among its words by their exact counts. Out-of-vocabulary (OOV) words form one extra
outcome, whose probability is the Good-Turing estimate from words seen once. The probabilities of all known words and
OOV therefore sum to 1.

Training runs for one epoch, with the texts split across a few parameter-averaging steps. In each step, every task
trains a replica of the network on its partition, and the replicas are then averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from reelrank.llm.batches import (
    TokenizedTexts,
    to_numpy_mask,
    build_list_array,
    offsets,
    slices,
    to_list_array,
    utf8_bytes,
)
from reelrank.llm.frames import pack_rows, unpack_rows, with_batch_results
from reelrank.llm.gru import GRUNetwork, Trainer
from reelrank.operators.arrays import to_matrix, splitmix64
from reelrank.operators.sizing import MeasuredTable, SizedTable, measure
from reelrank.operators.skew import lookup_join
from reelrank.session import get_shuffle_partitions
from reelrank.settings import require_at_least
from reelrank.sources.scratch import checkpoint, store

_SLICE_BYTES = 4 << 20
_REPLICAS_PER_MERGE = 16
# Sample one in this many texts to detect hot join keys. This affects load balancing only, never the join result.
_TEXTS_PER_SKEW_SAMPLE = 16
_REPLICA_SCHEMA = "tokens bigint, weighted array<double>"
_PARTIAL_SCORE_SCHEMA = """n_tokens bigint, n_listed bigint, log_counts double, score double,
    unlisted array<struct<word: string, score: float>>"""


@dataclass(frozen=True)
class LanguageModelParams:
    """Hyperparameters for the language model.

    The network has `classes` * `class_size` token IDs, of which `word_groups` are shared by rare words. Training uses
    truncated backpropagation over `window` tokens in up to `lanes` parallel streams. `step_shares` sets the relative
    share of texts in each averaging step. Counts for the `listed_words` most frequent words are sent to every task and
    the rest are looked up with a join, so this limit does not affect scores.
    """

    hidden: int = 32
    embedding: int = 16
    classes: int = 32
    class_size: int = 48
    word_groups: int = 512
    window: int = 16
    lanes: int = 256
    learning_rate: float = 0.01
    step_shares: tuple[int, ...] = (1, 4, 11)
    listed_words: int = 262_144
    seed: int = 42

    def __post_init__(self) -> None:
        for name in (
            "hidden",
            "embedding",
            "classes",
            "word_groups",
            "window",
            "lanes",
        ):
            require_at_least(name, getattr(self, name), 1)
        require_at_least(
            "classes times class_size",
            self.classes * self.class_size,
            self.word_groups + 1,
        )
        require_at_least("listed_words", self.listed_words, self.own_words)

    @property
    def own_words(self) -> int:
        """Number of words with a dedicated token ID."""
        return self.classes * self.class_size - self.word_groups - 1


@dataclass(frozen=True)
class WordCountIndex:
    """Word counts sorted by hash (`keys`), so lookups can use binary search instead of building a hash table."""

    keys: np.ndarray
    words: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, top_words: pa.Table) -> WordCountIndex:
        """Build the index from a table of word counts. On a hash collision, only the first word is indexed."""
        words = top_words["word"].combine_chunks()
        keys, indices = np.unique(_hash_words(words), return_index=True)
        return cls(keys, words.take(indices), top_words["count"].to_numpy()[indices])

    def counts_of(self, words: pa.Array) -> np.ndarray:
        """Return the count of each word, or 0 if it is not in the index."""
        if not len(self.keys):
            return np.zeros(len(words), np.int64)
        keys = _hash_words(words)
        indices = np.empty(len(words), np.int64)
        order = np.argsort(keys)
        indices[order] = np.searchsorted(self.keys[:-1], keys[order])
        return self.counts[indices] * to_numpy_mask(
            pc.equal(self.words.take(indices), words)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Token IDs for frequent words, rare-word groups and EOS, with the training count of each ID."""

    own_words: pa.Array
    own_symbols: np.ndarray
    group_symbols: np.ndarray
    end: int
    symbol_counts: np.ndarray

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        top_words: pa.Table,
        texts: int,
        params: LanguageModelParams,
    ) -> Vocabulary:
        """Build the vocabulary, assigning IDs by descending count so each class holds tokens of similar frequency."""
        groups = counts.groupBy("group").agg(F.sum("count").alias("count")).toArrow()
        dedicated = top_words[: params.own_words]
        totals = np.zeros(params.classes * params.class_size, np.int64)
        totals[groups["group"].to_numpy()] = groups["count"].to_numpy()
        np.subtract.at(
            totals, dedicated["group"].to_numpy(), dedicated["count"].to_numpy()
        )
        totals[params.word_groups : params.word_groups + len(dedicated)] = dedicated[
            "count"
        ].to_numpy()
        totals[-1] = max(texts, 1)
        by_count = np.argsort(-totals, kind="stable")
        group_ids, word_ids, (eos_id,) = np.split(
            np.argsort(by_count), [params.word_groups, -1]
        )
        return cls(
            pa.array(dedicated["word"].to_pylist(), pa.string()),
            word_ids,
            group_ids,
            eos_id,
            totals[by_count],
        )

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return each word's dedicated token ID, falling back to the ID of its prefix group."""
        indices = pc.index_in(words, self.own_words).fill_null(-1).to_numpy()
        token_ids = self.group_symbols[
            _hash_word_prefixes(words, len(self.group_symbols))
        ]
        token_ids[indices >= 0] = self.own_symbols[indices[indices >= 0]]
        return token_ids

    def stream(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return inputs and targets for texts of the given lengths. EOS is each text's first input and last target."""
        targets = np.insert(token_ids, np.cumsum(lengths), self.end)
        return np.roll(targets, 1), targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the word `counts` of its training corpus.

    `listed` is an in-memory index of the most frequent words, and `texts` is the number of training texts.
    """

    network: GRUNetwork
    alphabet: Vocabulary
    listed: WordCountIndex
    counts: MeasuredTable
    texts: int

    @classmethod
    def fit(
        cls, docs: DataFrame, params: LanguageModelParams = LanguageModelParams()
    ) -> LanguageModel:
        """Train on the `text` column of `docs`. Null texts are treated as empty, and duplicate rows count each time.

        Word counts depend only on the rows. Network weights also depend on how the rows are partitioned.
        """
        texts = docs.select("text")
        partial_counts = texts.mapInArrow(
            partial(_count_words, params), "word string, group int, count bigint"
        )
        counts = measure(
            partial_counts.groupBy("word", "group").agg(F.sum("count").alias("count")),
            partial(store, label="word-counts"),
            words="coalesce(sum(count), 0)",
            seen_once="count_if(count = 1)",
        )
        num_texts = texts.count()
        top_words = _most_frequent_words(counts.frame, params.listed_words)
        vocab = Vocabulary.of(counts.frame, top_words, num_texts, params)
        shape = (params.classes, params.class_size)
        network = GRUNetwork.start(
            vocab.symbol_counts.reshape(shape),
            params.embedding,
            params.hidden,
            params.seed,
        )
        hash_bucket = pmod(xxhash64("text"), lit(sum(params.step_shares)))
        for step, (start, end) in enumerate(
            pairwise(offsets(params.step_shares).tolist()), 1
        ):
            step_texts = texts.filter(hash_bucket.between(start, end - 1))
            network = _train_and_average(
                step_texts, network, vocab, params, params.learning_rate / step
            )
        return cls(network, vocab, WordCountIndex.of(top_words), counts, num_texts)

    @property
    def train_tokens(self) -> int:
        """Total number of training tokens, including EOS tokens."""
        return self.counts.totals["words"] + self.texts

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with `text` replaced by `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the log10 probability of the full text under the model. `base_score` is the same under a unigram
        baseline with add-one smoothing. `n_known` counts the tokens seen in training. A null or blank text is a single
        EOS token, and duplicate rows are each scored. If the model was trained on no texts, every token is OOV.
        """
        total_tokens = self.train_tokens
        vocab_size = self.counts.rows + (self.texts > 0)
        oov_prob = (self.counts.totals["seen_once"] + 1) / (total_tokens + 2)
        scorer = partial(
            _score_indexed_words, self.network, self.alphabet, self.listed, self.texts
        )
        rows = pack_rows(docs, text=col("text")).withColumn(
            "row", col("row").withField("text", lit(""))
        )
        rows = with_batch_results(
            rows, "text", scorer, _PARTIAL_SCORE_SCHEMA, _SLICE_BYTES, by_size=True
        ).drop("text")
        rows = checkpoint(rows.withColumn("row_no", monotonically_increasing_id()))

        counts = SizedTable(
            self.counts.frame.drop("group").hint("shuffle_hash"), self.counts.size
        )
        unindexed = rows.selectExpr("row_no", "inline(unlisted)")
        skew_sample = unindexed.filter(
            f"pmod(xxhash64(row_no), {_TEXTS_PER_SKEW_SAMPLE}) = 0"
        )
        joined = lookup_join(unindexed, counts, "word", skew_from=skew_sample).groupBy(
            "row_no"
        )
        joined = joined.agg(
            expr("count(1) AS n_joined"),
            expr("sum(log10(count + 1)) AS joined_counts"),
            expr("sum(score + log10(count)) AS joined_score"),
        )
        n_known = "(n_listed + coalesce(n_joined, 0))"
        oov_adjustment = f"{n_known} * {math.log10(1 - oov_prob)}d + (n_tokens - {n_known}) * {math.log10(oov_prob)}d"
        return unpack_rows(
            rows.join(joined, "row_no", "left"),
            n_tokens=col("n_tokens"),
            n_known=expr(n_known),
            base_score=expr(
                f"log_counts + coalesce(joined_counts, 0) - n_tokens * log10({total_tokens + vocab_size + 1})"
            ),
            score=expr(f"score + coalesce(joined_score, 0) + {oov_adjustment}"),
        ).drop("text")


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, using a histogram of counts to filter out rare words before sorting."""
    histogram = (
        counts.groupBy("count")
        .agg(expr("count(1) AS words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    cutoffs = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() >= limit
    ]
    return (
        counts.filter(f"count >= {cutoffs.max(initial=0)}")
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _hash_word_prefixes(words: pa.Array, num_groups: int) -> np.ndarray:
    """Hash the first three bytes of each word into one of `num_groups` groups."""
    data, bounds = utf8_bytes(words)
    prefixes = np.zeros(len(words), np.int64)
    for i in range(3):
        prefixes = prefixes << 8 | data[np.minimum(bounds[:-1] + i, bounds[1:] - 1)]
    return (splitmix64(prefixes) % np.uint64(num_groups)).astype(np.int32)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    data, bounds = utf8_bytes(words)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    lengths = np.diff(bounds).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    prefixes = byte_windows[bounds[:-1] + 8] << excess_bits
    suffixes = byte_windows[bounds[1:]] >> excess_bits
    return splitmix64(prefixes) + splitmix64(suffixes) * np.uint64(3) + lengths


def _count_words(
    params: LanguageModelParams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        slice_counts = [
            (tokenized.spellings, np.bincount(tokenized.codes))
            for tokenized in map(TokenizedTexts.lower_case, slices(batch["text"]))
        ]
        words, counts = zip(*slice_counts)
        merged = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(merged.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        groups = _hash_word_prefixes(merged.dictionary, params.word_groups)
        yield pa.record_batch(
            {"word": merged.dictionary, "group": groups, "count": totals}
        )


def _train_and_average(
    texts: DataFrame,
    network: GRUNetwork,
    alphabet: Vocabulary,
    params: LanguageModelParams,
    learning_rate: float,
) -> GRUNetwork:
    """Train one replica per partition and return their token-weighted average, computed by tree aggregation."""

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, params.window, params.lanes, learning_rate)
        for batch in batches:
            for tokenized in map(
                TokenizedTexts.lower_case, slices(batch["text"], _SLICE_BYTES)
            ):
                inputs, targets = alphabet.stream(
                    alphabet.symbols(tokenized.spellings)[tokenized.codes],
                    tokenized.lengths,
                )
                trainer.learn(inputs, targets, fresh=inputs == alphabet.end)
        yield _build_replica_batch(
            trainer.tokens, trainer.weights.astype(float) * trainer.tokens
        )

    def sum_replicas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_tokens = 0
        weighted_sum = np.zeros(num_weights)
        for batch in filter(len, batches):
            num_tokens = num_tokens + batch["tokens"].to_numpy().sum()
            weighted_sum = weighted_sum + to_matrix(batch["weighted"]).sum(0)
        yield _build_replica_batch(num_tokens, weighted_sum)

    num_weights = len(network.flat())
    sums = texts.mapInArrow(train_replica, _REPLICA_SCHEMA)
    num_partitions = 2 * get_shuffle_partitions(texts.sparkSession)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _REPLICAS_PER_MERGE)
        sums = sums.repartition(num_partitions).mapInArrow(
            sum_replicas, _REPLICA_SCHEMA
        )
    total = sums.toArrow()
    num_tokens = total["tokens"][0].as_py()
    return (
        network.backed_by(
            (to_matrix(total["weighted"])[0] / num_tokens).astype(np.float32)
        )
        if num_tokens
        else network
    )


def _build_replica_batch(num_tokens: int, weighted_sum: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tokens": [int(num_tokens)], "weighted": to_list_array([weighted_sum])}
    )


def _score_indexed_words(
    network: GRUNetwork,
    alphabet: Vocabulary,
    word_list: WordCountIndex,
    end_count: int,
    texts: pa.Array,
) -> dict:
    """Compute partial scores for each text from its EOS token and the words found in `word_list`.

    The remaining words are returned in `unlisted` with their network scores, so their counts can be joined later.
    """
    tokenized = TokenizedTexts.lower_case(texts)
    token_ids = alphabet.symbols(tokenized.spellings)
    counts = word_list.counts_of(tokenized.spellings)
    lengths = tokenized.lengths + 1
    inputs, targets = alphabet.stream(token_ids[tokenized.codes], tokenized.lengths)
    log_prob_per_count = network.log_likelihoods(inputs, targets, lengths) / math.log(
        10
    )
    log_prob_per_count -= np.log10(np.maximum(alphabet.symbol_counts, 1))[targets]

    word_counts = counts[tokenized.codes]
    token_counts = np.insert(word_counts, np.cumsum(tokenized.lengths), end_count)
    is_indexed = token_counts > 0
    needs_lookup = (token_counts == 0) & (targets != alphabet.end)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets(lengths)[:-1])

    lookup_fields = [
        tokenized.spellings.take(tokenized.codes[word_counts == 0]),
        log_prob_per_count[needs_lookup].astype(np.float32),
    ]
    return {
        "n_tokens": lengths,
        "n_listed": sum_per_text(is_indexed),
        "log_counts": sum_per_text(np.log10(token_counts + 1)),
        "score": sum_per_text(
            is_indexed * (log_prob_per_count + np.log10(np.maximum(token_counts, 1)))
        ),
        "unlisted": build_list_array(
            pa.StructArray.from_arrays(lookup_fields, ["word", "score"]),
            sum_per_text(needs_lookup),
        ),
    }
