"""Test the GRU against finite differences and a reference loop, and the scores against unigram counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import jobs
from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.gru import GRUNetwork
from reelrank.llm.language_model import (
    LanguageModel,
    LanguageModelParams,
    WordCountIndex,
)
from tests.llm.support import (
    tokenize_ascii,
    documents,
    generate_random_words,
    colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows

SMALL_MODEL_PARAMS = LanguageModelParams(
    hidden=8,
    embedding=4,
    classes=3,
    class_size=4,
    word_groups=3,
    lanes=4,
    listed_words=10,
)


def make_random_network():
    initial_network = GRUNetwork.start(np.ones((3, 4)), embedding=2, hidden=3, seed=1)
    return initial_network.backed_by(
        np.random.default_rng(1).normal(0, 0.7, len(initial_network.flat()))
    )


def reference_log_likelihoods(network, inputs, targets):
    state, log_likelihoods = np.zeros(3), []
    for token_id, target in zip(inputs, targets):
        input_proj = (
            network.embedding[token_id] @ network.from_input + network.gate_bias[:, 0]
        )
        hidden_proj = state @ network.from_state
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_exp = np.exp(state @ network.to_class + network.class_bias)
        member_exp = np.exp(
            state @ network.to_member[target // 4] + network.member_bias[target // 4]
        )
        log_likelihoods.append(
            np.log(
                class_exp[target // 4]
                / class_exp.sum()
                * member_exp[target % 4]
                / member_exp.sum()
            )
        )
    return log_likelihoods


def reference_count_scores(train_texts, texts):
    """Return (n_tokens, n_known, base_score) for each text under an add-one smoothed unigram model."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize_ascii(text), None]
    )
    total = counts.total() + len(counts) + 1
    counts_per_text = (
        [counts[token] for token in [*tokenize_ascii(text), None]] for text in texts
    )
    return [
        (
            len(c),
            np.count_nonzero(c),
            pytest.approx(np.log10((np.array(c) + 1) / total).sum()),
        )
        for c in counts_per_text
    ]


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    network = make_random_network()
    lengths = np.array([3, 6000, 1, 2500])
    inputs, targets = np.random.default_rng(2).integers(12, size=(2, lengths.sum()))
    sequences = zip(
        *(np.split(token_ids, lengths.cumsum()[:-1]) for token_ids in (inputs, targets))
    )
    expected = np.concatenate(
        [reference_log_likelihoods(network, *sequence) for sequence in sequences]
    )
    np.testing.assert_allclose(
        network.log_likelihoods(inputs, targets, lengths), expected
    )


def test_gradients_match_finite_differences():
    network, (inputs, targets) = make_random_network(), np.random.default_rng(
        3
    ).integers(12, size=(2, 5, 2))
    reset_mask = np.zeros((5, 2), bool)
    loss_mask = np.ones((5, 2), bool)
    reset_mask[2, 0], loss_mask[4, 1] = True, False

    def loss(weights):
        log_likelihoods = network.backed_by(weights).log_likelihoods(
            inputs.T.ravel(), targets.T.ravel(), np.array([2, 3, 5])
        )
        return -log_likelihoods[:-1].sum()

    steps = 1e-6 * np.eye(len(network.flat()))
    expected = [
        (loss(network.flat() + step) - loss(network.flat() - step)) / 2e-6
        for step in steps
    ]
    actual, _ = network.gradients(
        inputs, targets, reset_mask, loss_mask, np.zeros((2, 3))
    )
    np.testing.assert_allclose(actual.flat(), expected, atol=1e-6)


def test_model_learns_word_order_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    phrase = "one two three four five six"
    train_texts = [
        f"{phrase} " * 5 + " ".join(generate_random_words(rng, 2, "ab"))
        for _ in range(600)
    ] + [None, "", "É é"]
    model = LanguageModel.fit(
        documents(spark, enumerate(train_texts)), SMALL_MODEL_PARAMS
    )
    texts = [
        phrase,
        " ".join(reversed(phrase.split())),
        None,
        "",
        " \n",
        "ONE\x0bÉ aba unseen",
        phrase,
        "two " * 9_000,
    ]
    docs_df = add_colliding_columns(
        documents(spark, [(None, text, n) for n, text in enumerate(texts)], "n int"),
        "score",
    )
    actual = sorted(model.score(docs_df).collect(), key=lambda row: row.n)
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in actual
    ] == reference_count_scores(train_texts, texts)
    assert actual[0].score > actual[1].score + 4 and actual[0].score == pytest.approx(
        actual[6].score, rel=1e-5
    )
    assert all(
        -math.inf < row.score < 0 for row in actual
    ) and colliding_columns_preserved(actual)


def test_probabilities_sum_to_one_with_in_memory_or_joined_counts(spark, any_scale):
    words = generate_random_words(random.Random(2), 400, "abc")
    model = LanguageModel.fit(
        documents(spark, [(1, " ".join(words))]),
        replace(SMALL_MODEL_PARAMS, learning_rate=0),
    )
    texts = ["", "unknown", *set(words)]
    eos_score, *scores = (
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in scores
    ) == pytest.approx(1, abs=1e-5)


def test_words_with_same_prefix_and_suffix_are_counted_separately(spark):
    common, rare, unseen = (f"beginning{middle}theending" for middle in "abc")
    index = WordCountIndex.of(
        pa.table({"word": [common, "é", rare, "eightchr"], "count": [4, 3, 2, 1]})
    )
    assert index.counts_of(
        pa.array(["eightchr", unseen, rare, common, "é", "e"])
    ).tolist() == [1, 0, 0, 4, 3, 0]
    train_texts = [f"{common} {common} {rare}"]
    texts = [common, rare, unseen]
    scored_df = LanguageModel.fit(
        documents(spark, enumerate(train_texts)), SMALL_MODEL_PARAMS
    ).score(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert [row[1:] for row in actual] == reference_count_scores(train_texts, texts)


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = LanguageModel.fit(documents(spark, []), SMALL_MODEL_PARAMS)
    assert model.train_tokens == 0 and model.score(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(documents(spark, [(1, "a b")])), "n_tokens", "n_known", "base_score"
    ) == [(3, 0, 0.0)]


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, small_data
):
    rows = collect_sorted_rows(
        read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = sorted(jobs.language_model_scores(spark, small_data).collect())
    assert [
        (r.n_tokens, r.n_known, r.base_score) for r in actual
    ] == reference_count_scores(train_texts, [row[1] for row in rows])
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
