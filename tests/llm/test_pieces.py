"""Test encoding against the SentencePiece library, and the max-plus scan against unchunked encoding."""

import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelrank.llm import jobs
from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.piece_lattice import Lattice, find_best_path_states
from reelrank.llm.pieces import DEFAULT_MODEL, ChunkingParams, load_codec
from tests.llm.support import (
    documents,
    colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows, table

SUBWORD_SCORES = {
    "a": -3.1,
    "b": -2.7,
    "ab": -4.2,
    "aa": -4.9,
    "ba": -6.3,
    "aab": -7.0,
    "abab": -7.9,
    "aaaa": -9.4,
}


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@cache
def best_weight(text):
    path_scores = (
        score + best_weight(text[len(piece) :])
        for piece, score in SUBWORD_SCORES.items()
        if text.startswith(piece)
    )
    return max(path_scores, default=0)


def apply_merges(text):
    tokens = list(text)
    while candidates := [
        (-SUBWORD_SCORES[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in SUBWORD_SCORES
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = ["".join(tokens[pos : pos + 2])]
    return tokens


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(st.text("ab", min_size=8, max_size=70), st.booleans())
def test_scan_finds_best_path_when_paths_do_not_converge(text, use_bpe):
    vocab = list(SUBWORD_SCORES)
    lattice = Lattice(
        {piece: piece_id for piece_id, piece in enumerate(vocab)},
        list(SUBWORD_SCORES.values()),
        use_bpe,
    )
    boundaries = [*range(0, len(text) - 7, 8), len(text)]
    transfers = [
        lattice.transfer(text[max(0, a - 4) : a], text[a:b], text[b : b + 4])
        for a, b in pairwise(boundaries)
    ]
    states = find_best_path_states([matrix for matrix, _ in transfers])
    split_points = [
        0,
        *(
            boundary + offsets[state]
            for boundary, (_, offsets), state in zip(boundaries[1:], transfers, states)
        ),
    ]
    for segments in ([text], [text[a:b] for a, b in pairwise(split_points)]):
        path = [vocab[piece_id] for piece_id in lattice.encode(segments)[0]]
        assert "".join(path) == text
        assert (
            path == apply_merges(text)
            if use_bpe
            else sum(map(SUBWORD_SCORES.get, path)) == pytest.approx(best_weight(text))
        )


@pytest.mark.parametrize(
    "params",
    [ChunkingParams(), ChunkingParams(20, 150)],
    ids=["as it is", "in small chunks"],
)
def test_token_ids_match_sentencepiece(spark, library, params):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        None,
        "",
        " ",
        "  two\t\n",
        "夜🎬\x00\U0010ffff é" * 40,
        "a▁b",
        "<s> <0x41>",
        "twice " * 9,
        "twice " * 9,
    ]
    texts += [
        "a" * 700,
        " " * 500 + "x",
        "=-" * 200 + "=" * 300,
        "".join(rng.sample(pieces, 14_000)),
    ]
    docs_df = add_colliding_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    actual = load_codec().encode(docs_df, params).collect()
    assert sorted(row.text or "" for row in actual) == sorted(
        text or "" for text in texts
    ) and colliding_columns_preserved(actual)
    for row in actual:
        assert row.ids == (None if row.text is None else library.encode(row.text))
        assert row.round_trip == (row.text != "a▁b")


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, library):
    valid_ids = [
        [],
        [1, *library.encode(" Hello  wörld 🎬"), 2],
        [0],
        [library.piece_to_id("<0x20>"), 300],
        [258],
    ]
    ids_df = table(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*valid_ids, None, [None], [-1], [32_000]]],
    )
    expected = [
        *(library.decode(ids) or "" for ids in valid_ids),
        None,
        *[library.decode([0])] * 3,
    ]
    assert [row.text for row in load_codec().decode(ids_df).collect()] == expected


def test_job_encodes_every_document(spark, tiny_data, library):
    rows = collect_sorted_rows(
        read_corpus_table(spark, tiny_data, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True) for doc_id, text in rows
    ]
    assert collect_sorted_rows(jobs.encoded_documents(spark, tiny_data)) == expected


def test_encoding_handles_empty_input_and_null_text(spark):
    assert load_codec().encode(documents(spark, [])).collect() == []
    assert collect_sorted_rows(load_codec().encode(documents(spark, [(1, None)]))) == [
        (1, None, None, True)
    ]
