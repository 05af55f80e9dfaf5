"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from reelrank.llm import line_dedup
from reelrank.llm.line_dedup import (
    LineDedupParams,
    deduplicate_lines,
    distinct_lines,
    compute_simhashes,
)
from reelrank.session import configured
from tests.llm.support import (
    documents,
    replace_random_words,
    find_connected_components,
    generate_random_words,
    colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import LARGE_SCALE_CONF, table


def reference_simhashes(spark, lines):
    """Return each line's 256-bit SimHash, computed by a per-bit majority vote."""
    words_df = table(
        spark,
        "word string",
        [(word,) for word in {word for line in lines for word in line}],
    )
    hash_exprs = ", ".join(
        f"xxhash64({part * 60_000} + pmod(hash(word), 60000) - 30000)"
        for part in range(4)
    )
    word_hashes = {
        word: tuple(parts)
        for word, parts in words_df.selectExpr("word", f"array({hash_exprs})").collect()
    }

    def compute_majority_bits(line):
        votes = np.unpackbits(
            np.array(list({word_hashes[word] for word in line})).view(np.uint8), axis=1
        )
        return 2 * votes.sum(axis=0) > len(votes)

    return {line: compute_majority_bits(line) for line in lines}


def edit_distance(a, b):
    costs = np.arange(len(b) + 1)
    for word in a:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (np.array(b) != word))
        )
        costs = np.minimum.accumulate(
            next_costs - np.arange(len(next_costs))
        ) + np.arange(len(next_costs))
    return costs[-1]


def brute_force_line_dedup(rows, params):
    lines_by_doc = {
        doc_id: [tuple(re.findall(r"\w+", line.lower())) for line in text.split("\n")]
        for doc_id, text in rows
    }
    unique_lines = {line for doc_lines in lines_by_doc.values() for line in doc_lines}

    def is_similar(a, b):
        return 100 * edit_distance(a, b) <= (100 - params.percent) * max(len(a), len(b))

    components = find_connected_components(
        unique_lines,
        (pair for pair in combinations(unique_lines, 2) if is_similar(*pair)),
    )
    seen = set()
    result = {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for words, line in zip(lines_by_doc[doc_id], text.split("\n")):
            if words not in seen:
                retained_lines.append(line)
            seen |= components[words]
        result[doc_id] = "\n".join(retained_lines)
    return result


@pytest.mark.parametrize(
    ("settings", "params"),
    [
        ({}, LineDedupParams()),
        (LARGE_SCALE_CONF, LineDedupParams(percent=96, block_bits=16, block_lines=3)),
    ],
    ids=["as it is", "as if huge"],
)
def test_retained_lines_match_brute_force(spark, settings, params):
    rng = random.Random(2)
    original = generate_random_words(rng, 100)
    other = generate_random_words(rng, 60)
    lines = [replace_random_words(rng, original, edits % 5) for edits in range(50)]
    # These lines have the same words, so they share every block. Only adjacent rotations are similar, forming a chain.
    lines += [
        other[shift:] + other[:shift] for shift in (*range(8), *range(20, 40, 4))
    ] + [other[::-1]]
    lines += [generate_random_words(rng, word_count) for word_count in range(1, 30)] + [
        ["read", "more"]
    ] * 30
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::25]))) for doc_id in range(25)
    ]
    with configured(spark, settings):
        actual = {
            row.doc_id: row.text
            for row in deduplicate_lines(documents(spark, rows), params).collect()
        }
    assert actual == brute_force_line_dedup(rows, params)
    assert (
        sum(
            len(line.split()) == 100
            for text in actual.values()
            for line in text.split("\n")
        )
        < 25
    )


@pytest.mark.parametrize("percent", [80, 50])
def test_matches_pairs_at_edit_threshold_but_not_beyond(spark, percent):
    rng = random.Random(4)
    lines = []
    params = LineDedupParams(percent=percent)
    for word_count in (4, 5, 6, 9, 10, 14, 15, 20, 40):
        max_edits = word_count * (100 - percent) // 100
        for edits in (max_edits, max_edits + 1):
            # Substitutions, deletions and insertions, evenly spaced to break as many n-grams as possible.
            for n_deleted, n_inserted in ((1, 1), (1, 0), (0, 1)):
                original = generate_random_words(rng, word_count)
                edited = original[:]
                for pos in reversed(
                    [
                        (2 * edit + 1) * word_count // (2 * edits)
                        for edit in range(edits)
                    ]
                ):
                    edited[pos : pos + n_deleted] = generate_random_words(
                        rng, n_inserted
                    )
                lines += [original, edited]
    lines += [rng.choices(["on", "off", "up"], k=rng.randint(3, 12)) for _ in range(60)]
    rows = list(enumerate(map(" ".join, lines)))
    actual = {
        row.doc_id: row.text
        for row in deduplicate_lines(documents(spark, rows), params).collect()
    }
    assert actual == brute_force_line_dedup(rows, params)


def test_oversized_buckets_and_pairs_are_batched_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(5)
    batch_counts = {}
    original_turns = line_dedup._turns

    def record_batch_count(rows, words, capacity, key):
        batches = original_turns(rows, words, capacity, key)
        batch_counts[key] = max(len(batches), batch_counts.get(key, 0))
        return batches

    monkeypatch.setattr(line_dedup, "_turns", record_batch_count)
    monkeypatch.setattr(line_dedup, "_FEWEST_WORDS_PER_TURN", 1)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_MEMBER", 3)
    rows = [
        (doc_id, " ".join(rng.choices(["on", "off", "up"], k=rng.randint(5, 7))))
        for doc_id in range(40)
    ]
    actual = {
        row.doc_id: row.text
        for row in deduplicate_lines(documents(spark, rows)).collect()
    }
    assert actual == brute_force_line_dedup(rows, LineDedupParams())
    assert batch_counts["bucket"] > 1 and batch_counts["node"] > 1


def test_retains_templated_lines_just_beyond_edit_threshold(spark):
    rows = [
        (doc_id, f"a{doc_id} b{doc_id} c{doc_id} is what this line is all about")
        for doc_id in range(600)
    ]
    assert deduplicate_lines(documents(spark, rows)).where("n_removed > 0").count() == 0


def test_shared_passage_does_not_inflate_candidate_pairs(spark, monkeypatch):
    rng = random.Random(6)
    candidate_counts = []
    original_to_verify = line_dedup._to_verify

    def record_candidate_count(pairs, workspace):
        stored_pairs = workspace.store(
            pairs.select("node", "other", "words", "other_words")
        )
        candidate_counts.append(stored_pairs.count())
        return original_to_verify(stored_pairs, workspace)

    monkeypatch.setattr(line_dedup, "_to_verify", record_candidate_count)
    passage, suffixes = generate_random_words(rng, 22), [
        generate_random_words(rng, 6) for _ in range(50)
    ]
    suffixes += [[*suffix[:-1], "changed"] for suffix in suffixes[:5]]
    rows = list(enumerate(" ".join(passage + suffix) for suffix in suffixes))
    actual = {
        row.doc_id: row.text
        for row in deduplicate_lines(documents(spark, rows)).collect()
    }
    assert actual == brute_force_line_dedup(rows, LineDedupParams())
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 4 * len(rows)


def test_quoted_rare_word_passage_causes_no_bucket_skew_or_missed_matches(
    spark, monkeypatch
):
    rng = random.Random(7)
    max_bucket_weights = []
    original_phrase_buckets = line_dedup._phrase_buckets

    def record_max_bucket_weight(*args):
        members = original_phrase_buckets(*args)
        max_bucket_weights.append(members.totals["heaviest"])
        return members

    monkeypatch.setattr(line_dedup, "_phrase_buckets", record_max_bucket_weight)
    passage = generate_random_words(rng, 20)
    common_words = generate_random_words(rng, 40)
    lines = [passage + rng.choices(common_words, k=90) for _ in range(300)] + [passage]
    near_duplicates = [
        replace_random_words(rng, line, len(line) // 5) for line in lines[-10:]
    ]
    rows = list(enumerate(map(" ".join, lines + near_duplicates)))
    emptied_docs = (
        deduplicate_lines(documents(spark, rows)).where("n_removed > 0").collect()
    )
    assert sorted(row.doc_id for row in emptied_docs) == list(
        range(len(lines), len(rows))
    )
    assert max_bucket_weights[0] < 20


def test_edit_distance_is_exact_for_lines_sharing_hundreds_of_words(spark):
    line = list(range(500))
    rows = [(edits, line, [-1, *line[: 501 - edits]]) for edits in (100, 101)]
    pairs_df = table(spark, "edits int, codes array<int>, other_codes array<int>", rows)
    pairs_df = pairs_df.selectExpr(
        "*", "size(codes) AS words", "size(other_codes) AS other_words"
    )
    assert [
        row.edits
        for row in pairs_df.where(
            line_dedup._within_edit_distance(LineDedupParams())
        ).collect()
    ] == [100]


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, *args):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    long_line = generate_random_words(random.Random(3), 6_000)
    cases = [
        (
            1,
            "Read more!\n\n---\nÉté 2024\r\nread   MORE",
            "Read more!\n\n---\nÉté 2024\r",
            5,
            1,
        ),
        (2, "\nété, 2024.\n---\nété 2025\n", "\n---\nété 2025\n", 5, 1),
        (3, "read more", "", 1, 1),
        (None, "read more\nnameless", "nameless", 2, 1),
        (4, None, None, 0, 0),
        (5, "", "", 0, 0),
        *[(6, "twice\nread more", "twice", 2, 1)] * 2,
        (6, "same id", "same id", 1, 0),
        (7, " ".join(long_line), " ".join(long_line), 1, 0),
        (8, " ".join([*long_line[:-1], "changed"]) + "\n夜", "夜", 2, 1),
    ]
    result_df = deduplicate_lines(
        add_colliding_columns(documents(spark, [case[:2] for case in cases]), "n_lines")
    )
    actual = result_df.collect()
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_removed) for r in actual
    ) == Counter((c[0], *c[2:]) for c in cases)
    assert colliding_columns_preserved(actual)
    plans.append(result_df._jdf.queryExecution().sparkPlan().toString())
    assert len(plans) > 5 and not any(
        re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan) for plan in plans
    )


def test_simhashes_match_majority_vote_even_for_line_with_all_word_codes(spark):
    lines = [
        ("a",),
        ("a", "b"),
        ("a", "b", "c", "c"),
        tuple(f"w{i}" for i in range(150_000)),
    ]
    unique_lines = distinct_lines(documents(spark, enumerate(map(" ".join, lines))))
    actual = {
        row.words: np.unpackbits(np.array(row.simhash).view(np.uint8))
        for row in compute_simhashes(unique_lines, 256).collect()
    }
    for line, bits in reference_simhashes(spark, lines).items():
        np.testing.assert_array_equal(actual[len(line)], bits)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
