"""Test bottom-k MinHash against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reelrank.llm.minhash import (
    MinHashParams,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelrank.session import configured
from tests.llm.support import (
    tokenize_ascii,
    documents,
    replace_random_words,
    find_connected_components,
    generate_random_words,
    colliding_columns_preserved,
    min_non_null_id,
    add_colliding_columns,
)
from tests.support import LARGE_SCALE_CONF, LARGE_ID


def build_corpus():
    """Build rows with increasingly edited copies, a similarity chain, a shared passage, threshold pairs and edge cases."""
    rng = random.Random(4)
    original, passage, long_doc, chain_words = (
        generate_random_words(rng, word_count) for word_count in (120, 60, 30_000, 400)
    )
    threshold_doc = generate_random_words(rng, 404)
    short_doc = generate_random_words(rng, 12)
    texts = [replace_random_words(rng, original, edits % 9) for edits in range(60)]
    texts += [
        passage + generate_random_words(rng, n_extra) for n_extra in range(0, 90, 3)
    ]
    texts += [chain_words[start : start + 200] for start in range(0, 200, 20)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 300),
        long_doc[:15_000],
        threshold_doc,
        threshold_doc[:304],
        threshold_doc[101:],
        short_doc,
        short_doc[:10],
    ]
    rows = [(LARGE_ID - i, " ".join(words)) for i, words in enumerate(texts)]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "two one",
        "É a",
        "é a",
        "a b",
        "a b",
        "x " * 50,
    ]
    return [
        *rows,
        *enumerate(edge_cases),
        rows[0],
        rows[0],
        (None, "one two"),
        (None, "nameless"),
        (None, None),
        (5, "alone"),
    ]


def brute_force_dedup(rows):
    tokenized_docs = [tokenize_ascii(text) for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in tokenized_docs
    ]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    similar_pairs = (
        (a, b)
        for a, b in pairs
        if 175 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    )
    components = find_connected_components(range(len(rows)), similar_pairs)
    min_ids = [
        min_non_null_id(rows[member][0] for member in components[i])
        for i in range(len(rows))
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


@pytest.mark.parametrize(
    ("settings", "block"),
    [({}, 512), (LARGE_SCALE_CONF, 4)],
    ids=["as it is", "as if huge"],
)
def test_duplicate_groups_match_brute_force(spark, settings, block):
    rows = build_corpus()
    docs_df = add_colliding_columns(documents(spark, rows), "kept", "component_id")
    with configured(spark, settings):
        actual = find_near_duplicates(
            docs_df, MinHashParams(block_documents=block)
        ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)


def test_retains_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_random_words(random.Random(1), 50))
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, ""),
        (6, ""),
        (7, "other"),
    ]
    docs_df = add_colliding_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and colliding_columns_preserved(
        actual := deduplicated_df.collect()
    )
    assert sorted(row[:2] for row in actual) == [
        (2, text),
        (4, None),
        (5, ""),
        (6, ""),
        (7, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
