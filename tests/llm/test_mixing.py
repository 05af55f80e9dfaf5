"""Test source mixing against hand-computed targets, and check the invariants of pivotal rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from reelrank.llm.mixing import MixParams, mix_sources, pivotal_rounding, plan_mix
from reelrank.session import configured
from tests.llm.support import (
    documents,
    colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import LARGE_SCALE_CONF, collect_sorted_rows


def test_pivotal_rounding_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probabilities = [0.3, 0.0, 0.9, 0.5, 1.0, 0.25, 0.6]
    sizes = [40, 9, 7, 7, 5, 3, 1]
    outcomes = np.array(
        [
            pivotal_rounding(probabilities, sizes, rng.random(7).tolist())
            for _ in range(8000)
        ]
    )
    np.testing.assert_allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.02)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # In code-point order with nulls last, the weights are 5, 2, 1, 5, 2 and the budget is 1,500 words. "Z" is capped at
    # 40 and the source with no words at 0. Then null is capped at 360, leaving 1,100 to split between weights 2 and 1.
    sizes = {"Z": 20, "a": 400, "b": 400, "é": 0, None: 180}
    rows = [
        (None, "w\tw\nw\x0bw w w", source)
        for source, size in sizes.items()
        for _ in range(size // 5)
    ]
    rows += [(1, None, "é"), (2, " ", "é"), (3, "", "a")]
    plan = plan_mix(
        add_colliding_columns(documents(spark, rows, "source string"), "size", "target")
    ).collect()
    assert len(plan) == len(rows) and colliding_columns_preserved(plan)
    targets = {"Z": 40, "a": 2200 / 3, "b": 1100 / 3, "é": 0, None: 360}
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies <= 2
            and (row.size, row.doc_id) == (5, None)
            or row.size == row.copies == 0
        )
    for source, target in targets.items():
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            <= 2.5
        )


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (n, "w " * rng.randint(1, 60), rng.choice(["hot", "hot", "b", "c"]))
        for n in range(400)
    ]
    docs_df = documents(
        spark, [*rows, *[rows[0]] * 30, (400, "w " * 20_000, "long")], "source string"
    )
    params = MixParams(group_size=6)
    columns = ("source", "doc_id", "size", "source_size", "target", "copies")
    plan = collect_sorted_rows(plan_mix(docs_df, params), *columns)
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted_rows(plan_mix(docs_df.repartition(7), params), *columns)
            == plan
        )
    for source in ("hot", "b", "c", "long"):
        sizes, source_size, target, copies = np.array(
            [row[2:] for row in plan if row[0] == source]
        ).T
        assert (
            abs(sizes @ copies - target[0]) <= sizes.max() / 2
            and np.abs(copies - target / source_size).max() < 1
        )


def test_explicit_weights_resample_rows_and_preserve_columns(spark):
    rows = [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", None)]
    docs_df = add_colliding_columns(documents(spark, rows, "source string"), "size")
    mix_df = mix_sources(docs_df, MixParams({"x": 2, None: 1}, budget=1))
    assert mix_df.columns == docs_df.columns and colliding_columns_preserved(
        actual := mix_df.collect()
    )
    assert Counter(row.doc_id for row in actual) == {1: 2, 3: 1}


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, [], "source string")).collect() == []
