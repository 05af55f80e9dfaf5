"""Tests that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from reelrank.operators import tags
from reelrank.operators.quantiles import exact_quantiles
from reelrank.operators.sizing import MeasuredTable, measure, estimate_or_measure_size
from reelrank.operators.skew import (
    HotKeys,
    lookup_join,
    rank_in_group,
    salted_join,
    top_per_group,
    with_group_totals,
)
from reelrank.operators.tags import TagModel
from reelrank.session import configured
from tests.support import LARGE_SCALE_CONF, assert_same_rows, table

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which key 0 holds half of the rows and `v` contains duplicates."""
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 999) AS k", "id * 7 % 5003 AS v"
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_keys_exceeding_balanced_partition_size_are_hot(spark, skewed):
    assert list(HotKeys.find(skewed, "k").slices) == [0]
    assert not HotKeys.find(spark.range(200_000).selectExpr("id % 8 AS k"), "k").slices
    assert not HotKeys.find(skewed.limit(0), "k").slices


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    left_df = table(
        spark,
        "k bigint, id bigint",
        [(k, i) for i, k in enumerate([1] * 40 + [None] * 30 + [3] * 9 + [2])],
    )
    right_df = table(
        spark,
        "k bigint, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")],
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            salted_join(left_df, right_df, "k", how), left_df.join(right_df, "k", how)
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        keys_df = spark.range(999).toDF("k")
        assert max_partition_fraction(skewed.join(keys_df, "k")) > 0.55
        assert max_partition_fraction(lookup_join(skewed, keys_df, "k")) < 0.45


def test_hot_key_detection_returns_all_keys_above_row_limit(spark):
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            len(HotKeys.find(spark.range(600).selectExpr("id % 100 AS k"), "k").slices)
            == 100
        )


def test_tag_scoring_spreads_hot_movie_across_partitions(spark, monkeypatch):
    users_df = spark.range(30_000).selectExpr(
        "id AS user_id", "explode(array('a', 'b')) AS term", "id / 1e5 AS weight"
    )
    movies_df = table(
        spark,
        "movie_id bigint, term string, weight double",
        [(1, "a", 0.5), (2, "b", 0.25)],
    )
    model = TagModel(measure(users_df), measure(movies_df))
    joined_dfs = []
    pairs_df = spark.range(30_000).selectExpr("id AS user_id", "1L AS movie_id")
    monkeypatch.setattr(
        tags,
        "lookup_join",
        lambda *args, **kwargs: joined_dfs.append(lookup_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        assert_same_rows(
            model.scores(pairs_df),
            pairs_df.selectExpr("*", "user_id / 2e5 AS content_tag_score"),
        )
        assert all(
            max_partition_fraction(movie_join_df) < 0.5
            for movie_join_df in joined_dfs[2:]
        )


def test_rank_in_group_is_exact_and_spreads_hot_key_across_partitions(spark, skewed):
    expected_df = skewed.selectExpr(
        "*",
        "rank() OVER (PARTITION BY k ORDER BY v) - 1L AS rows_before",
        "count(1) OVER (PARTITION BY k) group_rows",
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        ranked_df = rank_in_group(skewed, "k", "v")
        assert_same_rows(ranked_df, expected_df)
        assert max_partition_fraction(ranked_df.filter("rows_before >= 0")) < 0.45


def test_group_totals_handle_hot_null_and_regular_keys(spark, any_scale):
    df = table(
        spark,
        "k bigint, v bigint",
        [(k, i) for i, k in enumerate([1] * 20 + [None] * 10 + [2, 2, 3])],
    )
    expected_df = df.selectExpr("*", "sum(v) OVER (PARTITION BY k) AS total")
    assert_same_rows(with_group_totals(df, "k", total="sum(v)"), expected_df)


def test_top_per_group_matches_row_number_window(spark, skewed, any_scale):
    ranked_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY v DESC, id) AS place"
    )
    assert_same_rows(
        top_per_group(skewed, ["k"], [desc("v"), "id"], 8, "place"),
        ranked_df.filter("place <= 8"),
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark):
    lookup_df = spark.range(5_000).selectExpr(
        "id AS k", "array(repeat('x', 100), 'y') AS names"
    )
    assert estimate_or_measure_size(lookup_df).is_small and not isinstance(
        estimate_or_measure_size(lookup_df), MeasuredTable
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert estimate_or_measure_size(lookup_df).size > 500_000
        assert (
            "BroadcastHashJoin"
            not in lookup_join(lookup_df, lookup_df, "k")
            ._jdf.queryExecution()
            .toString()
        )
        assert estimate_or_measure_size(lookup_df.filter("k < 10")).is_small


def test_measure_handles_empty_dataframe(spark):
    measured = measure(table(spark, "ratings", []), newest="max(ts)")
    assert (measured.rows, measured.size, measured.totals) == (0, 0, {"newest": None})


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    values = sorted([0.5, 5.0, *(3 + i * 1e-7 for i in range(98))])
    df = table(spark, "x double", [(value,) for value in values])
    assert exact_quantiles(df, "x", [0.01, 0.25, 0.755, 1], 0.5, 5) == [
        values[i] for i in (0, 24, 75, 99)
    ]
    assert exact_quantiles(df.limit(0), "x", [0.5], 0.5, 5) == []
