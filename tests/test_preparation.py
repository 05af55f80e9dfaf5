"""Tests for data cleaning and splitting. All dirty rows are synthetic."""

import math

import pytest
from reelrank.functions.dates import calendar_fields
from reelrank.operators import cleaning
from reelrank.operators.profiles import seen_pairs
from reelrank.session import configured
from reelrank.settings import ActivityMinimums, SplitRatios
from tests.support import LARGE_ID, collect_sorted_rows, table

PERMISSIVE_THRESHOLDS = ActivityMinimums(1, 1)


def test_clean_movies_deduplicates_and_drops_null_ids_and_titles(spark):
    movies = [
        (1, "A", None),
        (1, "A", None),
        (2, "", ""),
        (3, None, "Spy"),
        (None, "D", "Spy"),
        (4, " É ", " "),
    ]
    assert collect_sorted_rows(
        cleaning.clean_movies(table(spark, "movies", movies))
    ) == [
        (1, "A", "(no genres listed)"),
        (2, "", "(no genres listed)"),
        (4, " É ", " "),
    ]


def test_clean_tags_lowercases_and_trims_only_spaces(spark):
    raw_tags = ["  Film  NOIR ", "\tTab ", "ÉPIQUE", "ÉPIQUE", "   ", "", None]
    cleaned_df = cleaning.clean_tags(
        table(
            spark,
            "movie_tags",
            [(1, 2, tag, 3) for tag in raw_tags] + [(1, 2, "x", None)],
        )
    )
    assert collect_sorted_rows(cleaned_df, "tag") == [
        ("\ttab ",),
        ("film  noir",),
        ("épique",),
        ("épique",),
    ]
    assert collect_sorted_rows(cleaning.clean_tags(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_clean_ratings_drops_invalid_rows_and_outliers(spark):
    valid_rows = [
        (1, movie, rating, 0)
        for movie, rating in enumerate([4.0] * 5 + [4.5] * 5 + [3.25])
    ]
    rejected_rows = [
        (1, 20, 3.0, 0),
        (1, 21, math.nan, 0),
        (1, 22, 5.5, 0),
        (None, 23, 4.0, 0),
        (1, 24, 4.0, None),
    ]
    cleaned_df = cleaning.clean_ratings(
        table(spark, "ratings", valid_rows + rejected_rows), PERMISSIVE_THRESHOLDS
    )
    assert (
        collect_sorted_rows(cleaned_df, "user_id", "movie_id", "rating", "ts")
        == valid_rows
    )


def test_clean_ratings_filters_activity_once_before_deduplicating_to_highest_rating(
    spark, any_scale
):
    duplicate_rows = [(LARGE_ID, 1, 3.0, 7)] * 5 + [(LARGE_ID, 1, 4.0, 7)] * 5
    rows_with_rare_movie = [(2, 1, 4.0, 1), (2, 2, 3.0, 2), (2, 3, 3.0, 3)]
    inactive_user_rows = [(3, 2, 4.0, 1)]
    ratings_df = table(
        spark, "ratings", duplicate_rows + rows_with_rare_movie + inactive_user_rows
    )
    cleaned_df = cleaning.clean_ratings(
        ratings_df, ActivityMinimums(per_user=3, per_movie=2)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (2, 1, 1, 4.0),
        (2, 2, 2, 3.0),
        (LARGE_ID, 1, 7, 4.0),
    ]


def test_k_core_iteratively_prunes_entire_chain(spark):
    core = [(user, movie, 3.0, 0) for user in (100, 101) for movie in (0, 50)]
    chain = [(user, movie, 3.0, 0) for user in range(3) for movie in (user, user + 1)]
    thresholds = ActivityMinimums(2, 2)
    assert collect_sorted_rows(
        cleaning.compute_k_core(table(spark, "ratings", core + chain), thresholds)
    ) == [
        ("movie", 0, 2),
        ("movie", 50, 2),
        ("user", 100, 2),
        ("user", 101, 2),
    ]
    assert (
        collect_sorted_rows(
            cleaning.compute_k_core(table(spark, "ratings", chain[:2]), thresholds)
        )
        == []
    )


@pytest.mark.parametrize("shares", [(0.8, 0.1, 0.2), (1.1, -0.1, 0.0)])
def test_invalid_split_ratios_are_rejected(shares):
    with pytest.raises(ValueError, match="sum to 1"):
        SplitRatios(*shares)


def test_calendar_fields_use_utc_regardless_of_session_time_zone(spark):
    timestamps_df = table(spark, "ts bigint", [(-1,), (0,), (1_704_067_199,), (2**62,)])
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        rows = collect_sorted_rows(
            timestamps_df.withColumns(calendar_fields("ts")).drop("event_ts")
        )
    assert [row[1:] for row in rows] == [
        (1969, 12, 4, 23),
        (1970, 1, 5, 0),
        (2023, 12, 1, 23),
        (None,) * 4,
    ]


def test_clean_by_user_bounds_partition_size(spark):
    ratings_df = spark.range(2_400_000).selectExpr(
        "id % 9000 user_id", "id % 7 movie_id", "4d rating", "id ts"
    )
    partition_counts_df = (
        cleaning.clean_by_user(ratings_df)
        .rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    max_partition_rows, total_rows = partition_counts_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_partition_rows <= 500_000 and total_rows == 2_400_000


def test_seen_pairs_bounds_partition_size(spark):
    ratings_df = spark.range(2_500_000).selectExpr(
        "id % 2400000 div 100 AS user_id", "id % 100 AS movie_id"
    )
    partition_counts_df = (
        seen_pairs(ratings_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    max_partition_rows, total_rows = partition_counts_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_partition_rows <= 500_000 and total_rows == 2_400_000
