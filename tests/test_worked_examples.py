"""Test profile, candidate, feature and report formulas against hand-calculated results on a small dataset."""

from math import log, log2

import pytest

from reelrank.plans import profiles, reports
from tests.support import append_table_file, collect_sorted_rows

SECONDS_PER_DAY = 86_400

# User 1's ratings produce preference signals of 2 and 1 for Spy, and 1 for War.
SPY_TAG_WEIGHT = 3 * log(3) / (3 * log(3) + log(2))
WAR_TAG_WEIGHT = 1 - SPY_TAG_WEIGHT


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    append_table_file(
        data_dir,
        "movies",
        [
            (10, "A", "Spy"),
            (11, "B", "Spy|War"),
            (12, "C", "War"),
            (13, "D", "Spy|Noir"),
        ],
    )
    other_user_ratings = [
        (2, 12, 5.0, SECONDS_PER_DAY),
        (3, 12, 2.0, 2 * SECONDS_PER_DAY),
        (3, 13, 2.5, 5 * SECONDS_PER_DAY),
    ]
    append_table_file(
        data_dir, "ratings", [(1, 10, 4.5, 0), (1, 11, 3.5, 0), *other_user_ratings]
    )
    append_table_file(data_dir, "later_ratings", [(1, 12, 4.0, 6 * SECONDS_PER_DAY, 1)])
    append_table_file(
        data_dir,
        "candidate_lists",
        [(1, 12, "als", 0.5, 4), (1, 12, "als", 0.25, 2), (1, 12, "popular", 3.0, 5)],
    )
    scores = [
        (1, 12, 0.8, 3.9, 0.25, 0.2, 0.6, 0.0, ["War"]),
        (1, 13, 0.4, 3.0, 0.2, 0.3, 0.0, 0.0, ["Spy"]),
    ]
    append_table_file(data_dir, "pair_scores", scores)
    recommendations = [
        (1, 10, "A", "Spy", 1, 4.0),
        (1, 11, "B", "Spy| War", 2, 1.0),
        (2, 11, "B", "Spy| War", 1, None),
    ]
    append_table_file(
        data_dir,
        "published_recs",
        [(*row[:5], *[0.0] * 5, row[5]) for row in recommendations],
    )
    return str(data_dir)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_genre_profiles(spark, folder):
    assert collect_sorted_rows(
        profiles.user_genre_profiles(spark, folder).filter("user_id != 2")
    ) == approx_rows(
        (1, "Spy", 2, 3.0, 1.5, 3 * log(3), SPY_TAG_WEIGHT),
        (1, "War", 1, 1.0, 1.0, log(2), WAR_TAG_WEIGHT),
        *((3, genre, 1, 0, 0, 0, 0) for genre in ("Noir", "Spy", "War")),
    )


def test_exposure_and_score_quantiles(spark, folder):
    assert collect_sorted_rows(reports.genre_exposure(spark, folder)) == [
        ("Spy", 3, 2.5, 0.6, 1),
        ("War", 2, 1.0, 0.4, 2),
    ]
    assert collect_sorted_rows(reports.movie_exposure(spark, folder)) == [
        (1, 11, "B", "Spy| War", 2, 1.0, 1.5),
        (2, 10, "A", "Spy", 1, 4.0, 1.0),
    ]
    assert collect_sorted_rows(reports.score_quantiles(spark, folder)) == [
        ("p50_final_score", 2, 1.0),
        ("p90_final_score", 2, 4.0),
    ]
