"""Edge case tests for dashboard metrics, run history and serving."""

import json

import pytest
from reelrank.operators import reports, serving
from reelrank.plans import reports as report_jobs
from reelrank.plans import reports_sql
from reelrank.sources.tables import read_table
from tests.support import append_table_file, collect_sorted_rows, run_sql, table

# Synthetic test data, including deliberately malformed lines.
RUN_HISTORY_LINES = [
    '{"generated_at_utc": "later", "rmse": 0.9, "mae": 0.6}',
    '{"generated_at_utc": "earlier", "rmse": "0.7", "RMSE": 1e2, "note": "NaN", "mae": null, "run": {"rmse": 1}}',
    '{"rmse": 0.1',
    '{"rmse": 0.2} {"rmse": 0.3}',
    '{"rmse": 0.2}, {"rmse": 0.3}',
    '[{"rmse": 0.4}]',
    "null",
    "",
]


@pytest.fixture(scope="module")
def history(spark):
    return table(spark, "run_history", enumerate(RUN_HISTORY_LINES))


def scores(spark, *values):
    return table(spark, "final_score double", [(value,) for value in values])


def test_score_histogram_bins_include_upper_bound(spark):
    histogram_df = reports.score_histogram(
        scores(spark, 0.0, 1.0, 1.5, 4.0, None), bins=4
    )
    assert collect_sorted_rows(histogram_df) == [
        (1, 0, 1, 2),
        (2, 1, 2, 1),
        (3, 2, 3, 0),
        (4, 3, 4, 1),
    ]
    assert collect_sorted_rows(reports.score_histogram(scores(spark, -2.0, -2.0))) == [
        (1, -2, -2, 2)
    ]
    assert collect_sorted_rows(reports.score_histogram(scores(spark, None))) == []


@pytest.mark.parametrize("bins", [2, 31])
def test_score_histogram_rejects_out_of_range_bin_counts(spark, bins):
    with pytest.raises(ValueError, match="from 3 to 30"):
        reports.score_histogram(scores(spark, 1.0), bins)


def test_rating_histogram_uses_one_star_range_for_constant_ratings(spark):
    ratings_df = scores(spark, 3.0, 3.0).toDF("rating")
    assert collect_sorted_rows(reports.rating_histogram(ratings_df, bins=2)) == [
        (1, 2.5, 3, 0),
        (2, 3, 3.5, 2),
    ]


def test_score_quantiles_return_observed_values_near_expected_ranks(spark):
    scores_df = spark.range(1, 50_001).selectExpr("double(id) AS final_score")
    (_, count, median), (_, _, p90) = collect_sorted_rows(
        reports.score_quantiles(scores_df)
    )
    assert (
        count == 50_000
        and median.is_integer()
        and abs(median - 25_000) < 50
        and abs(p90 - 45_000) < 50
    )
    assert collect_sorted_rows(
        reports.score_quantiles(scores(spark, None)), "score_count", "value"
    ) == [(0, 0), (0, 0)]


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, small_data):
    validation_sql = f"""
        SELECT bool_and(coalesce(abs(approx_users - users) <= 0.03 * users
                                 AND abs(approx_movies - movies) <= 0.03 * movies, false))
        FROM found FULL JOIN ({reports_sql.EXACT_RECOMMENDATION_REACH}) USING (scope, genre, recommendation_rows)"""
    assert run_sql(
        small_data,
        validation_sql,
        found=report_jobs.approx_recommendation_reach(spark, small_data),
    )[0][0].as_py()


def test_reports_return_zeros_for_empty_tables(spark, tmp_path):
    for table_name in ("ratings", "movies", "published_recs"):
        append_table_file(tmp_path, table_name, [])
    assert (
        collect_sorted_rows(report_jobs.coverage_metrics(spark, str(tmp_path)), "value")
        == [(0,)] * 12
    )
    assert collect_sorted_rows(report_jobs.long_tail_share(spark, str(tmp_path))) == [
        (0, 0, 0, 0)
    ]
    assert collect_sorted_rows(
        report_jobs.approx_recommendation_reach(spark, str(tmp_path))
    ) == [("all", "", 0, 0, 0)]
    assert collect_sorted_rows(report_jobs.rating_histogram(spark, str(tmp_path))) == []


def test_user_lookup_pushes_filter_down_to_both_scans(spark, tiny_data):
    recs_df = read_table(spark, tiny_data, "published_recs")
    seen_df = read_table(spark, tiny_data, "ratings")
    plan = (
        serving.get_user_recommendations(recs_df, seen_df, 7, 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("EqualTo(user_id,7)") == 2
    with pytest.raises(ValueError, match="from 1 to 100"):
        serving.get_user_recommendations(recs_df, seen_df, 7, 101)
