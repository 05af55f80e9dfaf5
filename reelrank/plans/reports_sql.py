"""DuckDB reference queries for the reporting jobs."""

from reelrank.plans.shared_sql import (
    CATALOG_CTE,
    CLEANED_RATINGS_CTE,
    RUN_METRICS_CTE,
    VALID_RATINGS_CTE,
)

_TRIMMED_GENRE_EXPR = r"regexp_replace(genre, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"

_EXPLODED_GENRES_CTE = f"""pieces AS (SELECT *, unnest(string_split(genres, '|')) AS genre FROM published_recs),
labels AS (SELECT * REPLACE ({_TRIMMED_GENRE_EXPR} AS genre) FROM pieces WHERE {_TRIMMED_GENRE_EXPR} <> '')"""


def _first(query: str, order_by: str, n: int) -> str:
    position_expr = f"row_number() OVER (ORDER BY {order_by})::INT AS list_position"
    return f"SELECT *, {position_expr} FROM ({query}) QUALIFY list_position <= {n}"


def _unpivot_metrics_sql(single_row_query: str) -> str:
    return f"SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM ({single_row_query})) UNPIVOT (value FOR metric IN (COLUMNS(*)))"


# Requires a single-row `span` CTE with columns `lowest`, `highest` and `bins`.
_BINS_CTE = """bins AS (
    SELECT i::INT AS bin_no, lowest + (highest - lowest) * (i - 1) / bins AS bin_start,
           if(i = bins, highest, lowest + (highest - lowest) * i / bins) AS bin_end
    FROM (SELECT *, unnest(range(1, bins + 1)) AS i FROM span WHERE lowest IS NOT NULL))"""

RECOMMENDATION_TOTALS = """
SELECT count(*) AS recommendation_rows, count(DISTINCT user_id) AS users_covered,
       count(DISTINCT movie_id) AS movies_recommended
FROM published_recs"""

_COVERAGE_QUERY = f"""
SELECT *, coalesce(users_covered / nullif(active_users, 0), 0) AS user_coverage_ratio,
       coalesce(movies_recommended / nullif(active_movies, 0), 0) AS catalog_coverage_ratio,
       coalesce(recommendation_rows / nullif(users_covered, 0), 0) AS avg_recommendations_per_user
FROM (SELECT *, (SELECT count(DISTINCT user_id) FROM cleaned) AS active_users,
             (SELECT count(*) FROM titled) AS active_movies,
             (SELECT count(DISTINCT genre) FROM pieces WHERE trim(genre, ' ') <> '') AS genres_covered,
             (SELECT coalesce(avg(final_score), 0) FROM published_recs) AS avg_final_score,
             (SELECT coalesce(avg(als_score), 0) FROM published_recs) AS avg_als_score,
             (SELECT coalesce(avg(content_score), 0) FROM published_recs) AS avg_content_score
      FROM ({RECOMMENDATION_TOTALS}))"""

COVERAGE_METRICS = f"WITH {CLEANED_RATINGS_CTE}, {CATALOG_CTE}, {_EXPLODED_GENRES_CTE} {_unpivot_metrics_sql(_COVERAGE_QUERY)}"

LONG_TAIL_SHARE = f"""WITH {VALID_RATINGS_CTE},
popularity AS (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id),
middle AS (SELECT coalesce(quantile_disc(n, 0.5), 0) FROM popularity),
marked AS (SELECT coalesce(n, 0) <= (FROM middle) AS in_tail FROM published_recs LEFT JOIN popularity USING (movie_id))
SELECT (FROM middle) AS popularity_median_interactions, count(*) AS recommendation_rows,
       count(*) FILTER (in_tail) AS long_tail_rows, coalesce(avg(in_tail::INT), 0) AS long_tail_recommendation_share
FROM marked"""

# The exact counts that `approx_recommendation_reach` estimates.
EXACT_RECOMMENDATION_REACH = f"""WITH {_EXPLODED_GENRES_CTE}
SELECT scope, genre, count(*) AS recommendation_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies
FROM (SELECT DISTINCT 'genre' AS scope, genre, user_id, movie_id FROM labels
      UNION ALL SELECT 'all', '', user_id, movie_id FROM published_recs)
GROUP BY ALL"""

GENRE_EXPOSURE = _first(
    f"""WITH {_EXPLODED_GENRES_CTE}
    SELECT genre, count(*) AS recommendation_count, avg(final_score) AS avg_final_score,
           count(*) / sum(count(*)) OVER () AS share
    FROM labels GROUP BY genre""",
    "recommendation_count DESC, avg_final_score DESC NULLS LAST, genre",
    10,
)

_TOP_MOVIES_QUERY = _first(
    """SELECT movie_id, title, genres, count(*) AS exposure_count, avg(final_score) AS avg_final_score,
              avg(rec_rank) AS avg_rank
       FROM published_recs GROUP BY ALL""",
    "exposure_count DESC, avg_final_score DESC NULLS LAST, avg_rank, movie_id, title, genres",
    20,
)

MOVIE_EXPOSURE = (
    f"SELECT list_position, * EXCLUDE (list_position) FROM ({_TOP_MOVIES_QUERY})"
)

_TOP_COMBINATIONS_QUERY = _first(
    "SELECT genres, count(*) AS recommendation_count FROM published_recs GROUP BY genres",
    "recommendation_count DESC, genres NULLS LAST",
    10,
)

TOP_GENRE_COMBINATIONS = f"SELECT list_position, genres, recommendation_count FROM ({_TOP_COMBINATIONS_QUERY})"

TOP_SCORED_RECOMMENDATIONS = _first(
    "SELECT user_id, movie_id, title, rec_rank, final_score FROM published_recs WHERE final_score IS NOT NULL",
    "final_score DESC, user_id, movie_id",
    50,
)

FINAL_SCORE_HISTOGRAM = f"""WITH
span AS (
    SELECT min(final_score) AS lowest, max(final_score) AS highest, if(lowest = highest, 1, 10) AS bins
    FROM published_recs),
{_BINS_CTE}
SELECT bins.*, count(final_score) AS score_count
FROM bins LEFT JOIN published_recs ON (final_score > bin_start OR bin_no = 1) AND final_score <= bin_end
GROUP BY ALL"""

RATING_HISTOGRAM = f"""WITH {CLEANED_RATINGS_CTE},
span AS (
    SELECT min(rating) - if(min(rating) = max(rating), 0.5, 0) AS lowest,
           max(rating) + if(min(rating) = max(rating), 0.5, 0) AS highest, 10 AS bins
    FROM cleaned),
{_BINS_CTE}
SELECT bins.*, count(rating) AS rating_count
FROM bins LEFT JOIN cleaned ON rating >= bin_start AND (rating < bin_end OR bin_no = 10)
GROUP BY ALL"""

CATALOG_TOP_GENRES = _first(
    f"WITH {CATALOG_CTE} SELECT genre, count(*) AS movie_count FROM listings WHERE {_TRIMMED_GENRE_EXPR} <> '' GROUP BY genre",
    "movie_count DESC, genre",
    10,
)

LATEST_RUN_METRICS = f"WITH {RUN_METRICS_CTE} SELECT * FROM latest"

METRIC_HISTORY = f"""WITH {RUN_METRICS_CTE}
SELECT metric, line_id, row_number() OVER (PARTITION BY metric ORDER BY line_id)::INT AS point_no,
       generated_at_utc, value
FROM (FROM run_metrics QUALIFY row_number() OVER (PARTITION BY metric ORDER BY line_id DESC) <= 100)"""

RECENT_RUN_METRIC_ROWS = f"""WITH {RUN_METRICS_CTE}
SELECT * FROM run_metrics WHERE line_id IN (SELECT line_id FROM records ORDER BY line_id DESC LIMIT 20)"""

DASHBOARD_SUMMARY = f"""WITH {RUN_METRICS_CTE}, totals AS ({_unpivot_metrics_sql(RECOMMENDATION_TOTALS)})
SELECT *, (SELECT generated_at_utc FROM records ORDER BY line_id DESC LIMIT 1) AS latest_run_at
FROM (FROM latest UNION ALL FROM totals ANTI JOIN latest USING (metric))"""

_NEW_RUN_QUERY = f"""
SELECT *, (SELECT coalesce(avg(final_score), 0) FROM published_recs) AS avg_final_score
FROM ({RECOMMENDATION_TOTALS})"""

APPEND_RUN_HISTORY = f"""WITH {RUN_METRICS_CTE}, new_run AS ({_unpivot_metrics_sql(_NEW_RUN_QUERY)})
SELECT *, 1 + (SELECT count(*) FROM run_metrics WHERE run_metrics.metric = new_run.metric) AS history_points
FROM new_run"""
