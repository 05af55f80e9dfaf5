"""DuckDB reference queries for the serving and export jobs."""

from reelrank.plans.shared_sql import RUN_METRICS_CTE

SERVE_RECOMMENDATION_REQUESTS = """WITH
requests AS (
    SELECT DISTINCT request_id, user_id, coalesce(top_k, 10) AS k,
           coalesce(user_id >= 1 AND k BETWEEN 1 AND 100, false) AS is_valid
    FROM lookup_requests),
unseen AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rec_rank, movie_id)::INT AS place
    FROM published_recs ANTI JOIN ratings USING (user_id, movie_id))
SELECT request_id, coalesce(place, 0) AS list_position, requests.user_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN place IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       movie_id, title, genres, rec_rank, als_score, content_score, final_score, explanation
FROM requests LEFT JOIN unseen ON unseen.user_id = requests.user_id AND place <= if(is_valid, k, 0)"""

EXPORT_ARTIFACTS_TO_DATABASE = f"""WITH {RUN_METRICS_CTE}
SELECT 'movie_recommendations' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM published_recs
UNION ALL SELECT 'recommender_metrics', count(*), NULL FROM latest
UNION ALL SELECT 'user_seen_items', count(*), count(DISTINCT user_id)
FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""

READ_LISTS_FROM_DATABASE = """
SELECT user_id, count(*) AS rec_count, first(movie_id ORDER BY rec_rank, movie_id) AS top_movie_id,
       first(title ORDER BY rec_rank, movie_id) AS top_title, avg(final_score) AS avg_final_score
FROM published_recs GROUP BY user_id"""
