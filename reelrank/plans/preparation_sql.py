"""DuckDB reference queries for the preparation jobs."""

from reelrank.plans.shared_sql import (
    CATALOG_CTE,
    CLEANED_RATINGS_CTE,
    SPLIT_RATINGS_CTE,
    TAGS_CTE,
    VALID_RATINGS_CTE,
)

INPUT_TABLE_SIZES = """
SELECT 'ratings' AS dataset, count(*) AS row_count, 4 AS column_count FROM ratings
UNION ALL SELECT 'movies', count(*), 3 FROM movies
UNION ALL SELECT 'movie_tags', count(*), 4 FROM movie_tags"""

CLEAN_MOVIES = f"WITH {CATALOG_CTE} SELECT * FROM titled"

CLEAN_TAGS = f"WITH {TAGS_CTE} SELECT * FROM tags"

CLEAN_RATINGS = f"WITH {CLEANED_RATINGS_CTE} SELECT * FROM cleaned"

RATING_OUTLIER_BOUNDS = f"""WITH {CLEANED_RATINGS_CTE}
SELECT (SELECT count(*) FROM valid) AS valid_rows, q1, q3,
       greatest(0.5, q1 - 1.5 * (q3 - q1)) AS lower_bound, least(5, q3 + 1.5 * (q3 - q1)) AS upper_bound,
       (SELECT count(*) FROM inliers) AS kept_rows
FROM quartiles"""

STABLE_ACTIVITY_FILTER = f"""WITH RECURSIVE {VALID_RATINGS_CTE},
passes AS (
    SELECT user_id, movie_id, false AS settled FROM valid
    UNION ALL
    SELECT user_id, movie_id, settled FROM (
        SELECT user_id, movie_id, stays, bool_and(stays) OVER () AS settled FROM (
            SELECT user_id, movie_id,
                   count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 5 AS stays
            FROM passes WHERE NOT settled))
    WHERE stays)
SELECT 'user' AS side, user_id AS entity_id, count(*) AS rating_count FROM passes WHERE settled GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*) FROM passes WHERE settled GROUP BY movie_id"""

PREPARE_TRAINING_SPLITS = f"""WITH {SPLIT_RATINGS_CTE}
SELECT user_id, movie_id, ts, rating, split, to_timestamp(ts) AS event_ts,
       year(moment)::INT AS event_year, month(moment)::INT AS event_month,
       (dayofweek(moment) + 1)::INT AS event_day_of_week, hour(moment)::INT AS event_hour
FROM (SELECT *, make_timestamp(ts * 1000000) AS moment FROM split)"""

SPLIT_LEAKAGE_AUDIT = f"""WITH {SPLIT_RATINGS_CTE}
SELECT user_id, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'val') AS val_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       max(ts) FILTER (split = 'train') AS train_last_ts, min(ts) FILTER (split = 'val') AS val_first_ts,
       max(ts) FILTER (split = 'val') AS val_last_ts, min(ts) FILTER (split = 'test') AS test_first_ts,
       coalesce(train_last_ts > val_first_ts OR val_last_ts > test_first_ts, false) AS leaked
FROM split GROUP BY user_id"""

TAGS_IN_TRAINING_WINDOW = f"""WITH {SPLIT_RATINGS_CTE}, {TAGS_CTE}
SELECT * FROM tags
WHERE ts <= (SELECT max(s.ts) FROM split s WHERE s.user_id = tags.user_id AND s.split = 'train')"""

PREPARATION_SUMMARY = f"""WITH {SPLIT_RATINGS_CTE}, {CATALOG_CTE}, {TAGS_CTE}
SELECT 'active_users' AS metric, count(DISTINCT user_id) AS value FROM cleaned
UNION ALL SELECT 'active_movies', count(DISTINCT movie_id) FROM cleaned
UNION ALL SELECT 'clean_ratings_rows', count(*) FROM cleaned
UNION ALL SELECT 'train_rows', count(*) FROM split WHERE split = 'train'
UNION ALL SELECT 'val_rows', count(*) FROM split WHERE split = 'val'
UNION ALL SELECT 'test_rows', count(*) FROM split WHERE split = 'test'
UNION ALL SELECT 'clean_movies_rows', count(*) FROM titled
UNION ALL SELECT 'clean_tags_rows', count(*) FROM tags"""
