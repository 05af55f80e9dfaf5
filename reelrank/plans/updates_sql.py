"""DuckDB reference queries for the incremental and streaming tables after all input has been processed."""

from reelrank.plans.profiles_sql import MOVIE_TAG_WEIGHTS, USER_RATING_PROFILES
from reelrank.plans.serving_sql import SERVE_RECOMMENDATION_REQUESTS
from reelrank.plans.shared_sql import (
    CATALOG_CTE,
    CSV_FIELDS_CTE,
    LATER_RATINGS_CTE,
    VALID_RATINGS_CTE,
    parse_integer_sql,
)

MERGE_SEEN_PAIRS = f"""WITH {VALID_RATINGS_CTE}, {LATER_RATINGS_CTE}
SELECT user_id, movie_id, min(coalesce(delivery_no, 0)) AS first_delivery_no
FROM (FROM valid UNION ALL BY NAME FROM later) GROUP BY ALL"""

MERGE_MOVIE_STATISTICS = f"""WITH {VALID_RATINGS_CTE}, {LATER_RATINGS_CTE}
SELECT movie_id, count(*) AS item_interaction_count, avg(rating) AS item_avg_rating,
       avg((rating >= 4)::INT) AS item_positive_rate, max(ts) AS item_last_interaction_ts,
       ln(1 + item_interaction_count) * (0.5 + item_positive_rate) AS item_popularity_score
FROM (FROM valid UNION ALL BY NAME FROM later) GROUP BY movie_id"""

UPSERT_MOVIE_CATALOG = f"""WITH {CATALOG_CTE}, {CSV_FIELDS_CTE},
changes AS (
    SELECT {parse_integer_sql("field[1]")} AS movie_id, field[2] AS title, coalesce(field[3], '(no genres listed)') AS genres
    FROM csv_fields WHERE dataset = 'movies' AND movie_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
SELECT movie_id, coalesce(changes.title, titled.title) AS title, coalesce(changes.genres, titled.genres) AS genres,
       CASE WHEN titled.title IS NULL THEN 'inserted'
            WHEN changes.title <> titled.title OR changes.genres <> titled.genres THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM titled FULL JOIN changes USING (movie_id)"""

# Events that must appear exactly once in the cleaned stream. Deduplication may keep any of the listed ratings.
RATING_EVENTS = f"WITH {LATER_RATINGS_CTE} SELECT user_id, movie_id, ts, list(rating) AS ratings FROM later GROUP BY ALL"

STREAM_USER_PROFILES = USER_RATING_PROFILES

STREAM_DAILY_MOVIE_ACTIVITY = f"""WITH {LATER_RATINGS_CTE}
SELECT movie_id, make_timestamp(ts * 1000000)::DATE AS event_date, count(*) AS rating_count,
       avg(rating) AS avg_rating, avg((rating >= 4)::INT) AS positive_rate, max(ts) AS last_ts
FROM later GROUP BY ALL"""

STREAM_MOVIE_TAG_WEIGHTS = MOVIE_TAG_WEIGHTS

STREAM_RECOMMENDATION_HITS = f"""WITH {LATER_RATINGS_CTE}
SELECT rec_rank, count(*) AS listed_pairs, count(best) AS rated_pairs, count(*) FILTER (best >= 4) AS hit_pairs,
       hit_pairs / listed_pairs AS hit_rate
FROM published_recs
LEFT JOIN (SELECT user_id, movie_id, max(rating) AS best FROM later GROUP BY ALL) USING (user_id, movie_id)
GROUP BY rec_rank"""

STREAM_REQUEST_ANSWERS = f"""
SELECT request_id, user_id, status,
       coalesce(list(movie_id ORDER BY list_position) FILTER (status = 'ok'), []) AS movie_ids
FROM ({SERVE_RECOMMENDATION_REQUESTS}) GROUP BY ALL"""
