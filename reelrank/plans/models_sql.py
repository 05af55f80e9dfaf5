"""DuckDB reference queries for the jobs that use the saved factor model."""

from reelrank.plans.shared_sql import (
    DOT_PRODUCT_EXPR,
    LATER_RATINGS_CTE,
    CANDIDATE_PAIRS_CTE,
)

PREDICT_RATINGS_SAVED_MODEL = f"""WITH {LATER_RATINGS_CTE}
SELECT user_id, movie_id, ts, rating, {DOT_PRODUCT_EXPR} AS prediction
FROM later JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)"""

SCORE_CANDIDATES_SAVED_MODEL = f"""WITH {CANDIDATE_PAIRS_CTE}
SELECT user_id, movie_id, coalesce({DOT_PRODUCT_EXPR}, 0) AS als_score
FROM pairs LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)"""


def brute_force_top_k_sql(k: int) -> str:
    return f"""SELECT user_id, movie_id, {DOT_PRODUCT_EXPR} AS als_score,
       row_number() OVER (PARTITION BY user_id ORDER BY round(als_score, 9) DESC, movie_id)::INT AS rec_rank
FROM user_factors u, movie_factors m QUALIFY rec_rank <= {k}"""


RECOMMEND_ALL_USERS = brute_force_top_k_sql(10)

RECOMMEND_REQUESTED_USERS = f"""
SELECT * FROM ({RECOMMEND_ALL_USERS}) WHERE user_id IN (SELECT user_id FROM lookup_requests)"""
