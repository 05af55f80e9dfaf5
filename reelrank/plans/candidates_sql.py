"""DuckDB reference queries for the candidate generation jobs, scoring all possible pairs by brute force."""

from reelrank.plans.models_sql import brute_force_top_k_sql
from reelrank.plans.preparation_sql import TAGS_IN_TRAINING_WINDOW
from reelrank.plans.shared_sql import (
    MOVIE_FEATURES_CTE,
    CANDIDATE_POOL_CTE,
    RELEVANT_PAIRS_CTE,
    CANDIDATE_SOURCE_NAMES,
    SPLIT_RATINGS_CTE,
    TAG_WEIGHTS_CTE,
    GENRE_PROFILES_CTE,
    VALID_RATINGS_CTE,
    expand_per_source,
)


def _top_k_unseen_sql(score_col: str, rank_col: str, k: int, *extra_cols: str) -> str:
    """Build a query for each user's top `k` movies in `scored` by `score`, excluding pairs in `valid`."""
    rank_expr = f"row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS {rank_col}"
    return f"""SELECT {", ".join(["user_id", "movie_id", f"score AS {score_col}", rank_expr, *extra_cols])}
FROM scored ANTI JOIN valid USING (user_id, movie_id) QUALIFY {rank_col} <= {k}"""


def _collaborative_candidates_sql(k: int) -> str:
    return f"""WITH {VALID_RATINGS_CTE}, scored AS (SELECT *, als_score AS score FROM ({brute_force_top_k_sql(3 * k)}))
{_top_k_unseen_sql("als_score", "als_candidate_rank", k)}"""


def _genre_candidates_sql(k: int) -> str:
    return f"""WITH {GENRE_PROFILES_CTE},
scored AS (
    SELECT user_id, movie_id, sum(genre_weight * movie_genre_weight) AS score, list(genre) AS matched
    FROM taste JOIN movie_genres USING (genre) WHERE genre_strength > 0 GROUP BY ALL)
{_top_k_unseen_sql("content_score", "content_rank", k, "list_sort(matched) AS matched_genres")}"""


def _tag_candidates_sql(k: int) -> str:
    return f"""WITH {VALID_RATINGS_CTE}, {TAG_WEIGHTS_CTE},
scored AS (
    SELECT user_id, movie_id, sum(user_tag_weight * movie_tag_weight) AS score
    FROM user_tag_weights JOIN movie_tag_weights USING (tag) GROUP BY ALL)
{_top_k_unseen_sql("content_tag_score", "tag_rank", k)}"""


def _boosted_candidates_sql(source: str, k: int) -> str:
    boost_expr = (
        "item_popularity_score"
        if source == "popular"
        else "(1 + item_popularity_log) / (1 + item_recency_days)"
    )
    return f"""WITH {GENRE_PROFILES_CTE}, {MOVIE_FEATURES_CTE},
affinities AS (
    SELECT user_id, movie_id, sum(genre_weight * movie_genre_weight) AS affinity
    FROM taste JOIN movie_genres USING (genre) WHERE genre_strength > 0 GROUP BY ALL),
scored AS (SELECT user_id, movie_id, affinity * {boost_expr} AS score FROM affinities JOIN movie_features USING (movie_id))
{_top_k_unseen_sql(f"{source}_candidate_score", f"{source}_rank", k)}"""


def _candidate_lists_sql(k: int, *source_names: str) -> str:
    """Build a query that unions the given sources' candidates using the `candidate_lists` schema."""
    source_queries = {
        "als": _collaborative_candidates_sql(k),
        "content": _genre_candidates_sql(k),
        "tag": _tag_candidates_sql(k),
        "popular": _boosted_candidates_sql("popular", k),
        "recent": _boosted_candidates_sql("recent", k),
    }
    columns = "user_id, movie_id, score, source_rank"
    selects = (
        f"SELECT {columns}, '{name}' AS source_name FROM ({source_queries[name]}) AS t({columns})"
        for name in source_names
    )
    return " UNION ALL ".join(selects)


COLLABORATIVE_CANDIDATES = _collaborative_candidates_sql(400)

GENRE_CANDIDATES = _genre_candidates_sql(50)

TAG_CANDIDATES = _tag_candidates_sql(50)

POPULAR_CANDIDATES = _boosted_candidates_sql("popular", 100)

RECENT_CANDIDATES = _boosted_candidates_sql("recent", 100)

MULTI_SOURCE_CANDIDATES = f"WITH candidate_lists AS ({_candidate_lists_sql(150, *CANDIDATE_SOURCE_NAMES)}), {CANDIDATE_POOL_CTE} SELECT * FROM pool"

BACKTEST_CANDIDATE_SOURCES = f"""WITH
parts AS MATERIALIZED (WITH {SPLIT_RATINGS_CTE} FROM split),
known_tags AS MATERIALIZED ({TAGS_IN_TRAINING_WINDOW}),
later_ratings AS (FROM parts WHERE split = 'val'), {RELEVANT_PAIRS_CTE},
proposed AS (
    WITH ratings AS (FROM parts WHERE split = 'train'), movie_tags AS (FROM known_tags) {_candidate_lists_sql(150, *CANDIDATE_SOURCE_NAMES[1:])}),
judged AS (
    SELECT source_name, user_id, count(liked) AS found, count(liked) FILTER (source_rank <= 10) AS hits,
           sum(liked / log2(source_rank + 1)) FILTER (source_rank <= 10) AS gain
    FROM proposed SEMI JOIN later USING (user_id)
    LEFT JOIN (SELECT *, 1 AS liked FROM relevant) USING (user_id, movie_id) GROUP BY ALL)
SELECT source_name, count(user_id) AS listed_users, (SELECT count(*) FROM wanted) AS relevant_users,
       coalesce(avg(hits / 10), 0) AS precision_at_10,
       coalesce(sum(hits / relevant_count) / (SELECT count(*) FROM wanted), 0) AS recall_at_10,
       coalesce(sum(gain / ideal) / (SELECT count(*) FROM wanted), 0) AS ndcg_at_10,
       coalesce(sum(found / relevant_count) / (SELECT count(*) FROM wanted), 0) AS candidate_recall
FROM unnest({list(CANDIDATE_SOURCE_NAMES[1:])}) AS sources(source_name)
LEFT JOIN judged USING (source_name) LEFT JOIN wanted USING (user_id) GROUP BY source_name"""

MERGE_CANDIDATE_SOURCES = f"WITH {CANDIDATE_POOL_CTE} SELECT * FROM pool ANTI JOIN ratings USING (user_id, movie_id)"

ADD_KNOWN_POSITIVES = f"""WITH {CANDIDATE_POOL_CTE}, {RELEVANT_PAIRS_CTE}
SELECT user_id, movie_id,
       {expand_per_source("if(liked AND coalesce(@_candidate_score, -1) < 0, 0, @_candidate_score) AS @_candidate_score")},
       {expand_per_source("@_candidate_rank")},
       {expand_per_source("coalesce(source_@_candidate, 0) AS source_@_candidate")},
       coalesce(candidate_source_count, 0) AS candidate_source_count
FROM pool FULL JOIN (SELECT *, true AS liked FROM relevant) USING (user_id, movie_id)"""
