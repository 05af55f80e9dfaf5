"""DuckDB reference queries for the ranking jobs that do not train a model."""

from reelrank.plans.shared_sql import (
    CATALOG_CTE,
    LABELLED_PAIRS_CTE,
    MOVIE_FEATURES_CTE,
    CANDIDATE_POOL_CTE,
    RELEVANT_PAIRS_CTE,
    USER_PROFILE_COLUMNS,
    VALID_RATINGS_CTE,
    expand_per_source,
)


def _coalesce_to_zero_sql(columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns.split())


def _min_max_scale_sql(expr: str, window: str) -> str:
    min_expr = f"min({expr}) OVER {window}"
    max_expr = f"max({expr}) OVER {window}"
    return f"if({max_expr} = {min_expr}, ({expr} > 0)::DOUBLE, ({expr} - {min_expr}) / ({max_expr} - {min_expr}))"


RANKING_FEATURES = f"""WITH {CANDIDATE_POOL_CTE}, {VALID_RATINGS_CTE}, {MOVIE_FEATURES_CTE},
profiles AS (SELECT {USER_PROFILE_COLUMNS} FROM valid GROUP BY user_id)
SELECT user_id, movie_id,
       {_coalesce_to_zero_sql("cf_score explicit_als_score content_score content_genre_score content_tag_score")},
       {_coalesce_to_zero_sql(expand_per_source("@_candidate_score", " "))},
       {expand_per_source("coalesce(1 / @_candidate_rank, 0) AS @_candidate_rank_reciprocal")},
       greatest({expand_per_source("@_candidate_rank_reciprocal")}) AS best_candidate_rank_reciprocal,
       {expand_per_source("coalesce(@_candidate_score, 0)", " + ")} AS source_score_sum,
       {_coalesce_to_zero_sql("item_avg_rating item_positive_rate item_popularity_log item_popularity_score")},
       {_coalesce_to_zero_sql("item_recent_score item_novelty_score avg_rating user_positive_rate user_rating_stddev")},
       coalesce(cf_score * content_score, 0) AS cf_x_content,
       coalesce(cf_score * item_popularity_score, 0) AS cf_x_popularity,
       coalesce(content_score * item_popularity_score, 0) AS content_x_popularity,
       {expand_per_source("source_@_candidate")}, candidate_source_count,
       coalesce(len(matched_genres), 0)::INT AS matched_genre_count,
       {_coalesce_to_zero_sql("item_interaction_count num_ratings")}
FROM pool LEFT JOIN pair_scores USING (user_id, movie_id)
LEFT JOIN profiles USING (user_id) LEFT JOIN movie_features USING (movie_id)"""

RANKING_LABELS = f"""WITH {LABELLED_PAIRS_CTE}
SELECT user_id, movie_id, rating, label, (label > 0)::INT AS is_positive_label FROM labelled"""

_ELIGIBLE_USERS_CTE = f"""{LABELLED_PAIRS_CTE},
eligible AS (
    SELECT user_id, count(*) AS candidate_count, count(*) FILTER (label > 0) AS positive_count
    FROM labelled GROUP BY user_id HAVING candidate_count >= 2 AND positive_count >= 1)"""

RANKER_USER_HOLDOUT = f"""WITH {_ELIGIBLE_USERS_CTE}
SELECT user_id,
       if(user_id % 5 = 0 AND count(*) FILTER (user_id % 5 <> 0) OVER () >= 25
          AND count(*) FILTER (user_id % 5 = 0) OVER () >= 5, 'holdout', 'train') AS user_group,
       candidate_count, positive_count
FROM eligible"""

# The training sample, excluding random negatives because SQL cannot reproduce that sampling.
POSITIVES_AND_HARD_NEGATIVES = f"""WITH {_ELIGIBLE_USERS_CTE}, {VALID_RATINGS_CTE}, {MOVIE_FEATURES_CTE}
SELECT user_id, movie_id, label, if(label > 0, 'positive', 'hard') AS kept_as
FROM labelled SEMI JOIN eligible USING (user_id) LEFT JOIN movie_features USING (movie_id)
QUALIFY label > 0 OR row_number() OVER (PARTITION BY user_id, label > 0 ORDER BY round(
    0.45 * coalesce(cf_score, 0) + 0.3 * coalesce(content_score, 0) + 0.15 * coalesce(item_popularity_score, 0)
    + 0.1 * coalesce(item_recent_score, 0), 9) DESC, movie_id) <= 200"""

HYBRID_SCORES = f"""
SELECT *, 0.7 * als_score_norm + 0.3 * content_score_norm AS hybrid_score FROM (
    SELECT user_id, movie_id, {_min_max_scale_sql("coalesce(cf_score, 0)", "mine")} AS als_score_norm,
           {_min_max_scale_sql("coalesce(content_score, 0)", "mine")} AS content_score_norm
    FROM pair_scores WINDOW mine AS (PARTITION BY user_id))"""

TUNE_BLEND_WEIGHTS = f"""WITH {RELEVANT_PAIRS_CTE},
weights AS (
    SELECT w::DOUBLE AS als_weight, unnest([0, 0.1, 0.2, 0.3])::DOUBLE AS tag_weight
    FROM unnest([0.2, 0.35, 0.5, 0.65, 0.8, 0.9]) AS ws(w)),
parts AS (
    SELECT als_weight, tag_weight, user_id, movie_id, ideal, coalesce(cf_score, 0) AS cf,
           (1 - tag_weight) * coalesce(content_genre_score, 0) + tag_weight * coalesce(content_tag_score, 0) AS mixed
    FROM pair_scores JOIN wanted USING (user_id), weights),
blends AS (
    SELECT *, als_weight * {_min_max_scale_sql("cf", "mine")} + (1 - als_weight) * {_min_max_scale_sql("mixed", "mine")} AS blend
    FROM parts WINDOW mine AS (PARTITION BY als_weight, tag_weight, user_id)),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY als_weight, tag_weight, user_id ORDER BY round(blend, 9) DESC, movie_id) AS place
    FROM blends),
users AS (
    SELECT als_weight, tag_weight, sum(if(liked AND place <= 10, 1 / log2(place + 1) / ideal, 0)) AS ndcg
    FROM ranked LEFT JOIN (SELECT *, true AS liked FROM relevant) USING (user_id, movie_id)
    GROUP BY als_weight, tag_weight, user_id)
SELECT als_weight, tag_weight, coalesce(avg(ndcg), 0) AS ndcg_at_10
FROM weights LEFT JOIN users USING (als_weight, tag_weight) GROUP BY ALL"""

TOP_K_EXPLAINED = f"""WITH {CANDIDATE_POOL_CTE}, {CATALOG_CTE},
best AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY final_score DESC NULLS LAST, movie_id)::INT AS rec_rank
    FROM pair_scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rec_rank <= 10)
SELECT user_id, movie_id, rec_rank, final_score, title, genres,
       CASE WHEN len(matched_genres) > 0
                THEN 'Matched your preferred genres: ' || array_to_string(matched_genres[1:3], ', ')
            WHEN source_recent_candidate = 1 THEN 'Recently trending inside the genres you engage with the most.'
            WHEN source_popular_candidate = 1 THEN 'Popular among users with similar genre preferences.'
            ELSE 'Recommended from collaborative behavior similar to users with close tastes.' END AS explanation
FROM best LEFT JOIN pool USING (user_id, movie_id) LEFT JOIN titled USING (movie_id)"""
