"""DuckDB reference queries for the evaluation jobs."""

from reelrank.plans.shared_sql import (
    DOT_PRODUCT_EXPR,
    LABELLED_PAIRS_CTE,
    LATER_RATINGS_CTE,
    RELEVANT_PAIRS_CTE,
)

_FINAL_SCORE_RANK_EXPR = "row_number() OVER (PARTITION BY user_id ORDER BY final_score DESC NULLS LAST, movie_id)"


def _per_user_metrics_sql(recs_relation: str) -> str:
    return f"""WITH {RELEVANT_PAIRS_CTE},
listed AS (
    SELECT user_id, count(liked) AS hits, sum(liked / log2(rec_rank + 1)) AS gain
    FROM {recs_relation} LEFT JOIN (SELECT *, 1 AS liked FROM relevant) USING (user_id, movie_id)
    WHERE rec_rank <= 10 GROUP BY user_id)
SELECT user_id, coalesce(wanted.relevant_count, 0) AS relevant_count, coalesce(hits, 0) AS hit_count,
       hits / 10 AS precision_at_10, coalesce(hits, 0) / wanted.relevant_count AS recall_at_10,
       coalesce(gain, 0) / ideal AS ndcg_at_10
FROM listed FULL JOIN wanted USING (user_id)"""


_MEAN_METRIC_COLUMNS = """coalesce(avg(precision_at_10), 0) AS precision_at_10, coalesce(avg(recall_at_10), 0) AS recall_at_10,
       coalesce(avg(ndcg_at_10), 0) AS ndcg_at_10"""

RATING_ERROR_METRICS = f"""WITH {LATER_RATINGS_CTE},
errors AS (
    SELECT rating - {DOT_PRODUCT_EXPR} AS miss
    FROM later LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))
SELECT count(miss) AS scored_rows, count(*) FILTER (miss IS NULL) AS unscored_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors"""

RANKING_QUALITY_AT_K = f"""
SELECT count(precision_at_10) AS listed_users, count(*) FILTER (relevant_count > 0) AS relevant_users, {_MEAN_METRIC_COLUMNS}
FROM ({_per_user_metrics_sql("published_recs")})"""

RANKING_QUALITY_PER_USER = _per_user_metrics_sql(
    f"(SELECT *, {_FINAL_SCORE_RANK_EXPR} AS rec_rank FROM pair_scores)"
)

GRADED_RANKING_METRICS = f"""WITH {LABELLED_PAIRS_CTE},
ranked AS (
    SELECT user_id, label, {_FINAL_SCORE_RANK_EXPR} AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY label DESC) AS best_place
    FROM labelled),
users AS (
    SELECT count(*) FILTER (place <= 10) / 10 AS precision_at_10,
           count(*) FILTER (place <= 10) / count(*) AS recall_at_10,
           sum(if(place <= 10, label / log2(place + 1), 0))
               / sum(if(best_place <= 10, label / log2(best_place + 1), 0)) AS ndcg_at_10
    FROM ranked WHERE label > 0 GROUP BY user_id)
SELECT count(*) AS evaluated_users, {_MEAN_METRIC_COLUMNS} FROM users"""

CANDIDATE_RECALL = f"""WITH {RELEVANT_PAIRS_CTE},
offered AS (
    SELECT source_name, user_id, movie_id FROM candidate_lists
    UNION SELECT 'all', user_id, movie_id FROM candidate_lists UNION SELECT 'all', NULL, NULL),
shares AS (SELECT user_id, movie_id, 1 / relevant_count AS part FROM relevant JOIN wanted USING (user_id)),
pooled AS (SELECT * FROM wanted SEMI JOIN candidate_lists USING (user_id))
SELECT source_name, count(user_id) AS candidate_pairs, count(part) AS hit_pairs,
       coalesce(sum(part) / (SELECT count(*) FROM wanted), 0) AS candidate_recall,
       coalesce(sum(part) / (SELECT count(*) FROM pooled), 0) AS pooled_user_recall
FROM offered LEFT JOIN shares USING (user_id, movie_id) GROUP BY source_name"""
