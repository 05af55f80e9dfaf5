"""DuckDB reference queries for the content scoring jobs."""

from reelrank.plans.shared_sql import (
    CANDIDATE_PAIRS_CTE,
    TAG_WEIGHTS_CTE,
    GENRE_PROFILES_CTE,
    TFIDF_CTE,
)

GENRE_PAIR_SCORES = f"""WITH {CANDIDATE_PAIRS_CTE}, {GENRE_PROFILES_CTE}
SELECT user_id, movie_id, coalesce(sum(genre_weight * movie_genre_weight), 0) AS content_genre_score,
       coalesce(list_sort(list(genre) FILTER (genre_strength > 0)), []) AS matched_genres
FROM pairs LEFT JOIN movie_genres USING (movie_id) LEFT JOIN taste USING (user_id, genre)
GROUP BY user_id, movie_id"""

TAG_COSINE_SCORES = f"""WITH {CANDIDATE_PAIRS_CTE}, {TFIDF_CTE},
u AS (SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY user_id)) AS norm FROM user_words),
m AS (SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY movie_id)) AS norm FROM movie_words)
SELECT user_id, movie_id, coalesce(sum(u.tfidf * m.tfidf / nullif(u.norm * m.norm, 0)), 0) AS content_tag_score
FROM pairs LEFT JOIN u USING (user_id) LEFT JOIN m USING (movie_id, token)
GROUP BY user_id, movie_id"""

TAG_PROFILE_SCORES = f"""WITH {CANDIDATE_PAIRS_CTE}, {TAG_WEIGHTS_CTE}
SELECT user_id, movie_id, coalesce(sum(user_tag_weight * movie_tag_weight), 0) AS content_tag_score
FROM pairs LEFT JOIN user_tag_weights USING (user_id) LEFT JOIN movie_tag_weights USING (movie_id, tag)
GROUP BY user_id, movie_id"""

BLENDED_CONTENT_SCORES = f"""
SELECT user_id, movie_id, content_genre_score, content_tag_score,
       0.7 * content_genre_score + 0.3 * content_tag_score AS content_score
FROM ({GENRE_PAIR_SCORES}) JOIN ({TAG_COSINE_SCORES}) USING (user_id, movie_id)"""

CONTENT_SCORES_WITHOUT_TAGS = f"""
SELECT user_id, movie_id, content_genre_score, 0::DOUBLE AS content_tag_score,
       0.7 * content_genre_score AS content_score
FROM ({GENRE_PAIR_SCORES})"""
