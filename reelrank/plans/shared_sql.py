"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""


def _valid_ratings_sql(table: str) -> str:
    return f"""SELECT * FROM {table}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"""


VALID_RATINGS_CTE = f"valid AS ({_valid_ratings_sql('ratings')})"

LATER_RATINGS_CTE = f"later AS ({_valid_ratings_sql('later_ratings')})"

RELEVANT_PAIRS_CTE = f"""{LATER_RATINGS_CTE},
relevant AS (SELECT DISTINCT user_id, movie_id FROM later WHERE rating >= 4),
wanted AS (
    SELECT user_id, count(*) AS relevant_count,
           list_sum(list_transform(range(1, least(count(*), 10) + 1), lambda r: 1 / log2(r + 1))) AS ideal
    FROM relevant GROUP BY user_id)"""

LABELLED_PAIRS_CTE = f"""{LATER_RATINGS_CTE},
labelled AS (
    SELECT pair_scores.*, coalesce(best, 0) AS rating,
           CASE WHEN best >= 4 THEN floor((best - 4) / 0.5) + 1 ELSE 0 END::INT AS label
    FROM pair_scores
    LEFT JOIN (SELECT user_id, movie_id, max(rating) AS best FROM later GROUP BY ALL) USING (user_id, movie_id))"""

CLEANED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
quartiles AS (SELECT quantile_disc(rating, 0.25) AS q1, quantile_disc(rating, 0.75) AS q3 FROM valid),
inliers AS (
    SELECT * FROM valid
    WHERE rating BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles) AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)),
active AS (
    SELECT * FROM inliers
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 5),
cleaned AS (SELECT user_id, movie_id, ts, max(rating) AS rating FROM active GROUP BY ALL)"""

SPLIT_RATINGS_CTE = f"""{CLEANED_RATINGS_CTE},
split AS (
    SELECT *, CASE WHEN percent_rank() OVER history < 0.8::DOUBLE THEN 'train'
                   WHEN percent_rank() OVER history < 0.9::DOUBLE THEN 'val' ELSE 'test' END AS split
    FROM cleaned WINDOW history AS (PARTITION BY user_id ORDER BY ts))"""

CATALOG_CTE = """titled AS (
    SELECT DISTINCT movie_id, title, coalesce(nullif(genres, ''), '(no genres listed)') AS genres
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL),
listings AS (SELECT *, unnest(string_split(genres, '|')) AS genre FROM titled),
movie_genres AS (
    SELECT movie_id, genre, 1 / count(*) OVER (PARTITION BY movie_id) AS movie_genre_weight
    FROM (SELECT DISTINCT movie_id, genre FROM listings))"""

GENRE_PROFILES_CTE = f"""{VALID_RATINGS_CTE}, {CATALOG_CTE},
strengths AS (
    SELECT user_id, genre, count(*) AS genre_events, sum(greatest(rating - 2.5, 0)) AS total_genre_signal,
           avg(greatest(rating - 2.5, 0)) AS avg_genre_signal,
           total_genre_signal * ln(1 + genre_events) AS genre_strength
    FROM valid JOIN listings USING (movie_id) GROUP BY user_id, genre),
taste AS (
    SELECT *, coalesce(genre_strength / nullif(sum(genre_strength) OVER (PARTITION BY user_id), 0), 0) AS genre_weight
    FROM strengths)"""

# Requires the `valid` CTE from VALID_RATINGS_CTE.
MOVIE_FEATURES_CTE = """movie_features AS (
    SELECT movie_id, count(*) AS item_interaction_count, avg(rating) AS item_avg_rating,
           avg((rating >= 4)::INT) AS item_positive_rate,
           min(ts) AS item_first_interaction_ts, max(ts) AS item_last_interaction_ts,
           ln(1 + count(*)) AS item_popularity_log,
           ln(1 + count(*)) * (0.5 + avg((rating >= 4)::INT)) AS item_popularity_score,
           1 / ln(2 + count(*)) AS item_novelty_score,
           (max(max(ts)) OVER () - max(ts)) / 86400 AS item_recency_days,
           1 / (1 + (max(max(ts)) OVER () - max(ts)) / 86400) AS item_recent_score
    FROM valid GROUP BY movie_id)"""

# SELECT list for ratings grouped by user.
USER_PROFILE_COLUMNS = """user_id, avg(rating) AS avg_rating, count(*) AS num_ratings,
    avg((rating >= 4)::INT) AS user_positive_rate, stddev_pop(rating) AS user_rating_stddev,
    min(ts) AS first_rating_ts, max(ts) AS last_rating_ts"""

TAGS_CTE = """tags AS (
    SELECT user_id, movie_id, trim(lower(tag), ' ') AS tag, ts FROM movie_tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND trim(movie_tags.tag, ' ') <> '')"""


def _tag_weights(entity: str, min_count: int) -> str:
    return f"""{entity}_tag_weights AS (
    SELECT {entity}_id, tag, count(*) AS tag_count,
           ln(1 + count(*)) / sum(ln(1 + count(*))) OVER (PARTITION BY {entity}_id) AS {entity}_tag_weight
    FROM tags GROUP BY {entity}_id, tag HAVING count(*) >= {min_count})"""


TAG_WEIGHTS_CTE = f"{TAGS_CTE}, {_tag_weights('movie', 5)}, {_tag_weights('user', 2)}"

TFIDF_CTE = f"""{TAGS_CTE},
tokens AS (SELECT user_id, movie_id, unnest(regexp_extract_all(tag, '[A-Za-z0-9_]{{2,}}')) AS token FROM tags),
rarity AS (
    SELECT token, CASE WHEN count(DISTINCT movie_id) < 2 THEN 0
        ELSE ln(((SELECT count(DISTINCT movie_id) FROM tags) + 1) / (count(DISTINCT movie_id) + 1)) END AS idf
    FROM tokens GROUP BY token),
movie_words AS (
    SELECT movie_id, token, count(*) AS term_count, idf, count(*) * idf AS tfidf
    FROM tokens JOIN rarity USING (token) GROUP BY movie_id, token, idf),
user_words AS (
    SELECT user_id, token, count(*) AS term_count, count(*) * idf AS tfidf
    FROM tokens JOIN rarity USING (token) GROUP BY user_id, token, idf)"""

CANDIDATE_SOURCE_NAMES = ("als", "content", "tag", "popular", "recent")


def expand_per_source(template: str, separator: str = ", ") -> str:
    """Repeat `template` for each candidate source, replacing every `@` with the source name."""
    return separator.join(
        template.replace("@", source) for source in CANDIDATE_SOURCE_NAMES
    )


CANDIDATE_PAIRS_CTE = (
    "pairs AS (SELECT DISTINCT user_id, movie_id FROM candidate_lists)"
)

CANDIDATE_POOL_CTE = f"""pool AS (
    SELECT user_id, movie_id,
           {expand_per_source("max(score) FILTER (source_name = '@') AS @_candidate_score")},
           {expand_per_source("min(source_rank) FILTER (source_name = '@') AS @_candidate_rank")},
           {expand_per_source("bool_or(source_name = '@')::INT AS source_@_candidate")},
           count(DISTINCT source_name)::INT AS candidate_source_count
    FROM candidate_lists GROUP BY user_id, movie_id)"""

# Scores a user-movie pair. Requires the aliases `user_factors u` and `movie_factors m`.
DOT_PRODUCT_EXPR = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

RUN_METRICS_CTE = r"""records AS (
    SELECT line_id, entries, entries ->> 'generated_at_utc' AS generated_at_utc
    FROM (SELECT line_id, try_cast(line_text AS JSON) AS entries FROM run_history)
    WHERE json_type(entries) = 'OBJECT'),
run_metrics AS (
    SELECT line_id, metric, generated_at_utc, try_cast(text AS DOUBLE) AS value
    FROM (SELECT line_id, generated_at_utc, unnest(json_keys(entries)) AS metric,
                 unnest(json_extract_string(entries, '$.*')) AS text FROM records)
    WHERE metric <> 'generated_at_utc' AND regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')),
latest AS (SELECT metric, value FROM run_metrics WHERE line_id = (SELECT max(line_id) FROM records))"""

# Splits each raw CSV line into unquoted fields. Empty fields become null.
CSV_FIELDS_CTE = """csv_fields AS (
    SELECT line_id, dataset, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS field
    FROM csv_lines WHERE line_no > 1 AND line_text <> '')"""


def parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?\d+\s*') THEN try_cast({expr} AS BIGINT) END"
