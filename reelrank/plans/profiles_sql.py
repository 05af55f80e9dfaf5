"""DuckDB reference queries for the profile jobs."""

from reelrank.plans.shared_sql import (
    CATALOG_CTE,
    MOVIE_FEATURES_CTE,
    SPLIT_RATINGS_CTE,
    TAG_WEIGHTS_CTE,
    GENRE_PROFILES_CTE,
    TFIDF_CTE,
    USER_PROFILE_COLUMNS,
    VALID_RATINGS_CTE,
)

MOVIE_GENRE_LISTINGS = f"WITH {CATALOG_CTE} SELECT * FROM listings"

MOVIE_GENRE_WEIGHTS = f"WITH {CATALOG_CTE} SELECT * FROM movie_genres"

USER_GENRE_PROFILES = f"WITH {GENRE_PROFILES_CTE} SELECT * FROM taste"

USER_RATING_PROFILES = f"WITH {VALID_RATINGS_CTE} SELECT {USER_PROFILE_COLUMNS} FROM valid GROUP BY user_id"

MOVIE_RANKING_FEATURES = (
    f"WITH {VALID_RATINGS_CTE}, {MOVIE_FEATURES_CTE} SELECT * FROM movie_features"
)

IMPLICIT_FEEDBACK = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, floor((max(rating) - 4) / 0.5) + 1 AS preference
FROM valid GROUP BY user_id, movie_id HAVING max(rating) >= 4"""

MOVIE_TAG_WEIGHTS = f"WITH {TAG_WEIGHTS_CTE} SELECT * FROM movie_tag_weights"

USER_TAG_PROFILES = f"WITH {TAG_WEIGHTS_CTE} SELECT * FROM user_tag_weights"

MOVIE_TAG_TFIDF = f"WITH {TFIDF_CTE} SELECT * FROM movie_words"

USER_TAG_TFIDF = f"WITH {TFIDF_CTE} SELECT * FROM user_words"

PUBLISH_USER_ARTIFACTS = f"""WITH {SPLIT_RATINGS_CTE}
SELECT {USER_PROFILE_COLUMNS}, count(DISTINCT movie_id) AS seen_movies
FROM split WHERE split <> 'test' GROUP BY user_id"""
