"""Column expressions for validating, grading and aggregating star ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelrank.settings import (
    MAX_RATING,
    POSITIVE_RATING_THRESHOLD,
    MIN_RATING,
    RATING_STEP,
)


def is_valid_rating() -> Column:
    """Check that all four fields are non-null and the rating is in range. NaN counts as out of range."""
    return expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL "
        f"AND rating >= {MIN_RATING}d AND rating <= {MAX_RATING}d"
    )


def relevance_grade(
    rating_col: str, positive_threshold: float = POSITIVE_RATING_THRESHOLD
) -> Column:
    """Return graded relevance: 0 if null or below the threshold, 1 at the threshold, plus 1 per half star above it."""
    steps = f"int(floor(({rating_col} - {positive_threshold}d) / {RATING_STEP}d))"
    return expr(f"if({rating_col} >= {positive_threshold}d, {steps} + 1, 0)")


def like_ratio(positive_threshold: float = POSITIVE_RATING_THRESHOLD) -> Column:
    """Return an aggregate expression for the fraction of ratings at or above the threshold."""
    return expr(f"avg(if(rating >= {positive_threshold}d, 1d, 0d))")


def popularity_score(count_col: str, like_ratio_col: str) -> Column:
    """Return the log-scaled rating count, weighted from 0.5 (no positive ratings) to 1.5 (all positive)."""
    return expr(f"log1p({count_col}) * (0.5d + {like_ratio_col})")
