"""Column expressions for computing, comparing and discounting scores."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Compare computed scores to nine decimal places so that floating-point summation order cannot break ties.
SCORE_SCALE = 1e9

_TERMS_PER_SUM = 16


def score_sort_key(score_col: str) -> Column:
    """Return a sort key that treats scores differing only by floating-point error as equal."""
    return expr(f"rint(({score_col}) * {SCORE_SCALE}d)")


def dot_product(left: str, right: str, expected_length: int) -> Column:
    """Return the double-precision dot product of two arrays, or null if either is null.

    Arrays of `expected_length` use an unrolled sum, which benefits from Spark's code generation. Other
    lengths fall back to interpreted higher-order functions.
    """
    terms = [
        f"double(get({left}, {i})) * get({right}, {i})" for i in range(expected_length)
    ]
    partial_sums = [
        " + ".join(terms[i : i + _TERMS_PER_SUM])
        for i in range(0, expected_length, _TERMS_PER_SUM)
    ]
    unrolled_sql = " + ".join(f"({part})" for part in partial_sums)
    fallback_sql = f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0d, (total, x) -> total + x)"
    return expr(f"if(size({left}) = {expected_length}, {unrolled_sql}, {fallback_sql})")


def blend_content_score(tag_weight: float) -> Column:
    """Return the weighted average of genre affinity and tag similarity, treating a null score as 0."""
    genre_score = "coalesce(content_genre_score, 0d)"
    tag_score = "coalesce(content_tag_score, 0d)"
    return expr(f"(1 - {tag_weight}d) * {genre_score} + {tag_weight}d * {tag_score}")


def min_max_scale(value_col: str, min_col: str, max_col: str) -> Column:
    """Min-max scale a value to [0, 1]. If min equals max, return 1 for a positive value and 0 otherwise."""
    return expr(
        f"CASE WHEN {max_col} > {min_col} THEN ({value_col} - {min_col}) / ({max_col} - {min_col}) "
        f"WHEN {value_col} > 0 THEN 1d ELSE 0d END"
    )


def rank_discount(rank_col: str) -> Column:
    """Return the DCG discount for a 1-based rank."""
    return expr(f"1d / log2({rank_col} + 1)")


def ideal_dcg(relevant_count_col: str, k: int) -> Column:
    """Return the ideal DCG@k for binary relevance, or null if there are no relevant movies."""
    idcg_sql = f"aggregate(sequence(1, least({relevant_count_col}, {k})), 0d, (gain, r) -> gain + 1d / log2(r + 1))"
    return expr(f"if({relevant_count_col} > 0, {idcg_sql}, NULL)")
