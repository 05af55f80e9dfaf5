"""Column expressions for parsing and normalizing tags, genre lists and numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Catalog placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"

_WORD_PATTERN = "[a-z0-9_]{2,}"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_TRIM_PATTERN = r"(?U)^\s+|\s+$"


def normalize_tag(tag_col: str) -> Column:
    """Lowercase and trim a tag. The root collation makes the result independent of the JVM locale."""
    return expr(f"trim(cast(lower({tag_col} COLLATE UNICODE) AS string))")


def words(tag_col: str) -> Column:
    """Extract tokens of two or more ASCII letters, digits or underscores from a normalized tag."""
    return regexp_extract_all(tag_col, lit(_WORD_PATTERN), 0)


def fill_missing_genres(genres_col: str) -> Column:
    """Replace null or empty genres with `NO_GENRES`."""
    return expr(f"if({genres_col} <> '', {genres_col}, '{NO_GENRES}')")


def split_genres(genres_col: str) -> Column:
    """Split a pipe-delimited genre string, preserving whitespace and empty elements."""
    return split(genres_col, r"\|")


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def genre_labels(genres_col: str) -> Column:
    """Split genres into trimmed, non-empty labels for display in dashboards."""
    return array_remove(transform(split_genres(genres_col), stripped), "")


def whole_number(text: str) -> Column:
    """Parse a string column as a 64-bit integer, returning null for invalid values."""
    return when(col(text).rlike(_INTEGER_PATTERN), col(text).try_cast("bigint"))


def decimal_number(text: str) -> Column:
    """Parse a string column as a double, or null if invalid. Unlike a cast, this rejects 'NaN', 'Inf' and '4d'."""
    return when(col(text).rlike(_DECIMAL_PATTERN), col(text).try_cast("double"))
