"""The five candidate sources and the candidate pool that merges their results.

A pool has one row per user-movie pair, with each source's score and rank (null if the source did not retrieve the
pair), a flag per source, and the source count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.cell_ranking import CandidateSource
from reelrank.operators.profiles import distinct_pairs
from reelrank.operators.sizing import SizedTable, estimate_size

# Names of the vector spaces used by the candidate sources.
FACTOR_SPACE = "cf_score"
GENRE_SPACE = "content_genre_score"
TAG_SPACE = "shared_tags"

COLLABORATIVE_SOURCE = CandidateSource("als", FACTOR_SPACE)
CONTENT_SOURCE = CandidateSource("content", GENRE_SPACE)
TAG_SOURCE = CandidateSource("tag", TAG_SPACE)
POPULAR_SOURCE = CandidateSource("popular", GENRE_SPACE, boost="item_popularity_score")
RECENT_SOURCE = CandidateSource("recent", GENRE_SPACE, boost="item_attention")
SOURCES = (
    COLLABORATIVE_SOURCE,
    CONTENT_SOURCE,
    TAG_SOURCE,
    POPULAR_SOURCE,
    RECENT_SOURCE,
)

SCORE_COLUMNS = [source.score for source in SOURCES]
RANK_COLUMNS = [source.rank for source in SOURCES]
FLAG_COLUMNS = [f"source_{source.name}_candidate" for source in SOURCES]

_SOURCE_COUNT_SQL = f"{' + '.join(FLAG_COLUMNS)} AS candidate_source_count"


def with_boosts(movie_features: DataFrame) -> DataFrame:
    """Add the recent source's boost, a genre affinity multiplier. The popular source's boost is already a feature."""
    return movie_features.selectExpr(
        "*", f"item_recent_score * (1 + item_popularity_log) AS {RECENT_SOURCE.boost}"
    )


def to_candidate_pool(candidates_df: DataFrame) -> DataFrame:
    """Convert the output of `retrieve_top_movies` to a candidate pool, adding columns for sources that were not run."""
    input_cols = candidates_df.columns
    score_exprs = [
        name if name in input_cols else f"double(NULL) AS {name}"
        for name in SCORE_COLUMNS
    ]
    rank_exprs = [
        name if name in input_cols else f"int(NULL) AS {name}" for name in RANK_COLUMNS
    ]
    other_cols = [
        name
        for name in input_cols
        if name not in (*USER_MOVIE_KEY, *SCORE_COLUMNS, *RANK_COLUMNS)
    ]
    flag_exprs = [
        f"int({rank} IS NOT NULL) AS {flag}"
        for rank, flag in zip(RANK_COLUMNS, FLAG_COLUMNS)
    ]
    return (
        candidates_df.selectExpr(
            *USER_MOVIE_KEY, *score_exprs, *rank_exprs, *other_cols
        )
        .selectExpr("*", *flag_exprs)
        .selectExpr("*", _SOURCE_COUNT_SQL)
    )


def unpivot_candidates(pool_df: DataFrame) -> DataFrame:
    """Unpivot a pool to one row per user-movie pair and source, with `source_name`, `score` and `source_rank`."""
    stack_args = ", ".join(
        f"'{source.name}', {source.score}, {source.rank}" for source in SOURCES
    )
    unpivoted_df = pool_df.selectExpr(
        *USER_MOVIE_KEY,
        f"stack({len(SOURCES)}, {stack_args}) AS (source_name, score, source_rank)",
    )
    return unpivoted_df.filter("source_rank IS NOT NULL")


def merge_sources(candidates_df: DataFrame) -> DataFrame:
    """Pivot stored candidates into a pool, keeping the best score and best rank among each source's duplicates."""

    def build_source_aggs(
        agg_func: str, value: str, default: str, aliases: list[str]
    ) -> list[str]:
        return [
            f"{agg_func}(if(source_name = '{source.name}', {value}, {default})) AS {alias}"
            for source, alias in zip(SOURCES, aliases)
        ]

    score_aggs = build_source_aggs("max", "score", "NULL", SCORE_COLUMNS)
    rank_aggs = build_source_aggs("min", "source_rank", "NULL", RANK_COLUMNS)
    flag_aggs = build_source_aggs("max", "1", "0", FLAG_COLUMNS)
    return (
        candidates_df.groupBy(*USER_MOVIE_KEY)
        .agg(*map(expr, score_aggs + rank_aggs + flag_aggs))
        .selectExpr("*", _SOURCE_COUNT_SQL)
    )


def exclude_seen(candidates: DataFrame | SizedTable, seen_df: DataFrame) -> DataFrame:
    """Drop user-movie pairs found in `seen_df`. Small inputs prefilter it with a semi-join to avoid shuffling it."""
    candidates_df = (
        candidates.frame if isinstance(candidates, SizedTable) else candidates
    )
    pairs = (
        candidates
        if isinstance(candidates, SizedTable)
        else estimate_size(candidates.select(USER_MOVIE_KEY))
    )
    if pairs.is_small:
        seen_df = seen_df.join(pairs.for_join, USER_MOVIE_KEY, "left_semi")
    return candidates_df.join(distinct_pairs(seen_df), USER_MOVIE_KEY, "left_anti")


def with_known_positives(pool_df: DataFrame, relevant_df: DataFrame) -> DataFrame:
    """Add the distinct `relevant_df` pairs that no source retrieved, so the ranker can train on all positives.

    Null or negative scores of relevant pairs are set to 0. Existing ranks and flags are unchanged.
    """
    return pool_df.join(
        relevant_df.withColumn("is_relevant", lit(True)), USER_MOVIE_KEY, "full"
    ).selectExpr(
        *USER_MOVIE_KEY,
        *(
            f"if(is_relevant, greatest({name}, 0d), {name}) AS {name}"
            for name in SCORE_COLUMNS
        ),
        *RANK_COLUMNS,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in [*FLAG_COLUMNS, "candidate_source_count"]
        ),
    )
