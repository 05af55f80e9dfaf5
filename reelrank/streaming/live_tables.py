"""Tables maintained incrementally from streams.

Each function processes all available input, stores its table and checkpoint in `folder`, and returns the table.
Calling it again with the same folder resumes from the checkpoint. There are no watermarks: late data is never
dropped, and results do not depend on arrival order or batch sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.operators import USER_MOVIE_KEY, profiles
from reelrank.operators.cleaning import clean_tags, filter_valid_ratings
from reelrank.operators.serving import resolve_requests, build_serving_lists
from reelrank.operators.sizing import measure
from reelrank.operators.skew import lookup_join
from reelrank.operators.tags import (
    MIN_MOVIE_TAG_COUNT,
    add_log_normalized_weights,
    count_frequent_tags,
)
from reelrank.settings import POSITIVE_RATING_THRESHOLD
from reelrank.sources import files
from reelrank.sources.increments import IncrementalTable
from reelrank.sources.scratch import checkpoint
from reelrank.streaming.running import process_available_batches, deduplicate_stream


def _open_incremental_table(
    stream_df: DataFrame,
    folder: str,
    key: Sequence[str] = (),
    schema: str | None = None,
) -> IncrementalTable:
    """Open the incremental table in `folder`. `schema` defaults to the stream's schema."""
    schema = schema or ", ".join(f"{name} {dtype}" for name, dtype in stream_df.dtypes)
    return IncrementalTable(
        stream_df.sparkSession, files.join(folder, "table"), schema, key
    )


def _upsert_stream(
    changes_df: DataFrame, folder: str, key: Sequence[str] = ()
) -> DataFrame:
    """Upsert a stream into the table in `folder`. Each micro-batch writes only its new or changed rows."""
    table = _open_incremental_table(changes_df, folder, key)
    return process_available_batches(changes_df, table, folder, table.merge)


def deduplicate_ratings(ratings_df: DataFrame, folder: str) -> DataFrame:
    """Maintain a table of valid ratings, deduplicated by user, movie and timestamp."""
    valid_df = filter_valid_ratings(ratings_df).select(*USER_MOVIE_KEY, "ts", "rating")
    return _upsert_stream(deduplicate_stream(valid_df, [*USER_MOVIE_KEY, "ts"]), folder)


def user_profiles(ratings_df: DataFrame, folder: str) -> DataFrame:
    """Maintain each user's rating profile."""
    return _upsert_stream(
        profiles.user_profiles(filter_valid_ratings(ratings_df)), folder, ["user_id"]
    )


def daily_movie_activity(ratings_df: DataFrame, folder: str) -> DataFrame:
    """Maintain daily rating metrics for each movie."""
    return _upsert_stream(
        profiles.daily_movie_activity(filter_valid_ratings(ratings_df)),
        folder,
        ["movie_id", "event_date"],
    )


def movie_tag_weights(
    tags_df: DataFrame, folder: str, min_count: int = MIN_MOVIE_TAG_COUNT
) -> DataFrame:
    """Maintain the weights of each movie's frequent tags. Each micro-batch renormalizes only the affected movies."""
    key = ["movie_id", "tag"]
    table = _open_incremental_table(
        tags_df,
        folder,
        key,
        "movie_id bigint, tag string, tag_count bigint, movie_tag_weight double",
    )

    def upsert_weights(batch_name: str, counts_df: DataFrame) -> None:
        if not table.is_new:
            changed_df = checkpoint(counts_df)
            existing_df = lookup_join(
                table.read(),
                changed_df.select("movie_id").distinct(),
                "movie_id",
                "left_semi",
            )
            combined_df = existing_df.select(changed_df.columns).union(changed_df)
            counts_df = combined_df.groupBy(*key).agg(
                expr("max(tag_count) AS tag_count")
            )
        table.merge(
            batch_name,
            add_log_normalized_weights(counts_df, "movie_id", "movie_tag_weight"),
        )

    return process_available_batches(
        count_frequent_tags(clean_tags(tags_df), "movie_id", min_count),
        table,
        folder,
        upsert_weights,
    )


def recommendation_hits(
    ratings_df: DataFrame,
    recs_df: DataFrame,
    folder: str,
    positive_threshold: float = POSITIVE_RATING_THRESHOLD,
) -> DataFrame:
    """Maintain per-rank counts of the recommended user-movie pairs that were rated and that were liked.

    A pair is counted as rated in the micro-batch with its first rating, and as a hit in the one with its first like.
    """
    count_cols = ["listed_pairs", "rated_pairs", "hit_pairs"]
    schema = "rec_rank int, listed_pairs bigint, rated_pairs bigint, hit_pairs bigint, hit_rate double"
    table = _open_incremental_table(ratings_df, folder, schema=schema)
    is_like_sql = f"explode(if(rating >= {positive_threshold}d, array(false, true), array(false))) AS is_like"
    events_df = deduplicate_stream(
        filter_valid_ratings(ratings_df).selectExpr(*USER_MOVIE_KEY, is_like_sql),
        [*USER_MOVIE_KEY, "is_like"],
    )
    increments_df = events_df.selectExpr(
        *USER_MOVIE_KEY,
        "bigint(NOT is_like) AS rated_pairs",
        "bigint(is_like) AS hit_pairs",
    )

    def write_totals(update_name: str, df: DataFrame) -> None:
        totals_df = df.groupBy("rec_rank").agg(
            *(expr(f"sum({col_name}) AS {col_name}") for col_name in count_cols)
        )
        table.replace(
            update_name,
            totals_df.selectExpr("*", "hit_pairs / listed_pairs AS hit_rate"),
        )

    def update_totals(batch_name: str, batch_df: DataFrame) -> None:
        matched_df = recs_df.select(*USER_MOVIE_KEY, "rec_rank").join(
            measure(batch_df).for_join, USER_MOVIE_KEY
        )
        write_totals(
            batch_name, table.read().unionByName(matched_df, allowMissingColumns=True)
        )

    write_totals(
        "start",
        recs_df.selectExpr(
            "rec_rank", "1L AS listed_pairs", "0L AS rated_pairs", "0L AS hit_pairs"
        ),
    )
    return process_available_batches(increments_df, table, folder, update_totals)


def request_answers(
    requests_df: DataFrame, recs_df: DataFrame, seen_df: DataFrame, folder: str
) -> DataFrame:
    """Maintain one response per request, containing the recommended movie IDs."""
    serving_lists = measure(build_serving_lists(recs_df, seen_df, ["movie_id"]))
    table = _open_incremental_table(
        requests_df,
        folder,
        schema="request_id bigint, user_id bigint, status string, movie_ids array<bigint>",
    )

    def write_responses(batch_name: str, batch_df: DataFrame) -> None:
        batch_lists = serving_lists
        if not serving_lists.is_small:
            # Semi-join to the requested users first, to avoid shuffling every serving list for each batch.
            batch_df = checkpoint(batch_df)
            batch_lists = measure(
                serving_lists.frame.join(
                    measure(batch_df.select("user_id").distinct()).for_join,
                    "user_id",
                    "semi",
                )
            )
        table.merge(
            batch_name,
            resolve_requests(batch_df, batch_lists).selectExpr(
                "*", "coalesce(entries.movie_id, array()) AS movie_ids"
            ),
        )

    unique_requests_df = deduplicate_stream(
        requests_df.select("request_id", "user_id", "top_k"), ["request_id"]
    )
    return process_available_batches(unique_requests_df, table, folder, write_responses)
