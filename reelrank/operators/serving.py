"""Serve user requests from the published recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from reelrank.operators.candidates import exclude_seen
from reelrank.operators.sizing import SizedTable
from reelrank.operators.skew import lookup_join, top_per_group
from reelrank.settings import require_at_least, require_between

DEFAULT_LIMIT = 10
MAX_LIMIT = 100
DISPLAY_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "rec_rank",
    "als_score",
    "content_score",
    "final_score",
    "explanation",
)

_SORT_COLUMNS = ["rec_rank", "movie_id"]


def build_serving_lists(
    recs: DataFrame, seen: DataFrame, columns: Sequence[str] = DISPLAY_COLUMNS
) -> DataFrame:
    """Collect up to `MAX_LIMIT` unseen recommendations per user into an `entries` array, in rank order."""
    unseen = exclude_seen(recs, seen)
    top_recs = top_per_group(
        unseen, ["user_id"], _SORT_COLUMNS, MAX_LIMIT, "list_position"
    )
    entries = sort_array(collect_list(struct("list_position", *columns)))
    return top_recs.groupBy("user_id").agg(entries.alias("entries"))


def resolve_requests(
    requests: DataFrame, serving_lists: DataFrame | SizedTable
) -> DataFrame:
    """Return the `status` and `entries` for each deduplicated request. `entries` is null unless the status is 'ok'."""
    top_k_sql = f"coalesce(top_k, {DEFAULT_LIMIT})"
    is_valid_sql = f"coalesce(user_id >= 1, false) AND {top_k_sql} >= 1 AND {top_k_sql} <= {MAX_LIMIT}"
    return lookup_join(requests, serving_lists, "user_id", "left").selectExpr(
        "request_id",
        "user_id",
        f"CASE WHEN NOT ({is_valid_sql}) THEN 'invalid' WHEN entries IS NULL THEN 'not_found' ELSE 'ok' END AS status",
        f"if({is_valid_sql}, slice(entries, 1, {top_k_sql}), NULL) AS entries",
    )


def build_response_rows(
    requests: DataFrame, recs: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return one row per request and recommended movie. A request with no results gets one row at `list_position` 0."""
    distinct_requests = requests.select("request_id", "user_id", "top_k").distinct()
    responses = resolve_requests(
        distinct_requests, build_serving_lists(recs, seen)
    ).selectExpr("*", "inline_outer(entries)")
    return responses.selectExpr(
        "request_id",
        "coalesce(list_position, 0) AS list_position",
        "user_id",
        "status",
        *DISPLAY_COLUMNS,
    )


def get_user_recommendations(
    recs: DataFrame, seen: DataFrame, user_id: int, k: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return a user's top `k` unseen recommendations. The user filter is pushed down to both scans."""
    require_at_least("user_id", user_id, 1)
    require_between("k", k, 1, MAX_LIMIT)
    user_filter = col("user_id") == user_id
    unseen = recs.filter(user_filter).join(
        seen.filter(user_filter).select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return unseen.orderBy(*_SORT_COLUMNS).limit(k).select(*DISPLAY_COLUMNS)
