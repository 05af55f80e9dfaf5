"""Merge deliveries into incremental tables. Merges are idempotent, so a resent delivery is applied only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reelrank.functions.ratings import popularity_score
from reelrank.functions.text import fill_missing_genres
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.candidates import exclude_seen
from reelrank.operators.sizing import measure
from reelrank.settings import POSITIVE_RATING_THRESHOLD
from reelrank.sources.increments import IncrementalTable
from reelrank.sources.scratch import checkpoint

SEEN_PAIRS_SCHEMA = "user_id bigint, movie_id bigint, first_delivery_no int"
MOVIE_TOTALS_SCHEMA = (
    "movie_id bigint, ratings bigint, stars double, likes bigint, last_ts bigint"
)


def _update_name(delivery_no: int) -> str:
    return f"delivery-{delivery_no}"


def _get_pending_deliveries(
    table: IncrementalTable, deliveries: DataFrame
) -> list[int]:
    delivery_nos = (
        row.delivery_no for row in deliveries.select("delivery_no").distinct().collect()
    )
    return sorted(
        delivery_no
        for delivery_no in delivery_nos
        if not table.has(_update_name(delivery_no))
    )


def merge_seen_pairs(table: IncrementalTable, deliveries: DataFrame) -> None:
    """Append the user-movie pairs of valid ratings that are not yet in the table, one update per delivery.

    The table is scanned once for all pending deliveries, and is not shuffled as long as they are small.
    """
    pending = _get_pending_deliveries(table, deliveries)
    if not pending:
        return
    ratings_by_pair = deliveries.filter(col("delivery_no").isin(pending)).groupBy(
        *USER_MOVIE_KEY
    )
    incoming_pairs = measure(
        ratings_by_pair.agg(F.min("delivery_no").alias("first_delivery_no"))
    )
    new_pairs = checkpoint(exclude_seen(incoming_pairs, table.read()))
    table.merge_all(
        {
            _update_name(delivery_no): new_pairs.filter(
                f"first_delivery_no = {delivery_no}"
            )
            for delivery_no in pending
        }
    )


def movie_totals(
    ratings: DataFrame,
    *extra_keys: str,
    positive_threshold: float = POSITIVE_RATING_THRESHOLD,
) -> DataFrame:
    """Aggregate valid ratings into per-movie totals that can be merged incrementally."""
    return ratings.groupBy("movie_id", *extra_keys).agg(
        expr("count(1) AS ratings"),
        expr("sum(rating) AS stars"),
        expr(f"count_if(rating >= {positive_threshold}d) AS likes"),
        expr("max(ts) AS last_ts"),
    )


def merge_movie_totals(table: IncrementalTable, deliveries: DataFrame) -> None:
    """Add each pending delivery of valid ratings to the table's `movie_totals`.

    Each delivery writes only the movies it affects, and the table is scanned once for all deliveries.
    """
    delivery_totals = checkpoint(movie_totals(deliveries, "delivery_no"))
    pending = _get_pending_deliveries(table, delivery_totals)
    if not pending:
        return
    combined = delivery_totals.filter(col("delivery_no").isin(pending)).unionByName(
        table.read(), allowMissingColumns=True
    )
    running_window = "OVER (PARTITION BY movie_id ORDER BY delivery_no NULLS FIRST)"
    running_sums = [
        f"sum({name}) {running_window} AS {name}"
        for name in ("ratings", "stars", "likes")
    ]
    totals = checkpoint(
        combined.selectExpr(
            "movie_id",
            "delivery_no",
            *running_sums,
            f"max(last_ts) {running_window} AS last_ts",
        )
    )
    table.merge_all(
        {
            _update_name(delivery_no): totals.filter(f"delivery_no = {delivery_no}")
            for delivery_no in pending
        }
    )


def movie_statistics(totals: DataFrame) -> DataFrame:
    """Convert `movie_totals` into the item features used by retrieval and ranking."""
    return totals.selectExpr(
        "movie_id",
        "ratings AS item_interaction_count",
        "stars / ratings AS item_avg_rating",
        "likes / ratings AS item_positive_rate",
        "last_ts AS item_last_interaction_ts",
    ).withColumn(
        "item_popularity_score",
        popularity_score("item_interaction_count", "item_positive_rate"),
    )


def upsert_catalog(table: IncrementalTable, lines: DataFrame) -> None:
    """Upsert parsed catalog lines. Each movie's last valid line overwrites both its title and its genres."""
    entry = struct("line_id", "title", fill_missing_genres("genres").alias("genres"))
    valid_lines = lines.filter("movie_id IS NOT NULL AND title IS NOT NULL")
    latest_lines = (
        valid_lines.groupBy("movie_id")
        .agg(F.max(entry).alias("last"))
        .select("movie_id", "last.*")
    )
    # Line numbers may restart with each batch of files, so a batch is identified by its content hash.
    changes = measure(
        latest_lines, content="hex(bit_xor(xxhash64(movie_id, line_id, title, genres)))"
    )
    if changes.rows:
        table.merge(f"files-{changes.totals['content']}", changes.frame)


def with_change_type(catalog: DataFrame, previous_catalog: DataFrame) -> DataFrame:
    """Add `change_type`: 'inserted', 'updated' or 'unchanged' relative to `previous_catalog`."""
    previous_values = previous_catalog.selectExpr(
        "movie_id", "struct(title, genres) AS was"
    )
    change_type_expr = "if(was IS NULL, 'inserted', if(was = struct(title, genres), 'unchanged', 'updated'))"
    return catalog.join(previous_values, "movie_id", "left").selectExpr(
        *catalog.columns, f"{change_type_expr} AS change_type"
    )
