"""Hybrid scoring without a trained ranker, using a weighted mean of scores min-max scaled per user."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reelrank.functions.scores import (
    score_sort_key,
    blend_content_score,
    rank_discount,
    ideal_dcg,
    min_max_scale,
)
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.sizing import SizedTable, measure, estimate_or_measure_size
from reelrank.operators.skew import lookup_join, top_per_group, with_group_totals
from reelrank.sources.tables import create_local_df

# Default weights for the grid search.
ALS_WEIGHTS = (0.2, 0.35, 0.5, 0.65, 0.8, 0.9)
TAG_WEIGHTS = (0.0, 0.1, 0.2, 0.3)


def min_max_scale_per_user(
    rows: DataFrame,
    columns: Sequence[str],
    skew_from: DataFrame | None = None,
    sorted_rows: int | None = None,
) -> DataFrame:
    """Min-max scale `columns` to [0, 1] within each user. The columns must not contain nulls."""
    min_max_aggs = {
        f"{agg}_{name}": f"{agg}({name})" for name in columns for agg in ("min", "max")
    }
    scaled_cols = {
        name: min_max_scale(name, f"min_{name}", f"max_{name}") for name in columns
    }
    return (
        with_group_totals(rows, "user_id", skew_from, sorted_rows, **min_max_aggs)
        .withColumns(scaled_cols)
        .select(rows.columns)
    )


def compute_hybrid_scores(
    scores_df: DataFrame, als_weight: float = 0.7, content_weight: float = 0.3
) -> DataFrame:
    """Blend `cf_score` and `content_score` into `hybrid_score`, treating null scores as 0."""
    filled_df = scores_df.selectExpr(
        *USER_MOVIE_KEY,
        "coalesce(cf_score, 0d) AS als_score_norm",
        "coalesce(content_score, 0d) AS content_score_norm",
    )
    hybrid_score = expr(
        f"{als_weight}d * als_score_norm + {content_weight}d * content_score_norm"
    )
    return min_max_scale_per_user(
        filled_df, ["als_score_norm", "content_score_norm"]
    ).withColumn("hybrid_score", hybrid_score)


def grid_search_weights(
    scores_df: DataFrame,
    relevant_df: DataFrame,
    k: int,
    als_weights: Sequence[float] = ALS_WEIGHTS,
    tag_weights: Sequence[float] = TAG_WEIGHTS,
) -> DataFrame:
    """Compute mean `ndcg` at `k` for each (`als_weight`, `tag_weight`) pair over scored users with relevant movies.

    All combinations are ranked in a single pass. Users with no relevant candidate are not ranked, since they
    score 0 for any weights.
    """
    positives = estimate_or_measure_size(relevant_df)
    components_df = scores_df.selectExpr(
        *USER_MOVIE_KEY,
        "coalesce(cf_score, 0d) AS cf_score",
        "content_genre_score",
        "content_tag_score",
    )
    labelled_df = components_df.join(
        positives.for_join.withColumn("hit", lit(True)), USER_MOVIE_KEY, "left"
    )
    user_stats = measure(
        labelled_df.groupBy("user_id")
        .agg(count("hit").alias("hits"), expr("count(1) AS pairs"))
        .join(positives.frame.groupBy("user_id").count(), "user_id")
        .select("user_id", "hits", "pairs", ideal_dcg("count", k).alias("ideal")),
        winnable="coalesce(sum(if(hits > 0, pairs, 0)), 0)",
    )
    content_cols = {
        f"content_{i}": blend_content_score(weight)
        for i, weight in enumerate(tag_weights)
    }
    users_with_hits = SizedTable(
        user_stats.frame.filter("hits > 0").drop("hits", "pairs"), user_stats.size
    )
    eligible_df = lookup_join(
        labelled_df, users_with_hits, "user_id", skew_from=scores_df
    ).withColumns(content_cols)
    blend_structs = ", ".join(
        f"named_struct('als_weight', {w}d, 'tag_weight', {t}d, 'blend', {w}d * cf_score + (1 - {w}d) * {content_col})"
        for w, (t, content_col) in product(als_weights, zip(tag_weights, content_cols))
    )
    num_blended_rows = (
        user_stats.totals["winnable"] * len(als_weights) * len(tag_weights)
    )
    blended_df = min_max_scale_per_user(
        eligible_df, ["cf_score", *content_cols], scores_df, num_blended_rows
    ).selectExpr(*USER_MOVIE_KEY, "hit", "ideal", f"inline(array({blend_structs}))")
    weight_cols = ["als_weight", "tag_weight"]
    top_k_df = top_per_group(
        blended_df,
        ["user_id", *weight_cols],
        [score_sort_key("blend").desc(), "movie_id"],
        k,
        "place",
    )
    gains_df = top_k_df.filter("hit").select(
        *weight_cols, (rank_discount("place") / col("ideal")).alias("gain")
    )
    zero_gain_rows = [
        (float(w), float(t), 0.0) for w, t in product(als_weights, tag_weights)
    ]
    all_gains_df = gains_df.union(
        create_local_df(scores_df.sparkSession, zero_gain_rows, gains_df.schema)
    )
    return all_gains_df.groupBy(*weight_cols).agg(
        (F.sum("gain") / max(user_stats.rows, 1)).alias("ndcg")
    )
