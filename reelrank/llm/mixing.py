"""Resample sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy plus a 0.4 probability of a second.
Probabilities are rounded in pairs: size-weighted probability mass moves at random from one document to the other
until one of them reaches 0 or 1. This preserves each document's expected copy count and the source's exact total.
Each group is left with at most one fractional document. These are regrouped at the next level of a tree reduction
until at most one remains per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from reelrank.llm.components import materialize_with_hot_keys
from reelrank.llm.frames import pack_rows, row_hash, unpack_rows
from reelrank.operators.arrays import splitmix64
from reelrank.operators.sizing import SizedTable, measure
from reelrank.operators.skew import lookup_join, rank_in_group
from reelrank.settings import require_at_least
from reelrank.sources.scratch import ScratchWorkspace, checkpoint

_WORD_COUNT_SQL = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"


@dataclass(frozen=True)
class MixParams:
    """Parameters for splitting `budget` times the corpus word count across sources in proportion to `weights`.

    `weights` is either a mapping from source to weight, with unlisted sources getting 0, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. Each target is capped at `most_copies` times its
    source's size, and the excess is redistributed to the other sources by weight. Each task rounds groups of about
    `group_size` documents.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    most_copies: int = 2
    seed: int = 42
    group_size: int = 1024

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        require_at_least("the number of weights", len(weights), 1)
        require_at_least("a weight", min(weights), 0)
        require_at_least("budget", self.budget, 0)
        require_at_least("most_copies", self.most_copies, 1)
        require_at_least("group_size", self.group_size, 2)


def plan_mix(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """Return `docs` (doc_id, text, source) with `size`, `source_size`, `target` and `copies` columns added.

    Sizes and targets are word counts, split on ASCII whitespace. The last fractional copy count in each source is
    rounded to the nearest integer, so a source misses its target by at most half a document. A null source is
    treated as its own source, null or blank texts get zero copies, and each duplicate row counts as a document. The
    result depends only on the rows and the seed, not on row order or partitioning. Targets are computed in a single
    task from one row per source.
    """
    doc_key = xxhash64(row_hash("doc_id", "text", "source"), lit(params.seed))
    with ScratchWorkspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = docs.select(
            doc_key.alias("doc_key"), "source", expr(_WORD_COUNT_SQL).alias("size")
        )
        distinct_docs, hot_doc_keys = materialize_with_hot_keys(
            doc_sizes.groupBy(*doc_sizes.columns).count(), "doc_key", workspace
        )
        sources, hot_source_keys = materialize_with_hot_keys(
            _targets(distinct_docs.frame, params), "source_key", workspace
        )
        targets = SizedTable(
            sources.frame.withColumnRenamed("count", "source_units"), sources.size
        )
        keyed_docs = distinct_docs.frame.withColumn(
            "source_key", row_hash("source")
        ).drop("source")
        expected_copies = lookup_join(
            keyed_docs, targets, "source_key", skew_from=hot_source_keys
        ).selectExpr(
            "*",
            "if(size = 0, 0d, count * (target / source_size)) AS copies",
            f"pmod(doc_key, ceil(source_units / {params.group_size})) AS branch",
        )
        plan = measure(
            _round_copies(
                expected_copies, sources.totals["heaviest"], params, workspace
            ),
            workspace.result,
        )

    planned_docs = lookup_join(
        pack_rows(docs, doc_key=doc_key), plan, "doc_key", skew_from=hot_doc_keys
    )
    if distinct_docs.totals["heaviest"] > 1:
        planned_docs = planned_docs.filter("count = 1").unionByName(
            _distribute_copies(planned_docs.filter("count > 1"))
        )
    return unpack_rows(
        planned_docs,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated by the number of copies that `plan_mix` assigns to it."""
    packed_docs = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_rows(
        plan_mix(packed_docs, params).selectExpr(
            "row", "explode(array_repeat(0, int(copies)))"
        )
    )


def _targets(distinct_docs: DataFrame, params: MixParams) -> DataFrame:
    """Return each source's size, `target` and `count` of distinct rows.

    Targets are allocated by water-filling. Sources hit their caps in ascending order of size per unit weight. For
    each position in that order, `level` is the words per unit weight that the remaining sources would get if all
    earlier ones were capped. The maximum of these levels is the solution.
    """
    source_sizes = distinct_docs.groupBy("source").agg(
        expr("sum(size * count) AS source_size"), expr("count(1) AS count")
    )
    order_by_sql = "ORDER BY try_divide(source_size, weight) NULLS LAST, source"
    capped_words_sql = f"{params.most_copies} * (sum(source_size) OVER ({order_by_sql} ROWS UNBOUNDED PRECEDING) - source_size)"
    remaining_weight_sql = f"sum(weight) OVER ({order_by_sql} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    level_sql = f"try_divide({params.budget}d * sum(source_size) OVER () - {capped_words_sql}, {remaining_weight_sql}) AS level"
    target_sql = f"least({params.most_copies}d * source_size, weight * coalesce(max(level) OVER (), 0)) AS target"
    return (
        source_sizes.withColumns(
            {"weight": _weight(params.weights), "source_key": row_hash("source")}
        )
        .selectExpr("*", level_sql)
        .selectExpr("source_key", "source_size", target_sql, "count")
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weight_idx = expr(
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    return lit([float(weight) for weight in weights])[weight_idx]


def _round_copies(
    pending: DataFrame,
    max_source_docs: int,
    params: MixParams,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Round `copies` to integers by tree reduction. Each level divides the number of branches by `group_size`."""
    rounded_dfs, num_levels = [], 1
    while params.group_size**num_levels < max_source_docs:
        num_levels += 1
    for level in range(num_levels):
        groups = pending.withColumn("level", lit(level)).groupBy("source_key", "branch")
        level_df = workspace.store(groups.applyInArrow(_round_group, pending.schema))
        rounded_dfs.append(level_df.filter("copies = floor(copies)"))
        pending = level_df.filter("copies != floor(copies)").withColumn(
            "branch", expr(f"branch div {params.group_size}")
        )
    combined_df = reduce(DataFrame.unionByName, rounded_dfs, pending)
    return combined_df.selectExpr(
        "doc_key",
        "count",
        "size",
        "source_size",
        "target",
        "bigint(round(copies)) AS copies",
    )


def _round_group(group: pa.Table) -> pa.Table:
    """Round all but at most one of a group's `copies` to integers.

    Documents are processed longest first so that the one left fractional is short.
    """
    group = group.sort_by([("size", "descending"), ("doc_key", "ascending")])
    draws = (
        splitmix64(
            splitmix64(group["doc_key"].to_numpy())
            + np.uint64(group["level"][0].as_py())
        )
        / 2.0**64
    )
    probs, base_copies = np.modf(group["copies"].to_numpy())
    copies = base_copies + pivotal_rounding(
        probs.tolist(), group["size"].to_pylist(), draws.tolist()
    )
    return group.set_column(
        group.column_names.index("copies"), "copies", [copies]
    ).drop_columns("level")


def pivotal_rounding(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving expected values and the size-weighted sum."""
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if not 0 < probs[current] < 1:
            continue
        if pivot is not None:
            total_mass = sizes[pivot] * probs[pivot] + sizes[current] * probs[current]
            upper = min(total_mass, sizes[pivot])
            lower = max(0, total_mass - sizes[current])
            pivot_wins = draw * (upper - lower) < sizes[pivot] * probs[pivot] - lower
            winner, loser = (pivot, current) if pivot_wins else (current, pivot)
            probs[winner] = min(1.0, total_mass / sizes[winner])
            probs[loser] = min(
                1.0, max(0.0, (total_mass - sizes[winner]) / sizes[loser])
            )
        pivot = next(
            (idx for idx in (pivot, current) if idx is not None and 0 < probs[idx] < 1),
            None,
        )
    return probs


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split the total `copies` assigned to `count` identical rows evenly among them."""
    ranked = rank_in_group(
        checkpoint(duplicates.withColumn("seat", monotonically_increasing_id())),
        "doc_key",
        "seat",
    )
    return ranked.withColumn("copies", expr("(copies + rows_before) div count")).select(
        *duplicates.columns
    )
