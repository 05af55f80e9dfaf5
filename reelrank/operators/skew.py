"""Skew-aware joins, window aggregates and rankings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reelrank.operators.sizing import (
    MAX_ROWS_PER_TASK,
    MeasuredTable,
    SizedTable,
    estimate_or_measure_size,
    repartition_by_row_count,
)
from reelrank.session import limit, get_shuffle_partitions
from reelrank.settings import require_at_least
from reelrank.sources.scratch import checkpoint
from reelrank.sources.tables import create_local_df

_SAMPLES_PER_SLICE = 200
# Ranges are hash-partitioned across tasks, which is only balanced if each task gets several.
_RANGES_PER_TASK = 8


def _get_max_slices(rows: DataFrame) -> int:
    return 4 * get_shuffle_partitions(rows.sparkSession)


def _get_min_hot_key_threshold(rows: DataFrame) -> int:
    return min(
        limit(rows.sparkSession, "hotKeyMinRows"),
        limit(rows.sparkSession, "hotKeyMaxRows"),
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of `key` with too many rows for one task, and the number of slices to split each into.

    There are at most a few hot keys per shuffle partition, or one per task's worth of rows if that is more. This
    bound makes it safe to broadcast any table with one row per hot key or slice.
    """

    key: str
    slices: dict[Any, int]
    table_rows: int = 0
    hot_rows: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame | MeasuredTable, key: str, most_rows: float = math.inf
    ) -> HotKeys:
        """Detect keys with more rows than the average shuffle partition or the per-task limit `most_rows`."""
        df = rows.frame if isinstance(rows, MeasuredTable) else rows
        if isinstance(rows, MeasuredTable) and rows.rows <= _get_min_hot_key_threshold(
            df
        ):
            return cls(key, {})
        return cls.among(df.groupBy(key).count(), key, most_rows=most_rows)

    @classmethod
    def among(
        cls,
        counts: DataFrame,
        key: str,
        max_count: int | None = None,
        most_rows: float = math.inf,
    ) -> HotKeys:
        """Like `find`, but using a precomputed `count` per key. Passing `max_count` may avoid scanning `counts`."""
        spark = counts.sparkSession
        max_slices = _get_max_slices(counts)
        min_threshold = _get_min_hot_key_threshold(counts)
        if max_count is not None and max_count <= min_threshold:
            return cls(key, {})
        max_threshold = min(limit(spark, "hotKeyMaxRows"), most_rows)
        observation = Observation()
        counts = counts.select(key, "count")
        candidates = counts.observe(observation, expr("sum(count) AS rows")).filter(
            f"count > {min_threshold}"
        )
        top_counts = candidates.orderBy(desc("count"), key).limit(max_slices).collect()
        total_rows = observation.get["rows"] if top_counts else 0
        if len(top_counts) == max_slices and top_counts[-1]["count"] > max_threshold:
            top_counts = counts.filter(f"count > {max_threshold}").collect()
        hot_threshold = min(total_rows / get_shuffle_partitions(spark), max_threshold)
        rows_per_slice = min(total_rows / max_slices, max_threshold)
        hot_counts = {
            value: count for value, count in top_counts if count > hot_threshold
        }
        slices = {
            value: max(
                2,
                min(max_slices, math.ceil(count / rows_per_slice)),
                math.ceil(count / most_rows),
            )
            for value, count in hot_counts.items()
        }
        return cls(key, slices, total_rows, sum(hot_counts.values()))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into non-hot and hot rows. The second result is None if there are no hot keys."""
        if not self.slices:
            return rows, None
        key_col = col(self.key)
        non_null_keys = [value for value in self.slices if value is not None]
        is_hot = (key_col.isNotNull() & key_col.isin(non_null_keys)) | (
            key_col.isNull() & lit(None in self.slices)
        )
        return rows.filter(~is_hot), rows.filter(is_hot)

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add a `slices` column with each key's slice count, which is 1 for non-hot keys."""
        schema = f"hot_key {rows.schema[self.key].dataType.simpleString()}, slices int"
        slice_counts = broadcast(
            create_local_df(rows.sparkSession, self.slices.items(), schema)
        )
        joined = rows.join(slice_counts, expr(f"{self.key} <=> hot_key"), "left")
        return joined.selectExpr(*rows.columns, "coalesce(slices, 1) AS slices")


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries and spreads even duplicate rows from different partitions."""
    hash_columns = (
        name for name, dtype in rows.dtypes if dtype in ("int", "bigint", "string")
    )
    return xxhash64(spark_partition_id(), *hash_columns)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    skew_from: DataFrame | MeasuredTable | HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Shuffle join on `key`, salting the hot keys in `rows` and replicating only their matches in `other`.

    `skew_from` is either precomputed hot keys or a table with a similar key distribution that is cheaper to scan.
    `also_on` lists additional join keys.
    """
    hot_keys = (
        skew_from
        if isinstance(skew_from, HotKeys)
        else HotKeys.find(skew_from or rows, key)
    )
    if not hot_keys.slices:
        return rows.join(other, [key, *also_on], how)
    salted = hot_keys.with_slices(rows).withColumn(
        "salt", pmod(_deterministic_salt(rows), "slices").cast("int")
    )
    replicated = hot_keys.with_slices(other).withColumn(
        "salt", expr("explode(sequence(0, slices - 1))")
    )
    return (
        salted.drop("slices")
        .join(replicated.drop("slices"), [key, *also_on, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedTable,
    key: str,
    how: str = "inner",
    skew_from: DataFrame | MeasuredTable | HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join a large table to a lookup table, using a broadcast join if the lookup is small and `salted_join` otherwise."""
    lookup = estimate_or_measure_size(lookup)
    if lookup.is_small:
        return rows.join(broadcast(lookup.frame), [key, *also_on], how)
    return salted_join(rows, lookup.frame, key, how, skew_from, also_on)


def with_group_totals(
    rows: DataFrame | MeasuredTable,
    key: str,
    skew_from: DataFrame | MeasuredTable | None = None,
    sort_row_count: int | None = None,
    **totals: str,
) -> DataFrame:
    """Add the named group aggregates to each row.

    Non-hot keys use a window. Hot keys are aggregated map-side and broadcast back, so their rows are never shuffled.
    `rows`, or a `skew_from` table with a similar key distribution, should be cheap to rescan. If the caller will
    then sort within the same groups, pass `sort_row_count` to size the partitions for that sort.
    """
    non_hot_df, hot_df = HotKeys.find(skew_from or rows, key).split(
        rows.frame if isinstance(rows, MeasuredTable) else rows
    )
    if sort_row_count is not None:
        non_hot_df = repartition_by_row_count(non_hot_df, sort_row_count, key)
    window_exprs = (
        f"{agg_sql} OVER (PARTITION BY {key}) AS {name}"
        for name, agg_sql in totals.items()
    )
    result = non_hot_df.selectExpr("*", *window_exprs)
    return (
        result
        if hot_df is None
        else result.unionByName(with_hot_totals(hot_df, key, **totals))
    )


def with_hot_totals(hot_df: DataFrame, key: str, **totals: str) -> DataFrame:
    """Add group aggregates to the hot rows from `HotKeys.split`, which have few enough keys for a broadcast join."""
    agg_exprs = (expr(f"{agg_sql} AS {name}") for name, agg_sql in totals.items())
    group_totals = hot_df.groupBy(col(key).alias("hot_key")).agg(*agg_exprs)
    return hot_df.join(broadcast(group_totals), expr(f"{key} <=> hot_key")).drop(
        "hot_key"
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in the column named by `rank`.

    Spark applies the group limit before the shuffle only for `k` up to `windowGroupLimitThreshold`. Above that,
    groups are salted and each slice is limited first.
    """
    require_at_least("the list length", k, 1)

    def take_top_k(df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return df.withColumn(rank, row_number).filter(f"{rank} <= {k}")

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = rows.withColumn(
            "salt", pmod(_deterministic_salt(rows), lit(_get_max_slices(rows)))
        )
        rows = take_top_k(salted, *keys, "salt").drop("salt", rank)
    return take_top_k(rows, *keys)


def get_top_n_rows(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows of the whole table, numbered from 1 in `list_position`."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn(
        "list_position", F.row_number().over(Window.orderBy(*order))
    )


def rank_in_group(
    rows: DataFrame, key: str, value_column: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add `rows_before`, the number of rows in the group that sort strictly earlier, and the group size `group_rows`.

    Rows are ordered by the numeric `value_column`, then by `tiebreakers`; `key` and `value_column` must be non-null.
    Hot groups are split into value ranges that are sorted independently and offset by the row counts of earlier
    ranges, so the result is exact. `rows` is scanned several times and should be materialized.
    """
    hot_keys = HotKeys.find(rows, key, MAX_ROWS_PER_TASK // _RANGES_PER_TASK)
    if hot_keys.slices:
        partition_sql = f"{key}, slice"
        offset_sql = "coalesce(earlier_rows, 0)"
        group_size_sql = "hot_rows"
        # Size tasks to be half full on average, leaving headroom for those that the hash assigns more ranges.
        sliced = repartition_by_row_count(
            _assign_range_slices(rows, hot_keys, value_column),
            2 * hot_keys.table_rows,
            key,
            "slice",
        )
    else:
        partition_sql = key
        offset_sql = "0L"
        group_size_sql = "NULL"
        sliced = rows
    order_sql = ", ".join([value_column, *tiebreakers])
    return sliced.selectExpr(
        *rows.columns,
        f"{offset_sql} + rank() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) - 1 AS rows_before",
        f"coalesce({group_size_sql}, count(1) OVER (PARTITION BY {partition_sql})) AS group_rows",
    )


def _assign_range_slices(
    rows: DataFrame, hot_keys: HotKeys, value_column: str
) -> DataFrame:
    """Add each row's range `slice` and, for hot keys, the slice offset `earlier_rows` and group size `hot_rows`."""
    key = hot_keys.key
    max_slices = max(hot_keys.slices.values())
    probabilities_sql = ", ".join(f"{i / max_slices}d" for i in range(1, max_slices))
    quantiles_sql = f"percentile_approx({value_column}, array({probabilities_sql}), {max(1000, 4 * max_slices)})"
    bounds_sql = f"transform(sequence(1, slices - 1), i -> quantiles[int(bigint(i) * {max_slices} div slices) - 1])"
    # As in Spark's range partitioning, the bounds come from a sample. They affect balance but never the result.
    sample_interval = max(
        1,
        hot_keys.table_rows
        // (
            _SAMPLES_PER_SLICE
            * max(_get_max_slices(rows), sum(hot_keys.slices.values()))
        ),
    )
    bounds = checkpoint(
        hot_keys.with_slices(
            hot_keys.split(rows)[1].filter(
                _deterministic_salt(rows) % sample_interval == 0
            )
        )
        .groupBy(key, "slices")
        .agg(expr(f"{quantiles_sql} AS quantiles"))
        .selectExpr(key, f"{bounds_sql} AS bounds")
    )
    sliced = rows.join(broadcast(bounds), key, "left").withColumn("slice", lit(0))
    for step in (1 << bit for bit in reversed(range((max_slices - 1).bit_length()))):
        binary_search_sql = f"if(get(bounds, slice + {step - 1}) < {value_column}, slice + {step}, slice)"
        sliced = sliced.withColumn("slice", expr(binary_search_sql))
    offsets = (
        sliced.filter("bounds IS NOT NULL")
        .groupBy(key, "slice")
        .count()
        .selectExpr(
            key,
            "slice",
            f"sum(count) OVER (PARTITION BY {key} ORDER BY slice) - count AS earlier_rows",
            f"sum(count) OVER (PARTITION BY {key}) AS hot_rows",
        )
    )
    return sliced.drop("bounds").join(broadcast(offsets), [key, "slice"], "left")
