"""Estimate and measure table sizes for broadcast and partitioning decisions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from reelrank.session import get_conf_bytes, compute_task_count
from reelrank.sources.scratch import checkpoint

# Spark's size estimates and broadcast threshold refer to compressed files; sizes here refer to in-memory rows.
_TYPICAL_COMPRESSION_RATIO = 6
_ROW_OVERHEAD_BYTES = 24

# Maximum number of rows that one task should sort or group in memory.
MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame and its in-memory size in bytes."""

    frame: DataFrame
    size: int

    @classmethod
    def of_ids(cls, ids: DataFrame, rows: int) -> SizedTable:
        """Create a `SizedTable` from a single id column with a known row count."""
        return cls(ids, (_ROW_OVERHEAD_BYTES + 8) * rows)

    @property
    def is_small(self) -> bool:
        """Whether the session's `spark.sql.autoBroadcastJoinThreshold` allows a broadcast."""
        threshold = get_conf_bytes(
            self.frame.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size <= threshold * _TYPICAL_COMPRESSION_RATIO

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small else self.frame


@dataclass(frozen=True)
class MeasuredTable(SizedTable):
    """A materialized table with its row count and any additional aggregates in `totals`."""

    rows: int
    totals: dict


def estimate_size(rows: DataFrame) -> SizedTable:
    """Estimate a table's size from Spark's file-based plan statistics. Triggers no job and ignores filters."""
    file_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return SizedTable(rows, file_bytes * _TYPICAL_COMPRESSION_RATIO)


def estimate_or_measure_size(rows: DataFrame | SizedTable) -> SizedTable:
    """Use the size estimate if it allows a broadcast; otherwise checkpoint and measure the table."""
    if isinstance(rows, SizedTable):
        return rows
    estimate = estimate_size(rows)
    return estimate if estimate.is_small else measure(rows)


def measure(
    rows: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpoint, **totals: str
) -> MeasuredTable:
    """Materialize a table with `keep`, computing its size, row count and the named aggregates in the same pass."""
    row_size_sql = " + ".join(
        [
            str(_ROW_OVERHEAD_BYTES),
            *(
                _build_size_sql(f"`{field.name}`", field.dataType)
                for field in rows.schema
            ),
        ]
    )
    metric_exprs = {
        "rows": "count(1)",
        "size": f"coalesce(sum({row_size_sql}), 0)",
        **totals,
    }
    observation = Observation()
    materialized = keep(
        rows.observe(
            observation,
            *(expr(f"{agg_sql} AS {name}") for name, agg_sql in metric_exprs.items()),
        )
    )
    metrics = dict(observation.get)
    return MeasuredTable(
        materialized, metrics.pop("size"), metrics.pop("rows"), metrics
    )


def fits_one_task_per_core(rows: DataFrame) -> bool:
    """Return whether the table's estimated size fits in one advisory-sized partition per core."""
    spark = rows.sparkSession
    bytes_per_task = get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return (
        estimate_size(rows).size
        <= spark.sparkContext.defaultParallelism * bytes_per_task
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before expensive per-row work, using every core even for a small table.

    By default, Spark sizes partitions by bytes alone.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if fits_one_task_per_core(rows)
        else rows.repartition(*keys)
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` before sorting or grouping `row_count` rows, bounding the number of rows per task.

    Spark sizes partitions by compressed bytes, which greatly underestimates the memory that narrow rows need.
    """
    return rows.repartition(
        compute_task_count(rows.sparkSession, row_count, 1, MAX_ROWS_PER_TASK), *keys
    )


def _build_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for the approximate size in bytes of a value in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(12L + coalesce(octet_length({value_sql}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _build_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_size_sql = _build_size_sql(
            f"map_keys({value_sql})", ArrayType(data_type.keyType)
        )
        return f"{keys_size_sql} + {_build_size_sql(f'map_values({value_sql})', ArrayType(data_type.valueType))}"
    if not isinstance(data_type, ArrayType):
        return "8L"
    element_type = data_type.elementType
    if isinstance(element_type, StructType):
        return " + ".join(
            _build_size_sql(f"{value_sql}.`{field.name}`", ArrayType(field.dataType))
            for field in element_type
        )
    if isinstance(element_type, StringType):
        return f"coalesce(24L + 12L * array_size({value_sql}) + octet_length(concat_ws('', {value_sql})), 8L)"
    element_bytes = 4 if isinstance(element_type, (FloatType, IntegerType)) else 8
    return f"coalesce(24L + {element_bytes}L * array_size({value_sql}), 8L)"
