"""Helpers for building a Spark session, accessing its configuration and running jobs concurrently."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Size thresholds that affect execution plans but never results. Override with `spark.reelrank.<name>`.
LIMITS = {
    # Skew detection bounds: a key at or below the minimum row count is never hot; one above the maximum always is.
    "hotKeyMinRows": 20_000,
    "hotKeyMaxRows": 5_000_000,
    # Size of the catalog shard held by each retrieval task.
    "catalogShardBytes": 32 << 20,
    # Maximum terms per tag vector row. Longer vectors are split across several rows.
    "vectorTerms": 10_000,
    # CSV lines written per task.
    "csvPartLines": 250_000,
    # Input size per micro-batch.
    "streamBatchBytes": 8 << 30,
    # Rows per core above which a single job saturates all cores.
    "busyCoreRows": 1_000_000,
}

_MAX_CONCURRENT_JOBS = 4
_TREE_AGGREGATE_FAN_IN = 16


def build_session(
    master: str | None = None, options: dict[str, Any] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The settings affect performance and are not required."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.files.openCostInBytes": "1m",
            "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply Spark settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for the named limit, falling back to the default in `LIMITS`."""
    return int(spark.conf.get(f"spark.reelrank.{name}", str(LIMITS[name])))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a Spark size setting such as '10MB' and return it in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_task_count(
    spark: SparkSession, row_count: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return a task count that avoids idle cores, targeting `min_task_rows` to `max_task_rows` rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(row_count / max_task_rows))
    return max(
        min_tasks,
        min(num_cores * math.ceil(min_tasks / num_cores), row_count // min_task_rows),
    )


def compute_tree_depth(num_tasks: int) -> int:
    """Return the tree aggregation depth needed to combine the results of `num_tasks` tasks."""
    return max(1, math.ceil(math.log(num_tasks, _TREE_AGGREGATE_FAN_IN)))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently to make use of idle cores. Results are returned in input order."""
    if len(jobs) == 1:
        return [jobs[0]()]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently_if_small(
    spark: SparkSession, row_count: int, *jobs: Callable[[], Any]
) -> list:
    """Run jobs concurrently, or sequentially if `row_count` is large enough for each job to saturate all cores.

    At that size, concurrency would only increase peak disk usage.
    """
    if row_count > limit(spark, "busyCoreRows") * spark.sparkContext.defaultParallelism:
        return [job() for job in jobs]
    return run_concurrently(spark, *jobs)
