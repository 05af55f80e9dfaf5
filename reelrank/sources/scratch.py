"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive executors."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from reelrank.session import configured
from reelrank.sources import files

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_folders: dict[tuple[str, str], str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. In local mode, fall back to a folder in the warehouse directory."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = _get_app_scratch_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def _get_app_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Get or create this application's scratch folder under `parent`. It is deleted on exit."""
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _app_scratch_folders:
        folder = files.join(parent, f"reelrank-{uuid.uuid4().hex}")
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_folders[cache_key] = folder
    return _app_scratch_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. Anything written there is deleted when the application exits."""
    return files.join(
        _get_app_scratch_folder(spark, get_scratch_root(spark)),
        f"{label}-{uuid.uuid4().hex}",
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by materializing to Parquet. Use when later steps read only some columns or rows."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Use when later steps read the full result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files this application wrote for `rdd`. Call only once nothing depends on it."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, rdd.getCheckpointFile())
    fs.delete(hadoop_path, True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as it finishes. Contexts may overlap across threads."""
    # Stored on the session because module globals are shipped to executors with the code, and locks cannot be pickled.
    lock, conf_overrides = vars(spark).setdefault(
        "_reelrank_dropping", (threading.Lock(), [])
    )
    with lock:
        conf_override = ExitStack()
        conf_override.enter_context(configured(spark, _SHUFFLE_CLEANUP_CONF))
        conf_overrides.append(conf_override)
    try:
        yield
    finally:
        with lock:
            # Revert overrides in LIFO order, so the last context to exit restores the session's original setting.
            conf_overrides.pop().close()


class ScratchWorkspace:
    """A temporary folder for an operator's intermediate tables, deleted when the `with` block exits.

    Each table's shuffle files are deleted as soon as it is written, so they do not accumulate on disk across steps.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that is deleted when the `with` block exits."""
        with dropping_shuffles(self._spark):
            return _write_and_read(
                rows, files.join(self._folder, f"step-{next(self._numbers)}")
            )

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, leaving cleanup to Spark's context cleaner."""
        with dropping_shuffles(self._spark):
            # A DataFrame captures the shuffle cleanup setting when it is created, so create a new one here.
            return checkpoint(rows.select("*"))

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that is kept until the application exits."""
        with dropping_shuffles(self._spark):
            return store(rows, self._label)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
