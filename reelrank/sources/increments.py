"""Parquet tables that are updated incrementally, one delivery or micro-batch at a time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.tables import create_local_df

_FOLDERS_PER_MERGE = 16
_COMPACTED_UPDATES_FILE = "_UPDATES"


class IncrementalTable:
    """A merge-on-read table with one sequentially numbered folder per named update. With a `key`, updates are upserts.

    An update is committed once its folder is marked complete. Updates are idempotent by name, so an interrupted job
    can safely be rerun. Files are never modified in place. Only one writer at a time is supported.

    Size-tiered compaction keeps the folder count logarithmic in the number of updates. Superseded folders written by
    this instance are deleted one compaction or replacement later, so that in-flight readers can finish. Superseded
    folders from earlier runs remain on disk but are not read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._columns = StructType.fromDDL(schema).names
        self._live: dict[str, list[str]] = {}
        self._written, self._superseded = set(), []
        for folder in files.list_complete_folders(spark, path):
            self._live[folder] = self._absorb(folder)
        for folder in self._live:
            if files.exists(
                spark,
                manifest_path := files.join(path, folder, _COMPACTED_UPDATES_FILE),
            ):
                self._live[folder] = files.read_text(spark, manifest_path).split("\n")

    @property
    def is_new(self) -> bool:
        return not self._live

    def has(self, update_name: str) -> bool:
        """Return whether the named update has been applied."""
        return any(update_name in update_names for update_names in self._live.values())

    def replace(self, update_name: str, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._write("snapshot", {update_name: df})

    def merge(self, update_name: str, df: DataFrame) -> None:
        """Upsert `df` into the table, or append it if the table has no key."""
        self.merge_all({update_name: df})

    def merge_all(self, updates: dict[str, DataFrame]) -> None:
        """Merge the updates in order, then compact if needed."""
        self._write("changes", updates)
        while folders_to_compact := self._crowded():
            first = _parse_update_range(folders_to_compact[0])[0]
            last = _parse_update_range(folders_to_compact[-1])[-1]
            self._write(
                f"from{first}", {f"merged-{last}": self._read(folders_to_compact)}
            )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._read(list(self._live))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        paths = (files.join(self.path, folder) for folder in folders)
        df = self.spark.read.schema(f"{self.schema}, update_no bigint").parquet(*paths)
        if self.key and len(folders) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("update_no"))
            )
            df = df.withColumn("age", recency_rank).filter("age = 1")
        return df.selectExpr(*self._columns)

    def _crowded(self) -> list[str]:
        """Return the folders to compact: the oldest one in a size tier with too many folders, and all newer ones."""
        tiers = [
            int(math.log(len(_parse_update_range(folder)), _FOLDERS_PER_MERGE))
            for folder in self._live
        ]
        start = next(
            (
                index
                for index, tier in enumerate(tiers)
                if tiers.count(tier) > _FOLDERS_PER_MERGE
            ),
            len(tiers),
        )
        return list(self._live)[start:]

    def _write(self, kind: str, updates: dict[str, DataFrame]) -> None:
        """Write the unapplied updates concurrently, then commit their folders in order."""
        folders = []
        write_tasks = []
        next_update_no = max(
            (_parse_update_range(folder).stop for folder in self._live), default=0
        )
        for update_no, name in enumerate(
            [name for name in updates if not self.has(name)], next_update_no
        ):
            folders.append(f"{update_no:010d}-{kind}-{name}")
            df = updates[name].selectExpr(*self._columns, f"{update_no}L AS update_no")
            write_tasks.append(
                partial(
                    files.write_parquet,
                    df,
                    files.join(self.path, folders[-1]),
                    mark=False,
                )
            )
        run_concurrently(self.spark, *write_tasks)
        for folder in folders:
            superseded_folders = self._covered_by(folder)
            update_names = self._absorb(folder)
            if superseded_folders:
                files.write_text(
                    self.spark,
                    files.join(self.path, folder, _COMPACTED_UPDATES_FILE),
                    "\n".join(update_names),
                )
            files.mark_complete(self.spark, files.join(self.path, folder))
            self._live[folder] = update_names
            self._written.add(folder)
            if superseded_folders:
                self._retire(superseded_folders)

    def _covered_by(self, folder: str) -> list[str]:
        return [
            live_folder
            for live_folder in self._live
            if _parse_update_range(live_folder)[0] in _parse_update_range(folder)
        ]

    def _absorb(self, folder: str) -> list[str]:
        """Drop the folders superseded by `folder` from the live set, and return their update names plus its own."""
        superseded_names = [
            name
            for live_folder in self._covered_by(folder)
            for name in self._live.pop(live_folder)
        ]
        return [*superseded_names, folder.split("-", 2)[2]]

    def _retire(self, folders: list[str]) -> None:
        for folder in self._superseded:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, files.join(self.path, folder)
            )
            fs.delete(hadoop_path, True)
        self._superseded = self._written.intersection(folders)
        self._written -= self._superseded


def _parse_update_range(folder: str) -> range:
    """Return the update numbers a folder covers: all so far (snapshot), a compacted range, or only its own."""
    update_no, kind, _ = folder.split("-", 2)
    return range(
        int(
            {"snapshot": "0", "changes": update_no}.get(kind, kind.removeprefix("from"))
        ),
        int(update_no) + 1,
    )
