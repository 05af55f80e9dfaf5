"""Helpers for reading tables as streams and running streaming queries over all available data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from reelrank.session import configured, limit
from reelrank.sources import files
from reelrank.sources.increments import IncrementalTable
from reelrank.sources.tables import SCHEMAS, read_parquet, table_path

_DEDUP_SALT_BUCKETS = 64
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in arrival order, in micro-batches of bounded size."""
    path = table_path(data_dir, name)
    # The file source accepts a folder or a glob pattern, but not a single file path.
    pattern = (
        table_path(data_dir, f"{{{name}}}") if files.is_file(spark, path) else path
    )
    reader = spark.readStream.option(
        "maxBytesPerTrigger", limit(spark, "streamBatchBytes")
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    return read_parquet(
        spark,
        path,
        SCHEMAS[name],
        reader=reader.option("maxFileAge", "36500d"),
        pattern=pattern,
    )


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Relies only on state, with no watermark.

    A first pass salts the key by input partition, so that a heavily duplicated key does not overload a single task.
    """
    salted_df = stream_df.withColumn(
        "slice", spark_partition_id() % _DEDUP_SALT_BUCKETS
    )
    return (
        salted_df.dropDuplicates([*key, "slice"])
        .drop("slice")
        .dropDuplicates(list(key))
    )


def process_available_batches(
    changes_df: DataFrame,
    table: IncrementalTable,
    folder: str,
    apply_batch: Callable[[str, DataFrame], None],
) -> DataFrame:
    """Call `apply_batch` with the name and rows of each unprocessed micro-batch, then return the contents of `table`.

    `apply_batch` must finish by updating `table` under that name. Together with Spark's streaming checkpoint,
    this gives exactly-once processing across restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if table.has(batch_name):
            # A replayed batch must still be fully consumed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_name, batch_df)

    writer = (
        changes_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    # Late data is never dropped, so state never expires. Default to RocksDB unless the session overrides it.
    spark = changes_df.sparkSession
    with configured(
        spark,
        {
            name: value
            for name, value in _STATE_STORE_CONF.items()
            if not spark.conf.get(name, None)
        },
    ):
        query = writer.start(checkpointLocation=files.join(folder, "progress"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
