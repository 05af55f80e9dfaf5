"""Helpers for adding result columns to a DataFrame without colliding with the caller's other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.batches import SLICE_BYTES, estimate_byte_sizes, slices


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside `columns`, so that intermediate column names cannot collide."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Reverse `pack_rows` and add `outputs`. An output replaces any existing column with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name.lower(): column.alias(name) for name, column in outputs.items()}
    return rows.select(*columns.values())


def row_hash(*columns: str) -> Column:
    """Return a null-aware 64-bit hash of `columns`, to distinguish rows even when ids are null or duplicated."""
    return xxhash64(*columns, *map(isnull, columns))


def with_batch_results(
    rows: DataFrame,
    input_col: Column | str,
    batch_fn: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    by_size: bool = False,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to slices of the string or array column `input_col`.

    Only `input_col` is serialised to Python. With `by_size`, values of similar size are sliced together.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batch(batch: pa.Array) -> pa.Array:
        order = (
            np.argsort(estimate_byte_sizes(batch), kind="stable") if by_size else None
        )
        chunks = slices(batch.take(order) if by_size else batch, slice_bytes)
        chunk_results = [
            pa.record_batch(batch_fn(chunk), schema=arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        results = pa.chunked_array(
            chunk_results, pa.struct(arrow_schema)
        ).combine_chunks()
        return results.take(np.argsort(order)) if by_size else results

    # Mark the UDF non-deterministic, or Spark would evaluate it again for any filter on its results.
    batch_udf = arrow_udf(process_batch, result_schema).asNondeterministic()
    temp_col = f"found_{uuid.uuid4().hex}"
    outputs = {name: col(temp_col)[name] for name in result_schema.names}
    return (
        rows.withColumn(temp_col, batch_udf(input_col))
        .withColumns(outputs)
        .drop(temp_col)
    )
