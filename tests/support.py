"""Shared test helpers for building small DataFrames, querying DuckDB and comparing results."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import SCHEMAS, create_local_df

# Offset that pushes small ids beyond 32 bits while preserving their values modulo 3 and 5.
LARGE_ID = 15 << 36

_EVENT_TABLES = {"ratings", "later_ratings", "movie_tags"}

# Force even tiny inputs down the code paths for data too large to broadcast or to process in a single task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.optimizer.windowGroupLimitThreshold": "5",
    "spark.reelrank.hotKeyMaxRows": "5",
    "spark.reelrank.catalogShardBytes": "150000",
    "spark.reelrank.vectorTerms": "6",
    "spark.reelrank.csvPartLines": "100",
}


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is either a known table name or a DDL string."""
    return create_local_df(spark, rows, SCHEMAS.get(schema, schema))


def append_table_file(
    data_dir: Path, table_name: str, rows: Sequence[Sequence] | pa.Table
) -> None:
    """Append `rows` to a table in `data_dir` as a new Parquet part file."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path / f"part-{len(list(path.iterdir())):05d}.parquet")


def copy_with_dirty_data(source_dir: str | Path, target_dir: Path) -> None:
    """Copy a data directory, injecting duplicates, nulls, and heavy skew toward one user, movie and row."""
    rng = np.random.default_rng(5)
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem not in SCHEMAS:
            continue
        rows = pq.read_table(path)
        if path.stem in _EVENT_TABLES | {
            "movies",
            "candidate_lists",
            "lookup_requests",
        }:
            duplicate_indices = [
                *rng.integers(len(rows), size=len(rows) // 10),
                *[1] * (len(rows) // 4),
            ]
            rows = pa.concat_tables([rows, rows.take(duplicate_indices)])
        if path.stem in _EVENT_TABLES:
            columns = {name: rows[name] for name in rows.column_names}
            for name in ("user_id", "movie_id"):
                hot_key = columns[name].drop_null()[0]
                columns[name] = pc.if_else(
                    rng.random(len(rows)) < 0.3, hot_key, columns[name]
                )
            for name in rows.column_names[:4]:
                columns[name] = pc.if_else(
                    rng.random(len(rows)) < 0.02, None, columns[name]
                )
            rows = pa.table(columns)
        append_table_file(target_dir, path.stem, rows.slice(0, len(rows) // 2))
        append_table_file(target_dir, path.stem, rows.slice(len(rows) // 2))


def generate_clustered_ratings(
    num_users: int = 90, num_movies: int = 60, ratings_per_user: int = 30
) -> list[tuple]:
    """Generate synthetic ratings with 64-bit ids in three clusters. Users rate movies in their own cluster highly."""
    rng = np.random.default_rng(11)
    return [
        (
            LARGE_ID + user,
            LARGE_ID + movie,
            float(rng.choice([4, 4.5, 5] if user % 3 == movie % 3 else [2, 2.5, 3])),
            ts,
        )
        for user in range(num_users)
        for ts, movie in enumerate(
            rng.choice(num_movies, ratings_per_user, replace=False).tolist()
        )
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(
    data_dir: str | Path, sql: str, **extra_tables: DataFrame | pa.Table
) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir` and any extra tables passed by name."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
                )
        for name, data in extra_tables.items():
            conn.register(name, data if isinstance(data, pa.Table) else data.toArrow())
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            differences = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{field.name}: {len(differences)} differences, such as {differences[:3]}"


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in arrow_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])
