"""Synthetic corpus builders and pure-Python reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "node",
    "count",
    "salt",
    "slices",
    "doc_key",
    "bucket",
    "lines",
    "component",
    "odd.name",
)


def add_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with internal columns or `output_cols`. Each holds its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in (*COLLIDING_COLUMNS, *output_cols)}
    )


def colliding_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return table(
        spark,
        f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}",
        list(rows),
    )


def create_vectors_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "vec_id bigint, embedding array<double>", list(rows))


def generate_random_words(
    rng: random.Random, count: int, alphabet: Sequence[str] = "bcdfghjklmnpqrstvwxz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` of them replaced by random words."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_random_words(rng, num_edits),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def tokenize_ascii(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
