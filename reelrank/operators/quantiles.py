"""Compute exact quantiles without a global sort or collecting distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

_NUM_BUCKETS = 1024


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    min_value: float,
    max_value: float,
    weight_sql: str = "1",
) -> list:
    """Return the smallest value whose cumulative fraction reaches each probability, or [] if there are no values.

    Values must lie between `min_value` and `max_value`. Each pass builds a fixed-size histogram and narrows
    the search to the bucket containing the target rank; a coarse scale such as star ratings needs one pass.
    `weight_sql` is a SQL expression for the number of times each row is counted.
    """

    @cache
    def compute_histogram(start: float, end: float) -> list:
        value = col(column)
        bucket = floor((value - start) / float(end - start or 1) * _NUM_BUCKETS)
        grouped = df.filter(value.between(start, end)).groupBy(bucket.alias("bucket"))
        return sorted(
            grouped.agg(
                expr(f"sum({weight_sql})"), F.min(value), F.max(value)
            ).collect()
        )

    def find_value_at_rank(rank: int, start: float, end: float) -> float:
        while start < end:
            for _, count, start, end in compute_histogram(start, end):
                if rank <= count:
                    break
                rank -= count
        return start

    total = sum(count for _, count, _, _ in compute_histogram(min_value, max_value))
    return (
        [
            find_value_at_rank(max(1, math.ceil(p * total)), min_value, max_value)
            for p in probabilities
        ]
        if total
        else []
    )
