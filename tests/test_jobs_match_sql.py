"""Tests that every job with a reference SQL query returns the same result as DuckDB."""

import importlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from reelrank.cli import jobs
from tests.support import assert_same_rows, run_sql

JOBS = jobs()
REFERENCE_SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    and (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def earlier_plans(monkeypatch):
    """Capture the physical plan of every checkpoint and Parquet write, since the final plan omits those steps."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def write_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql_on_dirty_and_skewed_data(
    spark, rough_data, earlier_plans, name
):
    result_df = JOBS[name](spark, rough_data)
    assert_same_rows(result_df, run_sql(rough_data, REFERENCE_SQL_BY_JOB[name]))
    plans = "".join([*earlier_plans, get_physical_plan(result_df)])
    assert not any(
        node in plans
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
