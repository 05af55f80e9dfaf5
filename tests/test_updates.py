"""Test that merge and streaming jobs produce the same final table after interruptions and restarts."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelrank.plans import updates, updates_sql
from reelrank.session import configured
from reelrank.sources import files
from reelrank.sources.increments import IncrementalTable
from tests.support import (
    assert_same_rows,
    append_table_file,
    collect_sorted_rows,
    run_sql,
    table,
)

# Input tables for each job: the streaming source first, followed by any static tables.
STREAMING_JOB_INPUTS = {
    "stream_clean_ratings": ["later_ratings"],
    "stream_user_profiles": ["ratings"],
    "stream_daily_movie_activity": ["later_ratings"],
    "stream_movie_tag_weights": ["movie_tags"],
    "stream_recommendation_hits": ["later_ratings", "published_recs"],
    "stream_request_answers": ["lookup_requests", "published_recs", "ratings"],
}


def read(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def run_until_interrupted(job, update_name, is_marked):
    """Run a job and inject a failure when it marks the named update complete.

    The failure occurs just after the completion marker is written if `is_marked` is true, otherwise just before.
    """
    original_mark_complete = files.mark_complete

    def mark_complete_with_failure(spark, path):
        if is_marked or not path.endswith(update_name):
            original_mark_complete(spark, path)
        if path.endswith(update_name):
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "mark_complete", mark_complete_with_failure)
        job()


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_stream_processes_rows_exactly_once_across_batches_and_restarts(
    spark, rough_data, tmp_path, name
):
    streaming_table, *static_tables = STREAMING_JOB_INPUTS[name]
    for static_table in static_tables:
        append_table_file(tmp_path, static_table, read(rough_data, static_table))
    rows = read(rough_data, streaming_table)

    def run_job():
        return getattr(updates, name)(spark, str(tmp_path), str(tmp_path / "out"))

    with configured(
        spark,
        {"spark.reelrank.streamBatchBytes": "1", "spark.sql.shuffle.partitions": "2"},
    ):
        append_table_file(tmp_path, streaming_table, rows[0::3])
        append_table_file(tmp_path, streaming_table, rows[1::3])
        run_until_interrupted(run_job, "batch-1", is_marked=False)
        run_until_interrupted(run_job, "batch-1", is_marked=True)
        append_table_file(tmp_path, streaming_table, rows[2::3])
        result = run_job()
    if name == "stream_clean_ratings":
        validation_sql = f"""
            SELECT bool_and(coalesce(list_contains(ratings, rating), false)) AND count(*) = count(DISTINCT events)
            FROM found FULL JOIN ({updates_sql.RATING_EVENTS}) events USING (user_id, movie_id, ts)"""
        assert run_sql(tmp_path, validation_sql, found=result)[0][0].as_py()
    else:
        assert_same_rows(result, run_sql(tmp_path, getattr(updates_sql, name.upper())))


@pytest.mark.parametrize("name", ["merge_seen_pairs", "merge_movie_statistics"])
def test_merge_applies_each_delivery_exactly_once(spark, rough_data, tmp_path, name):
    def run_job():
        return getattr(updates, name)(spark, str(tmp_path), str(tmp_path / "out"))

    later_ratings = read(rough_data, "later_ratings")
    append_table_file(tmp_path, "ratings", read(rough_data, "ratings"))
    append_table_file(
        tmp_path, "later_ratings", later_ratings.filter(pc.field("delivery_no") <= 5)
    )
    run_until_interrupted(run_job, "delivery-3", is_marked=False)
    append_table_file(
        tmp_path, "later_ratings", later_ratings.filter(pc.field("delivery_no") > 5)
    )
    for _ in range(2):
        assert_same_rows(
            run_job(), run_sql(tmp_path, getattr(updates_sql, name.upper()))
        )


def test_catalog_upsert_uses_last_valid_line_and_is_idempotent(spark, tmp_path):
    append_table_file(
        tmp_path, "movies", [(1, "Old", "Spy"), (2, "Same", None), (3, None, "Spy")]
    )
    lines = [
        "movieId,title,genres",
        "1,Newer,War",
        "1,Newest,",
        "1,,Spy",
        "2,Same,",
        "3,Titled,Spy",
        "x,No id,Spy",
    ]
    append_table_file(
        tmp_path,
        "csv_lines",
        [(i, "movies", "a.csv", i, line) for i, line in enumerate(lines, 1)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            updates.upsert_movie_catalog(spark, str(tmp_path), str(tmp_path / "out"))
        ) == [
            (1, "Newest", "(no genres listed)", "updated"),
            (2, "Same", "(no genres listed)", "unchanged"),
            (3, "Titled", "Spy", "inserted"),
        ]


def test_snapshot_limits_files_merged_on_read(spark, tmp_path):
    def open_table():
        return IncrementalTable(spark, str(tmp_path), "k int, v int", ["k"])

    open_table().merge_all(
        {
            f"step-{step}": table(spark, "k int, v int", [(step % 2, step)])
            for step in range(17)
        }
    )
    open_table().merge("last", table(spark, "k int, v int", [(1, 99)]))
    open_table().merge("step-0", table(spark, "k int, v int", [(0, -1)]))
    assert collect_sorted_rows(open_table().read()) == [(0, 16), (1, 99)]
    assert len(open_table().read().inputFiles()) == 2


def test_compaction_limits_folder_count_and_preserves_batch_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelrank.sources.increments._FOLDERS_PER_MERGE", 3)
    IncrementalTable(spark, str(tmp_path), "v int").merge(
        "earlier", table(spark, "v int", [(-1,)])
    )
    incremental_table = IncrementalTable(spark, str(tmp_path), "v int")
    for step in range(22):
        incremental_table.merge(f"batch-{step}", table(spark, "v int", [(step,)]))
        assert len(files.list_complete_folders(spark, str(tmp_path))) <= 11
    reopened_table = IncrementalTable(spark, str(tmp_path), "v int")
    assert collect_sorted_rows(reopened_table.read()) == [
        (step,) for step in range(-1, 22)
    ]
    assert all(
        reopened_table.has(f"batch-{step}") for step in range(22)
    ) and not reopened_table.has("batch-22")
    assert (tmp_path / "0000000000-changes-earlier").exists()
