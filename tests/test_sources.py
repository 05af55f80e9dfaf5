"""Tests for CSV input, Parquet caching, database access and scratch storage."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from reelrank.errors import MissingColumnError, MissingInputError
from reelrank.plans.ingestion import write_ratings_by_year
from reelrank.sources import csv_files, files, scratch
from reelrank.sources.tables import read_table
from tests.support import LARGE_ID, append_table_file, collect_sorted_rows, table


def write_csv_file(path: Path, *lines: str) -> str:
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_read_csv_sets_malformed_fields_to_null_and_keeps_the_row(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        f"{LARGE_ID},2,4.5,3,surplus",
        "",
        "1,2",
        f"{'9' * 23},1.0,NaN,2024-01-01",
        ",,,",
        "1,2,4d,-3",
    ]
    path = write_csv_file(
        tmp_path / "ratings.csv", "userId,movieId,rating,timestamp", *lines
    )
    assert collect_sorted_rows(csv_files.read_csv(spark, path, "ratings")) == [
        (None, None, None, None),
        (None, None, None, None),
        (1, 2, None, None),
        (1, 2, None, -3),
        (LARGE_ID, 2, 4.5, 3),
    ]


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_csv_file(
        tmp_path / "a 1.csv",
        "\ufeffmovieId,timestamp,note,userId,rating",
        "2,3,x,1,4.5",
        ",,x,,Infinity",
    )
    write_csv_file(tmp_path / "b.csv", '"user_id",rating,movie_id,ts', "5,1.5,6,7")
    ratings_df = csv_files.read_input(spark, str(tmp_path), "ratings")
    assert collect_sorted_rows(ratings_df) == [
        (None, None, float("inf"), None),
        (1, 2, 4.5, 3),
        (5, 6, 1.5, 7),
    ]
    write_csv_file(tmp_path / "c.csv", "userId,movieId,timestamp", "1,2,3")
    with pytest.raises(MissingColumnError, match="c.csv has no column rating"):
        csv_files.read_input(spark, str(tmp_path), "ratings")


def test_parquet_reader_resolves_column_aliases_and_rejects_missing_columns(
    spark, tmp_path
):
    aliased_columns = {
        "tag": [" A"],
        "timestamp": [3],
        "movieId": [2],
        "userId": [LARGE_ID],
        "note": [0],
    }
    append_table_file(tmp_path, "movie_tags", pa.table(aliased_columns))
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "movie_tags")) == [
        (LARGE_ID, 2, " A", 3)
    ]
    append_table_file(tmp_path, "movie_tags", [(4, 5, "", 6)])
    tags_df = csv_files.read_input(spark, str(tmp_path / "movie_tags.parquet"), "tags")
    assert collect_sorted_rows(tags_df) == [(4, 5, "", 6), (LARGE_ID, 2, " A", 3)]
    append_table_file(
        tmp_path, "movies", pa.table({"movie_id": [1], "genres": ["War"]})
    )
    with pytest.raises(MissingColumnError, match="movies.parquet has no column title"):
        read_table(spark, str(tmp_path), "movies")


def test_read_table_supports_predicate_pushdown(spark, tiny_data):
    plan = (
        read_table(spark, tiny_data, "ratings")
        .filter("user_id = 7")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(user_id,7)" in plan


def test_raw_csv_lines_parse_identically_from_files_and_dataframe(spark, tmp_path):
    raw_lines = [
        "movieId,title,genres",
        '1,"Été, ""42""",A|B',
        "2,  padded\\ ,",
        '3,"",  ',
        "  ",
        "#4,x,y",
    ]
    lines_df = table(
        spark,
        "csv_lines",
        [(i, "movies", "_a b.csv", i, line) for i, line in enumerate(raw_lines, 1)],
    )
    null_id_rows = [(None, None, None), (None, "x", "y")]
    expected = [
        *null_id_rows,
        (1, 'Été, "42"', "A|B"),
        (2, "  padded\\ ", None),
        (3, None, "  "),
    ]
    csv_files.write_lines_as_csv(lines_df, str(tmp_path / "drop"))
    dataset_dir = csv_files.get_dataset_folder(str(tmp_path / "drop"), "movies")
    assert (
        collect_sorted_rows(csv_files.read_csv(spark, dataset_dir, "movies"))
        == expected
    )
    assert (
        collect_sorted_rows(csv_files.parse_lines(lines_df, "movies").drop("line_id"))
        == expected
    )


def test_parquet_cache_is_used_only_when_complete(spark, tmp_path):
    def load_movies(source_path):
        df, source_format = csv_files.load_with_parquet_cache(
            spark, source_path, str(tmp_path / "movies.parquet"), "movies"
        )
        return collect_sorted_rows(df), source_format

    append_table_file(tmp_path, "movies", [(9, "half written", None)])
    with pytest.raises(MissingInputError, match="nowhere.csv"):
        load_movies(str(tmp_path / "nowhere.csv"))
    assert load_movies(
        write_csv_file(tmp_path / "movies.csv", "movieId,title,genres", "1,A,B")
    ) == ([(1, "A", "B")], "csv")
    assert load_movies(str(tmp_path / "nowhere.csv")) == ([(1, "A", "B")], "parquet")


def test_late_arriving_ratings_are_partitioned_by_event_year_idempotently(
    spark, tmp_path
):
    append_table_file(tmp_path, "ratings", [(1, 1, 2.0, 0), (1, 1, 4.0, 1_700_000_000)])
    append_table_file(
        tmp_path, "later_ratings", [(1, 2, 5.0, 60, 1), (1, 2, None, 60, 1)]
    )
    for _ in range(2):
        report_df = write_ratings_by_year(spark, str(tmp_path), str(tmp_path / "out"))
        assert collect_sorted_rows(report_df) == [(1970, 1, 2, 3.5), (2023, 11, 1, 4.0)]
    assert sorted(path.name for path in tmp_path.glob("out/*/event_*")) == [
        "event_year=1970",
        "event_year=2023",
    ]


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.store(spark.range(3), "numbers").inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in scratch.checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_workspace_deletes_intermediate_files_but_keeps_result(spark):
    with scratch.ScratchWorkspace(spark, "test") as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = workspace.result(intermediate_df)
        paths = intermediate_df.inputFiles()
    assert (
        result_df.count() == 3
        and paths
        and not any(files.exists(spark, path) for path in paths)
    )
