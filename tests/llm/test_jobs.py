"""Test corpus jobs against their reference SQL and through the CLI."""

import duckdb

from reelrank.llm import jobs, jobs_sql
from reelrank.llm.__main__ import main
from tests.support import assert_same_rows


def query_documents(data_dir, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql).to_arrow_table()


def test_near_duplicates_match_reference_sql(spark, small_data):
    actual_df = jobs.near_duplicate_documents(spark, small_data)
    assert_same_rows(
        actual_df, query_documents(small_data, jobs_sql.NEAR_DUPLICATE_DOCUMENTS)
    )


def test_saved_mix_matches_sql_sizes_and_meets_budget(spark, tiny_data, tmp_path):
    main(["source_mix", "--data", tiny_data, "--save", str(tmp_path / "mix")], spark)
    mix_df = spark.read.parquet(str(tmp_path / "mix"))
    assert_same_rows(
        mix_df.select("doc_id", "size", "source_size"),
        query_documents(tiny_data, jobs_sql.WORD_COUNT_SIZES),
    )
    assert abs(mix_df.selectExpr("sum(taken) / sum(size)").first()[0] - 1.5) < 0.05


def test_line_dedup_leaves_no_duplicate_alphanumeric_lines(spark, tiny_data):
    texts = [
        row.text
        for row in jobs.documents_without_repeated_lines(spark, tiny_data).collect()
    ]
    lines = [
        line
        for text in texts
        for line in text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(texts) == 200 and len(lines) == len(set(lines)) > 1000
