"""Test the corpus pipeline on a synthetic corpus with rows that exercise each stage."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from reelrank.llm.batches import slices
from reelrank.llm.pieces import load_codec
from tests.llm.support import (
    COLLIDING_COLUMNS,
    generate_random_words,
    colliding_columns_preserved,
)
from tests.support import append_table_file

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_data_folder(data_dir, rows, labels):
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or "")))) for row in rows
    ]
    docs_table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in COLLIDING_COLUMNS:
        docs_table = docs_table.append_column(
            name, pa.array([name] * len(docs_table), pa.string())
        )
    append_table_file(data_dir, "documents", docs_table)
    labels_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    append_table_file(
        data_dir,
        "labels",
        pa.table([list(labels), list(labels.values())], schema=labels_schema),
    )
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input rows of each pipeline stage, keyed by stage name."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs, sf_dir):
            captured_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_each_stage_removes_only_expected_content(spark, tmp_path, stage_inputs):
    rng = random.Random(5)
    clean = [
        (n, " ".join(generate_random_words(rng, 60)), ["a", "b", None][n % 3])
        for n in range(60)
    ]
    toxic = [
        (n, " ".join([*generate_random_words(rng, 60), "you stupid idiot"]), "a")
        for n in range(100, 120)
    ]
    with_duplicate_line = (200, f"something new\n{clean[1][1]}", "a")
    exact_duplicate = (201, clean[2][1], "a")
    rewrapped_duplicate = (202, clean[3][1].replace(" ", "\n", 30), "b")
    edge_cases = [(300, None, None), (301, "", "a"), (None, "no id", "b")]
    rows = [
        *clean,
        *toxic,
        with_duplicate_line,
        exact_duplicate,
        rewrapped_duplicate,
        clean[4],
        *edge_cases,
    ]
    data_dir = write_data_folder(
        tmp_path,
        rows,
        {row[0]: int(row in toxic) for row in [*clean[:50], *toxic[:16]]},
    )

    output_rows = load_codec().decode(corpus_pipeline.run(spark, data_dir)).collect()

    input_counts = {
        name: Counter(row[:3] for row in stage_rows)
        for name, stage_rows in stage_inputs.items()
    }
    line_deduplicated = (200, "something new", "a")
    assert input_counts["line_dedup"] == Counter(rows) - Counter(toxic)
    assert input_counts["near_dedup"] == Counter(
        [*clean, line_deduplicated, rewrapped_duplicate, clean[4], *edge_cases]
    )
    assert input_counts["mixing"] == Counter([*clean, line_deduplicated, *edge_cases])
    assert (
        set(input_counts["sentencepiece"]) <= set(input_counts["mixing"])
        and max(input_counts["sentencepiece"].values()) == 2
    )
    assert abs(sum(len(row.text.split()) for row in output_rows) - 1.5 * 3604) <= 90
    assert (
        Counter((row.doc_id, row.text, row.source) for row in output_rows)
        == input_counts["sentencepiece"]
    )
    assert colliding_columns_preserved(output_rows) and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    assert {tuple(stage_rows[0].asDict()) for stage_rows in stage_inputs.values()} == {
        (*DOCUMENTS_SCHEMA.names, *COLLIDING_COLUMNS)
    }


def test_toxicity_stage_leaves_no_text_copy_in_checkpoint_dir(spark, tmp_path):
    rng = random.Random(6)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows = [
        (doc_id, " ".join(generate_random_words(rng, 2000)), "a")
        for doc_id in range(50)
    ]
    data_dir = write_data_folder(tmp_path, rows, {0: 0})
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    filtered_df = corpus_pipeline.without_toxic_documents(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(row[:3] for row in filtered_df.collect()) == rows
    leftover_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert leftover_bytes < sum(len(text) for _, text, _ in rows) / 10


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, [], {})).collect() == []
    )


def test_encoder_receives_small_batches_and_session_conf_is_unchanged(
    spark, monkeypatch
):
    def slice_with_size_check(batch, slice_bytes):
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return slices(batch, slice_bytes)

    monkeypatch.setattr("reelrank.llm.frames.slices", slice_with_size_check)
    docs_df = spark.range(0, 400, 1, 1).selectExpr(
        "repeat(concat(id, ' a '), 2000) AS text"
    )
    original_conf = spark.conf.getAll
    assert (
        corpus_pipeline.as_token_ids(spark, docs_df, "")
        .filter("n_tokens >= 4000")
        .count()
        == 400
    )
    assert spark.conf.getAll == original_conf


def test_stages_limit_arrow_batch_size(spark, tmp_path, monkeypatch):
    def slice_with_size_check(batch, slice_bytes):
        if batch.nbytes > 1 << 19:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return slices(batch, slice_bytes)

    monkeypatch.setattr("reelrank.llm.frames.slices", slice_with_size_check)
    data_dir = write_data_folder(
        tmp_path,
        [(doc_id, f"{doc_id} a " * 2000, "a") for doc_id in range(100)],
        {0: 0},
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "near_dedup", "sentencepiece"):
        assert stages[name](spark, docs_df, data_dir).count() == 100
