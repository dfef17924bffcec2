from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.frames import create_local_df
from tablewright.llm.documents import with_place
from tablewright.session import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_records,
    random_text,
)
from tests.support import bag, crash_at_commit, rows

QUESTION = random_text(25, "question")


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def assert_in_training_order(sharded_df, training_order):
    assignments = sorted(rows(sharded_df, "shard", "slot", "doc_id"))
    assert sorted(doc_id for *_, doc_id in assignments) == sorted(training_order)
    for _, shard_rows in groupby(assignments, key=lambda assignment: assignment[0]):
        remaining_ids = iter(training_order)
        assert all(doc_id in remaining_ids for *_, doc_id in shard_rows)


def test_pipeline_applies_every_stage(spark, folder):
    """Sources `a` and `b` have 25 and 45 of the 70 clean documents; their weights give targets of 50 and 20."""
    clean_records = [
        (i, random_text(100, i), "a" if i < 25 else "b") for i in range(70)
    ]
    rejected_texts = [
        "too short",
        "again " * 90,
        clean_records[3][1].upper(),
        f"{random_text(40, 'leak')} {QUESTION}",
    ]
    docs_df = documents(
        spark,
        [
            *clean_records,
            *((100 + i, text, "a") for i, text in enumerate(rejected_texts)),
        ],
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    sharded_df = corpus_pipeline.run(spark, folder)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert rows(sharded_df.filter("source = 'a'"), "doc_id", "text", "source") == bag(
        *clean_records[:25], *clean_records[:25]
    )
    source_b_rows = rows(sharded_df.filter("source = 'b'"), "doc_id", "text", "source")
    assert source_b_rows.total() == 20 and source_b_rows <= bag(*clean_records[25:])
    assert sorted(rows(sharded_df, "shard").values()) == [1] * 10 + [2] * 30


def test_sharding_preserves_training_order_with_or_without_materialization(
    spark, folder
):
    docs_df = documents(
        spark, [(i, random_text(20 + i % 9, i), "abc"[i % 3]) for i in range(400)]
    )
    mixed_df = corpus_pipeline.mixing(spark, docs_df, folder)
    training_order = [row.doc_id for row in mixed_df.collect()]
    assert_in_training_order(
        corpus_pipeline.sharding(spark, materialize(mixed_df), folder), training_order
    )
    assert_in_training_order(
        corpus_pipeline.sharding(spark, mixed_df, folder), training_order
    )
    descending_df = corpus_pipeline.sharding(
        spark, docs_df.orderBy("doc_id", ascending=False), folder
    )
    assert_in_training_order(descending_df, range(399, -1, -1))


def test_interrupted_run_resumes_and_writes_shards_in_training_order(
    spark, folder, store, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    records = [(i, random_text(20 + i % 9, i), "abc"[i % 3]) for i in range(200)]
    documents(spark, records).write.parquet(f"{folder}/documents.parquet")
    argv = [
        "--data-dir",
        folder,
        "--store",
        store.root.path,
        "--run-id",
        "one",
        "--shards-dir",
        f"{folder}/out",
    ]
    with crash_at_commit(2):
        corpus_pipeline.main(argv)
    mixing_table = store.reopened()["mixing"]
    corpus_pipeline.main(argv)

    assert store.reopened()["mixing"] == mixing_table
    stored_df, position_col = with_place(store.read(mixing_table))
    training_order = [
        doc_id
        for _, doc_id in sorted(stored_df.select(position_col, "doc_id").collect())
    ]
    assert f"sharding: {len(training_order)} rows" in capsys.readouterr().out
    assert_in_training_order(spark.read.parquet(f"{folder}/out"), training_order)


def test_sharding_accepts_in_memory_dataframe(spark, folder):
    docs_df = create_local_df(
        spark, edge_case_records(), "doc_id long, text string, source string"
    )
    assert rows(
        corpus_pipeline.sharding(spark, docs_df, folder), *docs_df.columns
    ) == bag(*edge_case_records())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input_and_preserves_columns(
    spark, folder, name, stage
):
    docs_df = documents(spark, edge_case_records())
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes + (
        [("shard", "int"), ("slot", "bigint")] if name == "sharding" else []
    )
    output_rows = result_df.collect()
    assert output_rows and {row[:3] for row in output_rows} <= set(edge_case_records())
    assert {
        row[column] for row in output_rows for column in CONFLICTING_COLUMN_NAMES
    } == {"extra"}
    assert stage(spark, documents(spark, []), folder).collect() == []
