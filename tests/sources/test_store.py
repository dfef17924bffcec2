from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tablewright.errors import (
    CommitConflictError,
    DeclarationError,
    SchemaMismatchError,
    TableNotFoundError,
)
from tests.support import bag, rows


def test_writes_are_invisible_until_atomic_multi_table_commit(spark, store):
    builds = store.write_all({"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(TableNotFoundError):
        store.reopened().read("a")
    store.commit(builds)
    reader = store.reopened()
    assert (reader.version, reader.names(), reader.read("b").count()) == (
        1,
        ["a", "b"],
        3,
    )


def test_reader_keeps_its_snapshot_when_table_is_overwritten(spark, store):
    store.commit({"t": store.write("t", spark.range(2))})
    snapshot_df = store.read("t")
    superseded_locations = store.locations("t")
    store.commit({"t": store.write("t", snapshot_df.filter("id = 1"))})
    assert (snapshot_df.count(), store.read("t").count()) == (2, 1)
    assert store.unused_locations() == superseded_locations


def test_reopened_store_reads_latest_commit(spark, store):
    build = store.write("t", spark.range(1))
    for commit_number in range(1, 12):
        store.commit({"t": build.noting(number=commit_number)})
        assert store.reopened().notes("t") == {"number": commit_number}


def test_concurrent_writer_raises_commit_conflict(spark, store):
    concurrent_writer = store.reopened()
    store.commit({"t": store.write("t", spark.range(1))})
    with pytest.raises(CommitConflictError):
        concurrent_writer.commit({"t": concurrent_writer.write("t", spark.range(5))})
    assert store.reopened().read("t").count() == 1


def test_append_rejects_mismatched_schema_or_format(spark, store):
    store.append({"t": store.write("t", spark.range(1))})
    with pytest.raises(SchemaMismatchError):
        store.append({"t": store.write("t", spark.range(1).toDF("other"))})
    with pytest.raises(DeclarationError):
        store.append({"t": store.write("t", spark.range(1), format="json")})


def test_compaction_reduces_file_count_and_preserves_rows_and_metadata(spark, store):
    for start in range(3):
        store.append({"t": store.write("t", spark.range(start, 20)).noting(last=start)})
    uncompacted_df = store.read("t")
    store.compact("t")
    assert rows(store.read("t")) == rows(uncompacted_df) and store.notes("t") == {
        "last": 2
    }
    assert len(store.read("t").inputFiles()) < len(uncompacted_df.inputFiles())


def test_selects_partitions_by_value_including_null(spark, store):
    build = store.write(
        "t",
        spark.range(3).selectExpr("nullif(id, 0) AS part", "id"),
        partition_by="part",
    )
    assert rows(store.read(build.only([None, 2]))) == bag((None, 0), (2, 2))
    assert rows(store.read(build.without([None, 2]))) == bag((1, 1))
    assert store.read(build.only([])).schema == store.read(build).schema
    with pytest.raises(DeclarationError):
        store.write(
            "t",
            spark.range(3).selectExpr("string(id) AS part", "id"),
            partition_by="part",
        )


def test_clustering_sorts_within_files_and_spreads_skewed_key(
    spark, store, large_cluster
):
    df = spark.range(20_000).selectExpr(
        "0 AS part", "IF(id % 3 = 0, 0, hash(id)) AS key", "id"
    )
    (partition_dir,) = store.locations(
        store.write("t", df, partition_by="part", cluster_by=["key", "id"])
    )
    keys_per_file = [
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in Path(partition_dir).glob("*.parquet")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert max(map(len, keys_per_file)) < 2000


def test_write_split_treats_null_predicate_as_unmatched(spark, store):
    matched, unmatched = store.write_split("t", spark.range(3), "nullif(id, 0) = 1")
    assert (rows(store.read(matched)), rows(store.read(unmatched))) == (
        bag((1,)),
        bag((0,), (2,)),
    )


def test_task_retries_do_not_duplicate_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    source_df = spark.range(50_000, numPartitions=2)
    build = store.write(
        "t", source_df.mapInArrow(fail_on_first_attempt, source_df.schema)
    )
    assert rows(store.read(build)) == rows(source_df)


def test_merge_appends_compacts_by_generation_and_preserves_rows_and_metadata(
    spark, store
):
    folder_history = []
    for i in range(9):
        store = store.reopened()
        store.append(
            {"log": store.write("log", spark.range(i, i + 1, 1, 1)).noting(last=i)}
        )
        store.merge_appends("log", at_once=3)
        folder_history.append(store["log"].folders)
    assert [len(folders) for folders in folder_history] == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert folder_history[2][0] == folder_history[7][0]
    assert (rows(store.read("log")), store.notes("log")["last"]) == (
        rows(spark.range(9)),
        8,
    )
