import re
import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewright.llm.documents import with_place
from tablewright.llm.queries import ring_shards
from tablewright.llm.ring import assign_shards, write_shards
from tablewright.session import materialize
from tests.llm.corpus import documents, edge_case_records, sample_texts
from tests.support import bag, largest_task_share, physical_plan, rows


def assert_balanced_and_contiguous(assignments, n_shards):
    loads = Counter(shard for shard, _ in assignments.elements())
    assert assignments == bag(
        *[(shard, slot) for shard in range(n_shards) for slot in range(loads[shard])]
    )
    assert max(loads.values()) - min(loads[shard] for shard in range(n_shards)) <= 1


def test_clockwise_probing_skips_only_full_shards(spark):
    nodes_df = spark.range(7).selectExpr(
        "id AS shard", "explode(sequence(1, 3)) AS node"
    )
    ring = sorted(rows(nodes_df.selectExpr("xxhash64(shard, node)", "shard")))
    keys_df = spark.range(2100).selectExpr("id AS doc_id", "xxhash64(id) AS angle")
    assignments = assign_shards(keys_df, 7, virtual_nodes=3, slack=0.25).collect()
    loads = Counter(row.shard for row in assignments)
    assert max(loads.values()) == 375
    for row in assignments:
        point = bisect_left(ring, (row.angle,))
        while (shard := ring[point % len(ring)][1]) != row.shard:
            assert loads[shard] == 375
            point += 1


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(n_rows, n_shards):
        return rows(
            assign_shards(spark.range(n_rows).toDF("doc_id"), n_shards),
            "doc_id",
            "shard",
        )

    baseline = get_assignments(20_000, 40)
    assert (baseline - get_assignments(20_000, 41)).total() < 0.08 * 20_000
    assert (baseline - get_assignments(20_200, 40)).total() < 0.04 * 20_000


def test_hot_key_does_not_skew_shards_or_tasks(spark, large_cluster):
    docs_df = documents(
        spark, [(i, "text", f"site{i}" if i % 3 else "hot") for i in range(9000)]
    )
    sharded_df = assign_shards(docs_df, 7, key="source")
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 7)
    assert largest_task_share(sharded_df) < 0.15
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(sharded_df)
    )


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, edge_case_records()).selectExpr("*", "'old' AS shard")
    write_shards(assign_shards(docs_df, 4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text", "source") == bag(*edge_case_records())
    assert_balanced_and_contiguous(rows(written_df, "shard", "slot"), 4)
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in (tmp_path / "shards").rglob("*.parquet")
    ]
    assert sorted(slots) == [[0, 1], [0, 1], [0, 1, 2], [0, 1, 2]]


@pytest.mark.parametrize("position", ["-id", "id DIV 500", "CAST(NULL AS long)"])
def test_order_column_determines_slots_but_not_shards(spark, large_cluster, position):
    docs_df = spark.range(6000).selectExpr("id AS doc_id", f"{position} AS position")
    sharded_df = assign_shards(docs_df, 3, order="position")
    assert largest_task_share(sharded_df) < 0.2
    sharded_df = materialize(sharded_df)
    assert rows(sharded_df, "doc_id", "shard") == rows(
        assign_shards(docs_df, 3), "doc_id", "shard"
    )
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 3)
    read_order = [
        (shard, position or 0)
        for shard, _, position in sorted(rows(sharded_df, "shard", "slot", "position"))
    ]
    assert read_order == sorted(read_order)


def test_row_position_follows_sort_order_regardless_of_file_size(spark, large_cluster):
    variable_width_df = spark.range(200).selectExpr(
        "id", "repeat(sha2(string(id), 256), int(id)) AS _metadata"
    )
    stored_df = materialize(variable_width_df.orderBy("id"))
    assert with_place(stored_df)[0] is stored_df
    for df, position_col in map(
        with_place, (stored_df, variable_width_df.orderBy("id"))
    ):
        assert [
            row.id for row in sorted(df.select(position_col, "id").collect())
        ] == list(range(200))


def test_large_shard_is_written_in_parallel_in_slot_order(
    spark, large_cluster, tmp_path
):
    write_shards(
        spark.range(4000).selectExpr("int(id % 2) AS shard", "id DIV 2 AS slot"),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 8
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(2000))


def test_sample_corpus_is_sharded_completely_and_evenly(spark, sample_tables):
    sharded_df = ring_shards(spark, sample_tables)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts(sample_tables)
    ]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == bag(*expected)
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 40)
