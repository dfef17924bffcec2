import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.errors import AuditFailedError, InvalidInputError, SchemaMismatchError
from tablewright.frames import create_local_df
from tablewright.jobs.upkeep import fold_changes, query_store
from tablewright.plans.keyed import UpsertTable
from tablewright.quality import audits
from tests.support import bag, crash_at_commit, rows


@pytest.fixture
def batch(spark):
    return lambda *records: create_local_df(
        spark, records, "id int, version int, text string"
    )


@pytest.fixture
def table(store, batch):
    table = UpsertTable(store, "t", ["id"], "version")
    table.merge(batch((1, 5, "a"), (2, 5, "b"), (3, 5, "c")))
    return table


def test_upsert_replaces_entire_row_only_for_higher_version(table, batch):
    table.merge(
        batch(
            (1, 6, "superseded"),
            (1, 7, None),
            (2, 4, "late"),
            (3, 5, "same version"),
            (4, 1, "d"),
        )
    )
    assert rows(table.read()) == bag(
        (1, 7, None), (2, 5, "b"), (3, 5, "c"), (4, 1, "d")
    )


def test_out_of_order_batches_converge_to_latest_row_per_key(store, batch):
    rng = random.Random(3)
    records = [
        (rng.randrange(25), version, rng.choice([None, "a", "b"]))
        for version in range(90)
    ] * 2
    rng.shuffle(records)
    for start in range(0, len(records), 45):
        table = UpsertTable(store.reopened(), "t", ["id"], "version")
        table.merge(batch(*records[start : start + 45]))
    assert rows(table.read()) == bag(*{row[0]: row for row in sorted(records)}.values())


def test_replayed_or_empty_batch_creates_no_commit(table, batch):
    table.merge(batch((1, 5, "a"), (2, 5, "b")))
    table.merge(batch())
    assert table.store.reopened().version == 1


def test_sparse_updates_write_only_changed_rows(spark, store):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root.path).rglob("*.parquet")
        )

    table = UpsertTable(store, "t", ["id"], "version")
    table.merge(spark.range(100_000).selectExpr("id", "1 AS version"))
    table.merge(spark.range(0, 100_000, 10_000).selectExpr("3 AS version", "id"))
    table.merge(spark.range(0, 100_000, 5_000).selectExpr("id", "2 AS version"))
    assert count_rows_on_disk() == 100_020
    assert rows(table.read().groupBy("version").count()) == bag(
        (1, 99_980), (2, 10), (3, 10)
    )


def test_merge_works_after_compacting_changes_into_base(table, batch):
    table.merge(batch((1, 6, "changed"), (4, 1, "new")))
    before = rows(table.read())
    fold_changes(table.store, "t")
    assert (
        rows(table.store.read("t_base")) == before
        and table.store.read("t_changes").isEmpty()
    )
    table.merge(batch((1, 6, "replayed"), (4, 2, "changed")))
    assert rows(
        query_store(table.store, "SELECT id FROM t WHERE text = 'changed'")
    ) == bag((1,), (4,))


def test_compacting_small_batches_does_not_rewrite_large_base(spark, store):
    table = UpsertTable(store, "t", ["id"], "version")
    table.merge(spark.range(100_000).selectExpr("id", "0 AS version"))
    (base_folder,) = store["t_base"].folders
    for version in range(1, 9):
        table.merge(
            create_local_df(
                spark,
                [(-version, version), (version % 2, version)],
                "id long, version int",
            )
        )
        table.tidy()
    assert (
        store["t_base"].folders[:-1] == (base_folder,)
        and len(store["t_changes"].folders) == 1
    )
    assert (
        rows(store.read("t_changes")) == bag((0, 8), (1, 7))
        and table.read().count() == 100_008
    )


def test_crash_during_merge_leaves_table_unchanged(table, batch):
    before = rows(table.read())
    with crash_at_commit():
        table.merge(batch((1, 6, "new")))
    assert (
        rows(UpsertTable(table.store.reopened(), "t", ["id"], "version").read())
        == before
    )


def test_rejects_invalid_batches(table, batch):
    before = rows(table.read())
    for invalid_record in ((None, 6, "x"), (1, None, "x")):
        with pytest.raises(InvalidInputError):
            table.merge(batch((2, 6, "fine"), invalid_record))
    with pytest.raises(SchemaMismatchError):
        table.merge(batch((1, 6, "x")).drop("text"))
    with pytest.raises(InvalidInputError):
        UpsertTable(table.store, "other", ["code"], "version").merge(batch())
    with pytest.raises(AuditFailedError):
        UpsertTable(
            table.store, "t", ["id"], "version", [audits.not_null("text")]
        ).merge(batch((1, 6, None)))
    assert rows(table.read()) == before
