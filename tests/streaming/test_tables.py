from dataclasses import replace

import pytest

from tablewright.frames import create_local_df
from tablewright.plans.keyed import UpsertTable
from tablewright.streaming.streams import run_available_now
from tablewright.streaming.tables import (
    TotalsTable,
    for_each_batch,
    merge_stream_into_table,
)
from tests.support import SimulatedCrash, bag, crash_at_commit, rows


@pytest.fixture
def inbox(inbox_of):
    return inbox_of("id int, version int, site string, amount int")


@pytest.fixture
def totals(store):
    """Return a factory that reopens the totals table, simulating a job restart. Negative amounts mark cancellations."""

    def reopen():
        orders = UpsertTable(store.reopened(), "orders", ["id"], "version")
        return TotalsTable(
            orders,
            "totals",
            exclude_cancelled,
            by=["site"],
            count="orders",
            sums={"revenue": "amount"},
        )

    def exclude_cancelled(orders_df):
        return orders_df.filter("amount IS NULL OR amount >= 0")

    return reopen


def test_corrections_retract_old_values_and_totals_are_current_after_each_batch(
    inbox, totals
):
    def run_batch(*records):
        inbox.deliver(*records)
        run_available_now(
            for_each_batch(inbox.stream(), totals().merge, inbox.checkpoint)
        )
        return rows(totals().read())

    assert run_batch((1, 2, "a", 10), (2, 1, None, None), (3, 1, "b", 5)) == bag(
        ("a", 1, 10), (None, 1, 0), ("b", 1, 5)
    )
    assert run_batch((1, 3, "b", 7), (2, 2, None, -1), (3, 1, "b", 5)) == bag(
        ("b", 2, 12)
    )
    assert run_batch((1, 1, "a", 99), (2, 3, None, 4)) == bag(
        ("b", 2, 12), (None, 1, 4)
    )


def test_merge_is_exactly_once_with_crashes_before_and_after_commit(inbox, totals):
    def merge_then_crash(batch_df):
        totals().merge(batch_df)
        raise SimulatedCrash("crashed after the commit")

    inbox.deliver((1, 1, "a", 10))
    with crash_at_commit():
        run_available_now(
            for_each_batch(inbox.stream(), totals().merge, inbox.checkpoint)
        )
    with pytest.raises(Exception, match="crashed after the commit"):
        run_available_now(
            for_each_batch(inbox.stream(), merge_then_crash, inbox.checkpoint)
        )
    inbox.deliver((2, 1, "a", 5))
    run_available_now(for_each_batch(inbox.stream(), totals().merge, inbox.checkpoint))
    assert rows(totals().read()) == bag(("a", 2, 15))


def test_rewrites_only_partitions_with_changed_totals(spark, totals):
    table = replace(totals(), partition="ascii(site)")
    schema = "id int, version int, site string, amount int"
    table.merge(
        create_local_df(
            spark, [(1, 1, "a", 10), (2, 1, "b", 5), (3, 1, None, 1)], schema
        )
    )
    site_a_files = {
        file for file in table.read().inputFiles() if f"={ord('a')}/" in file
    }
    table.merge(create_local_df(spark, [(2, 2, None, 6)], schema))
    assert rows(table.read()) == bag(("a", 1, 10), (None, 2, 7))
    assert site_a_files and site_a_files < set(table.read().inputFiles())


def list_table_folders(table):
    return [
        folder
        for suffix in ("base", "changes")
        for folder in table.store[f"{table.name}_{suffix}"].folders
    ]


def test_folder_count_stays_bounded_over_many_batches_and_full_replay_is_idempotent(
    inbox, store
):
    batches = [[(i, 0, "new", 1), (i // 2, i, "changed", i)] for i in range(1, 101)]
    for batch in batches:
        inbox.deliver(*batch)
    uncommitted_write = store.reopened().write("other", store.spark.range(1))
    table = UpsertTable(store, "orders", ["id"], "version")
    run_available_now(
        merge_stream_into_table(
            inbox.stream(maxFilesPerTrigger="1"),
            table,
            inbox.checkpoint,
            keep_versions=3,
        )
    )

    assert rows(table.read()) == bag(
        *{row[0]: row for row in sorted(sum(batches, []))}.values()
    )
    assert len(list_table_folders(table)) <= 16 and len(store.root.names("data")) <= 16
    assert store.read(uncommitted_write).count() == 1
    version_before_replay = store.version
    run_available_now(
        merge_stream_into_table(inbox.stream(), table, f"{inbox.checkpoint}-lost")
    )
    assert store.reopened().version == version_before_replay > 100


def test_crash_during_compaction_loses_no_data_and_restart_compacts(inbox, totals):
    for i in range(8):
        inbox.deliver((i, 0, "a", 1), (0, i + 1, "b", i))
    with crash_at_commit(9):
        run_available_now(
            merge_stream_into_table(
                inbox.stream(maxFilesPerTrigger="1"), totals(), inbox.checkpoint
            )
        )
    rows_before_restart = rows(totals().source.read())
    assert len(list_table_folders(totals().source)) == 15

    run_available_now(
        merge_stream_into_table(
            inbox.stream(maxFilesPerTrigger="1"),
            totals(),
            inbox.checkpoint,
            keep_versions=0,
        )
    )
    assert (
        len(list_table_folders(totals().source)) == 1
        and rows(totals().source.read()) == rows_before_restart
    )
    assert rows(totals().read()) == bag(("a", 7, 7), ("b", 1, 7))
