from datetime import datetime

import pytest

from tablewright.errors import AuditFailedError, DeclarationError, SchemaMismatchError
from tablewright.frames import create_local_df
from tablewright.plans.time_range import TimeRangeTable
from tablewright.quality import audits
from tests.support import bag, crash_at_commit, day, rows


@pytest.fixture
def model(spark):
    return lambda *records: create_local_df(
        spark, records, "at timestamp_ntz, text string"
    )


@pytest.mark.parametrize("partition", ["day", "month"])
def test_replace_overwrites_entire_range_and_preserves_other_rows(
    store, model, partition
):
    table = TimeRangeTable(store, "t", "at", partition=partition)
    table.backfill(
        model(
            (None, "undated"),
            (day(1), "a"),
            (day(2), "b"),
            (day(3), "c"),
            (day(3, 12), "d"),
        ),
        day(4),
    )
    for _ in range(2):
        table.replace(
            model((day(2), "B"), (day(4), "outside"), (None, "outside")),
            [(day(2), day(3, 12))],
        )
        assert rows(table.read()) == bag(
            (None, "undated"), (day(1), "a"), (day(2), "B"), (day(3, 12), "d")
        )


def test_partitions_outside_range_are_neither_rewritten_nor_scanned(store, model):
    table = TimeRangeTable(store, "t", "at")
    table.backfill(model((day(1), "a"), (day(2), "b")), day(3))
    (first_day_file,) = table.read([(day(1), day(2))]).inputFiles()
    table.replace(model((day(2), "B")), [(day(2), day(3))])
    assert first_day_file in table.read().inputFiles()


def test_fill_loads_only_elapsed_unprocessed_days_and_marks_empty_days_processed(
    store, model
):
    def run_fill(as_of, *records):
        return TimeRangeTable(store.reopened(), "t", "at").fill(
            lambda _: model(*records), day(1), as_of
        )

    assert run_fill(day(3, 6), (day(1), "a"), (day(3), "unfinished")) == [
        (day(1), day(3))
    ]
    assert run_fill(day(3, 9), (day(1), "rerun")) == []
    assert run_fill(day(4, 6), (day(2), "late"), (day(3), "c")) == [(day(3), day(4))]
    assert rows(TimeRangeTable(store.reopened(), "t", "at").read()) == bag(
        (day(1), "a"), (day(3), "c")
    )


def test_gaps_between_processed_ranges_are_pending(store, model):
    table = TimeRangeTable(store, "t", "at", interval="hour")
    table.replace(model(), [(day(1, 2), day(1, 4)), (day(9), day(10))])
    assert table.pending(day(1), datetime(2024, 1, 1, 6, 30)) == [
        (day(1), day(1, 2)),
        (day(1, 4), day(1, 6)),
    ]
    late_df = model(
        (datetime(2024, 1, 1, 3, 15), "stale"),
        (day(1, 5), "still pending"),
        (None, "undated"),
    )
    assert table.processed_at(late_df, "at") == [(day(1, 3), day(1, 4))]


def test_rerun_after_crash_before_commit_creates_no_duplicates(store, model):
    with crash_at_commit():
        TimeRangeTable(store, "t", "at").fill(
            lambda _: model((day(1), "a")), day(1), day(2)
        )
    table = TimeRangeTable(store.reopened(), "t", "at")
    table.fill(lambda _: model((day(1), "a")), day(1), day(2))
    assert rows(table.read()) == bag((day(1), "a"))


def test_unready_day_stays_pending_without_blocking_other_days(store, model):
    table = TimeRangeTable(store, "t", "at")
    ready_condition = "bool_and(text = 'final')"
    source_df = model((day(1), "draft"), (day(2), "final"))
    assert table.replace(
        source_df, table.ready(source_df, ready_condition, day(1), day(4))
    ) == [(day(2), day(3))]
    assert table.ready(
        model((day(1), "final"), (day(2), "final")), ready_condition, day(1), day(4)
    ) == [(day(1), day(2))]


def test_rejects_invalid_loads_and_keeps_range_pending(store, model):
    table = TimeRangeTable(store, "t", "at", audits=[audits.not_null("text")])
    table.backfill(model((day(1), "a")), day(2))
    with pytest.raises(SchemaMismatchError):
        table.replace(model().drop("text"), [(day(2), day(3))])
    with pytest.raises(AuditFailedError):
        table.replace(model((day(2), None)), [(day(2), day(3))])
    with pytest.raises(DeclarationError):
        table.replace(model(), [(day(3), day(2))])
    assert table.pending(day(1), day(3)) == [(day(2), day(3))]
