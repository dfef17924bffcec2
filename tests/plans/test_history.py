import pytest

from tablewright.errors import InvalidInputError, SchemaMismatchError
from tablewright.frames import create_local_df
from tablewright.plans.history import HistoryTable
from tests.support import bag, day, rows

# Maps day of January to (id, tier, seats) rows. Tier is tracked and seats is not. There is no snapshot on the 4th.
SNAPSHOTS = {
    1: [(1, "basic", 1), (2, None, 1)],
    2: [(1, "gold", 2), (2, None, 2), (2, None, 2)],
    3: [(1, "basic", 3)],
    5: [(1, "basic", 5), (2, None, 5)],
}
FIRST_KEY_VERSIONS = [
    (1, "basic", 1, day(1), day(2)),
    (1, "gold", 2, day(2), day(3)),
    (1, "basic", 3, day(3), None),
]


@pytest.fixture
def snapshots(spark):
    def make_snapshots(*days):
        records = [
            (*row, day(day_number))
            for day_number in days
            for row in SNAPSHOTS[day_number]
        ]
        return create_local_df(
            spark, records, "id int, tier string, seats int, at timestamp_ntz"
        )

    return make_snapshots


@pytest.fixture
def table(store):
    return HistoryTable(store, "t", ["id"])


@pytest.mark.parametrize(
    "runs",
    [[(1, 2, 3, 5)], [(), (1,), (2,), (3,), (5,)], [(1, 2), (1, 2), (2, 3, 5), (3, 5)]],
)
def test_scd2_by_column_is_independent_of_batching_and_replays(table, snapshots, runs):
    for days in runs:
        table.load_snapshots(snapshots(*days), "at", ["tier"])
    assert rows(table.read()) == bag(
        *FIRST_KEY_VERSIONS, (2, None, 1, day(1), day(3)), (2, None, 5, day(5), None)
    )


def test_missing_key_stays_open_when_close_missing_is_false(table, snapshots):
    for days in ((1, 2, 3), (5,)):
        table.load_snapshots(snapshots(*days), "at", ["tier"], close_missing=False)
    assert rows(table.read()) == bag(*FIRST_KEY_VERSIONS, (2, None, 1, day(1), None))


def test_scd2_by_time_ignores_late_and_replayed_rows(table, snapshots):
    for days in ((1, 3), (2, 5), (2, 5)):
        table.load_changes(snapshots(*days), "at")
    assert rows(table.read(), "id", "valid_from", "valid_to") == bag(
        *[(1, day(1), day(3)), (1, day(3), day(5)), (1, day(5), None)],
        *[(2, day(1), day(2)), (2, day(2), day(5)), (2, day(5), None)],
    )
    assert rows(table.current(), "id", "seats") == bag((1, 5), (2, 5))


def test_closed_versions_are_never_rewritten(table, snapshots):
    table.load_changes(snapshots(1, 2), "at")
    closed_files = set(table.read().inputFiles()) - set(table.current().inputFiles())
    table.load_changes(snapshots(3, 5), "at")
    assert closed_files and closed_files < set(table.read().inputFiles())


def test_point_in_time_join_matches_valid_version_and_returns_null_in_gaps(
    spark, table, snapshots
):
    table.load_snapshots(snapshots(*SNAPSHOTS), "at", ["tier"])
    records = [("at a change", 1, day(2)), ("in a gap", 2, day(3)), ("now", 2, day(30))]
    facts_df = create_local_df(spark, records, "name string, id int, at timestamp_ntz")
    joined_df = table.join_to(facts_df, fact_id="name", fact_time="at")
    assert rows(joined_df, "name", "seats") == bag(
        ("at a change", 2), ("in a gap", None), ("now", 5)
    )


def test_rejects_invalid_batches(table, snapshots):
    table.load_changes(snapshots(1), "at")
    with pytest.raises(SchemaMismatchError):
        table.load_changes(snapshots(2).drop("seats"), "at")
    with pytest.raises(InvalidInputError):
        table.load_changes(snapshots(2).replace(2, None, "id"), "at")
    assert table.read().count() == 2


@pytest.mark.parametrize("per_commit", [1, 2, 100])
def test_history_is_independent_of_snapshots_per_commit(
    spark, store, monkeypatch, per_commit
):
    monkeypatch.setattr("tablewright.plans.history.SNAPSHOTS_PER_COMMIT", per_commit)
    daily_plans = {1: "aab-b", 2: "c-ccd", 3: "--e--"}
    records = [
        (key, plan, day(n))
        for key, plans in daily_plans.items()
        for n, plan in enumerate(plans, 1)
        if plan != "-"
    ]
    schema = "id int, plan string, at timestamp_ntz"
    table = HistoryTable(store, "accounts", ["id"])

    with pytest.raises(InvalidInputError):
        table.load_snapshots(
            create_local_df(spark, [*records, (None, "a", day(9))], schema),
            "at",
            ["plan"],
        )
    assert "accounts_open" not in store

    table.load_snapshots(create_local_df(spark, records, schema), "at", ["plan"])
    closed_versions = [
        (1, "a", 1, 3),
        (1, "b", 3, 4),
        (2, "c", 1, 2),
        (2, "c", 3, 5),
        (3, "e", 3, 4),
    ]
    expected_closed = [
        (key, plan, day(start), day(end)) for key, plan, start, end in closed_versions
    ]
    expected_open = [(1, "b", day(5), None), (2, "d", day(5), None)]
    assert rows(table.read(), "id", "plan", "valid_from", "valid_to") == bag(
        *expected_closed, *expected_open
    )
