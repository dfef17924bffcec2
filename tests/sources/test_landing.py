import pytest

from tablewright.frames import create_local_df
from tablewright.sources.landing import (
    FileLayout,
    LandingTable,
    check_headers,
    parse_lines,
    read_lines,
)
from tests.support import bag, crash_at_commit, largest_task_share, rows

LAYOUT = FileLayout("id int, note string", required=("id",))


@pytest.fixture
def delivery(spark):
    """Return a factory that builds a DataFrame of lines from synthetic files, some deliberately malformed."""

    def make_lines_df(**files):
        records = [
            (name, *numbered_line)
            for name, lines in files.items()
            for numbered_line in enumerate(lines, start=1)
        ]
        return create_local_df(
            spark, records, "file_name string, line_no bigint, line_text string"
        )

    return make_lines_df


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "long.csv": ["x" * (i % 9) for i in range(700)],
        "short.csv": ["a", "", "a"],
        "tiny.csv": ["b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, start=1)
    ]
    assert rows(read_lines(spark, str(tmp_path))) == bag(*expected)


def test_check_headers_classifies_each_file(delivery):
    lines_df = delivery(
        same=["id,note", ""],
        longer=["id,note,x"],
        swapped=["note,id"],
        padded=["id, note"],
    )
    assert rows(check_headers(lines_df, LAYOUT)) == bag(
        ("same", "match", "", 1),
        ("longer", "extended", "", 0),
        ("swapped", "reordered", "", 0),
        ("padded", "broken", "note", 0),
    )


def test_every_line_is_accepted_or_quarantined_with_raw_text(store, delivery):
    table = LandingTable(store, "landed", LAYOUT)
    table.land(
        delivery(
            good=["id,note", '1,"a,""b"""', "2,", "", '3,a"b', ",x", "x,y"],
            bad=["note,id", "1,a"],
        )
    )
    assert rows(table.accepted()) == bag(("good", 2, 1, 'a,"b"'), ("good", 3, 2, None))
    assert rows(table.quarantine()) == bag(
        ("good", 4, "", "shape"),
        ("good", 5, '3,a"b', "shape"),
        ("good", 6, ",x", "value"),
        ("good", 7, "x,y", "value"),
        ("bad", 2, "1,a", "header"),
    )


def test_landing_is_idempotent_across_reruns_and_restarts(store, delivery):
    initial_files = {"first": ["id,note", "1,a", "broken"]}
    LandingTable(store, "landed", LAYOUT).land(delivery(**initial_files))
    all_lines_df = delivery(**initial_files, second=["id,note", "2,b"])
    with crash_at_commit():
        LandingTable(store, "landed", LAYOUT).land(all_lines_df)
    table = LandingTable(store.reopened(), "landed", LAYOUT)
    table.land(all_lines_df)
    table.land(all_lines_df)
    assert rows(table.accepted(), "id") == bag((1,), (2,))
    assert table.quarantine().count() == 1


def test_large_file_is_parsed_in_parallel(spark, large_cluster):
    lines_df = spark.range(1, 40_000, numPartitions=16).selectExpr(
        "'huge' AS file_name",
        "id AS line_no",
        "IF(id = 1, 'id,note', concat(id, ',a')) AS line_text",
    )
    assert largest_task_share(parse_lines(lines_df, LAYOUT)) < 0.1
