from pyspark.sql.functions import col, upper, when

from tablewright.frames import create_local_df
from tablewright.plans.deferred import DeferredRowsTable
from tests.support import bag, crash_at_commit, rows


def make_lookup_up_to(max_id):
    return lambda pending_df: pending_df.withColumn(
        "found_by", when(col("id") <= max_id, max_id)
    )


def test_each_row_is_finished_exactly_once_or_stays_deferred(spark, store):
    def open_table():
        return DeferredRowsTable(store.reopened(), "t", ["id"], "found_by IS NOT NULL")

    open_table().run(make_lookup_up_to(0), arrivals=spark.range(3))
    with crash_at_commit():
        open_table().run(make_lookup_up_to(9))
    open_table().run(make_lookup_up_to(1))
    open_table().run(make_lookup_up_to(3), arrivals=spark.range(5))
    assert rows(open_table().finished()) == bag((0, 0), (1, 1), (2, 3), (3, 3))
    assert rows(open_table().deferred()) == bag((4,))


def test_correction_resolves_deferred_row_but_does_not_update_finished_row(
    spark, store
):
    table = DeferredRowsTable(store, "t", ["id"], "weather IS NOT NULL")
    initial_records = [(None, 1), ("north", 2), (None, 3)]
    corrections = [("south", 1), ("west", 2)]
    for records in (initial_records, corrections, corrections):
        orders_df = create_local_df(spark, records, "site string, id int")
        table.run(
            lambda pending_df: pending_df.withColumn("weather", upper("site")),
            orders_df,
        )
    assert rows(table.finished()) == bag(("south", 1, "SOUTH"), ("north", 2, "NORTH"))
    assert rows(table.deferred()) == bag((None, 3))
