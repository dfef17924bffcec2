import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.time import truncate_datetime
from tablewright.jobs.metrics import models
from tablewright.jobs.metrics.requests import (
    buyer_activity,
    daily_buyers,
    publish_daily_buyers,
)
from tablewright.jobs.raw import RawTables
from tablewright.semantic import (
    DistinctRollup,
    Measure,
    Periods,
    SemanticLayer,
    SemanticModel,
)
from tablewright.session import materialize
from tests.support import bag, rows

IDS = [None, 0, 1, 31, 32, 63, 64, 65, -1, -64, -65, 2**32, 2**63 - 1, -(2**63)]
RESULT_COLUMNS = (
    "granularity",
    "period_start",
    "size(grouped_by)",
    "site",
    "distinct_ids",
    "retained_ids",
    "new_ids",
)


def visits(count, seed=0):
    rng = random.Random(seed)
    start = datetime(2023, 12, 20, 23)
    timestamps = [
        None,
        *(start + timedelta(days) for days in (*range(30), *range(100, 140), 400)),
    ]
    return [
        (rng.choice(IDS), rng.choice([None, "a", "b"]), rng.choice(timestamps))
        for _ in range(count)
    ]


def make_rollup(events_df, measure="visitors", granularity="day"):
    measures = [
        Measure("visitors", "count_distinct", "id"),
        Measure("odd_visitors", "count_distinct", "id", filters=["id % 2 != 0"]),
        Measure("sites", "count_distinct", "site"),
        Measure("visits", "count"),
    ]
    return DistinctRollup(
        SemanticModel("v", events_df, ["site", "at"], measures),
        measure,
        ["site"],
        "at",
        granularity,
    )


def make_events_df(spark, records):
    return create_local_df(spark, records, "id long, site string, at timestamp_ntz")


def reference_distinct_counts(records, granularities):
    ids_by_group = defaultdict(lambda: defaultdict(set))
    for visitor_id, site, event_time in (
        record for record in records if None not in (record[0], record[2])
    ):
        for granularity in granularities:
            for group in ((0, None), (1, site)):
                ids_by_group[granularity, group][
                    truncate_datetime(event_time, granularity)
                ].add(visitor_id)
    for (granularity, group), ids_by_period in ids_by_group.items():
        for start, ids in ids_by_period.items():
            previous_ids = ids_by_period.get(
                truncate_datetime(start - timedelta(1), granularity), set()
            )
            seen_ids = set().union(
                *(
                    period_ids
                    for period_start, period_ids in ids_by_period.items()
                    if period_start < start
                )
            )
            yield granularity, start, *group, len(ids), len(ids & previous_ids), len(
                ids - seen_ids
            )


def test_counts_match_set_based_reference_with_overlapping_appends(spark):
    records = visits(150)
    granularities = ["day", "week", "month", "quarter", "year"]
    first_rollup, second_rollup = (
        make_rollup(make_events_df(spark, batch))
        for batch in (records[:100], records[60:])
    )
    counts_df = first_rollup.counts(
        materialize(first_rollup.build().union(second_rollup.build())),
        granularities,
        [["site"], []],
    )
    assert rows(counts_df.selectExpr(*RESULT_COLUMNS)) == bag(
        *reference_distinct_counts(records, granularities)
    )


def test_bitmaps_decode_to_ids_matching_measure_filters(spark):
    rollup = make_rollup(make_events_df(spark, visits(300)), "odd_visitors")
    assert set(rows(rollup.model(rollup.build()).rows, "id")) == {
        (visitor_id,) for visitor_id in IDS[1:] if visitor_id % 2
    }


def test_dense_ids_use_one_bit_each(spark):
    events_df = spark.range(64_000).selectExpr(
        "id", "'a' AS site", "TIMESTAMP_NTZ '2024-01-01' AS at"
    )
    assert make_rollup(events_df).build().count() == 1000


def test_rejects_unsupported_measures_granularities_and_groupings(spark):
    empty_df = make_events_df(spark, [])
    weekly_rollup = make_rollup(empty_df, granularity="week")
    for invalid_call in (
        lambda: make_rollup(empty_df, "sites"),
        lambda: make_rollup(empty_df, "visits"),
        lambda: weekly_rollup.counts(weekly_rollup.build(), ["month"], [[]]),
        lambda: weekly_rollup.counts(weekly_rollup.build(), ["week"], [["id"]]),
    ):
        with pytest.raises(DeclarationError):
            invalid_call()


def test_quarterly_buyers_from_daily_rollup_match_direct_count(
    spark, store, sample_tables
):
    raw = RawTables(spark, sample_tables)
    quarters = Periods("order_date", "quarter")
    rollup_model = daily_buyers(raw).model(publish_daily_buyers(raw, store))
    customers = models.customers_model(raw)
    direct_layer = SemanticLayer(models.orders_model(raw), customers)
    rollup_layer = SemanticLayer(rollup_model, customers)
    by_tier_dfs = [
        layer.query(["buyer_count"], ["customer_tier"], periods=quarters)
        for layer in (direct_layer, rollup_layer)
    ]
    assert rows(by_tier_dfs[0]) == rows(by_tier_dfs[1])

    activity_df = buyer_activity(raw, store)
    all_sites_df = activity_df.filter("granularity = 'quarter' AND all_sites")
    assert rows(all_sites_df, "period_start", "buyers") == rows(
        direct_layer.query(["buyer_count"], periods=quarters)
    )
    assert not any("raw_orders" in path for path in activity_df.inputFiles())
