import pytest
from pyspark.sql import functions as F

from tablewright.frames import create_local_df
from tablewright.operators.joins import (
    enrich,
    enrich_distinct,
    with_match_flag,
    filter_by_existence,
    find_orphan_keys,
)
from tablewright.operators.staging import latest
from tests.support import bag, executed_plan, largest_task_share, physical_plan, rows


@pytest.fixture
def orders(spark):
    return create_local_df(
        spark,
        [(1, 10), (2, 20), (3, 99), (3, 99), (4, 99), (5, None)],
        "order_id int, buyer int",
    )


@pytest.fixture
def customers(spark):
    return create_local_df(
        spark,
        [(10, "gold"), (20, None), (None, "ghost")],
        "customer_id int, tier string",
    )


JOIN_KEYS = {"buyer": "customer_id"}


def test_enrich_keeps_all_facts_and_distinguishes_null_attribute_from_no_match(
    orders, customers
):
    enriched_df = enrich(orders.distinct(), customers, JOIN_KEYS, found="known")
    assert enriched_df.columns == ["order_id", "buyer", "tier", "known"]
    assert rows(enriched_df, "order_id", "tier", "known") == bag(
        (1, "gold", True),
        (2, None, True),
        (3, None, False),
        (4, None, False),
        (5, None, False),
    )


def test_existence_joins_do_not_fan_out_on_duplicate_keys(orders, customers):
    duplicated_df = customers.union(customers)
    assert rows(
        filter_by_existence(orders, duplicated_df, JOIN_KEYS), "order_id"
    ) == bag((1,), (2,))
    assert rows(
        filter_by_existence(orders, duplicated_df, JOIN_KEYS, exists=False), "order_id"
    ) == bag((3,), (3,), (4,), (5,))
    assert rows(
        with_match_flag(orders, duplicated_df, JOIN_KEYS, "known"), "known"
    ) == bag(*[(True,)] * 2, *[(False,)] * 4)


def test_find_orphan_keys_ignores_null_keys(orders, customers):
    assert rows(find_orphan_keys(orders, customers, JOIN_KEYS)) == bag((99, 3))


@pytest.fixture
def skewed(spark, large_cluster):
    """Return a fact table with a third of its rows on one join key, and a lookup just deduplicated on that key."""
    facts_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 997) AS key"
    )
    versions_df = spark.range(3000).selectExpr("id % 1000 AS key", "id AS version")
    return facts_df, latest(versions_df, ["key"], ["version"])


def test_enrich_splits_skewed_key_unlike_plain_join(skewed):
    facts_df, lookup_df = skewed
    assert largest_task_share(facts_df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(enrich(facts_df, lookup_df, "key")) < 0.1


def test_enrich_splits_skewed_key_when_downstream_steps_use_same_key(skewed):
    facts_df, lookup_df = skewed
    enriched_df = enrich(facts_df, lookup_df, "key")
    assert (
        largest_task_share(enrich(enriched_df, lookup_df.toDF("key", "again"), "key"))
        < 0.1
    )
    assert "skew=true" in executed_plan(
        enriched_df.groupBy("key").agg(F.sum("id"), F.max("version"))
    )


def test_enrich_distinct_deduplicates_without_extra_shuffle(spark, large_cluster):
    facts_df = spark.range(9000).selectExpr(
        "IF(id % 3000 = 0, NULL, id % 1000) AS key", "id % 3000 AS line"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    joined_df = enrich_distinct(facts_df, lookup_df, "key")
    assert physical_plan(joined_df).count("Exchange") == 2
    assert rows(joined_df) == rows(facts_df.distinct().join(lookup_df, "key", "left"))


def test_enrich_distinct_splits_skewed_key_while_deduplicating(skewed):
    facts_df, lookup_df = skewed
    joined_df = enrich_distinct(facts_df.union(facts_df), lookup_df, "key")
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.1
