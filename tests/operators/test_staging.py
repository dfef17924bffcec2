import random

import pytest
from pyspark.sql.functions import desc

from tablewright.frames import create_local_df
from tablewright.operators.staging import (
    get_earliest,
    latest,
    get_latest_where,
    preview,
    run_sql_model,
)
from tablewright.operators.star import build_dimension, with_dimension_key
from tests.support import bag, executed_plan, rows


@pytest.fixture
def feed(spark):
    versions = [
        (1, 1, "old"),
        (1, 2, None),
        (1, 2, None),
        (2, 5, "only"),
        (None, 1, "a"),
        (None, 2, "b"),
    ]
    return create_local_df(spark, versions, "id int, version int, text string")


def test_deduplication_keeps_one_complete_row_per_key(feed):
    assert rows(latest(feed, ["id"], ["version"])) == bag(
        (1, 2, None), (2, 5, "only"), (None, 2, "b")
    )
    assert rows(get_earliest(feed, ["id"], ["version"])) == bag(
        (1, 1, "old"), (2, 5, "only"), (None, 1, "a")
    )


def test_latest_applies_partial_limit_before_shuffle(feed):
    assert "row_number(), 1, Partial" in executed_plan(
        latest(feed, ["id"], ["version"])
    )


@pytest.mark.parametrize("condition", ["day >= 7", "day = 3", "day > 99"])
def test_get_latest_where_matches_filtering_latest_rows(spark, condition):
    rng = random.Random(condition)
    versions = [
        (
            rng.randrange(80),
            version,
            rng.choice([version // 30, version // 30 - 1, None]),
        )
        for version in range(300)
    ]
    feed_df = create_local_df(spark, versions, "id int, version int, day int")
    expected_df = latest(feed_df, ["id"], ["version"]).filter(condition)
    assert rows(get_latest_where(feed_df, ["id"], "version", condition)) == rows(
        expected_df
    )


def test_sql_model_binds_parameters_and_leaves_no_temp_views(spark, feed):
    tables_before = spark.catalog.listTables()
    query = "SELECT id FROM {feed} WHERE text = :wanted"
    assert rows(run_sql_model(spark, query, {"wanted": "only"}, feed=feed)) == bag((2,))
    assert run_sql_model(spark, query, {"wanted": "' OR ''='"}, feed=feed).isEmpty()
    assert spark.catalog.listTables() == tables_before


def test_preview_returns_ranked_top_n_without_global_sort(spark):
    preview_df = preview(spark.range(1000), 2, [desc("id")])
    assert rows(preview_df) == bag((999, 1), (998, 2))
    assert "TakeOrderedAndProject" in executed_plan(preview_df)


def test_facts_join_to_dimension_when_attributes_are_null(feed):
    facts_df = with_dimension_key(feed, "key", ["id", "text"])
    dimension_df = build_dimension(feed, "key", ["id", "text"])
    assert facts_df.columns == ["version", "key"]
    assert rows(facts_df.join(dimension_df, "key"), *feed.columns) == rows(feed)
