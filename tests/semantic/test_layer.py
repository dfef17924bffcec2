from decimal import Decimal

import pytest

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.time import timestamp_literal
from tablewright.semantic import (
    Join,
    Measure,
    Metric,
    Periods,
    Ratio,
    SemanticLayer,
    SemanticModel,
)
from tests.support import bag, day, executed_plan, rows

DAILY_PERIODS = Periods("order_date", "day")


def test_unmatched_rows_are_grouped_under_null(shop):
    assert rows(
        shop.query(["revenue", "order_count", "buyers", "size"], ["tier"])
    ) == bag(
        ("gold", 150, 2, 1, "large"),
        ("basic", 30, 2, 1, "small"),
        (None, 20, 1, 1, "small"),
    )


def test_unused_models_are_not_joined(shop):
    assert "Join" not in executed_plan(shop.query(["revenue"], ["buyer"]))


def test_preaggregation_by_foreign_key_matches_row_level_join_values_and_types(shop):
    mergeable_measures = [
        "order_count",
        "revenue",
        "mean",
        "largest",
        "rough_buyers",
        "large_orders",
        "large_revenue",
    ]
    query_kwargs = {
        "dimensions": ["tier"],
        "where": {"buyer": lambda buyer: buyer != 20},
    }
    preaggregated_df = shop.query(mergeable_measures, **query_kwargs)
    row_level_df = shop.query([*mergeable_measures, "buyers"], **query_kwargs)
    assert "revenue_sum" in executed_plan(
        preaggregated_df
    ) and "revenue_sum" not in executed_plan(row_level_df)
    assert rows(preaggregated_df) == rows(row_level_df.drop("buyers"))
    assert preaggregated_df.dtypes == row_level_df.drop("buyers").dtypes


def test_ratio_is_computed_at_query_grain_and_mean_ignores_nulls(shop):
    assert rows(shop.query(["order_value", "mean"])) == bag((40, 50))
    daily_metric = Metric("daily_order_value", "order_value", "order_date", "day")
    assert rows(shop.metric(daily_metric)) == bag(
        (day(1), 75), (day(2), Decimal("16.6667"))
    )


def test_measure_filter_does_not_affect_other_measures(shop):
    assert rows(
        shop.query(
            ["order_count", "large_orders", "large_revenue", "last_large_at"],
            periods=DAILY_PERIODS,
        )
    ) == bag((day(1), 2, 1, 100, day(1)), (day(2), 3, 0, None, None))


def test_one_to_many_join_does_not_double_count_orders(shop):
    assert rows(shop.query(["revenue"], ["category"])) == bag(
        ("x", 150), ("y", 100), (None, 50)
    )
    assert rows(shop.query(["revenue", "revenue_with_x"])) == bag((200, 150))
    assert rows(
        shop.query(
            ["revenue"], where={"category": lambda category: category.isin("x", "y")}
        )
    ) == bag((150,))


def test_measures_from_different_models_are_aggregated_independently(shop):
    assert rows(
        shop.query(["customer_count", "order_count", "per_customer"], ["tier"])
    ) == bag(("gold", 2, 2, 75), ("basic", 1, 2, 30), (None, 1, 1, 20))


def test_segments_combine_as_filters_or_are_reported_separately(shop):
    assert rows(shop.query(["revenue"], segments=["golden", "ranked"])) == bag((150,))
    assert rows(
        shop.query(["customer_count", "revenue"], per_segment=["golden", "ranked"])
    ) == bag(("golden", 2, 150), ("ranked", 3, 180))


def test_periods_support_time_bounds_and_multiple_granularities(shop):
    periods = Periods("order_date", ["hour", "month"], start=day(1, 1), end=day(2))
    assert rows(shop.query(["revenue"], periods=periods)) == bag(
        ("hour", day(1, 9), 50), ("month", day(1), 50)
    )


def test_dimension_format_adds_label_column(shop):
    large_orders_df = shop.query(
        ["order_count"], ["amount"], where={"amount": lambda amount: amount >= 100}
    )
    assert large_orders_df.first().asDict() == {
        "amount": 100,
        "amount_label": "$100.00",
        "order_count": 1,
    }


def test_stock_measure_selects_snapshot_before_grouping_and_filtering(subscriptions):
    layer = SemanticLayer(subscriptions)
    months = Periods("taken_at", "month")
    assert rows(layer.query(["closing"], periods=Periods("taken_at", "day"))) == bag(
        (day(1), 140), (day(2), 180)
    )
    assert rows(layer.query(["opening", "closing", "account_days"])) == bag(
        (140, 180, 4)
    )
    assert rows(layer.query(["closing"], ["plan"], periods=months)) == bag(
        (day(1), "pro", 180), (day(1), "lite", None)
    )
    assert rows(
        layer.query(["closing"], where={"plan": lambda plan: plan == "lite"})
    ) == bag((None,))


@pytest.mark.parametrize(
    ("measures", "dimensions", "complaint"),
    [
        (["profit"], [], "not found among the measures"),
        (["revenue"], ["colour"], "not found among the dimensions"),
        (["customer_count"], ["category"], "no join path"),
        (["endless"], [], "computed from itself"),
        (["revenue"], ["tier", "tier"], "two columns"),
        ([], ["tier"], "needs a measure"),
    ],
)
def test_rejects_invalid_queries(shop, measures, dimensions, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        shop.query(measures, dimensions)


def test_rejects_date_typed_time_dimension_in_metric(shop):
    with pytest.raises(DeclarationError, match="cast it to a timestamp"):
        shop.metric(Metric("monthly_revenue", "revenue", "order_day", "month"))


def test_rejects_ambiguous_names_and_join_paths(orders, customers):
    joins = [Join("orders", "order_id"), Join("customers", {"buyer": "customer_id"})]
    returns = SemanticModel(
        "returns",
        orders.rows,
        ["buyer"],
        [Measure("return_count", "count")],
        joins=joins,
    )
    layer = SemanticLayer(returns, orders, customers)
    with pytest.raises(DeclarationError, match="more than one join path"):
        layer.query(["return_count"], ["tier"])
    with pytest.raises(DeclarationError, match="ambiguous"):
        layer.query(["return_count"], ["buyer"])
    assert layer.query(["return_count"], ["returns.buyer"]).count() == 3


def test_filter_on_stock_time_dimension_applies_before_snapshot_selection(
    subscriptions,
):
    layer = SemanticLayer(subscriptions)
    months = Periods("taken_at", "month")
    before_cutoff = {"taken_at": lambda ts: ts < timestamp_literal(day(2))}
    from_cutoff = {"taken_at": lambda ts: ts >= timestamp_literal(day(2))}
    assert rows(layer.query(["closing"], where=before_cutoff)) == bag((140,))
    assert rows(layer.query(["closing"], periods=months, where=before_cutoff)) == bag(
        (day(1), 140)
    )
    assert rows(layer.query(["opening"], periods=months, where=from_cutoff)) == bag(
        (day(1), 180)
    )


def test_means_and_ratios_of_doubles_keep_floating_point_precision(spark):
    readings_df = create_local_df(
        spark,
        [("a", 0.00002), ("a", 0.00004), ("a", None)],
        "site string, level double",
    )
    measures = [
        Measure("mean", "avg", "level"),
        Measure("total", "sum", "level"),
        Measure("readings", "count"),
    ]
    measures.append(
        Measure("per_reading", "number", behavior=Ratio("total", "readings"))
    )
    layer = SemanticLayer(
        SemanticModel("sensors", readings_df, ["site"], measures=measures)
    )
    assert tuple(layer.query(["mean", "per_reading"]).first()) == pytest.approx(
        (0.00003, 0.00002)
    )
