import pytest

from tablewright.errors import DeclarationError
from tablewright.semantic import Periods, Rollup, SemanticLayer
from tablewright.session import materialize
from tests.support import day, rows


def test_rollup_query_matches_base_model_query(shop, orders, customers, lines):
    measures = "order_count mean largest order_value size large_orders rough_buyers revenue_with_x".split()
    rollup = Rollup(orders, measures, ["buyer"], "order_date", "hour", related=[lines])
    rollup_layer = SemanticLayer(rollup.model(materialize(rollup.build())), customers)
    query_kwargs = {
        "measures": measures,
        "dimensions": ["tier"],
        "periods": Periods("order_date", "month"),
    }
    assert rows(rollup_layer.query(**query_kwargs)) == rows(shop.query(**query_kwargs))


def test_stock_measures_stay_semi_additive_after_rollup(subscriptions):
    rollup = Rollup(subscriptions, ["opening", "closing"], ["plan"], "taken_at", "day")
    query_kwargs = {
        "measures": ["opening", "closing"],
        "dimensions": ["plan"],
        "periods": Periods("taken_at", "month"),
    }
    result_df = SemanticLayer(rollup.model(rollup.build())).query(**query_kwargs)
    assert rows(result_df) == rows(SemanticLayer(subscriptions).query(**query_kwargs))
    with pytest.raises(DeclarationError):
        Rollup(subscriptions, ["closing"], ["plan"], "taken_at", "week")


def test_exact_distinct_count_cannot_be_rolled_up(orders):
    with pytest.raises(DeclarationError, match="cannot be rolled up"):
        Rollup(orders, ["buyers"], [], "order_date", "day")


@pytest.mark.parametrize(
    "periods",
    [
        Periods("order_date", "day"),
        Periods("order_date", "month"),
        Periods("order_date", "week", start=day(2)),
    ],
)
def test_rejects_periods_not_aligned_with_rollup_grain(orders, periods):
    rollup = Rollup(orders, ["revenue"], [], "order_date", "week")
    with pytest.raises(DeclarationError):
        SemanticLayer(rollup.model(rollup.build())).query(["revenue"], periods=periods)
