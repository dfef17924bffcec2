"""Sample shop models. Order 4 has an unknown customer, order 5 has a null amount, and only orders 1 and 2 have lines."""

import pytest

from tablewright.frames import create_local_df
from tablewright.semantic import (
    Dimension,
    Flow,
    Join,
    Measure,
    On,
    Ratio,
    Segment,
    SemanticLayer,
    SemanticModel,
    Stock,
)
from tests.support import day


@pytest.fixture(scope="package")
def orders(spark):
    records = [
        (1, 10, day(1), 100),
        (2, 10, day(1, 9), 50),
        (3, 20, day(2), 30),
        (4, 99, day(2), 20),
        (5, 20, day(2), None),
    ]
    return SemanticModel(
        "orders",
        create_local_df(
            spark,
            records,
            "order_id int, buyer int, order_date timestamp_ntz, amount int",
        ),
        dimensions=[
            "buyer",
            "order_date",
            Dimension("order_day", "date(order_date)"),
            Dimension("amount", format="currency"),
        ],
        measures=[
            Measure("order_count", "count", behavior=Flow()),
            Measure("revenue", "sum", "amount", behavior=Flow()),
            Measure("buyers", "count_distinct", "buyer"),
            Measure("rough_buyers", "count_distinct", "buyer", approximate=True),
            Measure("mean", "avg", "amount"),
            Measure("largest", "max", "amount"),
            Measure("order_value", "number", behavior=Ratio("revenue", "order_count")),
            Measure(
                "per_customer",
                "number",
                behavior=Ratio("revenue", "customers.customer_count"),
            ),
            Measure(
                "size",
                "string",
                "IF(revenue > 100, 'large', 'small')",
                inputs=["revenue"],
            ),
            Measure("large_orders", "count", filters=["amount >= 100"]),
            Measure("large_revenue", "sum", "amount", filters=["amount >= 100"]),
            Measure(
                "last_large_at", "time", "max(order_date)", filters=["amount >= 100"]
            ),
            Measure(
                "revenue_with_x",
                "sum",
                "amount",
                filters=[On("lines", "category = 'x'")],
            ),
            Measure("endless", "number", "endless + 1", inputs=["endless"]),
        ],
        joins=[
            Join("customers", {"buyer": "customer_id"}),
            Join("lines", {"order_id": "of_order"}, "one_to_many"),
        ],
    )


@pytest.fixture(scope="package")
def customers(spark):
    return SemanticModel(
        "customers",
        create_local_df(
            spark,
            [(10, "gold"), (20, "basic"), (30, "gold"), (40, None)],
            "customer_id int, tier string",
        ),
        dimensions=["tier"],
        measures=[Measure("customer_count", "count")],
        segments=[
            Segment("golden", "tier = 'gold'"),
            Segment("ranked", "tier IS NOT NULL"),
        ],
    )


@pytest.fixture(scope="package")
def lines(spark):
    records = [(1, "x"), (1, "x"), (1, "y"), (2, "x"), (77, "z")]
    return SemanticModel(
        "lines",
        create_local_df(spark, records, "of_order int, category string"),
        ["category"],
    )


@pytest.fixture(scope="package")
def shop(orders, customers, lines):
    return SemanticLayer(orders, customers, lines)


@pytest.fixture(scope="package")
def subscriptions(spark):
    """Return a model of daily MRR snapshots. The lite-plan account is absent from the second snapshot."""
    records = [
        ("pro", day(1), 100),
        ("lite", day(1), 40),
        ("pro", day(2), 120),
        ("pro", day(2, 3), 60),
    ]
    return SemanticModel(
        "subscriptions",
        create_local_df(spark, records, "plan string, taken_at timestamp_ntz, mrr int"),
        dimensions=["plan", "taken_at"],
        measures=[
            Measure("closing", "sum", "mrr", behavior=Stock("taken_at", "last", "day")),
            Measure(
                "opening", "sum", "mrr", behavior=Stock("taken_at", "first", "day")
            ),
            Measure("account_days", "count", behavior=Flow()),
        ],
    )
