import pytest

from tablewright.errors import DeclarationError
from tablewright.semantic import (
    Dimension,
    Join,
    Measure,
    Ratio,
    Segment,
    SemanticModel,
    Stock,
)

INVALID_DECLARATIONS = {
    "unknown measure type": lambda: Measure("m", "median", "amount"),
    "sum of nothing": lambda: Measure("m", "sum"),
    "ratio with an expression": lambda: Measure(
        "m", "number", "amount", behavior=Ratio("a", "b")
    ),
    "filtered ratio": lambda: Measure(
        "m", "number", filters=["amount > 0"], behavior=Ratio("a", "b")
    ),
    "estimated sum": lambda: Measure("m", "sum", "amount", approximate=True),
    "stock without a time": lambda: Stock(period_treatment="last", period_grain="day"),
    "stock without a treatment": lambda: Stock("at", period_grain="day"),
    "stock without a grain": lambda: Stock("at", "last"),
    "unknown role": lambda: Dimension("d", role="ordinal"),
    "unknown format": lambda: Dimension("d", format="roman"),
    "unknown cardinality": lambda: Join("other", "id", "some_to_some"),
}


@pytest.mark.parametrize("mistake", INVALID_DECLARATIONS)
def test_rejects_invalid_declaration_on_construction(mistake):
    with pytest.raises(DeclarationError):
        INVALID_DECLARATIONS[mistake]()


@pytest.mark.parametrize(
    "names", [["count"], ["Amount"], ["total", "total"], ["large"]]
)
def test_rejects_reserved_or_conflicting_measure_names(orders, names):
    measures = [Measure(name, "count") for name in names]
    with pytest.raises(DeclarationError):
        SemanticModel(
            "m", orders.rows, ["buyer"], measures, [Segment("large", "amount > 99")]
        )


def test_model_requires_dimension_and_stock_measure_requires_timestamp(orders):
    with pytest.raises(DeclarationError):
        SemanticModel("m", orders.rows, [])
    with pytest.raises(DeclarationError):
        orders.with_measures(
            [Measure("level", "count", behavior=Stock("order_day", "last", "day"))]
        )
