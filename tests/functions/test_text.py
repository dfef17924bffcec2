from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.expressions import all_of, any_of, classify
from tablewright.functions.text import (
    ascii_lower,
    clean_text,
    format_for_display,
    is_full_match,
    strict_cast,
)


def assert_maps(spark, expression, expected, dtype="string"):
    df = create_local_df(spark, [[value] for value in expected], f"value {dtype}")
    assert dict(df.select("value", expression).collect()) == expected


def test_cleaning_normalizes_only_spaces_and_ascii_uppercase(spark):
    expected = {"  A  b ": "a b", " ": None, "\tÉİ": "\tÉİ", None: None}
    assert_maps(spark, ascii_lower(clean_text("value")), expected)


def test_full_match_rejects_trailing_newline(spark):
    assert_maps(
        spark,
        is_full_match("value", "a|b"),
        {"a": True, "a\n": False, "ab": False, None: None},
    )


@pytest.mark.parametrize(
    ("dtype", "expected"),
    [
        ("int", {"-007": -7, " 7": None, "7.0": None, "2147483648": None, "": None}),
        (
            "decimal(4,2)",
            {
                "1.5": Decimal("1.5"),
                "1.500": Decimal("1.5"),
                "1.505": None,
                "100": None,
                "1e1": None,
            },
        ),
        ("boolean", {"TRUE": True, "false": False, "y": None, "1": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-02-29 x": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
                "2024-03-10": None,
            },
        ),
    ],
)
def test_strict_cast_rejects_values_that_plain_cast_would_coerce(
    spark, dtype, expected
):
    assert_maps(spark, strict_cast("value", DataType.fromDDL(dtype)), expected)


def test_format_for_display_applies_format_hints(spark):
    prices = {
        Decimal("1234.5"): "$1,234.50",
        Decimal(-3): "-$3.00",
        Decimal("-0.001"): "$0.00",
        None: None,
    }
    assert_maps(spark, format_for_display("value", "currency"), prices, "decimal(9,4)")
    rates = {Decimal("0.125"): "12.50%", Decimal("-25"): "-2,500.00%"}
    assert_maps(spark, format_for_display("value", "percent"), rates, "decimal(9,4)")
    with pytest.raises(DeclarationError):
        format_for_display("value", "roman")


def test_classify_uses_first_matching_rule(spark):
    size = classify(
        [("small", "value < 10"), ("medium", "value < 100")], default="other"
    )
    assert_maps(
        spark, size, {1: "small", 10: "medium", 100: "other", None: "other"}, "int"
    )


def test_any_of_and_all_of_accept_any_number_of_conditions(spark):
    assert_maps(
        spark,
        any_of(f"value = {number}" for number in range(600)),
        {599: True, 600: False},
        "int",
    )
    assert_maps(spark, all_of([]) & ~any_of([]), {1: True}, "int")
