from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.functions.numbers import exact_ratio, share, total
from tests.support import bag, rows

amounts = st.decimals(-(10**18), 10**18, places=2)


def divide_half_away_from_zero(numerator, denominator):
    if not denominator:
        return None
    quotient = Fraction(numerator) / Fraction(denominator)
    return Fraction(int(abs(quotient) * 10_000 + Fraction(1, 2)), 10_000) * (
        1 if quotient > 0 else -1
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=20, max_size=40))
@example(
    [
        (Decimal(1), Decimal(20_000)),
        (Decimal(-1), Decimal(20_000)),
        (Decimal(1), Decimal("20000.01")),
    ]
)
def test_exact_ratio_avoids_double_rounding(spark, pairs):
    df = create_local_df(spark, pairs, "top decimal(28,2), bottom decimal(28,2)")
    for numerator, denominator, ratio in df.withColumn(
        "ratio", exact_ratio("top", "bottom")
    ).collect():
        assert ratio == divide_half_away_from_zero(numerator, denominator)


def test_exact_ratio_supports_integers_doubles_and_custom_scales(spark):
    ratios_df = spark.range(1).select(
        exact_ratio("2", "3"), exact_ratio("5", "2", 0), exact_ratio("1e0", "8e0", 2)
    )
    assert rows(ratios_df) == bag((Decimal("0.6667"), 3, Decimal("0.13")))
    with pytest.raises(DeclarationError):
        exact_ratio("1", "3", 7)


def test_total_and_share_handle_empty_input(spark):
    assert rows(
        spark.range(0).select(total("id"), share("count(*)", "count(*)"))
    ) == bag((0, None))
