import random
from decimal import Decimal

import pytest

from tablewright.frames import create_local_df
from tablewright.operators.bands import with_band
from tests.support import bag, executed_plan, largest_task_share, rows


@pytest.mark.parametrize("count", [0, 8, 250])
def test_assigns_first_matching_band(spark, count):
    rng = random.Random(count)

    def make_band(band_id):
        low = Decimal(rng.randrange(-50_000, 50_000)) / 100
        width = rng.choice(["-1", "0", "0.01", "2", "64", "99.5"])
        return (
            band_id,
            f"band {band_id}",
            low,
            None if band_id == count - 1 else low + Decimal(width),
        )

    bands = [make_band(band_id) for band_id in range(count)]
    values = [
        None,
        Decimal(10**15),
        *(bound for _, _, *bounds in bands for bound in bounds),
    ]

    def find_band(value):
        matches = (
            name
            for _, name, low, high in bands
            if value >= low and (high is None or value < high)
        )
        return None if value is None else next(matches, None)

    banded_df = with_band(
        create_local_df(spark, [[value] for value in values], "amount decimal(18,2)"),
        "amount",
        create_local_df(
            spark,
            bands[::-1],
            "id int, band string, lower_bound decimal(18,2), upper_bound decimal(18,2)",
        ),
        label="band",
        priority="id",
    )
    assert rows(banded_df) == bag(*((value, find_band(value)) for value in values))
    assert "NestedLoop" not in executed_plan(banded_df)


def test_small_band_table_preserves_partitioning_when_all_values_are_equal(spark):
    bands = [(2, "any", 0, None), (1, "small", 0, 10), (0, "vast", 10, 10**9)]
    bands = create_local_df(
        spark, bands, "id int, band string, lower_bound long, upper_bound long"
    )
    amounts_df = spark.range(0, 1000, 1, 4).selectExpr("5 + id DIV 1000 AS amount")
    banded_df = with_band(amounts_df, "amount", bands, label="band", priority="id")
    assert rows(banded_df) == {(5, "small"): 1000}
    assert largest_task_share(banded_df) == 0.25
