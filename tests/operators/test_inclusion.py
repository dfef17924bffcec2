import random
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql.types import DateType, StringType

from tablewright.errors import DeclarationError
from tablewright.frames import create_local_df
from tablewright.jobs.profiles.keys import propose_relationships
from tablewright.jobs.raw import RawTables
from tablewright.operators.inclusion import (
    find_inclusion_dependencies,
    infer_foreign_keys,
)
from tests.support import bag, physical_plan, rows

PAIR_COLUMNS = ("child_table", "child_column", "parent_table", "parent_column")
TEXTS = [
    None,
    "",
    " ",
    "1",
    "a",
    "A",
    "é",
    "e\u0301",
    "x" * 31,
    "x" * 32,
    "x" * 5000,
    "x" * 5000 + "y",
]


def brute_force_inclusions(columns, min_percent):
    """Yield the expected inclusion dependencies by comparing every ordered pair of columns using Python sets."""
    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    for (child, child_values), (parent, parent_values) in permutations(
        non_null_values.items(), 2
    ):
        matched_rows = sum(value in set(parent_values) for value in child_values)
        if child_values and 100 * matched_rows >= min_percent * len(child_values):
            distinct_counts = (
                len(set(child_values)),
                len(set(parent_values)),
                len(set(child_values) & set(parent_values)),
            )
            yield *child, *parent, len(child_values), matched_rows, len(
                parent_values
            ), *distinct_counts, set(child_values) <= set(parent_values)


@pytest.mark.parametrize("percent", [100, 90, 1])
def test_inclusion_dependencies_match_brute_force(spark, percent):
    rng = random.Random(percent)
    columns = {}
    tables = {}
    for table, size in {"small": 5, "medium": 20, "large": 60, "none": 0}.items():
        domains = {
            "a.b": range(3),
            "n": [None, *range(12)],
            "wide": [*range(9), -(2**63)],
            "s": TEXTS[:5],
            "t": TEXTS,
        }
        values = {
            name: rng.choices(domain, k=size)
            for name, domain in {**domains, "void": [None]}.items()
        }
        schema = "`a.b` tinyint, n int, wide long, s string, t string, void string"
        tables[table] = create_local_df(
            spark, zip(*values.values()), schema
        ).selectExpr("*", "1.0 AS ignored")
        columns |= {
            (table, name): column_values for name, column_values in values.items()
        }
    assert rows(find_inclusion_dependencies(tables, percent / 100)) == bag(
        *brute_force_inclusions(columns, percent)
    )


def test_min_share_is_row_based_and_inclusive(spark):
    df = spark.range(100).selectExpr(
        "id AS key", "IF(id < 90, 1, -id) AS enough", "IF(id < 89, 2, 999) AS short"
    )
    inclusions_df = find_inclusion_dependencies({"t": df}, 0.9).filter(
        "parent_column = 'key'"
    )
    assert rows(
        inclusions_df, "child_column", "matched_rows", "shared_values", "child_values"
    ) == bag(("enough", 90, 1, 11))


def test_extra_type_families_are_opt_in_and_not_cross_compared(spark):
    dates_df = create_local_df(
        spark,
        [(date(2024, 1, 1), date(2024, 1, 1), "2024-01-01")],
        "a date, b date, c string",
    )
    inclusions_df = find_inclusion_dependencies(
        {"t": dates_df}, families=(DateType, StringType)
    )
    assert rows(inclusions_df, "child_column", "parent_column") == bag(
        ("a", "b"), ("b", "a")
    )
    assert find_inclusion_dependencies({"t": dates_df.drop("c")}).isEmpty()
    with pytest.raises(DeclarationError):
        find_inclusion_dependencies({"t": dates_df}, min_share=0)


def test_scans_each_table_once_without_joins(spark, awkward_tables):
    raw = RawTables(spark, awkward_tables)
    plan = physical_plan(
        find_inclusion_dependencies(
            {name: raw.table(name) for name in ("raw_orders", "raw_customers")}
        )
    )
    assert plan.count("FileScan") == 2 and "Join" not in plan


def test_infer_foreign_keys_picks_parent_key_with_highest_coverage(spark):
    tables = {"shops": spark.range(20), "items": spark.range(1000)}
    tables["sales"] = spark.range(500).selectExpr(
        "id % 20 AS place", "id * 2 AS thing", "0 AS flag"
    )
    foreign_keys_df = infer_foreign_keys(
        find_inclusion_dependencies(tables),
        {"shops": "id", "items": "id"},
        min_coverage=0.1,
    )
    assert rows(foreign_keys_df, *PAIR_COLUMNS) == bag(
        ("sales", "place", "shops", "id"), ("sales", "thing", "items", "id")
    )


def test_detects_foreign_key_when_column_names_differ(spark, sample_tables):
    relationships = rows(
        propose_relationships(RawTables(spark, sample_tables)), *PAIR_COLUMNS
    )
    assert (
        "raw_customers",
        "parent_id",
        "raw_customers",
        "customer_id",
    ) in relationships
    assert (
        "raw_order_lines",
        "product_id",
        "raw_products",
        "product_id",
    ) in relationships
    assert not {"quantity", "line_no", "seats"} & {
        column for _, column, *_ in relationships
    }
