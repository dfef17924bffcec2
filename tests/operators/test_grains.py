import random
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.frames import create_local_df
from tablewright.jobs.profiles.keys import FEEDS, grain_discovery
from tablewright.operators import grains
from tablewright.operators.grains import minimal_grains, refine_candidate_keys
from tests.support import bag, rows, rows_grouped


def brute_force_minimal_sets(num_columns, predicate):
    """Return the minimal column sets that satisfy the predicate, enumerating all subsets in order of size."""
    minimal_sets = []
    for size in range(1, num_columns + 1):
        for columns in map(frozenset, combinations(range(num_columns), size)):
            if not any(subset < columns for subset in minimal_sets) and predicate(
                columns
            ):
                minimal_sets.append(columns)
    return minimal_sets


def brute_force_grains(column_names, records):
    """Yield each grain's column names, the distinct row count, and the count of distinct rows with a null key column."""
    distinct_rows = set(records)

    def is_unique_key(columns):
        seen = set()
        return not any(
            (key := tuple(row[i] for i in columns)) in seen or seen.add(key)
            for row in distinct_rows
        )

    for grain in (
        brute_force_minimal_sets(len(column_names), is_unique_key)
        if len(distinct_rows) > 1
        else []
    ):
        null_key_rows = sum(any(row[i] is None for i in grain) for row in distinct_rows)
        yield ",".join(sorted(column_names[i] for i in grain)), len(
            distinct_rows
        ), null_key_rows


def discover_grains(df, **options):
    return rows(
        minimal_grains(df, **options).selectExpr(
            "array_join(grain, ',')", "row_count", "null_key_rows"
        )
    )


@given(st.lists(st.frozensets(st.integers(0, 5), max_size=5), max_size=12))
def test_refinement_keeps_exactly_the_minimal_sets_outside_all_agree_sets(agree_sets):
    candidates = {frozenset([i]) for i in range(6)}
    for agree_set in agree_sets:
        candidates = refine_candidate_keys(candidates, agree_set, 6)
    assert candidates == set(
        brute_force_minimal_sets(
            6, lambda columns: not any(columns <= agree_set for agree_set in agree_sets)
        )
    )


@pytest.mark.parametrize(
    ("seed", "sets_per_pass", "witnesses"), [(1, 64, 256), (2, 64, 1), (3, 5, 256)]
)
def test_finds_all_minimal_unique_column_sets(
    spark, monkeypatch, seed, sets_per_pass, witnesses
):
    monkeypatch.setattr(grains, "_WITNESSES_PER_SET", witnesses)
    rng, long_text = random.Random(seed), "x" * 40
    domains = [
        range(9),
        [None, 0, 1],
        [None, "", " ", "a", "A"],
        [long_text, long_text + "y"],
        [True, False],
        range(30),
        [7],
    ]
    records = [tuple(map(rng.choice, domains)) for _ in range(25)] * 2
    df = create_local_df(
        spark,
        records,
        "row int, count int, `a.b` string, chosen string, E boolean, half0 long, k int",
    )
    assert discover_grains(df, sets_per_pass=sets_per_pass) == bag(
        *brute_force_grains(df.columns, records)
    )


def test_finds_twelve_column_grain_without_testing_every_subset(spark, monkeypatch):
    tested_sets, original_fn = [], grains._witnessed
    monkeypatch.setattr(
        grains,
        "_witnessed",
        lambda *args, seed: tested_sets.extend(args[2]) or original_fn(*args, seed),
    )
    bits_df = spark.range(4096).selectExpr(
        *[f"bit_get(id, {i}) AS {name}" for i, name in enumerate("abcdefghijkl")]
    )
    assert discover_grains(bits_df) == bag((",".join("abcdefghijkl"), 4096, 0))
    assert len(tested_sets) < 400


def test_single_duplicate_disqualifies_candidate_key(spark):
    df = spark.range(50_000).selectExpr("greatest(id, 1) AS nearly", "id % 2 AS side")
    assert discover_grains(df) == bag(("nearly,side", 50_000, 0))


def test_avoids_full_shuffle_per_grain(spark):
    modulo_exprs = [f"id % {modulus} AS by{modulus}" for modulus in range(2, 10)]
    df = spark.range(300_000).selectExpr("greatest(id, 1) AS stamp", *modulo_exprs)
    with rows_grouped(df) as grouped_row_counts:
        assert discover_grains(df) == bag(
            *[(f"by{modulus},stamp", 300_000, 0) for modulus in range(2, 10)]
        )
    assert sum(grouped_row_counts) < 5 * 300_000


@pytest.mark.parametrize(
    ("probe_rows", "nearly_unique", "broadcast_keys"), [(4, 0, 0), (60, 0.9, 1000)]
)
def test_sampling_and_duplicate_key_filtering_do_not_change_grains(
    spark, monkeypatch, probe_rows, nearly_unique, broadcast_keys
):
    monkeypatch.setattr(grains, "_FEW_ROWS", 0)
    monkeypatch.setattr(grains, "_PROBE_ROWS", probe_rows)
    monkeypatch.setattr(grains, "_NEARLY_UNIQUE", nearly_unique)
    monkeypatch.setattr(grains, "_MOST_BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(probe_rows)
    domains = [
        range(9000),
        [None, *range(900)],
        [None, "", " ", "a", "A"],
        range(40),
        [None, 0, 1],
    ]
    records = [tuple(map(rng.choice, domains)) for _ in range(400)] * 2
    df = create_local_df(
        spark, records, "stamp int, place int, text string, stride long, half1 int"
    )
    assert discover_grains(df) == bag(*brute_force_grains(df.columns, records))


def test_null_positions_and_nested_values_distinguish_rows(spark):
    assert discover_grains(
        create_local_df(spark, product([None, 1], repeat=2), "a int, b int")
    ) == bag(("a,b", 4, 3))
    nested_df = create_local_df(
        spark,
        [([1, None], 0.0), ([None, 1], -0.0), (None, 1.0)],
        "list array<int>, zero double",
    )
    assert discover_grains(nested_df) == bag(("list", 3, 1))


@pytest.mark.parametrize("copies", [0, 3])
def test_fewer_than_two_distinct_rows_have_no_grain(spark, copies):
    assert (
        discover_grains(
            create_local_df(spark, [(1, "a")] * copies, "id int, name string")
        )
        == bag()
    )


def test_feed_grains_match_brute_force(spark, data_dir):
    expected = []
    for name in FEEDS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        feed_grains = brute_force_grains(
            table.column_names, zip(*table.to_pydict().values())
        )
        expected += [
            (name, grain, grain.count(",") + 1, *counts)
            for grain, *counts in feed_grains
        ]
    assert rows(grain_discovery(spark, data_dir)) == bag(*expected)
