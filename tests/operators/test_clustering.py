from collections import defaultdict
from itertools import pairwise
from statistics import mean
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tablewright.jobs.exchange.outbound import (
    publish_orders_for_lookup,
    two_key_clustered_write,
)
from tablewright.jobs.raw import LOAD_CUTOFFS, RawTables
from tablewright.operators.clustering import (
    cluster_by_hilbert_curve,
    measure_data_skipping,
    with_hilbert_index,
)
from tablewright.plans.publish import full_refresh
from tests.support import rows


def read_parquet_footers(df):
    return [pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()]


def mean_scan_fraction(df, key):
    """Return the mean fraction of rows scanned by a point lookup, based on Parquet footer min/max statistics."""
    row_groups = [
        footer.row_group(i)
        for footer in read_parquet_footers(df)
        for i in range(footer.num_row_groups)
    ]
    group_stats = [
        (group.num_rows, group.column(df.columns.index(key)).statistics)
        for group in row_groups
    ]
    ranges = [
        (size, stats.min, stats.max) for size, stats in group_stats if stats.has_min_max
    ]
    values = set(df.select(key).toArrow()[key].to_pylist()) - {None}
    mean_rows_scanned = mean(
        sum(size for size, low, high in ranges if low <= value <= high)
        for value in values
    )
    return mean_rows_scanned / sum(size for size, _ in group_stats)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_adjacent_steps(spark, axes, bits):
    axis_cols = [f"axis{i}" for i in range(axes)]
    grid_df = spark.range(2 ** (axes * bits))
    grid_df = grid_df.selectExpr(
        *[
            f"shiftright(id, {i * bits}) % {2**bits} AS {name}"
            for i, name in enumerate(axis_cols)
        ]
    )
    cells = sorted(
        rows(with_hilbert_index(grid_df, axis_cols, bits, "along"), "along", *axis_cols)
    )
    assert [cell[0] for cell in cells] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(cells)
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("xxhash64(id)", "string(hash(id) % 500)"),
        (
            "IF(id % 3 = 0, 7, hash(id) % 200)",
            "IF(id % 5 < 2, NULL, exp(hash(id, 1) % 300))",
        ),
        ("IF(id % 20 > 0, 7, hash(id))", "id % 100"),
        ("id", "date_add(DATE '2024-01-01', int(-id / 50))"),
    ],
)
def test_lookup_by_either_clustering_key_skips_most_files(spark, store, one, other):
    df = spark.range(10_000).selectExpr("id", f"{one} AS one", f"{other} AS other")
    stored_df = full_refresh(
        store, "t", cluster_by_hilbert_curve(df, ["one", "other"], "id", files=64)
    )
    assert rows(stored_df) == rows(df)
    assert (
        len(read_parquet_footers(stored_df)) == 64
        and max(footer.num_rows for footer in read_parquet_footers(stored_df))
        < 2 * 10_000 / 64
    )
    assert (
        mean_scan_fraction(stored_df, "one") < 0.25
        and mean_scan_fraction(stored_df, "other") < 0.25
    )


def test_scan_fractions_match_footers_and_linear_sort_only_skips_on_leading_key(
    spark, store
):
    df = spark.range(5000).selectExpr(
        "id", "nullif(id % 97, 0) AS one", "hash(id) % 300 AS other"
    )
    stored_df = full_refresh(store, "t", df.repartitionByRange(20, "one", "other"))
    scan_fractions = dict(measure_data_skipping(stored_df, ["one", "other"]).collect())
    assert scan_fractions == pytest.approx(
        {key: mean_scan_fraction(stored_df, key) for key in ("one", "other")}
    )
    assert scan_fractions["one"] < 0.1 and scan_fractions["other"] > 0.9


def test_clustered_write_stores_each_order_once(spark, data_dir):
    stored_df = two_key_clustered_write(spark, data_dir)
    assert rows(stored_df.drop("file_no")) == rows(
        RawTables(spark, data_dir).orders(), *stored_df.columns[:-1]
    )
    paths_by_file_no = defaultdict(set)
    for file_no, path in rows(stored_df, "file_no", "_metadata.file_path"):
        paths_by_file_no[file_no].add(path)
    assert None not in paths_by_file_no and all(
        len(paths) == 1 for paths in paths_by_file_no.values()
    )


def test_republishing_orders_leaves_no_stale_rows_and_skips_data_on_both_keys(
    spark, store, sample_tables
):
    publish_orders_for_lookup(
        RawTables(spark, sample_tables, before=LOAD_CUTOFFS[0]), store
    )
    stored_df = publish_orders_for_lookup(raw := RawTables(spark, sample_tables), store)
    assert rows(stored_df) == rows(raw.orders())
    assert (
        mean_scan_fraction(stored_df, "customer_id") < 0.25
        and mean_scan_fraction(stored_df, "order_date") < 0.25
    )
