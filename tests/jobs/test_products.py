"""Tests for the auxiliary outputs and validation of data products. All rows are synthetic."""

import csv
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablewright.errors import AuditFailedError, InvalidInputError, SchemaMismatchError
from tablewright.frames import as_schema
from tablewright.jobs.products import sales
from tablewright.jobs.products.accounts import build_account_overview
from tablewright.jobs.products.releases import publish_release_health
from tablewright.jobs.raw import SCHEMAS, RawTables
from tablewright.jobs.shared import order_totals
from tablewright.sources.store import Store
from tests.awkward import write_tables
from tests.support import bag, crash_at_commit, day, rows

REPORTABLE_ORDER_FIELDS = {
    "status": "Active",
    "order_flag": "Y",
    "channel": "Online",
    "updated_at": day(1),
}
DAILY_SALES = bag((day(2), "gold", "unknown", 10, 3, Decimal("3.3333")))


@pytest.fixture
def build_daily_sales(spark, tmp_path):
    """Return a function that writes CSV inputs, with one order corrected to the given amount, and runs the job."""

    def build(amount):
        base_order = {"customer_id": 1, "order_date": day(2, 9), "updated_at": day(3)}
        tables = {
            "raw_customers": [
                REPORTABLE_ORDER_FIELDS | {"customer_id": 1, "customer_tier": "gold"}
            ],
            "raw_products": [],
            "raw_orders": [
                base_order | {"order_id": 1, "amount": 99, "updated_at": day(2)},
                base_order
                | {"order_id": 1, "amount": amount, "note": 'says "hi",\ntwice'},
                base_order | {"order_id": 2, "amount": -2},
                base_order | {"order_id": 3},
                base_order | {"order_id": 4, "amount": 5, "customer_id": 404},
            ],
        }
        for name, records in tables.items():
            with open(tmp_path / f"{name}.csv", "w", newline="") as file:
                writer = csv.DictWriter(file, as_schema(SCHEMAS[name]).names)
                writer.writeheader()
                writer.writerows(records)
        return sales.build_daily_sales(
            spark, str(tmp_path), str(tmp_path / "store"), datetime(2024, 2, 1)
        )

    return build


def test_daily_sales_splits_large_file_across_tasks(
    spark, configure, tmp_path, build_daily_sales
):
    configure({"spark.sql.files.maxPartitionBytes": "128"})
    assert rows(build_daily_sales(12)) == DAILY_SALES
    with pytest.raises(InvalidInputError):
        build_daily_sales("twelve")
    store = Store(spark, str(tmp_path / "store"))
    assert rows(store.read(sales.DAILY_SALES_TABLE)) == DAILY_SALES
    assert store.read("raw.orders").columns == as_schema(SCHEMAS["raw_orders"]).names
    assert len(store.read("raw.orders").inputFiles()) > 1


def test_daily_sales_is_published_despite_failed_check(build_daily_sales, store):
    assert rows(build_daily_sales(12)) == rows(build_daily_sales(12)) == DAILY_SALES
    assert rows(
        store.reopened().read(sales.DAILY_SALES_CHECKS_TABLE),
        "rule_name",
        "check_status",
    ) == bag(
        ("tier_known", "pass"),
        ("region_known", "warn"),
        ("revenue_not_negative", "pass"),
        ("recent_day", "fail"),
    )


def test_invalid_file_or_failed_revenue_audit_blocks_publishing(
    build_daily_sales, store, monkeypatch
):
    build_daily_sales(12)
    with pytest.raises(InvalidInputError):
        build_daily_sales("twelve")
    monkeypatch.setattr(
        sales,
        "order_totals",
        lambda df, *group_by: order_totals(df.filter("amount > 0"), *group_by),
    )
    with pytest.raises(AuditFailedError, match="matches_source"):
        build_daily_sales(50)
    assert rows(store.reopened().read(sales.DAILY_SALES_TABLE)) == DAILY_SALES


def test_every_install_attempt_is_counted_or_quarantined(spark, store, awkward_tables):
    raw = RawTables(spark, awkward_tables)
    published_count = sum(
        row.total_installs for row in publish_release_health(raw, store).collect()
    )
    quarantined_count = store.read("release_health_set_aside").count()
    assert (
        quarantined_count > 0
        and published_count + quarantined_count == raw.once("raw_installs").count()
    )


def test_rejects_source_missing_declared_column(spark, store, tmp_path):
    raw = RawTables(spark, write_tables(tmp_path / "raw"))
    pq.write_table(
        pq.read_table(raw.location("raw_installs")).drop_columns("succeeded"),
        raw.location("raw_installs"),
    )
    with pytest.raises(SchemaMismatchError, match="succeeded"):
        publish_release_health(raw, store)


def test_groups_customers_by_padded_key_and_quarantines_invalid_keys(
    spark, store, tmp_path
):
    key_parts = {1: ("12", "345"), 2: ("0012", "0345"), 3: ("12345", "1")}
    customers = [
        REPORTABLE_ORDER_FIELDS
        | {"customer_id": key, "site": site, "customer_no": number}
        for key, (site, number) in key_parts.items()
    ]
    published_df = sales.publish_site_customers(
        RawTables(spark, write_tables(tmp_path, raw_customers=customers)), store
    )
    assert rows(published_df, "customer_key", "customer_count") == bag(
        ("00120000345", 2)
    )
    assert rows(
        store.read("site_customers_quarantine"), "customer_id", "reason"
    ) == bag((3, "site is too long"))


def test_star_schema_is_published_in_single_commit(spark, store, awkward_tables):
    sales.publish_sales_star(RawTables(spark, awkward_tables), store)
    assert (store.version, store.names()) == (
        1,
        ["dim_day", "dim_product", "dim_segment", "fact_sales"],
    )


def test_resumed_account_overview_matches_uninterrupted_run(
    spark, store, awkward_tables, tmp_path
):
    raw = RawTables(spark, awkward_tables)
    with crash_at_commit(2):
        build_account_overview(raw, store, "monday")
    reopened_store = store.reopened()
    assert reopened_store.names() == ["customer_orders"]

    expected_df = build_account_overview(
        raw, Store(spark, str(tmp_path / "unbroken")), "monday"
    )
    assert rows(build_account_overview(raw, reopened_store, "monday")) == rows(
        expected_df
    )
    assert reopened_store.locations("customer_orders") == store.locations(
        "customer_orders"
    )
