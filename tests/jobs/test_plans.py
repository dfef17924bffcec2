"""Query plan tests that check that jobs avoid unnecessary reads."""

import re
from datetime import datetime

from tablewright.jobs.exchange.outbound import publish_orders_by_month
from tablewright.jobs.loads.revenue import daily_site_revenue
from tablewright.jobs.metrics.requests import aggregate_rollup
from tablewright.jobs.metrics.series import revenue_by_segment
from tablewright.jobs.models.orders import customer_order_sequence
from tablewright.jobs.models.staging import embedded_shared_model
from tablewright.jobs.raw import REPORTING_TIME, RawTables
from tablewright.session import get_shared_folder
from tablewright.sources.files import Folder
from tests.support import executed_plan


def columns_read(df):
    schemas = re.findall(r"FileScan parquet \[(.*?)\]", executed_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+)#", schema)}


def test_metric_query_prunes_unused_columns(spark, sample_tables):
    required_columns = {
        "order_id",
        "customer_id",
        "updated_at",
        "order_date",
        "amount",
        "customer_tier",
        "region",
    }
    assert columns_read(revenue_by_segment(spark, sample_tables)) == required_columns


def test_daily_run_pushes_down_order_date_and_updated_at_filters(
    spark, configure, sample_tables
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    yesterday = [(datetime(2024, 6, 30), datetime(2024, 7, 1))]
    plan = executed_plan(
        daily_site_revenue(RawTables(spark, sample_tables), REPORTING_TIME, yesterday)
    )
    assert "GreaterThanOrEqual(order_date,2024-06-30" in plan
    assert "GreaterThanOrEqual(updated_at," in plan


def test_month_filter_prunes_partitions(spark, store, awkward_tables):
    published_df = publish_orders_by_month(RawTables(spark, awkward_tables), store)
    plan = executed_plan(published_df.filter("order_month = DATE '2024-03-01'"))
    assert re.search(r"PartitionFilters: \[[^]]*order_month#\d+ = 2024-03-01", plan)


def test_rollup_does_not_rescan_raw_orders(spark, awkward_tables):
    assert not any(
        "raw_orders" in path
        for path in aggregate_rollup(spark, awkward_tables).inputFiles()
    )


def test_embedded_model_creates_no_tables_views_or_files(spark, awkward_tables):
    def list_tables_and_files():
        return (
            spark.catalog.listTables(),
            Folder(spark, get_shared_folder(spark)).names(),
        )

    before = list_tables_and_files()
    embedded_shared_model(spark, awkward_tables).collect()
    assert list_tables_and_files() == before


def test_order_sequence_scans_once_when_skewed_customer_is_split(
    spark, configure, sample_tables
):
    configure({"spark.sql.shuffle.partitions": 64})
    final_plan = executed_plan(customer_order_sequence(spark, sample_tables)).split(
        "== Initial Plan =="
    )[0]
    assert "ReusedExchange" in final_plan and final_plan.count("FileScan") == 1
