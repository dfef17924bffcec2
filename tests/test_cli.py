import pytest

from tablewright.cli import build_parser, main
from tablewright.jobs.loads.revenue import daily_revenue_table, daily_site_revenue
from tablewright.jobs.metrics.series import signups_by_channel
from tablewright.jobs.raw import REPORTING_TIME, RawTables
from tablewright.jobs.registry import discover_jobs
from tablewright.jobs.streams.live import LIVE_CUSTOMER_COLUMNS, live_customers
from tests.support import rows


@pytest.fixture
def run(spark):
    def run_job(job, **options):
        return main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ],
            spark,
        )

    return run_job


def test_help_lists_every_job():
    help_text = build_parser(discover_jobs()).format_help()
    assert all(name in help_text for name in discover_jobs())


def test_result_is_printed_or_written_to_output_path(
    spark, run, sample_tables, tmp_path, capsys
):
    assert run("signups_by_channel", data_dir=sample_tables) == 0
    assert "total_signups" in capsys.readouterr().out
    assert (
        run("signups_by_channel", data_dir=sample_tables, output=tmp_path / "out") == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(
        signups_by_channel(spark, sample_tables)
    )


def test_scheduled_runs_with_stale_days_restated_match_full_rebuild(
    spark, run, store, sample_tables, tmp_path
):
    path_options = {"store": tmp_path / "store", "data_dir": sample_tables}
    first_run_at = "2024-04-01T06:00"
    run("run_daily_revenue", **path_options, run_at=first_run_at)
    run("restate_stale_days", **path_options, since=first_run_at, run_at=REPORTING_TIME)
    run("run_daily_revenue", **path_options, run_at=REPORTING_TIME)
    expected_df = daily_site_revenue(RawTables(spark, sample_tables), REPORTING_TIME)
    assert rows(daily_revenue_table(store.reopened()).read().drop("run_at")) == rows(
        expected_df.drop("run_at")
    )


def test_streaming_job_processes_available_data_and_stops(
    spark, run, store, sample_tables, tmp_path
):
    raw = RawTables(spark, sample_tables)
    raw.table("raw_customers").write.parquet(str(tmp_path / "inbox"))
    run(
        "stream_live_customers",
        store=tmp_path / "store",
        inbox=tmp_path / "inbox",
        checkpoint=tmp_path / "progress",
    )
    assert rows(live_customers(store.reopened()).read()) == rows(
        raw.customers(), *LIVE_CUSTOMER_COLUMNS
    )


def test_store_can_be_listed_queried_and_compacted(spark, run, store, tmp_path, capsys):
    def run_and_capture(job, **options):
        assert run(job, store=tmp_path / "store", **options) == 0
        return capsys.readouterr().out

    for start in (0, 100):
        store.append(
            {"raw.numbers": store.write("raw.numbers", spark.range(start, start + 100))}
        )
    assert "raw.numbers" in run_and_capture("list_tables")
    run_and_capture("compact_table", table="raw.numbers")
    assert "19900" in run_and_capture(
        "query_store", sql="SELECT sum(id) FROM raw_numbers"
    )
    assert run_and_capture("list_unused_folders").count("raw_numbers") == 2
