from tablewright.jobs.raw import RawTables
from tablewright.jobs.streams.live import stream_hourly_installs
from tablewright.streaming.streams import run_available_now, with_state_partitions


def test_stream_session_overrides_shuffle_partitions_and_inherits_other_settings(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    stream_conf = with_state_partitions(spark, 3).conf
    assert stream_conf.get("spark.sql.shuffle.partitions") == "3"
    assert stream_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_hourly_installs_use_requested_number_of_state_partitions(
    spark, sample_tables, tmp_path
):
    input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("inbox", "output", "checkpoint")
    )
    RawTables(spark, sample_tables).table("raw_installs").write.parquet(input_path)
    run_available_now(
        stream_hourly_installs(
            spark, input_path, output_path, checkpoint_path, state_partitions=2
        )
    )
    assert {
        folder.name
        for folder in (tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*")
    } == {"0", "1"}
