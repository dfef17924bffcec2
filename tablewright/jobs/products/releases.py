"""Release health: install success metrics per device, release and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, max_by, struct

from tablewright.functions.numbers import exact_ratio
from tablewright.functions.time import period_start
from tablewright.jobs.raw import RawTables
from tablewright.jobs.registry import job
from tablewright.jobs.shared import create_temp_store
from tablewright.plans.publish import publish
from tablewright.quality import audits
from tablewright.sources.store import Store

GRAIN = ("device_id", "release_version", "install_day")

_HAS_GRAIN_KEYS = (
    "device_id IS NOT NULL AND release_version IS NOT NULL AND install_date IS NOT NULL"
)


@job
def publish_release_health(raw: RawTables, store: Store) -> DataFrame:
    """Publish `release_health`, quarantining attempts with a null grain key in `release_health_set_aside`.

    Device type and region come from the latest attempt in each group. An attempt with a null outcome counts
    towards the total but not as a success.
    """
    raw.verify("raw_installs")
    attempts = raw.once(
        "raw_installs",
        "device_id",
        "device_type",
        "region",
        "release_version",
        "install_date",
        "succeeded",
    )
    health_metrics = (
        attempts.filter(_HAS_GRAIN_KEYS)
        .withColumn("install_day", period_start("install_date", "day"))
        .groupBy(*GRAIN)
        .agg(
            max_by(
                struct("device_type", "region"), struct("install_date", "install_id")
            ).alias("device"),
            count("*").alias("total_installs"),
            count_if("succeeded").alias("successful_installs"),
        )
        .select(*GRAIN, "device.*", "total_installs", "successful_installs")
        .withColumn(
            "release_success_rate", exact_ratio("successful_installs", "total_installs")
        )
    )
    quarantined_attempts = raw.once("raw_installs").filter(f"NOT ({_HAS_GRAIN_KEYS})")
    builds = store.write_all(
        {
            "release_health": health_metrics,
            "release_health_set_aside": quarantined_attempts,
        }
    )
    blocking_audits = [
        *audits.grain(*GRAIN),
        audits.accepted_range({"release_success_rate": (0, 1)}),
    ]
    publish(store, builds, {"release_health": blocking_audits})
    return store.read("release_health")


@job
def release_health_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the install success rate per device, release and day; see `publish_release_health`."""
    return publish_release_health(
        RawTables(spark, data_dir), create_temp_store(spark, "release-health")
    )
