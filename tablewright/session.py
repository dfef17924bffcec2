"""Spark session helpers, and shared scratch storage for materializing DataFrames to truncate their lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import TablewrightError
from tablewright.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `DEFAULT_SETTINGS` for keys not set by the caller or `spark-submit`."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus `overrides`, which are isolated from other running jobs."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise TablewrightError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"tablewright-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate `df` once by writing it to the shared folder, then read it back.

    Unlike a cache, the copy survives executor loss, and column pruning applies to each reader separately.
    """
    return _written(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the block exits. Use for large intermediate results."""
    shared_folder = Folder(df.sparkSession, get_shared_folder(df.sparkSession))
    with shared_folder.temporary(f"tablewright-step-{uuid.uuid4().hex}") as temp_path:
        yield _written(df, temp_path)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. Its shuffle files are never reused, so eager cleanup is requested."""
    spark = df.sparkSession
    with default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(f"{path}/rows")
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_concurrently[K, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run a few independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
