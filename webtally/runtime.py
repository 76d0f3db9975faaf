"""Spark session setup and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from webtally.sources.files import TemporaryFolder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("webtally").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="webtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted on application exit, and return its full path."""
    return TemporaryFolder(spark, get_shared_root(spark), f"webtally-{purpose}").path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    The copy survives executor loss, truncates the lineage, and provides accurate size statistics for join planning.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


class Workspace:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = TemporaryFolder(
            spark, get_shared_root(spark), f"webtally-{purpose}"
        )

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Materialize a DataFrame for the lifetime of the workspace, passing `options` to the Parquet writer."""
        return _write_and_reload(
            df, f"{self._folder.path}/{uuid.uuid4().hex}", **options
        )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each query instead of on garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.mode("append").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_enough_partitions(scan: DataFrame) -> bool:
    """Return whether the scan has enough partitions to use more than half of the cores."""
    return (
        2 * scan.rdd.getNumPartitions()
        > scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    if scan.isStreaming or has_enough_partitions(scan):
        return scan
    return scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()
