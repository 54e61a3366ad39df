"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly run generates several hundred classes; the default cache of 100 would compile many of them twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own artifacts, and per-session class loaders prevent streams from reusing compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Late rows are never dropped, so streaming state grows with the data. On a cluster, keep it on disk, not on the heap.
STATE_STORE = "spark.sql.streaming.stateStore"
CLUSTER_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, Hadoop spawns a chmod process for every file and its checksum file. Parquet has its own checksums.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # By default, Spark starts one task per date partition each time it lists a table's files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

# Mart rows are about 30x larger during a sort than in Parquet, so a default 128 MB input partition would spill.
SMALL_SCANS = {
    "spark.sql.files.maxPartitionBytes": "6m",
    "spark.sql.files.openCostInBytes": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    deployment_settings = (
        LOCAL_SETTINGS if master and _is_local(master) else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("tallybook").config(
        map={**SETTINGS, **deployment_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallybook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """Temporary Parquet storage for a job's intermediate results, under the shared directory.

    Prefer this to ``materialise`` in loops. Spark knows the actual size of Parquet files, whereas a checkpoint keeps
    its plan's size estimate, which joins multiply on each iteration until computing the estimate stalls planning.
    Exiting the ``with`` block deletes the files, so results that are read later must be stored elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/passes/{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, self._folder)


def store_result(df: DataFrame) -> DataFrame:
    """Write ``df`` outside the job's ``ScratchSpace`` so the returned DataFrame stays readable after cleanup."""
    return _write_and_reload(df, f"{shared_folder(df.sparkSession)}/results")


def _write_and_reload(df: DataFrame, parent_dir: str) -> DataFrame:
    path = f"{parent_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input partition size so each task can sort its partition in memory."""
    previous_settings = {key: spark.conf.get(key) for key in SMALL_SCANS}
    changed_keys = [
        key for key in SMALL_SCANS if previous_settings[key] != SMALL_SCANS[key]
    ]
    for key in changed_keys:
        spark.conf.set(key, SMALL_SCANS[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, previous_settings[key])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
