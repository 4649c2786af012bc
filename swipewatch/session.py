"""Spark session setup and shared scratch storage for a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SCRATCH = "spark.swipewatch.localScratch"
_SCRATCH_SCOPE = "swipewatch.scratchScope"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("swipewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    base_dir = (
        sc.getLocalProperty(_SCRATCH_SCOPE)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _get_local_scratch_dir(spark)
    )
    return f"{base_dir.rstrip('/')}/swipewatch-{purpose}-{uuid.uuid4().hex}"


def _get_local_scratch_dir(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not spark.conf.get(_LOCAL_SCRATCH, None):
        spark.conf.set(_LOCAL_SCRATCH, tempfile.mkdtemp(prefix="swipewatch-"))
    return spark.conf.get(_LOCAL_SCRATCH)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope a new scratch directory to the block and its child threads, and delete it on exit."""
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    sc.setLocalProperty(_SCRATCH_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate files."""
    folder = new_scratch_path(spark, purpose)
    with short_lived_scratch(spark), eager_shuffle_cleanup(spark):
        return _stored(compute(), folder)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for actions that run within the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action in the block as soon as it completes.

    By default they remain until JVM garbage collection. Use this around steps that write their
    results to storage and therefore never reuse their shuffle files.
    """
    return with_setting(spark, _SHUFFLE_CLEANUP, "true")


def free_unused_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark deletes unreferenced shuffle files."""
    spark.sparkContext._jvm.System.gc()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
