"""Spark session setup, checkpointing, staging and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlift.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile larger methods, so Spark should split the code for wide records.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load runs many short jobs. These settings cut planning time and let jobs reuse codegen.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A few years of fact data has about this many partitions, too few to justify a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName("starlift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_table_codec(spark: SparkSession) -> str:
    """Return the codec for frequently rewritten tables: the session's setting, or zstd if unset."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to every executor."""
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_local_temp_folder(spark))
        return configured_folder or sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return filesystem.create_temp_folder(
        spark, f"file:{tempfile.gettempdir()}", "starlift"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint folder. It is deleted on application exit."""
    return filesystem.create_temp_folder(spark, get_checkpoint_folder(spark), prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, so that executor loss can't change the result."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the given metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach metrics to be collected during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def stage(rows: DataFrame) -> DataFrame:
    """Stage large, wide data as Parquet, which is smaller than a checkpoint and allows pruning."""
    return _through_parquet(rows, create_scratch_folder(rows.sparkSession, "staged"))


@contextmanager
def staged(rows: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Like ``stage``, but clean up on exit so long-running streams don't accumulate copies."""
    spark = rows.sparkSession
    with filesystem.short_lived_folder(
        spark, get_checkpoint_folder(spark), "staged"
    ) as folder:
        yield _through_parquet(rows, folder, codec)


def _through_parquet(
    rows: DataFrame, folder: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs concurrently, so that small jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
