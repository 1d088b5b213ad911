"""Helpers for SparkSession setup, the shared checkpoint directory, and running independent actions concurrently."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.files import HadoopFiles

MAX_CONCURRENT_STEPS = 16
PARQUET_CODEC = "zstd"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build plans a few hundred small stages; these two settings reduce the planning overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillworks") -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended config. The library also works with any other session."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors can access.

    Set it with ``spark.checkpoint.dir``, which is required on a cluster and optional in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillworks-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation, even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of a DataFrame for reuse. Parquet is much smaller than a checkpoint."""
    spark = rows.sparkSession
    with HadoopFiles(spark).own_folder(get_shared_dir(spark)) as temp_dir:
        rows.write.parquet(temp_dir, compression=PARQUET_CODEC)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for expensive work: shuffle partitions, capped at the core count in local mode."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else num_partitions
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits steps to a thread pool, so small stages don't leave the cluster idle.

    On exit, wait for all steps to finish, then raise the first failure in submission order.
    """
    futures: list[Future] = []

    def submit(step: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield submit
    for future in futures:
        future.result()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
