"""Spark session setup, the shared working directory, and materialization and partitioning helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake import files

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The library also accepts an external session."""
    builder = SparkSession.builder.appName("ledgerlake").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            # A micro-batch generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Each streaming query has its own session, which would otherwise recompile them all.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


@contextmanager
def alongside[Result](
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `work` in a background thread, concurrently with the `with` block, to use idle cores.

    Its Spark jobs inherit the caller's job group and are cancelled with it. On exit, the block
    waits for `work` to finish and propagates its exception if it failed.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield future
        future.result()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder for its life.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="ledgerlake-")
            files.remove_at_exit(spark, f"file://{checkpoint_dir}")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize `rows`, collecting `n_rows` and any additional `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in ({"n_rows": F.count("*")} | metrics).items()
    ]
    return materialize(rows.observe(observation, *metric_exprs)), Row(**observation.get)


def materialize_sized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so Spark has accurate size statistics for join planning.

    A checkpoint inherits the plan's size estimate, which grows without bound in iterative joins.
    The files go to a new application-owned directory, deleted by `release_materialized` or on
    JVM exit.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "step")
    # Upstream shuffle files are no longer needed once the table is written.
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    files.remove_at_exit(spark, path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize_sized` results that will not be read again.

    Other DataFrames are ignored, so only files created by this run are deleted.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            files.remove(df.sparkSession, path)


def repartition_if_small(
    rows: DataFrame, scan: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a small input across all cores before expensive work; leave larger ones as is.

    Pages compress so well that one small file, read in a single task, can take minutes to parse.
    If `rows` is the result of a join, pass its source `scan`. If an aggregation follows, pass its
    grouping key as `by` to avoid a second shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(n_cores, *by) if n_partitions <= n_cores else rows


def repartition_evenly(
    rows: DataFrame, key: str, at_most: int, per_task: int
) -> DataFrame:
    """Repartition potentially skewed rows evenly, regardless of the input's partition count.

    Hash partitioning on a unique `key` avoids a sort. Partitions hold up to roughly `per_task`
    rows, and their count is a multiple of the core count so the last wave leaves no cores idle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = max(math.ceil(at_most / (n_cores * per_task)), 1)
    return rows.repartition(n_cores * n_waves, key)


def with_sequential_columns(rows: DataFrame, *steps: Mapping[str, Column]) -> DataFrame:
    """Apply `withColumns` once per step, so later steps can reference columns from earlier ones."""
    for columns in steps:
        rows = rows.withColumns(columns)
    return rows


def with_expensive_columns(
    rows: DataFrame, *steps: Mapping[str, Column], drop: Sequence[str] = ()
) -> DataFrame:
    """Apply `with_sequential_columns`, then `drop`, with a barrier against predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which for
    parsing expressions multiplies both compute and plan size. A non-deterministic column in the
    projection blocks the pushdown but still allows column pruning. No rows are filtered out.
    """
    *earlier_steps, last_step = steps
    with_barrier = with_sequential_columns(
        rows, *earlier_steps, {**last_step, "_fence": F.spark_partition_id()}
    )
    return with_barrier.filter("_fence >= 0").drop("_fence", *drop)
