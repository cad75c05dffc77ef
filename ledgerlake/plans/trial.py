"""Helpers for running write jobs against a scratch store."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Barrier, BrokenBarrierError

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.runtime import work_folder
from ledgerlake.sources.inputs import InputOverlay, read_table
from ledgerlake.sources.store import LEDGER, STATE, Store

RUN_TIME = datetime(2024, 7, 1, tzinfo=UTC)
"""Fixed run timestamp that keeps trial runs deterministic."""


def trial_store(spark: SparkSession, folder: str | InputOverlay | None = None) -> Store:
    """Create a store in the shared work folder, seeded from `folder` if given, otherwise empty."""
    if not isinstance(folder, InputOverlay):
        return Store.open(spark, work_folder(spark, "store"), folder)
    store = Store(spark, work_folder(spark, "store"))
    store.ledger.replace(read_table(spark, folder, LEDGER))
    store.state.replace(read_table(spark, folder, STATE))
    return store


def run_concurrent_writes(
    store: Store, jobs: Mapping[str, Callable[[Store], object]]
) -> dict[str, DataFrame]:
    """Run jobs that each call `add_trades` once, using a barrier to start their writes together.

    Each job runs independently in its own thread. Return the submitted trades by job name.
    """
    barrier = Barrier(len(jobs))

    def run_job(job: Callable[[Store], object]) -> DataFrame:
        barrier_store = _BarrierStore(store.spark, store.root, barrier)
        try:
            job(barrier_store)
        finally:
            barrier.abort()
        return barrier_store.offers[0]

    with ThreadPoolExecutor(len(jobs)) as pool:
        inherit_job_group = inheritable_thread_target(store.spark)
        futures = [
            pool.submit(inherit_job_group(run_job), job) for job in jobs.values()
        ]
    return {name: future.result() for name, future in zip(jobs, futures)}


@dataclass(frozen=True)
class _BarrierStore(Store):
    """A store that waits at a barrier for the other writers before writing to the ledger."""

    start: Barrier
    offers: list[DataFrame] = field(default_factory=list)

    def add_trades(self, trades: DataFrame, *args, **options) -> DataFrame:
        self.offers.append(trades)
        with suppress(BrokenBarrierError):
            self.start.wait()
        return super().add_trades(trades, *args, **options)
