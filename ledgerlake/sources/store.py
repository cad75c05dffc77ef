"""The store: the ledger, source state and quarantine tables under one root directory."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import files
from ledgerlake.operators.merge import first_per_key, prefilter_by_keys
from ledgerlake.operators.ordered import with_global_index
from ledgerlake.runtime import alongside, materialize_with_metrics
from ledgerlake.schemas import REJECTS_SCHEMA, STORED_LEDGER_SCHEMA, STORED_STATE_SCHEMA
from ledgerlake.sources.commits import WriteConflict
from ledgerlake.sources.inputs import InputOverlay, table_path
from ledgerlake.sources.table import Table

log = logging.getLogger(__name__)

LEDGER = "insider_trades"
STATE = "source_metadata"


@dataclass(frozen=True)
class Store:
    """A store located at `root`. The constructor creates no tables; use `open` for that.

    Writes use optimistic concurrency control: each is computed from one table version and retried
    if another job commits first, so concurrent jobs cause no lost updates or duplicate writes.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, seed_folder: str | None = None
    ) -> "Store":
        """Open a store, creating the ledger and state tables if they do not exist.

        New tables are seeded from the same-named tables in `seed_folder`, or otherwise start empty.
        Seed files are linked rather than copied, so they must stay in place until `Table.compact`.
        """
        store = cls(spark, root)
        tables = {LEDGER: store.ledger.pinned(), STATE: store.state.pinned()}
        seed_paths = {}
        if seed_folder is not None:
            seed_paths = {
                name: files.glob(spark, table_path(seed_folder, name))
                for name in tables
            }
            if not any(seed_paths.values()):
                raise FileNotFoundError(
                    f"{seed_folder} holds neither {LEDGER} nor {STATE}."
                )
        for name, table in tables.items():
            if table.exists():
                continue
            # A conflict means another job created the table concurrently.
            with suppress(WriteConflict):
                if seed_paths.get(name):
                    table.link(seed_paths[name][0])
                else:
                    log.info("Creating an empty table in %s.", table.path)
                    table.replace(table.read())
        return store

    @property
    def ledger(self) -> Table:
        """The deduplicated trades table, bucketed by hash and sorted by filing date and ticker."""
        layout = dict(
            bucket_by="hash_id", sort_by=["filing_date", "ticker"], id_column="id"
        )
        return self.table(LEDGER, STORED_LEDGER_SCHEMA, ["hash_id", "id"], **layout)

    @property
    def state(self) -> Table:
        """The table of per-source state persisted between runs."""
        return self.table(STATE, STORED_STATE_SCHEMA, ["source_name"])

    @property
    def rejects(self) -> Table:
        """The quarantine table of rejected records and their rejection reasons."""
        return self.table("rejects", REJECTS_SCHEMA, ["origin", "origin_id", "row_idx"])

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = (), **layout
    ) -> Table:
        """Return the named table in this store, forwarding `layout` to `Table`."""
        return Table(self.spark, f"{self.root}/{name}", schema, key, **layout)

    def read_core_table(self, name: str) -> DataFrame:
        """Read the ledger or state table by name. Raise if missing instead of returning no rows."""
        table = {LEDGER: self.ledger, STATE: self.state}[name]
        if not table.exists():
            raise FileNotFoundError(table.path)
        return table.read()

    def as_input(self, folder: str | None = None) -> InputOverlay:
        """Return an overlay with this store's ledger and state, and other tables from `folder`."""
        return InputOverlay(
            {name: self.read_core_table(name) for name in (LEDGER, STATE)}, folder
        )

    def quarantine(self, rejects: DataFrame, label: str | None = None) -> None:
        """Upsert rejected records, so those recorded by an earlier run are not duplicated."""
        self.rejects.patch(rejects, label)

    def quarantining(
        self, rejects: DataFrame, label: str | None = None
    ) -> AbstractContextManager[Future]:
        """Run `quarantine` concurrently with a block, yielding a future for its write's `after`."""
        return alongside(self.spark, lambda: self.quarantine(rejects, label))

    def add_trades(
        self,
        trades: DataFrame,
        order: Sequence[str],
        stored_at: Column,
        key: Sequence[str] = ("hash_id",),
        label: str | None = None,
        at_most: int | None = None,
        after: Future | None = None,
    ) -> DataFrame:
        """Insert or ignore: append the first trade by `order` for each key not yet in the ledger.

        Trades are always deduplicated by `hash_id` as well. Returns the inserted rows as stored.
        `trades` is read more than once, so it should be materialized. Pass an upper bound on its
        row count as `at_most` to skip counting it. For `after`, see `Table.after`.
        """
        n_trades = trades.count() if at_most is None else at_most
        required_columns = [
            name
            for name in trades.columns
            if name in (*STORED_LEDGER_SCHEMA.names, *order)
        ]

        def append_new_trades(ledger: Table) -> DataFrame:
            if (already_written := ledger.written(label)) is not None:
                return already_written
            new_trades = trades.select(required_columns)
            if tuple(key) != ("hash_id",):
                existing_by_key = prefilter_by_keys(ledger.read(), trades, key)
                new_trades = first_per_key(new_trades, key, order).join(
                    existing_by_key, list(key), "left_anti"
                )
            existing_by_hash = ledger.matching(trades, n_trades)
            new_trades = first_per_key(new_trades, ["hash_id"], order).join(
                existing_by_hash, "hash_id", "left_anti"
            )
            with_timestamps = new_trades.withColumns(
                {"scraped_at": stored_at, "updated_at": stored_at}
            )
            return ledger.append(
                _assign_ids(ledger, with_timestamps, order, n_trades), label
            )

        return self.ledger.after(after).update(append_new_trades)

    def merge_trades(
        self,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
        label: str | None = None,
    ) -> None:
        """Apply `merge_fn` to stored trades matching `incoming` on `hash_id` and upsert the result.

        `incoming` should be materialized. `merge_fn` receives one row per matched hash (the lowest
        `id` if the seed data had duplicates). Its output replaces rows with the same hash and `id`.
        Rows with a null `id` are inserted, with IDs assigned by `order`.
        """
        n_incoming = incoming.count()

        def upsert_merged_trades(ledger: Table) -> None:
            if ledger.written(label) is not None:
                return
            existing_trades = first_per_key(
                ledger.matching(incoming, n_incoming), ["hash_id"], ["id"]
            )
            merged, metrics = materialize_with_metrics(
                merge_fn(existing_trades), n_new=F.count_if(F.isnull("id"))
            )
            new_trades = _assign_ids(
                ledger, merged.filter(F.isnull("id")), order, metrics.n_new
            )
            ledger.patch(
                merged.filter(F.isnotnull("id")).unionByName(new_trades), label
            )

        self.ledger.update(upsert_merged_trades)

    def forget_sources(self, sources: DataFrame) -> int:
        """Delete the given sources' state, verify the deletion, and return the deleted row count.

        Only the deleted source names are written. A concurrent job may recreate their state.
        """

        def delete_source_state(state: Table) -> tuple[DataFrame, int]:
            to_delete, metrics = materialize_with_metrics(
                state.read().join(sources, "source_name", "semi")
            )
            state.delete(to_delete)
            return to_delete, metrics.n_rows

        deleted, n_deleted = self.state.update(delete_source_state)
        if not self.state.read().intersect(deleted).isEmpty():
            raise RuntimeError(
                f"State of deleted sources is left in {self.state.path}."
            )
        return n_deleted


def _assign_ids(
    ledger: Table, trades: DataFrame, order: Sequence[str], at_most: int
) -> DataFrame:
    """Assign sequential `id` values by `order`, starting after the ledger's maximum ID."""
    next_id = F.col("place") + ledger.greatest_id() + 1
    return (
        with_global_index(trades, order, at_most)
        .withColumn("id", next_id)
        .drop("place")
    )
