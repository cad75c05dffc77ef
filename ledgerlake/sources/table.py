"""Atomic writes to plain Parquet, with support for concurrent writers.

Each write goes to a new directory and becomes visible only once a manifest (`commits.Note`) lists it.
Data files are immutable, so readers never see a partial write, and a failed job leaves only an orphaned
directory. Patches and deletes are merge-on-read: they mask older rows with the same key until compaction.
"""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import files
from ledgerlake.operators import merge
from ledgerlake.sources import buckets, commits
from ledgerlake.sources.commits import Note, Write, WriteConflict

log = logging.getLogger(__name__)

MAX_LIVE_WRITES = 16
"""Above this number of live writes, the most recent ones are compacted into one."""

MAX_ATTEMPTS = 8
"""An update fails after this many consecutive write conflicts."""

MAX_BROADCAST_BYTES = 32 << 20
"""Maximum patch size for broadcasting its keys to linked data. Above it, the table is bucketed."""

_REPLACE = "replace"
_LINK = "link"
_APPEND = "append"
_PATCH = "patch"
_DELETE = "delete"
_IS_DELETED, _FILE = "_is_deleted", "_file"
_BYTES_PER_ROW = 128
_MAX_HASHED_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Table:
    """A directory of Parquet writes that share a schema. Columns missing from a write are null.

    Write methods return the written rows. A write with a `label` is idempotent: repeating it,
    as when a stream replays a batch after a restart, returns the rows of the original write.
    Labels have the form `WRITER-STEP`, and each writer's latest label survives compaction.

    Concurrent appends, patches and deletes all commit. Use `update` for read-modify-write
    operations, which must commit only if the table has not changed since it was read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    bucket_by: str | None = None
    """A non-null key column to bucket by, so that joins on it don't shuffle the table."""
    sort_by: Sequence[str] = ()
    """The sort order applied during compaction, which enables data skipping on these columns."""
    partition_by: Sequence[str] = ()
    id_column: str | None = None
    """The column whose maximum value is recorded in the manifest on each write."""
    _pin: Note | None = field(default=None, compare=False, repr=False)
    _awaited: Future | None = field(default=None, compare=False, repr=False)

    def after(self, dependency: Future | None) -> "Table":
        """Return a table whose writes are staged immediately but commit only after `dependency`.

        This lets writes run in parallel while committing in a fixed order. If the dependency
        fails, the write removes its staged files and raises the same error.
        """
        return replace(self, _awaited=dependency)

    def pinned(self) -> "Table":
        """Return a snapshot of the table. Writes raise `WriteConflict` if rows have since changed."""
        return replace(self, _pin=self._note())

    def update[Result](self, transaction: Callable[["Table"], Result]) -> Result:
        """Run a single-write `transaction` against the `pinned` table, retrying on conflict."""
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return transaction(self.pinned())
            except WriteConflict as conflict:
                log.warning("%s The write is worked out again.", conflict)
        return transaction(self.pinned())

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._note().live)

    def read(self) -> DataFrame:
        """Read the current version of the table; later writes don't change the result."""
        manifest = self._note()
        return self._combine(manifest.live, manifest.n_buckets)

    def matching(self, lookup_df: DataFrame, max_keys: int) -> DataFrame:
        """Semi-join on `bucket_by` with a materialized `lookup_df` of at most `max_keys` rows.

        The join never shuffles the table. Small key sets are pushed down to prune buckets and,
        via bloom filters, row groups. Medium sets are broadcast, and large sets are shuffled to
        match the buckets. In that last case the table is first compacted if it is linked or has
        too few buckets, which also benefits all later batches.
        """
        manifest = self._note()
        keys = lookup_df.select(self.bucket_by)
        if max_keys <= merge.pushdown_key_limit(
            _total_bytes(manifest.live) // _BYTES_PER_ROW
        ):
            return self.read().filter(merge.build_pushdown_filter(keys))
        if merge.fits_broadcast(max_keys):
            return self.read().join(F.broadcast(keys), self.bucket_by, "left_semi")
        n_bytes = _total_bytes(manifest.live) + max_keys * _BYTES_PER_ROW
        if manifest.live and (
            manifest.live[0].kind == _LINK
            or buckets.needs_more_buckets(manifest.n_buckets, n_bytes)
        ):
            target_buckets = buckets.get_bucket_count(n_bytes)
            manifest = manifest._replace(
                live=(self._fold(manifest, 0, target_buckets),),
                n_buckets=target_buckets,
            )
        can_hash_join = (
            max_keys <= (manifest.n_buckets or 1) * _MAX_HASHED_KEYS_PER_TASK
        )
        distinct_keys = keys.distinct().hint(
            "shuffle_hash" if can_hash_join else "merge"
        )
        return merge.skew_safe_join(
            self._combine(manifest.live, manifest.n_buckets),
            distinct_keys,
            keys.columns,
            "semi",
        )

    def greatest_id(self) -> int:
        """Return the maximum id ever written (at least 0) without scanning any data."""
        return self._note().greatest_id

    def live_folders(self) -> list[str]:
        """Return the directories of the table's live writes."""
        return [self._folder(write) for write in self._note().live]

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to expire."""
        manifest = self._note()
        referenced = {
            write.location for write in (*manifest.live, *manifest.last_labelled)
        }
        folders = files.glob(self.spark, f"{self.path}/[0-9]*/[0-9]*-*")
        unreferenced = {
            "/".join(folder.split("/")[-2:]) for folder in folders
        } - referenced
        obsolete = (
            name for name in unreferenced if int(name.split("-")[1]) <= manifest.version
        )
        return sorted(f"{self.path}/{name}" for name in obsolete)

    def written(self, label: str | None) -> DataFrame | None:
        """Return the rows of the committed write with this label, or None if there is none."""
        if label is None:
            return None
        manifest = self._note()
        matches = [
            write
            for write in (*manifest.live, *manifest.last_labelled)
            if write.label == label
        ]
        return self._scan(matches[:1]).drop(_IS_DELETED) if matches else None

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        return self._write(_APPEND, df, label)

    def patch(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert rows, which must be unique by key, without rewriting any other rows."""
        return self._write(_PATCH, df, label)

    def delete(self, keys: DataFrame, label: str | None = None) -> DataFrame:
        """Delete the rows with the given keys by writing key-only tombstones."""
        return self._write(
            _DELETE, keys.select(*self.key, F.lit(True).alias(_IS_DELETED)), label
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table, or raise `WriteConflict` if it is modified concurrently."""
        return self.pinned()._write(_REPLACE, df, label)

    def link(self, location: str) -> None:
        """Replace the table's contents with a read-only, zero-copy link to existing Parquet data."""
        table = self.pinned()
        write = Write(location, _LINK, files.size(self.spark, location))
        max_id = (
            self._scan([write]).agg(self._top_id()).first()[0] if self.id_column else 0
        )
        n_buckets = buckets.get_bucket_count(write.n_bytes) if self.bucket_by else None
        table._publish(table._note(), write, max_id, n_buckets)

    def compact(self) -> None:
        """Compact all writes and any linked data into one write, making later reads a plain scan.

        Concurrent writes by other jobs are preserved.
        """
        self.update(lambda table: table._fold(table._note(), first=0))

    def _write(self, kind: str, df: DataFrame, label: str | None) -> DataFrame:
        manifest = self._note()
        if (committed_df := replace(self, _pin=manifest).written(label)) is not None:
            return committed_df
        n_buckets = (
            (manifest.n_buckets or buckets.get_bucket_count(0))
            if self.bucket_by
            else None
        )
        typed_df = self._typed(df)
        if self.bucket_by:
            typed_df = buckets.rebalance_by_bucket(typed_df, self.bucket_by, n_buckets)
        write, max_id = self._stage(kind, typed_df, n_buckets)
        if (
            self._awaited is not None
            and (error := self._awaited.exception()) is not None
        ):
            files.remove(self.spark, write.location)
            raise error
        write, manifest = self._publish(
            manifest, write._replace(label=label), max_id, n_buckets
        )
        if (first := self._due_for_folding(manifest)) is not None:
            try:
                self._fold(manifest, first)
            except WriteConflict:
                log.info("Another writer has folded %s first.", self.path)
        return self._scan([write]).drop(_IS_DELETED)

    def _due_for_folding(self, manifest: Note) -> int | None:
        """Return the index of the first live write to compact, or None if no compaction is due."""
        needs_rebucketing = self.bucket_by and buckets.needs_more_buckets(
            manifest.n_buckets, _total_bytes(manifest.live)
        )
        is_linked = self.bucket_by and manifest.live[0].kind == _LINK
        if needs_rebucketing or (
            is_linked
            and _total_bytes(_get_patches_and_deletes(manifest.live))
            > MAX_BROADCAST_BYTES
        ):
            return 0
        if len(manifest.live) <= MAX_LIVE_WRITES:
            return None
        # Rewrite a row only when its write would double in size, so write amplification is logarithmic.
        sizes = [write.n_bytes for write in manifest.live]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return min(next(candidates, len(sizes)), len(sizes) - 2)

    def _fold(self, manifest: Note, first: int, n_buckets: int | None = None) -> Write:
        """Compact the live writes from index `first` onward into a single write."""
        to_compact = manifest.live[first:]
        df = self._combine(to_compact, manifest.n_buckets, keep_deletions=first > 0)
        sort_columns = [*self.partition_by, *self.sort_by]
        if self.bucket_by:
            n_buckets = (
                manifest.n_buckets
                if first
                else n_buckets or buckets.get_bucket_count(_total_bytes(to_compact))
            )
            repartitioned_df = buckets.rebalance_table_by_bucket(
                df, self.bucket_by, n_buckets
            )
        else:
            repartitioned_df = (
                df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance")
            )
        kind = (
            _REPLACE
            if first == 0
            else _PATCH if _get_patches_and_deletes(to_compact) else _APPEND
        )

        def apply_compaction(latest: Note, write: Write) -> Note:
            base_writes = latest.live[: len(manifest.live)]
            concurrent_writes = latest.live[len(manifest.live) :]
            if base_writes != manifest.live or (
                concurrent_writes and latest.n_buckets != n_buckets
            ):
                raise WriteConflict(
                    f"{self.path} was rewritten while it was being folded."
                )
            return latest._replace(
                live=(*base_writes[:first], write, *concurrent_writes),
                n_buckets=n_buckets,
            )

        staged, _ = self._stage(kind, repartitioned_df, n_buckets)
        return self._commit(
            manifest, staged, apply_compaction, position=manifest.version
        )[0]

    def _typed(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        cast_exprs = [
            f"cast({field.name if field.name in input_columns else 'null'}"
            f" as {field.dataType.simpleString()}) as {field.name}"
            for field in self.schema
        ]
        return df.selectExpr(*cast_exprs, *input_columns & {_IS_DELETED})

    def _top_id(self) -> Column:
        return F.expr(f"greatest(max({self.id_column or 0}), 0) as greatest_id")

    def _stage(
        self, kind: str, df: DataFrame, n_buckets: int | None
    ) -> tuple[Write, int]:
        """Write rows to a staging directory and return the staged write and its maximum id."""
        folder = commits.pending_folder(self._root())
        observation = Observation()
        observed_df = df.observe(observation, self._top_id()) if self.id_column else df
        writer = observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        if self.bucket_by:
            buckets.write(
                self.spark, writer, folder, self.bucket_by, n_buckets, self.sort_by
            )
        else:
            writer.partitionBy(*self.partition_by).parquet(folder)
        max_id = observation.get["greatest_id"] if self.id_column else 0
        return Write(folder, kind, files.size(self.spark, folder)), max_id

    def _publish(
        self, manifest: Note, staged: Write, max_id: int, n_buckets: int | None
    ) -> tuple[Write, Note]:
        """Commit a data-changing write that started from the table version in `manifest`."""

        def apply_write(latest: Note, write: Write) -> Note:
            if self._pin is not None and latest.n_changes != manifest.n_changes:
                raise WriteConflict(
                    f"Another job has written to {self.path} since it was read."
                )
            retained_writes = () if write.kind in (_REPLACE, _LINK) else latest.live
            if retained_writes and latest.n_buckets != n_buckets:
                raise WriteConflict(
                    f"{self.path} has got other buckets since the write began."
                )
            labelled = latest.last_labelled
            if write.label is not None:
                labelled = (
                    *[
                        w
                        for w in labelled
                        if _get_writer_name(w) != _get_writer_name(write)
                    ],
                    write,
                )
            new_max_id = max(latest.greatest_id, max_id)
            live = (*retained_writes, write)
            return Note(
                latest.version,
                latest.n_changes + 1,
                live,
                labelled,
                new_max_id,
                n_buckets,
            )

        return self._commit(manifest, staged, apply_write)

    def _commit(
        self,
        manifest: Note,
        write: Write,
        update_manifest: Callable[[Note, Write], Note],
        position: int | None = None,
    ) -> tuple[Write, Note]:
        """Commit the next version, retrying on later ones unless `update_manifest` finds a conflict.

        Before each attempt, the staged directory is renamed to encode its `position` in the write
        order and its target version. Comparing file paths then shows which of two rows is newer.
        """
        folder = write.location
        token = write.location.rpartition("/")[2]
        while True:
            version = manifest.version + 1
            if write.kind != _LINK:
                prefix = commits.shelved(version if position is None else position)
                write = write._replace(
                    location=f"{prefix}-{version:010d}-{write.kind}-{token}"
                )
                folder = files.rename(self.spark, folder, self._folder(write))
            try:
                new_manifest = update_manifest(manifest, write)._replace(
                    version=version
                )
            except WriteConflict:
                if write.kind != _LINK:
                    files.remove(self.spark, folder)
                raise
            if commits.claim(self.spark, self.path, new_manifest):
                return write, new_manifest
            manifest = commits.newest_note(self.spark, self.path)

    def _note(self) -> Note:
        return self._pin or commits.newest_note(self.spark, self.path)

    def _root(self) -> str:
        return files.qualify_path(self.spark, self.path)

    def _folder(self, write: Write) -> str:
        return (
            write.location if write.kind == _LINK else f"{self.path}/{write.location}"
        )

    def _combine(
        self,
        writes: Sequence[Write],
        n_buckets: int | None,
        keep_deletions: bool = False,
    ) -> DataFrame:
        """Merge the given writes, dropping rows superseded by a later patch or delete."""
        linked_writes = [write for write in writes if write.kind == _LINK]
        managed_writes = writes[len(linked_writes) :]
        delta_writes = _get_patches_and_deletes(writes)
        dfs = [self._scan(linked_writes)] if linked_writes else []
        if managed_writes or not linked_writes:
            dfs.append(self._scan(managed_writes, n_buckets))
        if delta_writes:
            file_path = F.col("_metadata.file_path").alias(_FILE)
            newer = (
                self._scan(delta_writes, n_buckets)
                .select(*self.key, file_path)
                .alias("newer")
            )
            if linked_writes:
                delta_keys = (
                    F.broadcast(newer)
                    if _total_bytes(delta_writes) <= MAX_BROADCAST_BYTES
                    else newer
                )
                dfs[0] = (
                    dfs[0]
                    .alias("older")
                    .join(delta_keys, self._is_same_key(), "left_anti")
                )
            if _get_patches_and_deletes(managed_writes[1:]):
                is_superseded = self._is_same_key() & F.expr(
                    f"newer.{_FILE} > older.{_FILE}"
                )
                older = dfs[-1].select("*", file_path).alias("older")
                # Patched keys per bucket are bounded, and a hash join avoids sorting the bucket.
                keys = newer.hint("shuffle_hash") if n_buckets else newer
                dfs[-1] = older.join(keys, is_superseded, "left_anti").drop(_FILE)
            if not keep_deletions:
                dfs[-1] = dfs[-1].filter(F.isnull(_IS_DELETED))
        merged_df = reduce(DataFrame.union, dfs)
        return merged_df if keep_deletions else merged_df.drop(_IS_DELETED)

    def _is_same_key(self) -> Column:
        if not self.bucket_by:
            return F.expr(
                " and ".join(f"older.{name} <=> newer.{name}" for name in self.key)
            )
        # Use `between` for the full key: Spark would shuffle on all equi-join keys despite bucketing.
        older, newer = (
            F.struct(*[f"{side}.{name}" for name in self.key])
            for side in ("older", "newer")
        )
        same_bucket_key = F.col(f"older.{self.bucket_by}") == F.col(
            f"newer.{self.bucket_by}"
        )
        return same_bucket_key & older.between(newer, newer)

    def _scan(self, writes: Sequence[Write], n_buckets: int | None = None) -> DataFrame:
        """Read all rows of the given writes, including the tombstone flag."""
        schema = StructType([*self.schema]).add(_IS_DELETED, "boolean")
        reader = self.spark.read.schema(schema)
        folders = list(map(self._folder, writes))
        if not folders:
            return reader.parquet().limit(0)
        if n_buckets:
            locations = [write.location for write in writes]
            return buckets.read(
                self.spark, self._root(), locations, schema, self.bucket_by, n_buckets
            )
        if self.partition_by:
            # Spark's partition discovery handles only one root directory at a time.
            return reduce(DataFrame.union, map(reader.parquet, folders)).select(
                schema.names
            )
        return reader.parquet(*folders)


def _total_bytes(writes: Sequence[Write]) -> int:
    return sum(write.n_bytes for write in writes)


def _get_patches_and_deletes(writes: Sequence[Write]) -> list[Write]:
    return [write for write in writes if write.kind in (_PATCH, _DELETE)]


def _get_writer_name(write: Write) -> str:
    return write.label.rpartition("-")[0]
