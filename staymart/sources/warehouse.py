"""A warehouse of plain Parquet tables with atomic multi-table commits.

Spark cannot safely overwrite a Parquet folder while it is being read, so every write goes to a new folder.
A single pointer file, replaced atomically, lists the current folders. A failed run leaves behind only
orphaned folders that the pointer file does not reference.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymart.functions.sql import is_in
from staymart.operators.frames import ObservedMetrics, empty_table, project, union_all
from staymart.operators.joins import null_safe_join
from staymart.operators.sieve import bloom_filter_condition
from staymart.session import configure
from staymart.sources.buckets import (
    MAX_PUSHED_VALUES,
    BucketedRows,
    Layout,
    Table,
    apply_bucket_changes,
    co_located_rows,
    write_parts,
)
from staymart.sources.files import SharedPath
from staymart.sources.locks import FolderLock
from staymart.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

POINTER_FILE = "current.json"

_NOTE_PREFIX = "note:"

type Watch = Callable[[DataFrame], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Raised when another run replaced a table after this run read it. A retry starts from the new version."""


class Warehouse:
    """A handle to the tables under ``root``, named ``layer.table``. Supports commits from concurrent runs.

    Reads see a snapshot as of when the handle was opened, last committed or last acquired a lock, plus its own writes.
    Those writes become visible to other handles once the enclosing ``transaction`` commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = SharedPath(spark, root).qualified()
        self._pointer = SharedPath(spark, f"{self.root}/{POINTER_FILE}")
        self._committed = self._read_pointer()
        self._written: dict[str, Table | dict | None] = {}
        self._locks: list[FolderLock] = []

    def names(self) -> list[str]:
        return sorted(
            name
            for name, entry in (self._committed | self._written).items()
            if isinstance(entry, Table)
        )

    def has(self, name: str) -> bool:
        return self._entry(name) is not None

    def describe(self, name: str) -> Table:
        """Return a table's metadata: its schema, layout and folders."""
        if not self.has(name):
            raise KeyError(name)
        return self._entry(name)

    def folders(self, name: str, labels: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet folders, optionally limited to the buckets and periods in ``labels``."""
        parts = self.describe(name).parts
        return [
            f"{self.root}/{part.folder}"
            for part in parts
            if labels is None or part.label in labels
        ]

    def read(self, name: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        return self._read_folders(name, self.folders(name, labels))

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(name) if self.has(name) else None

    def rows_of(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, using its columns as a null-safe join key.

        If the key includes the clustering columns, buckets are pruned. For a ``layout.searched`` column, up to
        ``MAX_PUSHED_VALUES`` values are pushed down to the Parquet Bloom filters to skip row groups. Other lookups
        join against a full scan. Multi-bucket reads are Bloom-filtered before the join to minimize the shuffle.
        """
        table = self.describe(name)
        labels = None
        metrics = ObservedMetrics(keys="count(*)")
        if table.buckets > 1 and set(table.layout.cluster) <= set(keys_df.columns):
            cluster_schema = StructType(
                [
                    StructType.fromDDL(table.schema)[column]
                    for column in table.layout.cluster
                ]
            )
            labels = {
                label
                for (label,) in keys_df.to(cluster_schema)
                .selectExpr(table.bucket)
                .distinct()
                .collect()
            }
        elif (
            table.buckets > 1
            and len(keys_df.columns) == 1
            and (column := keys_df.columns[0]) in table.layout.searched
        ):
            values = {
                value for (value,) in keys_df.distinct().take(MAX_PUSHED_VALUES + 1)
            }
            if len(values) <= MAX_PUSHED_VALUES:
                predicate = is_in(column, sorted(values - {None}))
                return self.read(name).where(
                    f"{predicate} OR {column} IS NULL" if None in values else predicate
                )
        df = self.read(name, labels)
        if (table.buckets if labels is None else len(labels)) > 1:
            keys_df = materialize(metrics(keys_df), codec=HIGH_COMPRESSION_CODEC)
            df = df.where(bloom_filter_condition(df, keys_df, metrics.values["keys"]))
        return null_safe_join(df, keys_df, keys_df.columns, "left_semi")

    def live_rows(
        self, name: str, labels: Collection[str] | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that reads all or selected live buckets, as a bucketed scan if co-located."""
        table = self.describe(name)
        labels = table.live_labels if labels is None else labels
        if table.is_co_located:
            return co_located_rows(self.spark, table, self.root, labels)
        return nullcontext(self.read(name, labels))

    def replace(
        self,
        name: str,
        data: DataFrame | BucketedRows,
        layout: Layout = Layout(),
        watch: Watch | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back. ``watch``, such as ``ObservedMetrics``, observes the rows written."""
        if isinstance(data, BucketedRows):
            table = Table(data.rows.schema.toNullable().toDDL(), layout, data.buckets)
        else:
            num_buckets = (
                self.describe(name).buckets if self.has(name) and layout.cluster else 1
            )
            table = Table(data.schema.toNullable().toDDL(), layout, num_buckets)
            data = table.like_buckets(data)
        self._store(name, table, data, watch=watch)
        self._resize(name)
        return self.read(name)

    def append(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Append rows without rewriting existing data, and read back only the appended rows."""
        table = self._entry(name) or Table(df.schema.toNullable().toDDL(), layout)
        self._store(name, table, df)
        return self._read_folders(name, self.folders(name)[len(table.parts) :])

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        layout: Layout | None = None,
    ) -> DataFrame:
        """Upsert ``updates_df`` into the live rows, delete those whose key is in ``removed``, and return the table.

        Only the affected buckets are read and rewritten. A table that is not yet clustered adopts ``layout``,
        which defaults to clustering on the full key. Later upserts cannot change its schema or layout.
        """
        layout = layout or Layout(tuple(key))
        if not self.has(name):
            return self.replace(name, updates_df, layout)
        if not (table := self.describe(name)).layout.cluster:
            table = table._replace(layout=layout)
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(table.schema)
        }
        if dict(updates_df.dtypes) != expected_dtypes or not set(
            table.layout.cluster
        ) <= set(key):
            raise ValueError(
                f"An upsert cannot change the columns or the cluster of {name}; replace the table."
            )

        tombstones = [] if removed is None else [project(removed, *key, _stays="FALSE")]
        metrics = ObservedMetrics(
            buckets=f"collect_set({table.bucket})", keys="count(*)"
        )
        batch_df = materialize(
            metrics(union_all([project(updates_df, "*", _stays="TRUE"), *tombstones])),
            codec=HIGH_COMPRESSION_CODEC,
        )
        if affected_buckets := set(metrics.values["buckets"]):
            merge = partial(_merge_batch, table, batch=batch_df, key=key)
            with self.live_rows(name, affected_buckets) as stored_df:
                if table.buckets == 1 or table.is_co_located:
                    merged_df = merge(stored_df)
                else:
                    merged_df = apply_bucket_changes(
                        table,
                        stored_df,
                        batch_df.select(*key),
                        metrics.values["keys"],
                        merge,
                    )
                self._store(name, table, merged_df, replacing=affected_buckets)
            self._resize(name)
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its folders."""
        self._written[name] = None

    def note(self, name: str) -> dict | None:
        """Return a note, a small JSON metadata entry committed with the tables, or None if it does not exist."""
        return self._entry(_NOTE_PREFIX + name)

    def note_names(self) -> list[str]:
        entries = self._committed | self._written
        return sorted(
            name.removeprefix(_NOTE_PREFIX)
            for name, entry in entries.items()
            if isinstance(entry, dict)
        )

    def set_note(self, name: str, values: dict | None) -> None:
        self._written[_NOTE_PREFIX + name] = json.loads(json.dumps(values))

    @contextmanager
    def transaction(self) -> Iterator["Warehouse"]:
        """Commit the writes made inside the block atomically, or roll them back if it raises."""
        try:
            yield self
            self._commit()
        finally:
            self._written = {}

    @contextmanager
    def locked(self, lock_name: str) -> Iterator["Warehouse"]:
        """Block until the named lock is acquired, then refresh the snapshot to the latest commit."""
        with FolderLock(self.spark, f"{self.root}/locks/{lock_name}") as lock:
            # Pending writes keep their original base version, so conflicts are still detected on commit.
            self._committed = self._read_pointer() | {
                name: self._committed.get(name) for name in self._written
            }
            self._locks.append(lock)
            try:
                yield self
            finally:
                self._locks.remove(lock)

    def superseded_folders(self) -> list[str]:
        """Return the folders not referenced by the committed snapshot, for a retention job to expire by age.

        Recent folders may still be read by a running query, or belong to a run that has not committed yet.
        """
        tables = (
            entry for entry in self._committed.values() if isinstance(entry, Table)
        )
        active_folders = {
            f"{self.root}/{part.folder}" for table in tables for part in table.parts
        }
        active_versions = {folder.partition("/part=")[0] for folder in active_folders}
        root = SharedPath(self.spark, self.root)
        part_folders = (
            path
            for path in root.matches("*/*/version-*/part=*")
            if path.partition("/part=")[0] in active_versions
        )
        return sorted(
            set(root.matches("*/*/version-*")) - active_versions
            | set(part_folders) - active_folders
        )

    def _entry(self, name: str) -> Table | dict | None:
        return self._written.get(name, self._committed.get(name))

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self.describe(name).schema
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(self.spark, schema)
        )

    def _store(
        self,
        name: str,
        table: Table,
        data: DataFrame | BucketedRows,
        replacing: Collection[str] = (),
        watch: Watch | None = None,
    ) -> None:
        # Table names can come from ingested records, so sanitize them before using them in a path.
        path_segments = [
            re.sub(r"[^a-z0-9_]", "-", segment.lower())[:100]
            for segment in name.split(".", 1)
        ]
        new_parts = write_parts(
            table,
            data,
            self.root,
            "/".join([*path_segments, f"version-{uuid4().hex}"]),
            watch or ObservedMetrics(),
        )
        retained_parts = tuple(
            part for part in table.parts if part.label not in replacing
        )
        self._written[name] = table._replace(parts=retained_parts + new_parts)

    def _resize(self, name: str) -> None:
        table = self.describe(name)
        if (num_buckets := table.buckets_needed(self.spark)) > table.buckets:
            resized_table = table._replace(buckets=num_buckets)
            self._store(
                name,
                resized_table,
                resized_table.like_buckets(self.read(name, table.live_labels)),
                table.live_labels,
            )

    def _commit(self) -> None:
        if changes := {
            name: entry
            for name, entry in self._written.items()
            if self._committed.get(name) != entry
        }:
            with FolderLock(self.spark, f"{self.root}/locks/commit") as commit_lock:
                current = self._read_pointer()
                if conflicts := [
                    name
                    for name in changes
                    if current.get(name) != self._committed.get(name)
                ]:
                    raise ConcurrentModificationError(", ".join(conflicts))
                entries = {
                    name: entry
                    for name, entry in sorted((current | changes).items())
                    if entry is not None
                }
                tables = {
                    name: entry._asdict()
                    for name, entry in entries.items()
                    if isinstance(entry, Table)
                }
                for lock in (*self._locks, commit_lock):
                    lock.verify()
                self._pointer.replace_text(json.dumps(entries | tables))
            self._committed = entries

    def _read_pointer(self) -> dict[str, Table | dict | None]:
        manifest = (
            json.loads(self._pointer.read_text()) if self._pointer.exists() else {}
        )
        return {
            name: entry if name.startswith(_NOTE_PREFIX) else Table.from_json(**entry)
            for name, entry in manifest.items()
        }


def _merge_batch(
    table: Table, stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is not in the batch, plus the batch rows that are not tombstones."""
    if table.is_co_located:
        # A null-safe join cannot take advantage of bucketing, but a window over two co-partitioned inputs can.
        keep_condition = (
            f"coalesce(_stays, count(_stays) OVER (PARTITION BY {', '.join(key)}) = 0)"
        )
        flagged_df = project(
            union_all([table.like_buckets(batch), stored]),
            "* EXCEPT (_stays)",
            _stays=keep_condition,
        )
        return flagged_df.where("_stays").drop("_stays")
    unchanged_df = null_safe_join(stored, batch.select(*key), key, "left_anti")
    return union_all([unchanged_df, batch.where("_stays").drop("_stays")])
