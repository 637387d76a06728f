"""The warehouse raw layer: one row per key, maintained by upserts that record their changes."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from staymart.functions.sql import literal
from staymart.ingest.changes import PendingChanges
from staymart.ingest.records import LATEST_FIRST_ORDER
from staymart.operators.frames import (
    ObservedMetrics,
    aggregate,
    empty_table,
    extend,
    project,
    union_all,
)
from staymart.operators.joins import null_safe_join, upsert
from staymart.operators.ranking import first_per_key
from staymart.operators.sieve import bloom_filter_condition
from staymart.session import map_concurrently, run_concurrently
from staymart.sources.buckets import BucketedRows, Layout
from staymart.sources.calling_codes import CALLING_CODES_TABLE, default_calling_codes
from staymart.sources.raw import LATEST_DELIVERY_ORDER, RawTables
from staymart.sources.schemas import SCHEMAS, SOURCES
from staymart.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from staymart.sources.warehouse import Warehouse


class MergedTables(RawTables):
    """Raw tables and sync state stored in the warehouse.

    ``initial_folder`` is a read-only directory of raw tables that predate the warehouse. Each
    ``adopted`` source is read from there until its first merge migrates it into the warehouse. All
    other sources start empty.
    """

    repeats_keys = False

    def __init__(
        self,
        warehouse: Warehouse,
        initial_folder: str | None = None,
        adopted: Collection[str] = SOURCES,
    ):
        super().__init__(warehouse.spark, initial_folder)
        self.warehouse = warehouse
        self.initial = RawTables(warehouse.spark, initial_folder)
        self.changes = PendingChanges(warehouse)
        self._adopted = adopted

    def table(self, name: str) -> DataFrame:
        """Read a table from the initial folder.

        For calling codes, prefer the published table, then the initial folder, then the defaults.
        """
        if name == "country_codes":
            if self.warehouse.has(CALLING_CODES_TABLE):
                return self.warehouse.read(CALLING_CODES_TABLE)
            if not self.initial.has(name):
                return default_calling_codes(self.spark)
        return self.initial.table(name)

    def current(self, name: str) -> DataFrame:
        merged = self.warehouse.find(f"raw.{name}")
        return self._origin(name).current(name) if merged is None else merged

    def deliveries(self, name: str) -> DataFrame:
        """Return the current rows, since a merged table retains only the latest version of each record."""
        return self.current(name)

    def dealt(self, name: str, *extra_dfs: DataFrame) -> BucketedRows:
        """Return the current and extra rows without repartitioning, since a merged table is already bucketed."""
        is_bucketed = self.warehouse.has(f"raw.{name}") and not extra_dfs
        num_buckets = (
            self.warehouse.describe(f"raw.{name}").buckets if is_bucketed else 1
        )
        return BucketedRows(union_all([*extra_dfs, self.current(name)]), num_buckets)

    def rows_of(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys`` on its columns, using bucket pruning."""
        if self.warehouse.has(f"raw.{name}"):
            return self.warehouse.rows_of(f"raw.{name}", keys)
        return null_safe_join(self.current(name), keys, keys.columns, "left_semi")

    def cluster_rows(self, name: str, values: DataFrame) -> DataFrame:
        """Return the current rows whose cluster column is in ``values``, a single column with any name."""
        return self.rows_of(name, values.toDF(SOURCES[name].cluster))

    def state(self, feed: str) -> DataFrame:
        saved_state = self.warehouse.find(f"state.{feed}")
        return self.initial.state(feed) if saved_state is None else saved_state

    def is_empty(self, name: str) -> bool:
        merged = self.warehouse.find(f"raw.{name}")
        return (
            self._origin(name).deliveries(name) if merged is None else merged
        ).isEmpty()

    def merge(self, **rows_by_source: DataFrame) -> DataFrame:
        """Upsert rows from ``to_raw_rows`` into their sources. The latest row per key replaces the stored row.

        Returns the number of keys ``inserted`` per ``loaded_at`` and ``source``.
        """

        def merge_source(name: str) -> DataFrame:
            affected_keys = (
                self._upsert if self.warehouse.has(f"raw.{name}") else self._first_merge
            )(name, rows_by_source[name])
            keys = aggregate(
                affected_keys,
                SOURCES[name].key,
                loaded_at="min(arrived_at)",
                old="bool_or(arrived_at IS NULL)",
            )
            return aggregate(
                keys.where("NOT old"),
                ["loaded_at"],
                source=literal(name),
                inserted="count(*)",
            )

        return union_all(
            map_concurrently(self.spark, merge_source, rows_by_source).values()
        )

    def take_over(self, names: Iterable[str]) -> None:
        """Bootstrap any of the given sources that are not yet in the warehouse from their current rows."""
        missing_sources = [
            name for name in names if not self.warehouse.has(f"raw.{name}")
        ]
        map_concurrently(
            self.spark,
            lambda name: self._start(name, LATEST_DELIVERY_ORDER),
            missing_sources,
        )

    def save_state(self, **changed: DataFrame) -> None:
        """Upsert sync state by feed. Rows must have a unique ``state_key``; other state columns are optional."""
        map_concurrently(
            self.spark, lambda feed: self._save_state(feed, changed[feed]), changed
        )

    def clear_state(self, feed: str) -> None:
        self.warehouse.replace(
            f"state.{feed}", empty_table(self.spark, SCHEMAS["sync_state"])
        )

    def _origin(self, name: str) -> RawTables:
        return self.initial if name in self._adopted else RawTables(self.spark, None)

    def _start(self, name: str, order_by: str, *incoming_dfs: DataFrame) -> None:
        """Create the table from the first row per key by ``order_by``. One shuffle both deduplicates and buckets."""
        source, (rows, num_buckets) = SOURCES[name], self._origin(name).dealt(
            name, *incoming_dfs
        )
        latest_rows = first_per_key(
            rows, list(dict.fromkeys(["part", source.cluster, *source.key])), order_by
        )
        layout = Layout((source.cluster,), searched=source.parents)
        self.warehouse.replace(
            f"raw.{name}",
            BucketedRows(latest_rows.selectExpr(*source.columns), num_buckets),
            layout,
        )
        self.changes.add_everything(name)

    def _first_merge(self, name: str, incoming_rows: DataFrame) -> DataFrame:
        key_columns = SOURCES[name].key
        initial_rows = self._origin(name).deliveries(name)
        metrics = ObservedMetrics(rows="count(*)")
        incoming_rows = materialize(
            metrics(incoming_rows), codec=HIGH_COMPRESSION_CODEC
        )
        # The initial rows also need deduplicating, so one shuffle handles both inputs. Initial rows have no page_id.
        self._start(
            name, f"page_id IS NULL, {LATEST_FIRST_ORDER}, row_id DESC", incoming_rows
        )
        if self.warehouse.describe(f"raw.{name}").buckets > 1:
            initial_rows = initial_rows.where(
                bloom_filter_condition(
                    initial_rows,
                    incoming_rows.select(*key_columns),
                    metrics.values["rows"],
                )
            )
        replaced_keys = null_safe_join(
            initial_rows.select(*key_columns),
            incoming_rows.select(*key_columns),
            key_columns,
            "left_semi",
        )
        return union_all(
            [
                project(incoming_rows, *key_columns, arrived_at="loaded_at"),
                replaced_keys,
            ]
        )

    def _upsert(self, name: str, incoming_rows: DataFrame) -> DataFrame:
        source = SOURCES[name]
        metrics = ObservedMetrics(rows="count(*)")
        incoming_rows = materialize(
            metrics(incoming_rows), codec=HIGH_COMPRESSION_CODEC
        )
        incoming_keys = project(incoming_rows, *source.key, arrived_at="loaded_at")
        if not metrics.values["rows"]:
            return incoming_keys
        replaced_rows = self.rows_of(name, incoming_rows.select(*source.key))
        latest_rows = first_per_key(
            incoming_rows, source.key, LATEST_FIRST_ORDER
        ).selectExpr(*source.columns)
        upsert_task = partial(
            self.warehouse.upsert, f"raw.{name}", latest_rows, source.key
        )
        change_rows, _ = run_concurrently(
            self.spark,
            partial(self.changes.add, name, latest_rows, replaced_rows),
            upsert_task,
        )
        return union_all(
            [incoming_keys, change_rows.where("_sign <= 0").select(*source.key)]
        )

    def _save_state(self, feed: str, changed: DataFrame) -> None:
        table_name = f"state.{feed}"
        empty_state = empty_table(self.spark, SCHEMAS["sync_state"])
        rows = extend(union_all([empty_state, changed]), feed=literal(feed)).selectExpr(
            *empty_state.columns
        )
        if not self.warehouse.has(table_name):
            rows = upsert(self.initial.state(feed), rows, ["state_key"])
        self.warehouse.upsert(table_name, rows, ["state_key"])
