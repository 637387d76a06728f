"""Incremental refresh of stored models, at a cost proportional to the changed data.

Models with unchanged sources are skipped. For the others, an update rule defines a *scope*, such as the affected
leads, and runs the regular model on only the raw rows in that scope. The difference between the result and the stored
rows in scope is the model's *delta*. Only the delta is written, and downstream models derive their scope from it.
As a result, a row with a run timestamp keeps the timestamp of the run that last recomputed it.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.operators.frames import ObservedMetrics, aggregate, signed_union
from staymart.plans.models import Models
from staymart.session import map_concurrently
from staymart.sources.buckets import BucketedRows, Layout
from staymart.sources.raw import CurrentRows
from staymart.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from staymart.sources.warehouse import Warehouse


class PartialOverwrite(NamedTuple):
    """Replacement ``rows`` for all stored rows that match a row of ``scope`` on its columns."""

    scope: DataFrame
    rows: DataFrame


class StoredModel(NamedTuple):
    """A model materialized as a table and refreshed when its ``sources`` change.

    ``key`` is the unique key, and the table is clustered on its first column. ``redo`` is the incremental update rule,
    and ``build`` optionally overrides the full build. With ``only_amends``, the model is skipped until its table
    exists. ``searched`` lists additional columns that update rules use for lookups.
    """

    name: str
    sources: tuple[str, ...]
    key: tuple[str, ...]
    redo: Callable[["Refresh"], PartialOverwrite]
    build: Callable[["Refresh"], DataFrame | BucketedRows] | None = None
    only_amends: bool = False
    layer: str = "marts"
    searched: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.layer}.{self.name}"


class Refresh:
    """A single refresh of stored models, run inside the caller's transaction.

    ``changed`` lists the sources with pending changes; None rebuilds every model. ``null_counts`` holds the null counts
    of the tracked columns of each model. It is updated in place as rows are written, without an extra scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        models: Models,
        changed: Collection[str] | None,
        null_counts: dict[str, dict[str, int]],
    ):
        self.warehouse = warehouse
        self.models = models
        self.tables = models.raw
        self.nulls = null_counts
        self.written: set[str] = set()
        self.deltas: dict[str, DataFrame] = {}
        self._changed = changed
        self._stored_as: dict[str, str] = {}

    def run(self, steps: Sequence[Sequence[StoredModel]]) -> None:
        """Refresh the models within each step concurrently. Later steps read the output of earlier ones."""
        for step in steps:
            map_concurrently(self.warehouse.spark, self._refresh, step)

    def over(self, **sources: DataFrame) -> Models:
        """Return models built on the given subsets of the source tables."""
        return Models(
            CurrentRows(self.warehouse.spark, sources),
            self.models.run_at,
            self.models.settings,
        )

    def table_of(self, name: str) -> str:
        """Return a model's table name, defaulting to the marts layer for models from other jobs."""
        return self._stored_as.get(name, f"marts.{name}")

    def delta(self, model: StoredModel) -> DataFrame:
        """Return the rows added to or removed from a model by this run's incremental update."""
        return (
            self.deltas[model.name]
            if model.name in self.deltas
            else self.warehouse.read(model.table, ())
        )

    def rows_to_snapshot(self, model: StoredModel, *group_keys: str) -> DataFrame:
        """Return the rows of every group changed by the model's delta, or all rows if it has none (e.g. a rebuild)."""
        if model.name in self.deltas:
            return self.warehouse.rows_of(
                model.table, self.delta(model).select(*group_keys)
            )
        return self.warehouse.read(model.table)

    def _refresh(self, model: StoredModel) -> None:
        if model.only_amends and not self.warehouse.has(model.table):
            return
        if self._changed is None:
            self._rebuild(model)
        elif not set(model.sources).isdisjoint(self._changed):
            self._update(model)
        self.models[model.name] = self.warehouse.read(model.table)
        self._stored_as[model.name] = model.table

    def _rebuild(self, model: StoredModel) -> None:
        rows = model.build(self) if model.build else self.models[model.name]
        metrics = ObservedMetrics(
            **{
                column: f"count_if({column} IS NULL)"
                for column in self.nulls.get(model.name, ())
            }
        )
        self.warehouse.replace(
            model.table,
            rows,
            Layout(model.key[:1], searched=model.searched),
            watch=metrics,
        )
        self.nulls[model.name] = metrics.values
        self.written.add(model.name)

    def _update(self, model: StoredModel) -> None:
        scope, new_rows = model.redo(self)
        stored_rows = self.warehouse.rows_of(model.table, scope)
        null_counts = self.nulls.get(model.name, {})
        net_changes = aggregate(
            signed_union(new_rows, stored_rows), new_rows.columns, _sign="sum(_sign)"
        )
        metrics = ObservedMetrics(
            _rows="count(*)",
            **{col: f"sum(IF({col} IS NULL, _sign, 0))" for col in null_counts},
        )
        delta = materialize(
            metrics(net_changes.where("_sign <> 0")), codec=HIGH_COMPRESSION_CODEC
        )
        if (delta_counts := metrics.values)["_rows"]:
            added = delta.where("_sign > 0").drop("_sign")
            removed = delta.where("_sign < 0")
            self.warehouse.upsert(model.table, added, model.key, removed)
            self.nulls[model.name] = {
                col: count + delta_counts[col] for col, count in null_counts.items()
            }
            self.deltas[model.name] = delta
            self.written.add(model.name)
