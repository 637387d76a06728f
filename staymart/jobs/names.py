"""Register a warehouse's tables and views in the SQL catalog.

``raw.<source>`` are the merged tables, ``raw.loads`` is the load ledger across all loaders and ``raw.quarantine`` holds
rejected records. ``staging.<model>`` are views over the raw tables, so they reflect a load as soon as it is merged.
``marts.<model>`` are the marts. ``snapshots.<name>_history`` are the history tables, and ``history.<name>`` adds a
``period`` column for partition pruning: ``open``, or the month in which a version was closed.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.ingest.loads import LEDGER_SCHEMA
from staymart.operators.frames import union_all
from staymart.plans.models import Models
from staymart.session import map_concurrently
from staymart.settings import Settings
from staymart.sources.catalog import Catalog
from staymart.sources.raw import CurrentRows, RawTables, locate_table
from staymart.sources.schemas import RAW_COLUMNS, SCHEMAS, SOURCES
from staymart.sources.statements import Statement
from staymart.sources.warehouse import Warehouse

CATALOG_LAYERS = ("raw", "ledger", "quarantine", "staging", "marts", "history")


def declare_views(
    warehouse: Warehouse,
    models: Models,
    names: Sequence[str],
    raw_dir: str | None = None,
) -> None:
    """Commit the config of the given staging views. They read from ``raw_dir`` if set, else from the merged tables."""
    view_config = {
        "run_at": models.run_at.isoformat(),
        "rules": models.settings.rules,
        "raw_dir": raw_dir,
    }
    with warehouse.transaction():
        for name in names:
            warehouse.set_note(f"staging.{name}", view_config)


def register_names(
    spark: SparkSession,
    warehouse_dir: str,
    prefix: str = "",
    only: Collection[str] | None = None,
) -> None:
    """Point the catalog at the warehouse's latest commit, optionally for ``only`` the given names and layers.

    This needs only the warehouse directory, so any session can call it. A lock serializes concurrent runs, so a
    catalog entry never reverts to an older commit.
    """
    with Warehouse(spark, warehouse_dir).locked("names") as warehouse:
        catalog = Catalog(warehouse, prefix)
        names_by_layer = {layer: [] for layer in CATALOG_LAYERS}
        for name in [*warehouse.names(), *warehouse.note_names()]:
            if (layer := name.partition(".")[0]) in names_by_layer and (
                only is None or name in only or layer in only
            ):
                names_by_layer[layer].append(name)

        views = names_by_layer.pop("staging")
        ledgers = names_by_layer.pop("ledger")
        catalog.register(name for names in names_by_layer.values() for name in names)
        for raw_dir in {warehouse.note(name)["raw_dir"] for name in views} - {None}:
            map_concurrently(
                spark, _RawDeliveryViews(catalog, raw_dir).register, RAW_COLUMNS
            )
        map_concurrently(
            spark,
            lambda name: catalog.define_view(name, _build_staging_sql(catalog, name)),
            views,
        )
        for name in names_by_layer["history"]:
            if warehouse.describe(name).layout.archive:
                snapshot_view = f"snapshots.{name.partition('.')[2]}_history"
                catalog.define_view(
                    snapshot_view,
                    f"SELECT * EXCEPT (period) FROM {catalog.qualified(name)}",
                )
        if quarantine_tables := names_by_layer["quarantine"]:
            catalog.define_view(
                "raw.quarantine",
                f"SELECT * FROM {_build_union_sql(catalog, quarantine_tables)}",
            )
        # Register the ledger last, so any load it reports as committed is already visible in the other tables.
        if only is None or "ledger" in only:
            catalog.register(ledgers)
            catalog.define_view("raw.loads", _build_loads_sql(catalog, ledgers))


def describe_catalog_tables(
    spark: SparkSession, names: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Return the row count of each ``layer.name``, plus freshness metrics for raw tables and snapshots."""
    committed = f"(SELECT loaded_at, TRUE AS is_committed FROM {prefix}raw.loads WHERE load_state = 'committed')"
    metrics_by_layer = {
        "raw": (
            "count(is_committed), NULL, max(loaded_at)",
            f"LEFT JOIN {committed} USING (loaded_at)",
        ),
        "snapshots": ("NULL, count_if(valid_to IS NULL), max(valid_from)", ""),
    }

    def describe_table(name: str) -> DataFrame:
        layer, _, table = name.partition(".")
        metrics, join_clause = metrics_by_layer.get(layer, ("NULL, NULL, NULL", ""))
        stats_df = spark.sql(
            f"SELECT '{layer}', '{table}', count(*), {metrics} FROM {prefix}{name} {join_clause}"
        )
        return stats_df.toDF(
            "layer", "name", "row_count", "committed_rows", "open_versions", "newest_at"
        )

    return union_all(map_concurrently(spark, describe_table, names).values())


class _RawDeliveryViews(RawTables):
    """Exposes the tables of a raw directory to SQL as ``delivered.<table>``."""

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog.spark, folder)
        self._catalog = catalog

    def table(self, name: str) -> Statement:
        return Statement(
            self.spark, f"SELECT * FROM {self._catalog.qualified(f'delivered.{name}')}"
        )

    def register(self, name: str) -> None:
        if location := locate_table(self.spark, self._folder, name):
            self._catalog.define_table(f"delivered.{name}", SCHEMAS[name], *location)
        else:
            self._catalog.define_view(
                f"delivered.{name}", _build_empty_table_sql(SCHEMAS[name])
            )


def _build_staging_sql(catalog: Catalog, name: str) -> str:
    view_config = catalog.warehouse.note(name)
    spark = catalog.spark
    merged = {
        source: Statement(spark, f"SELECT * FROM {catalog.qualified(f'raw.{source}')}")
        for source in SOURCES
    }
    raw = (
        _RawDeliveryViews(catalog, view_config["raw_dir"])
        if view_config["raw_dir"]
        else CurrentRows(spark, merged)
    )
    models = Models(
        raw,
        datetime.fromisoformat(view_config["run_at"]),
        Settings(**view_config["rules"]),
    )
    return models[name.partition(".")[2]].text


def _build_loads_sql(catalog: Catalog, ledgers: Sequence[str]) -> str:
    entries = (
        _build_union_sql(catalog, ledgers)
        if ledgers
        else f"({_build_empty_table_sql(f'{LEDGER_SCHEMA}, loader STRING')})"
    )
    return (
        "SELECT loaded_at, IF(bool_or(load_state = 'aborted'), 'aborted', 'committed') AS load_state,"
        " sort_array(collect_list(IF(load_state = 'committed', loader, NULL))) AS merged_by"
        f" FROM {entries} GROUP BY loaded_at"
    )


def _build_union_sql(catalog: Catalog, tables: Sequence[str]) -> str:
    """Build a subquery that unions per-loader tables and adds a ``loader`` column."""
    selects = (
        f"SELECT *, '{name.partition('.')[2]}' AS loader FROM {catalog.qualified(name)}"
        for name in tables
    )
    return f"({' UNION ALL '.join(selects)})"


def _build_empty_table_sql(schema: str) -> str:
    return f"SELECT inline(from_json('[]', 'ARRAY<STRUCT<{schema}>>'))"
