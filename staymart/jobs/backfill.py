"""Bootstrap a warehouse, including its history tables, from the raw load logs that predate it."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.ingest.merged import MergedTables
from staymart.jobs.names import declare_views, register_names
from staymart.jobs.scheduled import JOBS
from staymart.plans import histories
from staymart.plans.models import Models
from staymart.session import map_concurrently
from staymart.settings import Settings
from staymart.sources.raw import RawTables
from staymart.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from staymart.sources.warehouse import Warehouse


def bootstrap_warehouse(
    spark: SparkSession,
    initial_dir: str,
    warehouse_dir: str,
    snapshot_times: Sequence[datetime],
    run_at: datetime,
    settings: Settings = Settings(),
) -> None:
    """Import the raw tables, publish the staging views, backfill the four history tables and register their SQL names.

    Bookings and properties are replayed as point-in-time snapshots at each of ``snapshot_times`` and at ``run_at``.
    Prices and promo codes are replayed load by load. This function is idempotent.
    """
    raw = RawTables(spark, initial_dir)
    sources = [source for job in JOBS for source in job.sources]

    def run_in_transaction(step: Callable[[Warehouse], object]) -> None:
        with Warehouse(spark, warehouse_dir).transaction() as warehouse:
            step(warehouse)

    steps = [
        lambda warehouse: MergedTables(warehouse, initial_dir).take_over(sources),
        lambda warehouse: bookings_history(warehouse, raw, snapshot_times),
        lambda warehouse: properties_history(warehouse, raw, snapshot_times, run_at),
        lambda warehouse: histories.replay_pricing(
            warehouse, raw.per_load("raw_property_calendar")
        ),
        lambda warehouse: histories.replay_promo_codes(
            warehouse, raw.per_load("promo_codes")
        ),
    ]
    map_concurrently(spark, run_in_transaction, steps)
    views = [view for job in JOBS for view in job.staging]
    declare_views(Warehouse(spark, warehouse_dir), Models(raw, run_at, settings), views)
    register_names(spark, warehouse_dir, settings.catalog_prefix)


def bookings_history(
    warehouse: Warehouse, raw: RawTables, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Snapshot the bookings fact table as of each snapshot time, then in its current state."""
    for bookings in _build_mart_per_run(raw, "fct_bookings", snapshot_times):
        with warehouse.transaction():
            histories.snapshot_bookings(warehouse, bookings)
    return warehouse.read("history.bookings")


def properties_history(
    warehouse: Warehouse,
    raw: RawTables,
    snapshot_times: Sequence[datetime],
    final_run_at: datetime,
) -> DataFrame:
    """Snapshot the property dimension as of each snapshot time, then in its current state, dated ``final_run_at``."""
    for run_at, properties in zip(
        [*snapshot_times, final_run_at],
        _build_mart_per_run(raw, "dim_properties", snapshot_times),
    ):
        with warehouse.transaction():
            histories.snapshot_properties(warehouse, properties, run_at)
    return warehouse.read("history.properties")


def _build_mart_per_run(
    raw: RawTables, mart: str, snapshot_times: Sequence[datetime]
) -> list[DataFrame]:
    """Build a mart from the rows loaded before each snapshot time, and finally from all rows."""
    raw_snapshots = [*map(raw.before, snapshot_times), raw]
    mart_snapshots = map_concurrently(
        raw.spark,
        lambda tables: materialize(Models(tables)[mart], codec=HIGH_COMPRESSION_CODEC),
        raw_snapshots,
    )
    return list(mart_snapshots.values())
