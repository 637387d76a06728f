"""The warehouse's SCD Type 2 history tables and their versioning rules.

Each write function extends a table in the ``history`` layer and returns it. Calls are
idempotent. The caller's transaction commits the result.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from staymart.functions.json import Json, parse_json_for_filters
from staymart.functions.sql import literal
from staymart.functions.times import format_month
from staymart.operators.frames import aggregate, project
from staymart.operators.history import Versioning, changed_versions
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key
from staymart.plans.marts.properties import fct_pricing
from staymart.plans.staging.organisation import stg_promo_codes, stg_rate_multipliers
from staymart.plans.staging.properties import stg_property_calendar
from staymart.session import run_concurrently
from staymart.sources.buckets import BucketedRows, Layout, Table
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse

CATALOGUE_FEEDS = ("fees", "photos", "rooms")
QUARANTINED_BOOKINGS_TABLE = "history.bookings_set_aside"

# Closed versions are archived by the month in which they were closed.
VALID_TO_MONTH = format_month("valid_to")

# Estimated storage per value, plus one id per row. A history that far exceeds the estimate is rebucketed.
BYTES_PER_VALUE, BYTES_PER_ID = 4, 16

# A promo gets a new version only when the offer changes, not when it is reworded.
PROMO_VERSIONING = Versioning(
    ("promo_code_id",), tracked=("promo_status", "discount_value", "valid_to_utc")
)


def extend_history(
    warehouse: Warehouse, name: str, observations: DataFrame, versioning: Versioning
) -> DataFrame:
    """Merge observations into ``history.<name>``.

    Open versions are bucketed by key and observations are co-partitioned with them, so no stored version is
    shuffled. Only buckets that gain a new version are rewritten. Closed versions are never read.
    """
    table = f"history.{name}"
    if not warehouse.has(table):
        layout = Layout(versioning.key, archive=VALID_TO_MONTH, co_located=True)
        estimated_bytes = observations.count() * (
            len(observations.columns) * BYTES_PER_VALUE + BYTES_PER_ID
        )
        table_spec = Table(
            observations.schema.toDDL(),
            layout,
            layout.buckets_for(warehouse.spark, estimated_bytes),
        )
        versions = changed_versions(table_spec.like_buckets(observations), versioning)
        return warehouse.replace(
            table, BucketedRows(versions, table_spec.buckets), layout
        )
    with warehouse.live_rows(table) as open_versions:
        changes = changed_versions(
            warehouse.describe(table).like_buckets(observations),
            versioning,
            open_versions,
        )
        return warehouse.upsert(table, changes, versioning.key)


def snapshot_bookings(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Snapshot the booking fact table, or all of its rows for a subset of leads, versioned by each lead's update time.

    A lead with several orders or no update time has no single state to record. Its history is left
    unchanged, and it is written to ``QUARANTINED_BOOKINGS_TABLE`` with the reason.
    """
    quarantine_reasons = aggregate(
        bookings,
        ["lead_id"],
        reason="CASE WHEN count(*) > 1 THEN 'several orders' WHEN count(lead_last_updated_at_utc) = 0"
        " THEN 'no update time' END",
    )
    # Materialize so Spark knows this side is small and can join it without shuffling the bookings.
    quarantined_leads = materialize(quarantine_reasons.where("reason IS NOT NULL"))
    valid_bookings = lookup_join(bookings, quarantined_leads, ["lead_id"], "left_anti")
    observations = project(valid_bookings, "*", valid_from="lead_last_updated_at_utc")
    history, _ = run_concurrently(
        warehouse.spark,
        partial(
            extend_history,
            warehouse,
            "bookings",
            observations,
            Versioning(("lead_id",)),
        ),
        partial(
            warehouse.upsert,
            QUARANTINED_BOOKINGS_TABLE,
            quarantined_leads,
            ["lead_id"],
            removed=bookings,
        ),
    )
    return history


def snapshot_properties(
    warehouse: Warehouse, properties: DataFrame, run_at: datetime
) -> DataFrame:
    """Open a version, valid from ``run_at``, for each property with a change in any column."""
    observations = project(properties, "*", valid_from=literal(run_at))
    return extend_history(
        warehouse,
        "properties",
        observations,
        Versioning.on_any_change(observations, "property_id"),
    )


def snapshot_pricing(
    warehouse: Warehouse, pricing: DataFrame, run_at: datetime
) -> DataFrame:
    """Open a version, valid from ``run_at``, for each night whose price or availability changed."""
    observations = project(pricing, "*", valid_from=literal(run_at))
    return extend_history(
        warehouse, "pricing", observations, _price_versioning(observations)
    )


def replay_pricing(warehouse: Warehouse, calendar_per_load: DataFrame) -> DataFrame:
    """Extend the pricing history from raw calendar rows, as if a snapshot had run after each load."""
    observations = _observed_prices(calendar_per_load)
    return extend_history(
        warehouse, "pricing", observations, _price_versioning(observations)
    )


def price_versions(calendar_per_load: DataFrame, *columns: str) -> DataFrame:
    """Return the history ``replay_pricing`` would build from scratch, without writing it.

    If ``columns`` are given, only those are included and tracked.
    """
    observations = _observed_prices(calendar_per_load)
    if columns:
        observations = observations.select(
            "property_calendar_id", *columns, "valid_from"
        )
    return changed_versions(observations, _price_versioning(observations))


def replay_promo_codes(warehouse: Warehouse, promos_per_load: DataFrame) -> DataFrame:
    """Extend the promo history from raw records, as if a snapshot had run after each load."""
    observations = _with_valid_from_load_time(
        stg_promo_codes(promos_per_load, "loaded_at")
    )
    return extend_history(warehouse, "promo_codes", observations, PROMO_VERSIONING)


def replay_rate_multipliers(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Extend the channel rate multiplier history with the last record of each load."""
    latest_per_load = first_per_key(deliveries, ["loaded_at"], "row_id DESC")
    observations = _with_valid_from_load_time(
        stg_rate_multipliers(latest_per_load, "loaded_at")
    )
    return extend_history(
        warehouse,
        "rate_multipliers",
        observations,
        Versioning.on_any_change(observations, "multiplier_id"),
    )


def replay_catalogue(
    warehouse: Warehouse, feed: str, records_per_load: DataFrame
) -> DataFrame:
    """Extend the history of one of the ``CATALOGUE_FEEDS``, versioned by the records' own update times."""
    observations = project(
        parse_json_for_filters(records_per_load, "payload"),
        "feed",
        "property_uid AS property_id",
        "record_key",
        "loaded_at",
        "payload",
        valid_from=Json.column("payload").instant("updatedUtcDateTime"),
    )
    versioning = Versioning(("property_id", "record_key"), run="loaded_at")
    return extend_history(warehouse, f"property_{feed}", observations, versioning)


def _observed_prices(calendar_per_load: DataFrame) -> DataFrame:
    return _with_valid_from_load_time(
        fct_pricing(stg_property_calendar(calendar_per_load, "loaded_at"), "loaded_at")
    )


def _price_versioning(observations: DataFrame) -> Versioning:
    return Versioning.on_any_change(observations, "property_calendar_id")


def _with_valid_from_load_time(df: DataFrame) -> DataFrame:
    return project(df, "* EXCEPT (loaded_at)", valid_from="loaded_at")
