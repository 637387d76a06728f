"""DuckDB SQL equivalents of the history queries."""

from staymart.queries import marts_sql as marts
from staymart.queries.dialect_sql import (
    agency_feed,
    current,
    with_load_cutoff,
    json_decimal,
    json_timestamp,
)
from staymart.queries.staging_sql import staged_calendar_sql

_BOOKING_INPUTS = (
    "raw_leads",
    "raw_orders",
    "raw_messages",
    "raw_properties",
    "raw_agency_records",
)
_PROPERTY_INPUTS = (
    "raw_properties",
    "raw_property_records",
    "raw_agency_records",
    "raw_property_reviews",
)


def versions_on_change(
    snapshots_sql: str, key: str, tracked: str = "*COLUMNS(* EXCLUDE (run_at))"
) -> str:
    """Build SCD Type 2 versions, valid from ``run_at``, for rows whose tracked values differ from the previous run."""
    return f"""
    SELECT * EXCLUDE (run_at, tracked), run_at AS valid_from,
           lead(run_at) OVER (PARTITION BY {key} ORDER BY run_at) AS valid_to
    FROM (FROM (SELECT *, row({tracked}) AS tracked FROM ({snapshots_sql}))
          QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY {key} ORDER BY run_at))
    """


def _versions_on_timestamp(snapshots_sql: str, key: str, updated_at: str) -> str:
    """Build SCD Type 2 versions for rows whose ``updated_at`` is later than in every previous run for that key."""
    return f"""
    WITH seen AS MATERIALIZED (SELECT *, row({key}) AS whose, {updated_at} AS valid_from FROM ({snapshots_sql}))
    SELECT * EXCLUDE (run_at, whose), lead(valid_from) OVER (PARTITION BY whose ORDER BY run_at) AS valid_to
    FROM seen this
    WHERE valid_from IS NOT NULL AND NOT EXISTS (
        FROM seen earlier WHERE earlier.whose IS NOT DISTINCT FROM this.whose AND earlier.run_at < this.run_at
                            AND earlier.valid_from >= this.valid_from)
    """


def _union_snapshot_runs(mart_sql: str, input_tables: tuple[str, ...]) -> str:
    snapshots = {
        day: with_load_cutoff(mart_sql, day, *input_tables)
        for day in ("2025-12-01", "2026-01-01")
    } | {"2026-02-01": mart_sql}
    return " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{day}' AS run_at FROM ({sql})"
        for day, sql in snapshots.items()
    )


BOOKINGS_HISTORY = _versions_on_timestamp(
    f"""FROM ({_union_snapshot_runs(marts.FCT_BOOKINGS, _BOOKING_INPUTS)})
        QUALIFY count(*) OVER (PARTITION BY lead_id, run_at) = 1""",
    "lead_id",
    "lead_last_updated_at_utc",
)

PROPERTIES_HISTORY = versions_on_change(
    _union_snapshot_runs(marts.DIM_PROPERTIES, _PROPERTY_INPUTS), "property_id"
)

_CALENDAR_RUNS = staged_calendar_sql(
    current("raw_property_calendar", "property_uid, date, loaded_at"),
    "loaded_at AS run_at,",
)

PRICING_HISTORY = versions_on_change(
    marts.pricing_of(_CALENDAR_RUNS, "run_at,"), "property_calendar_id"
)

STORED_PROMO_RUNS = agency_feed("promo_codes", "uid, loaded_at")


def build_promo_history_sql(runs: str) -> str:
    snapshots_sql = marts.promo_codes_of(runs, "loaded_at AS run_at,")
    return versions_on_change(
        snapshots_sql, "promo_code_id", "promo_status, discount_value, valid_to_utc"
    )


PROMO_CODES_HISTORY = build_promo_history_sql(STORED_PROMO_RUNS)

PROPERTY_CATALOGUE_HISTORY = _versions_on_timestamp(
    f"""SELECT feed, property_uid AS property_id, record_key, loaded_at, payload, loaded_at AS run_at
        FROM {current("raw_property_records", "feed, property_uid, record_key, loaded_at")}
        WHERE feed IN ('fees', 'photos', 'rooms')""",
    "feed, property_id, record_key",
    json_timestamp("payload", "updatedUtcDateTime"),
)

RATE_MULTIPLIERS_HISTORY = versions_on_change(
    f"""SELECT 'global_rates' AS multiplier_id, {json_decimal("payload", "AIRBNB.value")} AS airbnb_rate_multiplier,
               {json_decimal("payload", "GOOGLE.value")} AS google_rate_multiplier,
               {json_decimal("payload", "BOOKING_COM.value")} AS booking_dot_com_rate_multiplier, loaded_at AS run_at
        FROM {agency_feed("rate_multipliers", "loaded_at")}""",
    "multiplier_id",
)

INCREMENTAL_FCT_BOOKINGS = f"""
SELECT coalesce(now.lead_id, was.lead_id) AS lead_id, coalesce(now.order_id, was.order_id) AS order_id,
       CASE WHEN was.lead_id IS NULL THEN 'inserted' WHEN now.lead_id IS NULL THEN 'deleted'
            WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS change_type,
       now.lead_current_status, now.thread_id, now.guest_email, now.property_city, now.gross_revenue
FROM ({with_load_cutoff(marts.FCT_BOOKINGS, "2026-01-25", *_BOOKING_INPUTS)}) was
FULL JOIN ({marts.FCT_BOOKINGS}) now ON now.lead_id = was.lead_id AND now.order_id IS NOT DISTINCT FROM was.order_id
"""
