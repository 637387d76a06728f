"""DuckDB SQL equivalents of the job summaries, running the mart queries on merged tables instead of stored ones."""

from staymart.queries import histories_sql as histories
from staymart.queries import loads_sql as loads
from staymart.queries import marts_sql as marts
from staymart.queries import staging_sql as staging
from staymart.queries.dialect_sql import LATEST_DELIVERY_ORDER, text
from staymart.queries.histories_sql import STORED_PROMO_RUNS, build_promo_history_sql
from staymart.queries.landing_sql import RESPONSE_TRIAGE, LOAD_CTES, build_sync_ctes
from staymart.sources.schemas import SOURCES


def _with_merged_tables(steps: str, query: str, **merged_tables: str) -> str:
    merged_ctes = ", ".join(
        f"merged_{name} AS MATERIALIZED {subquery}"
        for name, subquery in merged_tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM merged_{name})" for name in merged_tables)
    return f"{steps}, {merged_ctes} SELECT * FROM (WITH {alias_ctes} {query})"


HOURLY_BOOKINGS_JOB = _with_merged_tables(
    LOAD_CTES,
    f"""
    SELECT lead_id, order_id, thread_id, guest_id, assignee_id, lead_current_status, gross_revenue,
           net_transaction_amount, total_message_count, avg_staff_response_time_minutes
    FROM ({marts.FCT_BOOKINGS})
    LEFT JOIN ({marts.FCT_ORDER_TRANSACTIONS}) USING (order_id)
    LEFT JOIN ({marts.DIM_THREADS}) USING (thread_id, lead_id)
    """,
    raw_leads=loads.MERGED_LEADS,
    raw_orders=loads.MERGED_ORDERS,
    raw_transactions=loads.MERGED_TRANSACTIONS,
    raw_messages=loads.MERGED_MESSAGES,
)

_IS_KNOWN_PROPERTY = """parent_uid IN (SELECT uid FROM raw_properties) OR EXISTS (
    FROM taken_properties p WHERE p.record_uid = request.parent_uid AND p.loaded_at < request.loaded_at)"""

DAILY_PROPERTIES_JOB = _with_merged_tables(
    build_sync_ctes(_IS_KNOWN_PROPERTY),
    f"""
    SELECT property_id, public_property_name, owner_id, booking_dot_com_status, base_daily_rate,
           airbnb_average_review_score, airbnb_total_reviews_count, has_wifi, is_pet_friendly, overall_score,
           coalesce(nights, 0) AS calendar_days, coalesce(booked, 0) AS booked_days
    FROM ({marts.DIM_PROPERTIES})
    LEFT JOIN ({marts.DIM_PROPERTY_AMENITIES}) USING (property_id)
    LEFT JOIN ({marts.DIM_PROPERTY_POLICIES}) USING (property_id)
    LEFT JOIN ({marts.DIM_BOOKING_DOT_COM_REVIEWS}) USING (property_id)
    LEFT JOIN (SELECT property_id, count(*) AS nights, count(*) FILTER (is_booked) AS booked
               FROM ({marts.FCT_PRICING}) GROUP BY ALL) USING (property_id)
    """,
    raw_properties=loads.MERGED_PROPERTIES,
    raw_property_calendar=loads.MERGED_CALENDAR,
    raw_property_reviews=loads.MERGED_REVIEWS,
    raw_property_records=loads.merged_property_records(
        loads.CHILD_RECORDS, loads.SCORE_RECORDS
    ),
    raw_agency_records=loads.merged_agency_records("'owners'"),
)

_PROMO_RUNS = f"""(
SELECT uid, loaded_at, payload FROM {STORED_PROMO_RUNS}
UNION ALL
SELECT record_uid, loaded_at, record FROM records WHERE endpoint = 'promo_codes' AND record_uid <> ''
QUALIFY row_number() OVER (PARTITION BY record_uid, loaded_at ORDER BY {LATEST_DELIVERY_ORDER}) = 1)
"""

TWICE_MONTHLY_AGENCY_JOB = _with_merged_tables(
    f"{LOAD_CTES}, promo_history AS MATERIALIZED ({build_promo_history_sql(_PROMO_RUNS)})",
    f"""
    SELECT agency_id, agency_name, phone_number, total_active_properties,
           (SELECT count(*) FROM ({marts.DIM_EMPLOYEES}) e WHERE e.agency_id = a.agency_id) AS employee_count,
           (SELECT count(*) FROM ({marts.DIM_PROMO_CODES}) p
            WHERE p.agency_id = a.agency_id AND promo_status = 'ACTIVE') AS active_promo_codes,
           (SELECT count(*) FROM promo_history h WHERE h.agency_id = a.agency_id) AS promo_versions
    FROM ({marts.DIM_AGENCIES}) a
    """,
    raw_agency_records=loads.merged_agency_records(loads.LISTED_FEEDS),
)

WAREHOUSE_FULL_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {mart})) AS column_count,
               count(DISTINCT first_column) AS distinct_keys
        FROM ({mart}) mart(first_column)"""
    for name, mart in marts.MARTS.items()
)


def _count_uids_after_load(name: str) -> str:
    ingested_uids = (
        f"SELECT record_uid FROM taken_{name} t WHERE t.loaded_at <= settled.loaded_at"
    )
    return f"(SELECT count(*) FROM (SELECT uid FROM raw_{name} UNION {ingested_uids}))"


RESTART_AFTER_STOP = f"""{LOAD_CTES}
SELECT loaded_at, IF(load_aborted, 'aborted', 'committed') AS load_state, {_count_uids_after_load("leads")} AS lead_rows,
       {_count_uids_after_load("orders")} AS order_rows, {_count_uids_after_load("transactions")} AS transaction_rows,
       coalesce((SELECT max(updated_at) FROM checked c
                 WHERE endpoint = 'leads' AND passes AND c.loaded_at <= settled.loaded_at),
                (SELECT cursor_before FROM cursors WHERE endpoint = 'leads' AND turn = 1)) AS cursor_after
FROM (SELECT DISTINCT loaded_at, load_aborted FROM ({RESPONSE_TRIAGE}) WHERE endpoint = 'leads') settled
"""

_MERGED_TABLES = {
    "raw_leads": loads.MERGED_LEADS,
    "raw_orders": loads.MERGED_ORDERS,
    "raw_transactions": loads.MERGED_TRANSACTIONS,
    "raw_messages": loads.MERGED_MESSAGES,
    "raw_properties": loads.MERGED_PROPERTIES,
    "raw_property_calendar": loads.MERGED_CALENDAR,
    "raw_property_reviews": loads.MERGED_REVIEWS,
    "raw_property_records": loads.merged_property_records(
        loads.CHILD_RECORDS, loads.SCORE_RECORDS
    ),
    "raw_agency_records": loads.merged_agency_records(
        "'owners', 'agencies', 'employees', 'promo_codes'"
    ),
}

CONCURRENT_JOBS = _with_merged_tables(
    build_sync_ctes(_IS_KNOWN_PROPERTY),
    f"""
    SELECT lead_id, order_id, property_id, agency_id, internal_property_name, agency_name, lead_current_status,
           gross_revenue, net_transaction_amount, total_message_count, base_daily_rate, airbnb_total_reviews_count,
           phone_number AS agency_phone_number, total_active_properties, employee_role AS assignee_role
    FROM ({marts.FCT_BOOKINGS})
    LEFT JOIN ({marts.FCT_ORDER_TRANSACTIONS}) USING (order_id)
    LEFT JOIN ({marts.DIM_THREADS}) USING (thread_id, lead_id)
    LEFT JOIN (SELECT property_id, base_daily_rate, airbnb_total_reviews_count FROM ({marts.DIM_PROPERTIES}))
         USING (property_id)
    LEFT JOIN (SELECT agency_id, phone_number, total_active_properties FROM ({marts.DIM_AGENCIES})) USING (agency_id)
    LEFT JOIN (SELECT employee_id, employee_role FROM ({marts.DIM_EMPLOYEES})) ON employee_id = assignee_id
    """,
    **_MERGED_TABLES,
)

# Maps each source to the staging model that has one row per source row.
_STAGING_MODEL_BY_SOURCE = {
    "raw_leads": "stg_leads",
    "raw_orders": "stg_orders",
    "raw_transactions": "stg_transactions",
    "raw_messages": "stg_messages",
    "raw_properties": "stg_properties",
    "raw_property_calendar": "stg_property_calendar",
    "raw_property_reviews": "stg_airbnb_reviews",
    "descriptions": "stg_property_descriptions",
    "channel_links": "stg_channel_links",
    "ownership": "stg_property_owners",
    "rules": "stg_property_rules",
    "amenities": "stg_property_amenities",
    "channel_settings": "stg_channel_settings",
    "channel_status": "stg_channel_status",
    "scores": "stg_channel_scores",
    "owners": "stg_owners",
    "agencies": "stg_agencies",
    "employees": "stg_employees",
    "promo_codes": "stg_promo_codes",
}


def _catalog_row_counts_sql() -> str:
    feed_queries = {
        name: f"(FROM {source.table} WHERE feed = '{name}')"
        for name, source in SOURCES.items()
        if source.feed
    }
    source_relations = {
        name: feed_queries.get(name, name) for name in _STAGING_MODEL_BY_SOURCE
    }
    ledger = f"(SELECT DISTINCT loaded_at, load_aborted FROM ({RESPONSE_TRIAGE}))"
    raw_relations = source_relations | {"loads": "(SELECT loaded_at FROM ledger)"}
    staging_relations = {
        model: source_relations[name]
        for name, model in _STAGING_MODEL_BY_SOURCE.items()
    }
    staging_relations |= {
        "stg_threads": f"({staging.STG_THREADS})",
        "stg_airbnb_data": f"({staging.STG_AIRBNB_DATA})",
    }
    selects = [
        *(
            f"""SELECT 'raw' AS layer, '{name}' AS name, count(*) AS row_count,
                       count(*) FILTER (NOT load_aborted) AS committed_rows, NULL::BIGINT AS open_versions,
                       max(loaded_at) AS newest_at
                FROM {source} LEFT JOIN ledger USING (loaded_at)"""
            for name, source in raw_relations.items()
        ),
        *(
            f"SELECT 'staging', '{name}', count(*), NULL, NULL, NULL FROM {source}"
            for name, source in staging_relations.items()
        ),
    ]
    return f"FROM (WITH ledger AS MATERIALIZED {ledger} {' UNION ALL '.join(selects)})"


WAREHOUSE_BY_NAME = (
    f"FROM ({_with_merged_tables(build_sync_ctes(_IS_KNOWN_PROPERTY), _catalog_row_counts_sql(), **_MERGED_TABLES)})"
    + "".join(
        f"""
    UNION ALL SELECT 'snapshots', '{name}', count(*), NULL, count(*) FILTER (valid_to IS NULL), max(valid_from)
    FROM ({getattr(histories, name.upper())})"""
        for name in (
            "bookings_history",
            "properties_history",
            "pricing_history",
            "promo_codes_history",
        )
    )
)


def _parent_was_ingested(parent_table: str) -> str:
    return f"EXISTS (FROM {parent_table} p WHERE p.loaded_at = request.loaded_at AND p.record_uid = request.parent_uid)"


_CHILD_FEEDS = """
    'descriptions', 'channel_links', 'ownership', 'rules', 'amenities', 'channel_settings', 'channel_status'"""

REJECTED_RECORDS_QUARANTINE = f"""{build_sync_ctes(_IS_KNOWN_PROPERTY)}
FROM (
    SELECT page_id, position, loaded_at, endpoint, parent_uid, record_uid, CASE
        WHEN endpoint = 'calendar' AND ({text("record", "date")} IS NULL
             OR IF(json_exists(record, '$.propertyUid'), {text("record", "propertyUid")}, parent_uid) IS NULL)
             THEN 'no_key'
        WHEN endpoint NOT IN ({_CHILD_FEEDS}, 'calendar', 'scores') AND coalesce(record_uid, '') = '' THEN 'no_key'
        WHEN NOT passes THEN IF(updated_at IS NULL, 'unreadable_time', 'before_cursor')
        WHEN endpoint = 'orders' AND NOT {_parent_was_ingested("taken_leads")}
             OR endpoint = 'transactions' AND NOT {_parent_was_ingested("taken_orders")}
             OR endpoint = 'thread_messages' AND NOT {_parent_was_ingested("taken_threads")}
             OR endpoint IN ({_CHILD_FEEDS}) AND NOT {_parent_was_ingested("taken_properties")}
             OR endpoint IN ('calendar', 'reviews', 'scores') AND ({_IS_KNOWN_PROPERTY}) IS NOT TRUE THEN 'no_parent'
        WHEN endpoint IN ('calendar', 'reviews', 'scores') AND last_synced IS NULL THEN 'not_due'
        WHEN endpoint = 'descriptions' AND {text("record", "locale")} = 'en-US'
             OR endpoint = 'channel_settings' AND {text("record", "hotelId")} IS NULL THEN 'filtered'
        END AS reason, record
    FROM records request
    LEFT JOIN (SELECT page_id, position, updated_at, passes FROM checked) USING (page_id, position)
    LEFT JOIN accepted USING (loaded_at, endpoint, parent_uid)
    WHERE endpoint NOT IN ('threads', 'lead_detail', 'property_detail', 'lead_messages'))
WHERE reason IS NOT NULL
"""
