"""Data quality reports in DuckDB SQL, with one subquery per check."""

from collections.abc import Mapping, Sequence

from staymart.quality.checks import Check
from staymart.quality.suites import MART_CHECKS, STAGING_CHECKS
from staymart.queries import marts_sql as marts
from staymart.queries import staging_sql as staging
from staymart.queries.dialect_sql import current, property_feed, table
from staymart.sources.schemas import SOURCES

_STAGING_VIEWS = {
    "stg_leads": staging.STG_LEADS,
    "stg_orders": staging.STG_ORDERS,
    "stg_transactions": staging.STG_TRANSACTIONS,
    "stg_threads": staging.STG_THREADS,
    "stg_messages": marts.DIM_MESSAGES,
    "stg_properties": staging.STG_PROPERTIES,
    "stg_property_calendar": staging.STG_PROPERTY_CALENDAR,
    "stg_property_descriptions": staging.STG_PROPERTY_DESCRIPTIONS,
    "stg_property_owners": staging.STG_PROPERTY_OWNERS,
    "stg_property_amenities": staging.STG_PROPERTY_AMENITIES,
    "stg_property_rules": staging.STG_PROPERTY_RULES,
    "stg_channel_links": staging.STG_CHANNEL_LINKS,
    "stg_channel_status": staging.STG_CHANNEL_STATUS,
    "stg_channel_settings": staging.STG_CHANNEL_SETTINGS,
    "stg_channel_scores": staging.STG_CHANNEL_SCORES,
    "stg_airbnb_reviews": staging.STG_AIRBNB_REVIEWS,
    "stg_airbnb_data": staging.STG_AIRBNB_DATA,
    "stg_agencies": staging.STG_AGENCIES,
    "stg_employees": marts.DIM_EMPLOYEES,
    "stg_owners": staging.STG_OWNERS,
    "stg_promo_codes": marts.DIM_PROMO_CODES,
}


def _failing_rows_sql(check: Check) -> str:
    model, column = check.subject
    if check.test == "not_null":
        return f"FROM {model} WHERE {column} IS NULL"
    if check.test == "unique":
        return f"SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"
    parent, parent_column = check.parent
    return f"FROM {model} c ANTI JOIN {parent} p ON p.{parent_column} = c.{column} WHERE c.{column} IS NOT NULL"


def _quality_report_sql(models: Mapping[str, str], checks: Sequence[Check]) -> str:
    model_ctes = ", ".join(
        f"{name} AS MATERIALIZED ({statement})" for name, statement in models.items()
    )
    failure_counts_sql = " UNION ALL ".join(
        f"""SELECT '{check.subject.model}' AS model, '{check.subject.column}' AS column_name, '{check.test}' AS test,
                   count(*) AS failures FROM ({_failing_rows_sql(check)})"""
        for check in checks
    )
    return f"WITH {model_ctes} SELECT *, IF(failures = 0, 'pass', 'fail') AS status FROM ({failure_counts_sql})"


MART_QUALITY_REPORT = _quality_report_sql(marts.MARTS, MART_CHECKS)

STAGING_QUALITY_REPORT = _quality_report_sql(_STAGING_VIEWS, STAGING_CHECKS)

CHECK_UNIQUE = f"""
SELECT model, key_value, count(*) AS row_count
FROM (SELECT 'dim_messages' AS model, message_sk AS key_value FROM ({marts.DIM_MESSAGES})
      UNION ALL SELECT 'dim_guests', guest_id FROM ({marts.DIM_GUESTS})
      UNION ALL SELECT 'fct_bookings', lead_id FROM ({marts.FCT_BOOKINGS})
      UNION ALL SELECT 'raw_messages', uid || '|' || thread_uid || '|' || lead_uid FROM raw_messages)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

_NOT_NULL_COLUMNS = (
    ("stg_leads", staging.STG_LEADS, "lead_id", ("property_id", "agency_id")),
    (
        "stg_properties",
        staging.STG_PROPERTIES,
        "property_id",
        ("agency_id", "internal_property_name", "property_type"),
    ),
    (
        "stg_threads",
        staging.STG_THREADS,
        "thread_sk",
        ("created_at_utc", "last_updated_at_utc"),
    ),
    (
        "dim_messages",
        marts.DIM_MESSAGES,
        "message_sk",
        ("thread_id", "lead_id", "created_at_utc"),
    ),
    ("fct_pricing", marts.FCT_PRICING, "property_calendar_id", ("calendar_date",)),
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {key} AS row_key, count(*) AS row_count
        FROM ({statement}) WHERE {column} IS NULL GROUP BY {key}"""
    for model, statement, key, columns in _NOT_NULL_COLUMNS
    for column in columns
)

_FEED_FOREIGN_KEYS = " UNION ALL ".join(
    f"SELECT feed, 'raw_properties', property_uid FROM {property_feed(feed, key)}"
    for key, feeds in (
        (
            "property_uid, record_key",
            ("amenities", "channel_links", "descriptions", "rules"),
        ),
        ("property_uid", ("ownership", "channel_status", "channel_settings", "scores")),
    )
    for feed in feeds
)

CHECK_RELATIONSHIPS = f"""
SELECT child, parent, missing_key, count(*) AS row_count
FROM (SELECT 'raw_properties' AS child, 'agencies' AS parent, agency_uid AS missing_key FROM {current("raw_properties")}
      UNION ALL SELECT 'employees', 'agencies', agency_id FROM ({marts.DIM_EMPLOYEES})
      UNION ALL SELECT 'ownership', 'owners', owner_id FROM ({staging.STG_PROPERTY_OWNERS})
      UNION ALL SELECT 'raw_property_calendar', 'raw_properties', property_id FROM ({staging.STG_PROPERTY_CALENDAR})
      UNION ALL SELECT 'raw_property_reviews', 'raw_properties', property_uid FROM {current("raw_property_reviews")}
      UNION ALL {_FEED_FOREIGN_KEYS})
ANTI JOIN (SELECT feed AS parent, uid AS missing_key FROM raw_agency_records
           UNION ALL SELECT 'raw_properties', uid FROM raw_properties) USING (parent, missing_key)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

_SOURCE_ROWS = {
    name: table(source.table, f"feed = '{source.feed}'" if source.feed else "TRUE")
    for name, source in SOURCES.items()
}

_LAST_LOADS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_name, max(loaded_at) AS last_loaded_at FROM {source_sql}"
    for name, source_sql in _SOURCE_ROWS.items()
)

SOURCE_FRESHNESS = f"""
SELECT source_name,
       CASE WHEN source_name IN ('raw_leads', 'raw_orders', 'raw_transactions', 'raw_messages') THEN 'hourly'
            WHEN source_name IN ('agencies', 'employees', 'promo_codes') THEN 'twice_monthly'
            ELSE 'daily' END AS schedule,
       last_loaded_at, (epoch_us(TIMESTAMP '2026-02-01 02:00:00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'error'
            WHEN age_hours > CASE schedule WHEN 'hourly' THEN 4 WHEN 'daily' THEN 50 ELSE 480 END THEN 'error'
            WHEN age_hours > CASE schedule WHEN 'hourly' THEN 2 WHEN 'daily' THEN 26 ELSE 360 END THEN 'warn'
            ELSE 'pass' END AS status
FROM ({_LAST_LOADS}) WHERE source_name NOT IN ('fees', 'photos', 'rooms', 'rate_multipliers')
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_name, count(*) AS delivered_rows,
               count(DISTINCT row({", ".join(SOURCES[name].key)})) AS current_rows FROM {source_sql}"""
    for name, source_sql in _SOURCE_ROWS.items()
)
