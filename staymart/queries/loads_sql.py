"""Load queries in DuckDB SQL, expressed as the state of the raw tables after the upserts."""

from staymart.queries.dialect_sql import (
    LATEST_DELIVERY_ORDER,
    decimal,
    flag,
    instant,
    node,
    json_decimal,
    table,
    text,
    whole,
)
from staymart.queries.landing_sql import LOAD_CTES, build_sync_ctes

_DELIVERY_COLUMNS = "loaded_at, page_no, position, page_id"
_RECORD_KEY = "IF(feed IN ('ownership', 'channel_status', 'channel_settings', 'scores'), NULL, record_key)"
_ACCEPTED_RECORDS = "records SEMI JOIN accepted USING (loaded_at, endpoint, parent_uid)"


def _upsert_sql(table_name: str, key: str, source_query: str) -> str:
    return f"""(
    SELECT * EXCLUDE (page_no, position, page_id) FROM ({table(table_name)} UNION ALL BY NAME ({source_query}))
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY page_id IS NULL, {LATEST_DELIVERY_ORDER}, row_id DESC) = 1)
    """


def _select_text_fields(**fields: str) -> str:
    return ", ".join(
        f"{text('record', field)} AS {column}" for column, field in fields.items()
    )


def _select_json_fields(**fields: str) -> str:
    return ", ".join(
        f"{node('record', field)}::VARCHAR AS {column}"
        for column, field in fields.items()
    )


MERGED_LEADS = _upsert_sql(
    "raw_leads",
    "uid",
    f"""SELECT {_DELIVERY_COLUMNS}, {_select_text_fields(uid="uid", property_uid="propertyUid", agency_uid="agencyUid", status="status")},
               {_select_json_fields(guest_information="guestInformation", metadata="metadata")}, nested::VARCHAR AS assignee
        FROM taken_leads""",
)

MERGED_ORDERS = _upsert_sql(
    "raw_orders",
    "uid",
    f"""SELECT {_DELIVERY_COLUMNS}, record_uid AS uid, parent_uid AS lead_uid, {_select_json_fields(rent="rent", fees="fees")},
               {json_decimal("record", "totalAmount")}::VARCHAR::DOUBLE AS total_amount
        FROM taken_orders""",
)

MERGED_TRANSACTIONS = _upsert_sql(
    "raw_transactions",
    "uid",
    f"""SELECT {_DELIVERY_COLUMNS}, record_uid AS uid, parent_uid AS order_uid, {_select_text_fields(type="type", status="status")},
               {json_decimal("record", "amount")}::VARCHAR::DOUBLE AS amount
        FROM taken_transactions""",
)

_MESSAGE_COLUMNS = f"""{_DELIVERY_COLUMNS}, {_select_json_fields(content="content")},
    {_select_text_fields(uid="uid", thread_uid="threadUid", type="type", status="status", sender_type="senderType")},
    {_select_text_fields(created_utc_date_time="createdUtcDateTime")}"""

MERGED_MESSAGES = _upsert_sql(
    "raw_messages",
    "uid, thread_uid, lead_uid",
    f"""SELECT {_MESSAGE_COLUMNS}, lead_uid
        FROM records JOIN (SELECT loaded_at, record_uid AS parent_uid, lead_uid FROM taken_threads)
             USING (loaded_at, parent_uid)
        WHERE endpoint = 'thread_messages' AND record_uid <> ''""",
)

MERGED_PROPERTIES = _upsert_sql(
    "raw_properties",
    "uid",
    f"""SELECT {_DELIVERY_COLUMNS}, {_select_text_fields(uid="uid", name="name", agency_uid="agencyUid")},
               {flag("record", "isActive")} AS is_active, {_select_json_fields(pricing="pricing", airbnb_data="airbnbData")}
        FROM taken_properties""",
)

CHILD_RECORDS = f"""
SELECT {_DELIVERY_COLUMNS}, endpoint AS feed, parent_uid AS property_uid, record AS payload,
       CASE endpoint WHEN 'descriptions' THEN {text("record", "locale")} WHEN 'rules' THEN {text("record", "rule")}
                     WHEN 'channel_links' THEN {text("record", "channel")} WHEN 'amenities' THEN record_uid
       END AS record_key
FROM records r SEMI JOIN taken_properties p ON p.loaded_at = r.loaded_at AND p.record_uid = r.parent_uid
WHERE endpoint IN ('channel_links', 'ownership', 'rules', 'amenities', 'channel_status')
   OR (endpoint = 'descriptions' AND {text("record", "locale")} IS DISTINCT FROM 'en-US')
   OR (endpoint = 'channel_settings' AND {text("record", "hotelId")} IS NOT NULL)
"""

SCORE_RECORDS = f"""
SELECT {_DELIVERY_COLUMNS}, endpoint AS feed, parent_uid AS property_uid, record AS payload
FROM {_ACCEPTED_RECORDS} WHERE endpoint = 'scores'
"""


def merged_property_records(*source_queries: str) -> str:
    return _upsert_sql(
        "raw_property_records",
        f"feed, property_uid, {_RECORD_KEY}",
        " UNION ALL BY NAME ".join(source_queries),
    )


def merged_agency_records(feeds: str) -> str:
    source_query = f"""SELECT {_DELIVERY_COLUMNS}, endpoint AS feed, record_uid AS uid, record AS payload
                 FROM records WHERE endpoint IN ({feeds}) AND record_uid <> ''"""
    return _upsert_sql("raw_agency_records", "feed, uid", source_query)


MERGED_CALENDAR = _upsert_sql(
    "raw_property_calendar",
    "property_uid, date",
    f"""SELECT {_DELIVERY_COLUMNS},
               IF(json_exists(record, '$.propertyUid'), {text("record", "propertyUid")}, parent_uid) AS property_uid,
               {_select_text_fields(date="date", pricing__currency="pricing.currency")},
               {json_decimal("record", "pricing.value")}::VARCHAR::DOUBLE AS pricing__value,
               {flag("record", "availability.unavailable")} AS availability__unavailable,
               {text("record", "availability.unavailabilityReason")} AS availability__unavailability_reason,
               {whole("record", "availability.minimumStayLength")} AS availability__minimum_stay_length,
               {whole("record", "availability.maximumStayLength")} AS availability__maximum_stay_length,
               {flag("record", "availability.availableForCheckIn")} AS availability__available_for_check_in,
               {flag("record", "availability.availableForCheckOut")} AS availability__available_for_check_out,
               {flag("record", "adjustedByCustomPricingPeriod")} AS adjusted_by_custom_pricing_period
        FROM {_ACCEPTED_RECORDS} WHERE endpoint = 'calendar' AND property_uid IS NOT NULL AND date IS NOT NULL""",
)

MERGED_REVIEWS = _upsert_sql(
    "raw_property_reviews",
    "uid",
    f"""SELECT {_DELIVERY_COLUMNS}, record_uid AS uid, parent_uid AS property_uid, {whole("record", "rating")} AS rating
        FROM {_ACCEPTED_RECORDS} WHERE endpoint = 'reviews' AND record_uid <> ''""",
)

BOOKINGS_LOAD = f"""{LOAD_CTES}
SELECT 'raw_leads' AS table_name, uid, property_uid AS parent_uid, loaded_at, status, {decimal("NULL")} AS amount,
       {text("assignee", "uid")} AS assignee_uid
FROM {MERGED_LEADS}
UNION ALL SELECT 'raw_orders', uid, lead_uid, loaded_at, NULL, {decimal("total_amount")}, NULL FROM {MERGED_ORDERS}
UNION ALL SELECT 'raw_transactions', uid, order_uid, loaded_at, status, {decimal("amount")}, NULL
FROM {MERGED_TRANSACTIONS}
"""

_MESSAGE_SUMMARY_COLUMNS = f"""uid, thread_uid, lead_uid, loaded_at, status, sender_type,
    {instant("created_utc_date_time")} AS created_at_utc, {text("content", "text")} AS message_text"""

MESSAGES_FIRST_LOAD = f"""{LOAD_CTES}
SELECT {_MESSAGE_SUMMARY_COLUMNS}
FROM (SELECT {_MESSAGE_COLUMNS}, parent_uid AS lead_uid FROM records
      WHERE endpoint = 'lead_messages' AND record_uid <> '' AND parent_uid IN (SELECT uid FROM raw_leads))
QUALIFY row_number() OVER (PARTITION BY uid, thread_uid, lead_uid ORDER BY {LATEST_DELIVERY_ORDER}) = 1
"""

MESSAGES_INCREMENTAL_LOAD = (
    f"{LOAD_CTES} SELECT {_MESSAGE_SUMMARY_COLUMNS} FROM {MERGED_MESSAGES}"
)

PROPERTIES_LOAD = f"""{LOAD_CTES}
SELECT 'properties' AS feed, uid, NULL AS record_key, loaded_at, name AS label FROM {MERGED_PROPERTIES}
UNION ALL
SELECT feed, uid, NULL, loaded_at, {text("payload", "email")}
FROM {merged_agency_records("'owners'")} WHERE feed = 'owners'
UNION ALL
SELECT feed, property_uid, {_RECORD_KEY}, loaded_at,
       CASE feed WHEN 'descriptions' THEN {text("payload", "name")}
                 WHEN 'channel_links' THEN {text("payload", "url")}
                 WHEN 'ownership' THEN {text("payload", "owner.uid")}
                 WHEN 'rules' THEN {text("payload", "channels.AIRBNB")}
                 WHEN 'amenities' THEN {text("payload", "amenity")}
                 WHEN 'channel_settings' THEN {text("payload", "hotelId")}
                 ELSE {text("payload", "status")} END
FROM {merged_property_records(CHILD_RECORDS)}
WHERE feed IN ('descriptions', 'channel_links', 'ownership', 'rules', 'amenities', 'channel_settings', 'channel_status')
"""

CALENDAR_LOAD = f"""{build_sync_ctes()}
SELECT property_uid, date,
       * EXCLUDE (row_id, property_uid, date) REPLACE ({decimal("pricing__value")} AS pricing__value)
FROM {MERGED_CALENDAR}
"""

REVIEWS_LOAD = f"""{build_sync_ctes()}
SELECT 'reviews' AS feed, uid, property_uid, loaded_at, {decimal("rating")} AS score FROM {MERGED_REVIEWS}
UNION ALL
SELECT feed, property_uid, property_uid, loaded_at, {json_decimal("payload", "reviewScore.score")}
FROM {merged_property_records(SCORE_RECORDS)} WHERE feed = 'scores'
"""

LISTED_FEEDS = "'agencies', 'employees', 'promo_codes'"

AGENCY_RECORDS_LOAD = f"""{LOAD_CTES}
SELECT feed, uid, loaded_at, {text("payload", "agencyUid")} AS agency_uid,
       CASE feed WHEN 'agencies' THEN {text("payload", "name")} WHEN 'employees' THEN {text("payload", "role")}
                 ELSE {text("payload", "code")} END AS label,
       NOT EXISTS (FROM raw_agency_records s WHERE s.feed = m.feed AND s.uid = m.uid) AS is_new
FROM {merged_agency_records(LISTED_FEEDS)} m WHERE feed IN ({LISTED_FEEDS})
"""
