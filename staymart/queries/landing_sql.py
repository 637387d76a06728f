"""Landing queries in DuckDB SQL. Recursive CTEs advance the cursors and sync dates one load at a time."""

from staymart.queries.dialect_sql import (
    LATEST_DELIVERY_ORDER,
    current,
    json_elements,
    kind,
    node,
    table,
    text,
    json_timestamp,
)

_REQUEST_KEY = "loaded_at, endpoint, parent_uid"

CLASSIFIED_PAGES = f"""
SELECT *, bool_and(is_good) OVER (PARTITION BY {_REQUEST_KEY} ORDER BY page_no) AS is_counted,
       CASE json_type(found) WHEN 'ARRAY' THEN json_extract(found, '$[*]') ELSE [found] END AS candidates
FROM (SELECT *, coalesce(status = 200 AND {kind("body")} = 'OBJECT', FALSE) AS is_good,
             json_extract({node("body")}, CASE
                 WHEN endpoint IN ('lead_detail', 'property_detail', 'channel_status', 'scores') THEN '$'
                 WHEN endpoint IN ('lead_messages', 'thread_messages') THEN '$.messages'
                 WHEN endpoint IN ('leads', 'properties', 'owners', 'agencies', 'employees', 'threads', 'orders',
                                   'transactions', 'amenities', 'reviews') THEN '$.' || endpoint
                 WHEN endpoint = 'promo_codes' THEN '$.promoCodes'
                 WHEN endpoint = 'descriptions' THEN '$.propertyDescriptions'
                 WHEN endpoint = 'channel_links' THEN '$.propertyChannelLinks'
                 WHEN endpoint = 'ownership' THEN '$.propertyOwnership'
                 WHEN endpoint = 'rules' THEN '$.availablePropertyRules'
                 WHEN endpoint = 'calendar' THEN '$.calendar.entries'
                 WHEN endpoint = 'channel_settings' THEN '$.bookingDotComSettings' END) AS found
      FROM {table("api_pages")}
      QUALIFY row_number() OVER (PARTITION BY {_REQUEST_KEY}, page_no ORDER BY attempt DESC, page_id DESC) = 1)
"""

RESPONSE_TRIAGE = f"""
SELECT *, bool_or(outcome = 'abort') OVER (PARTITION BY loaded_at) AS load_aborted
FROM (SELECT {_REQUEST_KEY},
             CASE WHEN all_good
                       OR (bad_status = 404 AND (is_paged_child OR endpoint IN ('lead_detail', 'property_detail')))
                       OR (bad_status = 400 AND endpoint IN ('scores', 'channel_status'))
                       THEN IF(record_count > 0, 'ok', 'empty')
                  WHEN bad_status = 429 THEN 'abort'
                  WHEN is_paged_child THEN 'partial'
                  WHEN endpoint IN ('lead_detail', 'property_detail') THEN 'skipped'
                  WHEN endpoint IN ('calendar', 'reviews', 'scores') AND bad_status IS NULL THEN 'skipped'
                  ELSE 'abort' END AS outcome,
             good_pages, record_count
      FROM (SELECT {_REQUEST_KEY}, bool_and(is_good) AS all_good,
                   endpoint IN ('orders', 'transactions', 'lead_messages', 'thread_messages') AS is_paged_child,
                   first(status ORDER BY page_no) FILTER (NOT is_good) AS bad_status,
                   count(*) FILTER (is_counted) AS good_pages,
                   sum(IF(is_counted, len([c FOR c IN candidates IF json_type(c) = 'OBJECT']), 0))::BIGINT
                       AS record_count
            FROM ({CLASSIFIED_PAGES}) GROUP BY {_REQUEST_KEY}))
"""

API_CALL_USAGE = f"""
WITH attempts AS (SELECT DISTINCT * FROM {table("api_pages")})
SELECT *, calls_in_last_hour / 10000 AS quota_used
FROM (SELECT *, (SELECT count(*) FROM attempts a
                 WHERE a.loaded_at <= this.loaded_at AND a.loaded_at > this.loaded_at - INTERVAL 1 HOUR)
                    AS calls_in_last_hour
      FROM (SELECT loaded_at, endpoint, count(*) AS calls, count(*) FILTER (attempt > 1) AS retries,
                   count(*) - count(status) AS timeouts, count(*) FILTER (status = 429) AS rate_limited,
                   count(*) FILTER (status <> 200 AND status <> 429) AS other_errors
            FROM attempts GROUP BY loaded_at, endpoint) this)
"""

PAGE_RECORDS = f"""
SELECT page_id, (place - 1)::INT AS position, p.loaded_at, p.endpoint, p.parent_uid, page_no,
       {text("item", "uid")} AS record_uid, item::VARCHAR AS record
FROM (SELECT * EXCLUDE (body, found, candidates), unnest(candidates) AS item,
             generate_subscripts(candidates, 1) AS place
      FROM ({CLASSIFIED_PAGES}) WHERE is_counted) p
JOIN ({RESPONSE_TRIAGE}) r
  ON r.loaded_at = p.loaded_at AND r.endpoint = p.endpoint AND r.parent_uid IS NOT DISTINCT FROM p.parent_uid
WHERE outcome IN ('ok', 'partial') AND NOT load_aborted AND json_type(item) = 'OBJECT'
"""

_LEAD_PARTICIPANTS = f"[p FOR p IN {json_elements('record', 'participants')} IF {text('p', 'participantType')} = 'LEAD']"
_PASSES_CURSOR_FILTER = "IF(endpoint = 'threads', updated_at > cursor_before AND has_lead, updated_at >= cursor_before)"

# CTEs shared by the load and job queries.
LOAD_CTES = f"""
WITH RECURSIVE records AS MATERIALIZED ({PAGE_RECORDS}),
listed AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY endpoint ORDER BY loaded_at) AS turn,
           CASE endpoint WHEN 'leads' THEN {json_timestamp("record", "metadata.updatedUtcDateTime")}
                         WHEN 'properties' THEN {json_timestamp("record", "updatedUtcDateTime")}
                         ELSE {json_timestamp("record", "lastUpdateDate")} END AS updated_at,
           len({_LEAD_PARTICIPANTS}) > 0 AS has_lead
    FROM records WHERE endpoint IN ('leads', 'properties', 'threads')),
cursors(endpoint, turn, cursor_before) AS (
    SELECT name, 1::BIGINT, coalesce(make_timestamp(epoch_us(cursor_at)), TIMESTAMP '2020-01-01')
    FROM (VALUES ('leads'), ('properties'), ('threads')) feeds(name)
    LEFT JOIN sync_state ON feed = name AND state_key = 'cursor'
    UNION ALL
    SELECT endpoint, turn + 1, coalesce(max(updated_at) FILTER ({_PASSES_CURSOR_FILTER}), cursor_before)
    FROM cursors JOIN listed USING (endpoint, turn) GROUP BY endpoint, turn, cursor_before),
checked AS MATERIALIZED (
    SELECT *, coalesce({_PASSES_CURSOR_FILTER}, FALSE) AS passes FROM listed JOIN cursors USING (endpoint, turn)),
taken_threads AS (
    SELECT * FROM (SELECT *, {text(f"{_LEAD_PARTICIPANTS}[1]", "participantUid")} AS lead_uid
                   FROM checked WHERE endpoint = 'threads' AND passes AND record_uid IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY loaded_at, record_uid ORDER BY {LATEST_DELIVERY_ORDER}) = 1)
    WHERE lead_uid IS NOT NULL),
repaired AS MATERIALIZED (
    SELECT r.*, json_extract(r.record, field) AS listed_value,
           coalesce(json_type(listed_value) = 'OBJECT' AND {text("listed_value", "uid")} IS NULL, FALSE)
               AS is_incomplete,
           coalesce(is_incomplete AND len(json_keys(d.record)) > 0, FALSE) AS got_detail,
           IF(json_exists(d.record, wrapper), json_extract(d.record, wrapper), d.record::JSON) AS unwrapped,
           coalesce(got_detail AND json_exists(unwrapped, field), FALSE) AS is_replaced,
           IF(is_replaced, json_extract(unwrapped, field), listed_value) AS nested
    FROM records r
    JOIN (VALUES ('leads', '$.assignee', 'lead_detail', '$.lead'),
                 ('properties', '$.owner', 'property_detail', '$.property')) rules(listing, field, detail, wrapper)
      ON listing = r.endpoint
    LEFT JOIN (SELECT * FROM records
               QUALIFY row_number() OVER (PARTITION BY {_REQUEST_KEY} ORDER BY {LATEST_DELIVERY_ORDER}) = 1) d
      ON d.endpoint = detail AND d.loaded_at = r.loaded_at AND d.parent_uid = r.record_uid),
taken_leads AS (
    SELECT * FROM repaired SEMI JOIN (FROM checked WHERE passes) USING (page_id, position)
    WHERE endpoint = 'leads' AND record_uid <> ''),
taken_orders AS (
    SELECT * FROM records r SEMI JOIN taken_leads p ON p.loaded_at = r.loaded_at AND p.record_uid = r.parent_uid
    WHERE endpoint = 'orders' AND record_uid <> ''),
taken_transactions AS (
    SELECT * FROM records r SEMI JOIN taken_orders p ON p.loaded_at = r.loaded_at AND p.record_uid = r.parent_uid
    WHERE endpoint = 'transactions' AND record_uid <> ''),
taken_properties AS (SELECT * FROM checked WHERE endpoint = 'properties' AND passes AND record_uid <> '')
"""


def build_sync_ctes(
    property_filter: str = "parent_uid IN (SELECT uid FROM raw_properties)",
) -> str:
    """Extend ``LOAD_CTES`` with an ``accepted`` CTE of the calendar, review and score requests due for sync."""
    return f"""{LOAD_CTES},
    requests AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY endpoint, parent_uid ORDER BY loaded_at) AS turn
        FROM ({RESPONSE_TRIAGE}) request
        WHERE endpoint IN ('calendar', 'reviews', 'scores') AND outcome IN ('ok', 'empty') AND NOT load_aborted
          AND ({property_filter})),
    synced(endpoint, parent_uid, turn, last_synced, accepted_load) AS (
        SELECT endpoint, parent_uid, turn, last_synced, NULL::TIMESTAMP
        FROM requests LEFT JOIN sync_state ON feed = endpoint AND state_key = parent_uid WHERE turn = 1
        UNION ALL
        SELECT endpoint, parent_uid, turn + 1,
               IF(endpoint = 'calendar' AND last_synced IS NULL, DATE '2025-12-31', loaded_at::DATE),
               IF(last_synced IS DISTINCT FROM loaded_at::DATE, loaded_at, NULL)
        FROM synced JOIN requests USING (endpoint, parent_uid, turn)),
    accepted AS (
        SELECT endpoint, parent_uid, accepted_load AS loaded_at, last_synced
        FROM synced WHERE accepted_load IS NOT NULL)
    """


SYNC_CURSORS = f"""{LOAD_CTES}
SELECT endpoint AS feed, loaded_at, cursor_before, count(*) AS records_seen, count(*) FILTER (passes) AS records_passed,
       coalesce(max(updated_at) FILTER (passes), cursor_before) AS cursor_after
FROM checked GROUP BY endpoint, loaded_at, cursor_before
"""

_READ_STATUSES = f"[{text('r', 'status')} FOR r IN {json_elements('record', 'participantsReadStatuses')}]"
IS_UNREAD = f"coalesce(list_contains({_READ_STATUSES}, 'UNREAD'), FALSE)"

CHANGED_THREADS = f"""{LOAD_CTES}
SELECT loaded_at, record_uid AS uid, lead_uid, updated_at AS last_update_at, {IS_UNREAD} AS is_unread FROM taken_threads
"""

REPAIR_NESTED_FIELDS = f"""{LOAD_CTES}
SELECT page_id, position, endpoint, record_uid AS uid, is_incomplete, got_detail, is_replaced,
       {text("nested", "uid")} AS nested_uid, {text("nested", "type")} AS nested_type
FROM repaired
"""

ENRICHMENT_COVERAGE = f"""{LOAD_CTES},
stored AS (SELECT state_key AS uid FROM sync_state WHERE feed = 'enriched_leads'),
enriched AS (FROM stored UNION SELECT record_uid FROM taken_leads WHERE got_detail),
leads AS (SELECT uid FROM raw_leads UNION SELECT record_uid FROM taken_leads)
SELECT (SELECT count(*) FROM leads) AS total_leads,
       (SELECT count(*) FROM (FROM leads INTERSECT FROM enriched)) AS enriched_leads,
       (SELECT count(*) FROM (FROM leads EXCEPT FROM enriched)) AS not_enriched_leads,
       (SELECT count(*) FROM enriched) AS enriched_keys,
       (SELECT count(*) FROM (FROM enriched EXCEPT FROM stored)) AS newly_enriched
"""

LOAD_DELTA_REPORT = f"""{LOAD_CTES},
arrivals(table_name, uid, arrived_at) AS (
    SELECT 'raw_leads', uid, TIMESTAMP '-infinity' FROM raw_leads
    UNION ALL SELECT 'raw_orders', uid, TIMESTAMP '-infinity' FROM raw_orders
    UNION ALL SELECT 'raw_transactions', uid, TIMESTAMP '-infinity' FROM raw_transactions
    UNION ALL SELECT 'raw_leads', record_uid, loaded_at FROM taken_leads
    UNION ALL SELECT 'raw_orders', record_uid, loaded_at FROM taken_orders
    UNION ALL SELECT 'raw_transactions', record_uid, loaded_at FROM taken_transactions)
SELECT loaded_at, table_name, count(*) FILTER (arrived_at = loaded_at) AS rows_processed,
       count(DISTINCT uid) FILTER (arrived_at < loaded_at) AS rows_before,
       count(DISTINCT uid) FILTER (arrived_at <= loaded_at) AS rows_after,
       rows_after - rows_before AS rows_inserted, rows_processed - rows_inserted AS rows_updated
FROM (SELECT DISTINCT loaded_at, unnest(['raw_leads', 'raw_orders', 'raw_transactions']) AS table_name FROM taken_leads)
LEFT JOIN arrivals USING (table_name) GROUP BY loaded_at, table_name
"""

SYNC_WORK_DUE = """
SELECT uid AS property_id, wanted AS feed, last_synced,
       CASE WHEN wanted = 'calendar' THEN coalesce(last_synced, DATE '2023-01-01') END AS from_date,
       CASE WHEN wanted = 'calendar' THEN IF(last_synced IS NULL, DATE '2025-12-31', DATE '2026-01-31') END AS to_date,
       wanted = 'calendar' AND last_synced IS NULL AS is_backfill
FROM (SELECT DISTINCT uid, unnest(['calendar', 'reviews', 'scores']) AS wanted FROM raw_properties)
LEFT JOIN sync_state s ON s.feed = wanted AND state_key = uid
WHERE last_synced IS DISTINCT FROM DATE '2026-01-31'
"""

ADVANCE_SYNC_STATE = f"""{build_sync_ctes()}
SELECT feed, property_id, last(last_synced ORDER BY loaded_at NULLS FIRST) AS last_synced,
       count(loaded_at) AS accepted_requests
FROM (SELECT feed, state_key AS property_id, NULL AS loaded_at, last_synced
      FROM sync_state WHERE feed IN ('calendar', 'reviews', 'scores')
      UNION ALL FROM accepted)
GROUP BY feed, property_id
"""


def _snake_case(key: str) -> str:
    return rf"lower(regexp_replace({key}, '([\p{{Ll}}0-9])([A-Z])', '\1_\2', 'g'))"


def _extract_json_field(document: str, key: str) -> str:
    return f"json_extract({document}, '/' || replace(replace({key}, '~', '~0'), '/', '~1'))"


_FIELD_VALUES = f"""
SELECT *, {_snake_case("field")} AS column_name, nullif(json_type({_extract_json_field("record", "field")}), 'NULL') AS held
FROM (SELECT *, unnest(json_keys(record)) AS field FROM records)
"""

NORMALIZE_RECORDS = f"""
WITH records AS MATERIALIZED ({PAGE_RECORDS})
SELECT endpoint, column_name,
       CASE WHEN count(held) = 0 THEN NULL
            WHEN bool_and(held IN ('OBJECT', 'ARRAY')) THEN 'json'
            WHEN bool_and(held = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(held IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(held IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS data_type,
       record_count, count(DISTINCT (page_id, position)) FILTER (held IS NOT NULL) AS filled_count,
       min(loaded_at) FILTER (held IS NOT NULL) AS first_loaded_at
FROM ({_FIELD_VALUES}) JOIN (SELECT endpoint, count(*) AS record_count FROM records GROUP BY ALL) USING (endpoint)
GROUP BY endpoint, column_name, record_count
"""

FLATTEN_RECORDS = f"""
WITH RECURSIVE nodes(table_name, row_key, column_name, content) AS (
    SELECT endpoint, page_id || '/' || position, NULL::VARCHAR, record::JSON
    FROM ({PAGE_RECORDS}) WHERE endpoint IN ('calendar', 'agencies', 'employees')
    UNION ALL
    SELECT IF(in_array, table_name || '__' || column_name, table_name),
           IF(in_array, row_key || '/' || column_name || '/' || step, row_key),
           CASE WHEN NOT in_array THEN concat_ws('__', column_name, {_snake_case("step")})
                WHEN json_type({_extract_json_field("content", "step")}) IS DISTINCT FROM 'OBJECT' THEN 'value' END,
           {_extract_json_field("content", "step")}
    FROM (SELECT *, json_type(content) = 'ARRAY' AS in_array,
                 unnest(IF(json_type(content) = 'ARRAY', range(json_array_length(content)::BIGINT)::VARCHAR[],
                           json_keys(content))) AS step
          FROM nodes))
SELECT table_name, column_name, row_count, count(DISTINCT row_key) AS filled_count
FROM nodes JOIN (SELECT table_name, count(DISTINCT row_key) AS row_count FROM nodes GROUP BY ALL) USING (table_name)
WHERE json_type(content) NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY ALL
"""

LEADS_SCHEMA_EVOLUTION = f"""
WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY record_uid ORDER BY {LATEST_DELIVERY_ORDER}) = 1 AS wins
    FROM ({PAGE_RECORDS}) WHERE endpoint = 'leads' AND record_uid <> ''),
untouched AS (
    SELECT * EXCLUDE (row_id, loaded_at) FROM {current("raw_leads")} WHERE uid NOT IN (SELECT record_uid FROM records))
SELECT column_name, bool_and(is_landed) AS is_new,
       (SELECT count(*) FROM untouched) + (SELECT count(*) FROM records WHERE wins) AS row_count,
       sum(filled)::BIGINT AS filled_count
FROM (SELECT column_name, filled, FALSE AS is_landed
      FROM (SELECT count(COLUMNS(*)) FROM untouched) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT column_name, count(DISTINCT record_uid) FILTER (wins), TRUE
      FROM ({_FIELD_VALUES}) WHERE held IS NOT NULL GROUP BY column_name)
GROUP BY column_name
"""
