"""DuckDB SQL for the expected output of each streaming job after all input rows are processed."""

from staymart.queries.dialect_sql import (
    LATEST_DELIVERY_ORDER,
    json_elements,
    instant,
    json_decimal,
    table,
    text,
)
from staymart.queries.histories_sql import PRICING_HISTORY
from staymart.queries.marts_sql import FCT_ORDER_TRANSACTIONS

STREAM_ORDER_PAYMENTS = FCT_ORDER_TRANSACTIONS

STREAM_PRICING_HISTORY = PRICING_HISTORY

STREAM_LANDED_PAGES = f"""
SELECT endpoint, {text("record", "uid")} AS uid, loaded_at, parent_uid, {text("record", "status")} AS status,
       CASE endpoint WHEN 'orders' THEN {json_decimal("record", "totalAmount")}
                     WHEN 'transactions' THEN {json_decimal("record", "amount")} END AS amount
FROM (SELECT endpoint, loaded_at, parent_uid, page_no, page_id, unnest(listed) AS record,
             generate_subscripts(listed, 1) AS position
      FROM (SELECT *, CASE endpoint WHEN 'leads' THEN {json_elements("body", "leads")}
                                    WHEN 'orders' THEN {json_elements("body", "orders")}
                                    WHEN 'transactions' THEN {json_elements("body", "transactions")} END AS listed
            FROM {table("api_pages", "status = 200")}))
WHERE uid <> ''
QUALIFY row_number() OVER (PARTITION BY endpoint, uid ORDER BY {LATEST_DELIVERY_ORDER}) = 1
"""

STREAM_THREAD_ACTIVITY = f"""
SELECT thread_uid AS thread_id, count(*) AS message_count, min(sent_at) AS first_message_at,
       max(sent_at) AS last_message_at, last(sender_type ORDER BY sent_at NULLS FIRST, uid) AS last_sender_type,
       coalesce(last_sender_type = 'GUEST', FALSE) AS awaits_reply
FROM (SELECT *, {instant("created_utc_date_time")} AS sent_at FROM {table("raw_messages", "thread_uid IS NOT NULL")}
      QUALIFY row_number() OVER (PARTITION BY thread_uid, uid ORDER BY loaded_at, row_id) = 1)
GROUP BY thread_uid
"""

STREAM_MESSAGE_VOLUME = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, type AS message_channel, sender_type,
       count(DISTINCT uid) AS message_count, count(DISTINCT thread_uid) AS thread_count
FROM (SELECT *, date_trunc('hour', {instant("created_utc_date_time")}) AS window_start FROM raw_messages)
WHERE window_start IS NOT NULL GROUP BY ALL
"""
