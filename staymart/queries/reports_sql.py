"""Report queries in DuckDB SQL."""

from staymart.queries import marts_sql as marts
from staymart.queries.dialect_sql import (
    DECIMAL,
    LATEST_DELIVERY_ORDER,
    current,
    instant,
    text,
)
from staymart.queries.landing_sql import IS_UNREAD, PAGE_RECORDS


def _top_n_sql(query: str, order_by: str, limit: int) -> str:
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank_no, * FROM ({query}) QUALIFY rank_no <= {limit}"


RECENT_BOOKINGS = _top_n_sql(
    f"""SELECT lead_id, order_id, property_id, lead_current_status, gross_revenue, order_updated_at_utc
        FROM ({marts.FCT_BOOKINGS})""",
    "order_updated_at_utc DESC NULLS LAST, lead_id, order_id",
    20,
)

REVENUE_BY_DAY = f"""
SELECT order_updated_at_utc::DATE AS order_day, count(*) AS bookings, sum(gross_revenue)::{DECIMAL} AS revenue
FROM ({marts.FCT_BOOKINGS}) GROUP BY ALL ORDER BY order_day DESC NULLS LAST LIMIT 30
"""

PAYMENTS_BY_CURRENCY = f"""
SELECT currency, count(*) AS order_count, sum(coalesce(net_transaction_amount, 0))::{DECIMAL} AS net_amount
FROM ({marts.FCT_ORDER_TRANSACTIONS}) LEFT JOIN {current("raw_orders")} ON uid = order_id GROUP BY currency
"""

TOP_PRICED_PROPERTIES = _top_n_sql(
    f"""SELECT property_id, avg(price_amount) AS avg_price, count(*) AS priced_days
        FROM ({marts.FCT_PRICING}) WHERE price_amount IS NOT NULL GROUP BY ALL""",
    "avg_price DESC, property_id",
    10,
)

TOP_RATED_PROPERTIES = _top_n_sql(
    f"""SELECT property_id, sum(overall_rating) / count(*) AS avg_rating, count(*) AS rated_reviews
        FROM ({marts.DIM_AIRBNB_REVIEWS}) WHERE overall_rating IS NOT NULL GROUP BY property_id""",
    "avg_rating DESC, property_id",
    20,
)

LISTED_PROPERTIES = f"""
SELECT property_id, public_property_name, booking_dot_com_status
FROM ({marts.DIM_PROPERTIES}) WHERE booking_dot_com_status IS NOT NULL
"""

RECENT_MESSAGES = _top_n_sql(
    f"""SELECT uid AS message_id, thread_uid AS thread_id, lead_uid AS lead_id,
               {instant("created_utc_date_time")} AS created_at_utc, {text("content", "text")} AS message_text
        FROM {current("raw_messages", "uid, thread_uid, lead_uid")}""",
    "created_at_utc DESC NULLS LAST, message_id, thread_id NULLS FIRST, lead_id NULLS FIRST",
    100,
)

MESSAGES_PER_LEAD = """
SELECT lead_uid AS lead_id, count(*) AS message_count
FROM (SELECT DISTINCT uid, thread_uid, lead_uid FROM raw_messages)
GROUP BY ALL ORDER BY message_count DESC, lead_id NULLS FIRST
"""

UNREAD_THREADS = f"""
SELECT thread_uid AS thread_id, lead_uid AS lead_id, count(DISTINCT uid) AS message_count
FROM raw_messages
JOIN (SELECT record_uid, {IS_UNREAD} AS is_unread FROM ({PAGE_RECORDS}) WHERE endpoint = 'threads'
      QUALIFY row_number() OVER (PARTITION BY record_uid ORDER BY {LATEST_DELIVERY_ORDER}) = 1) ON record_uid = thread_uid
WHERE is_unread GROUP BY ALL
"""

PROMO_CODE_USAGE = _top_n_sql(
    f"""SELECT promo_code, count(*) AS uses
        FROM {current("raw_orders")} o JOIN {current("raw_leads")} l ON l.uid = o.lead_uid
        WHERE promo_code IN (SELECT promo_code FROM ({marts.DIM_PROMO_CODES})) GROUP BY ALL""",
    "uses DESC, promo_code",
    20,
)
