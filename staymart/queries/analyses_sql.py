"""DuckDB reference SQL for the exact analyses. Its per-night expansion and pairwise joins suit only small tables."""

from staymart.queries import marts_sql as marts
from staymart.queries import staging_sql as staging
from staymart.queries.dialect_sql import DECIMAL, surrogate_key, instant, table
from staymart.queries.histories_sql import PRICING_HISTORY

STAFF_RESPONSE_TIMES = marts.STAFF_RESPONSES

_STAYS = f"""
SELECT lead_id, property_id, check_in_date, check_out_date, booked_at_utc, check_out_date - check_in_date AS nights,
       sum(rent_gross_amount)::{DECIMAL} AS rent_gross_amount
FROM ({marts.FCT_BOOKINGS})
WHERE lead_current_status = 'BOOKED' AND property_id IS NOT NULL AND check_out_date > check_in_date
GROUP BY ALL
"""

_NIGHTS = (
    f"SELECT *, check_in_date + unnest(range(nights))::INT AS night FROM ({_STAYS})"
)

PROPERTY_MONTHLY_PERFORMANCE = f"""
SELECT *, booked_nights / nullif(calendar_nights - blocked_nights, 0) AS occupancy,
       rent_revenue / nullif(calendar_nights - blocked_nights, 0) AS revenue_per_available_night,
       rent_revenue / nullif(sold_nights, 0) AS average_daily_rate
FROM (SELECT property_id, month_start, coalesce(listed, 0) AS calendar_nights, coalesce(blocked, 0) AS blocked_nights,
             coalesce(booked, 0) AS booked_nights, coalesce(sold, 0) AS sold_nights, coalesce(rent, 0) AS rent_revenue
      FROM (SELECT property_id, date_trunc('month', calendar_date)::DATE AS month_start, count(*) AS listed,
                   count(*) FILTER (is_admin_blocked) AS blocked, count(*) FILTER (is_booked) AS booked
            FROM ({marts.FCT_PRICING}) WHERE calendar_date IS NOT NULL GROUP BY ALL)
      FULL JOIN (SELECT property_id, date_trunc('month', night)::DATE AS month_start, count(*) AS sold,
                        sum(rent_gross_amount / nights) AS rent
                 FROM ({_NIGHTS}) GROUP BY ALL) USING (property_id, month_start))
"""

OVERLAPPING_BOOKINGS = f"""
WITH stays AS MATERIALIZED ({_STAYS})
SELECT a.lead_id, a.property_id, a.check_in_date, a.check_out_date, count(*) AS overlap_count,
       min(greatest(a.check_in_date, b.check_in_date)) AS first_conflict_date
FROM stays a JOIN stays b ON a.property_id = b.property_id AND a.lead_id <> b.lead_id
                         AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
GROUP BY ALL
"""

ORDER_RECONCILIATION = f"""
SELECT order_id, currency, total_amount,
       (coalesce(rent_gross_amount, 0) + total_fees_amount + coalesce(total_taxes_amount, 0))::{DECIMAL}
           AS expected_amount,
       coalesce(stale, 0)::{DECIMAL} AS duplicate_fee_amount,
       (total_amount - expected_amount - duplicate_fee_amount)::{DECIMAL} AS unexplained_amount,
       coalesce(net_transaction_amount, 0) AS net_paid_amount,
       (expected_amount - net_paid_amount)::{DECIMAL} AS balance,
       CASE sign(balance) WHEN 0 THEN 'settled' WHEN -1 THEN 'overpaid' ELSE 'underpaid' END AS payment_state
FROM ({staging.STG_ORDERS})
LEFT JOIN (SELECT order_id, sum(amount) AS stale FROM ({staging.OTHER_FEES}) WHERE preference > 1 GROUP BY ALL)
     USING (order_id)
LEFT JOIN ({marts.FCT_ORDER_TRANSACTIONS}) USING (order_id)
"""

OWNER_MONTHLY_STATEMENTS = f"""
SELECT * EXCLUDE (owner_commission_rate),
       round(net_rent * owner_commission_rate * 0.01, 2)::{DECIMAL} AS commission_amount,
       (net_rent - commission_amount)::{DECIMAL} AS payout_amount
FROM (SELECT owner_id, date_trunc('month', check_in_date)::DATE AS month_start, o.currency, owner_commission_rate,
             count(*) AS order_count, count(DISTINCT property_id) AS property_count,
             sum(b.rent_net_amount)::{DECIMAL} AS net_rent
      FROM ({marts.FCT_BOOKINGS}) b
      JOIN ({staging.STG_ORDERS}) o USING (order_id)
      JOIN ({marts.DIM_PROPERTIES}) USING (property_id)
      JOIN ({staging.STG_OWNERS}) USING (owner_id)
      WHERE lead_current_status = 'BOOKED' AND check_in_date IS NOT NULL GROUP BY ALL)
"""

PRICE_AT_BOOKING = f"""
SELECT lead_id, n.property_id, nights, count(price_amount) AS priced_nights,
       sum(price_amount)::{DECIMAL} AS listed_amount, rent_gross_amount,
       IF(priced_nights = nights, rent_gross_amount - listed_amount, NULL)::{DECIMAL} AS price_gap
FROM ({_NIGHTS}) n
ASOF LEFT JOIN ({PRICING_HISTORY}) h
  ON h.property_calendar_id = md5(n.property_id || '-' || night) AND booked_at_utc >= valid_from
WHERE booked_at_utc IS NOT NULL GROUP BY lead_id, n.property_id, nights, rent_gross_amount
"""

LEAD_FUNNEL = f"""
SELECT (3 - grouping(agency_id) - grouping(lead_source) - grouping(created_month))::INT AS depth,
       agency_id, lead_source, created_month, count(*) AS lead_count, count(*) FILTER (converted) AS ever_booked,
       count(*) FILTER (lead_current_status = 'BOOKED') AS booked,
       count(*) FILTER (lead_current_status = 'CANCELLED') AS cancelled, ever_booked / lead_count AS conversion_rate
FROM (SELECT *, date_trunc('month', lead_created_at_utc)::DATE AS created_month,
             lead_id IN (SELECT uid FROM raw_leads WHERE status = 'BOOKED') AS converted
      FROM ({staging.STG_LEADS}))
GROUP BY ROLLUP (agency_id, lead_source, created_month) HAVING count(*) > 0
"""

GUEST_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT lead_id, unnest([guest_email, IF(length(regexp_replace(guest_phone_number, '[^0-9]', '', 'g')) >= 8,
                                            guest_phone_number, NULL)]) AS contact
    FROM ({staging.CLEAN_GUEST_CONTACTS})),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.contact, b.contact AS other FROM contacts a JOIN contacts b USING (lead_id)),
reached(contact, first_lead) AS (
    SELECT contact, min(lead_id) FROM contacts GROUP BY ALL
    UNION SELECT other, first_lead FROM reached JOIN neighbours USING (contact))
SELECT lead_id, guest_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_leads,
       count(DISTINCT guest_id) OVER (PARTITION BY cluster_id) AS cluster_guest_ids
FROM ({staging.STG_LEADS})
JOIN (SELECT lead_id, coalesce(min(first_lead), lead_id) AS cluster_id
      FROM contacts LEFT JOIN reached USING (contact) GROUP BY lead_id) USING (lead_id)
"""

STAFF_RESPONSE_SCORECARD = f"""
SELECT employee_id, date_trunc('month', responded_at)::DATE AS month_start, full_name, count(*) AS response_count,
       count(DISTINCT thread_id) AS thread_count, avg(response_time_minutes) AS avg_minutes,
       list(response_time_minutes ORDER BY response_time_minutes)[(count(*) + 1) // 2] AS median_minutes,
       list(response_time_minutes ORDER BY response_time_minutes)[(9 * count(*) + 9) // 10] AS p90_minutes
FROM ({STAFF_RESPONSE_TIMES})
LEFT JOIN ({staging.STG_LEADS}) USING (lead_id)
LEFT JOIN ({marts.DIM_EMPLOYEES}) ON employee_id = assignee_id
GROUP BY employee_id, month_start, full_name
"""

CALENDAR_BOOKING_AUDIT = f"""
SELECT * EXCLUDE (is_booked),
       CASE WHEN stay_count = 0 AND is_booked THEN 'booked_without_stay'
            WHEN stay_count > 0 AND is_available THEN 'sold_but_available'
            WHEN stay_count > 0 AND NOT is_booked THEN 'sold_but_not_marked' END AS issue
FROM (SELECT property_calendar_id, p.property_id, calendar_date, is_available, unavailability_reason, is_booked,
             count(lead_id) AS stay_count, min(lead_id) AS lead_id
      FROM ({marts.FCT_PRICING}) p
      LEFT JOIN ({_STAYS}) s
        ON s.property_id = p.property_id AND calendar_date >= check_in_date AND calendar_date < check_out_date
      WHERE calendar_date IS NOT NULL GROUP BY ALL)
WHERE issue IS NOT NULL
"""

VACANCY_GAPS = f"""
WITH days AS MATERIALIZED (
    SELECT property_id, calendar_date AS day, is_available, price_amount, min_stay_length
    FROM ({marts.FCT_PRICING}) JOIN raw_property_calendar ON property_calendar_id = {surrogate_key("property_uid", "date")}
    WHERE calendar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id, calendar_date ORDER BY date) = 1),
vacant AS (FROM days WHERE is_available),
ends AS (FROM vacant a ANTI JOIN vacant b ON a.property_id = b.property_id AND b.day = a.day + 1),
gaps AS (
    SELECT v.property_id, min(v.day) AS first_night, e.day AS last_night, count(*) AS nights,
           sum(v.price_amount)::{DECIMAL} AS listed_amount,
           bool_and(coalesce(v.min_stay_length > e.day - v.day + 1, FALSE)) AS is_too_short
    FROM vacant v ASOF JOIN ends e ON v.property_id = e.property_id AND v.day <= e.day GROUP BY v.property_id, e.day)
SELECT * EXCLUDE (is_too_short), is_enclosed AND is_too_short AS is_unsellable
FROM (SELECT *, (SELECT count(*) = 2 FROM days d WHERE d.property_id = g.property_id AND NOT is_available
                                                   AND day IN (first_night - 1, last_night + 1)) AS is_enclosed
      FROM gaps g)
"""

BOOKING_PACE = f"""
WITH deliveries AS MATERIALIZED (
    SELECT *, {instant("check_in_local_date_time")}::DATE AS arrival,
           {instant("check_out_local_date_time")}::DATE - arrival AS length
    FROM {table("raw_leads")}),
days AS (SELECT min(loaded_at)::DATE + unnest(range(max(loaded_at)::DATE - min(loaded_at)::DATE + 1))::INT AS as_of_date
         FROM deliveries),
books AS MATERIALIZED (
    SELECT agency_uid AS agency, date_trunc('month', arrival)::DATE AS month, as_of_date AS day,
           list(uid) AS uids, sum(length)::BIGINT AS total
    FROM (FROM days JOIN deliveries ON loaded_at::DATE <= as_of_date
          QUALIFY row_number() OVER (PARTITION BY uid, as_of_date ORDER BY loaded_at DESC, row_id DESC) = 1)
    WHERE status = 'BOOKED' AND length > 0 GROUP BY ALL),
standings AS (
    SELECT agency_id, arrival_month, as_of_date, coalesce(uids, []) AS leads, coalesce(total, 0) AS nights,
           coalesce(lag(uids) OVER by_day, []) AS leads_before, coalesce(lag(total) OVER by_day, 0) AS nights_before,
           coalesce(lag(total, 7) OVER by_day, 0) AS nights_last_week
    FROM (FROM (SELECT DISTINCT agency AS agency_id, month AS arrival_month FROM books), days)
    LEFT JOIN books ON agency IS NOT DISTINCT FROM agency_id AND month = arrival_month AND day = as_of_date
    WINDOW by_day AS (PARTITION BY agency_id, arrival_month ORDER BY as_of_date))
SELECT agency_id, arrival_month, as_of_date, len(leads) AS bookings, nights,
       len(leads) - len(list_intersect(leads, leads_before)) AS bookings_gained,
       len(leads_before) - len(list_intersect(leads, leads_before)) AS bookings_lost,
       nights - nights_last_week AS nights_pickup_7d
FROM standings WHERE bookings_gained + bookings_lost > 0 OR nights <> nights_before
"""

COMPARABLE_HOME_PRICES = f"""
WITH homes AS MATERIALIZED (
    SELECT property_id, bedrooms_count, radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
    FROM ({staging.STG_PROPERTIES})
    WHERE is_active AND bedrooms_count IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180),
comparables AS (
    SELECT a.property_id, b.property_id AS peer_id, round(2 * 6371000 * asin(sqrt(least(1,
           sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2)))) AS away
    FROM homes a JOIN homes b USING (bedrooms_count) WHERE a.property_id <> b.property_id AND away <= 10000
    QUALIFY row_number() OVER (PARTITION BY a.property_id ORDER BY away, peer_id) <= 10),
priced AS MATERIALIZED (
    FROM (SELECT property_id, calendar_date, currency, price_amount, is_booked
          FROM ({marts.FCT_PRICING})
          JOIN raw_property_calendar ON property_calendar_id = {surrogate_key("property_uid", "date")}
          WHERE calendar_date IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY property_id, calendar_date ORDER BY date) = 1)
    WHERE currency IS NOT NULL AND price_amount > 0),
peers AS (
    SELECT c.property_id, calendar_date, currency, count(*) AS peers, count(*) FILTER (is_booked) AS booked,
           first(peer_id ORDER BY away, peer_id) AS nearest_peer_id, median(price_amount::DOUBLE) AS median_price
    FROM comparables c JOIN priced p ON p.property_id = peer_id GROUP BY ALL)
SELECT property_id, calendar_date, currency, price_amount, coalesce(peers, 0) AS peer_count,
       coalesce(booked, 0) AS booked_peers, nearest_peer_id, median_price, price_amount / median_price AS price_index
FROM priced SEMI JOIN homes USING (property_id) LEFT JOIN peers USING (property_id, calendar_date, currency)
"""
