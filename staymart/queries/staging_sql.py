"""Staging queries in DuckDB SQL."""

from staymart.queries.dialect_sql import (
    DECIMAL,
    RUN_TIME,
    WHITESPACE_CHARS,
    agency_feed,
    current,
    decimal,
    json_elements,
    flag,
    surrogate_key,
    instant,
    json_decimal,
    property_feed,
    divide_and_round,
    table,
    text,
    json_timestamp,
    trim_whitespace,
    whole,
)


def _clean_name(expr: str) -> str:
    name = f"lower({trim_whitespace(expr)})"
    separator_pattern = rf"[{WHITESPACE_CHARS}!-&(-/:-<>-@\[-_{{-~]"
    title_case_chars = f"[IF(i = 1 OR regexp_matches(n[i - 1], '{separator_pattern}'), upper(n[i]), n[i]) FOR i IN range(1, length(n) + 1)]"
    cleaned = f"CASE WHEN length(n) >= 2 AND n NOT LIKE '%test%' THEN array_to_string({title_case_chars}, '') END"
    return f"list_transform([{name}], lambda n: {cleaned})[1]"


def _clean_email(expr: str) -> str:
    email_pattern = r"[a-z0-9._%+-]{2,}@[a-z0-9-]{2,}(\.[a-z0-9-]{2,})+"
    is_valid = f"e NOT LIKE 'test%' AND e NOT LIKE '%staffmail%' AND regexp_full_match(e, '{email_pattern}')"
    return f"list_transform([lower({trim_whitespace(expr)})], lambda e: IF({is_valid}, e, NULL))[1]"


CLEAN_GUEST_CONTACTS = f"""
SELECT uid AS lead_id,
       {_clean_name(text("guest_information", "firstName"))} AS guest_first_name,
       {_clean_name(text("guest_information", "lastName"))} AS guest_last_name,
       {_clean_email(text("guest_information", "email"))} AS guest_email,
       CASE WHEN phone = '' OR regexp_matches(phone, '[A-Za-z]') THEN NULL
            WHEN phone LIKE '+2020%' THEN '+20' || phone[6:]
            WHEN length(phone) < 8 THEN NULL
            ELSE '+' || regexp_replace(phone, '[^0-9]', '', 'g') END AS guest_phone_number
FROM (SELECT *, {trim_whitespace(text("guest_information", "phoneNumber"))} AS phone FROM {current("raw_leads")})
"""

LATEST_THREAD_EMAIL = rf"""
SELECT thread_uid AS thread_id,
       regexp_extract({text("content", "text")}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}') AS extracted_email
FROM {table("raw_messages")}
WHERE thread_uid IS NOT NULL AND extracted_email <> ''
QUALIFY row_number() OVER (PARTITION BY thread_uid
    ORDER BY {instant("created_utc_date_time")} DESC NULLS LAST, uid DESC, loaded_at DESC, row_id DESC) = 1
"""

STG_THREADS = f"""
SELECT md5(thread_id || '-' || lead_id) AS thread_sk, thread_id, lead_id, extracted_email,
       created_at_utc, last_updated_at_utc, message_count
FROM (SELECT thread_uid AS thread_id, lead_uid AS lead_id,
             min({instant("created_utc_date_time")}) AS created_at_utc,
             max({instant("created_utc_date_time")}) AS last_updated_at_utc,
             count(DISTINCT uid) AS message_count
      FROM raw_messages WHERE thread_uid IS NOT NULL AND lead_uid IS NOT NULL GROUP BY ALL)
LEFT JOIN ({LATEST_THREAD_EMAIL}) USING (thread_id)
"""

LEAD_THREADS = f"""
SELECT lead_id, thread_id, extracted_email FROM ({STG_THREADS})
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY last_updated_at_utc DESC NULLS LAST, thread_id DESC) = 1
"""

STG_LEADS = f"""
SELECT uid AS lead_id, property_uid AS property_id,
       CASE WHEN email IS NOT NULL OR (guest_phone_number IS NOT NULL
                                       AND (guest_first_name IS NOT NULL OR guest_last_name IS NOT NULL))
            THEN {surrogate_key("email", "guest_phone_number", "guest_first_name", "guest_last_name")} END AS guest_id,
       agency_uid AS agency_id, external_booking_id, type AS lead_type,
       IF(source = 'PLATFORM_API', 'DIRECT_WEBSITE', source) AS lead_source, status AS lead_current_status,
       guest_first_name, guest_last_name, email AS guest_email, guest_phone_number,
       {whole("guest_information", "adultCount")} AS guest_adult_count,
       {whole("guest_information", "childrenCount")} AS guest_children_count,
       {whole("guest_information", "infantCount")} AS guest_infant_count,
       {whole("guest_information", "petCount")} AS guest_pet_count,
       {text("assignee", "uid")} AS assignee_id, {text("assignee", "type")} AS assignee_type,
       extra_notes AS lead_extra_notes,
       {instant("check_in_local_date_time")}::DATE AS check_in_date,
       {instant("check_out_local_date_time")}::DATE AS check_out_date,
       {instant("booked_utc_date_time")} AS booked_at_utc,
       {json_timestamp("metadata", "createdUtcDateTime")} AS lead_created_at_utc,
       {json_timestamp("metadata", "updatedUtcDateTime")} AS lead_updated_at_utc
FROM (SELECT l.*, c.guest_first_name, c.guest_last_name, c.guest_phone_number,
             {_clean_email(f"coalesce({text('guest_information', 'email')}, extracted_email)")} AS email
      FROM {current("raw_leads")} l
      JOIN ({CLEAN_GUEST_CONTACTS}) c ON c.lead_id = l.uid
      LEFT JOIN ({LEAD_THREADS}) t ON t.lead_id = l.uid)
"""

OTHER_FEES = f"""
SELECT *, row_number() OVER (PARTITION BY order_id, fee_name ORDER BY
           CASE WHEN NOT editable AND amount > 0 THEN 1 WHEN editable AND amount > 0 THEN 2
                WHEN NOT editable THEN 3 ELSE 4 END, position) AS preference
FROM (SELECT uid AS order_id, (place - 1)::INT AS position, {text("fee", "name")} AS fee_name,
             {json_decimal("fee", "grossAmount")} AS amount, {flag("fee", "isEditable")} AS editable
      FROM {current("raw_orders")}, unnest({json_elements("fees", "otherFees")}) WITH ORDINALITY AS listed(fee, place))
"""

ORDER_FEE_LINES = f"""
SELECT uid AS order_id, -1 AS position, NULL::VARCHAR AS fee_name, 'CLEANING' AS fee_category,
       {json_decimal("fees", "cleaningFee.grossAmount")} AS amount
FROM {current("raw_orders")}
UNION ALL
SELECT order_id, position, fee_name,
       CASE WHEN lower(fee_name) LIKE '%clean%'
                 OR fee_name IN ('Housekeeping fee', 'رسوم التنظيف', 'رسوم تنظيف') THEN 'CLEANING'
            WHEN lower(fee_name) LIKE '%airbnb host service%' THEN 'AIRBNB_SERVICE'
            WHEN lower(fee_name) LIKE '%serv%' OR fee_name = 'رسوم الخدمة' THEN 'SERVICE'
            WHEN lower(fee_name) LIKE '%pet%' THEN 'PET'
            WHEN lower(fee_name) LIKE '%management%' THEN 'MANAGEMENT'
            ELSE 'OTHER' END,
       amount
FROM ({OTHER_FEES}) WHERE preference = 1
"""

STG_ORDERS = f"""
SELECT uid AS order_id, lead_uid AS lead_id, external_order_id,
       len({json_elements("rent", "rentBreakdowns")}) AS total_nights, currency,
       {decimal("total_amount")} AS total_amount, {decimal("total_taxes_amount")} AS total_taxes_amount,
       {decimal("security_deposit")} AS security_deposit_amount,
       totals.* EXCLUDE (order_id),
       {json_decimal("rent", "grossPrice")} AS rent_gross_amount, {json_decimal("rent", "netPrice")} AS rent_net_amount,
       {json_decimal("rent", "listPrice")} AS rent_list_price, {json_decimal("rent", "discount")} AS rent_discount,
       {json_decimal("rent", "extraGuestsNetPrice")} AS rent_extra_guests_net_price,
       {json_decimal("rent", "rentNetPrice")} AS rent_net_price_only,
       {json_decimal("rent", "taxAmount")} AS rent_tax_amount, {json_decimal("rent", "taxationRate")} AS rent_taxation_rate,
       {instant("creation_utc_date_time")} AS created_at_utc, {instant("updated_utc_date_time")} AS updated_at_utc
FROM {current("raw_orders")} o
JOIN (SELECT order_id, coalesce(COLUMNS(* EXCLUDE (order_id)), 0)::{DECIMAL}
      FROM (SELECT order_id,
                   sum(amount) FILTER (fee_category = 'CLEANING') AS total_cleaning_fee,
                   sum(amount) FILTER (fee_category = 'SERVICE') AS total_service_fee,
                   sum(amount) FILTER (fee_category = 'AIRBNB_SERVICE') AS airbnb_service_fee,
                   sum(amount) FILTER (fee_category = 'PET') AS total_pet_fee,
                   sum(amount) FILTER (fee_category = 'MANAGEMENT') AS total_management_fee,
                   sum(amount) FILTER (fee_category = 'OTHER') AS total_other_fees,
                   sum(amount) AS total_fees_amount
            FROM ({ORDER_FEE_LINES}) GROUP BY order_id)) totals ON totals.order_id = o.uid
"""

STG_TRANSACTIONS = f"""
SELECT uid AS transaction_id, order_uid AS order_id, type AS transaction_type, status AS transaction_status,
       {decimal("amount")} AS transaction_amount, manual AS is_manual_transaction,
       {instant("created_zoned_date_time")} AS created_at_utc
FROM {current("raw_transactions")}
"""

STG_PROPERTIES = f"""
SELECT uid AS property_id, agency_uid AS agency_id, name AS internal_property_name,
       property_type, listing_type, room_type, business_type, is_active,
       {json_decimal("area", "size")} AS size_sqm, {text("area", "unitType")} AS size_unit_type,
       bedrooms AS bedrooms_count, beds AS beds_count, {decimal("bathrooms")} AS bathrooms_count, number_of_floors,
       {text("address", "address")} AS street_address, {text("address", "address2")} AS address_line_2,
       {text("address", "city")} AS city, {text("address", "state")} AS state,
       {text("address", "zipCode")} AS zip_code, {text("address", "countryCode")} AS country_code,
       {json_decimal("address", "latitude")} AS latitude, {json_decimal("address", "longitude")} AS longitude,
       picture_link AS picture_url,
       {text("availability", "airbnbBookingStrategy")} AS airbnb_booking_strategy,
       {flag("availability", "allowBookingRequestWhenOutOfLeadTime")} AS allow_booking_request_out_of_lead_time,
       {whole("availability", "baseGuests")} AS base_guests,
       {text("availability", "bookingDotComBookingStrategy")} AS booking_dot_com_booking_strategy,
       {json_decimal("pricing", "cleaningFee")} AS pricing_cleaning_fee,
       {json_decimal("pricing", "cleaningFeeTaxRate")} AS pricing_cleaning_fee_tax_rate,
       {text("pricing", "currency")} AS pricing_currency,
       {json_decimal("pricing", "dailyRate")} AS pricing_daily_rate,
       {json_decimal("pricing", "extraGuestFee")} AS pricing_extra_guest_fee,
       {text("pricing", "fullPaymentTiming")} AS pricing_full_payment_timing,
       {whole("pricing", "daysOverWhichTaxRateChargeShouldBeIgnored")}
           AS pricing_days_over_which_tax_rate_charge_ignored,
       {flag("booking_dot_com_data", "active")} AS booking_dot_com_active,
       {flag("booking_dot_com_data", "activeForAgency")} AS booking_dot_com_active_for_agency,
       {text("booking_dot_com_data", "cancellationPolicyCode")} AS booking_dot_com_cancellation_policy_code,
       {text("booking_dot_com_data", "contactEmployeeUid")} AS booking_dot_com_contact_employee_uid,
       {text("booking_dot_com_data", "roomName")} AS booking_dot_com_room_name,
       {flag("hvmi_data", "active")} AS hvmi_active, {flag("hvmi_data", "activeForAgency")} AS hvmi_active_for_agency,
       {RUN_TIME} AS updated_at_utc
FROM {current("raw_properties")}
"""


def staged_calendar_sql(source: str, extra_columns: str = "") -> str:
    return f"""
    SELECT {extra_columns} md5(property_uid || '-' || date) AS property_calendar_id, property_uid AS property_id,
           {instant("date")}::DATE AS calendar_date, {decimal("pricing__value")} AS price_amount,
           pricing__currency AS currency, availability__unavailable AS is_unavailable,
           availability__unavailability_reason AS unavailability_reason,
           availability__minimum_stay_length AS min_stay_length, availability__maximum_stay_length AS max_stay_length,
           availability__available_for_check_in AS is_available_for_check_in,
           availability__available_for_check_out AS is_available_for_check_out,
           adjusted_by_custom_pricing_period AS is_adjusted_by_custom_pricing
    FROM {source}
    """


STG_PROPERTY_CALENDAR = staged_calendar_sql(
    current("raw_property_calendar", "property_uid, date")
)

STG_PROPERTY_DESCRIPTIONS = f"""
SELECT {surrogate_key("property_uid", "record_key")} AS property_description_id, property_uid AS property_id,
       record_key AS desc_language, {text("payload", "name")} AS public_property_name,
       {text("payload", "summary")} AS summary, nullif({text("payload", "shortSummary")}, '') AS short_summary,
       {text("payload", "neighbourhood")} AS neighbourhood, {text("payload", "access")} AS access,
       {text("payload", "space")} AS space, {text("payload", "notes")} AS notes, {RUN_TIME} AS updated_at_utc
FROM {property_feed("descriptions")}
"""

STG_PROPERTY_OWNERS = f"""
SELECT {surrogate_key(text("payload", "owner.uid"), "property_uid")} AS property_owner_link_id,
       {text("payload", "owner.uid")} AS owner_id, property_uid AS property_id,
       {flag("payload", "copyOwnerWhenBookingConfirmed")} AS copy_owner_when_booking_confirmed,
       {flag("payload", "collectAndRemitTaxes")} AS collect_and_remit_taxes,
       {text("payload", "ownerNotes")} AS owner_notes, {RUN_TIME} AS updated_at_utc
FROM {property_feed("ownership", "property_uid")}
"""

STG_PROPERTY_AMENITIES = f"""
SELECT record_key AS property_amenity_id, property_uid AS property_id, {text("payload", "amenity")} AS amenity,
       {text("payload", "category")} AS category, {text("payload", "description")} AS description,
       {RUN_TIME} AS updated_at_utc
FROM {property_feed("amenities")}
"""

STG_PROPERTY_RULES = f"""
SELECT {surrogate_key("property_uid", "record_key")} AS property_rule_id, property_uid AS property_id, record_key AS rule_name,
       {flag("payload", "channels.AIRBNB")} AS is_airbnb_applicable,
       {flag("payload", "channels.BOOKINGDOTCOM")} AS is_booking_dot_com_applicable,
       {flag("payload", "channels.GOOGLE")} AS is_google_applicable, {RUN_TIME} AS updated_at_utc
FROM {property_feed("rules")}
"""

STG_PROPERTY_FEES = f"""
SELECT record_key AS property_fee_id, property_uid AS property_id, {text("payload", "name")} AS fee_name,
       {text("payload", "type")} AS fee_type, {text("payload", "scope")} AS fee_scope,
       {json_decimal("payload", "amount")} AS amount, {text("payload", "amountType")} AS amount_type,
       {json_decimal("payload", "taxationRate")} AS taxation_rate, {flag("payload", "optional")} AS is_optional,
       {flag("payload", "attestation")} AS has_attestation,
       {whole("payload", "longTermStayExemption")} AS long_term_stay_exemption_days,
       {text("payload", "platformType")} AS platform_fee_type, {text("payload", "airbnbType")} AS airbnb_fee_type,
       {text("payload", "bookingDotComType")} AS booking_dot_com_fee_type,
       {json_timestamp("payload", "updatedUtcDateTime")} AS updated_at_utc
FROM {property_feed("fees")}
"""

STG_CHANNEL_LINKS = f"""
SELECT {surrogate_key("property_uid", "record_key")} AS channel_link_id, property_uid AS property_id,
       record_key AS channel_name, nullif({text("payload", "url")}, '') AS channel_property_url,
       {RUN_TIME} AS updated_at_utc
FROM {property_feed("channel_links")}
"""

STG_CHANNEL_STATUS = f"""
SELECT property_uid, {text("payload", "status")} AS booking_dot_com_status, loaded_at, {RUN_TIME} AS updated_at_utc
FROM {property_feed("channel_status", "property_uid")}
"""

STG_CHANNEL_SETTINGS = f"""
SELECT property_uid, {text("payload", "hotelId")} AS booking_dot_com_hotel_id,
       {text("payload", "roomId")} AS booking_dot_com_room_id, {text("payload", "roomType")} AS room_type,
       {text("payload", "roomName")} AS room_name, {text("payload", "bookingType")} AS booking_type,
       {text("payload", "cancellationPolicyCode")} AS cancellation_policy_code,
       {text("payload", "primaryCheckInMethod.type")} AS primary_check_in_method_type,
       {text("payload", "primaryCheckInMethod.brandName")} AS primary_check_in_brand,
       {text("payload", "alternativeCheckInMethod.type")} AS alternative_check_in_method_type,
       {text("payload", "alternativeCheckInMethod.when")} AS alternative_check_in_when,
       {text("payload", "alternativeCheckInMethod.how")} AS alternative_check_in_how,
       {text("payload", "primaryContactUid")} AS primary_contact_uid, {RUN_TIME} AS updated_at_utc
FROM {property_feed("channel_settings", "property_uid")}
"""

STG_CHANNEL_SCORES = f"""
SELECT md5(property_uid) AS review_id, property_uid AS property_id,
       {json_decimal("payload", "replyScore.score")} AS reply_score_value,
       {json_decimal("payload", "contentScore.score")} AS content_score_value,
       {json_decimal("payload", "reviewScore.score")} AS review_score_value,
       {json_decimal("payload", "qualityRatingScore.score")} AS quality_rating_score_value,
       {json_decimal("payload", "workFriendlyScore.score")} AS work_friendly_score_value,
       {json_decimal("payload", "contentScore.maxScore")} AS max_score, {RUN_TIME} AS updated_at_utc
FROM {property_feed("scores", "property_uid")}
"""

STG_AIRBNB_REVIEWS = f"""
SELECT uid AS review_id, property_uid AS property_id, lead_uid AS lead_id,
       {instant("creation_date")}::DATE AS review_date, guest_name AS author_name, rating AS overall_rating,
       public_review AS review_content, private_note AS private_feedback, categories.* EXCLUDE (uid),
       {RUN_TIME} AS updated_at_utc
FROM {current("raw_property_reviews")}
LEFT JOIN (
    SELECT uid, string_agg(comment, chr(10) ORDER BY place) AS review_comments,
           max(rate) FILTER (category = 'ACCURACY') AS rating_accuracy,
           max(rate) FILTER (category = 'CLEANLINESS') AS rating_cleanliness,
           max(rate) FILTER (category = 'CHECKIN') AS rating_checkin,
           max(rate) FILTER (category = 'VALUE') AS rating_value,
           max(rate) FILTER (category = 'LOCATION') AS rating_location,
           max(rate) FILTER (category = 'Communication' OR category IS NULL) AS rating_communication
    FROM (SELECT uid, place, {text("item", "category")} AS category, {whole("item", "rate")} AS rate,
                 {text("item", "comment")} AS comment
          FROM {current("raw_property_reviews")},
               unnest({json_elements("rating_categories")}) WITH ORDINALITY AS listed(item, place))
    GROUP BY uid) categories USING (uid)
"""

STG_AIRBNB_DATA = f"""
SELECT {text("airbnb_data", "airbnbId")} AS airbnb_id, uid AS property_id,
       {flag("airbnb_data", "active")} AS is_active_for_airbnb,
       {divide_and_round("points", "rated", 2)}::DOUBLE AS average_review_score,
       coalesce(reviews, 0) AS total_reviews_count
FROM {current("raw_properties")}
LEFT JOIN (SELECT property_uid, sum(rating) AS points, count(rating) AS rated, count(*) AS reviews
           FROM {current("raw_property_reviews")} GROUP BY ALL) ON property_uid = uid
WHERE {trim_whitespace(text("airbnb_data", "airbnbId"))} <> ''
"""

STG_AGENCIES = f"""
SELECT uid AS agency_id, {text("payload", "name")} AS agency_name, {text("payload", "agencyEmailAddress")} AS email,
       {text("payload", "phoneNumber")} AS phone_number, {text("payload", "website")} AS website,
       {text("payload", "currency")} AS base_currency, {text("payload", "address1")} AS address_line_1,
       {text("payload", "city")} AS city, {text("payload", "state")} AS state,
       {text("payload", "zipCode")} AS zip_code, {text("payload", "countryCode")} AS country_code
FROM {agency_feed("agencies")}
"""

STG_OWNERS = f"""
SELECT uid AS owner_id, upper(given[1]) || lower(given[2:]) AS first_name,
       upper(family[1]) || lower(family[2:]) AS last_name, {text("payload", "email")} AS email,
       regexp_replace({text("payload", "phoneNumber")}, '[^0-9]', '', 'g') AS phone_number, code AS phone_area_code,
       CASE code WHEN 1 THEN 'USA' WHEN 20 THEN 'Egypt' WHEN 33 THEN 'France' WHEN 34 THEN 'Spain' WHEN 39 THEN 'Italy'
                 WHEN 44 THEN 'United Kingdom' WHEN 49 THEN 'Germany' WHEN 61 THEN 'Australia' WHEN 971 THEN 'UAE'
                 ELSE 'Unknown' END AS country,
       {flag("payload", "isActive")} AS is_active,
       list_aggregate([{text("item")} FOR item IN permissions], 'string_agg', ', ') AS permissions_list,
       {json_decimal("payload", "agencyCommissionRate")} AS owner_commission_rate,
       {text("payload", "externalCalendarUrl")} AS external_calendar_url, {text("payload", "pictureUrl")} AS picture_url
FROM (SELECT *, {trim_whitespace(text("payload", "firstName"))} AS given, {trim_whitespace(text("payload", "lastName"))} AS family,
             {whole("payload", "phoneNumberAreaCode")} AS code, {json_elements("payload", "permissionTypes")} AS permissions
      FROM {agency_feed("owners")})
"""

CALLING_CODES = r"""
SELECT nullif(country_name, '') AS country_name, nullif(iso_2, '') AS iso_2, calling_code,
       nullif(regexp_replace(expected_regex, '\{(\d+)-(\d+)\}', '{\1,\2}', 'g'), '') AS expected_regex,
       coalesce(regexp_matches(expected_regex, '\{\d+-\d+\}'), FALSE) AS was_repaired
FROM country_codes
"""

PHONE_COUNTRY_MATCH = f"""
SELECT guest_phone_number, calling_code::VARCHAR AS phone_country_code,
       guest_phone_number[length(phone_country_code) + 2:] AS local_phone_number, country_name AS inferred_country,
       IF(calling_code IS NULL, FALSE, TRY(regexp_matches(local_phone_number, expected_regex))) AS is_valid
FROM (SELECT DISTINCT guest_phone_number FROM ({CLEAN_GUEST_CONTACTS}) WHERE guest_phone_number IS NOT NULL)
LEFT JOIN ({CALLING_CODES}) ON starts_with(guest_phone_number, '+' || calling_code)
QUALIFY row_number() OVER (PARTITION BY guest_phone_number
    ORDER BY length(calling_code::VARCHAR) DESC, country_name NULLS LAST, expected_regex NULLS LAST) = 1
"""
