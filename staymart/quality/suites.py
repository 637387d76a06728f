"""Data quality check suites for the staging views and the marts."""

from staymart.quality.checks import ModelColumn, foreign_key, primary_key, not_null

_STG_AGENCY_KEY = ModelColumn("stg_agencies", "agency_id")
_STG_PROPERTY_KEY = ModelColumn("stg_properties", "property_id")
_DIM_AGENCY_KEY = ModelColumn("dim_agencies", "agency_id")
_DIM_PROPERTY_KEY = ModelColumn("dim_properties", "property_id")

STAGING_CHECKS = (
    *primary_key("stg_leads", "lead_id"),
    *not_null("stg_leads", "property_id", "agency_id"),
    *primary_key("stg_orders", "order_id"),
    *not_null("stg_orders", "lead_id"),
    *primary_key("stg_transactions", "transaction_id"),
    *not_null("stg_transactions", "order_id"),
    *primary_key("stg_threads", "thread_sk"),
    *not_null(
        "stg_threads", "thread_id", "lead_id", "created_at_utc", "last_updated_at_utc"
    ),
    *primary_key("stg_messages", "message_sk"),
    *not_null("stg_messages", "message_id", "thread_id", "lead_id", "created_at_utc"),
    *primary_key("stg_properties", "property_id"),
    *foreign_key("stg_properties", "agency_id", _STG_AGENCY_KEY),
    *not_null("stg_properties", "internal_property_name", "property_type"),
    *primary_key("stg_owners", "owner_id"),
    *primary_key("stg_property_owners", "property_owner_link_id"),
    *foreign_key("stg_property_owners", "property_id", _STG_PROPERTY_KEY),
    *foreign_key(
        "stg_property_owners",
        "owner_id",
        ModelColumn("stg_owners", "owner_id"),
        nullable=True,
    ),
    *primary_key("stg_property_amenities", "property_amenity_id"),
    *foreign_key("stg_property_amenities", "property_id", _STG_PROPERTY_KEY),
    *primary_key("stg_property_descriptions", "property_description_id"),
    *foreign_key("stg_property_descriptions", "property_id", _STG_PROPERTY_KEY),
    *primary_key("stg_property_rules", "property_rule_id"),
    *foreign_key("stg_property_rules", "property_id", _STG_PROPERTY_KEY),
    *primary_key("stg_property_calendar", "property_calendar_id"),
    *foreign_key("stg_property_calendar", "property_id", _STG_PROPERTY_KEY),
    *not_null("stg_property_calendar", "calendar_date"),
    *primary_key("stg_channel_links", "channel_link_id"),
    *foreign_key("stg_channel_links", "property_id", _STG_PROPERTY_KEY),
    *foreign_key("stg_channel_status", "property_uid", _STG_PROPERTY_KEY),
    *foreign_key("stg_channel_settings", "property_uid", _STG_PROPERTY_KEY),
    *primary_key("stg_channel_scores", "review_id"),
    *foreign_key("stg_channel_scores", "property_id", _STG_PROPERTY_KEY),
    *foreign_key("stg_airbnb_data", "property_id", _STG_PROPERTY_KEY),
    *primary_key("stg_airbnb_reviews", "review_id"),
    *foreign_key("stg_airbnb_reviews", "property_id", _STG_PROPERTY_KEY),
    *primary_key("stg_agencies", "agency_id"),
    *not_null("stg_agencies", "agency_name", "base_currency"),
    *primary_key("stg_employees", "employee_id"),
    *foreign_key("stg_employees", "agency_id", _STG_AGENCY_KEY),
    *primary_key("stg_promo_codes", "promo_code_id"),
    *not_null("stg_promo_codes", "promo_code"),
)

MART_CHECKS = (
    *not_null("fct_bookings", "lead_id", "property_id", "agency_id"),
    *primary_key("fct_order_transactions", "order_id"),
    *not_null(
        "fct_order_transactions",
        "total_paid_amount",
        "net_transaction_amount",
        "transaction_count",
    ),
    *primary_key("dim_guests", "guest_id"),
    *not_null("dim_threads", "thread_id"),
    *not_null("dim_messages", "message_id"),
    *foreign_key(
        "dim_messages",
        "thread_id",
        ModelColumn("dim_threads", "thread_id"),
        nullable=True,
    ),
    *primary_key("dim_properties", "property_id"),
    *foreign_key("dim_properties", "agency_id", _DIM_AGENCY_KEY),
    *not_null("dim_properties", "internal_property_name"),
    *primary_key("dim_property_amenities", "property_id"),
    *foreign_key(
        "dim_property_amenities", "property_id", _DIM_PROPERTY_KEY, nullable=True
    ),
    *primary_key("dim_property_policies", "property_id"),
    *foreign_key(
        "dim_property_policies", "property_id", _DIM_PROPERTY_KEY, nullable=True
    ),
    *foreign_key("fct_pricing", "property_id", _DIM_PROPERTY_KEY),
    *not_null("fct_pricing", "calendar_date"),
    *primary_key("dim_airbnb_reviews", "review_id"),
    *foreign_key("dim_airbnb_reviews", "property_id", _DIM_PROPERTY_KEY, nullable=True),
    *primary_key("dim_booking_dot_com_reviews", "review_id"),
    *foreign_key("dim_booking_dot_com_reviews", "property_id", _DIM_PROPERTY_KEY),
    *primary_key("dim_agencies", "agency_id"),
    *not_null("dim_agencies", "agency_name", "base_currency"),
    *primary_key("dim_employees", "employee_id"),
    *foreign_key("dim_employees", "agency_id", _DIM_AGENCY_KEY, nullable=True),
    *primary_key("dim_promo_codes", "promo_code_id"),
    *not_null("dim_promo_codes", "promo_code"),
)
