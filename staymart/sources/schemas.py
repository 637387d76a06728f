"""Schemas for all inputs: raw tables, landed API pages, sync state and calling codes."""

from dataclasses import dataclass

# Columns of the raw tables after ``row_id`` and ``loaded_at``. JSON columns are stored as strings.
RAW_COLUMNS: dict[str, dict[str, str]] = {
    "raw_leads": {
        "uid": "STRING",
        "property_uid": "STRING",
        "agency_uid": "STRING",
        "external_booking_id": "STRING",
        "type": "STRING",
        "source": "STRING",
        "status": "STRING",
        "extra_notes": "STRING",
        "promo_code": "STRING",
        "check_in_local_date_time": "STRING",
        "check_out_local_date_time": "STRING",
        "booked_utc_date_time": "STRING",
        "guest_information": "JSON",
        "assignee": "JSON",
        "metadata": "JSON",
    },
    "raw_orders": {
        "uid": "STRING",
        "lead_uid": "STRING",
        "external_order_id": "STRING",
        "currency": "STRING",
        "total_amount": "DOUBLE",
        "total_taxes_amount": "DOUBLE",
        "security_deposit": "DOUBLE",
        "creation_utc_date_time": "STRING",
        "updated_utc_date_time": "STRING",
        "rent": "JSON",
        "fees": "JSON",
    },
    "raw_transactions": {
        "uid": "STRING",
        "order_uid": "STRING",
        "type": "STRING",
        "status": "STRING",
        "amount": "DOUBLE",
        "manual": "BOOLEAN",
        "created_zoned_date_time": "STRING",
    },
    "raw_messages": {
        "uid": "STRING",
        "thread_uid": "STRING",
        "lead_uid": "STRING",
        "type": "STRING",
        "status": "STRING",
        "sender_type": "STRING",
        "created_utc_date_time": "STRING",
        "content": "JSON",
        "attachments": "JSON",
    },
    "raw_properties": {
        "uid": "STRING",
        "agency_uid": "STRING",
        "name": "STRING",
        "property_type": "STRING",
        "listing_type": "STRING",
        "room_type": "STRING",
        "business_type": "STRING",
        "is_active": "BOOLEAN",
        "bedrooms": "BIGINT",
        "beds": "BIGINT",
        "bathrooms": "DOUBLE",
        "number_of_floors": "BIGINT",
        "picture_link": "STRING",
        "updated_utc_date_time": "STRING",
        "area": "JSON",
        "address": "JSON",
        "availability": "JSON",
        "pricing": "JSON",
        "booking_dot_com_data": "JSON",
        "hvmi_data": "JSON",
        "airbnb_data": "JSON",
    },
    "raw_property_calendar": {
        "property_uid": "STRING",
        "date": "STRING",
        "pricing__value": "DOUBLE",
        "pricing__currency": "STRING",
        "availability__unavailable": "BOOLEAN",
        "availability__unavailability_reason": "STRING",
        "availability__minimum_stay_length": "BIGINT",
        "availability__maximum_stay_length": "BIGINT",
        "availability__available_for_check_in": "BOOLEAN",
        "availability__available_for_check_out": "BOOLEAN",
        "adjusted_by_custom_pricing_period": "BOOLEAN",
    },
    "raw_property_reviews": {
        "uid": "STRING",
        "property_uid": "STRING",
        "lead_uid": "STRING",
        "creation_date": "STRING",
        "guest_name": "STRING",
        "rating": "BIGINT",
        "public_review": "STRING",
        "private_note": "STRING",
        "rating_categories": "JSON",
    },
    "raw_property_records": {
        "feed": "STRING",
        "property_uid": "STRING",
        "record_key": "STRING",
        "payload": "JSON",
    },
    "raw_agency_records": {"feed": "STRING", "uid": "STRING", "payload": "JSON"},
}

SCHEMAS = {
    **{
        table: "row_id BIGINT, loaded_at TIMESTAMP, "
        + ", ".join(
            f"{name} {'STRING' if data_type == 'JSON' else data_type}"
            for name, data_type in columns.items()
        )
        for table, columns in RAW_COLUMNS.items()
    },
    "api_pages": (
        "page_id BIGINT, loaded_at TIMESTAMP, endpoint STRING, parent_uid STRING,"
        " page_no INT, attempt INT, status INT, body STRING"
    ),
    "sync_state": "state_key STRING, feed STRING, cursor_at TIMESTAMP, last_synced DATE",
    "country_codes": "country_name STRING, iso_2 STRING, calling_code BIGINT, expected_regex STRING",
}


@dataclass(frozen=True)
class Source:
    """A record type, defined by its raw table, its key columns, and its feed if the table is shared.

    ``cluster`` is the clustering column of the merged table: the key column with low cardinality within a load.
    ``parents`` are foreign key columns, outside the key, that marts use to look up records.
    """

    table: str
    key: tuple[str, ...]
    feed: str | None = None
    cluster: str = "uid"
    parents: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return ["row_id", "loaded_at", *RAW_COLUMNS[self.table]]


# Maps each per-property feed to the payload field used as its record key, or None if it has one record per property.
PROPERTY_FEED_KEYS = {
    "descriptions": "locale",
    "channel_links": "channel",
    "rules": "rule",
    "amenities": "uid",
    "fees": "uid",
    "photos": "uid",
    "rooms": "uid",
    "ownership": None,
    "channel_status": None,
    "channel_settings": None,
    "scores": None,
}

SOURCES = {
    "raw_leads": Source("raw_leads", ("uid",)),
    "raw_orders": Source("raw_orders", ("uid",), parents=("lead_uid",)),
    "raw_transactions": Source("raw_transactions", ("uid",), parents=("order_uid",)),
    "raw_messages": Source(
        "raw_messages", ("uid", "thread_uid", "lead_uid"), cluster="thread_uid"
    ),
    "raw_properties": Source("raw_properties", ("uid",), parents=("agency_uid",)),
    "raw_property_calendar": Source(
        "raw_property_calendar", ("property_uid", "date"), cluster="date"
    ),
    "raw_property_reviews": Source(
        "raw_property_reviews", ("uid",), parents=("property_uid",)
    ),
    **{
        feed: Source(
            "raw_property_records",
            ("property_uid", "record_key") if field else ("property_uid",),
            feed,
            "property_uid",
        )
        for feed, field in PROPERTY_FEED_KEYS.items()
    },
    **{
        feed: Source("raw_agency_records", ("uid",), feed)
        for feed in (
            "agencies",
            "employees",
            "owners",
            "promo_codes",
            "rate_multipliers",
        )
    },
}
