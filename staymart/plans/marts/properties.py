"""Property dimension and related facts and dimensions."""

from pyspark.sql import DataFrame

from staymart.functions.sql import literal, is_in
from staymart.functions.text import full_name, format_percent
from staymart.functions.times import calendar_attributes
from staymart.operators.frames import aggregate, project
from staymart.operators.joins import lookup_join

PUBLIC_LOCALE = "en_US"

# Maps each flag to the platform amenity codes that set it.
AMENITY_FLAGS = {
    "has_wifi": ("HAS_INTERNET_WIFI", "HAS_PAID_WIFI"),
    "has_pool": ("HAS_POOL", "HAS_HEATED_POOL", "HAS_INDOOR_POOL", "HAS_COMMUNAL_POOL"),
    "has_full_kitchen": ("HAS_KITCHEN",),
    "has_ac": ("HAS_AIR_CONDITIONING",),
    "has_free_parking": ("HAS_FREE_PARKING", "HAS_FREE_STREET_PARKING"),
    "has_hot_tub": ("HAS_JACUZZI", "HAS_HOT_TUB"),
    "has_washer": ("HAS_WASHER",),
    "has_safety_basics": ("HAS_SMOKE_DETECTOR", "HAS_FIRE_EXTINGUISHER"),
}

# Platform house rules: a permission flag is true if its rule is present, and a restriction flag if it is absent.
PERMISSION_FLAGS = {
    "is_smoking_allowed": "ALLOWS_SMOKING",
    "is_pet_friendly": "ALLOWS_PETS",
    "is_event_friendly": "IS_EVENT_FRIENDLY",
    "is_family_friendly": "IS_FAMILY_FRIENDLY",
}
RESTRICTION_FLAGS = {
    "is_children_friendly": "CHILDREN_NOT_ALLOWED",
    "is_infant_friendly": "INFANT_NOT_ALLOWED",
}


def with_listing(
    properties: DataFrame, descriptions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Add each property's public name and Booking.com status."""
    public_descriptions = descriptions.where(
        f"desc_language = {literal(PUBLIC_LOCALE)}"
    )
    public_names = public_descriptions.select("property_id", "public_property_name")
    channel_statuses = project(
        statuses, "booking_dot_com_status", property_id="property_uid"
    )
    return properties.join(public_names, "property_id", "left").join(
        channel_statuses, "property_id", "left"
    )


def owned_properties(ownership: DataFrame, owners: DataFrame) -> DataFrame:
    """Join each property to its staged owner, dropping properties without a matching owner."""
    return lookup_join(
        ownership.select("property_id", "owner_id"), owners, ["owner_id"], "inner"
    )


def dim_properties(
    listings: DataFrame, owners: DataFrame, airbnb_data: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build the property dimension: names, owner, channel status, review summary, location, capacity and prices.

    Every input has at most one row per property, so all joins share the same partitioning.
    """
    owner_details = project(
        owners,
        "property_id",
        "owner_id",
        "first_name",
        "last_name",
        "owner_commission_rate",
        owner_email="email",
        owner_phone_number="phone_number",
        is_active_owner="is_active",
    )
    booking_com_settings = project(
        settings,
        property_id="property_uid",
        booking_dot_com_primary_contact_uid="primary_contact_uid",
        booking_dot_com_hotel_id="booking_dot_com_hotel_id",
        booking_dot_com_room_id="booking_dot_com_room_id",
        booking_dot_com_room_type="room_type",
        booking_dot_com_room_name="room_name",
        booking_dot_com_booking_type="booking_type",
    )
    joined = (
        listings.drop("booking_dot_com_room_name")
        .join(booking_com_settings, "property_id", "left")
        .join(airbnb_data, "property_id", "left")
        .join(owner_details, "property_id", "left")
    )
    return joined.selectExpr(
        "property_id",
        "agency_id",
        "internal_property_name",
        "public_property_name",
        "property_type",
        "is_active AS is_active_on_platform",
        "coalesce(is_active_for_airbnb, FALSE) AS is_active_on_airbnb",
        "booking_dot_com_status",
        *booking_com_settings.columns[1:],
        "street_address AS address",
        "address_line_2",
        "city",
        "state AS governerate",
        "country_code",
        "zip_code",
        "longitude",
        "latitude",
        "average_review_score AS airbnb_average_review_score",
        "total_reviews_count AS airbnb_total_reviews_count",
        "owner_id",
        f"{full_name('first_name', 'last_name')} AS owner_name",
        "owner_email",
        "owner_phone_number",
        "is_active_owner",
        f"{format_percent('owner_commission_rate')} AS agency_commission_rate",
        "bedrooms_count",
        "beds_count",
        "bathrooms_count",
        "base_guests",
        "number_of_floors",
        "size_sqm",
        "pricing_daily_rate AS base_daily_rate",
        "pricing_currency AS currency",
        "pricing_cleaning_fee AS cleaning_fee",
        "pricing_extra_guest_fee AS extra_guest_fee",
        "airbnb_booking_strategy",
        "booking_dot_com_booking_strategy",
        "allow_booking_request_out_of_lead_time",
    )


def dim_agencies(agencies: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the agencies with at least one active property, along with their active property count."""
    property_counts = aggregate(
        properties.where("is_active"), ["agency_id"], total_active_properties="count(*)"
    )
    return agencies.join(property_counts, "agency_id")


def dim_property_amenities(properties: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return one row per property with boolean flags for the amenities that guests filter on."""
    flag_exprs = {
        flag: f"bool_or({is_in('amenity', codes)})"
        for flag, codes in AMENITY_FLAGS.items()
    }
    amenity_flags = aggregate(amenities, ["property_id"], **flag_exprs)
    return (
        properties.select("property_id")
        .join(amenity_flags, "property_id", "left")
        .fillna(False)
    )


def dim_property_policies(rules: DataFrame) -> DataFrame:
    """Aggregate house rules into flags per property, including whether the Airbnb and Booking.com rules match.

    A rule is included if any channel has a non-null setting for it, even if that setting is false.
    """
    airbnb = "is_airbnb_applicable"
    booking_com = "is_booking_dot_com_applicable"
    google = "is_google_applicable"
    return aggregate(
        rules.where(f"coalesce({airbnb}, {booking_com}, {google}) IS NOT NULL"),
        ["property_id"],
        **{
            flag: f"bool_or(rule_name <=> {literal(rule)})"
            for flag, rule in PERMISSION_FLAGS.items()
        },
        **{
            flag: f"NOT bool_or(rule_name <=> {literal(rule)})"
            for flag, rule in RESTRICTION_FLAGS.items()
        },
        airbnb_rule_count=f"count_if({airbnb})",
        booking_com_rule_count=f"count_if({booking_com})",
        google_rule_count=f"count_if({google})",
        is_channel_sync_consistent=f"bool_and(({airbnb} IS TRUE) = ({booking_com} IS TRUE))",
    )


def fct_pricing(calendar: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the property-day fact of price, availability and calendar attributes, ``passthrough_columns`` first."""
    return project(
        calendar,
        *passthrough_columns,
        "property_calendar_id",
        "property_id",
        "calendar_date",
        **calendar_attributes("calendar_date"),
        price_amount="price_amount",
        currency="currency",
        is_unavailable="is_unavailable",
        is_available="NOT is_unavailable",
        unavailability_reason="unavailability_reason",
        is_booked="unavailability_reason <=> 'BOOKING'",
        is_admin_blocked="unavailability_reason <=> 'BLOCK'",
        has_active_inquiry="unavailability_reason <=> 'INQUIRY'",
        min_stay_length="min_stay_length",
        max_stay_length="max_stay_length",
        is_available_for_check_in="is_available_for_check_in",
        is_available_for_check_out="is_available_for_check_out",
    )
