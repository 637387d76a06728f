"""Staging views for properties, their calendars and related feeds. ``run_at`` populates ``updated_at_utc``."""

from datetime import datetime

from pyspark.sql import DataFrame

from staymart.functions.json import Json, parse_json
from staymart.functions.numbers import as_decimal
from staymart.functions.sql import literal
from staymart.functions.text import null_if_empty, surrogate_key
from staymart.functions.times import parse_date
from staymart.operators.frames import project

PAYLOAD = Json.column("payload")


def stg_properties(properties: DataFrame, run_at: datetime) -> DataFrame:
    """Stage properties. ``size_sqm`` is not converted to square metres; its unit is given by ``size_unit_type``."""
    json_cols = [
        "area",
        "address",
        "availability",
        "pricing",
        "booking_dot_com_data",
        "hvmi_data",
    ]
    area, address, availability, pricing, booking_dot_com, hvmi = map(
        Json.column, json_cols
    )
    return project(
        parse_json(properties, *json_cols),
        property_id="uid",
        agency_id="agency_uid",
        internal_property_name="name",
        property_type="property_type",
        listing_type="listing_type",
        room_type="room_type",
        business_type="business_type",
        is_active="is_active",
        size_sqm=area.decimal("size"),
        size_unit_type=area.text("unitType"),
        bedrooms_count="bedrooms",
        beds_count="beds",
        bathrooms_count=as_decimal("bathrooms"),
        number_of_floors="number_of_floors",
        street_address=address.text("address"),
        address_line_2=address.text("address2"),
        city=address.text("city"),
        state=address.text("state"),
        zip_code=address.text("zipCode"),
        country_code=address.text("countryCode"),
        latitude=address.decimal("latitude"),
        longitude=address.decimal("longitude"),
        picture_url="picture_link",
        airbnb_booking_strategy=availability.text("airbnbBookingStrategy"),
        allow_booking_request_out_of_lead_time=availability.flag(
            "allowBookingRequestWhenOutOfLeadTime"
        ),
        base_guests=availability.whole("baseGuests"),
        booking_dot_com_booking_strategy=availability.text(
            "bookingDotComBookingStrategy"
        ),
        pricing_cleaning_fee=pricing.decimal("cleaningFee"),
        pricing_cleaning_fee_tax_rate=pricing.decimal("cleaningFeeTaxRate"),
        pricing_currency=pricing.text("currency"),
        pricing_daily_rate=pricing.decimal("dailyRate"),
        pricing_extra_guest_fee=pricing.decimal("extraGuestFee"),
        pricing_full_payment_timing=pricing.text("fullPaymentTiming"),
        pricing_days_over_which_tax_rate_charge_ignored=pricing.whole(
            "daysOverWhichTaxRateChargeShouldBeIgnored"
        ),
        booking_dot_com_active=booking_dot_com.flag("active"),
        booking_dot_com_active_for_agency=booking_dot_com.flag("activeForAgency"),
        booking_dot_com_cancellation_policy_code=booking_dot_com.text(
            "cancellationPolicyCode"
        ),
        booking_dot_com_contact_employee_uid=booking_dot_com.text("contactEmployeeUid"),
        booking_dot_com_room_name=booking_dot_com.text("roomName"),
        hvmi_active=hvmi.flag("active"),
        hvmi_active_for_agency=hvmi.flag("activeForAgency"),
        updated_at_utc=literal(run_at),
    )


def stg_property_calendar(calendar: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage price and availability per property and night. Any ``passthrough_cols`` come first."""
    return project(
        calendar,
        *passthrough_cols,
        property_calendar_id=surrogate_key("property_uid", "date"),
        property_id="property_uid",
        calendar_date=parse_date("date"),
        price_amount=as_decimal("pricing__value"),
        currency="pricing__currency",
        is_unavailable="availability__unavailable",
        unavailability_reason="availability__unavailability_reason",
        min_stay_length="availability__minimum_stay_length",
        max_stay_length="availability__maximum_stay_length",
        is_available_for_check_in="availability__available_for_check_in",
        is_available_for_check_out="availability__available_for_check_out",
        is_adjusted_by_custom_pricing="adjusted_by_custom_pricing_period",
    )


def stg_property_descriptions(descriptions: DataFrame, run_at: datetime) -> DataFrame:
    """Stage the public name and listing descriptions per property and locale."""
    return project(
        parse_json(descriptions, "payload"),
        property_description_id=surrogate_key("property_uid", "record_key"),
        property_id="property_uid",
        desc_language="record_key",
        public_property_name=PAYLOAD.text("name"),
        summary=PAYLOAD.text("summary"),
        short_summary=null_if_empty(PAYLOAD.text("shortSummary")),
        neighbourhood=PAYLOAD.text("neighbourhood"),
        access=PAYLOAD.text("access"),
        space=PAYLOAD.text("space"),
        notes=PAYLOAD.text("notes"),
        updated_at_utc=literal(run_at),
    )


def stg_property_owners(ownership: DataFrame, run_at: datetime) -> DataFrame:
    """Stage property-owner links and their settings. ``owner_id`` may be null."""
    return project(
        parse_json(ownership, "payload"),
        property_owner_link_id=surrogate_key(PAYLOAD.text("owner.uid"), "property_uid"),
        owner_id=PAYLOAD.text("owner.uid"),
        property_id="property_uid",
        copy_owner_when_booking_confirmed=PAYLOAD.flag("copyOwnerWhenBookingConfirmed"),
        collect_and_remit_taxes=PAYLOAD.flag("collectAndRemitTaxes"),
        owner_notes=PAYLOAD.text("ownerNotes"),
        updated_at_utc=literal(run_at),
    )


def stg_property_amenities(amenities: DataFrame, run_at: datetime) -> DataFrame:
    """Stage amenities, with one row per property and amenity."""
    return project(
        parse_json(amenities, "payload"),
        property_amenity_id="record_key",
        property_id="property_uid",
        amenity=PAYLOAD.text("amenity"),
        category=PAYLOAD.text("category"),
        description=PAYLOAD.text("description"),
        updated_at_utc=literal(run_at),
    )


def stg_property_rules(rules: DataFrame, run_at: datetime) -> DataFrame:
    """Stage one row per house rule, with an applicability flag per channel that is null when unspecified."""
    return project(
        parse_json(rules, "payload"),
        property_rule_id=surrogate_key("property_uid", "record_key"),
        property_id="property_uid",
        rule_name="record_key",
        is_airbnb_applicable=PAYLOAD.flag("channels.AIRBNB"),
        is_booking_dot_com_applicable=PAYLOAD.flag("channels.BOOKINGDOTCOM"),
        is_google_applicable=PAYLOAD.flag("channels.GOOGLE"),
        updated_at_utc=literal(run_at),
    )


def stg_property_fees(fees: DataFrame) -> DataFrame:
    """Stage the catalogue of fees that each property can charge."""
    return project(
        parse_json(fees, "payload"),
        property_fee_id="record_key",
        property_id="property_uid",
        fee_name=PAYLOAD.text("name"),
        fee_type=PAYLOAD.text("type"),
        fee_scope=PAYLOAD.text("scope"),
        amount=PAYLOAD.decimal("amount"),
        amount_type=PAYLOAD.text("amountType"),
        taxation_rate=PAYLOAD.decimal("taxationRate"),
        is_optional=PAYLOAD.flag("optional"),
        has_attestation=PAYLOAD.flag("attestation"),
        long_term_stay_exemption_days=PAYLOAD.whole("longTermStayExemption"),
        platform_fee_type=PAYLOAD.text("platformType"),
        airbnb_fee_type=PAYLOAD.text("airbnbType"),
        booking_dot_com_fee_type=PAYLOAD.text("bookingDotComType"),
        updated_at_utc=PAYLOAD.instant("updatedUtcDateTime"),
    )


def stg_property_photos(photos: DataFrame) -> DataFrame:
    """Stage property photos with the URL for each image size."""
    return project(
        parse_json(photos, "payload"),
        property_photo_id="record_key",
        property_id="property_uid",
        room_id=PAYLOAD.text("pmpRoomUid"),
        airbnb_room_id=PAYLOAD.text("airbnbRoomId"),
        description=null_if_empty(PAYLOAD.text("description")),
        display_order=PAYLOAD.whole("displayOrder"),
        original_image_url=PAYLOAD.text("originalImageUrl"),
        large_image_url=PAYLOAD.text("largeScaleImageUrl"),
        medium_image_url=PAYLOAD.text("mediumScaleImageUrl"),
        large_thumbnail_url=PAYLOAD.text("largeThumbnailScaleImageUrl"),
        medium_thumbnail_url=PAYLOAD.text("mediumThumbnailScaleImageUrl"),
        updated_at_utc=PAYLOAD.instant("updatedUtcDateTime"),
    )


def stg_property_rooms(rooms: DataFrame) -> DataFrame:
    """Stage property rooms. Counts for missing bed types default to 0."""
    bed_counts = {
        f"count_{bed_type}_bed": f"coalesce({PAYLOAD.whole(f'bedCounts.{bed_type}Bed')}, 0)"
        for bed_type in ("single", "double", "queen", "king", "sofa")
    }
    return project(
        parse_json(rooms, "payload"),
        room_id="record_key",
        property_id="property_uid",
        room_type=PAYLOAD.text("roomType"),
        room_number=PAYLOAD.whole("roomNumber"),
        has_private_bathroom=PAYLOAD.flag("hasPrivateBathroom"),
        **bed_counts,
        updated_at_utc=PAYLOAD.instant("updatedUtcDateTime"),
    )
