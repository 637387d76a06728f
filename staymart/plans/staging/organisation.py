"""Staging views for agencies, employees, owners, promo codes and channel rate multipliers."""

from pyspark.sql import DataFrame

from staymart.functions.json import Json, parse_json
from staymart.functions.sql import recode
from staymart.functions.text import (
    capitalize_first,
    digits_only,
    full_name,
    join_non_null,
)
from staymart.operators.frames import project

PAYLOAD = Json.column("payload")

# Maps the calling codes known to occur in owner records to country display names.
OWNER_COUNTRIES = {
    1: "USA",
    20: "Egypt",
    33: "France",
    34: "Spain",
    39: "Italy",
    44: "United Kingdom",
    49: "Germany",
    61: "Australia",
    971: "UAE",
}


def stg_agencies(agencies: DataFrame) -> DataFrame:
    """Stage agencies with their contact details and base currency."""
    return project(
        parse_json(agencies, "payload"),
        agency_id="uid",
        agency_name=PAYLOAD.text("name"),
        email=PAYLOAD.text("agencyEmailAddress"),
        phone_number=PAYLOAD.text("phoneNumber"),
        website=PAYLOAD.text("website"),
        base_currency=PAYLOAD.text("currency"),
        address_line_1=PAYLOAD.text("address1"),
        city=PAYLOAD.text("city"),
        state=PAYLOAD.text("state"),
        zip_code=PAYLOAD.text("zipCode"),
        country_code=PAYLOAD.text("countryCode"),
    )


def stg_employees(employees: DataFrame) -> DataFrame:
    """Stage employees with their agency, role and contact details."""
    return project(
        parse_json(employees, "payload"),
        employee_id="uid",
        agency_id=PAYLOAD.text("agencyUid"),
        full_name=full_name(PAYLOAD.text("firstName"), PAYLOAD.text("lastName")),
        email=PAYLOAD.text("email"),
        employee_role=PAYLOAD.text("role"),
        phone_number=PAYLOAD.text("phoneNumber"),
        phone_area_code=PAYLOAD.whole("phoneAreaCode"),
    )


def stg_owners(owners: DataFrame) -> DataFrame:
    """Stage owners with capitalized names, digits-only phone numbers, country (from area code) and permissions."""
    parsed = project(
        parse_json(owners, "payload"),
        "*",
        area_code=PAYLOAD.whole("phoneNumberAreaCode"),
        permissions=PAYLOAD.each("permissionTypes", Json.text),
    )
    return project(
        parsed,
        owner_id="uid",
        first_name=capitalize_first(PAYLOAD.text("firstName")),
        last_name=capitalize_first(PAYLOAD.text("lastName")),
        email=PAYLOAD.text("email"),
        phone_number=digits_only(PAYLOAD.text("phoneNumber")),
        phone_area_code="area_code",
        country=recode("area_code", OWNER_COUNTRIES, default="'Unknown'"),
        is_active=PAYLOAD.flag("isActive"),
        permissions_list=join_non_null("permissions", ", "),
        owner_commission_rate=PAYLOAD.decimal("agencyCommissionRate"),
        external_calendar_url=PAYLOAD.text("externalCalendarUrl"),
        picture_url=PAYLOAD.text("pictureUrl"),
    )


def stg_promo_codes(promo_codes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage promo codes, defaulting a missing property to ``'All'``. Any ``passthrough_cols`` come first."""
    return project(
        parse_json(promo_codes, "payload"),
        *passthrough_cols,
        promo_code_id="uid",
        property_id=f"coalesce({PAYLOAD.text('propertyUid')}, 'All')",
        agency_id=PAYLOAD.text("agencyUid"),
        promo_code=PAYLOAD.text("code"),
        discount_type=PAYLOAD.text("type"),
        discount_value=PAYLOAD.decimal("value"),
        promo_status=PAYLOAD.text("status"),
        is_single_usage=PAYLOAD.flag("singleUsage"),
        valid_from_utc=PAYLOAD.instant("validFromUtcDateTime"),
        valid_to_utc=PAYLOAD.instant("validToUtcDateTime"),
        expired_at_utc=PAYLOAD.instant("expirationUtcDateTime"),
    )


def stg_rate_multipliers(multipliers: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage the per-channel rate multipliers shared by all properties. Any ``passthrough_cols`` come first."""
    return project(
        parse_json(multipliers, "payload"),
        *passthrough_cols,
        multiplier_id="'global_rates'",
        airbnb_rate_multiplier=PAYLOAD.decimal("AIRBNB.value"),
        google_rate_multiplier=PAYLOAD.decimal("GOOGLE.value"),
        booking_dot_com_rate_multiplier=PAYLOAD.decimal("BOOKING_COM.value"),
    )
