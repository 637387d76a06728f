"""Staging views for leads (inquiries and bookings) and their guest details."""

from pyspark.sql import DataFrame

from staymart.functions.contacts import clean_email, clean_name, clean_phone, guest_key
from staymart.functions.json import Json, parse_json
from staymart.functions.sql import recode
from staymart.functions.times import parse_date, parse_timestamp
from staymart.operators.frames import extend, move_to_front, project
from staymart.operators.ranking import first_per_key
from staymart.settings import Settings

WEBSITE_SOURCE = "DIRECT_WEBSITE"

CONTACT_COLUMNS = [
    "guest_first_name",
    "guest_last_name",
    "guest_email",
    "guest_phone_number",
]


def typed_leads(leads: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Parse raw leads into typed columns and clean the guest's contact details."""
    guest, assignee, metadata = map(
        Json.column, ["guest_information", "assignee", "metadata"]
    )
    typed = project(
        parse_json(leads, "guest_information", "assignee", "metadata"),
        lead_id="uid",
        property_id="property_uid",
        agency_id="agency_uid",
        external_booking_id="external_booking_id",
        lead_type="type",
        lead_source=recode(
            "source",
            dict.fromkeys(settings.website_sources, WEBSITE_SOURCE),
            default="source",
        ),
        lead_current_status="status",
        guest_first_name=guest.text("firstName"),
        guest_last_name=guest.text("lastName"),
        guest_email=guest.text("email"),
        guest_phone_number=guest.text("phoneNumber"),
        guest_adult_count=guest.whole("adultCount"),
        guest_children_count=guest.whole("childrenCount"),
        guest_infant_count=guest.whole("infantCount"),
        guest_pet_count=guest.whole("petCount"),
        assignee_id=assignee.text("uid"),
        assignee_type=assignee.text("type"),
        lead_extra_notes="extra_notes",
        check_in_date=parse_date("check_in_local_date_time"),
        check_out_date=parse_date("check_out_local_date_time"),
        booked_at_utc=parse_timestamp("booked_utc_date_time"),
        lead_created_at_utc=metadata.instant("createdUtcDateTime"),
        lead_updated_at_utc=metadata.instant("updatedUtcDateTime"),
        promo_code="promo_code",
    )
    return extend(
        typed,
        guest_first_name=clean_name("guest_first_name"),
        guest_last_name=clean_name("guest_last_name"),
        guest_email=clean_email("guest_email", settings.blocked_email_fragments),
        guest_phone_number=clean_phone("guest_phone_number"),
        gave_email="guest_email IS NOT NULL",
    )


def identified_leads(
    leads: DataFrame, threads: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Enrich typed leads with ``thread_id``, ``thread_email`` and ``guest_id``.

    Only the most recently active thread is joined, to keep one row per lead. The thread's email is
    used as a fallback when the guest provided none, but not when they provided an invalid or blocked one.
    """
    latest = first_per_key(
        threads, ["lead_id"], "last_updated_at_utc DESC, thread_id DESC"
    )
    joined = leads.join(
        project(latest, "lead_id", "thread_id", thread_email="extracted_email"),
        "lead_id",
        "left",
    )
    fallback_email = clean_email("thread_email", settings.blocked_email_fragments)
    enriched = extend(
        joined, guest_email=f"IF(gave_email, guest_email, {fallback_email})"
    )
    guest_id = guest_key(
        "guest_email", "guest_phone_number", "guest_first_name", "guest_last_name"
    )
    return extend(enriched, guest_id=guest_id)


def stg_leads(enriched_leads: DataFrame) -> DataFrame:
    """Select the published columns from the output of ``identified_leads``."""
    published = enriched_leads.drop(
        "promo_code", "gave_email", "thread_id", "thread_email"
    )
    return move_to_front(published, "lead_id", "property_id", "guest_id")
