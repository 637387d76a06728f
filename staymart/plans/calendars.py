"""Calendar analyses: vacancy gaps and reconciliation against bookings."""

from pyspark.sql import DataFrame

from staymart.functions.numbers import as_decimal
from staymart.operators.frames import aggregate, project
from staymart.operators.intervals import split_ranges_by_month
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key


def deduplicate_nights(pricing: DataFrame) -> DataFrame:
    """Keep one row per property and night: the one with the smallest raw ``date`` string, which ``pricing`` must include."""
    return first_per_key(
        pricing.where("calendar_date IS NOT NULL"),
        ["property_id", "calendar_date"],
        "date",
    )


def vacancy_gaps(pricing: DataFrame) -> DataFrame:
    """Return each run of consecutive vacant nights, its listed value, and whether minimum stays make it unsellable.

    A gap between two unavailable nights is unsellable if none of its nights allows a stay short enough to end
    within the gap. Each window partition holds one row per day of a property.
    """
    nights = deduplicate_nights(pricing)
    window = "OVER (PARTITION BY property_id ORDER BY calendar_date)"
    unavailable_date = "IF(NOT is_available, calendar_date, NULL)"
    annotated_nights = project(
        nights,
        "*",
        # Gaps and islands: the date minus the running count of vacant nights is constant only within a run.
        gap=f"unix_date(calendar_date) - count_if(is_available) {window}",
        follows_taken=f"datediff(calendar_date, lag({unavailable_date}) {window}) <=> 1",
        precedes_taken=f"datediff(lead({unavailable_date}) {window}, calendar_date) <=> 1",
        earliest_check_out="unix_date(calendar_date) + double(coalesce(min_stay_length, 0))",
    )
    gaps = aggregate(
        annotated_nights.where("is_available"),
        ["property_id", "gap"],
        first_night="min(calendar_date)",
        last_night="max(calendar_date)",
        nights="count(*)",
        listed_amount=as_decimal("sum(price_amount)"),
        is_enclosed="bool_or(follows_taken) AND bool_or(precedes_taken)",
        earliest_check_out="min(earliest_check_out)",
    )
    is_unsellable = "is_enclosed AND earliest_check_out > unix_date(last_night) + 1"
    return project(
        gaps, "* EXCEPT (gap, earliest_check_out)", is_unsellable=is_unsellable
    )


def calendar_booking_audit(pricing: DataFrame, stays: DataFrame) -> DataFrame:
    """Return calendar nights that are sold but available, sold but not marked booked, or marked booked without a stay.

    Stays with the same dates are pre-aggregated, then exploded into nights only for months that the calendar covers.
    """
    calendar = pricing.where("calendar_date IS NOT NULL")
    aggregations = {"stay_count": "count(*)", "lead_id": "min(lead_id)"}
    grouped_stays = aggregate(
        stays, ["property_id", "check_in_date", "check_out_date"], **aggregations
    )
    monthly_stays = split_ranges_by_month(
        grouped_stays,
        "property_id",
        "check_in_date",
        "check_out_date",
        calendar,
        "calendar_date",
    )
    nights = project(
        monthly_stays.where("month IS NOT NULL"),
        "*",
        calendar_date="explode(sequence(first_day, last_day))",
    )
    occupied_nights = aggregate(
        nights,
        ["property_id", "calendar_date"],
        **aggregations | {"stay_count": "sum(stay_count)"},
    )
    audited = project(
        lookup_join(calendar, occupied_nights, ["property_id", "calendar_date"]),
        "property_calendar_id",
        "property_id",
        "calendar_date",
        "is_available",
        "unavailability_reason",
        stay_count="coalesce(stay_count, 0)",
        lead_id="lead_id",
        issue="""CASE
            WHEN stay_count IS NULL THEN IF(is_booked, 'booked_without_stay', NULL)
            WHEN is_available THEN 'sold_but_available'
            WHEN NOT is_booked THEN 'sold_but_not_marked' END""",
    )
    return audited.where("issue IS NOT NULL")
