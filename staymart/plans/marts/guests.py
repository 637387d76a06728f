"""Guest dimension and country inference from phone numbers."""

from pyspark.sql import DataFrame

from staymart.functions.numbers import zero_if_null
from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key
from staymart.plans.marts.bookings import DISPLAY_EMAIL
from staymart.plans.staging.leads import CONTACT_COLUMNS

PHONE_COLUMNS = [
    "phone_country_code",
    "local_phone_number",
    "inferred_country",
    "is_valid",
]


def with_phone_country(
    df: DataFrame, calling_codes: DataFrame, phone_col: str = "guest_phone_number"
) -> DataFrame:
    """Split a cleaned phone number on the longest matching calling code and validate the local number.

    ``is_valid`` is whether the local number matches the country's regex. It is false for an unknown code,
    and null if there is no phone number or no usable regex. Codes are grouped by first digit and sorted
    longest first, so the longest-prefix match takes a single join with no fan-out.
    """
    codes = project(
        calling_codes.where("calling_code IS NOT NULL"),
        "*",
        prefix="concat('+', calling_code)",
    )
    countries = project(
        first_per_key(
            codes, ["prefix"], "country_name NULLS LAST, expected_regex NULLS LAST"
        ),
        "prefix",
        _zone="left(prefix, 2)",
        country="country_name",
        # One invalid regex would fail the whole Spark job, so compile each with the same regex engine first.
        pattern="try_reflect('java.util.regex.Pattern', 'compile', expected_regex)",
    )
    zones = aggregate(
        countries,
        ["_zone"],
        _codes="sort_array(collect_list(struct(prefix, country, pattern)), FALSE)",
    )
    matched = project(
        lookup_join(project(df, "*", _zone=f"left({phone_col}, 2)"), zones, ["_zone"]),
        *df.columns,
        _match=f"get(filter(_codes, code -> startswith({phone_col}, code.prefix)), 0)",
    )

    local_number = f"substr({phone_col}, length(_match.prefix) + 1)"
    return project(
        matched,
        *df.columns,
        phone_country_code="substr(_match.prefix, 2)",
        local_phone_number=local_number,
        inferred_country="_match.country",
        is_valid=f"CASE WHEN _match IS NOT NULL THEN {local_number} RLIKE _match.pattern"
        f" WHEN {phone_col} IS NOT NULL THEN FALSE END",
    )


def dim_guests(
    leads: DataFrame,
    orders: DataFrame,
    order_transactions: DataFrame,
    calling_codes: DataFrame,
) -> DataFrame:
    """Build one profile per identified guest with a confirmed booking: phone country, booking history and payments.

    Bookings are counted at the grain of the booking fact: once per order, and once for a lead without orders.
    """
    order_payments = orders.select("order_id", "lead_id").join(
        order_transactions, "order_id", "left"
    )
    lead_totals = aggregate(
        order_payments,
        ["lead_id"],
        orders="count(*)",
        paid="sum(net_transaction_amount)",
    )
    confirmed_leads = extend(
        leads.where("lead_current_status = 'BOOKED'"), guest_email=DISPLAY_EMAIL
    )
    return _build_guest_profiles(
        confirmed_leads.join(lead_totals, "lead_id", "left"), calling_codes
    )


def build_guests_from_bookings(
    bookings: DataFrame, order_transactions: DataFrame, calling_codes: DataFrame
) -> DataFrame:
    """Build ``dim_guests`` from the booking fact, for use when that table is already materialized."""
    payments = project(order_transactions, "order_id", paid="net_transaction_amount")
    confirmed_bookings = project(
        bookings.where("lead_current_status = 'BOOKED'"), "*", orders="1L"
    )
    return _build_guest_profiles(
        lookup_join(confirmed_bookings, payments, ["order_id"]), calling_codes
    )


def _build_guest_profiles(
    confirmed_bookings: DataFrame, calling_codes: DataFrame
) -> DataFrame:
    group_keys = ["guest_id", *CONTACT_COLUMNS]
    metrics = {
        "first_booked_at": "min(booked_at_utc)",
        "last_booked_at": "max(booked_at_utc)",
        "total_bookings": "sum(coalesce(orders, 1))",
        "total_paid_per_stays": zero_if_null("sum(paid)"),
        "profile_created_at": "min(lead_created_at_utc)",
    }
    # Filter on a count because Catalyst would push down a predicate on guest_id and clean every contact twice.
    profiles = aggregate(
        confirmed_bookings, group_keys, ids="count(guest_id)", **metrics
    )
    return with_phone_country(profiles.where("ids > 0"), calling_codes).select(
        *group_keys, *PHONE_COLUMNS, *metrics
    )
