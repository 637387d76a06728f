"""Test the smaller models and history tables against hand-computed values, with nulls, duplicates and malformed JSON.

All people, addresses and reviews are fictional, and the JSON is intentionally truncated.
"""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from staymart.queries import analyses, histories, marts, quality, staging
from tests.support import at, multiset, make_raw_row, collect_multiset, write_tables

OLD = "2025-11-01"
MID = "2025-12-15"
NEW = "2026-01-15"
TRUNCATED_JSON = '{"name": "cut sho'


def record(feed, key, payload, loaded_at=NEW, home="p1"):
    return make_raw_row(
        loaded_at, feed=feed, property_uid=home, record_key=key, payload=payload
    )


def listed(feed, uid, payload, loaded_at=NEW):
    return make_raw_row(loaded_at, feed=feed, uid=uid, payload=payload)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base_property = {
        "uid": "p1",
        "agency_uid": "a1",
        "is_active": True,
        "bathrooms": 1.5,
        "pricing": {"dailyRate": "80.5"},
    }
    base_property |= {
        "address": {"zipCode": 75001, "city": {"name": "no text"}},
        "availability": {"baseGuests": 2.5},
    }
    properties = [
        make_raw_row(OLD, name="Draft", **base_property),
        make_raw_row(MID, name="Draft", **base_property),
        make_raw_row(NEW, name="Loft", **base_property),
        make_raw_row(
            NEW,
            uid="p2",
            agency_uid="a2",
            is_active=False,
            bathrooms=float("nan"),
            pricing=TRUNCATED_JSON,
        ),
    ]
    check_in = {
        "primaryCheckInMethod": {"type": "LOCKBOX"},
        "alternativeCheckInMethod": None,
    }
    fee = {
        "name": "Pet",
        "amount": "12.5",
        "optional": "true",
        "longTermStayExemption": 28,
        "updatedUtcDateTime": MID,
    }
    property_records = [
        record("amenities", "x1", {"amenity": "HAS_POOL"}, OLD),
        record("amenities", "x1", {"amenity": "HAS_PAID_WIFI", "category": "Tech"}),
        record("amenities", "x2", TRUNCATED_JSON),
        record("amenities", "x3", {"amenity": "HAS_POOL"}, home="unknown"),
        record("channel_links", "AIRBNB", {"url": "https://listings.example/old"}, OLD),
        record("channel_links", "AIRBNB", {"url": ""}),
        record("channel_links", "VRBO", {"url": " "}),
        record(
            "channel_settings",
            None,
            {"hotelId": 17, "cancellationPolicyCode": 1, **check_in},
        ),
        record("channel_settings", None, TRUNCATED_JSON, home="p2"),
        record("fees", "f1", fee | {"amount": 10, "updatedUtcDateTime": OLD}, OLD),
        record("fees", "f1", fee | {"amount": 11}, MID),
        record("fees", "f1", fee),
        record(
            "fees",
            "f2",
            {"amount": "free", "optional": 1, "updatedUtcDateTime": "2026"},
        ),
    ]
    promo = {"code": "SUN", "status": "ACTIVE", "value": 10}
    agency_records = [
        listed("agencies", "a1", {"name": "First"}, OLD),
        listed("agencies", "a1", {"name": "Renamed", "zipCode": 1000}),
        listed("agencies", "a2", {"name": "Without active homes"}),
        listed(
            "employees",
            "e1",
            {"firstName": "Ana", "lastName": " Nobody", "phoneAreaCode": "33"},
        ),
        listed("employees", "e2", {"lastName": "Once whole"}, OLD),
        listed("employees", "e2", TRUNCATED_JSON),
        listed("promo_codes", "c", promo, OLD),
        listed("promo_codes", "c", promo | {"code": "REWORDED", "value": "10.0"}, MID),
        listed("promo_codes", "c", promo | {"code": "REWORDED", "status": None}),
        listed("rate_multipliers", "r", {"AIRBNB": {"value": 1.1}}, OLD),
        listed("rate_multipliers", "r", {"AIRBNB": {"value": 9}}, MID),
        listed("rate_multipliers", "r", {"AIRBNB": {"value": "1.10"}}, MID),
        listed("rate_multipliers", "r", TRUNCATED_JSON),
    ]
    categories = [
        {"category": "VALUE", "rate": 3, "comment": "dear"},
        {"category": "VALUE", "rate": "4"},
        {"category": None, "rate": 2, "comment": "slow"},
        {"category": "COMMUNICATION", "rate": 5},
    ]
    review_fields = {
        "creation_date": "2025-12-31T23:30:00-01:00",
        "public_review": "Très 👍",
    }
    reviews = [
        make_raw_row(OLD, uid="r1", property_uid="p1", rating=5),
        make_raw_row(
            NEW,
            uid="r1",
            property_uid="p1",
            rating=3,
            rating_categories=categories,
            **review_fields,
        ),
        make_raw_row(
            NEW,
            uid="r2",
            property_uid="p1",
            rating_categories=TRUNCATED_JSON,
            creation_date="last week",
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("staged"),
        raw_properties=properties + properties[-1:],
        raw_property_records=property_records,
        raw_agency_records=agency_records,
        raw_property_reviews=reviews,
    )


EXPECTED = {
    staging.stg_agencies: (
        "agency_id agency_name zip_code",
        [("a1", "Renamed", "1000"), ("a2", "Without active homes", None)],
    ),
    marts.dim_agencies: ("agency_name total_active_properties", [("Renamed", 1)]),
    marts.dim_employees: (
        "employee_id full_name phone_area_code",
        [("e1", "Ana  Nobody", 33), ("e2", " ", None)],
    ),
    staging.stg_properties: (
        "internal_property_name bathrooms_count pricing_daily_rate zip_code city base_guests",
        [("Loft", Decimal("1.5"), Decimal("80.5"), "75001", None, None), (None,) * 6],
    ),
    staging.stg_property_amenities: (
        "property_amenity_id amenity category",
        [("x1", "HAS_PAID_WIFI", "Tech"), ("x2", None, None), ("x3", "HAS_POOL", None)],
    ),
    marts.dim_property_amenities: (
        "property_id has_wifi has_pool",
        [("p1", True, False), ("p2", False, False)],
    ),
    staging.stg_channel_links: (
        "channel_link_id channel_property_url",
        [(md5(b"p1-AIRBNB").hexdigest(), None), (md5(b"p1-VRBO").hexdigest(), " ")],
    ),
    staging.stg_channel_settings: (
        "booking_dot_com_hotel_id cancellation_policy_code primary_check_in_method_type alternative_check_in_how",
        [("17", "1", "LOCKBOX", None), (None,) * 4],
    ),
    staging.stg_property_fees: (
        "fee_name amount is_optional long_term_stay_exemption_days updated_at_utc",
        [("Pet", Decimal("12.5"), True, 28, at(MID)), (None,) * 5],
    ),
    staging.stg_airbnb_reviews: (
        "overall_rating rating_value rating_communication rating_location review_comments",
        [(3, 4, 2, None, "dear\nslow"), (None,) * 5],
    ),
    marts.dim_airbnb_reviews: (
        "review_date review_month_year is_perfect_review is_negative_review review_length_chars",
        [
            (date(2026, 1, 1), "January 2026", False, True, 6),
            (None, None, False, False, None),
        ],
    ),
    histories.properties_history: (
        "property_id internal_property_name valid_from valid_to",
        [
            ("p1", "Draft", at("2025-12-01"), at("2026-02-01")),
            ("p1", "Loft", at("2026-02-01"), None),
            ("p2", None, at("2026-02-01"), None),
        ],
    ),
    histories.promo_codes_history: (
        "promo_code promo_status valid_from valid_to",
        [("SUN", "ACTIVE", at(OLD), at(NEW)), ("REWORDED", None, at(NEW), None)],
    ),
    histories.property_catalogue_history: (
        "record_key loaded_at valid_from valid_to",
        [("f1", at(OLD), at(OLD), at(MID)), ("f1", at(MID), at(MID), None)],
    ),
    histories.rate_multipliers_history: (
        "airbnb_rate_multiplier valid_from valid_to",
        [(Decimal("1.1"), at(OLD), at(NEW)), (None, at(NEW), None)],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_values(spark, folder, query):
    columns, expected_rows = EXPECTED[query]
    assert collect_multiset(query(spark, folder), *columns.split()) == multiset(
        *expected_rows
    )


def test_table_row_counts_reports_total_rows_and_distinct_keys(spark, folder):
    counts = quality.table_row_counts(spark, folder).where(
        "source_name IN ('raw_properties', 'fees', 'raw_leads')"
    )
    assert collect_multiset(counts) == multiset(
        ("raw_properties", 5, 2), ("fees", 4, 2), ("raw_leads", 0, 0)
    )


def test_scorecard_groups_responses_by_assignee_and_unmatched_under_null(
    spark, tmp_path
):
    def make_message_pair(thread_uid, lead_uid, asked_at, answered_at):
        common_fields = {"thread_uid": thread_uid, "lead_uid": lead_uid}
        return [
            make_raw_row(
                OLD,
                uid=f"{thread_uid}{sent_at}",
                sender_type=sender,
                created_utc_date_time=sent_at,
                **common_fields,
            )
            for sender, sent_at in (("GUEST", asked_at), ("AGENCY", answered_at))
        ]

    messages = [
        *make_message_pair("t1", "l1", "2025-10-01T10:00:00", "2025-10-01T10:10:00"),
        *make_message_pair("t1", "l1", "2025-10-01T10:00:00", "2025-10-01T10:10:00"),
        *make_message_pair("t1", "l1", "2025-10-02T10:00:00", "2025-10-02T10:20:00"),
        *make_message_pair("t2", "l1", "2025-10-03T10:00:00", "2025-10-03T11:00:00"),
        *make_message_pair("t2", "l1", "2025-10-31T23:58:00", "2025-11-01T00:03:00"),
        *make_message_pair("t3", "l2", "2025-10-05T10:00:00", "2025-10-05T10:01:00"),
        *make_message_pair("t4", "l3", "2025-10-05T10:00:00", "2025-10-05T10:02:00"),
        *make_message_pair("t5", None, "2025-10-05T10:00:00", "2025-10-05T10:09:00"),
        *make_message_pair("t6", "l1", "yesterday", "2025-10-06T10:00:00"),
    ]
    leads = [
        make_raw_row(OLD, uid="l1", assignee={"uid": "left"}),
        make_raw_row(NEW, uid="l1", assignee={"uid": "e1"}),
        make_raw_row(NEW, uid="l2", assignee={"uid": "left"}),
        make_raw_row(NEW, uid="l3", assignee=TRUNCATED_JSON),
    ]
    employees = [listed("employees", "e1", {"firstName": "Ana", "lastName": "Nobody"})]
    data_dir = write_tables(
        tmp_path, raw_messages=messages, raw_leads=leads, raw_agency_records=employees
    )
    metric_columns = (
        "response_count",
        "thread_count",
        "avg_minutes",
        "median_minutes",
        "p90_minutes",
    )
    assert collect_multiset(
        analyses.staff_response_scorecard(spark, data_dir),
        "employee_id",
        "month_start",
        *metric_columns,
    ) == multiset(
        ("e1", date(2025, 10, 1), 3, 2, 30.0, 20, 60),
        ("e1", date(2025, 11, 1), 1, 1, 5.0, 5, 5),
        (None, date(2025, 10, 1), 3, 3, 4.0, 2, 9),
    )
