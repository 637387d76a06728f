"""Tests for reports, analyses and data quality checks, covering orphans, ties and nulls. All people are fictional."""

from datetime import date
from decimal import Decimal

import pytest

from staymart.operators.frames import constant_table
from staymart.operators.intervals import split_ranges_by_month
from staymart.queries import analyses, landing, loads, marts, quality, reports, staging
from tests.support import (
    at,
    multiset,
    make_raw_row,
    collect_dicts,
    make_api_page,
    collect_multiset,
    write_tables,
)

LOADED_AT = "2026-02-02"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def collect_ordered(df, *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns or row) for row in collect_dicts(df)
    ]


def march_date(day: int) -> date:
    return date(2026, 3, day)


def stay(uid, start=1, end=3, loaded_at="2026-01-01", **columns) -> dict:
    dates = {
        "check_in_local_date_time": str(march_date(start)),
        "check_out_local_date_time": str(march_date(end)),
    }
    return make_raw_row(
        loaded_at,
        uid=uid,
        **{"status": "BOOKED", "property_uid": "p"} | dates | columns
    )


def order(uid, lead, rent=None, **columns) -> dict:
    return make_raw_row(
        uid=uid, lead_uid=lead, rent={"grossPrice": rent, "netPrice": rent}, **columns
    )


def make_payment(
    uid, order_uid, amount, transaction_type="SALE", status="SUCCESS"
) -> dict:
    return make_raw_row(
        uid=uid,
        order_uid=order_uid,
        amount=amount,
        type=transaction_type,
        status=status,
    )


def make_calendar_entry(
    day, price=None, reason=None, minimum=None, home="p", loaded_at="2026-01-01"
) -> dict:
    """Build a raw calendar row, marked unavailable only if a reason is given."""
    return make_raw_row(
        loaded_at,
        property_uid=home,
        date=day if isinstance(day, str) else str(march_date(day)),
        pricing__value=price,
        availability__unavailable=reason is not None,
        availability__unavailability_reason=reason,
        availability__minimum_stay_length=minimum,
    )


def record(feed, home, key=None, **payload) -> dict:
    return make_raw_row(feed=feed, property_uid=home, record_key=key, payload=payload)


def listed(feed, uid, **payload) -> dict:
    return make_raw_row(feed=feed, uid=uid, payload=payload)


def make_message(uid, lead, thread="t", sent=None, text=None) -> dict:
    return make_raw_row(
        uid=uid,
        lead_uid=lead,
        thread_uid=thread,
        created_utc_date_time=sent,
        content={"text": text},
    )


def test_recent_bookings_and_revenue_by_day(run):
    updates = [
        ("o1", "b", 10, "2026-01-05"),
        ("o2", "a", 20, "2026-01-05"),
        ("o3", "a", 5, "2026-01-04"),
    ]
    orders = [
        order(*row, updated_utc_date_time=day)
        for *row, day in [*updates, ("o4", "unknown", 9, "2026-01-09")]
    ]
    tables = {"raw_leads": list(map(stay, "abc")), "raw_orders": orders}
    recent_bookings = collect_ordered(
        run(reports.recent_bookings, **tables), "rank_no", "lead_id", "order_id"
    )
    assert recent_bookings == [
        (1, "a", "o2"),
        (2, "b", "o1"),
        (3, "a", "o3"),
        (4, "c", None),
    ]
    expected_revenue = [
        (date(2026, 1, 5), 2, 30),
        (date(2026, 1, 4), 1, 5),
        (None, 1, 0),
    ]
    assert collect_ordered(run(reports.revenue_by_day, **tables)) == expected_revenue


def test_payments_by_currency(run):
    payments = [
        ("t1", "o", 100),
        ("t2", "o", 30, "REFUND"),
        ("t3", "o", 7, "SALE", "FAILED"),
        ("t4", "unknown", 5),
    ]
    orders = [order("o", "a", currency="EUR"), order("unpaid", "a", currency="USD")]
    report = run(
        reports.payments_by_currency,
        raw_orders=orders,
        raw_transactions=[make_payment(*row) for row in payments],
    )
    assert collect_multiset(report) == multiset(("EUR", 1, 70), (None, 1, 5))


def test_top_properties_break_ties_by_id_and_skip_nulls(run):
    property_values = [("b", 4), ("a", 3), ("a", 5), ("a", None), ("c", 5), ("d", None)]
    calendar = [
        make_calendar_entry(day, price, home=property_id)
        for day, (property_id, price) in enumerate(property_values, 1)
    ]
    reviews = [
        make_raw_row(uid=str(i), property_uid=property_id, rating=rating)
        for i, (property_id, rating) in enumerate(property_values)
    ]
    expected = [(1, "c", 5, 1), (2, "a", 4, 2), (3, "b", 4, 1)]
    assert (
        collect_ordered(
            run(reports.top_priced_properties, raw_property_calendar=calendar)
        )
        == expected
    )
    assert (
        collect_ordered(run(reports.top_rated_properties, raw_property_reviews=reviews))
        == expected
    )


def test_properties_with_and_without_feed_records(run):
    tables = {
        "raw_properties": [
            make_raw_row(uid="p", airbnb_data={"airbnbId": "1", "active": True}),
            make_raw_row(uid="bare"),
        ],
        "raw_property_reviews": [
            make_raw_row(uid=str(rating), property_uid="p", rating=rating)
            for rating in (4, 5)
        ],
        "raw_agency_records": [
            listed(
                "owners",
                "w",
                firstName="ann",
                lastName="LEE",
                agencyCommissionRate=12.5,
            )
        ],
        "raw_property_records": [
            record("descriptions", "p", "en_US", name="Hut"),
            record("descriptions", "p", "de_DE", name="Hütte"),
            record("ownership", "p", owner={"uid": "w"}),
            record("channel_status", "p", status="LIVE"),
            record("channel_status", "unknown", status="LIVE"),
        ],
    }
    assert collect_multiset(run(reports.listed_properties, **tables)) == multiset(
        ("p", "Hut", "LIVE")
    )
    columns = (
        "property_id",
        "is_active_on_airbnb",
        "airbnb_average_review_score",
        "owner_id",
        "agency_commission_rate",
    )
    assert collect_multiset(run(marts.dim_properties, **tables), *columns) == multiset(
        ("p", True, 4.5, "w", "12.5%"), ("bare", False, None, None, None)
    )


def test_message_reports_deduplicate_redelivered_messages(run):
    messages = [
        make_message("m1", "b", sent="2026-01-02", text="first"),
        make_message("m1", "b", sent="2026-01-02", text="edit"),
    ]
    messages += [
        make_message("m2", "c", "u", "2026-01-02"),
        make_message("m3", "c", "u"),
        make_message("m4", "a", "v", "2026-01-03"),
    ]
    assert collect_ordered(run(reports.messages_per_lead, raw_messages=messages)) == [
        ("c", 2),
        ("a", 1),
        ("b", 1),
    ]
    recent_messages = collect_ordered(
        run(reports.recent_messages, raw_messages=messages),
        "message_id",
        "message_text",
    )
    assert recent_messages == [("m4", None), ("m1", "edit"), ("m2", None), ("m3", None)]

    statuses = [("t", "UNREAD"), ("u", "UNREAD"), ("u", "READ")]
    threads = [
        {"uid": uid, "participantsReadStatuses": [{"status": status}]}
        for uid, status in statuses
    ]
    unread_threads = run(
        reports.unread_threads,
        raw_messages=messages,
        api_pages=[make_api_page(LOADED_AT, "threads", {"threads": threads})],
    )
    assert collect_multiset(unread_threads) == multiset(("t", "b", 1))


def test_promo_code_usage_counts_orders_for_known_codes(run):
    codes_by_lead = {"a": "SUN", "b": "SEA", "c": "sun", "d": "SEA"}
    report = run(
        reports.promo_code_usage,
        raw_leads=[stay(uid, promo_code=code) for uid, code in codes_by_lead.items()],
        raw_orders=[order(str(i), lead) for i, lead in enumerate("aabc")],
        raw_agency_records=[
            listed("promo_codes", str(i), code=code)
            for i, code in enumerate(["SUN", "SUN", "SEA"])
        ],
    )
    assert collect_ordered(report) == [(1, "SUN", 2), (2, "SEA", 1)]


def test_catalogue_dimensions_are_sorted(run):
    positions = [
        ("q", "a", 1),
        ("p", "b", 10),
        ("p", "d", 2),
        ("p", "c", 2),
        ("p", "e", None),
    ]
    records = [
        record(feed, property_id, uid, displayOrder=position, roomNumber=position)
        for feed in ("photos", "rooms")
        for property_id, uid, position in positions
    ]
    for query, key in (
        (marts.dim_property_photos, "property_photo_id"),
        (marts.dim_property_rooms, "room_id"),
    ):
        assert collect_ordered(run(query, raw_property_records=records), key) == [
            *zip("ecdba")
        ]
    promos = [
        listed("promo_codes", uid, status=status)
        for uid, status in zip("abcd", ["OFF", "ON", None, "OFF"])
    ]
    assert collect_ordered(
        run(marts.dim_promo_codes, raw_agency_records=promos), "promo_code_id"
    ) == [*zip("cadb")]


def test_numbers_in_json_arrays_preserve_formatting(run):
    fees = '{"otherFees": [{"name": 1.50, "grossAmount": 3}, {"name": 1.5, "grossAmount": 4}]}'
    fee_lines = run(staging.order_fee_lines, raw_orders=[order("o", "a", fees=fees)])
    assert collect_multiset(fee_lines, "fee_name", "amount") == multiset(
        (None, None), ("1.50", 3), ("1.5", 4)
    )
    owners = run(
        staging.stg_owners,
        raw_agency_records=[
            listed("owners", "w", permissionTypes=[10.0, "#1:", {}, 7])
        ],
    )
    assert collect_multiset(owners, "permissions_list") == multiset(("10.0, #1:, 7",))


def test_owner_statements_include_only_confirmed_stays_at_known_properties(run):
    leads = [
        stay("a"),
        stay("b", status="CANCELLED"),
        stay("c", property_uid="unknown"),
    ]
    leads.append(stay("d", check_in_local_date_time="soon"))
    report = run(
        analyses.owner_monthly_statements,
        raw_leads=leads,
        raw_orders=[
            order(str(i), lead, 50.025, currency="EUR")
            for i, lead in enumerate("aabcd")
        ],
        raw_properties=[make_raw_row(uid="p")],
        raw_property_records=[
            record("ownership", property_id, owner={"uid": "w"})
            for property_id in ("p", "unknown")
        ],
        raw_agency_records=[listed("owners", "w", agencyCommissionRate=10)],
    )
    assert collect_multiset(report) == multiset(
        ("w", march_date(1), "EUR", 2, 1, *map(Decimal, ["100.05", "10.01", "90.04"]))
    )


def test_reconciliation_splits_discrepancy_into_stale_fees_and_residual(run):
    fees = {"otherFees": [{"name": "Pet", "grossAmount": 10}] * 2}
    report = run(
        analyses.order_reconciliation,
        raw_orders=[
            order("o", "a", 100, fees=fees, total_amount=123),
            order("unpaid", "a", 5),
            order("free", "a"),
        ],
        raw_transactions=[make_payment("t1", "o", 110), make_payment("t2", "free", 1)],
    )
    assert collect_multiset(report.drop("currency")) == multiset(
        ("o", 123, 110, 10, 3, 110, 0, "settled"),
        ("unpaid", None, 5, 0, None, 0, 5, "underpaid"),
        ("free", None, 0, 0, None, 1, -1, "overpaid"),
    )


def test_price_at_booking_uses_calendar_as_of_booking_time(run):
    booking_fields = {"booked_utc_date_time": "2026-01-10"}
    leads = [
        stay("a", **booking_fields),
        stay("endless", check_out_local_date_time="9999-12-31", **booking_fields),
        stay("undated"),
    ]
    leads.append(stay("elsewhere", property_uid="q", **booking_fields))
    calendar = [
        make_calendar_entry(1, 10),
        make_calendar_entry(1, 99, loaded_at="2026-01-11"),
        make_calendar_entry(2, 20),
        make_calendar_entry(3, 40),
    ]
    calendar += [
        make_calendar_entry("2026-03-02T00:00:00", 500),
        make_calendar_entry("2027-01-01", 80),
    ]
    orders = [order("o", "a", 33)]
    report = run(
        analyses.price_at_booking,
        raw_leads=leads,
        raw_orders=orders,
        raw_property_calendar=calendar,
    )
    assert collect_multiset(report.drop("property_id")) == multiset(
        ("a", 2, 2, 30, 33, 3),
        ("endless", (date.max - march_date(1)).days, 4, 150, 0, None),
        ("elsewhere", 2, 0, None, 0, None),
    )


def test_open_ended_stay_is_split_only_into_months_in_calendar(spark):
    stays = constant_table(
        spark,
        "home INT, s DATE, e DATE",
        [{"home": 1, "s": march_date(30), "e": date.max}],
    )
    calendar = constant_table(
        spark,
        "home INT, d DATE",
        [{"home": 1, "d": date(2026, month, 9)} for month in (2, 3, 3, 6)],
    )
    monthly_ranges = split_ranges_by_month(stays, "home", "s", "e", calendar, "d")
    assert collect_multiset(monthly_ranges, "first_day", "last_day") == multiset(
        (march_date(30), march_date(31)), (date(2026, 6, 1), date(2026, 6, 30))
    )


def test_monthly_performance_prorates_rent_across_months(run):
    report = run(
        analyses.property_monthly_performance,
        raw_leads=[
            stay("a", 30, check_out_local_date_time="2026-04-02"),
            stay("b", status="NEW"),
            stay("c", 3, 1),
        ],
        raw_orders=[order("o", "a", 90)],
        raw_property_calendar=[
            make_calendar_entry(1),
            make_calendar_entry(2, reason="BLOCK"),
            make_calendar_entry(30, reason="BOOKING"),
            make_calendar_entry("never"),
        ],
    )
    assert collect_multiset(report.drop("property_id")) == multiset(
        (march_date(1), 3, 1, 1, 2, 60, 0.5, 30, 30),
        (date(2026, 4, 1), 0, 0, 0, 1, 30, None, None, 30),
    )


def test_lead_funnel_counts_bookings_that_were_later_cancelled(run):
    leads = [
        stay("a", agency_uid="x"),
        stay("a", agency_uid="x", status="CANCELLED"),
        stay("b", status="NEW"),
    ]
    funnel = (
        run(analyses.lead_funnel, raw_leads=leads)
        .where("depth < 2")
        .drop("lead_source", "created_month")
    )
    assert collect_multiset(funnel) == multiset(
        (0, None, 2, 1, 0, 1, 0.5), (1, "x", 1, 1, 0, 1, 1), (1, None, 1, 0, 0, 0, 0)
    )


def test_gap_is_unsellable_if_enclosed_and_every_minimum_stay_exceeds_it(run):
    min_stay_by_day = {2: 3, 3: 2, 5: 3, 6: 1, 8: None, 10: 9, 12: 9}
    calendar = [
        make_calendar_entry(day, 10, minimum=min_stay)
        for day, min_stay in min_stay_by_day.items()
    ]
    calendar += [
        make_calendar_entry(day, reason="BOOKING")
        for day in (1, 4, 7, 9, "2026-03-02T00:00:00")
    ]
    assert collect_multiset(
        run(analyses.vacancy_gaps, raw_property_calendar=calendar * 2).drop(
            "property_id"
        )
    ) == multiset(
        (march_date(2), march_date(3), 2, 20, True, True),
        (march_date(5), march_date(6), 2, 20, True, False),
        (march_date(8), march_date(8), 1, 10, True, False),
        (march_date(10), march_date(10), 1, 10, False, False),
        (march_date(12), march_date(12), 1, 10, False, False),
    )


def test_calendar_booking_audit_detects_each_mismatch_type(run):
    reasons = [None, "BLOCK", "BOOKING", "BOOKING", None]
    report = run(
        analyses.calendar_booking_audit,
        raw_leads=[
            stay("b", 1, 4),
            stay("c", 1, 4),
            stay("a", 2, 3),
            stay("d", 5, 6, status="NEW"),
        ],
        raw_property_calendar=[
            make_calendar_entry(day, reason=reason)
            for day, reason in enumerate(reasons, 1)
        ],
    )
    assert collect_multiset(
        report, "calendar_date", "stay_count", "lead_id", "issue"
    ) == multiset(
        (march_date(1), 2, "b", "sold_but_available"),
        (march_date(2), 3, "a", "sold_but_not_marked"),
        (march_date(4), 0, None, "booked_without_stay"),
    )


def test_booking_pace_uses_latest_lead_version_per_day(run):
    leads = [
        stay("a", 1, 3, "2026-01-01"),
        stay("a", 1, 3, "2026-01-02"),
        stay("a", 1, 6, "2026-01-07"),
    ]
    leads += [
        stay("undone", 1, 9, "2026-01-03 08:00"),
        stay("undone", 1, 9, "2026-01-03 09:00", status="CANCELLED"),
    ]
    leads += [
        stay("a", 1, 6, "2026-01-08", status="CANCELLED"),
        stay("b", 2, 7, "2026-01-08"),
        stay("backwards", 3, 1),
    ]
    assert collect_multiset(
        run(analyses.booking_pace, raw_leads=leads).drop("agency_id", "arrival_month")
    ) == multiset(
        (date(2026, 1, 1), 1, 2, 1, 0, 2),
        (date(2026, 1, 7), 1, 5, 0, 0, 5),
        (date(2026, 1, 8), 1, 5, 1, 1, 3),
    )


def test_reviews_are_loaded_only_for_known_properties_due_for_sync(run):
    property_ids = ("p", "synced", "unknown")
    pages = [
        make_api_page(
            LOADED_AT,
            "reviews",
            {"reviews": [{"uid": property_id, "rating": 4}]},
            property_id,
        )
        for property_id in property_ids
    ]
    report = run(
        loads.reviews_load,
        api_pages=[
            *pages,
            make_api_page(
                LOADED_AT, "scores", {"reviewScore": {"score": "8.5"}}, "synced"
            ),
        ],
        raw_properties=[make_raw_row(uid="p"), make_raw_row(uid="synced")],
        raw_property_reviews=[
            make_raw_row(uid=uid, property_uid="p", rating=1) for uid in ("p", "old")
        ],
        sync_state=[
            {
                "feed": "reviews",
                "state_key": "synced",
                "last_synced": at(LOADED_AT).date(),
            }
        ],
    )
    expected = multiset(
        ("reviews", "p", 4), ("reviews", "old", 1), ("scores", "synced", 8.5)
    )
    assert collect_multiset(report, "feed", "uid", "score") == expected


def test_load_deltas_and_enrichment_count_each_lead_once(run):
    incoming_leads = [
        {"uid": uid, "assignee": {}, "metadata": {"updatedUtcDateTime": LOADED_AT}}
        for uid in "abb"
    ]
    tables = {
        "raw_leads": [stay("a"), stay("a"), stay("c")],
        "sync_state": [
            {"feed": "enriched_leads", "state_key": uid} for uid in ("c", "gone")
        ],
        "api_pages": [
            make_api_page(LOADED_AT, "leads", {"leads": incoming_leads}),
            make_api_page(LOADED_AT, "lead_detail", {"uid": "b"}, "b"),
        ],
    }
    assert collect_multiset(
        run(landing.load_delta_report, **tables).drop("loaded_at")
    ) == multiset(
        ("raw_leads", 3, 2, 3, 1, 2),
        ("raw_orders", 0, 0, 0, 0, 0),
        ("raw_transactions", 0, 0, 0, 0, 0),
    )
    assert collect_multiset(run(landing.enrichment_coverage, **tables)) == multiset(
        (3, 2, 1, 3, 1)
    )


def test_quality_checks_report_failing_keys(run):
    tables = {
        "raw_leads": [stay("a"), stay("b", agency_uid="x")],
        "raw_orders": [order("o1", "a"), order("o2", "a"), order("o3", "b")],
        "raw_messages": [make_message("m", "a", sent="2026-01-01")] * 3,
        "raw_properties": [
            make_raw_row(uid="p", agency_uid="x", name="Hut", property_type="HUT")
        ],
        "raw_property_calendar": [
            make_calendar_entry(1),
            make_calendar_entry(1, home="unknown"),
            make_calendar_entry(2, home="unknown"),
        ],
        "raw_agency_records": [listed("employees", "e", agencyUid=None)],
    }
    assert collect_multiset(run(quality.check_unique, **tables)) == multiset(
        ("fct_bookings", "a", 2), ("raw_messages", "m|t|a", 3)
    )
    assert collect_multiset(run(quality.check_not_null, **tables)) == multiset(
        ("stg_leads", "agency_id", "a", 1)
    )
    assert collect_multiset(run(quality.check_relationships, **tables)) == multiset(
        ("raw_properties", "agencies", "x", 1),
        ("raw_property_calendar", "raw_properties", "unknown", 2),
    )
