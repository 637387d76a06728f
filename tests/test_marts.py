"""Test the marts' business rules on small, hand-verifiable inputs. All guests and messages are synthetic."""

from decimal import Decimal

from staymart.plans import histories as kept_histories
from staymart.plans.incremental import (
    BOOKINGS_TABLE,
    find_affected_leads,
    update_fct_bookings,
)
from staymart.plans.models import Models
from staymart.queries import marts, staging
from staymart.sources.raw import RawTables
from tests.support import (
    at,
    multiset,
    make_raw_row,
    collect_dicts,
    collect_multiset,
    write_tables,
)


def make_message(
    uid,
    time,
    sender="GUEST",
    text=None,
    thread="t",
    lead="a",
    loaded_at="2026-01-01",
    **columns,
):
    return make_raw_row(
        loaded_at,
        uid=uid,
        thread_uid=thread,
        lead_uid=lead,
        sender_type=sender,
        created_utc_date_time=f"2026-01-01T{time}Z",
        content={"text": text},
        **columns,
    )


def test_revenue_counts_each_fee_once(spark, tmp_path):
    fee_entries = [
        ("Service fee", True, 25),
        ("Service fee", "false", "20"),
        ("Service fee", False, 0),
    ]
    fee_entries += [("Pet fee", False, 0), ("Pet fee", True, 15)]
    fees = [
        {"name": name, "isEditable": editable, "grossAmount": amount}
        for name, editable, amount in fee_entries
    ]
    order = make_raw_row(
        uid="o",
        lead_uid="a",
        total_amount=390.0,
        rent={"grossPrice": 300, "netPrice": 255, "rentBreakdowns": [{}, {}, {}]},
        fees={"cleaningFee": {"grossAmount": 30}, "otherFees": fees},
    )
    data_dir = write_tables(
        tmp_path,
        raw_leads=[make_raw_row(uid="a"), make_raw_row(uid="b")],
        raw_orders=[order],
    )
    metric_cols = ["total_service_fee", "total_pet_fee", "gross_revenue"]
    metric_cols += ["channel_commission_paid", "average_daily_rate_per_stay"]
    expected = multiset(("o", 20, 15, 365, 45, 100), (None, 0, 0, 0, 0, None))
    assert (
        collect_multiset(marts.fct_bookings(spark, data_dir), "order_id", *metric_cols)
        == expected
    )


def test_lead_with_two_threads_yields_one_row_and_falls_back_to_latest_message_email(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_leads=[
            make_raw_row(uid="a"),
            make_raw_row(uid="b", guest_information={"email": ""}),
        ],
        raw_messages=[
            make_message("m1", "09:00:00", text="old@mail.example", thread="earlier"),
            make_message("m2", "10:00:00", text="first@mail.example"),
            make_message(
                "m3",
                "11:00:00",
                text="New@Mail.example or other@mail.example",
                lead="b",
            ),
            make_message("m4", "12:00:00", text="no address"),
        ],
    )
    leads = collect_multiset(
        staging.stg_leads(spark, data_dir), "lead_id", "guest_email"
    )
    assert leads == multiset(("a", "new@mail.example"), ("b", None))
    bookings = collect_multiset(
        marts.fct_bookings(spark, data_dir), "lead_id", "thread_id", "guest_email"
    )
    assert bookings == multiset(
        ("a", "t", "new@mail.example"), ("b", "t", "New@Mail.example")
    )


def test_transaction_amounts_include_only_successful_sales_and_refunds(spark, tmp_path):
    transactions = [("1", "SALE", 200.0), ("2", "SALE", 100.0), ("3", "REFUND", 50.0)]
    transactions += [("4", "PAYMENT", 10.0), ("5", "SALE", 999.0)]
    rows = [
        make_raw_row(uid=uid, order_uid="o", type=kind, status="SUCCESS", amount=amount)
        for uid, kind, amount in transactions
    ]
    rows.append(
        make_raw_row(
            "2026-01-02",
            uid="5",
            order_uid="o",
            type="SALE",
            status="FAILED",
            amount=999.0,
        )
    )
    rows.append(
        make_raw_row(
            uid="6",
            order_uid="unreadable",
            type="SALE",
            status="SUCCESS",
            amount=float("nan"),
        )
    )
    summary_df = marts.fct_order_transactions(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    metric_cols = [
        "total_paid_amount",
        "total_refunded_amount",
        "net_transaction_amount",
        "transaction_count",
    ]
    assert collect_multiset(summary_df, *metric_cols) == multiset(
        (300, 50, 250, 4), (None, 0, None, 1)
    )


def test_response_time_is_measured_from_last_guest_message(spark, tmp_path):
    messages = [
        ("GUEST", "10:00:00"),
        ("GUEST", "10:05:50"),
        ("AGENCY", "10:08:10"),
        ("AGENCY", "10:09:00"),
    ]
    messages += [
        ("GUEST", "11:00:00"),
        ("AGENCY", "11:00:59"),
        ("GUEST", "12:00:00"),
        ("SYSTEM", "12:01:00"),
    ]
    messages += [("AGENCY", "12:30:00"), ("GUEST", "unreadable")]
    rows = [
        make_message(f"m{index}", time, sender)
        for index, (sender, time) in enumerate(messages)
    ]
    (thread,) = collect_dicts(
        marts.dim_threads(spark, write_tables(tmp_path, raw_messages=rows + rows))
    )
    assert (thread["total_message_count"], thread["last_message_sender_type"]) == (
        10,
        "AGENCY",
    )
    assert (
        thread["total_staff_responses"],
        thread["avg_staff_response_time_minutes"],
    ) == (2, 1.0)


def test_redelivered_message_keeps_first_status_and_edited_message_adds_row(
    spark, tmp_path
):
    versions = [
        ("2026-01-02", "SENT", "hello"),
        ("2026-01-01", "CREATED", "hello"),
        ("2026-01-03", "SENT", "Hello"),
    ]
    rows = [
        make_message(
            "m", "10:00:00", text=text, loaded_at=day, status=status, attachments=[]
        )
        for day, status, text in versions
    ]
    messages_df = marts.dim_messages(spark, write_tables(tmp_path, raw_messages=rows))
    assert collect_multiset(
        messages_df, "message_status", "message_text", "attachment_url"
    ) == multiset(("CREATED", "hello", None), ("SENT", "Hello", None))


def test_phone_match_uses_longest_calling_code_and_tolerates_invalid_regex(
    spark, tmp_path
):
    codes = [
        ("Short", 1, "^[0-9]{10}$"),
        (None, 1, "x"),
        ("Long", 1242, "^[0-9]{6-7}$"),
    ]
    codes += [("Broken", 44, "("), ("None", None, "")]
    phones = [
        "+1 415 555 0100",
        "+1 242 555 0100",
        "+1 415 555 01",
        "+44 7700 900123",
        "+999 123 456 789",
    ]
    data_dir = write_tables(
        tmp_path,
        raw_leads=[
            make_raw_row(uid=phone, guest_information={"phoneNumber": phone})
            for phone in phones
        ],
        country_codes=[
            dict(zip(["country_name", "calling_code", "expected_regex"], code))
            for code in codes
        ],
    )
    assert collect_multiset(
        staging.phone_country_match(spark, data_dir).drop("guest_phone_number")
    ) == multiset(
        ("1", "4155550100", "Short", True),
        ("1242", "5550100", "Long", True),
        ("1", "41555501", "Short", False),
        ("44", "7700900123", "Broken", None),
        (None, None, None, False),
    )


def test_policy_rule_applies_when_any_channel_has_a_setting(spark, tmp_path):
    rules = {
        "ALLOWS_PETS": {"AIRBNB": False},
        "CHILDREN_NOT_ALLOWED": {"AIRBNB": "true"},
        "ALLOWS_SMOKING": {},
    }
    rows = [
        make_raw_row(
            feed="rules",
            property_uid="p",
            record_key=rule,
            payload={"channels": channels},
        )
        for rule, channels in rules.items()
    ]
    policies_df = marts.dim_property_policies(
        spark, write_tables(tmp_path, raw_property_records=rows)
    )
    flag_cols = [
        "is_pet_friendly",
        "is_children_friendly",
        "is_smoking_allowed",
        "is_channel_sync_consistent",
    ]
    assert collect_multiset(policies_df, *flag_cols, "airbnb_rule_count") == multiset(
        (True, False, False, False, 1)
    )


def test_score_flags_use_unrounded_percentage(spark, tmp_path):
    rows = [
        make_raw_row(
            feed="scores",
            property_uid=str(score),
            payload={
                "reviewScore": {"score": score},
                "contentScore": {"maxScore": max_score},
            },
        )
        for score, max_score in [(90, 100), (89.96, 100), (50, 100), (9, 0)]
    ]
    reviews_df = marts.dim_booking_dot_com_reviews(
        spark, write_tables(tmp_path, raw_property_records=rows)
    )
    assert collect_multiset(
        reviews_df, "overall_score_percentage", "is_excellent_review", "is_poor_review"
    ) == multiset(
        (Decimal(90), True, False),
        (Decimal(90), False, False),
        (Decimal(50), False, True),
        (None, False, False),
    )


def test_booking_snapshot_quarantines_ambiguous_leads_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def make_lead(uid, loaded_at, updated_at, status="NEW"):
        return make_raw_row(
            loaded_at,
            uid=uid,
            status=status,
            metadata={"updatedUtcDateTime": updated_at},
        )

    leads = [
        make_lead("a", "2026-01-01", "2025-12-30"),
        make_lead("a", "2026-01-02", "2025-12-30", "MISSED"),
    ]
    leads += [make_lead("a", "2026-01-03", "2026-01-02", "BOOKED")]
    leads += [
        make_lead("b", "2026-01-01", None),
        make_lead("c", "2026-01-01", "2026-01-01"),
    ]
    orders = [
        make_raw_row(uid="o1", lead_uid="c"),
        make_raw_row(uid="o2", lead_uid="c"),
    ]
    raw = RawTables(
        spark, write_tables(tmp_path / "input", raw_leads=leads, raw_orders=orders)
    )
    for day in ("2026-01-02", "2026-01-03", "2026-01-04", "2026-01-04"):
        history_df = kept_histories.snapshot_bookings(
            warehouse, Models(raw.before(at(day))).fct_bookings
        )

    assert collect_multiset(
        history_df, "lead_current_status", "valid_from", "valid_to"
    ) == multiset(
        ("NEW", at("2025-12-30"), at("2026-01-02")), ("BOOKED", at("2026-01-02"), None)
    )
    quarantined_df = warehouse.read(kept_histories.QUARANTINED_BOOKINGS_TABLE)
    assert collect_multiset(quarantined_df) == multiset(
        ("b", "no update time"), ("c", "several orders")
    )


def test_incremental_update_recomputes_only_affected_leads_and_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    watermark = at("2026-01-10")
    new_loaded_at = "2026-01-11"
    lead_ids = ["loses order", "gains order", "shares thread", "writes", "idle"]
    data_dir = write_tables(
        tmp_path / "input",
        raw_leads=[
            *(make_raw_row(uid=uid, agency_uid="same") for uid in lead_ids),
            make_raw_row(uid="moves", property_uid="p"),
        ],
        raw_orders=[
            make_raw_row(uid="o", lead_uid="loses order"),
            make_raw_row(new_loaded_at, uid="o", lead_uid="gains order"),
        ],
        raw_messages=[
            make_message("m1", "10:00:00", lead="shares thread"),
            make_message(
                "m2",
                "11:00:00",
                text="ana@mail.example",
                lead="writes",
                loaded_at=new_loaded_at,
            ),
        ],
        raw_properties=[
            make_raw_row(uid="p", address={"city": "Old"}),
            make_raw_row(new_loaded_at, uid="p", address={"city": "New"}),
        ],
        raw_agency_records=[
            make_raw_row(day, feed="agencies", uid="same", payload={"name": "A"})
            for day in ("2026-01-01", new_loaded_at)
        ],
    )
    raw = RawTables(spark, data_dir)
    assert {
        row["lead_id"] for row in collect_dicts(find_affected_leads(raw, watermark))
    } == {*lead_ids, "moves"} - {"idle"}

    with warehouse.transaction():
        warehouse.replace(BOOKINGS_TABLE, Models(raw.before(watermark)).fct_bookings)
    expected = collect_multiset(Models(raw).fct_bookings)
    for _ in range(2):
        assert (
            collect_multiset(update_fct_bookings(warehouse, raw, watermark)) == expected
        )
