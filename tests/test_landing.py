"""Tests for triage, record extraction, cursors, repair and sync dates. Pages and malformed bodies are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from staymart.ingest.sync import Backfill
from staymart.queries import landing, streams
from tests.support import (
    at,
    multiset,
    make_raw_row,
    collect_dicts,
    make_api_page,
    collect_multiset,
    write_tables,
)

LOAD, LATER_LOAD = "2026-02-02", "2026-02-03"
ONE_ORDER = {"orders": [{"uid": "o"}]}


def test_triage_applies_per_endpoint_error_policy(spark, tmp_path):
    pages = [
        make_api_page(LOAD, "orders", None, "retried", status=None),
        make_api_page(LOAD, "orders", ONE_ORDER, "retried", attempt=2),
        make_api_page(LOAD, "orders", ONE_ORDER, "broken off"),
        make_api_page(LOAD, "orders", '{"orders": [', "broken off", page_no=3),
        make_api_page(LOAD, "orders", ONE_ORDER, "broken off", page_no=4),
        make_api_page(LOAD, "orders", None, "broken off", page_no=5, status=429),
        make_api_page(LOAD, "orders", None, "not found", status=404),
        make_api_page(LOAD, "scores", None, "not listed", status=400),
        make_api_page(LOAD, "reviews", {"reviews": [{"uid": "r"}]}, "timed out"),
        make_api_page(LOAD, "reviews", None, "timed out", page_no=2, status=None),
        make_api_page(LOAD, "lead_detail", None, "refused", status=403),
        make_api_page(LOAD, "unheard_of", ONE_ORDER, None),
        make_api_page(LATER_LOAD, "orders", ONE_ORDER, "fine"),
        make_api_page(LATER_LOAD, "calendar", "[]", "no object"),
    ]
    data_dir = write_tables(tmp_path, api_pages=pages + pages[:3])
    outcomes = collect_multiset(
        landing.response_triage(spark, data_dir),
        "parent_uid",
        "outcome",
        "good_pages",
        "load_aborted",
    )
    assert outcomes == multiset(
        ("retried", "ok", 1, False),
        ("broken off", "partial", 1, False),
        ("not found", "empty", 0, False),
        ("not listed", "empty", 0, False),
        ("timed out", "skipped", 1, False),
        ("refused", "skipped", 0, False),
        (None, "empty", 1, False),
        ("fine", "ok", 1, True),
        ("no object", "abort", 0, True),
    )
    records_df = landing.page_records(spark, data_dir)
    assert collect_multiset(records_df, "parent_uid", "page_no") == multiset(
        ("retried", 1), ("broken off", 1)
    )


def test_extracts_objects_at_record_path_and_preserves_values(spark, tmp_path):
    responses = {
        "array": (
            "orders",
            '{"orders": [1, {"uid": 7, "note": null}, null, [{}], "x", {}]}',
        ),
        "object": ("ownership", '{"propertyOwnership": {"uid": {"id": 1}}}'),
        "path": ("calendar", '{"calendar": {"entries": [{"date": "2026-01-01"}]}}'),
        "whole": ("scores", ' {"uid": "é🌴"}'),
        "text": ("orders", '{"orders": "[{}]"}'),
        "disguised": ("orders", '{"orders": ["{}", {"uid": "real"}]}'),
        "precise": ("orders", '{"orders": [{"total": 123456789012345.123456789}]}'),
    }
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_api_page(LOAD, *response, parent)
            for parent, response in responses.items()
        ],
    )
    actual = [
        (
            row["parent_uid"],
            row["position"],
            row["record_uid"],
            json.loads(row["record"], parse_float=Decimal),
        )
        for row in collect_dicts(
            landing.page_records(spark, data_dir), "page_id", "position"
        )
    ]
    assert actual == [
        ("array", 1, "7", {"uid": 7, "note": None}),
        ("array", 5, None, {}),
        ("object", 0, None, {"uid": {"id": 1}}),
        ("path", 0, None, {"date": "2026-01-01"}),
        ("whole", 0, "é🌴", {"uid": "é🌴"}),
        ("disguised", 1, "real", {"uid": "real"}),
        ("precise", 0, None, {"total": Decimal("123456789012345.123456789")}),
    ]


@pytest.mark.parametrize("note", ["plain", '[opens a bracket] \\" 1.0'])
def test_page_splitting_preserves_numeric_types(spark, tmp_path, note):
    body = {"orders": [{"note": note, "count": -10, "total": 10.0, "rate": 1e-30}]}
    data_dir = write_tables(
        tmp_path, api_pages=[make_api_page(LOAD, "orders", body, "a")]
    )
    (record,) = (
        json.loads(row["record"])
        for row in collect_dicts(landing.page_records(spark, data_dir))
    )
    assert (
        [record] == body["orders"]
        and isinstance(record["total"], float)
        and isinstance(record["count"], int)
    )


def test_values_round_trip_in_single_and_multi_record_pages(spark, tmp_path):
    numbers = [
        "1.50",
        "1.5",
        "12345678.5",
        "30.12345678",
        "1e400",
        "-0",
        "-0.0",
        "1E+2",
        "123456789012345678901",
    ]
    strings = ["#1.50:", "#:", "#", '"#1:"', "{}", "[1.0]", "\\", '\\"#:x', "a: 1.0"]
    values = [*numbers, *map(json.dumps, strings), '"\\u00231:"', '"\\u007b}"']
    records = [
        f'{{"uid": {value}, "#1:" : [{value}], "#:[" : {{"{{": {value} }}}}'
        for value in values
    ]
    bodies = [
        f'{{"orders": [{", ".join(batch)}]}}' for batch in [records, *zip(records)]
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            make_api_page(LOAD, "orders", body, page_no=n)
            for n, body in enumerate(bodies)
        ],
    )

    def parse_lossless(text: str):
        return json.loads(text, parse_float=str.encode, parse_int=str.encode)

    actual = collect_dicts(landing.page_records(spark, data_dir), "page_id", "position")
    assert [parse_lossless(row["record"]) for row in actual] == list(
        map(parse_lossless, records)
    ) * 2
    assert [row["record_uid"] for row in actual] == [
        *numbers,
        *strings,
        "#1:",
        "{}",
    ] * 2


def test_trailing_content_after_json_object_aborts_load(spark, tmp_path):
    suffixes = [',"_paging":{}', "}] junk", "] junk", ",1] junk", ",{}", " {}"]
    pages = [
        make_api_page(LOAD, "agencies", '{"agencies":[{"uid":"a"}]}' + suffix, suffix)
        for suffix in [*suffixes, " \n"]
    ]
    outcomes = collect_multiset(
        landing.response_triage(spark, write_tables(tmp_path, api_pages=pages)),
        "parent_uid",
        "outcome",
    )
    assert outcomes == multiset(
        *((suffix, "abort") for suffix in suffixes), (" \n", "ok")
    )


def test_reads_landed_pages_from_json_lines(spark, tmp_path):
    page = make_api_page(LOAD, "orders", json.dumps(ONE_ORDER), "a") | {
        "loaded_at": f"{LOAD}T00:00:00Z"
    }
    (tmp_path / "api_pages.json").write_text(json.dumps(page))
    assert collect_multiset(
        landing.page_records(spark, str(tmp_path)), "loaded_at", "record_uid"
    ) == multiset((at(LOAD), "o"))
    assert collect_multiset(
        streams.stream_landed_pages(spark, str(tmp_path)), "loaded_at", "uid"
    ) == multiset((at(LOAD), "o"))


def test_hourly_quota_window_spans_midnight(spark, tmp_path):
    pages = [
        make_api_page(loaded_at, "leads")
        for loaded_at in ("2026-02-01 23:10", "2026-02-01 23:30", "2026-02-02 00:10")
    ]
    usage = collect_dicts(
        landing.api_call_usage(spark, write_tables(tmp_path, api_pages=pages + pages)),
        "loaded_at",
    )
    assert [(load["calls"], load["calls_in_last_hour"]) for load in usage] == [
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_cursor_is_inclusive_for_leads_and_exclusive_for_threads(spark, tmp_path):
    def make_leads_body(*timestamps):
        return {
            "leads": [
                {"metadata": {"updatedUtcDateTime": updated_at}}
                for updated_at in timestamps
            ]
        }

    def make_thread(updated_at, participant_type="LEAD"):
        return {
            "lastUpdateDate": updated_at,
            "participants": [{"participantType": participant_type}],
        }

    threads = [
        make_thread("2026-01-10"),
        make_thread("2026-01-11"),
        make_thread("2026-01-20", "OWNER"),
    ]
    data_dir = write_tables(
        tmp_path,
        sync_state=[
            {"feed": "threads", "state_key": "cursor", "cursor_at": at("2026-01-10")}
        ],
        api_pages=[
            make_api_page(
                LOAD,
                "leads",
                make_leads_body("2026-01-12", "2019-12-31", "soon", "2026-01-11"),
            ),
            make_api_page(
                LATER_LOAD,
                "leads",
                make_leads_body("2026-01-12T02:00:00+02:00", "2026-01-11"),
            ),
            make_api_page(LOAD, "threads", {"threads": threads}),
            make_api_page(
                LATER_LOAD, "threads", {"threads": [make_thread("2026-01-05")]}
            ),
        ],
    )
    assert collect_multiset(
        landing.sync_cursors(spark, data_dir).drop("loaded_at")
    ) == multiset(
        ("leads", at("2020-01-01"), 4, 2, at("2026-01-12")),
        ("leads", at("2026-01-12"), 2, 1, at("2026-01-12")),
        ("threads", at("2026-01-10"), 3, 1, at("2026-01-11")),
        ("threads", at("2026-01-11"), 1, 0, at("2026-01-11")),
    )


def test_repairs_only_incomplete_objects_using_details_from_same_load(spark, tmp_path):
    employee = {"uid": "e1"}
    missing_uid = {"uid": None, "type": "EMPLOYEE"}
    cases = {
        "wrapped": ({}, {"lead": {"assignee": employee}}),
        "bare": (missing_uid, {"assignee": employee}),
        "nulled": (missing_uid, {"assignee": None}),
        "silent": (missing_uid, {"lead": None, "assignee": employee}),
        "empty": (missing_uid, {}),
        "complete": ({"uid": "e0"}, {"assignee": employee}),
        "no object": ("unassigned", {"assignee": employee}),
    }
    leads = [{"uid": uid, "assignee": assignee} for uid, (assignee, _) in cases.items()]
    pages = [
        make_api_page(
            LOAD, "leads", {"leads": [*leads, {"uid": "too late", "assignee": {}}]}
        ),
        *(
            make_api_page(LOAD, "lead_detail", detail, uid)
            for uid, (_, detail) in cases.items()
        ),
        make_api_page(LATER_LOAD, "lead_detail", {"assignee": employee}, "too late"),
    ]
    report_df = landing.repair_nested_fields(
        spark, write_tables(tmp_path, api_pages=pages)
    )
    assert collect_multiset(
        report_df.drop("page_id", "position", "endpoint")
    ) == multiset(
        ("wrapped", True, True, True, "e1", None),
        ("bare", True, True, True, "e1", None),
        ("nulled", True, True, True, None, None),
        ("silent", True, True, False, None, "EMPLOYEE"),
        ("empty", True, False, False, None, "EMPLOYEE"),
        ("complete", False, False, False, "e0", None),
        ("no object", False, False, False, None, None),
        ("too late", True, False, False, None, None),
    )


@pytest.mark.parametrize(
    "dates",
    [
        ("2023-01-01", "2026-01-02"),
        ("2026-01-02", "2023-01-01"),
        ("01/02/2025", "2025-03-01"),
    ],
)
def test_backfill_requires_iso_dates_at_most_three_years_apart(dates):
    Backfill.parse("2023-01-01", "2026-01-01")
    with pytest.raises(ValueError):
        Backfill.parse(*dates)


def test_initial_calendar_sync_requires_backfill(spark, tmp_path):
    state = [
        {"feed": feed, "state_key": "p", "last_synced": date(2026, 1, 31)}
        for feed in ("reviews", "scores")
    ]
    data_dir = write_tables(
        tmp_path, raw_properties=[make_raw_row(uid="p")], sync_state=state
    )
    expected = multiset(
        ("p", "calendar", None, date(2023, 1, 1), date(2025, 12, 31), True)
    )
    assert collect_multiset(landing.sync_work_due(spark, data_dir)) == expected
    with pytest.raises(Exception, match="never synced"):
        landing.sync_work_due(spark, data_dir, backfill=None).collect()


def test_property_syncs_once_per_day_excluding_backfill(spark, tmp_path):
    pages = [
        make_api_page(f"{LOAD} {hour}:00", feed, {}, parent)
        for hour in ("07", "08", "09")
        for feed in ("calendar", "reviews")
        for parent in ("p", "unknown")
    ]
    pages.append(make_api_page(LOAD, "scores", None, "p", status=None))
    data_dir = write_tables(
        tmp_path, raw_properties=[make_raw_row(uid="p")], api_pages=pages
    )
    day = date.fromisoformat(LOAD)
    assert collect_multiset(landing.advance_sync_state(spark, data_dir)) == multiset(
        ("calendar", "p", day, 2), ("reviews", "p", day, 1)
    )
