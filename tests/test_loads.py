"""Tests for loaders across multiple runs: record filtering, idempotency and atomicity."""

import json

import pytest

from staymart.ingest.bookings import BOOKINGS_LOADER
from staymart.ingest.loads import apply_loads, ledger, get_pending_loads
from staymart.ingest.merged import MergedTables
from staymart.ingest.messages import get_messages_loader
from staymart.ingest.properties import (
    PROPERTIES_LOADER,
    REVIEWS_LOADER,
    build_calendar_loader,
)
from staymart.ingest.quarantine import read_quarantine
from staymart.ingest.repair import EnrichedKeys
from staymart.jobs.recovery import InjectedFailure, FaultInjectingTables
from staymart.queries.defaults import BACKFILL
from staymart.sources.raw import read_table
from staymart.sources.warehouse import Warehouse
from tests.support import (
    at,
    multiset,
    make_raw_row,
    collect_dicts,
    make_api_page,
    collect_multiset,
    write_tables,
)

FIRST = "2026-02-02"
ABORTED = "2026-02-03"
LAST = "2026-02-04"


def lead(uid, updated_at, **fields):
    return {"uid": uid, "metadata": {"updatedUtcDateTime": updated_at}, **fields}


@pytest.fixture
def bookings_dir(tmp_path):
    first_leads = [
        lead("a", "2026-02-01", status="BOOKED", assignee={}),
        lead("", "2026-01-20"),
    ]
    last_leads = [
        lead("a", "2026-01-25", status="STALE"),
        lead("b", "2026-02-02", status="NEW"),
    ]
    return write_tables(
        tmp_path / "input",
        raw_leads=[
            make_raw_row(uid="a", status="NEW", extra_notes="old"),
            make_raw_row(uid="untouched", status="NEW"),
        ],
        api_pages=[
            make_api_page(FIRST, "leads", {"leads": first_leads}),
            make_api_page(FIRST, "lead_detail", {"assignee": {"uid": "e1"}}, "a"),
            make_api_page(
                FIRST,
                "orders",
                {"orders": [{"uid": "o1", "leadUid": "wrong", "totalAmount": "10.5"}]},
                "a",
            ),
            make_api_page(FIRST, "orders", {"orders": [{"uid": "o2"}]}, "untouched"),
            make_api_page(
                FIRST, "transactions", {"transactions": [{"uid": "t1"}]}, "o1"
            ),
            make_api_page(
                FIRST, "transactions", {"transactions": [{"uid": "t2"}]}, "o2"
            ),
            make_api_page(ABORTED, "leads", {"leads": [lead("lost", "2026-02-03")]}),
            make_api_page(ABORTED, "orders", None, "lost", status=429),
            make_api_page(LAST, "leads", {"leads": last_leads}),
        ],
    )


def assert_bookings_loaded(tables):
    leads = collect_multiset(
        tables.current("raw_leads"), "uid", "status", "extra_notes", "assignee"
    )
    assert leads == multiset(
        ("a", "BOOKED", None, '{"uid":"e1"}'),
        ("b", "NEW", None, None),
        ("untouched", "NEW", None, None),
    )
    assert collect_multiset(
        tables.current("raw_orders"), "uid", "lead_uid", "total_amount"
    ) == multiset(("o1", "a", 10.5))
    assert collect_multiset(
        tables.current("raw_transactions"), "uid", "order_uid"
    ) == multiset(("t1", "o1"))
    assert collect_multiset(tables.state("leads"), "cursor_at") == multiset(
        (at("2026-02-02"),)
    )
    assert collect_multiset(EnrichedKeys(tables, "leads").read()) == multiset(("a",))
    ledger_rows = [
        tuple(row.values())
        for row in collect_dicts(ledger(tables.warehouse, BOOKINGS_LOADER), "loaded_at")
    ]
    child_counts = [("raw_orders", 1), ("raw_transactions", 1)]
    assert ledger_rows == [
        (at(FIRST), "committed", [("raw_leads", 2), *child_counts], at("2026-02-01")),
        (at(ABORTED), "aborted", [("raw_leads", 2), *child_counts], at("2026-02-01")),
        (at(LAST), "committed", [("raw_leads", 3), *child_counts], at("2026-02-02")),
    ]


@pytest.mark.parametrize("loads_per_commit", [1, 200])
def test_loads_cascade_exactly_once_regardless_of_batch_size(
    spark, warehouse, bookings_dir, loads_per_commit
):
    tables = MergedTables(warehouse, bookings_dir)
    pages_df = read_table(spark, bookings_dir, "api_pages")
    apply_loads(tables, pages_df, [BOOKINGS_LOADER], loads_per_commit)
    assert_bookings_loaded(tables)

    files = tables.current("raw_leads").inputFiles()
    apply_loads(tables, pages_df, [BOOKINGS_LOADER], loads_per_commit)
    assert tables.current("raw_leads").inputFiles() == files


def test_interrupted_load_is_not_committed_and_is_retried(
    spark, warehouse, bookings_dir, tmp_path
):
    pages_df = read_table(spark, bookings_dir, "api_pages")
    with pytest.raises(InjectedFailure):
        apply_loads(
            FaultInjectingTables(warehouse, bookings_dir), pages_df, [BOOKINGS_LOADER]
        )
    assert list((tmp_path / "warehouse" / "raw" / "raw_leads").rglob("*.parquet"))

    reopened_tables = MergedTables(Warehouse(spark, warehouse.root), bookings_dir)
    assert collect_multiset(reopened_tables.current("raw_leads"), "status") == multiset(
        ("NEW",), ("NEW",)
    )
    assert get_pending_loads(reopened_tables.warehouse, pages_df, BOOKINGS_LOADER) == [
        at(FIRST),
        at(ABORTED),
        at(LAST),
    ]
    apply_loads(reopened_tables, pages_df, [BOOKINGS_LOADER])
    assert_bookings_loaded(reopened_tables)


def test_clearing_enriched_keys_does_not_affect_other_feeds(warehouse, tmp_path):
    state = [
        {"feed": "enriched_leads", "state_key": "a"},
        {"feed": "enriched_properties", "state_key": "p"},
    ]
    tables = MergedTables(warehouse, write_tables(tmp_path / "input", sync_state=state))
    EnrichedKeys(tables, "leads").clear()
    assert EnrichedKeys(tables, "leads").read().isEmpty()
    assert collect_multiset(EnrichedKeys(tables, "properties").read()) == multiset(
        ("p",)
    )


def test_messages_load_initially_by_lead_then_incrementally_by_thread(
    spark, warehouse, tmp_path
):
    def make_thread(uid, *participant_pairs):
        participants = [
            {"participantType": kind, "participantUid": participant_uid}
            for kind, participant_uid in participant_pairs
        ]
        return {
            "uid": uid,
            "lastUpdateDate": "2026-02-03",
            "participants": participants,
        }

    def make_messages_body(*uids, status):
        return {
            "messages": [
                {"uid": uid, "threadUid": "t", "status": status} for uid in uids
            ]
        }

    threads = [
        make_thread("t", ("AGENCY", "x"), ("LEAD", "a")),
        make_thread("no lead"),
        make_thread("nameless", ("LEAD", None), ("LEAD", "a")),
    ]
    data_dir = write_tables(
        tmp_path / "input",
        raw_leads=[make_raw_row(uid="a")],
        api_pages=[
            make_api_page(
                FIRST,
                "lead_messages",
                make_messages_body("m1", "m2", status="CREATED"),
                "a",
            ),
            make_api_page(
                FIRST,
                "lead_messages",
                make_messages_body("m9", status="CREATED"),
                "unknown lead",
            ),
            make_api_page(LAST, "threads", {"threads": threads}),
            make_api_page(
                LAST,
                "thread_messages",
                make_messages_body("m2", "m3", None, status="SENT"),
                "t",
            ),
            make_api_page(
                LAST,
                "thread_messages",
                make_messages_body("m7", status="SENT"),
                "no lead",
            ),
            make_api_page(
                LAST,
                "thread_messages",
                make_messages_body("m8", status="SENT"),
                "nameless",
            ),
        ],
    )
    tables = MergedTables(warehouse, data_dir)
    pages_df = read_table(spark, data_dir, "api_pages")
    for landed_df in (pages_df.where(f"loaded_at < '{LAST}'"), pages_df):
        apply_loads(tables, landed_df, [get_messages_loader(tables)])
    actual = collect_multiset(
        tables.current("raw_messages"), "uid", "lead_uid", "status"
    )
    assert actual == multiset(
        ("m1", "a", "CREATED"), ("m2", "a", "SENT"), ("m3", "a", "SENT")
    )


def test_initial_load_marks_skipped_thread_loads_as_superseded(
    spark, warehouse, tmp_path, caplog
):
    pages = [
        make_api_page(FIRST, "lead_messages", {"messages": [{"uid": "m1"}]}, "a"),
        make_api_page(LAST, "thread_messages", {"messages": [{"uid": "m2"}]}, "t"),
    ]
    tables = MergedTables(
        warehouse,
        write_tables(
            tmp_path / "input", raw_leads=[make_raw_row(uid="a")], api_pages=pages
        ),
    )
    apply_loads(
        tables, tables.table("api_pages"), [loader := get_messages_loader(tables)]
    )
    states = collect_multiset(ledger(warehouse, loader), "loaded_at", "load_state")
    assert states == multiset((at(FIRST), "committed"), (at(LAST), "superseded"))
    assert f"superseded loads: {LAST}" in caplog.text


def test_load_preserves_numeric_literals_in_keys_and_nested_values(
    spark, warehouse, tmp_path
):
    fields = '"assignee": {"uid": "#1:", "rates": [10.0, 1e400]}, "metadata": {"updatedUtcDateTime": "2026-02-01"}'
    uids = ["1.5", "1.50", str(10**40), str(10**40 + 1)]
    leads = (f'{{"uid": {uid}, {fields}}}' for uid in uids)
    pages = [make_api_page(FIRST, "leads", f'{{"leads": [{", ".join(leads)}]}}')]
    tables = MergedTables(warehouse, write_tables(tmp_path / "input", api_pages=pages))
    apply_loads(tables, tables.table("api_pages"), [BOOKINGS_LOADER])
    assignee = '{"rates":[10.0,1e400],"uid":"#1:"}'
    assert collect_multiset(tables.current("raw_leads"), "uid", "assignee") == multiset(
        *((uid, assignee) for uid in uids)
    )


def test_calendar_is_loaded_only_after_parent_property_exists(
    spark, warehouse, tmp_path
):
    def make_calendar_body(*entries):
        return {"calendar": {"entries": list(entries)}}

    descriptions = [{"locale": "en-US"}, {"locale": "en_US"}, {"locale": None}]
    entries = [
        {"date": "d2"},
        {"date": "d3", "propertyUid": None},
        {"date": "d4", "propertyUid": "q"},
        {"date": None},
    ]
    data_dir = write_tables(
        tmp_path / "input",
        api_pages=[
            make_api_page(
                "2026-02-02", "calendar", make_calendar_body({"date": "d1"}), "p"
            ),
            make_api_page(
                "2026-02-03",
                "properties",
                {"properties": [{"uid": "p", "updatedUtcDateTime": "2026-02-01"}]},
            ),
            make_api_page(
                "2026-02-03",
                "descriptions",
                {"propertyDescriptions": descriptions},
                "p",
            ),
            make_api_page(
                "2026-02-03",
                "channel_settings",
                {"bookingDotComSettings": {"hotelId": None}},
                "p",
            ),
            make_api_page("2026-02-04", "calendar", make_calendar_body(*entries), "p"),
        ],
    )
    tables = MergedTables(warehouse, data_dir)
    apply_loads(
        tables,
        read_table(spark, data_dir, "api_pages"),
        [PROPERTIES_LOADER, build_calendar_loader(BACKFILL)],
    )
    assert collect_multiset(
        tables.current("raw_property_calendar"), "property_uid", "date"
    ) == multiset(("p", "d2"), ("q", "d4"))
    assert collect_multiset(tables.current("descriptions"), "record_key") == multiset(
        ("en_US",), (None,)
    )
    assert tables.is_empty("channel_settings")


def test_rejected_records_are_quarantined_once_with_first_matching_reason(
    spark, warehouse, tmp_path
):
    def make_property(uid, updated_at):
        return {"uid": uid, "updatedUtcDateTime": updated_at}

    def to_compact_json(record):
        return json.dumps(record, separators=(",", ":"))

    properties = [
        make_property("p", "2026-02-01"),
        make_property("", "never"),
        make_property("timeless", "never"),
        make_property("old", "2019-01-01"),
    ]
    pages = [
        make_api_page(FIRST, "properties", {"properties": properties}),
        make_api_page(
            FIRST,
            "descriptions",
            {"propertyDescriptions": [{"locale": "en-US"}, {"locale": "fr"}]},
            "p",
        ),
        make_api_page(
            FIRST,
            "descriptions",
            {"propertyDescriptions": [{"locale": "en-US"}]},
            "old",
        ),
        make_api_page(FIRST, "reviews", {"reviews": [{"uid": "too soon"}]}, "p"),
        make_api_page(
            LAST, "reviews", {"reviews": [{"uid": "taken"}, {"rating": 5}]}, "p"
        ),
        make_api_page(f"{LAST} 12:00", "reviews", {"reviews": [{"uid": "again"}]}, "p"),
    ]
    tables = MergedTables(
        warehouse, write_tables(tmp_path / "input", api_pages=pages + pages[:1])
    )
    for cutoff in (LAST, "2026-03-01", "2026-03-01"):
        landed_df = tables.table("api_pages").where(f"loaded_at < '{cutoff}'")
        apply_loads(
            tables, landed_df, [PROPERTIES_LOADER, REVIEWS_LOADER], quarantine=True
        )

    assert collect_multiset(tables.current("raw_property_reviews"), "uid") == multiset(
        ("taken",)
    )
    assert collect_multiset(
        read_quarantine(warehouse), "parent_uid", "reason", "record"
    ) == multiset(
        (None, "no_key", to_compact_json(properties[1])),
        (None, "unreadable_time", to_compact_json(properties[2])),
        (None, "before_cursor", to_compact_json(properties[3])),
        ("p", "filtered", '{"locale":"en-US"}'),
        ("old", "no_parent", '{"locale":"en-US"}'),
        ("p", "no_parent", '{"uid":"too soon"}'),
        ("p", "no_key", '{"rating":5}'),
        ("p", "not_due", '{"uid":"again"}'),
    )
