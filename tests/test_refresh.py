"""Test that incremental refresh jobs recompute only affected rows and match a full rebuild.

All guests, addresses and messages are synthetic.
"""

import json
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest

from staymart.ingest.merged import MergedTables
from staymart.jobs import publish
from staymart.jobs.names import register_names
from staymart.jobs.publish import (
    ChecksFailedError,
    read_recorded_failures,
    collect_check_results,
)
from staymart.jobs.scheduled import JOBS, run_daily, run_hourly, run_twice_monthly
from staymart.plans.models import Models
from staymart.plans.refresh import Refresh
from staymart.quality.checks import run_checks
from staymart.quality.suites import MART_CHECKS, STAGING_CHECKS
from staymart.queries.defaults import BACKFILL, RUN_AT
from staymart.session import map_concurrently, run_concurrently
from staymart.settings import Settings
from staymart.sources.buckets import BUCKET_SETTING
from staymart.sources.warehouse import POINTER_FILE, Warehouse
from tests.support import (
    at,
    multiset,
    make_raw_row,
    make_api_page,
    collect_multiset,
    write_tables,
)

LOADED_AT = "2026-02-02"


def guest(name: str) -> dict:
    return {"lastName": name, "email": f"{name}@guests.example"}


def stored_tables() -> dict[str, list[dict]]:
    def make_lead(uid, guest_info, property_uid="p1"):
        columns = {
            "property_uid": property_uid,
            "agency_uid": "a",
            "metadata": {"updatedUtcDateTime": "2026-01-01"},
        }
        return make_raw_row(
            uid=uid, status="BOOKED", guest_information=guest_info, **columns
        )

    def make_message(uid, thread_uid, lead_uid):
        return make_raw_row(
            uid=uid,
            thread_uid=thread_uid,
            lead_uid=lead_uid,
            created_utc_date_time="2026-01-01",
        )

    def make_property(uid, agency_uid="c"):
        return make_raw_row(
            uid=uid,
            agency_uid=agency_uid,
            name="Old name",
            is_active=True,
            airbnb_data={"airbnbId": uid},
        )

    def make_agency_record(feed, uid, **fields):
        return make_raw_row(
            feed=feed,
            uid=uid,
            payload=json.dumps({"uid": uid, **fields}, separators=(",", ":")),
        )

    leads = [
        make_lead(uid, guest(uid))
        for uid in ("renamed", "loser", "payer", "resent", "idle")
    ]
    lead_by_order = {"moving": "loser", "paid": "payer", "untouched": "idle"}
    return {
        "raw_leads": [
            *leads,
            make_lead("silent", {"lastName": "Quiet"}),
            make_lead("unplaced", guest("idle"), None),
        ],
        "raw_orders": [
            make_raw_row(uid=uid, lead_uid=lead_uid, rent={"grossPrice": 100})
            for uid, lead_uid in lead_by_order.items()
        ],
        "raw_transactions": [
            make_raw_row(
                uid=f"of {order}",
                order_uid=order,
                type="SALE",
                status="SUCCESS",
                amount=10.0,
            )
            for order in lead_by_order
        ],
        "raw_messages": [
            make_message("m1", "shared", "silent"),
            make_message("m2", "other", "idle"),
            make_message("m3", None, None),
        ],
        "raw_properties": [
            make_property("p1", "a"),
            make_property("sold", "b"),
            make_property("claimed"),
            make_property("calm"),
            make_property("rated"),
        ],
        "raw_property_reviews": [
            make_raw_row(uid="misfiled", property_uid="rated", rating=1),
            make_raw_row(uid="old", property_uid="calm", rating=5),
        ],
        "raw_property_records": [
            make_raw_row(
                feed="ownership",
                property_uid="claimed",
                payload={"owner": {"uid": "late"}},
            ),
            make_raw_row(
                feed="ownership",
                property_uid="calm",
                payload={"owner": {"uid": "same"}},
            ),
            make_raw_row(
                feed="rules",
                property_uid="unlisted",
                record_key="X",
                payload={"channels": {"AIRBNB": True}},
            ),
        ],
        "raw_property_calendar": [
            make_raw_row(property_uid="p1", date=day, pricing__value=50.0)
            for day in ("2026-03-01", "2026-03-02", "soon")
        ],
        "raw_agency_records": [
            *(make_agency_record("agencies", uid, name="Old agency") for uid in "abc"),
            make_agency_record("owners", "same", firstName="Sam"),
        ],
    }


def landed_pages() -> list[dict]:
    def make_lead(uid, guest_name, updated_at="2026-02-01", agency_uid="a"):
        fields = {
            "propertyUid": "p1",
            "agencyUid": agency_uid,
            "metadata": {"updatedUtcDateTime": updated_at},
        }
        return {
            "uid": uid,
            "status": "BOOKED",
            "guestInformation": guest(guest_name),
            **fields,
        }

    leads = [
        make_lead("renamed", "idle"),
        make_lead("resent", "resent", "2026-01-01"),
        make_lead("unplaced", "idle"),
    ]
    thread = {
        "uid": "shared",
        "lastUpdateDate": LOADED_AT,
        "participants": [{"participantType": "LEAD"}],
    }
    thread["participants"][0]["participantUid"] = "new"
    content = {"text": "Write to found@guests.example"}
    messages = [
        {
            "uid": "m4",
            "threadUid": "shared",
            "createdUtcDateTime": LOADED_AT,
            "content": content,
        },
        {"uid": "m5"},
    ]
    payment = {"uid": "of paid", "type": "SALE", "status": "SUCCESS", "amount": 25}
    calendar_entries = [
        {"date": day, "pricing": {"value": price}}
        for day, price in (("2026-03-01", 50), ("soon", 60), ("x", 1))
    ]
    base_property = {
        "uid": "p1",
        "agencyUid": "a",
        "name": "New name",
        "isActive": True,
        "updatedUtcDateTime": LOADED_AT,
    }
    properties = [base_property | {"uid": uid} for uid in ("p1", "sold", "unlisted")]
    owners = [{"uid": "same", "firstName": "Sam"}, {"uid": "late", "firstName": "Lee"}]
    agencies = [{"uid": "a", "name": "New agency"}, {"uid": "c", "name": "Old agency"}]
    return [
        make_api_page(
            LOADED_AT,
            "leads",
            {"leads": [*leads, make_lead("new", "new", agency_uid=None)]},
        ),
        make_api_page(
            LOADED_AT,
            "orders",
            {"orders": [{"uid": "moving", "rent": {"grossPrice": 200}}]},
            "new",
        ),
        make_api_page(LOADED_AT, "transactions", {"transactions": [payment]}, "moving"),
        make_api_page(f"{LOADED_AT} 01:00", "threads", {"threads": [thread]}),
        make_api_page(
            f"{LOADED_AT} 01:00", "thread_messages", {"messages": messages}, "shared"
        ),
        make_api_page(f"{LOADED_AT} 02:00", "properties", {"properties": properties}),
        make_api_page(f"{LOADED_AT} 02:00", "owners", {"owners": owners}),
        make_api_page(
            f"{LOADED_AT} 02:00",
            "amenities",
            {"amenities": [{"uid": "twice", "amenity": "HAS_POOL"}]},
            "p1",
        ),
        make_api_page(
            f"{LOADED_AT} 02:00",
            "amenities",
            {"amenities": [{"uid": "twice", "amenity": "HAS_POOL"}]},
            "sold",
        ),
        make_api_page(
            f"{LOADED_AT} 03:00",
            "calendar",
            {"calendar": {"entries": calendar_entries}},
            "p1",
        ),
        make_api_page(f"{LOADED_AT} 04:00", "agencies", {"agencies": agencies}),
        make_api_page(f"{LOADED_AT} 05:00", "property_detail", {}, "p1", status=429),
        make_api_page(
            f"{LOADED_AT} 06:00",
            "reviews",
            {"reviews": [{"uid": "misfiled", "rating": 1}]},
            "p1",
        ),
    ]


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory) -> SimpleNamespace:
    """Build a warehouse without the new loads, then apply them incrementally, running all jobs concurrently."""
    base_dir = tmp_path_factory.mktemp("refresh")
    data_dir = write_tables(
        base_dir / "input", api_pages=landed_pages(), **stored_tables()
    )
    job_args = (spark, data_dir, str(base_dir / "warehouse"), data_dir)
    settings = Settings(catalog_prefix="followed_")

    def run_hourly_job(**options):
        return run_hourly(*job_args, settings=settings, **options)

    def run_hourly_after_gate_failure():
        def fail_quality_gate(model, results):
            raise ChecksFailedError(model)

        with pytest.raises(ChecksFailedError):
            run_hourly_job(gate=fail_quality_gate)
        assert (
            Warehouse(spark, job_args[2])
            .read("marts.fct_bookings")
            .where("lead_id = 'new'")
            .isEmpty()
        )
        return run_hourly_job()

    def run_all_jobs(hourly_job, snapshot_at, **options):
        options |= {"settings": settings}
        return run_concurrently(
            spark,
            hourly_job,
            lambda: run_daily(
                *job_args,
                backfill=BACKFILL,
                run_at=RUN_AT,
                snapshot_at=at(snapshot_at),
                **options,
            ),
            lambda: run_twice_monthly(*job_args, **options),
        )

    run_all_jobs(
        lambda: run_hourly_job(landed_before=at(LOADED_AT)),
        "2026-02-01",
        landed_before=at(LOADED_AT),
    )
    scanned_checks = set()
    recomputed_keys = {}
    original_update = Refresh._update

    def record_update(refresh, model):
        scope, recomputed_df = model.redo(refresh)
        if not model.only_amends:
            recomputed_keys[model.name] = set(
                collect_multiset(recomputed_df, model.key[0])
            )
        original_update(refresh, model._replace(redo=lambda _: (scope, recomputed_df)))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Refresh, "_update", record_update)
        patch.setattr(
            publish,
            "run_checks",
            lambda models, checks: scanned_checks.update(checks)
            or run_checks(models, checks),
        )
        results = run_all_jobs(run_hourly_after_gate_failure, "2026-02-03")
    warehouse = Warehouse(spark, job_args[2])
    rebuilt_models = Models(MergedTables(warehouse, data_dir), RUN_AT)
    captured = {
        "results": results,
        "scanned": scanned_checks,
        "redone": recomputed_keys,
    }
    return SimpleNamespace(
        folder=base_dir,
        hourly=run_hourly_job,
        warehouse=warehouse,
        rebuilt=rebuilt_models,
        **captured,
    )


def test_marts_and_views_match_full_rebuild_in_current_and_new_sessions(spark, updated):
    new_session = spark.newSession()
    register_names(new_session, updated.warehouse.root, "later_")

    def assert_matches_rebuild(name: str) -> None:
        expected_df = updated.rebuilt[name.partition(".")[2]]
        assert new_session.table(f"later_{name}").dtypes == expected_df.dtypes, name
        union_df = spark.table(f"followed_{name}").union(spark.table(f"later_{name}"))
        assert collect_multiset(union_df) == Counter(
            {row: 2 * count for row, count in collect_multiset(expected_df).items()}
        ), name

    views = [f"staging.{view}" for job in JOBS for view in job.staging]
    map_concurrently(
        spark,
        assert_matches_rebuild,
        {*views, *(f"marts.{mart}" for job in JOBS for mart in job.marts)},
    )
    assert not list(updated.folder.glob("warehouse/staging/**/*.parquet"))


def test_recomputes_only_affected_leads_orders_and_threads(updated):
    affected_leads = {"renamed", "resent", "unplaced", "new", "loser", "silent"}
    assert updated.redone["fct_bookings"] == {(lead,) for lead in affected_leads}
    assert updated.redone["fct_order_transactions"] == {("moving",)}
    assert updated.redone["dim_threads"] == {("shared",)}
    assert not [
        name for name in updated.warehouse.names() if name.startswith("changes.")
    ]


def test_recomputes_only_affected_properties_and_agencies_and_ignores_redeliveries(
    updated,
):
    assert updated.redone["dim_properties"] == {
        (uid,) for uid in ("p1", "sold", "unlisted", "claimed", "rated")
    }
    assert updated.redone["dim_airbnb_reviews"] == {("misfiled",)}
    assert updated.redone["dim_agencies"] == {("a",)}
    assert collect_multiset(
        updated.warehouse.read("marts.dim_agencies"),
        "agency_id",
        "total_active_properties",
    ) == multiset(("a", 3), ("c", 3))
    properties_df = updated.warehouse.read("marts.dim_properties").where(
        "agency_id = 'c'"
    )
    assert collect_multiset(
        properties_df, "property_id", "owner_id", "airbnb_total_reviews_count"
    ) == multiset(("claimed", "late", 0), ("calm", "same", 1), ("rated", None, 0))
    closed_versions_df = updated.warehouse.read("history.properties").where(
        "valid_to IS NOT NULL"
    )
    assert collect_multiset(closed_versions_df, "property_id") == multiset(
        ("p1",), ("sold",), ("claimed",), ("rated",)
    )


def test_recorded_check_results_match_full_scan_and_only_cross_job_check_is_rescanned(
    updated,
):
    full_scan_results = collect_check_results(
        run_checks(updated.rebuilt, STAGING_CHECKS + MART_CHECKS)
    )
    recorded_failures = read_recorded_failures(updated.warehouse)
    assert recorded_failures == {
        ".".join(result[:3]): result.failures for result in full_scan_results
    }
    assert recorded_failures["stg_property_amenities.property_amenity_id.unique"] == 1
    assert recorded_failures["stg_property_owners.owner_id.relationships"] == 0
    assert recorded_failures["dim_property_policies.property_id.relationships"] == 0
    assert [check.name for check in updated.scanned] == [
        "stg_properties.agency_id.relationships"
    ]


def test_changes_propagate_to_indirectly_affected_rows(updated):
    bookings_df = updated.warehouse.read("marts.fct_bookings").where(
        "lead_id IN ('loser', 'silent')"
    )
    assert collect_multiset(
        bookings_df, "order_id", "guest_email", "internal_property_name", "agency_name"
    ) == multiset(
        (None, "loser@guests.example", "New name", "New agency"),
        (None, "found@guests.example", "New name", "New agency"),
    )
    guests_df = updated.warehouse.read("marts.dim_guests").where(
        "guest_last_name IN ('Idle', 'Payer', 'Renamed', 'New')"
    )
    assert collect_multiset(
        guests_df, "guest_last_name", "total_bookings", "total_paid_per_stays"
    ) == multiset(("Idle", 3, 10), ("Payer", 1, 0), ("New", 1, 35))


def test_history_tables_add_versions_for_changed_rows(spark, updated):
    closed_versions_df = spark.sql(
        "SELECT lead_id FROM followed_snapshots.bookings_history WHERE valid_to IS NOT NULL"
    )
    assert collect_multiset(closed_versions_df) == multiset(("renamed",), ("unplaced",))
    prices_df = spark.sql("SELECT price_amount, period FROM followed_history.pricing")
    assert collect_multiset(prices_df) == multiset(
        (50, "open"), (50, "open"), (50, "2026-02"), (60, "open"), (1, "open")
    )


def test_ledger_records_every_load(spark, updated):
    loads_df = spark.sql(
        "SELECT hour(loaded_at), load_state, array_join(merged_by, ' ') FROM followed_raw.loads"
    )
    merged_loads = [
        *enumerate(
            ["bookings", "messages", "properties", "calendar", "agency_records"]
        ),
        (6, "reviews"),
    ]
    assert collect_multiset(loads_df) == multiset(
        *((hour, "committed", loader) for hour, loader in merged_loads),
        (5, "aborted", ""),
    )


def test_null_counts_stay_accurate_without_full_scan(updated):
    not_null_checks = [
        check
        for check in JOBS[0].checks + JOBS[1].checks
        if check in MART_CHECKS and check.test == "not_null"
    ]
    full_scan_results = set(
        collect_check_results(run_checks(updated.rebuilt, not_null_checks))
    )
    assert full_scan_results <= {
        check for result in updated.results for check in result.checks
    }
    assert {
        ("fct_bookings", "agency_id", "not_null", 1),
        ("fct_pricing", "calendar_date", "not_null", 2),
    } < full_scan_results
    assert updated.scanned and updated.scanned.isdisjoint(not_null_checks)


def test_run_without_new_loads_writes_nothing_and_reports_same_check_results(updated):
    def read_disk_state():
        return (
            set(updated.folder.glob("warehouse/*/*/*")),
            (updated.folder / "warehouse" / POINTER_FILE).read_text(),
        )

    state_before = read_disk_state()
    assert updated.hourly().checks == updated.results[0].checks
    assert read_disk_state() == state_before


def test_incremental_refresh_of_sample_loads_with_small_buckets_matches_full_rebuild(
    spark, damaged, tmp_path, settings
):
    settings({BUCKET_SETTING: "40000"})
    job_args = (spark, damaged, str(tmp_path), damaged)
    job_settings = Settings(catalog_prefix="sampled_")
    for landed_before in (at("2026-02-10"), at("2026-03-01")):
        run_daily_job = partial(
            run_daily, backfill=BACKFILL, run_at=RUN_AT, snapshot_at=landed_before
        )
        options = {"settings": job_settings, "landed_before": landed_before}
        map_concurrently(
            spark,
            lambda job: job(*job_args, **options),
            [run_hourly, run_daily_job, run_twice_monthly],
        )

    warehouse = Warehouse(spark, str(tmp_path))
    rebuilt_models = Models(MergedTables(warehouse, damaged), RUN_AT)
    rebuilt_models.share("stg_threads", "identified_leads", "stg_properties")
    assert all(
        warehouse.describe(name).buckets > 1
        for name in ("raw.raw_messages", "marts.fct_bookings")
    )

    def assert_matches_rebuild(mart: str) -> None:
        assert collect_multiset(
            spark.table(f"sampled_marts.{mart}")
        ) == collect_multiset(rebuilt_models[mart]), mart

    map_concurrently(
        spark,
        assert_matches_rebuild,
        marts := {mart for job in JOBS for mart in job.marts},
    )
    for mart in marts:
        rebuilt_models[mart] = warehouse.read(f"marts.{mart}")
    full_scan_results = collect_check_results(
        run_checks(rebuilt_models, STAGING_CHECKS + MART_CHECKS)
    )
    assert {
        ".".join(result[:3]): result.failures for result in full_scan_results
    } == read_recorded_failures(warehouse)
