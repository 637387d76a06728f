"""End-to-end tests for the scheduled jobs: idempotency, quality gates and warehouse bootstrapping."""

from collections import Counter
from datetime import date

import pytest

from staymart.__main__ import main
from staymart.ingest.loads import apply_loads
from staymart.ingest.merged import MergedTables
from staymart.ingest.properties import REVIEWS_LOADER
from staymart.jobs.full_build import MARTS, STAGING_VIEWS, build_warehouse
from staymart.jobs.monitoring import (
    StaleSourcesError,
    check_freshness,
    publish_fetch_plan,
)
from staymart.jobs.publish import ChecksFailedError, stop_on_failure
from staymart.jobs.scheduled import run_daily, run_hourly, run_twice_monthly
from staymart.quality.suites import MART_CHECKS, STAGING_CHECKS
from staymart.queries import jobs
from staymart.queries.defaults import BACKFILL, RUN_AT
from staymart.queries.quality import mart_quality_report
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


def snapshot_tables(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        name: Counter(map(repr, collect_dicts(warehouse.read(name))))
        for name in warehouse.names()
    }


def booked(uid: str, **fields) -> dict:
    return {
        "uid": uid,
        "status": "BOOKED",
        "metadata": {"updatedUtcDateTime": "2026-02-01"},
        **fields,
    }


def home(name: str) -> dict:
    return {"uid": "p", "name": name, "updatedUtcDateTime": "2026-02-01"}


def test_quality_suites_have_no_duplicate_checks():
    assert (
        (len(set(STAGING_CHECKS)), len(set(MART_CHECKS)))
        == (len(STAGING_CHECKS), len(MART_CHECKS))
        == (81, 44)
    )


def test_jobs_are_idempotent_on_shared_warehouse(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    job_dirs = (data_dir, str(tmp_path), data_dir)

    def run_all():
        return [
            run_twice_monthly(spark, *job_dirs),
            run_daily(spark, *job_dirs, backfill=BACKFILL, run_at=RUN_AT),
            run_hourly(spark, *job_dirs),
        ]

    results = run_all()
    snapshot = snapshot_tables(results[-1].warehouse)
    assert {f"marts.{name}" for name in MARTS} <= set(snapshot)
    assert all(
        snapshot[f"history.{name}"]
        for name in ("bookings", "properties", "pricing", "promo_codes")
    )
    assert len({check[:3] for result in results for check in result.checks}) == len(
        STAGING_CHECKS + MART_CHECKS
    )
    assert snapshot_tables(run_all()[-1].warehouse) == snapshot


@pytest.mark.parametrize(
    ("agency", "failing"),
    [
        ("unknown", ["stg_employees", "dim_employees"]),
        ("without homes", ["dim_employees"]),
    ],
)
def test_strict_gate_keeps_raw_loads_but_blocks_marts(spark, tmp_path, agency, failing):
    pages = [
        make_api_page(
            "2026-02-01",
            "employees",
            {"employees": [{"uid": "e", "agencyUid": agency}]},
        ),
        make_api_page(
            "2026-02-01",
            "agencies",
            {"agencies": [{"uid": "without homes", "name": "A", "currency": "EUR"}]},
        ),
    ]
    landing_dir = write_tables(tmp_path / "landing", api_pages=pages)
    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(
        ChecksFailedError, match=f"{failing[0]} fails relationships on agency_id"
    ):
        run_twice_monthly(spark, landing_dir, warehouse_dir, gate=stop_on_failure)
    assert Warehouse(spark, warehouse_dir).has("raw.employees") and not Warehouse(
        spark, warehouse_dir
    ).has("marts.dim_employees")

    warehouse, checks = run_twice_monthly(spark, landing_dir, warehouse_dir)
    failed_checks = [check for check in checks if check.failures]
    assert failed_checks == [
        (name, "agency_id", "relationships", 1) for name in failing
    ]
    assert warehouse.read("marts.dim_employees").count() == 1


def test_mart_gate_failure_rolls_back_history_snapshot(spark, tmp_path):
    def fail_on_bookings(model, results):
        if model == "fct_bookings":
            raise ChecksFailedError(model)

    landing_dir = write_tables(
        tmp_path / "landing",
        api_pages=[make_api_page("2026-02-02", "leads", {"leads": [booked("a")]})],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(ChecksFailedError):
        run_hourly(spark, landing_dir, warehouse_dir, gate=fail_on_bookings)
    assert not [
        name
        for name in Warehouse(spark, warehouse_dir).names()
        if name.startswith(("marts.", "history."))
    ]
    assert collect_multiset(spark.table("staging.stg_leads"), "lead_id") == multiset(
        ("a",)
    )


def test_mart_quality_report_raises_with_strict_gate(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_leads=[make_raw_row(uid="a", agency_uid="known")]
    )
    with pytest.raises(
        ChecksFailedError, match="fct_bookings fails not_null on property_id$"
    ):
        mart_quality_report(spark, data_dir, gate=stop_on_failure)


def test_cli_bootstraps_new_warehouse(spark, tmp_path):
    # The guest and the calling code are synthetic.
    guest = {"lastName": "Nobody", "phoneNumber": "+20 100 123 4567"}
    pages = [
        make_api_page(
            "2026-02-02",
            "leads",
            {"leads": [booked("a", guestInformation=guest, source="FORM")]},
        ),
        make_api_page(
            "2026-02-02 00:03",
            "lead_messages",
            {"messages": [{"uid": "m", "threadUid": "t"}]},
            "a",
        ),
    ]
    landing_dir = write_tables(tmp_path / "landing", api_pages=pages)
    warehouse_dir = str(tmp_path / "warehouse")
    codes_path = tmp_path / "codes.csv"
    codes_path.write_text(
        "country_name,iso_2,calling_code,expected_regex\nNilea,XA,20,^1[0-9]{9}$\n"
    )

    main(["seed", str(codes_path), "--warehouse", warehouse_dir])
    main(
        [
            "hourly",
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse_dir,
            "--website-sources",
            "FORM",
        ]
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_multiset(
        warehouse.read("marts.fct_bookings"), "lead_source", "thread_id"
    ) == multiset(("DIRECT_WEBSITE", "t"))
    assert collect_multiset(
        warehouse.read("marts.dim_guests"), "inferred_country", "is_valid"
    ) == multiset(("Nilea", True))


def test_fetch_plan_and_freshness_reflect_applied_loads(spark, warehouse, tmp_path):
    pages = [make_api_page("2026-02-02", "reviews", {"reviews": [{"uid": "r"}]}, "p")]
    data_dir = write_tables(
        tmp_path / "input", raw_properties=[make_raw_row(uid="p")], api_pages=pages
    )
    tables = MergedTables(warehouse, data_dir)
    apply_loads(tables, tables.table("api_pages"), [REVIEWS_LOADER])

    plan_df = publish_fetch_plan(
        spark, warehouse.root, data_dir, BACKFILL, today=date(2026, 2, 2)
    )
    assert collect_multiset(plan_df, "feed", "is_backfill") == multiset(
        ("calendar", True), ("scores", False)
    )
    with pytest.raises(StaleSourcesError, match="raw_properties") as exc_info:
        check_freshness(spark, warehouse.root, data_dir, as_of=at("2026-02-03"))
    assert "raw_property_reviews" not in str(exc_info.value)


def test_cli_fails_fast_when_backfill_exceeds_limit(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "daily",
                "--landing",
                "unused",
                "--warehouse",
                "unused",
                "--backfill",
                "2020-01-01",
                "2025-12-31",
            ]
        )
    assert "may span 1096 days" in capsys.readouterr().err


def test_full_build_replaces_catalog_tables_and_views(spark, tmp_path):
    for lead_ids in (["a", "b"], ["c"]):
        raw_dir = write_tables(
            tmp_path / lead_ids[0],
            raw_leads=[make_raw_row(uid=uid) for uid in lead_ids],
        )
        result = build_warehouse(spark, raw_dir, str(tmp_path / "warehouse"))
        assert len(result.checks) == len(STAGING_CHECKS) + len(MART_CHECKS)
        for name in ("marts.fct_bookings", "staging.stg_leads"):
            assert (
                sorted(
                    row.lead_id
                    for row in spark.sql(f"SELECT lead_id FROM {name}").collect()
                )
                == lead_ids
            )
    assert {
        spark.catalog.getTable(f"staging.{name}").tableType for name in STAGING_VIEWS
    } == {"VIEW"}


def test_catalog_reflects_latest_run_and_property_rename_propagates_to_bookings(
    spark, tmp_path
):
    pages = [
        make_api_page(
            "2026-02-02 01:00",
            "leads",
            {"leads": [booked("a", propertyUid="p"), booked("b")]},
        ),
        make_api_page(
            "2026-02-02 02:00", "properties", {"properties": [home("Old name")]}
        ),
        make_api_page("2026-02-12 01:00", "leads", {"leads": [booked("c")]}),
        make_api_page(
            "2026-02-12 02:00", "properties", {"properties": [home("New name")]}
        ),
    ]
    report_df = jobs.shared_warehouse_runs(
        spark, write_tables(tmp_path, api_pages=pages)
    )
    assert report_df.count() == 70
    assert collect_multiset(
        report_df.where("model IN ('stg_leads', 'fct_bookings', 'dim_employees')")
    ) == multiset(
        (1, "staging", "stg_leads", 2, 2, 3, None),
        (1, "marts", "fct_bookings", 2, 2, 3, None),
        (1, "marts", "dim_employees", 0, 0, 0, None),
        (2, "staging", "stg_leads", 3, 2, 5, None),
        (2, "marts", "fct_bookings", 3, 2, 5, 2),
        (2, "marts", "dim_employees", 0, 0, 0, 0),
    )


def test_new_deployment_uses_custom_settings_and_default_calling_codes(spark, tmp_path):
    # The guests are synthetic.
    relay_guest = {
        "lastName": "Nobody",
        "email": "xx@relay.guest.example",
        "phoneNumber": "+351 912 345 678",
    }
    leads = [
        booked(
            "a", source="DIRECT_MANUAL", propertyUid="p", guestInformation=relay_guest
        ),
        booked(
            "b",
            source="PLATFORM_API",
            guestInformation={"email": "xx@staffmail.example"},
        ),
    ]
    pages = [
        make_api_page("2026-02-02", "leads", {"leads": leads}),
        make_api_page("2026-02-03", "properties", {"properties": [home("Hut")]}),
    ]
    data_dir = write_tables(
        tmp_path, api_pages=pages, raw_leads=[make_raw_row(uid="not landed")]
    )
    columns = (
        "lead_source",
        "internal_property_name",
        "guest_email",
        "inferred_country",
    )
    assert collect_multiset(
        jobs.first_run_warehouse(spark, data_dir), *columns
    ) == multiset(
        ("DIRECT_WEBSITE", "Hut", None, "Portugal"),
        ("PLATFORM_API", None, "xx@staffmail.example", None),
    )
