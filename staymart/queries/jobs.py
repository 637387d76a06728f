"""Queries that run each job end to end and summarize the tables it publishes."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession

from staymart.ingest.quarantine import read_quarantine
from staymart.jobs.backfill import bootstrap_warehouse
from staymart.jobs.full_build import build_warehouse, describe_marts
from staymart.jobs.monitoring import build_model_report, get_published_models
from staymart.jobs.names import describe_catalog_tables
from staymart.jobs.recovery import run_recovery_drill
from staymart.jobs.scheduled import (
    JOBS,
    merge_landed,
    run_daily,
    run_hourly,
    run_twice_monthly,
)
from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.joins import lookup_join
from staymart.queries.defaults import (
    BACKFILL,
    EARLIER_SNAPSHOTS,
    FIRST_CYCLE_UNTIL,
    RUN_AT,
    scratch_settings,
)
from staymart.session import run_concurrently
from staymart.settings import Settings
from staymart.sources.scratch import materialize, scratch_folder
from staymart.sources.warehouse import Warehouse

# Settings for an agency whose guests use relay email addresses and whose staff enter website bookings manually.
NEW_AGENCY_SETTINGS = Settings(
    blocked_email_fragments=("relay.guest",), website_sources=("DIRECT_MANUAL",)
)


def _sandbox_job_args(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> dict:
    """Return the kwargs to run a scheduled job on ``data_dir`` with an isolated warehouse and catalog prefix."""
    dirs = {
        "landing_dir": data_dir,
        "initial_dir": data_dir,
        "warehouse_dir": scratch_folder(spark, "warehouse"),
    }
    return {"spark": spark, "settings": scratch_settings(settings), **dirs}


def hourly_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job and return one row per booking with its revenue, net payments and thread metrics."""
    warehouse = run_hourly(**_sandbox_job_args(spark, data_dir)).warehouse
    bookings_df = warehouse.read("marts.fct_bookings").select(
        "lead_id",
        "order_id",
        "thread_id",
        "guest_id",
        "assignee_id",
        "lead_current_status",
        "gross_revenue",
    )
    payments_df = warehouse.read("marts.fct_order_transactions").select(
        "order_id", "net_transaction_amount"
    )
    threads_df = warehouse.read("marts.dim_threads").select(
        "thread_id", "lead_id", "total_message_count", "avg_staff_response_time_minutes"
    )
    return lookup_join(
        lookup_join(bookings_df, payments_df, ["order_id"]),
        threads_df,
        ["thread_id", "lead_id"],
    )


def daily_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return one row per property with selected metrics from each property mart."""
    warehouse = run_daily(
        **_sandbox_job_args(spark, data_dir), backfill=BACKFILL, run_at=RUN_AT
    ).warehouse
    summary_df = warehouse.read("marts.dim_properties").select(
        "property_id",
        "public_property_name",
        "owner_id",
        "booking_dot_com_status",
        "base_daily_rate",
        "airbnb_average_review_score",
        "airbnb_total_reviews_count",
    )
    pricing_df = warehouse.read("marts.fct_pricing")
    for metrics_df in (
        warehouse.read("marts.dim_property_amenities").select(
            "property_id", "has_wifi"
        ),
        warehouse.read("marts.dim_property_policies").select(
            "property_id", "is_pet_friendly"
        ),
        warehouse.read("marts.dim_booking_dot_com_reviews").select(
            "property_id", "overall_score"
        ),
        aggregate(
            pricing_df,
            ["property_id"],
            calendar_days="count(*)",
            booked_days="count_if(is_booked)",
        ),
    ):
        summary_df = summary_df.join(metrics_df, "property_id", "left")
    return summary_df.fillna(0, ["calendar_days", "booked_days"])


def twice_monthly_agency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twice-monthly job and return employee, active promo and promo version counts per agency."""
    warehouse = run_twice_monthly(**_sandbox_job_args(spark, data_dir)).warehouse
    summary_df = warehouse.read("marts.dim_agencies").select(
        "agency_id", "agency_name", "phone_number", "total_active_properties"
    )
    dfs_by_metric = {
        "employee_count": warehouse.read("marts.dim_employees"),
        "active_promo_codes": warehouse.read("marts.dim_promo_codes").where(
            "promo_status = 'ACTIVE'"
        ),
        "promo_versions": warehouse.read("history.promo_codes"),
    }
    for metric, df in dfs_by_metric.items():
        summary_df = summary_df.join(
            aggregate(df, ["agency_id"], **{metric: "count(*)"}), "agency_id", "left"
        )
    return summary_df.fillna(0, list(dfs_by_metric))


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the whole warehouse under an isolated catalog prefix. Return one row per published mart."""
    settings = scratch_settings()
    build_warehouse(
        spark,
        data_dir,
        scratch_folder(spark, "warehouse"),
        settings=settings,
        run_at=RUN_AT,
    )
    return describe_marts(spark, settings.catalog_prefix)


def shared_warehouse_runs(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_CYCLE_UNTIL
) -> DataFrame:
    """Run the three jobs on one warehouse in two cycles, splitting loads at ``cutoff``, and report on each cycle."""
    job_args = _sandbox_job_args(spark, data_dir)
    reports = []
    previous_warehouse = None
    for cycle, landed_before in enumerate([cutoff, None]):
        cycle_args = job_args | {"landed_before": landed_before}
        snapshot_at = cutoff + timedelta(weeks=cycle)
        results = [
            run_hourly(**cycle_args),
            run_daily(
                **cycle_args, backfill=BACKFILL, run_at=RUN_AT, snapshot_at=snapshot_at
            ),
            run_twice_monthly(**cycle_args),
        ]
        models = get_published_models(spark, job_args["settings"].catalog_prefix)
        report_df = build_model_report(
            models,
            [check for result in results for check in result.checks],
            previous_warehouse,
        )
        reports.append(
            materialize(report_df.selectExpr(f"{cycle + 1} AS round_no", "*"))
        )
        previous_warehouse = results[-1].warehouse
    return union_all(reports)


def first_run_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = NEW_AGENCY_SETTINGS
) -> DataFrame:
    """Initialize a warehouse from landed pages only. Return one row per booking with the guest's phone country."""
    job_args = _sandbox_job_args(spark, data_dir, settings) | {"initial_dir": None}
    run_twice_monthly(**job_args)
    run_daily(**job_args, backfill=BACKFILL, run_at=RUN_AT)
    warehouse = run_hourly(**job_args).warehouse
    bookings_df = warehouse.read("marts.fct_bookings").select(
        "lead_id",
        "order_id",
        "thread_id",
        "internal_property_name",
        "agency_name",
        "lead_source",
        "lead_current_status",
        "guest_id",
        "guest_email",
        "guest_phone_number",
        "gross_revenue",
    )
    countries_df = warehouse.read("marts.dim_guests").select(
        "guest_id", "phone_country_code", "inferred_country"
    )
    return lookup_join(
        bookings_df, countries_df.dropDuplicates(["guest_id"]), ["guest_id"]
    )


def concurrent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three jobs and a second hourly job concurrently. Return one row per booking, enriched from five marts."""
    job_args = _sandbox_job_args(spark, data_dir)
    start_barrier = Barrier(4)
    daily_job = partial(run_daily, backfill=BACKFILL, run_at=RUN_AT)

    def run_job(job: Callable[..., object]) -> None:
        start_barrier.wait()
        job(**job_args)

    run_concurrently(
        spark,
        *(
            partial(run_job, job)
            for job in (run_hourly, daily_job, run_twice_monthly, run_hourly)
        ),
    )
    read_mart = Warehouse(spark, job_args["warehouse_dir"]).read
    summary_df = read_mart("marts.fct_bookings").select(
        "lead_id",
        "order_id",
        "property_id",
        "agency_id",
        "internal_property_name",
        "agency_name",
        "lead_current_status",
        "gross_revenue",
        "thread_id",
        "assignee_id",
    )
    for name, join_keys, columns in (
        ("fct_order_transactions", ["order_id"], ["net_transaction_amount"]),
        ("dim_threads", ["thread_id", "lead_id"], ["total_message_count"]),
        (
            "dim_properties",
            ["property_id"],
            ["base_daily_rate", "airbnb_total_reviews_count"],
        ),
        (
            "dim_agencies",
            ["agency_id"],
            ["phone_number AS agency_phone_number", "total_active_properties"],
        ),
    ):
        summary_df = lookup_join(
            summary_df,
            read_mart(f"marts.{name}").selectExpr(*join_keys, *columns),
            join_keys,
        )
    roles_df = project(
        read_mart("marts.dim_employees"),
        assignee_id="employee_id",
        assignee_role="employee_role",
    )
    return lookup_join(summary_df, roles_df, ["assignee_id"]).drop(
        "thread_id", "assignee_id"
    )


def warehouse_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse in the SQL catalog, then merge all loads without republishing.

    Return one row per catalog table or view, as read through SQL after the merge.
    """
    job_args = _sandbox_job_args(spark, data_dir)
    bootstrap_warehouse(
        spark,
        data_dir,
        job_args["warehouse_dir"],
        EARLIER_SNAPSHOTS,
        RUN_AT,
        job_args["settings"],
    )
    merge_landed(**job_args, backfill=BACKFILL)
    table_names = [
        *(f"raw.{source}" for job in JOBS for source in job.sources),
        "raw.loads",
        *(f"staging.{view}" for job in JOBS for view in job.staging),
        *(
            f"snapshots.{name}_history"
            for name in ("bookings", "properties", "pricing", "promo_codes")
        ),
    ]
    return describe_catalog_tables(
        spark, table_names, job_args["settings"].catalog_prefix
    )


def rejected_records_quarantine(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_CYCLE_UNTIL
) -> DataFrame:
    """Merge loads in two batches split at ``cutoff``, with quarantine enabled. Return one row per rejected record."""
    job_args = _sandbox_job_args(spark, data_dir, Settings(quarantine=True))
    for landed_before in (cutoff, None):
        merge_landed(**job_args, landed_before=landed_before, backfill=BACKFILL)
    return read_quarantine(Warehouse(spark, job_args["warehouse_dir"]))


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt booking ingestion mid-load and resume it. Return one row per load from the ledger."""
    return run_recovery_drill(
        spark, data_dir, scratch_folder(spark, "warehouse"), data_dir
    )
