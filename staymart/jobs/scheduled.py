"""The three scheduled jobs. They share one warehouse directory, may overlap, and are idempotent.

A second run of the same job blocks until the first finishes. Different jobs merge their loads concurrently and are
serialized only while writing their marts.

``landing_dir`` holds the ``api_pages`` table. If ``landed_before`` is set, only loads that started before it are
processed. ``initial_dir`` holds any calling codes, raw tables and sync state that predate the warehouse.
``gate`` receives each model's check results and may raise to leave the marts and history tables unchanged; the
loads stay applied, and the next run picks up their changes. ``full_refresh`` rebuilds the job's marts regardless of
what changed, which is required after changing a model's code.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.ingest.agencies import (
    AGENCY_RECORDS_LOADER,
    extract_feed_records,
    load_agency_records,
)
from staymart.ingest.bookings import BOOKINGS_LOADER
from staymart.ingest.loads import Loader, apply_loads, record_unread_loads
from staymart.ingest.merged import MergedTables
from staymart.ingest.messages import get_messages_loader
from staymart.ingest.properties import (
    PROPERTIES_LOADER,
    REVIEWS_LOADER,
    build_calendar_loader,
)
from staymart.ingest.records import LATEST_FIRST_ORDER, Landed
from staymart.ingest.sync import Backfill
from staymart.jobs.names import register_names
from staymart.jobs.publish import Gate, Job, JobResult, log_failures, publish
from staymart.operators.ranking import first_per_key
from staymart.plans import histories, stored
from staymart.plans.models import Models
from staymart.plans.refresh import Refresh
from staymart.session import map_concurrently
from staymart.settings import Settings
from staymart.sources.raw import read_table
from staymart.sources.scratch import scratch_scope
from staymart.sources.warehouse import Warehouse

HOURLY_JOB = Job(
    "hourly",
    sources=(*BOOKINGS_LOADER.sources, "raw_messages"),
    staging=(
        "stg_leads",
        "stg_orders",
        "stg_transactions",
        "stg_threads",
        "stg_messages",
    ),
    steps=(
        (stored.THREAD_SUMMARIES, stored.PAYMENTS, stored.MESSAGES),
        (stored.BOOKINGS, stored.THREADS),
        (stored.GUESTS,),
    ),
)

DAILY_JOB = Job(
    "daily",
    sources=(
        *PROPERTIES_LOADER.sources,
        "raw_property_calendar",
        *REVIEWS_LOADER.sources,
    ),
    staging=(
        "stg_properties",
        "stg_owners",
        "stg_property_owners",
        "stg_property_amenities",
        "stg_property_descriptions",
        "stg_property_rules",
        "stg_property_calendar",
        "stg_channel_links",
        "stg_channel_status",
        "stg_channel_settings",
        "stg_channel_scores",
        "stg_airbnb_reviews",
        "stg_airbnb_data",
    ),
    steps=(
        (
            stored.PROPERTIES,
            stored.AGENCIES,
            stored.AMENITIES,
            stored.POLICIES,
            stored.PRICES,
            stored.GUEST_REVIEWS,
            stored.CHANNEL_REVIEWS,
            stored.BOOKING_LABELS,
        ),
    ),
)

TWICE_MONTHLY_JOB = Job(
    "twice_monthly",
    sources=AGENCY_RECORDS_LOADER.sources,
    staging=("stg_agencies", "stg_employees", "stg_promo_codes"),
    steps=(
        (stored.AGENCIES, stored.EMPLOYEES, stored.PROMO_CODES, stored.BOOKING_LABELS),
    ),
)

JOBS = (HOURLY_JOB, DAILY_JOB, TWICE_MONTHLY_JOB)


def run_hourly(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    initial_dir: str | None = None,
    gate: Gate = log_failures,
    settings: Settings = Settings(),
    landed_before: datetime | None = None,
    full_refresh: bool = False,
) -> JobResult:
    """Load leads, orders, transactions and messages; refresh the affected mart rows; snapshot bookings."""

    def snapshot_bookings(refresh: Refresh) -> None:
        histories.snapshot_bookings(
            refresh.warehouse, refresh.rows_to_snapshot(stored.BOOKINGS, "lead_id")
        )

    with _open_locked_tables(HOURLY_JOB, spark, warehouse_dir, initial_dir) as tables:
        _merge(
            HOURLY_JOB,
            tables,
            _read_landed_pages(spark, landing_dir, landed_before),
            _get_job_loaders(HOURLY_JOB, tables),
            settings,
        )
        models = Models(tables, settings=settings)
        return publish(
            tables.warehouse,
            HOURLY_JOB,
            models,
            gate,
            {stored.BOOKINGS: snapshot_bookings},
            full_refresh,
        )


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    initial_dir: str | None = None,
    gate: Gate = log_failures,
    settings: Settings = Settings(),
    landed_before: datetime | None = None,
    backfill: Backfill | None = None,
    run_at: datetime | None = None,
    snapshot_at: datetime | None = None,
    full_refresh: bool = False,
) -> JobResult:
    """Load properties, owners, calendars and reviews; refresh their marts; snapshot properties and prices.

    Models are timestamped with ``run_at`` (default: now), and new versions with ``snapshot_at`` (default: ``run_at``).
    """

    def snapshot_properties(refresh: Refresh) -> None:
        properties = refresh.rows_to_snapshot(stored.PROPERTIES, *stored.PROPERTIES.key)
        histories.snapshot_properties(
            refresh.warehouse, properties, snapshot_at or refresh.models.run_at
        )

    def snapshot_prices(refresh: Refresh) -> None:
        prices = refresh.rows_to_snapshot(stored.PRICES, *stored.PRICES.key)
        histories.snapshot_pricing(
            refresh.warehouse, prices, snapshot_at or refresh.models.run_at
        )

    with _open_locked_tables(DAILY_JOB, spark, warehouse_dir, initial_dir) as tables:
        _merge(
            DAILY_JOB,
            tables,
            _read_landed_pages(spark, landing_dir, landed_before),
            _get_job_loaders(DAILY_JOB, tables, backfill),
            settings,
        )
        snapshots = {
            stored.PROPERTIES: snapshot_properties,
            stored.PRICES: snapshot_prices,
        }
        return publish(
            tables.warehouse,
            DAILY_JOB,
            Models(tables, run_at, settings),
            gate,
            snapshots,
            full_refresh,
        )


def run_twice_monthly(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    initial_dir: str | None = None,
    gate: Gate = log_failures,
    settings: Settings = Settings(),
    landed_before: datetime | None = None,
    full_refresh: bool = False,
) -> JobResult:
    """Load agencies, employees and promo codes; update the promo code history per load; refresh their marts."""
    with _open_locked_tables(
        TWICE_MONTHLY_JOB, spark, warehouse_dir, initial_dir
    ) as tables:
        if not (warehouse := tables.warehouse).has("history.promo_codes"):
            with warehouse.transaction():
                histories.replay_promo_codes(
                    warehouse, tables.initial.per_load("promo_codes")
                )
        loader = replace(AGENCY_RECORDS_LOADER, apply=_load_with_promo_history)
        _merge(
            TWICE_MONTHLY_JOB,
            tables,
            _read_landed_pages(spark, landing_dir, landed_before),
            [loader],
            settings,
        )
        return publish(
            warehouse,
            TWICE_MONTHLY_JOB,
            Models(tables, settings=settings),
            gate,
            {},
            full_refresh,
        )


def merge_landed(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    initial_dir: str | None = None,
    settings: Settings = Settings(),
    landed_before: datetime | None = None,
    backfill: Backfill | None = None,
) -> None:
    """Merge the pending loads of all three jobs and re-register the raw tables that the staging views read.

    Marts and history tables are unchanged until their job next runs.
    """

    def merge_job_loads(job: Job) -> None:
        with _open_locked_tables(job, spark, warehouse_dir, initial_dir) as tables:
            _merge(
                job,
                tables,
                _read_landed_pages(spark, landing_dir, landed_before),
                _get_job_loaders(job, tables, backfill),
                settings,
            )

    map_concurrently(spark, merge_job_loads, JOBS)
    register_names(
        spark,
        warehouse_dir,
        settings.catalog_prefix,
        only={"raw", "ledger", "quarantine"},
    )


@contextmanager
def _open_locked_tables(
    job: Job, spark: SparkSession, warehouse_dir: str, initial_dir: str | None
) -> Iterator[MergedTables]:
    with scratch_scope(spark), Warehouse(spark, warehouse_dir).locked(
        job.name
    ) as warehouse:
        yield MergedTables(warehouse, initial_dir)


def _read_landed_pages(
    spark: SparkSession, landing_dir: str, landed_before: datetime | None
) -> DataFrame:
    pages = read_table(spark, landing_dir, "api_pages")
    return (
        pages.where(f"loaded_at < {literal(landed_before)}") if landed_before else pages
    )


def _get_job_loaders(
    job: Job, tables: MergedTables, backfill: Backfill | None = None
) -> list[Loader]:
    if job is HOURLY_JOB:
        return [BOOKINGS_LOADER, get_messages_loader(tables)]
    return (
        [PROPERTIES_LOADER, build_calendar_loader(backfill), REVIEWS_LOADER]
        if job is DAILY_JOB
        else [AGENCY_RECORDS_LOADER]
    )


def _merge(
    job: Job,
    tables: MergedTables,
    pages: DataFrame,
    loaders: Sequence[Loader],
    settings: Settings,
) -> None:
    """Apply a job's loads. The daily job also adds ledger entries for loads that no job reads."""
    apply_loads(tables, pages, loaders, quarantine=settings.quarantine)
    with tables.warehouse.transaction():
        tables.take_over(job.sources)
        if job is DAILY_JOB:
            record_unread_loads(
                tables.warehouse,
                pages,
                [
                    loader
                    for scheduled_job in JOBS
                    for loader in _get_job_loaders(scheduled_job, tables)
                ],
            )


def _load_with_promo_history(landed: Landed, tables: MergedTables) -> DataFrame:
    """Load agency records and update promo history in one commit, as the merged table keeps only the latest load."""
    promo_codes_per_load = first_per_key(
        extract_feed_records(landed, "promo_codes"),
        ["uid", "loaded_at"],
        LATEST_FIRST_ORDER,
    )
    histories.replay_promo_codes(tables.warehouse, promo_codes_per_load)
    return load_agency_records(landed, tables)
