"""Data quality reports and queries for inspecting the rows that fail checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.jobs.publish import Gate, apply_quality_gate, collect_check_results
from staymart.operators.frames import union_all
from staymart.quality import sources
from staymart.quality.checks import (
    find_null_values,
    find_orphaned_keys,
    find_duplicate_keys,
    run_checks,
)
from staymart.quality.suites import MART_CHECKS, STAGING_CHECKS
from staymart.queries.defaults import FRESHNESS_CHECKED_AT, load_models
from staymart.session import run_concurrently
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize

# Sources whose ``property_uid`` must reference an existing property.
PROPERTY_CHILD_SOURCES = (
    "raw_property_calendar",
    "raw_property_reviews",
    "ownership",
    "amenities",
    "channel_links",
    "descriptions",
    "rules",
    "channel_status",
    "channel_settings",
    "scores",
)


def mart_quality_report(
    spark: SparkSession, data_dir: str, gate: Gate | None = None
) -> DataFrame:
    """Return the failure count for each mart check, before any mart is published.

    A ``gate`` such as ``stop_on_failure`` is called with each mart's results and may raise to abort the caller.
    """
    models = load_models(spark, data_dir)
    shared_models = (
        "stg_threads",
        "identified_leads",
        "stg_properties",
        "stg_agencies",
        "fct_order_transactions",
    )
    _, headers = run_concurrently(
        spark, lambda: models.share(*shared_models), lambda: models.message_headers
    )
    # Headers are sufficient because no check reads message content.
    models["dim_messages"] = headers
    report = run_checks(models, MART_CHECKS)
    if gate is not None:
        report = materialize(report)
        apply_quality_gate(collect_check_results(report), gate)
    return report


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each check on the staging views."""
    return run_checks(load_models(spark, data_dir), STAGING_CHECKS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate message, guest and lead keys with their row counts."""
    models = load_models(spark, data_dir)
    return _union_by_model(
        dim_messages=find_duplicate_keys(models.dim_messages, "message_sk"),
        dim_guests=find_duplicate_keys(models.dim_guests, "guest_id"),
        fct_bookings=find_duplicate_keys(models.priced_leads, "lead_id"),
        raw_messages=find_duplicate_keys(
            models.raw.deliveries("raw_messages"), "uid", "thread_uid", "lead_uid"
        ),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads, properties, threads, messages and calendar days with nulls in required columns."""
    models = load_models(spark, data_dir)
    return _union_by_model(
        stg_leads=find_null_values(
            models.typed_leads, "lead_id", "property_id", "agency_id"
        ),
        stg_properties=find_null_values(
            models.stg_properties,
            "property_id",
            "agency_id",
            "internal_property_name",
            "property_type",
        ),
        stg_threads=find_null_values(
            models.thread_spans, "thread_sk", "created_at_utc", "last_updated_at_utc"
        ),
        dim_messages=find_null_values(
            models.dim_messages, "message_sk", "thread_id", "lead_id", "created_at_utc"
        ),
        fct_pricing=find_null_values(
            models.fct_pricing, "property_calendar_id", "calendar_date"
        ),
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned agency, owner and property foreign keys in the current rows."""
    models = load_models(spark, data_dir)
    foreign_keys_by_parent = {
        "agencies": {
            "raw_properties": (models.stg_properties, "agency_id"),
            "employees": (models.stg_employees, "agency_id"),
        },
        "owners": {"ownership": (models.stg_property_owners, "owner_id")},
        "raw_properties": {
            name: (models.raw.current(name), "property_uid")
            for name in PROPERTY_CHILD_SOURCES
        },
    }
    return union_all(
        find_orphaned_keys(
            foreign_keys, models.raw.deliveries(parent), "uid"
        ).selectExpr(
            "child", f"{literal(parent)} AS parent", "missing_key", "row_count"
        )
        for parent, foreign_keys in foreign_keys_by_parent.items()
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Return the freshness status of each scheduled source, based on the age of its latest load."""
    return sources.source_freshness(RawTables(spark, data_dir), as_of)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested row count and distinct key count for each raw source."""
    return sources.table_row_counts(RawTables(spark, data_dir))


def _union_by_model(**failures_by_model: DataFrame) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(model)} AS model", "*")
        for model, df in failures_by_model.items()
    )
