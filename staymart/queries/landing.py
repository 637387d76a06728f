"""Queries that report on the landed API pages and on the result of each ingestion step."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymart.discovery import flatten, normalize
from staymart.discovery.evolve import evolve_table
from staymart.discovery.fields import field_name, count_non_null_values
from staymart.functions.sql import is_in
from staymart.ingest import cursors, messages, triage, usage
from staymart.ingest.bookings import (
    BOOKINGS_LOADER,
    compute_load_deltas,
    extract_bookings,
)
from staymart.ingest.merged import MergedTables
from staymart.ingest.properties import get_accepted_sync_requests, save_sync_dates
from staymart.ingest.records import Landed, read_landed
from staymart.ingest.repair import (
    LEAD_ASSIGNEE_RULE,
    PROPERTY_OWNER_RULE,
    EnrichedKeys,
    RepairRule,
    compute_enrichment_coverage,
    build_repair_report,
)
from staymart.ingest.sync import SYNCED_FEEDS, Backfill, build_sync_report, work_due
from staymart.operators.frames import extend, project, union_all
from staymart.queries.defaults import BACKFILL, TODAY, scratch_warehouse
from staymart.sources.raw import RawTables, read_table


def _load_landed_pages(spark: SparkSession, data_dir: str, *endpoints: str) -> Landed:
    pages_df = read_table(spark, data_dir, "api_pages")
    return read_landed(pages_df, endpoints) if endpoints else read_landed(pages_df)


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed request as ok, empty, partial, skipped or abort, and flag loads that must be discarded."""
    return triage.build_triage_report(read_table(spark, data_dir, "api_pages"))


def api_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, retries and failures per load and endpoint against the API's hourly quota."""
    return usage.compute_api_usage(read_table(spark, data_dir, "api_pages"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per usable record in the landed pages, with its position, uid and raw JSON."""
    records_df = _load_landed_pages(spark, data_dir).records
    return project(
        records_df,
        "page_id",
        "position",
        *triage.REQUEST_KEY_COLUMNS,
        "page_no",
        record_uid="uid",
        record="record",
    )


def sync_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the lead, property and thread cursors advance with each load, and save the final cursors."""
    feeds = list(cursors.CURSOR_RULES)
    records_df = _load_landed_pages(spark, data_dir, *feeds).stored().records
    tables = MergedTables(scratch_warehouse(spark), data_dir)
    load_cursors = cursors.compute_load_cursors(records_df, tables, feeds)
    with tables.warehouse.transaction():
        tables.save_state(
            **{feed: cursors.get_final_cursor(load_cursors, feed) for feed in feeds}
        )
    return cursors.build_cursor_report(records_df, load_cursors, feeds)


def changed_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threads whose messages each load should ingest: those with a lead that changed since the cursor."""
    records_df = _load_landed_pages(spark, data_dir, "threads").stored().records
    return messages.get_changed_threads(
        records_df,
        cursors.compute_load_cursors(
            records_df, RawTables(spark, data_dir), ["threads"]
        ),
    )


def repair_nested_fields(
    spark: SparkSession,
    data_dir: str,
    rules: tuple[RepairRule, ...] = (LEAD_ASSIGNEE_RULE, PROPERTY_OWNER_RULE),
) -> DataFrame:
    """Report missing lead assignee and property owner IDs, and which of them the detail records repair."""
    endpoints = {
        endpoint: None
        for rule in rules
        for endpoint in (rule.endpoint, rule.detail_endpoint)
    }
    return build_repair_report(
        _load_landed_pages(spark, data_dir, *endpoints).stored().records, *rules
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add leads with a landed detail record to the saved enriched keys, and report coverage of the leads table."""
    tables = MergedTables(scratch_warehouse(spark), data_dir)
    ingested_leads_df = extract_bookings(
        _load_landed_pages(spark, data_dir, "leads", "lead_detail").stored().records,
        tables,
    ).rows["raw_leads"]
    enriched_keys = EnrichedKeys(tables, "leads")
    previous_keys = enriched_keys.read()
    with tables.warehouse.transaction():
        tables.save_state(**enriched_keys.additions(ingested_leads_df))
    return compute_enrichment_coverage(
        union_all([tables.initial.deliveries("raw_leads"), ingested_leads_df]),
        previous_keys,
        enriched_keys.read(),
    )


def load_delta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report processed, inserted, updated and resulting total row counts per booking load and table."""
    raw = RawTables(spark, data_dir)
    return compute_load_deltas(
        extract_bookings(
            _load_landed_pages(spark, data_dir, *BOOKINGS_LOADER.endpoints)
            .stored()
            .records,
            raw,
        ),
        raw,
    )


def sync_work_due(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    backfill: Backfill | None = BACKFILL,
) -> DataFrame:
    """Return the daily fetch plan: the calendar range and the review and score refreshes due for each property."""
    raw = RawTables(spark, data_dir)
    return work_due(
        raw.deliveries("raw_properties"), raw.table("sync_state"), today, backfill
    )


def advance_sync_state(
    spark: SparkSession, data_dir: str, backfill: Backfill | None = BACKFILL
) -> DataFrame:
    """Advance and save each property's sync dates for the requests that were due and succeeded."""
    tables = MergedTables(scratch_warehouse(spark), data_dir)
    accepted_requests = get_accepted_sync_requests(
        _load_landed_pages(spark, data_dir, *SYNCED_FEEDS),
        tables,
        SYNCED_FEEDS,
        backfill,
    )
    with tables.warehouse.transaction():
        save_sync_dates(tables, accepted_requests, SYNCED_FEEDS)
    return build_sync_report(
        [tables.state(feed) for feed in SYNCED_FEEDS], accepted_requests
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per endpoint with an inferred schema, and report each column's type and non-null count."""
    return normalize.normalize_records(
        scratch_warehouse(spark), _load_landed_pages(spark, data_dir).stored().records
    )


def flatten_records(
    spark: SparkSession,
    data_dir: str,
    endpoints: tuple[str, ...] = ("calendar", "agencies", "employees"),
) -> DataFrame:
    """Write nested records as flattened parent and child tables, and report each column's non-null count."""
    records_df = _load_landed_pages(spark, data_dir, *endpoints).stored().records
    non_null_counts_df = count_non_null_values(
        spark, flatten.flatten_records(scratch_warehouse(spark), records_df, endpoints)
    )
    return extend(non_null_counts_df, column_name=field_name("column_name"))


def leads_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed leads, adding a column for each new field, and list the evolved table's columns."""
    existing_df = RawTables(spark, data_dir).current("raw_leads")
    records_df = _load_landed_pages(spark, data_dir, "leads").stored().records
    evolved_df = evolve_table(
        scratch_warehouse(spark), records_df, "leads", existing_df
    )
    is_new = f"NOT {is_in('column_name', existing_df.columns)} AS is_new"
    return count_non_null_values(spark, {"leads": evolved_df}).selectExpr(
        "column_name", is_new, "row_count", "filled_count"
    )
