"""Queries that run each loader on the landed API pages and summarize the merged tables."""

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.json import Json, parse_json
from staymart.functions.numbers import as_decimal
from staymart.ingest.agencies import AGENCY_RECORDS_LOADER
from staymart.ingest.bookings import BOOKINGS_LOADER
from staymart.ingest.loads import Loader, apply_loads
from staymart.ingest.merged import MergedTables
from staymart.ingest.messages import INCREMENTAL_MESSAGES_LOADER, get_messages_loader
from staymart.ingest.properties import (
    PROPERTIES_LOADER,
    REVIEWS_LOADER,
    build_calendar_loader,
)
from staymart.ingest.sync import Backfill
from staymart.operators.frames import extend, move_to_front, project, union_all
from staymart.plans.staging.messages import CONTENT, CREATED_AT
from staymart.queries.defaults import BACKFILL, scratch_warehouse
from staymart.sources.schemas import SOURCES

PAYLOAD = Json.column("payload")

# Payload field used as the descriptive label for each feed's records.
LABEL_FIELDS = {
    "owners": "email",
    "descriptions": "name",
    "channel_links": "url",
    "ownership": "owner.uid",
    "rules": "channels.AIRBNB",
    "amenities": "amenity",
    "channel_settings": "hotelId",
    "channel_status": "status",
    "agencies": "name",
    "employees": "role",
    "promo_codes": "code",
}


def _run_loader(spark: SparkSession, data_dir: str, loader: Loader) -> MergedTables:
    tables = MergedTables(scratch_warehouse(spark), data_dir)
    apply_loads(tables, tables.table("api_pages"), [loader])
    return tables


def bookings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed leads with their orders and transactions, and return one row per table and uid."""
    tables = _run_loader(spark, data_dir, BOOKINGS_LOADER)
    leads = extend(
        parse_json(tables.current("raw_leads"), "assignee"),
        table_name="'raw_leads'",
        parent_uid="property_uid",
        assignee_uid=Json.column("assignee").text("uid"),
    )
    orders = extend(
        tables.current("raw_orders"),
        table_name="'raw_orders'",
        parent_uid="lead_uid",
        amount="total_amount",
    )
    transactions = extend(
        tables.current("raw_transactions"),
        table_name="'raw_transactions'",
        parent_uid="order_uid",
    )
    return project(
        union_all([leads, orders, transactions]),
        "table_name",
        "uid",
        "parent_uid",
        "loaded_at",
        "status",
        amount=as_decimal("amount"),
        assignee_uid="assignee_uid",
    )


def messages_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial message load from the per-lead pages into a warehouse that has leads but no messages."""
    tables = MergedTables(scratch_warehouse(spark), data_dir, adopted=["raw_leads"])
    apply_loads(tables, tables.table("api_pages"), [get_messages_loader(tables)])
    return _summarize_messages(tables)


def messages_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages from threads updated after the sync cursor."""
    return _summarize_messages(
        _run_loader(spark, data_dir, INCREMENTAL_MESSAGES_LOADER)
    )


def properties_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed properties, their seven child feeds and all owners, and return one labelled row per record."""
    tables = _run_loader(spark, data_dir, PROPERTIES_LOADER)
    summaries = [
        project(
            tables.current("raw_properties"),
            "uid",
            "loaded_at",
            feed="'properties'",
            label="name",
        )
    ]
    for feed in PROPERTIES_LOADER.sources[1:]:
        uid_column, *record_key = SOURCES[feed].key
        summaries.append(
            project(
                _read_labelled_feed(tables, feed),
                "feed",
                "loaded_at",
                "label",
                *record_key,
                uid=uid_column
            )
        )
    return union_all(summaries).select(
        "feed", "uid", "record_key", "loaded_at", "label"
    )


def calendar_load(
    spark: SparkSession, data_dir: str, backfill: Backfill | None = BACKFILL
) -> DataFrame:
    """Upsert calendar entries for properties due for sync, and return one row per property and day."""
    calendar = _run_loader(spark, data_dir, build_calendar_loader(backfill)).current(
        "raw_property_calendar"
    )
    typed_calendar = extend(calendar, pricing__value=as_decimal("pricing__value"))
    return move_to_front(typed_calendar.drop("row_id"), "property_uid", "date")


def reviews_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert guest reviews and channel scores due for sync, and return one row per record with its score."""
    tables = _run_loader(spark, data_dir, REVIEWS_LOADER)
    reviews = extend(
        tables.current("raw_property_reviews"),
        feed="'reviews'",
        score=as_decimal("rating"),
    )
    scores = extend(
        parse_json(tables.current("scores"), "payload"),
        uid="property_uid",
        score=PAYLOAD.decimal("reviewScore.score"),
    )
    return union_all([reviews, scores]).select(
        "feed", "uid", "property_uid", "loaded_at", "score"
    )


def agency_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert agencies, employees and promo codes, and return one labelled row per record with an ``is_new`` flag."""
    tables = _run_loader(spark, data_dir, AGENCY_RECORDS_LOADER)
    merged_records = union_all(
        _read_labelled_feed(tables, feed) for feed in AGENCY_RECORDS_LOADER.sources
    )
    existing_keys = project(
        tables.initial.table("raw_agency_records"), "feed", "uid", was_stored="TRUE"
    ).distinct()
    summary = project(
        merged_records,
        "feed",
        "uid",
        "loaded_at",
        agency_uid=PAYLOAD.text("agencyUid"),
        label="label",
    )
    return project(
        summary.join(existing_keys, ["feed", "uid"], "left"),
        *summary.columns,
        is_new="was_stored IS NULL"
    )


def _read_labelled_feed(tables: MergedTables, feed: str) -> DataFrame:
    return project(
        parse_json(tables.current(feed), "payload"),
        "*",
        label=PAYLOAD.text(LABEL_FIELDS[feed]),
    )


def _summarize_messages(tables: MergedTables) -> DataFrame:
    return project(
        parse_json(tables.current("raw_messages"), "content"),
        "uid",
        "thread_uid",
        "lead_uid",
        "loaded_at",
        "status",
        "sender_type",
        created_at_utc=CREATED_AT,
        message_text=CONTENT.text("text"),
    )
