"""Streaming jobs that maintain the tables in the warehouse's ``live`` layer."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from staymart.functions.json import parse_json_for_filters
from staymart.functions.sql import literal, is_in
from staymart.functions.text import surrogate_key
from staymart.ingest.pages import split_pages
from staymart.ingest.records import (
    RECORD_POSITION_COLUMNS,
    RECORD,
    to_raw_rows,
    filter_with_uid,
    filter_by_endpoints,
)
from staymart.ingest.triage import extract_records_json
from staymart.operators.frames import aggregate, project, union_all
from staymart.plans.histories import price_versions
from staymart.plans.marts.bookings import fct_order_transactions
from staymart.plans.staging.messages import CREATED_AT
from staymart.plans.staging.orders import stg_transactions
from staymart.session import map_concurrently
from staymart.sources.buckets import Layout
from staymart.sources.warehouse import Warehouse
from staymart.streaming.maintain import (
    GroupSummary,
    top_row_per_key,
    deduplicate_stream,
)
from staymart.streaming.runner import StreamJob

# Maps each streamed endpoint to overrides for columns that are not read from the record field of the same name.
STREAMED_ENDPOINTS = {
    "leads": {},
    "orders": {"lead_uid": "parent_uid", "status": RECORD.text("status")},
    "transactions": {"order_uid": "parent_uid"},
}


def _extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract the latest record for each endpoint and uid from API pages.

    A stream cannot wait for the outcome of a load, so every successful page with a complete record list is used.
    """
    successful_pages = pages.where(
        f"status = 200 AND {is_in('endpoint', STREAMED_ENDPOINTS)}"
    )
    has_record_list = f"{extract_records_json(STREAMED_ENDPOINTS).items()} IS NOT NULL"
    complete_pages = (
        parse_json_for_filters(successful_pages, "body")
        .where(has_record_list)
        .select(*pages.columns)
    )
    records = filter_with_uid(
        split_pages(complete_pages, list(STREAMED_ENDPOINTS))
    ).drop("record")
    return top_row_per_key(
        records, ["endpoint", "uid"], ["loaded_at", *RECORD_POSITION_COLUMNS]
    )


def _upsert_records(warehouse: Warehouse, records: DataFrame) -> None:
    def upsert_endpoint(endpoint: str) -> None:
        rows = to_raw_rows(
            filter_by_endpoints(records, endpoint),
            f"raw_{endpoint}",
            "parent_uid",
            **STREAMED_ENDPOINTS[endpoint],
        )
        warehouse.upsert(f"live.{endpoint}", rows, ["uid"])

    map_concurrently(warehouse.spark, upsert_endpoint, STREAMED_ENDPOINTS)


LANDED_PAGES = StreamJob(
    "landed_pages", "api_pages", _extract_page_records, _upsert_records
)
"""Maintains ``live.leads``, ``live.orders`` and ``live.transactions`` with the latest record for each uid."""


def read_live_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three ``LANDED_PAGES`` tables, with an added ``endpoint`` column."""
    return union_all(
        project(warehouse.read(f"live.{endpoint}"), "*", endpoint=literal(endpoint))
        for endpoint in STREAMED_ENDPOINTS
    )


def _thread_messages(deliveries: DataFrame) -> DataFrame:
    threaded = deliveries.where("thread_uid IS NOT NULL")
    return project(
        threaded,
        "uid",
        "loaded_at",
        "row_id",
        "sender_type",
        thread_id="thread_uid",
        sent_at=CREATED_AT,
    )


def _aggregate_thread_activity(messages: DataFrame) -> DataFrame:
    last_sender = "max_by(sender_type, struct(sent_at, uid))"
    return aggregate(
        messages,
        ["thread_id"],
        message_count="count(*)",
        first_message_at="min(sent_at)",
        last_message_at="max(sent_at)",
        last_sender_type=last_sender,
        awaits_reply=f"{last_sender} <=> 'GUEST'",
    )


def _build_summary_job(
    name: str, table: str, transform: Callable[[DataFrame], DataFrame], **options
) -> StreamJob:
    summary = GroupSummary(f"live.{name}", **options)
    return StreamJob(
        name,
        table,
        lambda deliveries: summary.in_force(transform(deliveries)),
        summary.apply,
    )


THREAD_ACTIVITY = _build_summary_job(
    "thread_activity",
    "raw_messages",
    _thread_messages,
    key=("thread_id", "uid"),
    rank=("loaded_at", "row_id"),
    choose="min_by",
    group="thread_id",
    summarise=_aggregate_thread_activity,
)
"""Maintains ``live.thread_activity``: each thread's message count, last message and whether a guest awaits a reply."""

ORDER_PAYMENTS = _build_summary_job(
    "order_payments",
    "raw_transactions",
    lambda deliveries: stg_transactions(deliveries, "loaded_at", "row_id"),
    key=("transaction_id",),
    rank=("loaded_at", "row_id"),
    group="order_id",
    summarise=fct_order_transactions,
)
"""Maintains ``live.order_payments``. A transaction that later fails or moves to another order is retracted."""

PRICING_HISTORY = _build_summary_job(
    "pricing_history",
    "raw_property_calendar",
    lambda deliveries: project(
        deliveries, "*", property_calendar_id=surrogate_key("property_uid", "date")
    ),
    key=("property_calendar_id", "loaded_at"),
    rank=("row_id",),
    group="property_calendar_id",
    summarise=price_versions,
)
"""Maintains ``live.pricing_history``. A late-arriving record may split a version or change its start time."""

_VOLUME_KEY = ["window_start", "message_channel", "sender_type"]


def _aggregate_hourly_volume(deliveries: DataFrame) -> DataFrame:
    """Compute exact distinct counts of messages and threads, counting each when first seen in an hour and group."""
    messages = project(
        deliveries,
        "uid",
        "thread_uid",
        "sender_type",
        message_channel="type",
        sent_at=CREATED_AT,
    )
    members = project(
        messages,
        "stack(2, 'message', uid, 'thread', thread_uid) AS (kind, member)",
        "message_channel",
        "sender_type",
        window_start="date_trunc('HOUR', sent_at)",
    )
    return aggregate(
        deduplicate_stream(
            members.where("window_start IS NOT NULL AND member IS NOT NULL")
        ),
        _VOLUME_KEY,
        message_count="count_if(kind = 'message')",
        thread_count="count_if(kind = 'thread')",
    ).selectExpr(
        "window_start",
        "window_start + INTERVAL 1 HOUR AS window_end",
        "* EXCEPT (window_start)",
    )


def _upsert_volume(warehouse: Warehouse, counts: DataFrame) -> None:
    warehouse.upsert(
        "live.message_volume", counts, _VOLUME_KEY, layout=Layout(("window_start",))
    )


MESSAGE_VOLUME = StreamJob(
    "message_volume", "raw_messages", _aggregate_hourly_volume, _upsert_volume
)
"""Maintains ``live.message_volume``: deduplicated message and thread counts per hour, channel and sender type."""

STREAMS = {
    job.name: job
    for job in (
        LANDED_PAGES,
        THREAD_ACTIVITY,
        ORDER_PAYMENTS,
        PRICING_HISTORY,
        MESSAGE_VOLUME,
    )
}
