"""Incremental booking load: changed leads, their orders, and those orders' transactions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.functions.sql import array_literal, literal
from staymart.ingest.cursors import (
    filter_changed_records,
    get_cursor_updates,
    get_final_cursor,
    compute_load_cursors,
)
from staymart.ingest.loads import Loader
from staymart.ingest.merged import MergedTables
from staymart.ingest.quarantine import (
    IS_MISSING_UID,
    refused,
    get_cursor_rejects,
    with_orphan_flag,
)
from staymart.ingest.records import (
    Landed,
    to_raw_rows,
    get_child_records,
    filter_with_uid,
    filter_by_endpoints,
)
from staymart.ingest.repair import LEAD_ASSIGNEE_RULE, EnrichedKeys, repair_records
from staymart.operators.frames import aggregate, project, union_all
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize


class BookingBatch(NamedTuple):
    """Extracted ``rows`` by source (not deduplicated) and the per-load lead ``cursors`` for a batch of loads."""

    rows: dict[str, DataFrame]
    cursors: DataFrame


def extract_bookings(records: DataFrame, raw_tables: RawTables) -> BookingBatch:
    """Extract each load's changed leads, with assignees repaired, along with their orders and transactions.

    A child record is linked to the parent it was fetched for, regardless of the parent named in its payload.
    """
    cursors = compute_load_cursors(records, raw_tables, ["leads"])
    repaired_leads = repair_records(
        filter_with_uid(filter_changed_records(records, cursors, "leads")),
        records,
        LEAD_ASSIGNEE_RULE,
    )
    leads = materialize(
        to_raw_rows(repaired_leads, "raw_leads", "got_detail", assignee="repaired")
    )
    orders = filter_with_uid(get_child_records(records, "orders", leads))
    transactions = filter_with_uid(get_child_records(records, "transactions", orders))
    rows_by_source = {
        "raw_leads": leads,
        "raw_orders": to_raw_rows(orders, "raw_orders", lead_uid="parent_uid"),
        "raw_transactions": to_raw_rows(
            transactions, "raw_transactions", order_uid="parent_uid"
        ),
    }
    return BookingBatch(rows_by_source, cursors)


def load_bookings(landed: Landed, tables: MergedTables) -> DataFrame:
    """Upsert the three tables, then save the leads cursor and the ids of leads enriched with a detail record."""
    batch = extract_bookings(landed.records, tables)
    insert_counts = tables.merge(**batch.rows)
    enriched_keys = EnrichedKeys(tables, "leads").additions(batch.rows["raw_leads"])
    tables.save_state(leads=get_final_cursor(batch.cursors, "leads"), **enriched_keys)
    return union_all([insert_counts, get_cursor_updates(batch.cursors)])


def refuse_bookings(landed: Landed, tables: MergedTables) -> DataFrame:
    """Return quarantine rows for the leads, orders and transactions that ``extract_bookings`` rejects."""
    rows_by_source, cursors = extract_bookings(landed.records, tables)
    parents = {
        "orders": rows_by_source["raw_leads"],
        "transactions": rows_by_source["raw_orders"],
    }
    children = union_all(
        with_orphan_flag(
            filter_by_endpoints(landed.records, endpoint), parents[endpoint]
        )
        for endpoint in parents
    )
    rejected_leads = get_cursor_rejects(landed.records, cursors, "leads")
    return union_all(
        [
            rejected_leads,
            refused(children, no_key=IS_MISSING_UID, no_parent="is_orphan"),
        ]
    )


BOOKINGS_LOADER = Loader(
    name="bookings",
    endpoints=("leads", "lead_detail", "orders", "transactions"),
    sources=("raw_leads", "raw_orders", "raw_transactions"),
    apply=load_bookings,
    refuse=refuse_bookings,
    cursor="leads",
)


def compute_load_deltas(batch: BookingBatch, raw_tables: RawTables) -> DataFrame:
    """Compute processed, inserted, updated and running row counts per table for each load with an extracted lead.

    A uid counts as inserted by the first load that extracts it, so no merge is needed to compute the counts.
    """
    # Existing rows have a null loaded_at, so they sort first and provide the initial row count.
    all_keys = union_all(
        keys
        for table_name, rows in batch.rows.items()
        for keys in (
            project(rows, "uid", "loaded_at", table_name=literal(table_name)),
            project(
                raw_tables.deliveries(table_name), "uid", table_name=literal(table_name)
            ),
        )
    )
    uid_counts = project(
        aggregate(all_keys, ["table_name", "uid", "loaded_at"], processed="count(*)"),
        "table_name",
        "loaded_at",
        "processed",
        is_new="row_number() OVER (PARTITION BY table_name, uid ORDER BY loaded_at) = 1",
    )
    loads = batch.rows["raw_leads"].select("loaded_at").distinct()
    zero_counts = loads.selectExpr(
        "loaded_at",
        f"explode({array_literal(batch.rows)}) AS table_name",
        "0L AS processed",
    )
    load_counts = aggregate(
        union_all([uid_counts, zero_counts]),
        ["table_name", "loaded_at"],
        processed="sum(processed)",
        new="count_if(is_new)",
    )
    running_total = "sum(new) OVER (PARTITION BY table_name ORDER BY loaded_at)"
    return project(
        load_counts,
        "loaded_at",
        "table_name",
        rows_processed="processed",
        rows_before=f"{running_total} - new",
        rows_after=running_total,
        rows_inserted="new",
        rows_updated="processed - new",
    ).where("loaded_at IS NOT NULL")
