"""Daily loaders for changed properties and their child feeds, owners, and each property's calendar and reviews."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from staymart.functions.sql import literal, is_in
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
    RECORD,
    Landed,
    to_raw_rows,
    get_child_records,
    filter_with_uid,
    filter_by_endpoints,
)
from staymart.ingest.sync import Backfill, accepted_requests, compute_sync_dates
from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialize

# Feeds fetched for every changed property, each mapped to the filter condition for its records.
CHILD_FEEDS = {
    "descriptions": f"NOT {RECORD.text('locale')} <=> 'en-US'",
    "channel_links": "TRUE",
    "ownership": "TRUE",
    "rules": "TRUE",
    "amenities": "TRUE",
    "channel_settings": f"{RECORD.text('hotelId')} IS NOT NULL",
    "channel_status": "TRUE",
}

# State feed whose ``cursor_at`` is the timestamp of the load in which each property first appeared.
INSERTED_PROPERTIES = "inserted_properties"

_PROPERTY_UID_EXPR = (
    f"IF({RECORD.has('propertyUid')}, {RECORD.text('propertyUid')}, parent_uid)"
)


def load_properties(landed: Landed, tables: MergedTables) -> DataFrame:
    """Upsert changed properties, their child feeds and all owners, then save the properties cursor."""
    records = landed.records
    cursors = compute_load_cursors(records, tables, ["properties"])
    changed = materialize(
        to_raw_rows(
            filter_with_uid(filter_changed_records(records, cursors, "properties")),
            "raw_properties",
        )
    )
    first_loads = aggregate(changed, ["uid"], cursor_at="min(loaded_at)")
    new_properties = first_loads.join(
        tables.current("raw_properties"), "uid", "left_anti"
    )
    inserts = tables.merge(
        raw_properties=changed,
        owners=to_raw_rows(
            filter_with_uid(filter_by_endpoints(records, "owners")), "owners"
        ),
        **{
            feed: to_raw_rows(
                get_child_records(records, feed, changed).where(condition), feed
            )
            for feed, condition in CHILD_FEEDS.items()
        },
    )
    tables.save_state(
        properties=get_final_cursor(cursors, "properties"),
        **{INSERTED_PROPERTIES: new_properties.withColumnRenamed("uid", "state_key")},
    )
    return union_all([inserts, get_cursor_updates(cursors)])


def get_accepted_sync_requests(
    landed: Landed,
    tables: MergedTables,
    feeds: Sequence[str],
    backfill: Backfill | None = None,
) -> DataFrame:
    """Return the ``accepted_requests`` for the given feeds, using the warehouse's properties and sync dates."""
    completed_requests = landed.answered.where(is_in("endpoint", feeds))
    known_properties = _get_known_properties(tables)
    return materialize(
        accepted_requests(
            completed_requests,
            known_properties,
            union_all(map(tables.state, feeds)),
            backfill,
        )
    )


def save_sync_dates(
    tables: MergedTables, accepted: DataFrame, feeds: Sequence[str]
) -> None:
    """Update the sync date of every property with an accepted request. The others remain due."""
    tables.save_state(
        **{feed: compute_sync_dates(_filter_by_feed(accepted, feed)) for feed in feeds}
    )


def load_calendar(
    landed: Landed, tables: MergedTables, backfill: Backfill | None
) -> DataFrame:
    """Upsert the flattened entries of the calendars that were due, then save their sync dates."""
    accepted = get_accepted_sync_requests(landed, tables, ["calendar"], backfill)
    entries = get_child_records(landed.records, "calendar", accepted)
    entries = to_raw_rows(
        entries, "raw_property_calendar", property_uid=_PROPERTY_UID_EXPR
    )
    inserts = tables.merge(
        raw_property_calendar=entries.where(
            "property_uid IS NOT NULL AND date IS NOT NULL"
        )
    )
    save_sync_dates(tables, accepted, ["calendar"])
    return inserts


def load_reviews(landed: Landed, tables: MergedTables) -> DataFrame:
    """Upsert the guest reviews and channel scores that were due, then save each feed's sync dates."""
    accepted = get_accepted_sync_requests(landed, tables, ["reviews", "scores"])
    reviews = filter_with_uid(
        get_child_records(
            landed.records, "reviews", _filter_by_feed(accepted, "reviews")
        )
    )
    scores = get_child_records(
        landed.records, "scores", _filter_by_feed(accepted, "scores")
    )
    inserts = tables.merge(
        raw_property_reviews=to_raw_rows(
            reviews, "raw_property_reviews", property_uid="parent_uid"
        ),
        scores=to_raw_rows(scores, "scores"),
    )
    save_sync_dates(tables, accepted, ["reviews", "scores"])
    return inserts


def refuse_properties(landed: Landed, tables: MergedTables) -> DataFrame:
    """Return quarantine rows for the property, child feed and owner records that ``load_properties`` rejects."""
    records = landed.records
    cursors = compute_load_cursors(records, tables, ["properties"])
    changed = filter_with_uid(filter_changed_records(records, cursors, "properties"))
    filter_branches = " ".join(
        f"WHEN {literal(feed)} THEN {condition}"
        for feed, condition in CHILD_FEEDS.items()
    )
    children = with_orphan_flag(filter_by_endpoints(records, *CHILD_FEEDS), changed)
    return union_all(
        [
            get_cursor_rejects(records, cursors, "properties"),
            refused(filter_by_endpoints(records, "owners"), no_key=IS_MISSING_UID),
            refused(
                children,
                no_parent="is_orphan",
                filtered=f"NOT CASE endpoint {filter_branches} END",
            ),
        ]
    )


def refuse_undue(
    landed: Landed,
    tables: MergedTables,
    feeds: Sequence[str],
    backfill: Backfill | None = None,
) -> DataFrame:
    """Return quarantine rows for calendar entries, reviews or scores with no merge key or no accepted sync request."""
    accepted = project(
        get_accepted_sync_requests(landed, tables, feeds, backfill),
        "loaded_at",
        endpoint="feed",
        parent_uid="uid",
    )
    known_properties = project(
        _get_known_properties(tables), "known_since", parent_uid="uid", is_known="TRUE"
    )
    records = lookup_join(
        filter_by_endpoints(landed.records, *feeds),
        project(accepted, "*", is_due="TRUE"),
        accepted.columns,
    )
    is_missing_calendar_key = (
        f"{_PROPERTY_UID_EXPR} IS NULL OR {RECORD.text('date')} IS NULL"
    )
    return refused(
        lookup_join(records, known_properties, ["parent_uid"]),
        no_key=f"CASE endpoint WHEN 'calendar' THEN {is_missing_calendar_key} WHEN 'reviews' THEN {IS_MISSING_UID} END",
        no_parent="is_known IS NULL OR known_since >= loaded_at",
        not_due="is_due IS NULL",
    )


def _get_known_properties(tables: MergedTables) -> DataFrame:
    first_loads = project(
        tables.state(INSERTED_PROPERTIES), uid="state_key", known_since="cursor_at"
    )
    return (
        tables.current("raw_properties").select("uid").join(first_loads, "uid", "left")
    )


def _filter_by_feed(accepted: DataFrame, feed: str) -> DataFrame:
    return accepted.where(f"feed = {literal(feed)}")


PROPERTIES_LOADER = Loader(
    name="properties",
    endpoints=("properties", "owners", *CHILD_FEEDS),
    sources=("raw_properties", "owners", *CHILD_FEEDS),
    apply=load_properties,
    refuse=refuse_properties,
    cursor="properties",
)
REVIEWS_LOADER = Loader(
    name="reviews",
    endpoints=("reviews", "scores"),
    sources=("raw_property_reviews", "scores"),
    apply=load_reviews,
    refuse=partial(refuse_undue, feeds=("reviews", "scores")),
    follows=True,
)


def build_calendar_loader(backfill: Backfill | None) -> Loader:
    """Build the calendar loader. Without a backfill range, the loader fails on a calendar that was never synced."""
    return Loader(
        name="calendar",
        endpoints=("calendar",),
        sources=("raw_property_calendar",),
        apply=partial(load_calendar, backfill=backfill),
        refuse=partial(refuse_undue, feeds=("calendar",), backfill=backfill),
        follows=True,
    )
