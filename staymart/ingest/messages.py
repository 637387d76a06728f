"""Message loads: an initial load by lead, then incremental loads by changed thread."""

from pyspark.sql import DataFrame

from staymart.functions.json import Json
from staymart.ingest.cursors import (
    FIRST_LEAD,
    filter_changed_records,
    get_cursor_updates,
    get_final_cursor,
    compute_load_cursors,
)
from staymart.ingest.loads import Loader
from staymart.ingest.merged import MergedTables
from staymart.ingest.quarantine import IS_MISSING_UID, refused, with_orphan_flag
from staymart.ingest.records import (
    LATEST_FIRST_ORDER,
    RECORD_POSITION_COLUMNS,
    RECORD,
    Landed,
    to_raw_rows,
    filter_with_uid,
    filter_by_endpoints,
)
from staymart.operators.frames import project, union_all
from staymart.operators.joins import lookup_join, semi_join
from staymart.operators.ranking import first_per_key


def extract_thread_attributes(parsed_threads: DataFrame) -> DataFrame:
    """Extract each thread's ``lead_uid`` (its first lead participant), ``last_update_at`` and ``is_unread``."""
    unread_condition = f"{Json('reader').any_text('status')} = 'UNREAD'"
    return project(
        parsed_threads,
        "loaded_at",
        *RECORD_POSITION_COLUMNS,
        "uid",
        lead_uid=FIRST_LEAD.text("participantUid"),
        last_update_at=RECORD.instant("lastUpdateDate"),
        is_unread=f"exists({RECORD.items('participantsReadStatuses')}, reader -> {unread_condition}) IS TRUE",
    )


def get_latest_threads(records: DataFrame) -> DataFrame:
    """Return the attributes of the most recently landed record for each thread, ignoring the cursor."""
    threads = extract_thread_attributes(
        filter_by_endpoints(records, "threads").where("uid IS NOT NULL")
    )
    return first_per_key(threads, ["uid"], LATEST_FIRST_ORDER).drop(
        *RECORD_POSITION_COLUMNS
    )


def get_changed_threads(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the attributes of each load's changed threads that have a ``lead_uid``. Only their messages are loaded."""
    threads = extract_thread_attributes(
        filter_changed_records(records, cursors, "threads").where("uid IS NOT NULL")
    )
    return (
        first_per_key(threads, ["loaded_at", "uid"], LATEST_FIRST_ORDER)
        .drop(*RECORD_POSITION_COLUMNS)
        .where("lead_uid IS NOT NULL")
    )


def load_by_lead(landed: Landed, tables: MergedTables) -> DataFrame:
    """Upsert the messages fetched for leads that exist in ``raw_leads``."""
    matched_records = semi_join(
        landed.records,
        project(tables.current("raw_leads"), parent_uid="uid"),
        ["parent_uid"],
    )
    messages = filter_with_uid(filter_by_endpoints(matched_records, "lead_messages"))
    return tables.merge(
        raw_messages=to_raw_rows(messages, "raw_messages", lead_uid="parent_uid")
    )


def load_by_thread(landed: Landed, tables: MergedTables) -> DataFrame:
    """Upsert the messages of changed threads with their thread's ``lead_uid``, then save the threads cursor."""
    cursors = compute_load_cursors(landed.records, tables, ["threads"])
    threads = project(
        get_changed_threads(landed.records, cursors),
        "loaded_at",
        "lead_uid",
        parent_uid="uid",
    )
    matched_records = lookup_join(
        landed.records, threads, ["loaded_at", "parent_uid"], "inner"
    )
    messages = filter_with_uid(filter_by_endpoints(matched_records, "thread_messages"))
    insert_counts = tables.merge(
        raw_messages=to_raw_rows(messages, "raw_messages", lead_uid="lead_uid")
    )
    tables.save_state(threads=get_final_cursor(cursors, "threads"))
    return union_all([insert_counts, get_cursor_updates(cursors)])


def refuse_by_lead(landed: Landed, tables: MergedTables) -> DataFrame:
    known_leads = project(
        tables.current("raw_leads"), parent_uid="uid", is_known="TRUE"
    )
    messages = lookup_join(
        filter_by_endpoints(landed.records, "lead_messages"),
        known_leads,
        ["parent_uid"],
    )
    return refused(messages, no_key=IS_MISSING_UID, no_parent="is_known IS NULL")


def refuse_by_thread(landed: Landed, tables: MergedTables) -> DataFrame:
    threads = get_changed_threads(
        landed.records, compute_load_cursors(landed.records, tables, ["threads"])
    )
    messages = with_orphan_flag(
        filter_by_endpoints(landed.records, "thread_messages"), threads
    )
    return refused(messages, no_key=IS_MISSING_UID, no_parent="is_orphan")


# Both loaders share one ledger. The initial load does not advance the threads cursor, so the data from any thread
# loads it supersedes is fetched again.
INITIAL_MESSAGES_LOADER = Loader(
    name="messages",
    endpoints=("lead_messages",),
    sources=("raw_messages",),
    apply=load_by_lead,
    refuse=refuse_by_lead,
    superseded=("threads", "thread_messages"),
    follows=True,
)
INCREMENTAL_MESSAGES_LOADER = Loader(
    name="messages",
    endpoints=("threads", "thread_messages"),
    sources=("raw_messages",),
    apply=load_by_thread,
    refuse=refuse_by_thread,
    cursor="threads",
)


def get_messages_loader(tables: MergedTables) -> Loader:
    """Return the initial loader if ``raw_messages`` is empty, otherwise the incremental loader."""
    return (
        INITIAL_MESSAGES_LOADER
        if tables.is_empty("raw_messages")
        else INCREMENTAL_MESSAGES_LOADER
    )
