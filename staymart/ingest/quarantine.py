"""Quarantine for rejected records, stored in full with a rejection reason so that dropped data can be traced.

Each record gets the first reason that applies:

- ``no_key``: it has no merge key.
- ``unreadable_time``, ``before_cursor``: its update time cannot be parsed, or does not pass the incremental cursor.
- ``no_parent``: it was fetched for a parent that was not accepted or is unknown.
- ``not_due``: its property had already been synced that day.
- ``filtered``: it fails its feed's filter condition.
"""

from pyspark.sql import DataFrame

from staymart.functions.sql import literal
from staymart.functions.times import format_month
from staymart.ingest.cursors import CURSOR_RULES, flag_changed_records
from staymart.ingest.triage import REQUEST_KEY_COLUMNS
from staymart.operators.frames import empty_table, project, union_all
from staymart.operators.joins import lookup_join
from staymart.sources.buckets import Layout
from staymart.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = (
    "page_id BIGINT, position INT, loaded_at TIMESTAMP, endpoint STRING, parent_uid STRING,"
    " record_uid STRING, reason STRING, record STRING"
)

IS_MISSING_UID = "coalesce(uid, '') = ''"


def refused(records: DataFrame, **reasons: str) -> DataFrame:
    """Return quarantine rows for records that match any condition, with the first match's name as ``reason``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in reasons.items()
    )
    rejected = project(records, "*", reason=f"CASE {branches} END").where(
        "reason IS NOT NULL"
    )
    return project(
        rejected,
        "page_id",
        "position",
        *REQUEST_KEY_COLUMNS,
        record_uid="uid",
        reason="reason",
        record="record",
    )


def get_cursor_rejects(records: DataFrame, cursors: DataFrame, feed: str) -> DataFrame:
    """Return quarantine rows for a feed's records that lack a uid or do not pass their load's cursor."""
    is_missing_timestamp = f"{CURSOR_RULES[feed].updated_at} IS NULL"
    flagged = flag_changed_records(records, cursors, feed)
    return refused(
        flagged,
        no_key=IS_MISSING_UID,
        unreadable_time=is_missing_timestamp,
        before_cursor="NOT is_changed",
    )


def with_orphan_flag(records: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``is_orphan``, true for records with no parent in the same load, which ``get_child_records`` excludes."""
    parent_keys = project(
        parents, "loaded_at", parent_uid="uid", is_orphan="FALSE"
    ).distinct()
    return lookup_join(records, parent_keys, ["loaded_at", "parent_uid"]).fillna(
        True, "is_orphan"
    )


def write_quarantine(warehouse: Warehouse, loader_name: str, rows: DataFrame) -> None:
    """Append rows to ``quarantine.<loader_name>`` by load month. They commit with the load, so exactly once."""
    warehouse.append(
        f"quarantine.{loader_name}", rows, Layout(archive=format_month("loaded_at"))
    )


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined records of all loaders."""
    quarantine_tables = (
        warehouse.read(name)
        for name in warehouse.names()
        if name.startswith("quarantine.")
    )
    return union_all(
        [empty_table(warehouse.spark, QUARANTINE_SCHEMA), *quarantine_tables]
    )
