"""Incremental load cursors. A cursor is a feed's high-water mark on update time; older records are skipped.

Each load starts from the previous load's cursor. Because a cursor is a running maximum, the cursors
for any number of loads are computed with one window over one row per load, without a loop.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.functions.json import Json
from staymart.functions.sql import literal
from staymart.ingest.records import RECORD, filter_by_endpoints
from staymart.operators.frames import aggregate, project, union_all
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize

CURSOR_KEY = "cursor"
INITIAL_CURSOR = datetime(2020, 1, 1, tzinfo=UTC)

_IS_LEAD = f"{Json('party').any_text('participantType')} = 'LEAD'"
FIRST_LEAD = RECORD.pick(
    lambda thread: f"get(filter({thread.items('participants')}, party -> {_IS_LEAD}), 0)"
)


class CursorRule(NamedTuple):
    """A feed's update time expression, and whether records updated exactly at the cursor are reloaded."""

    updated_at: str
    inclusive: bool


CURSOR_RULES = {
    "leads": CursorRule(RECORD.instant("metadata.updatedUtcDateTime"), inclusive=True),
    "properties": CursorRule(RECORD.instant("updatedUtcDateTime"), inclusive=True),
    # Threads without a lead are never loaded, so they must not advance the cursor either.
    "threads": CursorRule(
        f"IF({FIRST_LEAD.has('')}, {RECORD.instant('lastUpdateDate')}, NULL)",
        inclusive=False,
    ),
}


def compute_load_cursors(
    records: DataFrame, raw_tables: RawTables, feeds: Sequence[str]
) -> DataFrame:
    """Compute ``cursor_before`` and ``cursor_after`` per ``endpoint`` and load for the given feeds."""
    update_times = union_all(
        project(
            filter_by_endpoints(records, feed),
            "endpoint",
            "loaded_at",
            updated_at=CURSOR_RULES[feed].updated_at,
        )
        for feed in feeds
    )
    saved_cursors = project(
        union_all(map(raw_tables.state, feeds)).where(
            f"state_key = {literal(CURSOR_KEY)}"
        ),
        "cursor_at",
        endpoint="feed",
    )
    latest_updates = aggregate(
        update_times, ["endpoint", "loaded_at"], newest="max(updated_at)"
    ).join(saved_cursors, "endpoint", "left")

    def build_cursor_expr(frame_end: str) -> str:
        window = f"PARTITION BY endpoint ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"greatest(coalesce(cursor_at, {literal(INITIAL_CURSOR)}), max(newest) OVER ({window}))"

    cursor_exprs = {
        "cursor_before": build_cursor_expr("1 PRECEDING"),
        "cursor_after": build_cursor_expr("CURRENT ROW"),
    }
    return materialize(project(latest_updates, "endpoint", "loaded_at", **cursor_exprs))


def flag_changed_records(
    records: DataFrame, cursors: DataFrame, feed: str
) -> DataFrame:
    """Add load cursors and ``is_changed`` to a feed's parsed records. An invalid update time counts as unchanged."""
    rule = CURSOR_RULES[feed]
    return project(
        filter_by_endpoints(records.join(cursors, ["endpoint", "loaded_at"]), feed),
        "*",
        is_changed=f"({rule.updated_at} {'>=' if rule.inclusive else '>'} cursor_before) IS TRUE",
    )


def filter_changed_records(
    records: DataFrame, cursors: DataFrame, feed: str
) -> DataFrame:
    """Return a feed's parsed records that have changed since their load's starting cursor."""
    return flag_changed_records(records, cursors, feed).where("is_changed")


def build_cursor_report(
    records: DataFrame, cursors: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    """Report the start and end cursors and the total and changed record counts per feed and load."""
    group_keys = ["feed", "loaded_at", "cursor_before"]
    flagged = union_all(
        project(flag_changed_records(records, cursors, feed), "*", feed="endpoint")
        for feed in feeds
    )
    counts = aggregate(
        flagged,
        [*group_keys, "cursor_after"],
        records_seen="count(*)",
        records_passed="count_if(is_changed)",
    )
    return counts.select(*group_keys, "records_seen", "records_passed", "cursor_after")


def get_cursor_updates(cursors: DataFrame) -> DataFrame:
    """Return the cursor after each load, for the ledger. Expects the cursors of a single feed."""
    return cursors.select("loaded_at", "cursor_after")


def get_final_cursor(cursors: DataFrame, feed: str) -> DataFrame:
    """Return the sync state row with a feed's final cursor, or no rows if the feed had no records."""
    feed_cursors = project(
        cursors.where(f"endpoint = {literal(feed)}"),
        "cursor_after",
        state_key=literal(CURSOR_KEY),
    )
    return aggregate(feed_cursors, ["state_key"], cursor_at="max(cursor_after)")
