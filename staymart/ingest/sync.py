"""Per-property sync state: which calendars, reviews and scores are due, and which requests are accepted."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from staymart.functions.sql import array_literal, literal
from staymart.operators.frames import aggregate, project, union_all

SYNCED_FEEDS = ("calendar", "reviews", "scores")

# The calendar endpoint returns at most three years per request, including a leap day.
MAX_BACKFILL_DAYS = 1096

_MISSING_BACKFILL_ERROR = "CAST(raise_error('A calendar was never synced and no backfill range is set.') AS DATE)"


@dataclass(frozen=True)
class Backfill:
    """The date range to fetch for a calendar that was never synced."""

    start: date
    end: date

    def __post_init__(self):
        if (days := abs((self.end - self.start).days)) > MAX_BACKFILL_DAYS:
            raise ValueError(
                f"A backfill may span {MAX_BACKFILL_DAYS} days, not {days}."
            )

    @classmethod
    def parse(cls, start: str, end: str) -> "Backfill":
        """Parse a backfill range from two ISO dates. Raises ValueError on invalid input."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))


def work_due(
    properties: DataFrame,
    state: DataFrame,
    today: date,
    backfill: Backfill | None,
    feeds: Sequence[str] = SYNCED_FEEDS,
) -> DataFrame:
    """Build the fetch plan: one row per property and feed not synced today, with a date range for calendars."""
    property_feeds = (
        properties.select("uid")
        .distinct()
        .selectExpr("uid AS property_id", f"explode({array_literal(feeds)}) AS feed")
    )
    sync_dates = project(state, "feed", "last_synced", property_id="state_key")
    due = property_feeds.join(sync_dates, ["property_id", "feed"], "left").where(
        f"NOT last_synced <=> {literal(today)}"
    )
    start, end = (
        (literal(backfill.start), literal(backfill.end))
        if backfill
        else (_MISSING_BACKFILL_ERROR, _MISSING_BACKFILL_ERROR)
    )
    return project(
        due,
        "*",
        from_date=f"IF(feed = 'calendar', coalesce(last_synced, {start}), NULL)",
        to_date=f"IF(feed = 'calendar', IF(last_synced IS NULL, {end}, {literal(today)}), NULL)",
        is_backfill="feed = 'calendar' AND last_synced IS NULL",
    )


def accepted_requests(
    completed_requests: DataFrame,
    known_properties: DataFrame,
    state: DataFrame,
    backfill: Backfill | None,
) -> DataFrame:
    """Return the completed requests that were due, each with its property's resulting sync date.

    ``known_properties`` has one row per property ``uid``, with ``known_since``: the timestamp of the load that
    inserted it, or null for pre-existing properties. A property is synced at most once a day. The sync date
    after a request is the same whether it was accepted or not yet due, so a single ``lag`` replays all loads.
    """
    requests = project(
        completed_requests,
        "loaded_at",
        feed="endpoint",
        uid="parent_uid",
        day="to_date(loaded_at)",
    )
    candidates = (
        requests.join(known_properties, "uid")
        .where("known_since IS NULL OR known_since < loaded_at")
        .join(
            project(state, "feed", "last_synced", uid="state_key"),
            ["feed", "uid"],
            "left",
        )
    )
    over_clause = "OVER (PARTITION BY feed, uid ORDER BY loaded_at)"
    is_backfill = (
        f"feed = 'calendar' AND last_synced IS NULL AND row_number() {over_clause} = 1"
    )
    with_sync_date = project(
        candidates,
        "*",
        synced_to=f"IF({is_backfill}, {literal(backfill.end) if backfill else _MISSING_BACKFILL_ERROR}, day)",
    )
    flagged = project(
        with_sync_date,
        "*",
        is_due=f"NOT coalesce(lag(synced_to) {over_clause}, last_synced) <=> day",
    )
    return flagged.where("is_due").select("feed", "uid", "loaded_at", "synced_to")


def compute_sync_dates(accepted: DataFrame) -> DataFrame:
    """Return one state row per feed and property, with its latest sync date and accepted request count."""
    return aggregate(
        accepted.withColumnRenamed("uid", "state_key"),
        ["feed", "state_key"],
        last_synced="max_by(synced_to, loaded_at)",
        accepted_requests="count(*)",
    )


def build_sync_report(states: Sequence[DataFrame], accepted: DataFrame) -> DataFrame:
    """Return the saved sync date and the number of accepted requests for each feed and property in ``states``."""
    return project(
        union_all(states).join(
            compute_sync_dates(accepted).drop("last_synced"),
            ["feed", "state_key"],
            "left",
        ),
        "feed",
        property_id="state_key",
        last_synced="last_synced",
        accepted_requests="coalesce(accepted_requests, 0)",
    )
