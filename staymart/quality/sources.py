"""Row counts and freshness checks for the raw sources."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.functions.sql import literal
from staymart.operators.frames import aggregate, constant_table, project, union_all
from staymart.sources.raw import RawTables
from staymart.sources.schemas import SOURCES


class FreshnessPolicy(NamedTuple):
    """Warning and error thresholds, in hours since the last load, for sources that share a schedule."""

    name: str
    warn_hours: int
    error_hours: int
    sources: tuple[str, ...]


FRESHNESS_POLICIES = (
    FreshnessPolicy(
        "hourly", 2, 4, ("raw_leads", "raw_orders", "raw_transactions", "raw_messages")
    ),
    FreshnessPolicy(
        "daily",
        26,
        50,
        (
            "raw_properties",
            "raw_property_calendar",
            "raw_property_reviews",
            "descriptions",
            "channel_links",
            "ownership",
            "rules",
            "amenities",
            "channel_settings",
            "channel_status",
            "scores",
            "owners",
        ),
    ),
    FreshnessPolicy(
        "twice_monthly", 15 * 24, 20 * 24, ("agencies", "employees", "promo_codes")
    ),
)


def source_freshness(
    raw: RawTables,
    as_of: datetime,
    policies: tuple[FreshnessPolicy, ...] = FRESHNESS_POLICIES,
) -> DataFrame:
    """Report pass, warn or error for each source by the age of its latest load. A source never loaded is an error."""
    threshold_rows = [
        {"source_name": name, **policy._asdict()}
        for policy in policies
        for name in policy.sources
    ]
    thresholds = constant_table(
        raw.spark,
        "source_name STRING, name STRING, warn_hours INT, error_hours INT",
        threshold_rows,
    )
    load_times = union_all(
        project(raw.deliveries(name), "loaded_at", source_name=literal(name))
        for policy in policies
        for name in policy.sources
    )
    latest_loads = aggregate(
        load_times, ["source_name"], last_loaded_at="max(loaded_at)"
    )
    age = f"(unix_micros({literal(as_of)}) - unix_micros(last_loaded_at)) / 3600000000"
    return project(
        thresholds.join(latest_loads, "source_name", "left"),
        "source_name",
        schedule="name",
        last_loaded_at="last_loaded_at",
        age_hours=age,
        status=f"CASE WHEN {age} <= warn_hours THEN 'pass' WHEN {age} <= error_hours THEN 'warn' ELSE 'error' END",
    )


def table_row_counts(raw: RawTables) -> DataFrame:
    """Count the ingested rows and distinct keys of each source. A missing table reports 0 for both."""
    source_counts = []
    for name, source in SOURCES.items():
        key_counts = aggregate(raw.deliveries(name), source.key, deliveries="count(*)")
        source_counts.append(
            project(key_counts, "deliveries", source_name=literal(name))
        )
    source_names = constant_table(
        raw.spark, "source_name STRING", ({"source_name": name} for name in SOURCES)
    )
    return aggregate(
        union_all([source_names, *source_counts]),
        ["source_name"],
        delivered_rows="coalesce(sum(deliveries), 0)",
        current_rows="count(deliveries)",
    )
