"""Extract usable records from landed loads and map them to the raw table schemas."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from staymart.functions.sql import literal, is_in
from staymart.ingest import triage
from staymart.ingest.endpoints import ENDPOINTS
from staymart.ingest.pages import RECORD, split_pages
from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.joins import null_safe_join, lookup_join, semi_join
from staymart.sources.schemas import PROPERTY_FEED_KEYS, RAW_COLUMNS, SOURCES
from staymart.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

RECORD_POSITION_COLUMNS = ["page_no", "position", "page_id"]
LATEST_FIRST_ORDER = "loaded_at DESC, page_no DESC, position DESC, page_id DESC"
ROW_ID = "xxhash64(loaded_at, page_id, position)"


@dataclass(frozen=True)
class Landed:
    """A batch of landed loads: usable ``records``, completed requests (``answered``) and ``aborted`` loads."""

    records: DataFrame
    answered: DataFrame
    aborted: DataFrame

    def stored(self) -> "Landed":
        """Return a copy with the parsed records materialized by endpoint, so several steps can reuse them."""
        return Landed(
            materialize(self.records, "endpoint", codec=HIGH_COMPRESSION_CODEC),
            self.answered,
            self.aborted,
        )

    def only(self, load_times: Sequence[datetime]) -> "Landed":
        load_filter = is_in("loaded_at", load_times)
        return Landed(
            self.records.where(load_filter),
            self.answered.where(load_filter),
            self.aborted.where(load_filter),
        )


def read_landed(
    pages: DataFrame,
    endpoints: Sequence[str] = tuple(ENDPOINTS),
    load_times: Sequence[datetime] | None = None,
) -> Landed:
    """Validate the loads at ``load_times`` and split the pages of the given ``endpoints`` into records.

    By default, all loads that called those endpoints are read. A failure on any endpoint can abort a load,
    so every page of these loads is validated. Attempts are ranked once, without their response bodies.
    The bodies are then filtered by the ids of duplicate or unusable pages, which are normally few.
    """
    endpoint_filter = is_in("endpoint", endpoints)
    if load_times is not None:
        pages = load_pages = pages.where(is_in("loaded_at", load_times))
    elif set(endpoints) < set(ENDPOINTS):
        load_pages = semi_join(
            pages,
            materialize(pages.where(endpoint_filter).select("loaded_at").distinct()),
            ["loaded_at"],
        )
    else:
        load_pages = pages
    validated_pages = materialize(
        triage.validate_pages(load_pages).drop("record_count")
    )
    failures = triage.get_failed_requests(validated_pages)
    aborted = triage.get_aborted_loads(failures)

    candidate_pages = lookup_join(
        validated_pages.where(endpoint_filter), aborted, ["loaded_at"], "left_anti"
    )
    candidate_pages = null_safe_join(
        candidate_pages, failures, triage.REQUEST_KEY_COLUMNS, "left"
    )
    usable_pages = candidate_pages.where(
        f"{triage.IS_BEFORE_FAILURE} AND NOT failure <=> 'skipped'"
    )
    completed_requests = (
        candidate_pages.where("failure IS NULL OR failure = 'tolerated'")
        .select(*triage.REQUEST_KEY_COLUMNS)
        .distinct()
    )
    return Landed(
        split_pages(
            _deduplicate_pages(pages.where(endpoint_filter), usable_pages), endpoints
        ),
        completed_requests,
        aborted,
    )


def _deduplicate_pages(pages: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """Return one row per usable page id. Only pages that landed more than once are shuffled for deduplication."""
    page_counts = aggregate(pages, ["page_id"], copies="count(*)")
    flagged = page_counts.join(
        project(usable_pages, "page_id", is_usable="TRUE"), "page_id", "left"
    )
    duplicate_or_unusable = materialize(
        flagged.where("copies > 1 OR is_usable IS NULL")
    )
    deduplicated = pages.join(
        duplicate_or_unusable.where("is_usable"), "page_id", "left_semi"
    ).dropDuplicates(["page_id"])
    return union_all(
        [pages.join(duplicate_or_unusable, "page_id", "left_anti"), deduplicated]
    )


def filter_by_endpoints(records: DataFrame, *endpoints: str) -> DataFrame:
    """Return the records from the given endpoints."""
    return records.where(is_in("endpoint", endpoints))


def filter_with_uid(records: DataFrame) -> DataFrame:
    """Return the parsed records that have a non-empty uid to use as the merge key."""
    return records.where("uid <> ''")


def get_child_records(
    records: DataFrame, endpoint: str, parents: DataFrame
) -> DataFrame:
    """Return an endpoint's parsed records whose ``parent_uid`` matches a parent's ``uid`` in the same load."""
    parent_keys = project(parents, "loaded_at", parent_uid="uid")
    return filter_by_endpoints(
        semi_join(records, parent_keys, ["loaded_at", "parent_uid"]), endpoint
    )


def to_raw_rows(
    records: DataFrame, name: str, *kept: str, **overrides: str
) -> DataFrame:
    """Map parsed records to a source's raw schema, with a row id and the ``RECORD_POSITION_COLUMNS``.

    Each raw column is read from the camelCase field of the same name, with ``__`` denoting a nested
    field. Feed sources store the whole record as their payload. ``overrides`` take precedence over both rules.
    """
    source = SOURCES[name]
    columns = RAW_COLUMNS[source.table]
    if source.feed:
        key_field = PROPERTY_FEED_KEYS.get(source.feed)
        envelope = {
            "feed": literal(source.feed),
            "uid": "uid",
            "property_uid": "parent_uid",
            "record_key": RECORD.text(key_field) if key_field else "string(NULL)",
            "payload": "record",
        }
        column_exprs = {column: envelope[column] for column in columns}
    else:
        column_exprs = {
            column: _raw_column_expr(column, data_type)
            for column, data_type in columns.items()
        }
    return project(
        records,
        *RECORD_POSITION_COLUMNS,
        *kept,
        row_id=ROW_ID,
        loaded_at="loaded_at",
        **column_exprs | overrides,
    )


def _raw_column_expr(column: str, data_type: str) -> str:
    path = re.sub(
        r"_([a-z])", lambda match: match[1].upper(), column.replace("__", ".")
    )
    readers = {
        "STRING": RECORD.text,
        "JSON": RECORD.dump,
        "BIGINT": RECORD.whole,
        "BOOLEAN": RECORD.flag,
        "DOUBLE": lambda field: f"double({RECORD.decimal(field)})",
    }
    return readers[data_type](path)
