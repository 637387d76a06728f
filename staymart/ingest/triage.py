"""Validate landed requests and classify failures by their endpoint's error policy.

A *request* is everything fetched in one load from one endpoint for one parent. It can have any
number of pages, so its pages are aggregated and joined rather than collected in a single task.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from staymart.functions.json import Json, parse_json
from staymart.functions.sql import literal, recode
from staymart.ingest.endpoints import ENDPOINTS, HTTP_RATE_LIMITED
from staymart.operators.frames import aggregate, project
from staymart.operators.joins import null_safe_join, lookup_join
from staymart.operators.ranking import first_per_key
from staymart.sources.scratch import materialize

REQUEST_KEY_COLUMNS = ["loaded_at", "endpoint", "parent_uid"]
BODY = Json.column("body")
IS_BEFORE_FAILURE = "(failed_page_no IS NULL OR page_no < failed_page_no)"


def first_loads(rows: DataFrame, count: int) -> list[datetime]:
    """Return the earliest ``count`` distinct ``loaded_at`` timestamps in ascending order."""
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamp_rows = (
        rows.selectExpr("unix_micros(loaded_at) AS micros")
        .distinct()
        .orderBy("micros")
        .take(count)
    )
    return [epoch + timedelta(microseconds=micros) for (micros,) in timestamp_rows]


def get_latest_attempts(pages: DataFrame) -> DataFrame:
    """Return the latest attempt for each page of each request."""
    return first_per_key(
        pages, [*REQUEST_KEY_COLUMNS, "page_no"], "attempt DESC, page_id DESC"
    )


def extract_records_json(endpoints: Iterable[str]) -> Json:
    """Return the JSON value at the endpoint's ``records_at`` path in a parsed response body."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {BODY.value(ENDPOINTS[name].records_at)}"
        for name in endpoints
    )
    return Json(f"CASE endpoint {branches} END")


def record_candidates(endpoints: Iterable[str]) -> str:
    """Return SQL for ``extract_records_json`` as an array of VARIANTs. Its object elements are the page's records."""
    records_json = extract_records_json(endpoints)
    return f"coalesce({records_json.items()}, array({records_json.variant}))"


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return the latest attempts with ``is_good`` and ``record_count``. Bodies are dropped before the shuffle."""
    validated_pages = project(
        parse_json(pages, "body"),
        *pages.drop("body").columns,
        is_good=f"status <=> 200 AND {BODY.is_object()}",
        record_count=f"array_size(filter({record_candidates(ENDPOINTS)}, item -> {Json('item').is_object()}))",
    )
    return get_latest_attempts(validated_pages)


def get_failed_requests(validated_pages: DataFrame) -> DataFrame:
    """Return the requests with a failed page, with the first ``failed_page_no`` and its ``failure`` category."""

    def build_policy_expr(setting: str) -> str:
        return recode(
            "endpoint",
            {name: getattr(endpoint, setting) for name, endpoint in ENDPOINTS.items()},
        )

    first_failures = aggregate(
        validated_pages.where("NOT is_good"),
        REQUEST_KEY_COLUMNS,
        failed_page_no="min(page_no)",
        status="min_by(status, page_no)",
    )
    return project(
        first_failures,
        *REQUEST_KEY_COLUMNS,
        "failed_page_no",
        failure=f"""CASE
            WHEN status = {HTTP_RATE_LIMITED} THEN 'abort'
            WHEN status = {build_policy_expr("nothing_there")} THEN 'tolerated'
            ELSE coalesce(IF(status IS NULL, {build_policy_expr("on_timeout")}, {build_policy_expr("on_error")}), 'abort') END""",
    )


def get_aborted_loads(failures: DataFrame) -> DataFrame:
    """Return the ``loaded_at`` of each aborted load. These loads must not be merged."""
    return failures.where("failure = 'abort'").select("loaded_at").distinct()


def build_triage_report(pages: DataFrame) -> DataFrame:
    """Return one row per request with its outcome, usable page and record counts, and whether its load aborted."""
    validated_pages = materialize(validate_pages(pages))
    failures = get_failed_requests(validated_pages)
    totals = aggregate(
        null_safe_join(validated_pages, failures, REQUEST_KEY_COLUMNS, "left"),
        [*REQUEST_KEY_COLUMNS, "failure"],
        good_pages=f"count_if({IS_BEFORE_FAILURE})",
        record_count=f"sum(IF({IS_BEFORE_FAILURE}, record_count, 0))",
    )
    return project(
        lookup_join(
            totals,
            project(get_aborted_loads(failures), "loaded_at", is_aborted="TRUE"),
            ["loaded_at"],
        ),
        *REQUEST_KEY_COLUMNS,
        outcome="coalesce(nullif(failure, 'tolerated'), IF(record_count > 0, 'ok', 'empty'))",
        good_pages="good_pages",
        record_count="record_count",
        load_aborted="is_aborted IS TRUE",
    )
