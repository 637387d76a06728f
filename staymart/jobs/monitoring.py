"""Operational outputs of the warehouse: the fetch plan, source freshness checks and model health reports."""

import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.ingest.merged import MergedTables
from staymart.ingest.sync import SYNCED_FEEDS, Backfill, work_due
from staymart.jobs.publish import CheckResult
from staymart.operators.frames import aggregate, constant_table, project, union_all
from staymart.quality.sources import source_freshness
from staymart.quality.suites import MART_CHECKS, STAGING_CHECKS
from staymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FETCH_PLAN_TABLE = "fetch.work_due"


class StaleSourcesError(RuntimeError):
    """Raised when sources have not been loaded within their schedule's freshness error threshold."""


def publish_fetch_plan(
    spark: SparkSession,
    warehouse_dir: str,
    initial_dir: str | None = None,
    backfill: Backfill | None = None,
    today: date | None = None,
) -> DataFrame:
    """Overwrite the fetcher's plan table with the calendars, reviews and scores due on the given UTC date."""
    tables = MergedTables(Warehouse(spark, warehouse_dir), initial_dir)
    state = union_all(map(tables.state, SYNCED_FEEDS))
    fetch_plan = work_due(
        tables.current("raw_properties"),
        state,
        today or datetime.now(UTC).date(),
        backfill,
    )
    with tables.warehouse.transaction():
        return tables.warehouse.replace(FETCH_PLAN_TABLE, fetch_plan)


def check_freshness(
    spark: SparkSession,
    warehouse_dir: str,
    initial_dir: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Log a warning for each late scheduled source, and raise if any exceeds its error threshold."""
    tables = MergedTables(Warehouse(spark, warehouse_dir), initial_dir)
    late_sources = sorted(
        source_freshness(tables, as_of or datetime.now(UTC))
        .where("status <> 'pass'")
        .collect()
    )
    for source in late_sources:
        log.warning(
            "%s (%s) was last loaded at %s",
            source.source_name,
            source.schedule,
            source.last_loaded_at,
        )
    if stale_names := [
        source.source_name for source in late_sources if source.status == "error"
    ]:
        raise StaleSourcesError(", ".join(stale_names))


def get_published_models(
    spark: SparkSession, prefix: str = ""
) -> dict[tuple[str, str], DataFrame]:
    """Read every model that has data quality checks from the catalog, keyed by layer and name."""
    suites = {"staging": STAGING_CHECKS, "marts": MART_CHECKS}
    model_keys = dict.fromkeys(
        (layer, check.subject.model)
        for layer, checks in suites.items()
        for check in checks
    )
    return {
        (layer, model): spark.table(f"{prefix}{layer}.{model}")
        for layer, model in model_keys
    }


def build_model_report(
    models: Mapping[tuple[str, str], DataFrame],
    checks: Iterable[CheckResult],
    baseline: Warehouse | None = None,
) -> DataFrame:
    """Report each model's row count and latest test results, and each mart's count of rows not in ``baseline``."""
    latest_checks = {check[:3]: check for check in checks}.values()
    tagged_dfs = []
    model_metadata = []
    for (layer, model), df in models.items():
        is_compared = baseline is not None and layer == "marts"
        tagged_dfs.append(project(df, model=literal(model), is_changed="FALSE"))
        if is_compared:
            baseline_df = baseline.read(f"marts.{model}").select(*df.columns)
            changed = _hash_rows(df).join(
                _hash_rows(baseline_df), "digest", "left_anti"
            )
            tagged_dfs.append(project(changed, model=literal(model), is_changed="TRUE"))
        failures = [
            check.failures
            for check in latest_checks
            if check.model == model and check.failures
        ]
        model_metadata.append(
            {
                "layer": layer,
                "model": model,
                "failures": failures,
                "is_compared": is_compared,
            }
        )

    counts = aggregate(
        union_all(tagged_dfs),
        ["model"],
        held="count_if(NOT is_changed)",
        changed="count_if(is_changed)",
    )
    schema = "layer STRING, model STRING, failures ARRAY<BIGINT>, is_compared BOOLEAN"
    return project(
        constant_table(counts.sparkSession, schema, model_metadata).join(
            counts, "model", "left"
        ),
        "layer",
        "model",
        row_count="coalesce(held, 0)",
        failed_tests="bigint(size(failures))",
        failures="aggregate(failures, 0L, (total, next) -> total + next)",
        changed_rows="IF(is_compared, coalesce(changed, 0), NULL)",
    )


def _hash_rows(df: DataFrame) -> DataFrame:
    """Hash each row to 128 bits to avoid shuffling full rows. The hashed JSON keeps column names and microseconds."""
    row_json = (
        "to_json(struct(*), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    )
    return project(df, digest=f"unhex(md5({row_json}))")
