"""Full rebuild of the warehouse from raw tables."""

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.ingest.merged import MergedTables
from staymart.jobs.publish import Gate, Job, JobResult, log_failures, publish
from staymart.jobs.scheduled import JOBS
from staymart.operators.frames import aggregate, constant_table, project, union_all
from staymart.plans.models import Models
from staymart.settings import Settings
from staymart.sources.calling_codes import publish_calling_codes
from staymart.sources.files import SharedPath
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import Warehouse

_MODELS = dict.fromkeys(
    model for job in JOBS for model in job.steps[0] if not model.only_amends
)
FULL_BUILD_JOB = Job(
    "full_build",
    sources=(),
    staging=tuple(view for job in JOBS for view in job.staging),
    steps=(tuple(_MODELS), *(step for job in JOBS for step in job.steps[1:])),
)
STAGING_VIEWS = FULL_BUILD_JOB.staging
MARTS = FULL_BUILD_JOB.marts


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    gate: Gate = log_failures,
    settings: Settings = Settings(),
    run_at: datetime | None = None,
) -> JobResult:
    """Rebuild and test every staging view and mart, and publish the calling codes if ``raw_dir`` has any.

    Holds every scheduled job's lock during the build. Each job's next run rebuilds its marts from the merged tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = RawTables(spark, raw_dir)
    with ExitStack() as locks:
        for job in JOBS:
            locks.enter_context(warehouse.locked(job.name))
        with warehouse.transaction():
            for job in JOBS:
                warehouse.set_note(job.note, None)
        if raw.has("country_codes"):
            publish_calling_codes(warehouse, raw.table("country_codes"))
        models = Models(raw, run_at, settings)
        models["calling_codes"] = MergedTables(warehouse).table("country_codes")
        qualified_raw_dir = SharedPath(spark, raw_dir).qualified()
        return publish(
            warehouse,
            FULL_BUILD_JOB,
            models,
            gate,
            {},
            full_refresh=True,
            raw_dir=qualified_raw_dir,
        )


def describe_marts(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the row count, column count and distinct count of the first column for each mart in the catalog."""
    tables = {name: spark.table(f"{prefix}marts.{name}") for name in MARTS}
    keys = union_all(
        project(table, table_name=literal(name), key=table.columns[0])
        for name, table in tables.items()
    )
    column_counts = (
        {"table_name": name, "column_count": len(table.columns)}
        for name, table in tables.items()
    )
    row_counts = aggregate(
        keys, ["table_name"], all_rows="count(*)", all_keys="count(DISTINCT key)"
    )
    return project(
        constant_table(
            spark, "table_name STRING, column_count BIGINT", column_counts
        ).join(row_counts, "table_name", "left"),
        "table_name",
        row_count="coalesce(all_rows, 0)",
        column_count="column_count",
        distinct_keys="coalesce(all_keys, 0)",
    )
