"""Default query dates, fixed for reproducible results, and shared setup helpers."""

from dataclasses import replace
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from staymart.ingest.sync import Backfill
from staymart.plans.models import Models
from staymart.settings import Settings
from staymart.sources.raw import RawTables
from staymart.sources.scratch import scratch_folder
from staymart.sources.warehouse import Warehouse

RUN_AT = datetime(2026, 2, 1, tzinfo=UTC)
EARLIER_SNAPSHOTS = (
    datetime(2025, 12, 1, tzinfo=UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
)
LAST_FULL_BUILD = datetime(2026, 1, 25, tzinfo=UTC)
FRESHNESS_CHECKED_AT = datetime(2026, 2, 1, 2, tzinfo=UTC)
FIRST_CYCLE_UNTIL = datetime(2026, 2, 10, tzinfo=UTC)
TODAY = date(2026, 1, 31)
BACKFILL = Backfill.parse("2023-01-01", "2025-12-31")


def load_models(spark: SparkSession, data_dir: str) -> Models:
    """Return the models built on the raw tables in ``data_dir``."""
    return Models(RawTables(spark, data_dir), RUN_AT)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that exists for the lifetime of the application."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def scratch_settings(settings: Settings = Settings()) -> Settings:
    """Return the settings with a unique catalog prefix, so that a dry run never overwrites a production table."""
    return replace(settings, catalog_prefix=f"scratch_{uuid4().hex[:12]}_")
