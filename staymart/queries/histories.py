"""SCD Type 2 histories and incremental updates, replayed from the raw tables as of each run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.jobs import backfill
from staymart.operators.frames import union_all
from staymart.plans import histories
from staymart.plans.incremental import BOOKINGS_TABLE, diff_rows, update_fct_bookings
from staymart.plans.models import Models
from staymart.queries.defaults import (
    EARLIER_SNAPSHOTS,
    LAST_FULL_BUILD,
    RUN_AT,
    scratch_settings,
    scratch_warehouse,
)
from staymart.session import map_concurrently
from staymart.sources.raw import RawTables


def bookings_history(
    spark: SparkSession, data_dir: str, earlier: Sequence[datetime] = EARLIER_SNAPSHOTS
) -> DataFrame:
    """Build the SCD Type 2 history of the bookings fact table, versioned by each lead's update time."""
    return backfill.bookings_history(
        scratch_warehouse(spark), RawTables(spark, data_dir), earlier
    )


def properties_history(
    spark: SparkSession,
    data_dir: str,
    earlier: Sequence[datetime] = EARLIER_SNAPSHOTS,
    last: datetime = RUN_AT,
) -> DataFrame:
    """Build the SCD Type 2 history of the property dimension, adding a version for any change between runs."""
    return backfill.properties_history(
        scratch_warehouse(spark), RawTables(spark, data_dir), earlier, last
    )


def pricing_history(
    spark: SparkSession, data_dir: str, stored_until: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Build the SCD Type 2 history of nightly price and availability in two batches, split at ``stored_until``."""
    raw = RawTables(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    for batch_df in _split_by_load_time(
        raw.per_load("raw_property_calendar"), stored_until
    ):
        with warehouse.transaction():
            histories.replay_pricing(warehouse, batch_df)
    return warehouse.read("history.pricing")


def promo_codes_history(
    spark: SparkSession, data_dir: str, stored_until: datetime = EARLIER_SNAPSHOTS[-1]
) -> DataFrame:
    """Build the SCD Type 2 history of promo status, discount and expiry in two batches, split at ``stored_until``."""
    raw = RawTables(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    for batch_df in _split_by_load_time(raw.per_load("promo_codes"), stored_until):
        with warehouse.transaction():
            histories.replay_promo_codes(warehouse, batch_df)
    return warehouse.read("history.promo_codes")


def property_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate SCD Type 2 history tables for property fees, photos and rooms, and return their union."""
    raw = RawTables(spark, data_dir)
    warehouse = scratch_warehouse(spark)

    def replay_feed(feed: str) -> DataFrame:
        return histories.replay_catalogue(warehouse, feed, raw.per_load(feed))

    with warehouse.transaction():
        return union_all(
            map_concurrently(spark, replay_feed, histories.CATALOGUE_FEEDS).values()
        )


def rate_multipliers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the per-channel rate multipliers."""
    with scratch_warehouse(spark).transaction() as warehouse:
        return histories.replay_rate_multipliers(
            warehouse, RawTables(spark, data_dir).deliveries("rate_multipliers")
        )


def incremental_fct_bookings(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Publish ``fct_bookings`` as of ``built_at``, apply later loads incrementally and return the row-level diff."""
    raw = RawTables(spark, data_dir)
    with scratch_warehouse(spark).transaction() as warehouse:
        before_df = warehouse.replace(
            BOOKINGS_TABLE, Models(raw.before(built_at)).fct_bookings
        )
    after_df = update_fct_bookings(warehouse, raw, built_at, scratch_settings())
    output_columns = [
        "lead_current_status",
        "thread_id",
        "guest_email",
        "property_city",
        "gross_revenue",
    ]
    return diff_rows(before_df, after_df, ["lead_id", "order_id"]).select(
        "lead_id", "order_id", "change_type", *output_columns
    )


def _split_by_load_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    return df.where(f"loaded_at < {literal(cutoff)}"), df.where(
        f"loaded_at >= {literal(cutoff)}"
    )
