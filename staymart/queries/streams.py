"""Queries that run each streaming job over all available source files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.numbers import as_decimal
from staymart.operators.frames import project
from staymart.sources.scratch import scratch_folder
from staymart.sources.warehouse import Warehouse
from staymart.streaming import jobs
from staymart.streaming.runner import StreamJob


def _run_stream_job(spark: SparkSession, data_dir: str, job: StreamJob) -> Warehouse:
    return job.catch_up(spark, data_dir, scratch_folder(spark, "warehouse"))


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lead, order and transaction per uid, upserted as API response pages arrive."""
    records_df = jobs.read_live_records(
        _run_stream_job(spark, data_dir, jobs.LANDED_PAGES)
    )
    amount = as_decimal("coalesce(total_amount, amount)")
    return project(
        records_df,
        "endpoint",
        "uid",
        "loaded_at",
        "parent_uid",
        "status",
        amount=amount,
    )


def stream_thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's message count, latest message details and whether a guest is awaiting a reply."""
    return _run_stream_job(spark, data_dir, jobs.THREAD_ACTIVITY).read(
        "live.thread_activity"
    )


def stream_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment summary per order, updated as transactions arrive and later settle or fail."""
    return _run_stream_job(spark, data_dir, jobs.ORDER_PAYMENTS).read(
        "live.order_payments"
    )


def stream_pricing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and availability history of each night, updated from incoming calendar records."""
    return _run_stream_job(spark, data_dir, jobs.PRICING_HISTORY).read(
        "live.pricing_history"
    )


def stream_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct message and thread counts per hour, channel and sender type, updated incrementally."""
    return _run_stream_job(spark, data_dir, jobs.MESSAGE_VOLUME).read(
        "live.message_volume"
    )
