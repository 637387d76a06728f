"""Operational reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from staymart.ingest.messages import get_latest_threads
from staymart.ingest.records import read_landed
from staymart.plans import reports
from staymart.queries.defaults import load_models
from staymart.sources.raw import RawTables


def recent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 bookings with the most recently updated orders."""
    return reports.recent_bookings(load_models(spark, data_dir).priced_leads)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking counts and revenue for the 30 most recent order update dates."""
    return reports.revenue_by_day(load_models(spark, data_dir).priced_leads)


def payments_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net successful payments per currency."""
    models = load_models(spark, data_dir)
    return reports.payments_by_currency(
        models.fct_order_transactions, models.stg_orders
    )


def top_priced_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 properties with the highest mean nightly price."""
    return reports.top_priced_properties(load_models(spark, data_dir).fct_pricing)


def top_rated_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 properties with the highest mean guest rating."""
    return reports.top_rated_properties(load_models(spark, data_dir).dim_airbnb_reviews)


def listed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties that have a Booking.com channel status."""
    return reports.listed_properties(load_models(spark, data_dir).listings)


def recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent messages across all threads."""
    return reports.recent_messages(RawTables(spark, data_dir).current("raw_messages"))


def messages_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count per lead, in descending order."""
    return reports.messages_per_lead(
        RawTables(spark, data_dir).deliveries("raw_messages")
    )


def unread_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threads that the API last reported as unread, with their stored messages per lead."""
    raw_tables = RawTables(spark, data_dir)
    threads = get_latest_threads(
        read_landed(raw_tables.table("api_pages"), ["threads"]).records
    )
    return reports.unread_threads(raw_tables.deliveries("raw_messages"), threads)


def promo_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 promo codes by order count."""
    models = load_models(spark, data_dir)
    return reports.promo_code_usage(
        models.dim_promo_codes, models.typed_leads, models.stg_orders
    )
