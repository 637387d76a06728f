"""Queries for the staging views and selected intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.frames import aggregate
from staymart.plans.marts.guests import with_phone_country
from staymart.plans.staging import messages, orders
from staymart.plans.staging.leads import CONTACT_COLUMNS
from staymart.queries.defaults import load_models
from staymart.sources.raw import RawTables


def stg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed leads with cleaned contact details, a fallback email from their thread, and a stable guest ID."""
    return load_models(spark, data_dir).stg_leads


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders with night counts, rent amounts and totals of deduplicated fees."""
    return load_models(spark, data_dir).stg_orders


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments and refunds."""
    return load_models(spark, data_dir).stg_transactions


def stg_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's threads, derived from messages, with the latest email address found in each."""
    return load_models(spark, data_dir).stg_threads


def stg_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed properties with their area, address, availability, pricing and channel fields."""
    return load_models(spark, data_dir).stg_properties


def stg_property_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price and availability for each property and night."""
    return load_models(spark, data_dir).stg_property_calendar


def stg_property_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's public name and listing descriptions per locale."""
    return load_models(spark, data_dir).stg_property_descriptions


def stg_property_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property-to-owner mapping."""
    return load_models(spark, data_dir).stg_property_owners


def stg_property_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amenities listed for each property."""
    return load_models(spark, data_dir).stg_property_amenities


def stg_property_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's house rules and the channels they apply to."""
    return load_models(spark, data_dir).stg_property_rules


def stg_property_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees that each property can charge."""
    return load_models(spark, data_dir).stg_property_fees


def stg_channel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing URL for each property and channel."""
    return load_models(spark, data_dir).stg_channel_links


def stg_channel_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's Booking.com listing status."""
    return load_models(spark, data_dir).stg_channel_status


def stg_channel_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's Booking.com settings and check-in methods."""
    return load_models(spark, data_dir).stg_channel_settings


def stg_channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's Booking.com scores."""
    return load_models(spark, data_dir).stg_channel_scores


def stg_airbnb_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest reviews with category ratings pivoted into columns."""
    return load_models(spark, data_dir).stg_airbnb_reviews


def stg_airbnb_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties listed on Airbnb with their listing status, average rating and review count."""
    return load_models(spark, data_dir).stg_airbnb_data


def stg_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all agencies, including those without properties."""
    return load_models(spark, data_dir).stg_agencies


def stg_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owners with their normalized names, country and permissions."""
    return load_models(spark, data_dir).stg_owners


def order_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's categorized fees with stale duplicates removed."""
    return orders.order_fee_lines(RawTables(spark, data_dir).current("raw_orders"))


def latest_thread_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest email address from each thread that contains one."""
    return messages.latest_thread_email(
        RawTables(spark, data_dir).deliveries("raw_messages")
    )


def clean_guest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned names, email address and phone number provided by each lead's guest."""
    return load_models(spark, data_dir).typed_leads.select("lead_id", *CONTACT_COLUMNS)


def phone_country_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct guest phone number to a country and flag whether its local number is valid there."""
    models = load_models(spark, data_dir)
    phone_counts_df = aggregate(
        models.typed_leads, ["guest_phone_number"], leads="count(guest_phone_number)"
    )
    return with_phone_country(
        phone_counts_df.where("leads > 0").drop("leads"), models.calling_codes
    )
