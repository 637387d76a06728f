"""Queries that build each mart from the raw tables, publish it as a full refresh and read it back."""

from pyspark.sql import DataFrame, SparkSession

from staymart.queries.defaults import load_models, scratch_warehouse


def _publish_mart(spark: SparkSession, data_dir: str, mart_name: str) -> DataFrame:
    with scratch_warehouse(spark).transaction() as warehouse:
        return warehouse.replace(
            f"marts.{mart_name}", load_models(spark, data_dir)[mart_name]
        )


def fct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead with its order, guest, property, agency and revenue, excluding duplicate fees."""
    return _publish_mart(spark, data_dir, "fct_bookings")


def fct_order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and refund amounts and timestamps for each order."""
    return _publish_mart(spark, data_dir, "fct_order_transactions")


def fct_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, availability and calendar attributes per property and day."""
    return _publish_mart(spark, data_dir, "fct_pricing")


def dim_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per booked guest, with phone country, booking history and net payments."""
    return _publish_mart(spark, data_dir, "dim_guests")


def dim_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages with their content and first attachment flattened into columns."""
    return _publish_mart(spark, data_dir, "dim_messages")


def dim_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, last sender and mean staff response time for each thread."""
    return _publish_mart(spark, data_dir, "dim_threads")


def dim_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's names, owner, channel status, reviews, location, capacity and prices."""
    return _publish_mart(spark, data_dir, "dim_properties")


def dim_property_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight amenity flags for each property."""
    return _publish_mart(spark, data_dir, "dim_property_amenities")


def dim_property_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return house rule flags per property and whether they are consistent across channels."""
    return _publish_mart(spark, data_dir, "dim_property_policies")


def dim_property_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's photos in display order."""
    photos = _publish_mart(spark, data_dir, "dim_property_photos")
    return photos.orderBy("property_id", "display_order", "property_photo_id")


def dim_property_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's rooms with their bed counts, ordered by room number."""
    rooms = _publish_mart(spark, data_dir, "dim_property_rooms")
    return rooms.orderBy("property_id", "room_number", "room_id")


def dim_airbnb_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest reviews with category ratings, date attributes and quality flags."""
    return _publish_mart(spark, data_dir, "dim_airbnb_reviews")


def dim_booking_dot_com_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel scores per property as percentages, with flags for excellent and poor scores."""
    return _publish_mart(spark, data_dir, "dim_booking_dot_com_reviews")


def dim_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agencies that have active properties, with their active property counts."""
    return _publish_mart(spark, data_dir, "dim_agencies")


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their agency, role and contact details."""
    return _publish_mart(spark, data_dir, "dim_employees")


def dim_promo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promo codes with typed discounts and validity timestamps, ordered by status."""
    promo_codes = _publish_mart(spark, data_dir, "dim_promo_codes")
    return promo_codes.orderBy("promo_status", "promo_code_id")
