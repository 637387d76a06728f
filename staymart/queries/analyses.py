"""Occupancy, finance, demand and service analyses, and the predictive models."""

from pyspark.sql import DataFrame, SparkSession

from staymart.learning.conversion import score_leads
from staymart.learning.prices import predict_prices
from staymart.learning.sentiment import score_reviews
from staymart.plans import calendars, demand, finance, occupancy, service
from staymart.plans.comparables import comparable_homes, comparable_prices
from staymart.plans.histories import price_versions
from staymart.plans.marts.properties import fct_pricing
from staymart.plans.models import Models
from staymart.plans.staging.orders import priced_orders
from staymart.plans.staging.properties import stg_property_calendar
from staymart.queries.defaults import load_models, scratch_warehouse


def property_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy, average daily rate and revenue per available night for each property and month."""
    models = load_models(spark, data_dir)
    stays = occupancy.stays_with_rent(models.typed_leads, models.stg_orders)
    return occupancy.property_monthly_performance(models.fct_pricing, stays)


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings: stays that share a night with another stay at the same property."""
    return occupancy.overlapping_bookings(
        occupancy.stays(load_models(spark, data_dir).typed_leads)
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's stated total with its recomputed price and its payments."""
    models = load_models(spark, data_dir)
    return finance.order_reconciliation(
        priced_orders(models.raw.current("raw_orders")), models.fct_order_transactions
    )


def owner_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net rent, agency commission and payout per owner, month and currency."""
    models = load_models(spark, data_dir)
    return finance.owner_monthly_statements(
        models.typed_leads,
        models.stg_orders,
        models.stg_properties,
        models.owned_properties,
    )


def price_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's rent with the calendar prices as of its booking time."""
    models = load_models(spark, data_dir)
    stays = occupancy.stays_with_rent(models.typed_leads, models.stg_orders)
    calendar = models.raw.per_load("raw_property_calendar")
    return finance.price_at_booking(
        stays, price_versions(calendar, "property_id", "calendar_date", "price_amount")
    )


def vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's vacancy gaps and their listed value, flagging those unsellable under minimum-stay rules."""
    return calendars.vacancy_gaps(_pricing_with_raw_dates(load_models(spark, data_dir)))


def comparable_home_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each home's nightly price with the nearest same-size homes on that night, and count those booked."""
    models = load_models(spark, data_dir)
    return comparable_prices(
        _pricing_with_raw_dates(models), comparable_homes(models.stg_properties)
    )


def calendar_booking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nights where the calendar is inconsistent with the bookings."""
    models = load_models(spark, data_dir)
    return calendars.calendar_booking_audit(
        models.fct_pricing, occupancy.stays(models.typed_leads)
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily booking pace per agency and arrival month, with gains, losses and weekly pickup."""
    return demand.booking_pace(load_models(spark, data_dir).raw.deliveries("raw_leads"))


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lead conversions and cancellations by agency, source and month, with subtotals."""
    models = load_models(spark, data_dir)
    return demand.lead_funnel(models.typed_leads, models.raw.deliveries("raw_leads"))


def guest_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads by guest or household, using shared emails and phone numbers."""
    return demand.guest_identity_clusters(load_models(spark, data_dir).identified_leads)


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per agency and month, per agency and overall, from stored monthly sketches."""
    with scratch_warehouse(spark).transaction() as warehouse:
        sketches = warehouse.replace(
            "summaries.guests",
            demand.guest_sketches(load_models(spark, data_dir).stg_leads),
        )
    return demand.distinct_guests(sketches)


def staff_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response time in minutes for each staff message that directly follows a guest message."""
    return load_models(spark, data_dir).staff_response_times


def staff_response_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly response times for the leads assigned to each employee."""
    models = load_models(spark, data_dir)
    return service.staff_response_scorecard(
        models.staff_response_times, models.typed_leads, models.dim_employees
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of staff response times per channel and month."""
    return service.approx_response_percentiles(
        load_models(spark, data_dir).staff_response_times
    )


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lead's probability of converting to a booking."""
    return score_leads(load_models(spark, data_dir).typed_leads)


def nightly_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nightly prices from property attributes and dates."""
    models = load_models(spark, data_dir)
    return predict_prices(models.fct_pricing, models.stg_properties)


def negative_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each written review is negative, including unrated reviews."""
    return score_reviews(load_models(spark, data_dir).dim_airbnb_reviews)


def _pricing_with_raw_dates(models: Models) -> DataFrame:
    return fct_pricing(
        stg_property_calendar(models.raw.current("raw_property_calendar"), "date"),
        "date",
    )
