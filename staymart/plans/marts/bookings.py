"""Booking and payment fact tables."""

from pyspark.sql import DataFrame

from staymart.functions.numbers import as_decimal, ratio, zero_if_null
from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import salted_left_join, lookup_join
from staymart.plans.staging.leads import CONTACT_COLUMNS
from staymart.plans.staging.orders import FEE_TOTALS

ORDER_AMOUNTS = [
    "rent_gross_amount",
    "rent_net_amount",
    "total_fees_amount",
    *FEE_TOTALS,
    "total_taxes_amount",
]
PROPERTY_COLUMNS = ["internal_property_name", "property_type", "property_city"]
AGENCY_COLUMNS = ["agency_name", "base_currency"]
DISPLAY_EMAIL = "coalesce(guest_email, thread_email)"


def priced_leads(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per lead and order, with its revenue. A lead without orders gets one row with zero amounts.

    Revenue is rent plus deduplicated fees. The order's own total is not used because stale fees inflate it.
    """
    order_prices = project(
        orders,
        "lead_id",
        "order_id",
        "total_nights",
        *ORDER_AMOUNTS,
        average_daily_rate_per_stay=ratio("rent_gross_amount", "total_nights", 2),
        order_created_at_utc="created_at_utc",
        order_updated_at_utc="updated_at_utc",
    )
    leads_with_prices = extend(
        salted_left_join(leads, order_prices, "lead_id", "order_id"),
        total_nights="coalesce(total_nights, 0)",
        **{amount: zero_if_null(amount) for amount in ORDER_AMOUNTS},
    )
    return project(
        leads_with_prices,
        "*",
        gross_revenue=as_decimal("rent_gross_amount + total_fees_amount"),
        channel_commission_paid=as_decimal("rent_gross_amount - rent_net_amount"),
    )


def property_labels(properties: DataFrame) -> DataFrame:
    """Select the staged property attributes that are denormalized into the booking fact."""
    return properties.withColumnRenamed("city", "property_city").select(
        "property_id", *PROPERTY_COLUMNS
    )


def agency_labels(agencies: DataFrame) -> DataFrame:
    """Select the staged agency attributes that are denormalized into the booking fact."""
    return agencies.select("agency_id", *AGENCY_COLUMNS)


def unlabelled_bookings(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Join identified leads to their orders and derive the guest and lead time columns.

    If no cleaned email address is available, fall back to the raw address extracted from the thread.
    """
    guest_count = " + ".join(
        f"coalesce(guest_{age}_count, 0)" for age in ("adult", "children", "infant")
    )
    return extend(
        priced_leads(leads, orders),
        guest_email=DISPLAY_EMAIL,
        total_guests_count=guest_count,
        lead_time_days="bigint(datediff(check_in_date, to_date(booked_at_utc)))",
        lead_last_updated_at_utc="lead_updated_at_utc",
    )


def find_stale_labels(
    bookings: DataFrame, properties: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return the property-agency pairs for which at least one booking has out-of-date labels."""
    labels = f"struct({', '.join(PROPERTY_COLUMNS + AGENCY_COLUMNS)})"
    stored = project(bookings, "property_id", "agency_id", shown=labels).distinct()
    return (
        _with_labels(stored, properties, agencies)
        .where(f"NOT shown <=> {labels}")
        .select("property_id", "agency_id")
    )


def _with_labels(
    df: DataFrame, properties: DataFrame, agencies: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df.drop(*PROPERTY_COLUMNS, *AGENCY_COLUMNS),
        property_labels(properties),
        ["property_id"],
    )
    return lookup_join(joined, agency_labels(agencies), ["agency_id"])


def fct_bookings(
    bookings: DataFrame, properties: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Build the booking fact by joining the current property and agency labels, replacing any existing ones."""
    return project(
        _with_labels(bookings, properties, agencies),
        "lead_id",
        "property_id",
        "agency_id",
        "order_id",
        "external_booking_id",
        "thread_id",
        "assignee_id",
        "assignee_type",
        *PROPERTY_COLUMNS,
        *AGENCY_COLUMNS,
        "lead_type",
        "lead_current_status",
        "lead_source",
        "lead_extra_notes",
        "guest_id",
        *CONTACT_COLUMNS,
        "total_guests_count",
        "check_in_date",
        "check_out_date",
        "total_nights",
        "lead_time_days",
        "gross_revenue",
        *ORDER_AMOUNTS,
        "average_daily_rate_per_stay",
        "channel_commission_paid",
        "booked_at_utc",
        "lead_created_at_utc",
        "lead_last_updated_at_utc",
        "order_created_at_utc",
        "order_updated_at_utc",
    )


def fct_order_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate successful transactions into paid and refunded totals per order.

    Only sales and refunds contribute to the amounts. Other types still contribute to the count and timestamps.
    """
    sale_amount = "IF(transaction_type = 'SALE', transaction_amount, 0)"
    refund_amount = "IF(transaction_type = 'REFUND', transaction_amount, 0)"
    return aggregate(
        transactions.where("transaction_status = 'SUCCESS'"),
        ["order_id"],
        total_paid_amount=as_decimal(f"sum({sale_amount})"),
        total_refunded_amount=as_decimal(f"sum({refund_amount})"),
        net_transaction_amount=as_decimal(f"sum({sale_amount} - {refund_amount})"),
        first_payment_at="min(created_at_utc)",
        last_transaction_at="max(created_at_utc)",
        transaction_count="count(*)",
        has_manual_transaction="bool_or(is_manual_transaction)",
    )
