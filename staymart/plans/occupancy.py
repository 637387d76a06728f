"""Occupancy metrics and double-booking detection."""

from pyspark.sql import DataFrame

from staymart.functions.numbers import zero_if_null
from staymart.functions.times import month_start
from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.intervals import with_overlaps


def stays(leads: DataFrame) -> DataFrame:
    """Return the confirmed leads that occupy a property for at least one night. The check-out date is exclusive."""
    is_stay = "lead_current_status = 'BOOKED' AND property_id IS NOT NULL AND check_out_date > check_in_date"
    return leads.where(is_stay).select(
        "lead_id", "property_id", "check_in_date", "check_out_date", "booked_at_utc"
    )


def stays_with_rent(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``stays`` with the total gross rent of their orders, or 0 for stays without orders."""
    rent_per_lead = aggregate(orders, ["lead_id"], rent="sum(rent_gross_amount)")
    joined = stays(leads).join(rent_per_lead, "lead_id", "left")
    return project(joined, "* EXCEPT (rent)", rent_gross_amount=zero_if_null("rent"))


def property_monthly_performance(
    pricing: DataFrame, priced_stays: DataFrame
) -> DataFrame:
    """Compute occupancy, average daily rate and revenue per available night for each property and month.

    A stay's rent is prorated evenly across its nights. Stays are exploded by month, not by night, before aggregation.
    """
    calendar = project(
        pricing.where("calendar_date IS NOT NULL"),
        "property_id",
        "is_booked",
        "is_admin_blocked",
        month_start=month_start("calendar_date"),
    )
    stay_months = f"sequence({month_start('check_in_date')}, date_sub(check_out_date, 1), INTERVAL 1 MONTH)"
    monthly_sales = project(
        priced_stays.selectExpr("*", f"explode({stay_months}) AS month_start"),
        "property_id",
        "month_start",
        nights="datediff(least(check_out_date, add_months(month_start, 1)), greatest(check_in_date, month_start))",
        nightly_rent="double(rent_gross_amount) / datediff(check_out_date, check_in_date)",
    )
    monthly_totals = aggregate(
        union_all([calendar, monthly_sales]),
        ["property_id", "month_start"],
        calendar_nights="count(is_booked)",
        blocked_nights="count_if(is_admin_blocked)",
        booked_nights="count_if(is_booked)",
        sold_nights="coalesce(sum(nights), 0)",
        rent_revenue="coalesce(sum(nights * nightly_rent), 0)",
    )
    return project(
        monthly_totals,
        "*",
        occupancy="try_divide(booked_nights, calendar_nights - blocked_nights)",
        revenue_per_available_night="try_divide(rent_revenue, calendar_nights - blocked_nights)",
        average_daily_rate="try_divide(rent_revenue, sold_nights)",
    )


def overlapping_bookings(stay_dates: DataFrame) -> DataFrame:
    """Return the stays that overlap others at the same property, with the overlap count and first conflict date."""
    overlap_counts = with_overlaps(
        stay_dates, "property_id", "check_in_date", "check_out_date"
    )
    return project(
        overlap_counts.where("overlap_count > 0"),
        "lead_id",
        "property_id",
        "check_in_date",
        "check_out_date",
        "overlap_count",
        first_conflict_date="first_shared_day",
    )
