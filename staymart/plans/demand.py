"""Demand analyses: lead conversion, booking pace, guest identity resolution and distinct guest counts."""

from pyspark.sql import DataFrame

from staymart.functions.text import digits_only
from staymart.functions.times import month_start, parse_date
from staymart.operators.components import connected_components
from staymart.operators.frames import aggregate, project, rollup_subtotals
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key
from staymart.sources.raw import LATEST_DELIVERY_ORDER
from staymart.sources.scratch import materialize

# Shorter numbers are placeholders or extensions, shared by unrelated guests.
MIN_PHONE_DIGITS = 8

# 2**14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_PRECISION = 14


def lead_funnel(leads: DataFrame, lead_deliveries: DataFrame) -> DataFrame:
    """Compute conversion and cancellation metrics by agency, source and month, with subtotals.

    A lead counts as converted if any delivery showed it as booked, regardless of its current status.
    """
    ever_booked = project(
        lead_deliveries.where("status = 'BOOKED'"), lead_id="uid", was_booked="TRUE"
    ).distinct()
    enriched_leads = project(
        leads.join(ever_booked, "lead_id", "left"),
        "*",
        created_month=month_start("lead_created_at_utc"),
    )
    return rollup_subtotals(
        enriched_leads,
        ["agency_id", "lead_source", "created_month"],
        lead_count="count(*)",
        ever_booked="count(was_booked)",
        booked="count_if(lead_current_status = 'BOOKED')",
        cancelled="count_if(lead_current_status = 'CANCELLED')",
        conversion_rate="count(was_booked) / count(*)",
    )


def booking_pace(lead_deliveries: DataFrame) -> DataFrame:
    """Compute point-in-time cumulative bookings per agency and arrival month, for each day on which they changed.

    Each change to a lead subtracts its previous stay and adds its current one. These deltas are summed per
    day before the running totals, so a window holds one row per day regardless of the agency's size.
    """
    check_in = parse_date("check_in_local_date_time")
    check_out = parse_date("check_out_local_date_time")
    daily_leads = project(lead_deliveries, "*", as_of_date="to_date(loaded_at)")
    daily_leads = first_per_key(
        daily_leads, ["uid", "as_of_date"], LATEST_DELIVERY_ORDER
    )
    daily_leads = project(
        daily_leads,
        "*",
        arrival_month=month_start(check_in),
        nights=f"datediff({check_out}, {check_in})",
    )
    stay = "IF(status = 'BOOKED' AND nights > 0, struct(struct(agency_uid, arrival_month) AS book, nights), NULL)"
    changes = project(
        daily_leads,
        "as_of_date",
        now=stay,
        was=f"lag({stay}) OVER (PARTITION BY uid ORDER BY as_of_date)",
    )
    deltas = project(
        changes,
        "as_of_date",
        "stack(2, was.book, -was.nights, now.book, now.nights) AS (book, nights)",
        is_move="NOT was.book <=> now.book",
    )
    daily_deltas = aggregate(
        project(
            deltas.where("book IS NOT NULL"),
            "*",
            agency_id="book.agency_uid",
            arrival_month="book.arrival_month",
        ),
        ["agency_id", "arrival_month", "as_of_date"],
        bookings_gained="count_if(is_move AND nights > 0)",
        bookings_lost="count_if(is_move AND nights < 0)",
        added_nights="sum(nights)",
    )
    window = "PARTITION BY agency_id, arrival_month ORDER BY unix_date(as_of_date)"
    return project(
        daily_deltas.where("bookings_gained + bookings_lost > 0 OR added_nights <> 0"),
        "agency_id",
        "arrival_month",
        "as_of_date",
        bookings=f"sum(bookings_gained - bookings_lost) OVER ({window})",
        nights=f"sum(added_nights) OVER ({window})",
        bookings_gained="bookings_gained",
        bookings_lost="bookings_lost",
        nights_pickup_7d=f"sum(added_nights) OVER ({window} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)",
    )


def guest_identity_clusters(leads: DataFrame) -> DataFrame:
    """Cluster identified leads into guests or households, linking them transitively by shared emails and phones.

    The graph's nodes are contact values, and each lead is a single edge between its email and its
    phone. An address shared by a million leads thus adds at most a million edges, not one per pair.
    """
    is_valid_phone = (
        f"length({digits_only('guest_phone_number')}) >= {MIN_PHONE_DIGITS}"
    )
    # An address extracted from a message thread may belong to anyone, so only guest-provided emails link leads.
    match_keys = {
        "email": "IF(gave_email, guest_email, NULL)",
        "phone": f"IF({is_valid_phone}, guest_phone_number, NULL)",
    }
    contacts = materialize(project(leads, "lead_id", "guest_id", **match_keys))
    roots = connected_components(contacts, "email", "phone")
    # Emails contain '@' and phones start with '+', so neither can collide with an unlinked lead's fallback label.
    members = project(
        lookup_join(
            project(contacts, "*", node="coalesce(email, phone)"), roots, ["node"]
        ),
        "lead_id",
        "guest_id",
        component="coalesce(root, node, concat('lead ', lead_id))",
    )
    clusters = aggregate(
        members,
        ["component"],
        cluster_id="min(lead_id)",
        cluster_leads="count(*)",
        cluster_guest_ids="count(DISTINCT guest_id)",
    )
    return lookup_join(members, clusters, ["component"]).drop("component")


def guest_sketches(leads: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of guests per agency and month. Unlike distinct counts, sketches are mergeable."""
    identified_leads = project(
        leads.where("guest_id IS NOT NULL"),
        "*",
        created_month=month_start("lead_created_at_utc"),
    )
    return aggregate(
        identified_leads,
        ["agency_id", "created_month"],
        leads="count(*)",
        guests=f"hll_sketch_agg(guest_id, {SKETCH_PRECISION})",
    )


def distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per agency and month, per agency and overall, using only ``guest_sketches`` output."""
    return rollup_subtotals(
        sketches,
        ["agency_id", "created_month"],
        lead_count="sum(leads)",
        distinct_guests="hll_sketch_estimate(hll_union_agg(guests))",
    )
