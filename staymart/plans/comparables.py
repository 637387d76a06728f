"""Compare each home's nightly price with those of the nearest homes with the same bedroom count."""

from pyspark.sql import DataFrame

from staymart.functions.times import month_start
from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import lookup_join
from staymart.operators.nearest import nearest_neighbours
from staymart.plans.calendars import deduplicate_nights
from staymart.sources.scratch import materialize

MAX_COMPARABLES = 10
MAX_DISTANCE_METRES = 10_000


def comparable_homes(
    properties: DataFrame,
    max_peers: int = MAX_COMPARABLES,
    max_metres: int = MAX_DISTANCE_METRES,
) -> DataFrame:
    """Return the ``peer_id`` and ``rank`` of each active, geolocated home's nearest homes with the same bedroom count.

    A home with no peers gets one row with a null ``peer_id``.
    """
    is_eligible = "is_active AND bedrooms_count IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    homes = project(
        properties.where(is_eligible),
        "latitude",
        "longitude",
        id="property_id",
        kind="bedrooms_count",
    )
    homes = materialize(homes)
    peer_pairs = homes.select("id").join(
        nearest_neighbours(homes, max_peers, max_metres), "id", "left"
    )
    return project(peer_pairs, "rank", property_id="id", peer_id="neighbour_id")


def comparable_prices(pricing: DataFrame, comparables: DataFrame) -> DataFrame:
    """Compare each priced night of a home with its peers: the comparables priced that night in the same currency.

    Peers count regardless of availability, and a peer without a price is not replaced by a more distant home.
    Prices are packed by month before the join, which avoids shuffling one row per night and peer.
    """
    monthly_prices = materialize(_pack_monthly_prices(pricing))
    comparables = materialize(comparables)
    period_key = ["month", "currency"]
    peer_prices = lookup_join(
        comparables,
        monthly_prices.withColumnRenamed("property_id", "peer_id"),
        ["peer_id"],
        "inner",
    )
    collect_by_rank = "array_sort(collect_list(struct(rank, peer_id, prices, booked)), (one, other) -> one.rank - other.rank)"
    grouped_peer_prices = aggregate(
        peer_prices, ["property_id", *period_key], offers=collect_by_rank
    )
    own_prices = monthly_prices.join(comparables, "property_id", "left_semi")
    nights = own_prices.join(
        grouped_peer_prices, ["property_id", *period_key], "left"
    ).selectExpr("*", "explode(prices) AS (day, price)")
    nightly_peers = """transform(offers, offer -> named_struct(
        'id', offer.peer_id, 'price', double(offer.prices[day]), 'is_booked', bit_get(offer.booked, day) = 1))"""
    with_peers = project(
        nights, "*", peers=f"filter({nightly_peers}, peer -> peer.price IS NOT NULL)"
    )
    with_sorted_prices = project(with_peers, "*", asked="sort_array(peers.price)")
    median = "(get(asked, int((array_size(asked) - 1) / 2)) + get(asked, int(array_size(asked) / 2))) / 2"
    return project(
        with_sorted_prices,
        "property_id",
        calendar_date="date_add(month, day)",
        currency="currency",
        price_amount="price",
        peer_count="coalesce(array_size(peers), 0L)",
        booked_peers="coalesce(array_size(filter(peers, peer -> peer.is_booked)), 0L)",
        nearest_peer_id="get(peers, 0).id",
        median_price=median,
        price_index=f"double(price) / ({median})",
    )


def _pack_monthly_prices(pricing: DataFrame) -> DataFrame:
    """Aggregate per property, month and currency into a ``prices`` map by zero-based day and a ``booked`` bitmask."""
    priced_nights = deduplicate_nights(pricing).where(
        "currency IS NOT NULL AND price_amount > 0"
    )
    month = month_start("calendar_date")
    return aggregate(
        extend(priced_nights, month=month, day=f"datediff(calendar_date, {month})"),
        ["property_id", "month", "currency"],
        prices="map_from_entries(sort_array(collect_list(struct(day, price_amount))))",
        booked="bit_or(IF(is_booked, shiftleft(1, day), 0))",
    )
