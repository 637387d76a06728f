"""Test nearest neighbours against brute force, and comparable prices against hand-computed values."""

import random
import re
from collections import Counter
from math import asin, cos, radians, sin, sqrt

from staymart.operators.frames import constant_table
from staymart.operators.nearest import nearest_neighbours
from staymart.plans.comparables import comparable_prices
from staymart.queries.analyses import comparable_home_prices
from tests.support import multiset, make_raw_row, collect_multiset, write_tables


def metres(point_a: dict, point_b: dict) -> int:
    delta_lat, delta_lon = (
        radians(point_b[axis] - point_a[axis]) for axis in ("latitude", "longitude")
    )
    haversine = (
        sin(delta_lat / 2) ** 2
        + cos(radians(point_a["latitude"]))
        * cos(radians(point_b["latitude"]))
        * sin(delta_lon / 2) ** 2
    )
    return round(2 * 6_371_000 * asin(sqrt(haversine)))


def test_neighbours_match_brute_force_in_dense_clusters_and_at_pole_and_antimeridian(
    spark,
):
    rng, points = random.Random(2), []
    for centre_lat, centre_lon, stddev in [
        (48, 2, 0),
        (48, 2, 1e-5),
        (48, 2, 1e-3),
        (48, 2, 0.2),
        (90, 0, 0.05),
        (0, 180, 0.05),
    ]:
        for _ in range(60):
            longitude = (
                rng.uniform(-180, 180)
                if centre_lat == 90
                else (rng.gauss(centre_lon, stddev) + 180) % 360 - 180
            )
            coordinates = {
                "latitude": centre_lat - abs(rng.gauss(0, stddev)),
                "longitude": longitude,
            }
            points.append(
                {"id": f"{rng.random()}", "kind": rng.choice([1, 1, 2]), **coordinates}
            )

    expected = Counter()
    for point in points:
        candidates = (
            other
            for other in points
            if other["kind"] == point["kind"] and other is not point
        )
        nearest = sorted((metres(point, other), other["id"]) for other in candidates)[
            :10
        ]
        expected.update(
            (point["id"], id_, distance, rank)
            for rank, (distance, id_) in enumerate(nearest, 1)
            if distance <= 10_000
        )
    points_df = constant_table(
        spark, "id STRING, kind INT, latitude DOUBLE, longitude DOUBLE", points
    )
    assert collect_multiset(nearest_neighbours(points_df, 10, 10_000)) == expected


def test_peers_are_comparables_priced_on_same_night_in_same_currency(spark, tmp_path):
    # Per home: (latitude offset from the first in hundredths of a degree, bedrooms, price, currency).
    homes = {
        "first": (0, 2, 100.0, "EUR"),
        "dollars": (1, 2, 999.0, "USD"),
        "unpriced": (1, 2, 0.0, "EUR"),
        "larger": (1, 3, 999.0, "EUR"),
        "booked": (2, 2, 60.0, "EUR"),
        "vacant": (3, 2, 100.0, "EUR"),
        "far": (9, 2, 999.0, "EUR"),
    }
    property_rows, calendar_rows = [], []
    for uid, (lat_offset, bedrooms, price, currency) in homes.items():
        address = {"latitude": lat_offset / 100, "longitude": 0}
        property_rows.append(
            make_raw_row(uid=uid, is_active=True, bedrooms=bedrooms, address=address)
        )
        availability = (
            {"availability__unavailability_reason": "BOOKING"}
            if uid == "booked"
            else {}
        )
        pricing = {"pricing__value": price, "pricing__currency": currency}
        calendar_rows.append(
            make_raw_row(property_uid=uid, date="2026-03-01", **pricing, **availability)
        )
    folder = write_tables(
        tmp_path, raw_properties=property_rows, raw_property_calendar=calendar_rows
    )
    result_df = comparable_home_prices(spark, folder)
    subset_df = result_df.where(
        "property_id IN ('first', 'dollars', 'unpriced', 'larger')"
    ).drop("calendar_date", "currency")
    assert collect_multiset(subset_df) == multiset(
        ("first", 100, 2, 1, "booked", 80.0, 1.25),
        ("dollars", 999, 0, 0, None, None, None),
        ("larger", 999, 0, 0, None, None, None),
    )


def test_peer_prices_are_joined_by_month_only_for_properties_in_comparables(
    spark, capsys
):
    pricing_df = spark.sql(
        """SELECT string(home) AS property_id, date_add('2026-01-01', day) AS calendar_date, string(day) AS date,
            'EUR' AS currency, decimal(100 * home + day) AS price_amount, day = 30 AS is_booked
        FROM explode(sequence(1, 4)) AS homes(home), explode(sequence(0, 40)) AS days(day)
        WHERE home <> 2 OR day <= 30"""
    )
    comparables_df = spark.sql(
        "FROM VALUES ('1', '2', 1), ('1', '3', 2) AS pairs(property_id, peer_id, rank)"
    )
    result_df = comparable_prices(pricing_df, comparables_df)
    result_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning.*calendar_date", capsys.readouterr().out
    )
    expected_january = [
        (100 + day, 2, 2 * (day == 30), "2", 250.0 + day) for day in range(31)
    ]
    expected_february = [(100 + day, 1, 0, "3", 300.0 + day) for day in range(31, 41)]
    columns = (
        "price_amount",
        "peer_count",
        "booked_peers",
        "nearest_peer_id",
        "median_price",
    )
    assert collect_multiset(result_df, *columns) == multiset(
        *expected_january, *expected_february
    )
