"""Check nearest-neighbour search against a brute-force comparison of all pairs."""

import random

from skyledger.plans.quality import nearest_stations
from tests import networks
from tests.comparison import assert_matches_sql


def test_nearest_stations_with_varying_density_at_poles_and_antimeridian(
    spark, tmp_path
):
    rng = random.Random(1)
    positions = [(12.0, 34.0)] * 200
    for center_lat, center_lon in [(0, 0), (12, 34), (-45, 180), (90, 0), (-89.9, 10)]:
        for stddev in (1e-7, 1e-5, 1e-3, 0.03, 0.5, 2):
            for _ in range(40):
                lat = min(90, max(-90, rng.gauss(center_lat, stddev)))
                positions.append(
                    (lat, (rng.gauss(center_lon, stddev) + 180) % 360 - 180)
                )
    rng.shuffle(positions)
    stations = [
        (station, None, None, *position) for station, position in enumerate(positions)
    ]
    folder = networks.write(tmp_path, {"stations": stations})
    assert assert_matches_sql(
        nearest_stations(spark, folder), "nearest_stations", folder
    )


def test_nearest_stations_in_dense_clusters_with_random_or_spatially_ordered_ids(
    spark, tmp_path
):
    rng = random.Random(2)
    offsets = [(rng.random() / 50_000, rng.random() / 50_000) for _ in range(1000)]
    positions = [
        (12 + lat_offset, 34 + lon_offset) for lat_offset, lon_offset in offsets
    ] + sorted(offsets)
    stations = [
        (station, None, None, *position) for station, position in enumerate(positions)
    ]
    folder = networks.write(tmp_path, {"stations": stations})
    assert assert_matches_sql(
        nearest_stations(spark, folder), "nearest_stations", folder
    )
