"""Spatial operators: nearest-neighbour search, neighbour cross-checks and grid interpolation."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_km,
    has_valid_coordinates,
    wrap_cell,
)
from skyledger.functions.readings import exceeds
from skyledger.operators.joins import prepare_for_skew_join
from skyledger.operators.readings import hourly_temperature
from skyledger.scratch import materialize

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ["latitude", "longitude"]
_CUBE_KEYS = ["side_km", *(f"cube_{axis}" for axis in _AXES)]

# Neighbours are ranked by whole metres, so the search radius is padded by this to include all ties.
_RESOLUTION_KM = 0.001

# Within a few metres, rounded distances tie and ids break the tie. Cubes this small contribute only
# their lowest ids as candidates, and are subdivided while an excluded station could still change
# the result, down to the limit of coordinate precision.
_SMALL_CUBE_KM = 4 * _RESOLUTION_KM
_MIN_CUBE_KM = 1e-11
_CANDIDATES_PER_NEIGHBOUR = 4


def filter_located_stations(stations: DataFrame) -> DataFrame:
    """Return the stations that have valid coordinates."""
    return stations.filter(has_valid_coordinates(F.col("latitude"), F.col("longitude")))


def _cube_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.col("side_km"))


def _assign_cubes(points: DataFrame, side_km: Column) -> DataFrame:
    return points.withColumn("side_km", side_km).withColumns(
        {f"cube_{axis}": _cube_index(F.col(axis)) for axis in _AXES}
    )


def _assign_multiscale_cubes(points: DataFrame, max_km: float) -> DataFrame:
    """Index each point at every cube size, halving from ``max_km`` down to about a metre."""
    num_levels = max(1, math.ceil(math.log2(max_km / _RESOLUTION_KM)))
    return _assign_cubes(
        points, F.explode(F.lit([max_km / 2**level for level in range(num_levels)]))
    )


def _cubes_to_search(indexed: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return, for each position, the cubes guaranteed to contain its ``k`` nearest stations.

    The search radius is bounded by the diagonal of the smallest enclosing cube with at least ``k``
    stations. Dense areas are thus searched in small cubes and sparse ones in large cubes, and no
    station is compared with more than a fixed number of positions per cube size.
    """
    occupancy = indexed.groupBy(*_CUBE_KEYS).count()
    min_side_km = F.min(F.when(F.col("count") >= k, F.col("side_km")))
    positions = (
        indexed.filter(F.col("leads_position"))
        .join(prepare_for_skew_join(occupancy), _CUBE_KEYS)
        .groupBy("latitude", "longitude", *_AXES)
        .agg(
            F.least(min_side_km * 2, F.lit(max_km)).alias("side_km"),
            (F.least(min_side_km * 1.75, F.lit(max_km)) + _RESOLUTION_KM).alias(
                "reach_km"
            ),
        )
    )

    def explode_axis(cubes: DataFrame, axis: str) -> DataFrame:
        low = F.col(axis) - F.col("reach_km")
        high = F.col(axis) + F.col("reach_km")
        indices = F.sequence(_cube_index(low), _cube_index(high))
        return cubes.withColumn(f"cube_{axis}", F.explode(indices))

    return reduce(explode_axis, _AXES, positions).select(
        *_POSITION_COLUMNS, *_AXES, *_CUBE_KEYS
    )


def _round_to_metres(km: Column) -> Column:
    return F.floor(km * 1000 + 0.5)


def _rank_by_distance(*partition_keys: str) -> Column:
    sort_keys = [_round_to_metres(F.col("distance_km")), "neighbour_id"]
    return F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*sort_keys))


def _join_candidates(
    searches: DataFrame, candidates: DataFrame, max_km: float
) -> DataFrame:
    """Join each search position to the candidate stations in its cubes within ``max_km``."""
    neighbour_position = F.struct(*_POSITION_COLUMNS).alias("other")
    neighbours = candidates.select(
        *_CUBE_KEYS, F.col("station_id").alias("neighbour_id"), neighbour_position
    )
    distance = distance_km(
        *map(F.col, [*_POSITION_COLUMNS, "other.latitude", "other.longitude"])
    )
    return (
        searches.join(neighbours, _CUBE_KEYS)
        .select(*_POSITION_COLUMNS, "neighbour_id", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= max_km)
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    ranked = candidates.withColumn("rank", _rank_by_distance(*_POSITION_COLUMNS))
    return materialize(ranked.filter(F.col("rank") <= k))


def _limit_to_lowest_ids(indexed: DataFrame, limit: int) -> DataFrame:
    id_rank = F.row_number().over(Window.partitionBy(*_CUBE_KEYS).orderBy("station_id"))
    return indexed.withColumn("place", id_rank).filter(F.col("place") <= limit)


def _find_unresolved_searches(
    searches: DataFrame, indexed: DataFrame, top_k: DataFrame, k: int, cube_limit: int
) -> DataFrame:
    """Return searches where a station excluded by ``cube_limit`` could still enter the top k."""
    bounds = [F.min(axis).alias(f"min_{axis}") for axis in _AXES]
    bounds += [F.max(axis).alias(f"max_{axis}") for axis in _AXES]
    first_excluded = (
        _limit_to_lowest_ids(indexed, cube_limit + 1)
        .filter(F.col("place") > cube_limit)
        .select(*_CUBE_KEYS, "station_id")
        .join(indexed.groupBy(*_CUBE_KEYS).agg(*bounds), _CUBE_KEYS)
    )
    gaps = (F.col(a) - F.least(F.greatest(a, f"min_{a}"), f"max_{a}") for a in _AXES)
    lower_bound_m = _round_to_metres(F.sqrt(sum(gap**2 for gap in gaps)) - _MIN_CUBE_KM)
    kth_distance_m = _round_to_metres(F.col("distance_km"))
    has_lower_id = F.col("station_id") < F.col("neighbour_id")
    could_outrank = (lower_bound_m < kth_distance_m) | (
        (lower_bound_m == kth_distance_m) & has_lower_id
    )
    return materialize(
        searches.join(prepare_for_skew_join(first_excluded), _CUBE_KEYS)
        .join(top_k.filter(F.col("rank") == k), _POSITION_COLUMNS, "left")
        .filter(kth_distance_m.isNull() | could_outrank)
        .select(searches.columns)
    )


def _nearest_to_positions(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """Find the ``k`` nearest stations to each position, including stations at that position."""
    indexed = _assign_multiscale_cubes(points, max_km)
    cube_limit = _CANDIDATES_PER_NEIGHBOUR * k
    searches = materialize(_cubes_to_search(indexed, k, max_km))
    is_small = F.col("side_km") <= _SMALL_CUBE_KM
    small_cube_candidates = _limit_to_lowest_ids(
        indexed.filter(is_small), cube_limit
    ).drop("place")
    candidates = indexed.filter(~is_small).union(small_cube_candidates)
    top_k = _top_k_candidates(_join_candidates(searches, candidates, max_km), k)

    searches = searches.filter(is_small)
    indexed = indexed.filter(is_small)
    while search := (
        searches := _find_unresolved_searches(searches, indexed, top_k, k, cube_limit)
    ).first():
        parents = indexed.filter(F.col("side_km") == search.side_km)
        indexed = _assign_cubes(
            parents.withColumn("parent", F.struct(*_CUBE_KEYS)), F.col("side_km") / 2
        )
        child_cubes = prepare_for_skew_join(
            indexed.select("parent", *_CUBE_KEYS).distinct()
        )
        parent_searches = searches.select(
            *_POSITION_COLUMNS, *_AXES, F.struct(*_CUBE_KEYS).alias("parent")
        )
        searches = parent_searches.join(child_cubes, "parent").drop("parent")
        is_last_level = search.side_km < _MIN_CUBE_KM
        matches = _join_candidates(
            searches,
            indexed if is_last_level else _limit_to_lowest_ids(indexed, cube_limit),
            max_km,
        )
        top_k = _top_k_candidates(top_k.drop("rank").union(matches).distinct(), k)
        if is_last_level:
            break
    return top_k


def nearest_stations(
    stations: DataFrame, count: int = 5, max_km: float = 50.0
) -> DataFrame:
    """Find the exact ``count`` nearest neighbours of each located station within ``max_km``.

    Neighbours are ranked by distance in whole metres, then by id. Co-located stations share a
    single search, and only those with the lowest ids are eligible as neighbours.
    """
    points = filter_located_stations(stations).select("station_id", *_POSITION_COLUMNS)
    rank_at_position = F.row_number().over(
        Window.partitionBy(*_POSITION_COLUMNS).orderBy("station_id")
    )
    eligible = materialize(
        points.withColumn("at_position", rank_at_position)
        .filter(F.col("at_position") <= count + 1)
        .withColumn("leads_position", F.col("at_position") == 1)
        .withColumns(cartesian_km(F.col("latitude"), F.col("longitude")))
    )
    # Request one extra neighbour because the self-match is filtered out.
    return (
        points.join(
            prepare_for_skew_join(_nearest_to_positions(eligible, count + 1, max_km)),
            _POSITION_COLUMNS,
        )
        .filter(F.col("station_id") != F.col("neighbour_id"))
        .withColumn("neighbour_rank", _rank_by_distance("station_id"))
        .filter(F.col("neighbour_rank") <= count)
        .select("station_id", "neighbour_rank", "neighbour_id", "distance_km")
    )


def compare_with_neighbours(
    archive: DataFrame, neighbours: DataFrame, max_difference: float = 3.0
) -> DataFrame:
    """Compare each hourly temperature with the median of at least two :func:`nearest_stations`."""
    hourly = hourly_temperature(archive)
    station_hourly = hourly.withColumnRenamed("temperature", "temperature_mean")
    neighbour_hourly = hourly.withColumnRenamed("station_id", "neighbour_id")
    values, size = F.col("values"), F.size("values")
    median = (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
    # One station can be the neighbour of many others, so the join key includes the hour to limit skew.
    return (
        station_hourly.join(
            neighbours.select("station_id", "neighbour_id"), "station_id"
        )
        .join(prepare_for_skew_join(neighbour_hourly), ["neighbour_id", "hour_start"])
        .groupBy(*station_hourly.columns)
        .agg(F.sort_array(F.collect_list("temperature")).alias("values"))
        .filter(size >= 2)
        .select(
            *station_hourly.columns,
            size.alias("neighbours"),
            median.alias("neighbour_median"),
            exceeds(F.abs(F.col("temperature_mean") - median), max_difference).alias(
                "suspect"
            ),
        )
    )


def _grid_weights(
    stations: DataFrame, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Compute inverse-square weights for the grid nodes within ``radius_km`` of each station."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    num_columns = 360 * nodes_per_degree
    max_row = 90 * nodes_per_degree - 1
    angular_radius = radius_km / EARTH_RADIUS_KM

    def first_node(centre: Column, radius_deg: Column | float) -> Column:
        return F.floor((centre - radius_deg) * nodes_per_degree)

    def last_node(centre: Column, radius_deg: Column | float) -> Column:
        return F.ceil((centre + radius_deg) * nodes_per_degree)

    lat_radius_deg = math.degrees(angular_radius)
    row_indices = F.sequence(
        first_node(latitude, lat_radius_deg), last_node(latitude, lat_radius_deg)
    )
    lon_radius_deg = F.degrees(
        F.asin(
            F.least(math.sin(angular_radius) / F.cos(F.radians(latitude)), F.lit(1.0))
        )
    )
    column_indices = F.when(
        F.abs(latitude) + lat_radius_deg < 90,
        F.sequence(
            first_node(longitude, lon_radius_deg), last_node(longitude, lon_radius_deg)
        ),
    ).otherwise(F.sequence(F.lit(1), F.lit(num_columns)))
    distance = distance_km(latitude, longitude, F.col("node_lat"), F.col("node_lon"))
    return (
        filter_located_stations(stations)
        .withColumn("row", F.explode(row_indices))
        .filter(F.abs("row") <= max_row)
        .withColumn("column", F.explode(column_indices))
        .withColumn("node_lat", F.col("row") / nodes_per_degree)
        .withColumn(
            "node_lon", wrap_cell(F.col("column"), num_columns) / nodes_per_degree
        )
        .filter(distance <= radius_km)
        .withColumn("weight", 1 / F.greatest(distance, F.lit(1.0)) ** 2)
        .select("station_id", "node_lat", "node_lon", "weight")
    )


def gridded_temperature(
    archive: DataFrame,
    stations: DataFrame,
    nodes_per_degree: int = 4,
    radius_km: float = 30.0,
) -> DataFrame:
    """Interpolate hourly station temperatures onto a grid using inverse distance weighting."""
    weight = F.col("weight")
    return (
        hourly_temperature(archive)
        .join(_grid_weights(stations, nodes_per_degree, radius_km), "station_id")
        .groupBy("node_lat", "node_lon", "hour_start")
        .agg(
            F.count("*").alias("stations"),
            (F.sum(weight * F.col("temperature")) / F.sum(weight)).alias("temperature"),
        )
    )
