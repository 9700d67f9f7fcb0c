"""Check block-partitioned operators against plain Python, with and without skew handling."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.joins import asof_join, join_lookup
from skyledger.operators.medians import order_statistics
from skyledger.operators.sequences import (
    Ordering,
    collapse_runs,
    with_row_number,
    with_adjacent_rows,
)
from tests.networks import timestamp_at

SCHEMA = "station_id bigint, time timestamp_ntz, id bigint, value int"


def generate_events(seed, count=900):
    """Generate sorted, skewed rows, a third of which share the same station and timestamp."""
    rng = random.Random(seed)
    rows = []
    for index, row_id in enumerate(rng.sample(range(-400_000, 400_000), count)):
        seconds = rng.randrange(40) * 1800 + rng.choice([0, 0.5, 1, 59, 60, 61, 1799])
        station, time = (
            (1, timestamp_at(10800))
            if index % 3 == 0
            else (rng.randrange(4), timestamp_at(seconds))
        )
        rows.append(
            (station, time, row_id, rng.choice([0, 0, 0, 0, 0, 1]) if station else 7)
        )
    return sorted(rows)


def group_by_station(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture(params=[False, True], ids=["roomy", "crowded"])
def crowded(request, as_if_huge):
    if request.param:
        as_if_huge()
    return request.param


@pytest.fixture
def ordered(frame, crowded):
    df = frame(generate_events(1), SCHEMA).repartition(3)
    ordering = Ordering.by_arrival(df, "time", "id")
    assert len(ordering.blocks) == (3 if crowded else 1)
    return df, ordering


def test_with_adjacent_rows(ordered):
    expected = []
    for rows in group_by_station(generate_events(1)):
        ids = [row[2] for row in rows]
        expected += zip(ids, [None, *ids], [*ids[1:], None])
    actual_df = with_adjacent_rows(*ordered, "id").select(
        "id", "previous.id", "next.id"
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_collapse_runs(ordered):
    expected = []
    for (station, value), run in groupby(
        generate_events(1), key=lambda row: (row[0], row[3])
    ):
        ids = [row[2] for row in run]
        expected.append((station, value, ids[0], ids[-1], len(ids)))
    runs_df = collapse_runs(*ordered, "value")
    actual_df = runs_df.select("station_id", "value", "first.id", "last.id", "length")
    assert sorted(actual_df.collect()) == sorted(expected)


def test_with_row_number(ordered):
    expected = {
        row[2]: n
        for rows in group_by_station(generate_events(1))
        for n, row in enumerate(rows, start=1)
    }
    assert (
        dict(with_row_number(*ordered, "number").select("id", "number").collect())
        == expected
    )


@pytest.mark.parametrize("tolerance_s", [0, 60, 1800])
@pytest.mark.parametrize("nearest", [False, True])
def test_asof_join(frame, crowded, nearest, tolerance_s):
    left = [*generate_events(2), (None, timestamp_at(0), 10**6, 0)]
    right = [*generate_events(3, 300), (None, timestamp_at(0), 0, 0)]

    def find_match_id(station, time):
        min_lag_s = -tolerance_s if nearest else 0
        candidates = [
            (abs(time - right_time), right_time, -row_id)
            for right_station, right_time, row_id, _ in right[:-1]
            if right_station == station
            and min_lag_s <= (time - right_time).total_seconds() <= tolerance_s
        ]
        return -min(candidates)[2] if candidates else None

    joined_df = asof_join(
        frame(left, SCHEMA),
        frame(right, SCHEMA),
        ["station_id"],
        left_time=F.col("time"),
        right_time="time",
        tolerance_s=tolerance_s,
        prefer=F.col("id"),
        nearest=nearest,
    )
    expected = [
        (row_id, find_match_id(station, time)) for station, time, row_id, _ in left
    ]
    assert sorted(joined_df.select("id", "match.id").collect()) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(frame, how, as_if_huge):
    as_if_huge()
    facts_df = frame(generate_events(4), SCHEMA)
    lookup_df = frame(
        [(1, 10.0), (2, None), (9, 90.0)], "station_id bigint, height double"
    )
    salted_df = join_lookup(facts_df, lookup_df, ["station_id"], how)
    assert sorted(salted_df.collect()) == sorted(
        facts_df.join(lookup_df, "station_id", how).collect()
    )


def test_salting_spreads_hot_key_from_single_input_partition(
    frame, as_if_huge, static_plans
):
    as_if_huge()
    facts_df = frame(
        [row for row in generate_events(4) if row[0] == 1], SCHEMA
    ).coalesce(1)
    joined_df = join_lookup(
        facts_df, frame([(1,)], "station_id bigint"), ["station_id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_order_statistics(frame):
    rng = random.Random(5)

    def sample_value():
        return rng.choice([0.0, -1e300, 1 + rng.random() / 1e6, rng.gauss(0, 1)])

    groups = {
        size: [sample_value() for _ in range(size)] for size in (1, 2, 3, 4, 500, 501)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    actual_df = order_statistics(frame(rows, "key int, value double"), ["key"], "value")
    aggregates = (len, min, statistics.median_low, statistics.median_high, max)
    assert sorted(actual_df.collect()) == [
        (key, *(aggregate(values) for aggregate in aggregates))
        for key, values in groups.items()
    ]


def test_connected_components_handles_long_chains(frame):
    chain = [(node, node + 1) for node in range(1500)]
    star = [(-1, -node) for node in range(2, 500)]
    edges_df = frame(
        [*chain, *star, (7000, 7001), (7001, 7000), (9000, 9000)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        list(range(-499, 0)),
        list(range(1501)),
        [7000, 7001],
    ]
