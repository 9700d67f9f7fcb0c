"""Synthetic station network covering boundary conditions. All rows, even corrupt ones, are fake.

Time steps equal or just exceed the jobs' thresholds, rows tie, ids are not in time order,
stations lie on a pole and the antimeridian, and the date range spans a daylight saving change.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sensors import DEFAULT_DICTIONARY, READING_COLUMNS

START = datetime(2025, 3, 8, 21)
END = datetime(2025, 3, 11, 3)
NAN, INF = math.nan, math.inf

PNG = bytes.fromhex("89504E470D0A1A0A") + b"pixels" + bytes.fromhex("49454E44AE426082")
JPEG = b"\xff\xd8\xff pixels \xff\xd9"

_SCHEMAS = {
    "station_messages": schemas.MESSAGES_SCHEMA,
    "observation_archive": schemas.ARCHIVE_SCHEMA,
    "logger_responses": schemas.RESPONSES_SCHEMA,
    "chart_pages": schemas.PAGES_SCHEMA,
    "image_replies": schemas.REPLIES_SCHEMA,
    "stored_images": schemas.STORED_IMAGES_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "sensor_fields": schemas.SENSOR_FIELDS_SCHEMA,
    "target_columns": schemas.CATALOG_SCHEMA,
}

_STATIONS = [
    (-3, "Dateline east", 1, 10.0, 180.0, 5.0, 720, 600),
    (1, "Dateline west", 1, 10.1, -179.9, None, -720, 7),
    (2, None, 1, 10.0, 179.8, 0.0, None, None),
    (3, "Pole", 2, 90.0, 0.0, 0.0, 0, 0),
    (4, " Near pole ", 2, 89.8, -135.0, 0.0, 345, -5),
    (5, "Nowhere", None, NAN, 3.0, 0.0, -30, 2**31 - 1),
    (6, "Off the globe", 3, 91.0, 0.0, 0.0, 60, 1200),
    *(
        (station, "Shared mast", 3, -0.1, -0.1, 0.0, 0, 3600)
        for station in range(7, 16)
    ),
]
_UNREGISTERED_STATION_ID = 99
_SENDER_STATION_IDS = [-3, 1, 2, 3, 4, 5, 6, 7, 8, 9, _UNREGISTERED_STATION_ID]

_SHORT_STEPS_S = [0, 0, 1e-6, 1, 10, 21, 30, 59, 60, 61, 600, 600]
_LONG_STEPS_S = [1800, 1801, 3600, 3601, 7200, 7200.5, 10800, 12600, 21600, 21601]

_EDGE_CASE_READINGS = [None, None, NAN, INF, -INF, -7999.0]
_READINGS = {
    "batt_v": [11.4, 11.5, 12.6],
    "temperature": [-0.0, 0.0, 10.1, 15.1, 15.2, 5.1, 70.0],
    "humidity": [100.0] * 9 + [100.5],
    "vp": [0.0, -1.0, 6.112, 12.3, 80.0, 80.5],
    "wind_speed": [-1.0, 0.0, 0.5, 2.0, 2.0, 5.0, 10.0],
    "wind_direction": [-1.0, 0.0, 10.0, 11.25, 180.0, 348.75, 350.0, 360.0, 361.0],
    "precipitation": [0.0] * 6 + [-1.0, 0.1, 0.7, 1.2],
    "strikes": [0.0, 0.0, 1.0, 3.0],
    "solar_flux_density_wm2": [-1.0, 0.0, 20.0, 300.0, 800.0],
    "tiltns": [-2.5, -2.0, -0.0, 0.0, 2.0, 2.001],
}
_EDGE_CASE_TOKENS = [
    *["", "=", "=5", "a=b=c", "RH", "RH=", "RH=12d", "RH=0x1p3", "RH=1__0", "RH=\x1c1"],
    *[
        "RH= 1_0.5\u2003",
        "RH=-nan",
        "RH=1e999",
        "RH=.5",
        "RH=+5.",
        "rh=1",
        " RH=1",
        "\ufeffRH=1",
    ],
    *[
        "Note=RH",
        "Note=a b",
        'Note="\\',
        "vp=3",
        "Air-T_C=1",
        "AirT_C=-7999",
        "Tempé=3",
    ],
]


def to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a network's tables to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def _generate_timestamps(rng: random.Random) -> list[datetime]:
    timestamps = [START]
    while timestamps[-1] < END:
        step = rng.choice(_SHORT_STEPS_S if rng.random() < 0.88 else _LONG_STEPS_S)
        timestamps.append(
            timestamps[-1].replace(microsecond=0) + timedelta(seconds=step)
        )
    around_midnight = [
        timestamp_at(hours * 3600 + s)
        for hours in (3, 27, 51)
        for s in (-900, -30, 0, 20)
    ]
    return timestamps + rng.sample(around_midnight, 7)


def _generate_reading(rng: random.Random, column: str) -> float | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_READINGS)
    if column in _READINGS:
        return rng.choice(_READINGS[column])
    return round(rng.paretovariate(2), 1)


def _assign_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-200_000, 200_000), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, body = [], b""
    for station in _SENDER_STATION_IDS:
        for time in _generate_timestamps(rng):
            if rng.random() < 0.8:
                readings = {
                    key: _generate_reading(rng, column)
                    for key, column in DEFAULT_DICTIONARY.items()
                }
                tokens = [
                    f"{key}={value}"
                    for key, value in readings.items()
                    if value is not None
                ]
                tokens += rng.sample(_EDGE_CASE_TOKENS, rng.choice([0, 0, 1, 2]))
                text = ",".join(rng.sample(tokens, rng.choice([1, 15, len(tokens)])))
                edge_case_bodies = [f"\x1f {text}\r\n".encode(), b"", b"\xff"]
                body = rng.choice([text.encode()] * 9 + edge_case_bodies)
            rows.append((station, time, body))
    return _assign_ids(rng, rows)


def _generate_response_body(
    rng: random.Random, logger_time: datetime, record_no: int, field_names: list
) -> str | None:
    def make_record(time: datetime) -> dict:
        iso_time = time.replace(microsecond=0).isoformat()
        edge_case_times = [
            f"{iso_time}.25",
            f"{iso_time}Z",
            "2025-02-30T00:00:00",
            "2025-03-09T24:00:00",
            "",
        ]
        values = [
            1,
            2.5,
            -7999,
            1e-9,
            "NAN",
            "-INF",
            " 1_0 ",
            "12d",
            None,
            True,
            [1],
            {"a": 1},
        ]
        return {
            "time": rng.choice([iso_time] * 20 + edge_case_times),
            "no": rng.choice([record_no] * 30 + [str(record_no), 1.0, None, 2**63]),
            "vals": rng.choices(
                values, k=rng.choice([len(field_names)] * 4 + [0, 1, 9])
            ),
        }

    head = {"fields": [{"name": name} for name in field_names]}
    extra_records = rng.choice(
        [[]] * 4
        + [[7, make_record(logger_time + timedelta(days=1)), make_record(logger_time)]]
    )
    body = json.dumps(
        {"head": head, "data": [make_record(logger_time), *extra_records]}
    )
    invalid_bodies = [
        None,
        "",
        body[:-9],
        body + "}",
        "[]",
        '{"data":[]}',
        json.dumps({"head": head}),
    ]
    return rng.choice([body] * 40 + invalid_bodies)


def _generate_responses(rng: random.Random) -> list[tuple]:
    layouts = [
        ["AirT_C", "RH", "VP_mbar"],
        ["AirT_C", "é", "AirT_C"],
        ["a,b"],
        ["a", "b"],
        [],
    ]
    utc_offsets = {row[0]: row[6] for row in _STATIONS}
    rows = []
    for station in (-3, 1, 2, 3, 7, _UNREGISTERED_STATION_ID):
        record_no, field_names = 2**40, layouts[0]
        for time in _generate_timestamps(rng):
            record_no += rng.choice([1, 1, 1, 0, 0, 5, -100])
            field_names = rng.choice([field_names] * 9 + [layouts[0]] * 3 + layouts)
            clock_offset = timedelta(
                minutes=utc_offsets.get(station) or 0, seconds=rng.choice([0, 30])
            )
            body = _generate_response_body(
                rng, time + clock_offset, record_no, field_names
            )
            rows.append((station, time, rng.choice([200, 200, 500, None]), body))
    rows = _assign_ids(rng, rows)
    return rows + rng.sample(rows, 60)


def _generate_harvest(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    url_by_src = {
        "IDY1.png": "https://wx.example/a/IDY1.png",
        "../b/IDY1.png": "https://wx.example/b/IDY1.png",
        "/IDY2.PNG": "https://wx.example/IDY2.PNG",
        "idy3.png": "https://wx.example/a/idy3.png",
        "latest.jpg": "https://wx.example/a/latest.jpg",
        "//cdn.example/latest.jpg": "https://cdn.example/latest.jpg",
        "./x&amp;y.JPG": "https://wx.example/a/x&y.JPG",
        "http://[cdn/broken.jpg": "http://[cdn/broken.jpg",
    }
    contents = [PNG] * 6 + [JPEG, PNG[:-1], JPEG[:3], b"", None, b"<html>"]
    pages, replies = [], []
    for run_id in rng.sample(range(200_000), 70):
        site = rng.choice([1, 2, 4])
        time = timestamp_at(rng.randrange(-4, 20) * 10800)
        for rank in rng.choice([(0, 1)] * 8 + [(0,), (1, 2), (0, 0, 1, 2)]):
            img_tags = "".join(
                f"<img src='{src}'>" for src in rng.choices(list(url_by_src), k=7)
            )
            html = rng.choice([img_tags] * 4 + ["", None])
            status = rng.choice([200] * 9 + [503, None])
            page = (
                run_id,
                rank,
                site,
                time,
                "https://wx.example/a/p.html?v=/1",
                status,
                html,
            )
            pages.append(pages[-1] if pages and pages[-1][:2] == page[:2] else page)
        for url in rng.choices(list(url_by_src.values()), k=14):
            status = rng.choice([200] * 6 + [404, None])
            replies.append((run_id, time, url, status, rng.choice(contents)))
    return pages + rng.sample(pages, 15), _assign_ids(rng, replies)


def generate_edge_case_network(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    responses = _generate_responses(rng)
    station_times = [
        (station, time)
        for station in _SENDER_STATION_IDS
        for time in _generate_timestamps(rng)
    ]
    archive = [
        (*station_time, *(_generate_reading(rng, c) for c in READING_COLUMNS))
        for station_time in station_times
    ]
    # Add rows with all-null readings at timestamps where a logger response may have values.
    archive += [(station, time) for _, station, time, *_ in rng.sample(responses, 150)]
    limits = [
        (0.0, 100.0),
        (None, 2.0),
        (1.1, NAN),
        (NAN, None),
        (-INF, INF),
        (5.0, 2.0),
    ]
    target_columns = [
        name for name in READING_COLUMNS if name not in ("precipec", "dist")
    ]
    target_columns += ["timestamp_utc", "vp", "Dist", "a.b c"]
    pages, replies = _generate_harvest(rng)
    return {
        "stations": _STATIONS,
        "sensor_fields": [
            (*entry, None, *rng.choice(limits)) for entry in DEFAULT_DICTIONARY.items()
        ],
        "target_columns": [
            *(("weather_10sec", name) for name in target_columns),
            ("Weather_10sec", "precipec"),
        ],
        "observation_archive": _assign_ids(rng, archive),
        "station_messages": _generate_messages(rng),
        "logger_responses": responses,
        "chart_pages": pages,
        "image_replies": replies,
        "stored_images": [
            (name, START, b"old") for name in ("latest.jpg", "LATEST.jpg", "../x")
        ],
    }
