"""A small synthetic dataset with many nulls, duplicates, invalid values and unusual names."""

import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from barolake.functions.times import DAY, HOUR
from barolake.schemas import FEEDS, POLLUTANTS
from tests.samples import make_arrow_table, at, epoch_to_date

# Locations that share coordinates, straddle the antimeridian or lie near the pole.
# Some are duplicated, conflicting or incomplete.
PLACES = [
    ("Port North", "XA", 10.0, 179.95),
    ("Port North", "XA", 10.0, 179.95),
    ("PORT NORTH", "XB", 11.0, 20.0),
    ("Port-South", "XA", 10.05, -179.9),
    ("St. Él + d'Or (Up)", "XB", 10.05, -179.9),
    ("Долина", "XB", 10.3, -179.9),
    ("a.json", "XC", 89.95, 0.0),
    ("_100% b:c", "XC", 89.95, 180.0),
    ("Found ", "XC", None, 3.0),
    ("Lost", "XC", None, None),
    ("Half", "XC", 4.0, None),
]
LOCATIONS = sorted(
    {name.lower().replace(" ", "_") for name, *_ in PLACES[:9]} | {"unlisted"}
)

# Covers the end of DST, a month boundary, and days where recorded API calls overlap saved history.
RECORD_DAYS = [at(-36), at(-35), at(-34), at(-1), at(0), at(1), at(3)]
RECORD_HOURS = [0, 1, 3, 10, 18, 23]
INGESTION_TIMES = [
    "2025-10-27T02:00:00",
    "2025-11-20T02:00:00.000001",
    "2025-12-04T02:00:00.5",
    "soon",
]
BOUNDS = [
    *(
        None,
        None,
        None,
        None,
        "",
        "0",
        "1764547200",
        "17645472000",
        "2025-12-03",
        " 2025-12-03",
    ),
    *(
        "2025-11-31",
        "2025-12-03 24:00:00",
        "2025-12-03T10:00:00",
        "2025-12-06 10:11:12",
    ),
    *("2025-03-09 02:30:00", "2025-12-03\n"),
]
EDGE_CASE_VALUES = [
    None,
    2.5,
    -2.5,
    " 17 ",
    "1e2",
    "",
    "n/a",
    "12,4",
    "NaN",
    True,
    3_000_000_000,
    "1e39",
]

# These payloads are intentionally malformed.
INVALID_PAYLOADS = [
    "",
    '[{"dt": 1',
    '{"dt": 1}',
    '[{"dt": "1"}]',
    '[{"dt": 1}, null]',
    "[] []",
    "[7]",
]


def write_edge_case_dataset(output_dir: Path) -> None:
    """Write each table of the edge-case dataset to ``output_dir`` as Parquet."""
    rng = Random(7)
    tables = {
        "weather_records": _generate_records(rng, "weather"),
        "pollution_records": _generate_records(rng, "air_pollution"),
        "raw_files": _generate_raw_files(rng),
        "history_pages": _generate_pages(rng),
        "lake_listing": _generate_file_listing(rng),
        "locations": [
            (name, name, country, lat, lon) for name, country, lat, lon in PLACES
        ],
        "geocode_responses": [
            (
                "Found ,XC",
                [{"name": None, "lat": 5.0, "lon": 6.0}, {"lat": 1.0, "lon": 1.0}],
            ),
            (
                "Half,XC",
                [
                    {"name": "Half", "lat": 4.0},
                    {"name": "Other", "lat": 1.0, "lon": 1.0},
                ],
            ),
            ("Lost,XC", []),
            ("lost,XC", [{"name": "Lost", "lat": 1.0, "lon": 1.0}]),
        ],
        "ingest_requests": _generate_requests(rng),
        "cost_lines": _generate_cost_lines(rng),
        "feed_endpoints": [
            (
                "weather",
                "https://w.example",
                [{"name": "a", "value": "b c"}, None, {"name": "d"}],
            ),
            ("air_pollution", "https://p.example", []),
        ],
        "resource_categories": [
            ("disk", "storage"),
            ("node", "cluster"),
            ("misc", "sundry"),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _generate_readings(rng: Random, feed: str) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def sample_reading(low: float, high: float, invalid_value: float) -> float | None:
        value = invalid_value if rng.random() < 0.1 else rng.uniform(low, high)
        return maybe_null(
            round(value) if isinstance(invalid_value, int) else round(value, 2)
        )

    if feed == "air_pollution":
        components = {name: sample_reading(0, 90, -9999.0) for name in POLLUTANTS}
        return {
            "main": maybe_null({"aqi": sample_reading(1, 5, 0)}),
            "components": maybe_null(components),
        }

    temperature_fields = ("temp", "feels_like", "temp_min", "temp_max")
    kelvin_readings = {
        name: sample_reading(280, 284, 0.0) for name in temperature_fields
    }
    names = ["Rain", " rain ", "Mist", "Éclair", "", None]
    conditions = [
        maybe_null(
            {
                "id": maybe_null(500),
                "main": rng.choice(names),
                "description": rng.choice(names),
            }
        )
        for _ in range(rng.randrange(4))
    ]
    air_readings = {
        "pressure": sample_reading(990, 1030, 0),
        "humidity": sample_reading(0, 100, 255),
    }
    speed = rng.choice([0.0, -1.0, 3.5, 7.25, None])
    degrees = rng.choice([0, 22, 23, 180, 337, 338, 360, 999, None])
    return {
        "main": maybe_null(kelvin_readings | air_readings),
        "wind": maybe_null(
            {"speed": speed, "deg": degrees, "gust": sample_reading(0, 20, -1.0)}
        ),
        "clouds": maybe_null({"all": sample_reading(0, 100, 101)}),
        "rain": maybe_null(
            {"1h": rng.choice([None, None, None, 0.0, 0.1, 0.5, 2.5, 7.5, 9.0, -1.0])}
        ),
        "weather": maybe_null(conditions),
    }


def _generate_records(rng: Random, feed: str) -> Iterator[dict]:
    readings_by_key = {}
    for location in [*LOCATIONS, *["port_north"] * 4]:
        for _ in range(40):
            is_burst = location == "port_north" and rng.random() < 0.5
            offset_seconds = (
                rng.randrange(2 * HOUR) if is_burst else HOUR * rng.choice(RECORD_HOURS)
            )
            dt = rng.choice(RECORD_DAYS) + offset_seconds
            path = f"raw/{feed}/{epoch_to_date(dt + rng.choice([0, HOUR]))}/{location}.json"
            readings_by_key[path, dt, rng.choice(INGESTION_TIMES)] = _generate_readings(
                rng, feed
            )
    for (path, dt, ingested_at), readings in readings_by_key.items():
        lineage = {
            "source": "s",
            "ingestion_id": rng.choice("aAb"),
            "ingested_at": ingested_at,
        }
        yield from [{"path": path, "dt": dt} | readings | lineage] * rng.choice(
            [1, 1, 1, 3]
        )


def _generate_station_report(rng: Random) -> dict:
    choices = {
        "fw.version": ["v1", 2, None],
        "mixed": [1, {"x": 2, "deep": {"list": [1, 2]}}, [3, {"x": 4}], {}, []],
        "events": [
            [],
            [None, {"name": "hail", "readings": [{"level": {"peak": 5.5}}, {}]}, [9]],
        ],
        "remark": ['{"looks": [1, "like JSON"]}', 'a "quote", a \\ and é', " ", False],
        "a": [{"b": {"c": {"d": {"e": {"f": {"g": {"h": [{"i": 1}]}}}}}}}],
    }
    return {
        key: rng.choice(values) for key, values in choices.items() if rng.random() < 0.8
    }


def _generate_raw_record(rng: Random, feed: str, dt: int) -> dict:
    if feed == "station_reports":
        return {"dt": dt} | _generate_station_report(rng)
    record = {"dt": dt} | _generate_readings(rng, feed) | {"source": "s"}
    for group in ("main", "components", "rain"):
        for key in record.get(group) or {}:
            if rng.random() < 0.4:
                record[group][key] = rng.choice(EDGE_CASE_VALUES)
    schema_drift = [
        {"snow": {"1h": 0.25}},
        {"estimated": True},
        {"wind": "calm"},
        {"weather": [1, {}]},
    ]
    return record | rng.choice([{}, {}, *schema_drift])


def _generate_raw_files(rng: Random) -> Iterator[tuple]:
    for feed in (*FEEDS, "station_reports"):
        contents = {
            "2025-12-01/port_north.json": "[]",
            "2025-12-04/left.json.tmp": '[{"dt": 1}]',
        }
        contents |= {
            f"2025-12-03/bad{n}.json": text for n, text in enumerate(INVALID_PAYLOADS)
        }
        for location in LOCATIONS:
            records = [
                _generate_raw_record(rng, feed, at(3, rng.randrange(30)))
                for _ in range(6)
            ]
            folder = rng.choice(["2025-12-03", "2025-12-04", "no day=1"])
            contents[f"{folder}/{location}.json"] = json.dumps(
                records + records[:1], indent=1
            )
        for name, content in contents.items():
            yield f"raw/{feed}/{name}", datetime(
                2025, 12, rng.choice([4, 5, 6])
            ), content
    for path in (
        "raw/weather/top.json",
        "raw/weather/a/b/deep.json",
        "RAW/weather/a/b.json",
    ):
        yield path, datetime(2025, 12, 4), '[{"dt": 1}]'


def _generate_pages(rng: Random) -> Iterator[tuple]:
    calls = []
    points = sorted({place[2:] for place in PLACES if None not in place} | {(5.0, 6.0)})
    for feed in FEEDS:
        for point in points:
            cursor = at(1)
            while cursor < at(9):
                hours = [rng.randrange(-5, 60) for _ in range(rng.randrange(9))]
                timestamps = [cursor + HOUR * hour for hour in hours]
                records = [
                    {"dt": dt} | _generate_readings(rng, feed)
                    for dt in timestamps + timestamps[:1]
                ]
                success = (200, json.dumps({"list": records}))
                failures = [
                    (None, None),
                    (502, "<html>"),
                    (200, "{}"),
                    (200, None),
                    (None, success[1]),
                ]
                failures.append((200, f'{{"list": {rng.choice(INVALID_PAYLOADS)}}}'))
                responses = [success, rng.choice(failures)]
                for response in rng.choices(responses, [3, 1], k=rng.randint(1, 2)):
                    calls.append(
                        (feed, *point, cursor, datetime(2025, 12, 8), *response)
                    )
                cursor = max([cursor, *timestamps]) + 1
    return ((page_id, *call) for page_id, call in enumerate(calls))


def _generate_file_listing(rng: Random) -> Iterator[tuple]:
    listed_at = datetime(2025, 12, 4)
    for destination, last_days in {
        "cloud": (3, 2),
        "local": (1, 2),
        "tape": (0, 0),
    }.items():
        for feed, last_day in zip(FEEDS, last_days, strict=True):
            for name in ("", "/_temporary", "/2025-13-01", "/2025-12-9"):
                yield destination, f"raw/{feed}{name}", True, None, listed_at
            yield destination, f"raw/{feed}/2025-12-25", False, 9, listed_at
            for dt in (at(-42), at(-41), *range(at(-2), at(last_day) + 1, DAY)):
                yield destination, f"raw/{feed}/{epoch_to_date(dt)}", True, None, listed_at
                for location in rng.sample(LOCATIONS, 5):
                    name = location + rng.choice([".json"] * 5 + [".json.tmp"])
                    size = rng.choice([None, 0, 10, 10, 10, 11])
                    yield destination, f"raw/{feed}/{epoch_to_date(dt)}/{name}", False, size, listed_at


def _generate_requests(rng: Random) -> Iterator[tuple]:
    endpoints = [
        None,
        None,
        [],
        ["weather"] * 2,
        list(FEEDS),
        ["Weather"],
        ["weather", None],
    ]
    destinations = [
        None,
        [],
        ["new"],
        [None],
        ["cloud", "new"],
        *[["cloud", "local"]] * 6,
    ]
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 3),
        datetime(2025, 12, 8, 1, 2, 3, 40),
    ]
    for request_id in range(300):
        options = (
            timestamps,
            [None, "", "run"],
            BOUNDS,
            BOUNDS,
            endpoints,
            destinations,
        )
        yield request_id, *map(rng.choice, options)


def _generate_cost_lines(rng: Random) -> Iterator[tuple]:
    boundaries = [date(2025, 10, 1), date(2025, 12, 15), date(2026, 1, 10)]
    days = [
        None,
        *boundaries,
        *(boundary - timedelta(days=1) for boundary in boundaries),
    ]
    types = [
        None,
        "",
        "disk",
        "disk",
        "node",
        "node",
        "misc",
        "disk ",
        "Disk",
        'a,"b"\\',
    ]
    costs = [None, 0.0, 0.0000005, 0.0049995, -1.005, 12345678.123456, 0.1]
    tags = [None, "", 'a,"b"\nc', "line\r\nbreak", "lone\rreturn", "back\\", " #"]
    for _ in range(200):
        yield tuple(map(rng.choice, (days, types, costs, tags, tags)))
    yield (None,) * 5
