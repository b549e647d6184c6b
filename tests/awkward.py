"""Synthetic edge-case tables with frequent ties, nulls, duplicates, boundary values and malformed text."""

import math
import random
from datetime import datetime, timedelta

from tests.rows import make_forecast_body, city

NAN, INFINITY = math.nan, math.inf

# (name, country, latitude, longitude, time zone). Covers near-duplicates, distinct cities with the same name,
# both sides of the antimeridian, and a pole.
_PLACES = [
    ("Avel", "Nordia", 50.5, 4.25, "Europe/Paris"),
    (" Avel ", "Nordia ", 50.5, 4.25, "Europe/Paris"),
    ("AVEL", "Nordia", 50.505, 4.25, "Europe/Paris"),
    ("Avel\u00a0", "Nordia", 50.51, 4.255, "europe/paris"),
    ("Évry\tBas", "Nordia", 51.0, 5.0, "+01:00"),
    ("E\u0301vry  bas", "Nordia", 50.9, 3.9, "UTC"),
    ("Borne", "Nordia", 49.9, 4.9, "Nowhere/Land"),
    ("Borne", "Sudia", -33.5, 149.3, "Australia/Sydney"),
    ("", "", -0.5, -0.5, "UTC"),
    ("Cap 東", "Sudia", -17.0, 179.999, "Australia/Lord_Howe"),
    ("Cap Ouest", "Sudia", -17.0, -179.999, "Pacific/Auckland"),
    ("Ligne", "Sudia", -16.2, 180.0, "Asia/Kathmandu"),
    ("Pôle", "Nordia", 89.6, 10.0, "America/New_York"),
]
_FIRST_HOUR = datetime(2025, 3, 21)
_POLL = datetime(2025, 3, 29, 23, 40)


def _generate_measures(rng: random.Random, celsius: float) -> dict:
    def sample_value(typical, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else typical

    return {
        "temperature_2m": sample_value(
            round(celsius, 2), None, 60, -60, 60.01, -99.9, 45, -35, 0, 10, 20.01, 30
        ),
        "relative_humidity_2m": sample_value(rng.randint(30, 100), None, -1, 100.01),
        "apparent_temperature": sample_value(
            round(celsius - rng.random() * 3, 2), None
        ),
        "precipitation": sample_value(
            rng.choice([0, 0, 0, 0.01, 1.2, 5, 5.01, 9]), None, -0.5
        ),
        "rain": sample_value(0, None, -0.01, 7),
        "weather_code": sample_value(
            rng.choice([0, 2, 45, 53, 61, 75, 80, 99]), None, 4, 100, -1
        ),
        "surface_pressure": sample_value(
            round(rng.uniform(990, 1020), 1), None, 99999.99
        ),
        "wind_speed_10m": sample_value(
            rng.choice([0, 9.99, 10, 25, 25.01, 45, 45.01]), None, -2
        ),
        "wind_direction_10m": sample_value(
            rng.choice([0, 22, 23, 180, 337, 338, 360]), None, 361, -1, 2**31 - 1
        ),
    }


def _place_fields(place: tuple) -> dict:
    return dict(
        zip(
            ("city_name", "country", "latitude", "longitude", "timezone"),
            place,
            strict=True,
        )
    )


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for index, place in enumerate(_PLACES):
        baseline = (-3, 12, 29)[index % 3]
        hour = rng.randint(0, 40)
        celsius = 0.0
        while hour < 17 * 24:
            if hour % 72 > 8:
                celsius = baseline + 4 * math.sin(hour / 3.82) + rng.gauss(0, 1)
            offset = rng.choice([1800, 0.5, 0.000001]) if rng.random() < 0.02 else 0
            for _ in range(rng.choice([1, 1, 1, 3])):
                time = _FIRST_HOUR + timedelta(hours=hour, seconds=offset)
                ingested_at = rng.choice(
                    [None, _POLL, _POLL, _POLL - timedelta(hours=6 * index)]
                )
                row = {
                    **_place_fields(place),
                    "observation_time": time,
                    "ingested_at": ingested_at,
                }
                rows.append({**row, **_generate_measures(rng, celsius)})
            hour += rng.choice([2, 7, 8, 9, 30]) if rng.random() < 0.02 else 1

    raw_payloads = [
        '{"rain": 0.005, "temperature_2m": "12", "weather_code": 2.0}',
        "{}",
        "[1]",
        '{"rain": 1} x',
        "",
    ]
    overrides = [{"city_name": None}, {"observation_time": None}, {"latitude": 128.5}]
    overrides += [{"raw_payload": text} for text in raw_payloads]
    for row, override in zip(
        rng.sample(rows, 3 * len(overrides)), 3 * overrides, strict=True
    ):
        row.update(override)
    row_without_measures = {
        **_place_fields(("Muet", "Videland", 1, 1, "UTC")),
        "ingested_at": _POLL - timedelta(hours=6),
    }
    rows += [
        {
            **row_without_measures,
            "observation_time": datetime(1969, 12, 31, 20) + timedelta(hours=3 * n),
        }
        for n in range(4)
    ]
    rows += [
        {**rows[0], "observation_time": datetime(2024, 12, 31, 23) + timedelta(hours=n)}
        for n in range(2)
    ]
    rng.shuffle(rows)
    return rows


def _generate_records(rng: random.Random) -> list[dict]:
    valid_overrides = [
        {"temperature_2m": 1.005, "wind_direction_10m": 180.5, "weather_code": -0.5},
        {"temperature_2m": NAN, "weather_code": NAN, "precipitation": 5.004},
        {
            "temperature_2m": 999.994,
            "precipitation": 5.005,
            "wind_direction_10m": -2147483648.4,
        },
        {"country": "Autre", "latitude": 1.234565},
        {"city_name": "\U0001f327" * 100},
    ]
    invalid_overrides = [
        {"temperature_2m": 999.995, "rain": -INFINITY, "weather_code": 2147483647.5},
        {"city_name": None, "country": "x" * 101, "timezone": "z" * 51},
        {"latitude": NAN, "longitude": 1000.0, "timezone": None},
        *(
            {"observation_time": text}
            for text in (None, "", "2025-02-30 00:00", "2025-03-30 24:00", "2025-03-30")
        ),
        {"observation_time": "2025-03-30 02:00\n"},
    ]
    hours = [
        "2025-03-22 05:00",
        "2025-03-30T02:00",
        "2025-03-30 02:00:00",
        "2025-03-31 00:00",
        "2025-04-20 12:30:15",
    ]
    rows = []
    for load_id in range(60):
        loaded_at = _POLL + timedelta(
            minutes=rng.choice([0, 0, 0.5, 1, 20, 380, 1460, 1470])
        )
        for place in rng.sample(_PLACES[:8], 3):
            for hour in rng.choices(hours, k=4):
                measures = _generate_measures(
                    random.Random(rng.randint(0, 3)), rng.choice([5, 5, 5, 7.5])
                )
                row = {
                    "load_id": load_id,
                    "loaded_at": loaded_at,
                    **_place_fields(place),
                    "observation_time": hour,
                }
                rows.append(
                    {
                        **row,
                        **measures,
                        **(rng.choice(valid_overrides) if rng.random() < 0.1 else {}),
                    }
                )
        if load_id < len(invalid_overrides):
            rows[-1].update(invalid_overrides[load_id])
    return _with_ids_and_duplicates(rng, rows, "record_id")


def _generate_responses(rng: random.Random) -> list[dict]:
    hours = [
        "2025-03-30T02:00",
        "2025-04-21T00:00",
        "2025-04-21T01:00",
        "2025-04-21T00:00",
    ]
    edge_case_bodies = [
        None,
        "<html>Busy</html>",
        make_forecast_body(hours)[:-5],
        make_forecast_body(hours) + "}",
        "{}",
        '{"hourly": null, "extra": [true]}',
        make_forecast_body([]),
        make_forecast_body(hours, timezone=None),
        make_forecast_body(hours, rain=[1]),
        make_forecast_body(hours, rain=[1, "2", 3, 4]),
        make_forecast_body(hours, rain=[1, None, 3e0, 4.005, "surplus"]),
        make_forecast_body(hours, rain=[1, 2, 3, 1e6]),
        make_forecast_body(["2025-02-30T00:00"]),
        make_forecast_body(hours).replace('"timezone"', '"Timezone"'),
    ]
    rows = []
    for load_id in range(70):
        fetched_at = _POLL + timedelta(minutes=5 * rng.randint(0, 36))
        for city_id in rng.sample(
            [1, 1, 1, 2, 7, 8, 8, 99 if load_id % 10 == 9 else 3], rng.randint(1, 2)
        ):
            for attempt in rng.choice(
                [[1], [1, 2], [1, 2, 3], [1, 1, 2], [2, 3], [4, 1]]
            ):
                fetched_at += timedelta(
                    minutes=rng.choice([0, 5, 5, 10]),
                    microseconds=rng.choice([0, 0, 0, 1]),
                )
                valid_body = make_forecast_body(
                    hours,
                    rng.choice(["UTC", "Asia/Tokyo"]),
                    rain=[load_id, attempt, 0, city_id],
                )
                status = rng.choice([200, 200, 200, 399, 400, 503, None])
                request_fields = {
                    "load_id": load_id,
                    "city_id": city_id,
                    "attempt": attempt,
                    "fetched_at": fetched_at,
                }
                rows.append(
                    {
                        **request_fields,
                        "http_status": status,
                        "elapsed_ms": rng.choice([None, 80, 95]),
                        "body": valid_body,
                    }
                )
    for row, body in zip(
        rng.sample(rows, 2 * len(edge_case_bodies)), 2 * edge_case_bodies, strict=True
    ):
        row.update(http_status=200, body=body)
    return _with_ids_and_duplicates(rng, rows, "response_id")


def _with_ids_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Assign IDs in random order, duplicate 10% of the rows and shuffle the result."""
    rows_with_ids = [
        {**row, id_column: row_id}
        for row_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    rows_with_duplicates = rows_with_ids + rng.sample(
        rows_with_ids, len(rows_with_ids) // 10
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the five input tables, keyed by table name."""
    rng = random.Random(seed)
    registered_cities = [
        city(name=place[0], **_place_fields(place))
        for place in _PLACES
        if place[0] != "Ligne"
    ]
    edge_case_cities = [
        city(name=None, country=None, latitude=90.0, longitude=-120.0),
        city(name="Jamais", latitude=90.0, longitude=33.0),
        city(name="Perdu", latitude=None),
        city(name="Flou", longitude=NAN),
        city(name="Borne ", latitude=90.5),
    ]
    selections = [
        None,
        [],
        ["Avel", None, "Avel", "avel", ""],
        [" Avel ", "Muet", "Inconnue"],
        [None],
        None,
    ]
    return {
        "weather_observations": _generate_observations(rng),
        "forecast_records": _generate_records(rng),
        "forecast_responses": _generate_responses(rng),
        "city_registry": registered_cities + edge_case_cities,
        "city_selections": [{"city_names": names} for names in selections],
    }
