"""Test payload parsing, retries and validation. The malformed response bodies below are synthetic."""

import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from skyledger.ingest import drift, payloads, records
from skyledger.ingest.fetches import resolve_fetch_outcomes
from skyledger.ingest.queries import conform_records
from skyledger.schemas import (
    CITIES_SCHEMA,
    FIELDS,
    MEASURES,
    RAW_SCHEMA,
    RECORDS_SCHEMA,
    RESPONSES_SCHEMA,
)
from skyledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql, tuples
from tests.rows import (
    make_forecast_body,
    city,
    make_dataframe,
    make_observation,
    record,
    make_response,
)

TWO_HOURS = ["2025-01-01T00:00", "2025-01-01T01:00"]
VALID_BODY = make_forecast_body(TWO_HOURS)
BODY_WITH_LONE_SURROGATES = r'{"x": {"\ud800": 1, "\ud801": 2}, ' + VALID_BODY[1:]

BODIES_BY_STATUS = {
    "not_json": [
        None,
        "",
        "[{}]",
        '"{}"',
        "{} {}",
        "{}, {}",
        "{}]",
        "{}, 0] trailing",
        "{'hourly': 1}",
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": "line\nbreak"}',
        "/* note */ {}",
        VALID_BODY[:-1],
    ],
    "empty": [
        "{}",
        ' \n{"Hourly": 1}\t',
        '{"hourly": {}}',
        '{"timezone": 7, "hourly": {"time": [], "rain": 1}}',
    ],
    "bad_shape": [
        '{"hourly": null}',
        '{"hourly": []}',
        json.dumps({"hourly": json.dumps(json.loads(VALID_BODY)["hourly"])}),
        VALID_BODY[:-1] + ', "hourly": 1}',
        make_forecast_body(TWO_HOURS, time=None),
        make_forecast_body(TWO_HOURS, time="[]"),
        make_forecast_body(TWO_HOURS, rain=None),
        make_forecast_body(TWO_HOURS, rain="[1, 2]"),
        make_forecast_body(TWO_HOURS, rain={"0": 1, "1": 2}),
        make_forecast_body(TWO_HOURS, rain=["short"]),
        VALID_BODY.replace('"rain"', '"Rain"'),
    ],
    "bad_value": [
        make_forecast_body(["2025-01-01T00:00", None]),
        make_forecast_body([20250101]),
        make_forecast_body(TWO_HOURS, timezone=1),
        make_forecast_body(TWO_HOURS, timezone={}),
        *(
            make_forecast_body(TWO_HOURS, rain=values)
            for values in (
                [1, "2"],
                ["NaN", "1"],
                [True, False],
                [[1], [2]],
                [{}, None],
            )
        ),
    ],
    "ok": [
        VALID_BODY,
        json.dumps(json.loads(VALID_BODY), indent=4),
        '{"hourly": 1, ' + VALID_BODY[1:],
        BODY_WITH_LONE_SURROGATES,
        make_forecast_body(["whenever"], timezone=None),
        make_forecast_body(TWO_HOURS, rain=[None, None]),
        make_forecast_body(TWO_HOURS, rain=[1e300, 10**40, "surplus"]),
    ],
}


def parse(spark, *bodies):
    return payloads.parse_payloads(
        make_dataframe(
            spark, RESPONSES_SCHEMA, [make_response(body=body) for body in bodies]
        )
    )


def test_assigns_first_matching_status_to_each_body(spark):
    expected = {
        body: status for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    }
    assert dict(tuples(parse(spark, *expected).select("body", "status"))) == expected


def validate_body_in_python(body: str) -> tuple[str, dict | None]:
    try:
        document = json.loads(body, parse_constant=int, parse_int=float)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "not_json", None
    hourly = document.get("hourly", {})
    times = hourly.get("time", []) if isinstance(hourly, dict) else None
    if times == []:
        return "empty", None
    arrays = (
        [hourly.get(name) for name in MEASURES] if isinstance(times, list) else [None]
    )
    if not all(
        isinstance(values, list) and len(values) >= len(times) for values in arrays
    ):
        return "bad_shape", None
    truncated = {name: hourly[name][: len(times)] for name in MEASURES}
    is_well_typed = (
        isinstance(document.get("timezone"), str | None)
        and all(isinstance(time, str) for time in times)
        and all(
            isinstance(value, float | None)
            for values in truncated.values()
            for value in values
        )
    )
    return (
        ("ok", {"time": times, **truncated}) if is_well_typed else ("bad_value", None)
    )


def test_fuzzed_body_validation_matches_python_reference(spark):
    rng = random.Random(0)
    tokens = re.findall(r'"[^"]*"|\[[^]]*]|\S', VALID_BODY)
    values = [
        "null",
        "true",
        "[]",
        "{}",
        '""',
        '"1"',
        "[1]",
        "[1e999, -0.0]",
        '[1, 2, "x"]',
        '["a", "b"]',
        "[null, 7]",
    ]
    noise = [*'{}[],:"\\-+.e0 \t\f\0', "NaN", "//", '"time"', '"hourly"', '"rain"']

    def make_fuzzed_body() -> str:
        parts = list(tokens)
        parts[rng.randrange(len(parts))] = rng.choice(values + noise)
        text = "".join(parts) if rng.random() < 0.7 else VALID_BODY
        offset = rng.randint(0, len(text))
        return (
            text[:offset] + rng.choice(noise) + text[offset:]
            if text == VALID_BODY
            else text
        )

    parsed_rows = tuples(
        parse(spark, *{make_fuzzed_body() for _ in range(5000)}).select(
            "body", "status", "hourly"
        )
    )
    assert {status for _, status, _ in parsed_rows} == set(BODIES_BY_STATUS)
    for body, status, hourly in parsed_rows:
        truncated = hourly and {
            name: values[: len(hourly["time"])] for name, values in hourly.items()
        }
        assert (status, truncated) == validate_body_in_python(body), body


def test_ignores_unknown_fields_with_any_escapes_up_to_nesting_limit(spark):
    rng = random.Random(0)
    escapes = [
        r"\ud800",
        r"\uD801",
        r"\udc00",
        r"\uDFFF",
        r"\\",
        r"\"",
        r"\u00e9",
        "ud800",
    ]

    def make_string() -> str:
        return '"' + "".join(rng.choices(escapes, k=rng.randrange(4))) + '"'

    fields = [
        f"{make_string()}: {{{make_string()}: {make_string()}, {make_string()}: 2}}, {make_string()}: 3"
        for _ in range(2000)
    ]
    fields += [
        f'"deep": {opening * 900}1{closing * 900}'
        for opening, closing in ("[]", ('{"a":', "}"))
    ]
    fields.append('"long": "' + r"\ud83d\ude00\n" * 100_000 + r'\ud800"')
    parsed_df = parse(spark, *(f"{{{field}, {VALID_BODY[1:]}" for field in fields))
    assert tuples(parsed_df.groupBy("status", "hourly.time").count()) == [
        ("ok", TWO_HOURS, len(fields))
    ]
    too_deep_body = f'{{"deep": {"[" * 1500}{"]" * 1500}, {VALID_BODY[1:]}'
    assert tuples(parse(spark, too_deep_body).select("status")) == [("not_json",)]


def test_only_lone_surrogates_are_replaced(spark):
    body = VALID_BODY.replace(
        "Europe/Paris", r"\ud83d\ude00 \\ud800 \\\ud800 \ude00\ud83d"
    )
    assert tuples(parse(spark, body).select("timezone")) == [
        ("😀 \\ud800 \\\ufffd \ufffd\ufffd",)
    ]


def test_drift_reports_handle_lone_surrogates(spark):
    profile_df = drift.profile_json_fields(
        make_dataframe(
            spark, RESPONSES_SCHEMA, [make_response(body=BODY_WITH_LONE_SURROGATES)]
        )
    )
    assert tuples(profile_df.filter("NOT is_used").select("member", "json_type")) == [
        ("x", "object")
    ]
    assert drift.compute_audit_drift(
        make_dataframe(
            spark, RAW_SCHEMA, [make_observation(raw_payload=BODY_WITH_LONE_SURROGATES)]
        )
    ).collect()


def test_flatten_takes_location_from_registry_and_other_fields_from_body(spark):
    parsed_df = parse(
        spark,
        make_forecast_body(TWO_HOURS, rain=[0.123456789, None, "surplus"]),
        make_forecast_body(timezone=None).replace('"rain"', '"rain": [7], "rain"'),
        make_forecast_body()
        .replace('"timezone"', '"latitude": 0, "unfit": "x", "zone"')
        .replace('"rain"', '"rain": {}, "rain"'),
        "{}",
    )
    flattened_df = payloads.flatten_hourly(
        payloads.with_city(parsed_df, make_dataframe(spark, CITIES_SCHEMA, [city()]))
    )
    assert_same_rows(
        flattened_df.select(
            "response_id",
            "position",
            "latitude",
            "timezone",
            "observation_time",
            "rain",
        ),
        [
            (1, 0, 50.5, "Europe/Paris", "2025-01-01 00:00", 0.123456789),
            (1, 1, 50.5, "Europe/Paris", "2025-01-01 01:00", None),
            (2, 0, 50.5, None, "2025-01-01 00:00", 0.0),
            (3, 0, 50.5, "UTC", "2025-01-01 00:00", 0.0),
        ],
    )


def test_field_profile_counts_last_occurrence_of_duplicate_keys(spark):
    body = '{"": 1, "": true, "hourly": {"time": 1, "time": null, "a.b": 1e3}}'
    profile_df = drift.profile_json_fields(
        make_dataframe(
            spark,
            RESPONSES_SCHEMA,
            [make_response(body=body), make_response(body="{}")],
        )
    )
    assert_same_rows(
        profile_df.select("level", "member", "json_type", "share", "is_used"),
        [
            ("top", "", "boolean", 0.5, False),
            ("top", "hourly", "object", 0.5, True),
            ("hourly", "time", "null", 0.5, True),
            ("hourly", "a.b", "number", 0.5, False),
        ],
    )


def test_audit_drift_handles_numbers_of_any_magnitude(spark):
    raw_payloads = ['{"rain": 1e300}', '{"rain": 4e-3}', '{"rain": 9, "rain": 0}']
    drift_df = drift.compute_audit_drift(
        make_dataframe(
            spark,
            RAW_SCHEMA,
            [make_observation(rain=0, raw_payload=payload) for payload in raw_payloads],
        )
    )
    assert tuples(
        drift_df.filter("measure = 'rain'").select("audited_rows", "stale_rows")
    ) == [(3, 1)]


def test_fetch_stops_at_first_success_and_third_failure_aborts_load(spark):
    attempts = [
        make_response(attempt=1, http_status=None),
        make_response(attempt=2, body="<html>"),
        make_response(attempt=3),
        make_response(load_id=2, attempt=1),
        make_response(load_id=2, attempt=2),
        *(
            make_response(load_id=2, city_id=99, attempt=attempt, http_status=503)
            for attempt in (1, 2, 3)
        ),
        make_response(load_id=2, city_id=99, attempt=3),
        make_response(load_id=2, city_id=99, attempt=4),
    ]
    assert_same_rows(
        resolve_fetch_outcomes(make_dataframe(spark, RESPONSES_SCHEMA, attempts)).drop(
            "body"
        ),
        [
            (1, 1, "Paris", True, 3, 6, 3, False),
            (2, 1, "Paris", True, 1, 0, 4, True),
            (2, 99, None, False, 3, 6, None, True),
        ],
    )


def test_conform_rounds_from_shortest_repr_and_drops_decimal_overflows(spark):
    rng = random.Random(0)
    ties = [rng.randrange(-999_995, 999_995, 10) / 1000 for _ in range(300)] + [
        999.995,
        -999.995,
        1.005,
    ]
    values = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    rounded = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    conformed_df = records.conform(
        make_dataframe(spark, RECORDS_SCHEMA, [record(rain=value) for value in values])
    )
    expected = [
        (record_id, value)
        for record_id, value in enumerate(rounded, 1)
        if abs(value) < 1000
    ]
    assert_same_rows(conformed_df.select("record_id", "rain"), expected)


def test_conformed_records_are_typed_and_preserve_raw_payload(spark, any_dir):
    conformed = conform_records(spark, any_dir).toArrow()
    expected_sql = f"SELECT record_id, load_id, {', '.join(FIELDS)}, loaded_at FROM ({load_statement('revisions')})"
    assert_same_rows(
        tuples(conformed.drop_columns("raw_payload")),
        tuples(run_sql(any_dir, expected_sql)),
    )

    source_records = {
        row["record_id"]: row
        for row in run_sql(any_dir, "FROM forecast_records").to_pylist()
    }
    for record_id, raw_payload in tuples(
        conformed.select(["record_id", "raw_payload"])
    ):
        fields = {name: source_records[record_id][name] for name in FIELDS}
        nan_fields = [
            name
            for name, value in fields.items()
            if isinstance(value, float) and math.isnan(value)
        ]
        assert json.loads(raw_payload) == fields | dict.fromkeys(nan_fields)
