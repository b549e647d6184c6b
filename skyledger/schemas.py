"""Explicit schemas for the input tables, the raw table and the marts. Schema inference is never used."""

Columns = dict[str, str]

MEASURE_TYPES: Columns = {
    "temperature_2m": "decimal(5,2)",
    "relative_humidity_2m": "decimal(5,2)",
    "apparent_temperature": "decimal(5,2)",
    "precipitation": "decimal(5,2)",
    "rain": "decimal(5,2)",
    "weather_code": "int",
    "surface_pressure": "decimal(7,2)",
    "wind_speed_10m": "decimal(5,2)",
    "wind_direction_10m": "int",
}
ATTRIBUTE_TYPES: Columns = {
    "country": "string",
    "latitude": "decimal(8,5)",
    "longitude": "decimal(8,5)",
    "timezone": "string",
}
FIELD_TYPES: Columns = {
    "city_name": "string",
    **ATTRIBUTE_TYPES,
    "observation_time": "timestamp_ntz",
    **MEASURE_TYPES,
}

MEASURES = tuple(MEASURE_TYPES)
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
FIELDS = tuple(FIELD_TYPES)

HOUR_KEY = ("city_name", "observation_time")
DAY_KEY = ("city_name", "observation_date")
PLACE_COLUMNS = ("city_name", *ATTRIBUTES)

CITIES_SCHEMA: Columns = {
    "city_id": "bigint",
    "name": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

SELECTIONS_SCHEMA: Columns = {"selection_id": "bigint", "city_names": "array<string>"}

REQUESTS_SCHEMA: Columns = {
    "response_id": "bigint",
    "load_id": "bigint",
    "city_id": "bigint",
    "attempt": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "elapsed_ms": "int",
}
RESPONSES_SCHEMA: Columns = {**REQUESTS_SCHEMA, "body": "string"}

RECORDS_SCHEMA: Columns = {
    "record_id": "bigint",
    "load_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "city_name": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
    "observation_time": "string",
    **dict.fromkeys(MEASURES, "double"),
}

RAW_SCHEMA: Columns = {
    "id": "bigint",
    **FIELD_TYPES,
    "ingested_at": "timestamp_ntz",
    "raw_payload": "string",
}

TEMPERATURE_HISTORY_SCHEMA: Columns = {
    name: RAW_SCHEMA[name]
    for name in (
        "id",
        "city_name",
        "timezone",
        "observation_time",
        "temperature_2m",
        "ingested_at",
    )
}

DIMENSION_SCHEMA: Columns = {
    "city_key": "string",
    "city_name": "string",
    **ATTRIBUTE_TYPES,
    "total_days_tracked": "bigint",
    "first_observation_at": "timestamp_ntz",
    "latest_observation_at": "timestamp_ntz",
}

HOURLY_METRICS: Columns = {
    "observation_time": "timestamp_ntz",
    "observation_date": "date",
    "observation_hour": "int",
    "temperature_celsius": "decimal(5,2)",
    "apparent_temperature_celsius": "decimal(5,2)",
    "temperature_fahrenheit": "decimal(9,2)",
    "temperature_category": "string",
    "humidity_percentage": "decimal(5,2)",
    "pressure_hpa": "decimal(7,2)",
    "precipitation_mm": "decimal(5,2)",
    "rain_mm": "decimal(5,2)",
    "is_precipitating": "boolean",
    "is_heavy_precipitation": "boolean",
    "wind_speed_kmh": "decimal(5,2)",
    "wind_direction_degrees": "int",
    "wind_category": "string",
    "weather_code": "int",
    "weather_condition_label": "string",
    "ingested_at": "timestamp_ntz",
}

FACTS_SCHEMA: Columns = {
    "fact_weather_key": "string",
    "city_key": "string",
    "city_name": "string",
    **HOURLY_METRICS,
}

DAILY_SCHEMA: Columns = {
    "daily_summary_key": "string",
    "city_key": "string",
    "city_name": "string",
    "observation_date": "date",
    "min_temperature_celsius": "decimal(5,2)",
    "max_temperature_celsius": "decimal(5,2)",
    "avg_temperature_celsius": "decimal(5,2)",
    "thermal_amplitude_celsius": "decimal(6,2)",
    "avg_apparent_temperature_celsius": "decimal(5,2)",
    "avg_humidity_percentage": "decimal(5,2)",
    "avg_pressure_hpa": "decimal(7,2)",
    "total_precipitation_mm": "decimal(18,2)",
    "precip_hours_count": "bigint",
    "max_wind_speed_kmh": "decimal(5,2)",
    "avg_wind_speed_kmh": "decimal(5,2)",
    "total_hourly_records": "bigint",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def cast_expressions(columns: Columns) -> list[str]:
    """Return SQL expressions that cast each column to its declared type."""
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]
