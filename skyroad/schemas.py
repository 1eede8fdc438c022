"""Declared schemas of payloads, landing files, staging tables and fact tables.

Every read in this library uses one of these, so a changed upstream file fails
loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 6)
LATITUDE = T.DecimalType(10, 8)
LONGITUDE = T.DecimalType(11, 8)
S, L, I, B, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.DateType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A struct type from (name, type) pairs, all nullable."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Stored API responses: one JSON body per fetch plus what the fetcher knew.
WEATHER_ENVELOPE = struct(("fetch_id", L), ("city", S), ("fetched_at", TS), ("payload", S))
TRAFFIC_ENVELOPE = struct(("fetch_id", L), ("city", S), ("point", S), ("fetched_at", TS), ("payload", S))

UNPARSED_FIELD = "_unparsed"

# The parts of the weather service's JSON body the jobs read. The last field
# receives bodies that do not parse as a JSON object.
WEATHER_PAYLOAD = struct(
    ("name", S), ("id", L), ("dt", L), ("visibility", I),
    ("coord", struct(("lon", MEASURE), ("lat", MEASURE))),
    ("main", struct(("temp", MEASURE), ("feels_like", MEASURE), ("temp_min", MEASURE), ("temp_max", MEASURE),
                    ("pressure", I), ("humidity", I), ("sea_level", I), ("grnd_level", I))),
    ("weather", T.ArrayType(struct(("id", I), ("main", S), ("description", S), ("icon", S)))),
    ("wind", struct(("speed", MEASURE), ("deg", I), ("gust", MEASURE))),
    ("clouds", struct(("all", I))),
    ("sys", struct(("country", S), ("sunrise", L), ("sunset", L))),
    (UNPARSED_FIELD, S),
)

# The traffic flow service's body.
TRAFFIC_PAYLOAD = struct(
    ("flowSegmentData", struct(
        ("frc", S), ("currentSpeed", MEASURE), ("freeFlowSpeed", MEASURE), ("currentTravelTime", MEASURE),
        ("freeFlowTravelTime", MEASURE), ("confidence", MEASURE), ("roadClosure", B),
        ("coordinates", struct(("coordinate", T.ArrayType(struct(("latitude", LATITUDE), ("longitude", LONGITUDE)))))),
    )),
    (UNPARSED_FIELD, S),
)

# Weather staging table, in landing-file column order.
RAW_WEATHER = struct(
    ("city_name", S), ("city_id", L), ("lon", MEASURE), ("lat", MEASURE),
    ("temperature", MEASURE), ("feels_like", MEASURE), ("temp_min", MEASURE), ("temp_max", MEASURE),
    ("pressure", I), ("humidity", I), ("sea_level", I), ("grnd_level", I),
    ("weather_id", I), ("weather_main", S), ("weather_description", S), ("weather_icon", S),
    ("wind_speed", MEASURE), ("wind_deg", I), ("wind_gust", MEASURE), ("clouds_all", I), ("visibility", I),
    ("country", S), ("sunrise_utc", TS), ("sunset_utc", TS),
    ("data_received_timestamp_utc", TS), ("extraction_timestamp_utc", TS),
)
RAW_WEATHER_COLUMNS = [f.name for f in RAW_WEATHER.fields]

# Longest text each string column of the weather staging table may hold.
WEATHER_STRING_LIMITS = {
    "city_name": 255,
    "weather_main": 255,
    "weather_description": 255,
    "weather_icon": 10,
    "country": 5,
}

RAW_TRAFFIC = struct(
    ("id", S), ("city", S), ("frc", S), ("currentspeed", MEASURE), ("freeflowspeed", MEASURE),
    ("currenttraveltime", MEASURE), ("freeflowtraveltime", MEASURE), ("confidence", MEASURE),
    ("roadclosure", B), ("extraction_timestamp_utc", TS),
)
RAW_TRAFFIC_COLUMNS = [f.name for f in RAW_TRAFFIC.fields]
TRAFFIC_STRING_LIMITS = {"city": 255, "frc": 10}

RAW_COORD = struct(
    ("latitude", LATITUDE), ("longitude", LONGITUDE), ("extraction_timestamp_utc", TS), ("traffic_data_id", S),
)
RAW_COORD_COLUMNS = [f.name for f in RAW_COORD.fields]

WEATHER_FACTS_3H = struct(
    ("country", S), ("city_name", S), ("record_date", TS), ("avg_temp", dec(18, 1)), ("avg_humidity", dec(18, 1)),
    ("maj_weather_description", S), ("avg_wind_speed", dec(18, 2)), ("avg_visibility", dec(18, 1)),
    ("load_timestamp", TS), ("is_dark", I),
)
WEATHER_FACTS_3H_KEY = ["country", "city_name", "record_date"]

WEATHER_FACTS_DAILY = struct(
    ("country", S), ("city_name", S), ("record_date", D), ("avg_temp", dec(18, 1)), ("min_temp", MEASURE),
    ("max_temp", MEASURE), ("avg_humidity", I), ("avg_wind_speed", dec(18, 2)), ("avg_visibility", I),
    ("load_timestamp", TS),
)
WEATHER_FACTS_DAILY_KEY = ["country", "city_name", "record_date"]

TRAFFIC_FACTS = struct(
    ("city", S), ("frc", S), ("avg_speed", dec(18, 1)), ("avg_freeflowspeed", dec(18, 1)),
    ("avg_traveltime", dec(18, 1)), ("avg_confidence", MEASURE), ("road_closure_occurances", I),
    ("rough_latitude", dec(18, 3)), ("rough_longitude", dec(18, 3)), ("load_timestamp", TS), ("record_date", TS),
)
TRAFFIC_FACTS_KEY = ["city", "frc", "rough_latitude", "rough_longitude", "load_timestamp", "record_date"]
TRAFFIC_SEGMENT = ["city", "frc", "rough_latitude", "rough_longitude"]


def landing_text_schema() -> T.StructType:
    """The weather landing file read by position: every field as text."""
    return T.StructType([T.StructField(name, T.StringType()) for name in RAW_WEATHER_COLUMNS])
