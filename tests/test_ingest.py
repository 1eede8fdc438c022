"""Payload ingest: acceptance, reject reasons, flattening, labels and profiles."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd

from skyroad.plans import ingest
from skyroad.sources.tables import read_table

RUN_TS = "2025-10-05 00:00:00"
T0 = dt.datetime(2025, 9, 1, 12, 0, 5, 123456, tzinfo=dt.timezone.utc)

# Weather bodies made up for the test, shaped like the weather service's answers.
GOOD = {
    "coord": {"lon": 13.4105, "lat": 52.5244},
    "weather": [{"id": 801, "main": "Clouds", "description": "few clouds", "icon": "02n"},
                {"id": 500, "main": "Rain", "description": "light rain", "icon": "10n"}],
    "main": {"temp": 10.4, "feels_like": 9.59, "temp_min": 8.88, "temp_max": 11.1, "pressure": 1019,
             "humidity": 80, "sea_level": 1019, "grnd_level": 1014},
    "visibility": 10000, "wind": {"speed": 9.83, "deg": 240, "gust": 12}, "clouds": {"all": 20},
    "dt": 1759610405, "sys": {"country": "DE", "sunrise": 1759554750, "sunset": 1759595845},
    "id": 2950159, "name": "Káká", "cod": 200,
}


def _weather_envelopes(spark):
    def body(**changes):
        b = json.loads(json.dumps(GOOD))
        for k, v in changes.items():
            if v is KeyError:
                b.pop(k)
            else:
                b[k] = v
        return json.dumps(b)

    rows = [
        (1, "Berlin", T0, body()),
        (2, "Berlin", None, body(weather=[], wind={}, sys={"country": "DE", "sunrise": 0, "sunset": 0})),
        (3, "Berlin", T0, body(wind=KeyError)),
        (4, "Berlin", T0, body(main=None)),
        (5, "Berlin", T0, '{"coord": {"lon": 1'),
        (6, "Berlin", T0, '{"cod": "404", "message": "city not found"}'),
        (7, "Berlin", T0, "[1, 2]"),
        (8, None, T0, body(dt=KeyError, visibility=KeyError)),
        (9, "Berlin", T0, body(coord=[], main={"temp": 1.5, "humidity": 80.5})),
        (10, "Berlin", T0, body(sys="down")),
    ]
    return spark.createDataFrame(rows, "fetch_id bigint, city string, fetched_at timestamp, payload string")


def test_weather_reasons_and_flattening(spark):
    env = _weather_envelopes(spark)
    parsed = ingest.weather_parsed(env)
    reasons = {r.fetch_id: r.reason for r in ingest.weather_rejects(parsed).collect()}
    assert reasons == {3: "missing_wind", 4: "missing_main", 5: "invalid_json", 6: "missing_coord",
                       7: "invalid_json"}
    rows = {r.fetch_id: r for r in ingest.flatten_weather(parsed, RUN_TS).collect()}
    assert set(rows) == {1, 2, 8, 9, 10}
    first = rows[1]
    assert first.city_name == "Káká" and first.temperature == Decimal("10.400000")
    assert first.weather_description == "few clouds" and first.wind_gust == Decimal("12.000000")
    assert first.data_received_timestamp_utc == dt.datetime(2025, 10, 4, 20, 40, 5)
    assert first.extraction_timestamp_utc == dt.datetime(2025, 9, 1, 12, 0, 5, 123456)
    empty = rows[2]
    assert empty.weather_id is None and empty.wind_speed is None and empty.sunrise_utc is None
    assert empty.extraction_timestamp_utc == dt.datetime(2025, 10, 5)
    assert rows[8].data_received_timestamp_utc is None and rows[8].visibility is None
    # Oddly typed members still count as present; only the odd leaf is lost.
    assert rows[9].lon is None and rows[9].temperature == Decimal("1.500000") and rows[9].humidity is None
    assert rows[10].country is None and rows[10].city_name == "Káká"


def test_only_one_json_object_and_nothing_else_is_accepted(spark):
    # Bodies made up for the test: whole objects, then objects with other text around or single quotes.
    flow = json.dumps({"flowSegmentData": {"frc": "a } b", "coordinates": {"coordinate": [{"latitude": 1.5}]}}})
    for parse, good in ((ingest.weather_parsed, json.dumps(GOOD)), (ingest.traffic_parsed, flow)):
        bodies = [good, f" {good}\n", f"{good} x", f"{good}{good}", f"{good},{good}", f"{good}}}", f"{good}] {good}",
                  good.replace('"', "'"), f"[{good}]", "", None]
        env = spark.createDataFrame([(i, "A", None, b) for i, b in enumerate(bodies)],
                                    "fetch_id bigint, city string, fetched_at timestamp, payload string")
        reasons = {r.fetch_id: r.reason for r in parse(env).select("fetch_id", "reason").collect()}
        assert reasons == {i: None if i < 2 else "invalid_json" for i in range(len(bodies))}


def test_traffic_reasons_ids_and_vertices(spark):
    # Flow bodies made up for the test.
    flow = {"frc": "FRC2", "currentSpeed": 38, "freeFlowSpeed": 90, "currentTravelTime": 28,
            "freeFlowTravelTime": 12, "confidence": 1, "roadClosure": False,
            "coordinates": {"coordinate": [{"latitude": 53.606398, "longitude": -83.963568},
                                           {"latitude": 53.606398, "longitude": -83.963568}]}}
    no_closure = dict(flow)
    no_closure.pop("roadClosure")
    rows = [
        (1, "A", "1,2", T0, json.dumps({"flowSegmentData": flow})),
        (2, "A", "1,2", T0, json.dumps({"flowSegmentData": flow})),
        (3, None, "1,2", None, json.dumps({"flowSegmentData": no_closure})),
        (4, "A", "1,2", T0, json.dumps({"error": "x"})),
        (5, "A", "1,2", T0, json.dumps({"flowSegmentData": {**flow, "coordinates": {"coordinate": []}}})),
        (6, "A", "1,2", T0, '{"flowSegmentData": {"frc"'),
        (7, "A", "1,2", T0, json.dumps({"flowSegmentData": None})),
        (8, "A", "1,2", T0, json.dumps({"flowSegmentData": "down"})),
    ]
    env = spark.createDataFrame(rows, "fetch_id bigint, city string, point string, fetched_at timestamp, "
                                      "payload string")
    parsed = ingest.traffic_parsed(env, RUN_TS)
    reasons = {r.fetch_id: r.reason for r in ingest.traffic_rejects(parsed).collect()}
    assert reasons == {4: "missing_flow", 5: "no_vertices", 6: "invalid_json", 7: "missing_flow", 8: "missing_flow"}
    readings = {r.fetch_id: r for r in ingest.flatten_traffic(parsed).collect()}
    assert set(readings) == {1, 2, 3}
    assert readings[1].id == readings[2].id != readings[3].id
    assert readings[3].roadclosure is None and readings[3].city is None
    assert readings[1].confidence == Decimal("1.000000")
    vertices = ingest.explode_vertices(parsed).collect()
    assert sorted(v.fetch_id for v in vertices) == [1, 1, 2, 2, 3, 3]
    assert all(v.traffic_data_id == readings[v.fetch_id].id for v in vertices)


def test_accepted_and_rejected_cover_every_payload(spark, sf_mid):
    for kind in ("weather", "traffic"):
        env = read_table(spark, sf_mid, f"{kind}_payloads")
        if kind == "weather":
            parsed = ingest.weather_parsed(env)
            accepted, rejected = ingest.flatten_weather(parsed), ingest.weather_rejects(parsed)
        else:
            parsed = ingest.traffic_parsed(env)
            accepted, rejected = ingest.flatten_traffic(parsed), ingest.traffic_rejects(parsed)
        ids = [r.fetch_id for r in accepted.select("fetch_id").union(rejected.select("fetch_id")).collect()]
        assert len(ids) == len(set(ids)) == env.count()


def _brute_force_state(body, path):
    try:
        obj = json.loads(body)
    except ValueError:
        return "unparsed"
    if not isinstance(obj, dict):
        return "unparsed"
    node = obj
    parts = path.split(".")
    for part in parts[:-1]:
        node = node.get(part) if isinstance(node, dict) else None
        if not isinstance(node, dict):
            return "absent"
    if parts[-1] not in node:
        return "absent"
    return "null" if node[parts[-1]] is None else "present"
