"""Generic operators: upserts, numbering, components, and the approximate reports."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyroad.operators.graph import membership_components
from skyroad.operators.sequence import number_within
from skyroad.operators.upsert import KeyViolation, upsert_partitions
from skyroad.plans import models, traffic_reports, weather_facts, weather_reports
from skyroad.plans.traffic_facts import segment_readings
from skyroad.schemas import TRAFFIC_SEGMENT
from skyroad.sources.tables import read_table


def test_number_within_spreads_a_hot_group(spark):
    rows = [("hot", i % 11) for i in range(3000)] + [("cold", 2)] * 5 + [(None, None), (None, 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = number_within(df, ["g"], [F.col("v").asc_nulls_last()], partitions=6).collect()
    by = defaultdict(list)
    for r in out:
        by[r.g].append((r.seq, r.v))
    for g, items in by.items():
        items.sort()
        assert [s for s, _ in items] == list(range(1, len(items) + 1)), g
        keys = [(v is None, v) for _, v in items]
        assert keys == sorted(keys), g


def test_components_match_union_find(spark):
    members = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 4), ("f", 4), ("c", 5), ("z", 5)]
    df = spark.createDataFrame(members, "n string, g int")
    got = {r.n: r.component for r in membership_components(df, "n", ["g"]).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "z": "a", "d": "d", "e": "e", "f": "e"}


def test_upsert_replaces_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    cols = ["k", "day", "v"]
    first = spark.createDataFrame([("a", dt.date(2025, 9, 1), 1), ("b", dt.date(2025, 9, 2), 2)],
                                  "k string, day date, v int")
    upsert_partitions(spark, first, path, ["k", "day"], "p", F.col("day"), cols)
    update = spark.createDataFrame([("a", dt.date(2025, 9, 1), 10), ("c", dt.date(2025, 9, 1), 3)],
                                   "k string, day date, v int")
    assert upsert_partitions(spark, update, path, ["k", "day"], "p", F.col("day"), cols) == [dt.date(2025, 9, 1)]
    upsert_partitions(spark, update, path, ["k", "day"], "p", F.col("day"), cols)
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 10), ("b", 2), ("c", 3)]
    bad = spark.createDataFrame([(None, dt.date(2025, 9, 1), 1)], "k string, day date, v int")
    with pytest.raises(KeyViolation):
        upsert_partitions(spark, bad, path, ["k", "day"], "p", F.col("day"), cols)


def _within_rank(values, v, q, slack_fraction=0.01):
    """``#{x <= v}`` is within the rank window whenever some value allows it;
    otherwise (ties straddle the window) the tied rank range of ``v`` overlaps it."""
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    target, slack = math.ceil(q * n), max(1, slack_fraction * n)
    at_or_below = int(np.searchsorted(values, v, side="right"))
    if abs(at_or_below - target) <= slack:
        return True
    reachable = any(abs(int(np.searchsorted(values, c, side="right")) - target) <= slack for c in values)
    below = int(np.searchsorted(values, v, side="left"))
    return not reachable and below + 1 <= target + slack and at_or_below >= target - slack


def test_approximate_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = pd.read_parquet(f"{folder}/raw_weather.parquet")
    raw = raw[raw.city_id.notna() & raw.data_received_timestamp_utc.notna()]
    raw["lag"] = (raw.extraction_timestamp_utc - raw.data_received_timestamp_utc).dt.total_seconds()
    got = weather_reports.extraction_lag_quantiles_approx_run(spark, folder).toPandas().set_index("city_id")
    for city, lags in raw.groupby("city_id").lag:
        assert got.loc[city, "n"] == len(lags)
        assert _within_rank(lags, got.loc[city, "p50_lag_s"], 0.5)
        assert _within_rank(lags, got.loc[city, "p95_lag_s"], 0.95)


def test_median_speed_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    placed = segment_readings(read_table(spark, folder, "raw_traffic"), read_table(spark, folder, "raw_coord"))
    speeds = placed.filter(F.col("currentspeed").isNotNull()).select(
        *TRAFFIC_SEGMENT, F.col("currentspeed").cast("double").alias("s")).toPandas()
    got = traffic_reports.median_speed_by_segment_approx_run(spark, folder).toPandas()
    assert len(got) == speeds.groupby(TRAFFIC_SEGMENT).ngroups
    for r in got.itertuples():
        s = speeds[(speeds.city == r.city) & (speeds.frc == r.frc) & (speeds.rough_latitude == r.rough_latitude)
                   & (speeds.rough_longitude == r.rough_longitude)].s
        assert r.n == len(s) and _within_rank(s, r.median_speed, 0.5)


def test_distinct_observations_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = pd.read_parquet(f"{folder}/raw_weather.parquet")
    raw = raw[raw.data_received_timestamp_utc.notna()]
    raw["d"] = raw.data_received_timestamp_utc.dt.date
    got = weather_reports.distinct_observations_per_day_approx_run(spark, folder).toPandas().set_index("record_date")
    for day, g in raw.groupby("d"):
        exact = len(g[["city_id", "data_received_timestamp_utc"]].drop_duplicates())
        assert got.loc[day, "rows"] == len(g)
        assert abs(got.loc[day, "approx_observations"] - exact) <= 0.05 * exact


def test_late_arrival_audit_matches_full_recompute(spark, data_root):
    folder = f"{data_root}/odd"
    raw = read_table(spark, folder, "raw_weather")
    got = {(r.country, r.city_name, r.record_date): tuple(r)[3:]
           for r in weather_reports.late_arrival_audit_run(spark, folder).collect()}
    obs, ext = F.col("data_received_timestamp_utc"), F.col("extraction_timestamp_utc")
    late = ext >= F.date_add(F.to_date(obs), 1).cast("timestamp")
    key = ["country", "city_name", "record_date"]
    every = weather_facts.weather_facts_3h(raw).select(*key, F.struct(*weather_facts.FACT_MEASURES_3H).alias("a"))
    early = weather_facts.weather_facts_3h(raw.filter(~late)).select(
        *key, F.struct(*weather_facts.FACT_MEASURES_3H).alias("b"))
    diff = every.join(early, key, "full").filter(~F.col("a").eqNullSafe(F.col("b")))
    changed = {(r.country, r.city_name, r.d): r.n for r in diff.groupBy(
        "country", "city_name", F.to_date("record_date").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    keyed = raw.filter(F.col("country").isNotNull() & F.col("city_name").isNotNull() & obs.isNotNull())
    for r in keyed.groupBy("country", "city_name", F.to_date(obs).alias("d")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late")).collect():
        rows, late_rows, _, changed_buckets = got[(r.country, r.city_name, r.d)]
        assert (rows, late_rows, changed_buckets) == (r.rows, r.late, changed.get((r.country, r.city_name, r.d), 0))


def test_speed_forecast_beats_segment_mean(spark, data_root):
    for data_set in ("sf0.01", "odd"):
        folder = f"{data_root}/{data_set}"
        readings, coords = read_table(spark, folder, "raw_traffic"), read_table(spark, folder, "raw_coord")
        pred = models.speed_forecast(readings, coords)
        placed = segment_readings(readings, coords).filter(F.col("currentspeed").isNotNull())
        start = dt.datetime(2025, 9, 24, tzinfo=dt.timezone.utc)
        train = placed.filter(F.col("extraction_timestamp_utc") < F.lit(start))
        test = placed.filter(F.col("extraction_timestamp_utc") >= F.lit(start))
        seg = train.groupBy(*TRAFFIC_SEGMENT).agg(F.avg(F.col("currentspeed").cast("double")).alias("m"))
        overall = train.agg(F.avg(F.col("currentspeed").cast("double"))).collect()[0][0]
        scored = test.join(seg, TRAFFIC_SEGMENT, "left").join(pred, ["id", "extraction_timestamp_utc"]).select(
            F.col("currentspeed").cast("double").alias("y"), F.coalesce("m", F.lit(overall)).alias("b"),
            "predicted_speed").toPandas()
        assert len(scored) == test.count() and len(scored) > 0
        assert (scored.y - scored.predicted_speed).abs().mean() <= (scored.y - scored.b).abs().mean(), data_set


def test_closure_classifier_auc(spark, data_root):
    folder = f"{data_root}/sf0.1"
    readings = read_table(spark, folder, "raw_traffic")
    scored = models.closure_classifier(readings).toPandas()
    labels = readings.dropDuplicates().filter(F.col("roadclosure").isNotNull()).select(
        "id", "extraction_timestamp_utc", F.col("roadclosure").cast("int").alias("y")).toPandas()
    both = scored.merge(labels, on=["id", "extraction_timestamp_utc"])
    assert ((both.p_closure >= 0) & (both.p_closure <= 1)).all()
    pos, neg = both[both.y == 1].p_closure.to_numpy(), both[both.y == 0].p_closure.to_numpy()
    assert len(pos) and len(neg)
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.95
