"""Streaming jobs: restarts lose and repeat nothing, late rows are absorbed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skyroad import schemas
from skyroad.plans.weather_facts import weather_facts_3h
from skyroad.streaming.common import LISTING_TASKS, prepare_streaming, run_available
from skyroad.streaming.counts import (
    start_traffic_stream_dedup,
    start_weather_window_counts,
    start_weather_window_counts_watermarked,
)
from skyroad.streaming.rollups import start_weather_stream_rollup

UTC = dt.timezone.utc


def _weather_row(city, observed, extracted, temp):
    row = {c: None for c in schemas.RAW_WEATHER_COLUMNS}
    row.update(city_name=city, country="XX", city_id=1, temperature=Decimal(temp), humidity=50,
               weather_description="clear sky", data_received_timestamp_utc=observed,
               extraction_timestamp_utc=extracted)
    return row


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.RAW_WEATHER).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_a_second_stream_keeps_the_rows_of_the_first(spark, tmp_path):
    t = dt.datetime(2025, 9, 1, 1, 0, tzinfo=UTC)
    work = str(tmp_path / "work")
    for city in ("A", "B"):
        source = str(tmp_path / city)
        _land(spark, [_weather_row(city, t, t, "10.0")], source, "a")
        run_available(start_weather_stream_rollup(spark, f"{source}/*", f"{work}/staging", f"{work}/target",
                                                  f"{work}/checkpoint-{city}", "3h"))
    assert {r.city_name for r in spark.read.parquet(f"{work}/staging").collect()} == {"A", "B"}
    assert {r.city_name for r in spark.read.parquet(f"{work}/target").collect()} == {"A", "B"}


def test_window_counts_update_late_windows_and_watermark_drops_them(spark, tmp_path):
    t = dt.datetime(2025, 9, 1, 1, 0, tzinfo=UTC)
    early = [_weather_row("A", t, t, "1"), _weather_row("A", t + dt.timedelta(hours=1), t, "1"),
             _weather_row(None, t, t, "1")]
    later = [_weather_row("A", t + dt.timedelta(days=1), t, "1")]
    late = [_weather_row("A", t + dt.timedelta(minutes=10), t, "1")]
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    for rows, name in ((early, "a"), (later, "b"), (late, "c")):
        _land(spark, rows, src, name)
        run_available(start_weather_window_counts(spark, f"{src}/*", f"{work}/open", f"{work}/cp_open"))
        run_available(start_weather_window_counts_watermarked(spark, f"{src}/*", f"{work}/closed", f"{work}/cp_closed",
                                                              "1 hour"))
    open_counts = {(r.city_name, r.window_start): r.observations for r in spark.read.parquet(f"{work}/open").collect()}
    assert open_counts == {("A", dt.datetime(2025, 9, 1, 0)): 3, (None, dt.datetime(2025, 9, 1, 0)): 1,
                           ("A", dt.datetime(2025, 9, 2, 0)): 1}
    closed = {(r.city_name, r.window_start): r.observations for r in spark.read.parquet(f"{work}/closed").collect()}
    # The first window closed before the late row arrived, so it keeps its count.
    assert closed[("A", dt.datetime(2025, 9, 1, 0))] == 2


def test_stream_dedup_keeps_one_row_per_id_across_restarts(spark, tmp_path):
    t = dt.datetime(2025, 9, 1, tzinfo=UTC)
    schema = schemas.RAW_TRAFFIC
    # Readings made up for the test: "r1" is replayed, once with a change.
    rows_a = [("r1", "A", "FRC1", Decimal(10), None, None, None, None, False, t), (None, "A", None, None, None, None,
              None, None, None, t)]
    rows_b = [("r1", "A", "FRC1", Decimal(11), None, None, None, None, False, t),
              ("r2", "B", "FRC2", Decimal(5), None, None, None, None, True, t)]
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    spark.createDataFrame(rows_a, schema).coalesce(1).write.parquet(f"{src}/a")
    run_available(start_traffic_stream_dedup(spark, f"{src}/*", f"{work}/t", f"{work}/cp"))
    spark.createDataFrame(rows_b, schema).coalesce(1).write.parquet(f"{src}/b")
    run_available(start_traffic_stream_dedup(spark, f"{src}/*", f"{work}/t", f"{work}/cp"))
    got = {r.id: r.currentspeed for r in spark.read.parquet(f"{work}/t").collect()}
    assert got == {"r1": Decimal("10.000000"), "r2": Decimal("5.000000")}


def test_many_small_files_are_looked_up_by_few_tasks(spark):
    prepare_streaming(spark)
    assert int(spark.conf.get(LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism
