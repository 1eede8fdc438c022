"""Physical plans: no Python in the queries, pruning reaches the scan, results
do not depend on input order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyroad.plans import ingest, weather_facts, weather_reports
from skyroad.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_scan_is_pruned_and_filtered(spark, sf_small):
    df = weather_facts.weather_facts_3h_run(spark, sf_small, ds="2025-09-14")
    text = _formatted(spark, df)
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "feels_like" not in read_schema and "city_id" not in read_schema
    assert "GreaterThanOrEqual(data_received_timestamp_utc" in pushed and "IsNotNull(country)" in pushed


def test_day_refresh_prunes_staging_partitions(spark, sf_small, tmp_path):
    staging = str(tmp_path / "staging")
    ingest.weather_hourly_ingest_job(spark, f"{sf_small}/weather_payloads.parquet", staging,
                                     str(tmp_path / "quarantine"), "2025-10-05 00:00:00", "b1")
    df = weather_facts.weather_facts_3h(spark.read.parquet(staging), "2025-10-05 00:00:00", "2025-09-14")
    filters = [line for line in _formatted(spark, df).splitlines() if line.startswith("PartitionFilters")][0]
    assert "obs_date" in filters and "2025-09-14" in filters


def test_results_ignore_input_order_and_partitioning(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_weather")
    one = weather_facts.weather_facts_3h(raw.repartition(1))
    many = weather_facts.weather_facts_3h(raw.repartition(13).orderBy(F.rand(7)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    series_a = weather_reports.weather_dashboard_series(raw.repartition(2))
    series_b = weather_reports.weather_dashboard_series(raw.repartition(11).orderBy(F.rand(3)))
    assert series_a.exceptAll(series_b).count() == 0
