"""Batches become visible in all their tables at once, or not at all."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from skyroad import schemas
from skyroad.plans import ingest
from skyroad.sources.tables import read_table

SCHEMAS = {"a": schemas.struct(("x", schemas.L)), "b": schemas.struct(("y", schemas.L), ("day", schemas.D))}


def _tables(spark, root, x, y):
    day = F.make_date(F.lit(2025), F.lit(9), F.col("d"))
    return {f"{root}/a": (spark.createDataFrame([(i,) for i in x], "x long"), None),
            f"{root}/b": (spark.createDataFrame(y, "y long, d int").select("y", day.alias("day")), "day")}


def test_two_batches_of_the_same_responses_both_stay(spark, sf_small):
    once = ingest.weather_hourly_ingest_run(spark, sf_small).drop("fetch_id")
    assert ingest.staging_append_run(spark, sf_small).exceptAll(once.unionAll(once)).count() == 0
    assert ingest.staging_append_run(spark, sf_small).count() == 2 * once.count()


def test_staged_readings_join_to_all_their_vertices(spark, sf_small):
    parsed = ingest.traffic_parsed(read_table(spark, sf_small, "traffic_payloads"))
    expected = ingest.explode_vertices(parsed).groupBy("traffic_data_id").count()
    found = ingest.parent_child_load_run(spark, sf_small)
    # Responses that repeat share an id, so each of their readings meets the vertices of all.
    times = ingest.flatten_traffic(parsed).groupBy("id").agg(F.count("*").alias("readings"))
    expected = expected.join(times, F.col("traffic_data_id") == F.col("id")).select("id", F.expr("count * readings").alias("n"))
    found = found.groupBy("id").agg(F.count("*").alias("n"))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
