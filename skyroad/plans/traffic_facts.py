"""Traffic rollups: segment centroids, reading locations and daily traffic facts.

A reading's road segment is identified by the centroid of its polyline. The
centroid is computed per reading first (vertices aggregated by reading id),
and only then joined to the reading, so a reading counts once however many
vertices it has, and the one-to-many fan-out never reaches the aggregate.

Identical repeated rows (replayed readings and their vertices) count once.
They are removed with an aggregate that combines copies map-side, so even a
reading replayed a million times ships one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.functions import (
    day_partition_filter,
    day_range_filter,
    day_start,
    exact_sum,
    rounded_quotient,
    time_bucket,
    true_count,
    truncated_avg,
)
from skyroad.schemas import TRAFFIC_SEGMENT
from skyroad.session import prepare, ts_literal
from skyroad.sources.tables import read_table

# Load instant of the next traffic load after the stored snapshots; pass run_ts
# to stamp another run.
NEXT_LOAD_RUN_TS = "2025-09-06 00:10:00"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows once."""
    return df.dropDuplicates()


def segment_centroid(coords: DataFrame) -> DataFrame:
    """Per reading id: mean vertex latitude and longitude cut at 3 decimals.

    Distinct vertex rows count once; vertices with a NULL reference are
    ignored; orphans (ids without a reading) are kept.
    """
    vertices = distinct_rows(coords.filter(F.col("traffic_data_id").isNotNull()))
    return vertices.groupBy("traffic_data_id").agg(
        truncated_avg("latitude", 3, scale=8).alias("rough_latitude"),
        truncated_avg("longitude", 3, scale=8).alias("rough_longitude"),
        F.count(F.lit(1)).alias("vertex_count"),
    )


def reading_locations(readings: DataFrame, coords: DataFrame) -> DataFrame:
    """Every distinct reading with at least one vertex, with its centroid and vertex count."""
    centroids = segment_centroid(coords)
    return distinct_rows(readings).join(
        centroids, F.col("id") == F.col("traffic_data_id"), "inner"
    ).select(
        "id",
        "city",
        "frc",
        "extraction_timestamp_utc",
        "currentspeed",
        "roadclosure",
        "rough_latitude",
        "rough_longitude",
        "vertex_count",
    )


def segment_readings(readings: DataFrame, coords: DataFrame, ds: str | dt.date | None = None) -> DataFrame:
    """Distinct readings with non-NULL city and frc, placed on their segment.

    All reading columns are kept, plus ``rough_latitude``, ``rough_longitude``
    and ``vertex_count``. Readings without a vertex drop out.
    """
    ts = F.col("extraction_timestamp_utc")
    keep = F.col("city").isNotNull() & F.col("frc").isNotNull() & day_range_filter(ts, ds)
    r = distinct_rows(day_partition_filter(readings.filter(keep), "ext_date", ds))
    v = coords
    if ds is not None:
        # Vertices are matched to the day's readings by id rather than by
        # their own timestamp, which dirty rows do not always share with
        # their reading; the id list is one row per reading of the day. Staged
        # vertices lie in their reading's day partition, so only that one is read.
        v = day_partition_filter(coords, "ext_date", ds).join(r.select(F.col("id").alias("traffic_data_id")).distinct(), "traffic_data_id", "left_semi")
    centroids = segment_centroid(v)
    return r.join(centroids, F.col("id") == F.col("traffic_data_id"), "inner").drop("traffic_data_id")


def traffic_facts(
    readings: DataFrame,
    coords: DataFrame,
    run_ts=NEXT_LOAD_RUN_TS,
    ds: str | dt.date | None = None,
    hours: int | None = None,
) -> DataFrame:
    """Daily facts per (city, frc, segment centroid, UTC day start).

    Exact means of current speed, free-flow speed and travel time cut toward
    zero at one decimal, mean confidence rounded half away from zero at six,
    and the number of closed readings (NULL when no reading says). Each reading
    counts once. ``hours`` switches to ``hours``-hour buckets instead of days.
    """
    placed = segment_readings(readings, coords, ds)
    ts = F.col("extraction_timestamp_utc")
    bucket = day_start(ts) if hours is None else time_bucket(ts, hours)
    grouped = placed.withColumn("record_date", bucket).groupBy(*TRAFFIC_SEGMENT, "record_date")
    facts = grouped.agg(
        truncated_avg("currentspeed", 1).alias("avg_speed"),
        truncated_avg("freeflowspeed", 1).alias("avg_freeflowspeed"),
        truncated_avg("currenttraveltime", 1).alias("avg_traveltime"),
        rounded_quotient(exact_sum("confidence"), F.count("confidence"), 6).alias("avg_confidence"),
        true_count("roadclosure").alias("road_closure_occurances"),
    )
    return facts.select(
        "city",
        "frc",
        "avg_speed",
        "avg_freeflowspeed",
        "avg_traveltime",
        "avg_confidence",
        "road_closure_occurances",
        "rough_latitude",
        "rough_longitude",
        F.date_trunc("second", ts_literal(run_ts)).alias("load_timestamp"),
        "record_date",
    )


# -- runs over a data folder --------------------------------------------------


def traffic_facts_run(spark: SparkSession, tables_dir: str, run_ts=NEXT_LOAD_RUN_TS, ds=None) -> DataFrame:
    """Daily traffic facts over the folder's traffic staging tables."""
    prepare(spark)
    return traffic_facts(
        read_table(spark, tables_dir, "raw_traffic"), read_table(spark, tables_dir, "raw_coord"), run_ts, ds
    )


def segment_centroid_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid and vertex count of every referenced reading id."""
    prepare(spark)
    return segment_centroid(read_table(spark, tables_dir, "raw_coord"))


def reading_locations_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their centroid and vertex count, for maps and joins."""
    prepare(spark)
    return reading_locations(read_table(spark, tables_dir, "raw_traffic"), read_table(spark, tables_dir, "raw_coord"))


# DuckDB statement of the daily traffic facts, used by the tests as an
# independent check (exact integer arithmetic on micro-units).
TRAFFIC_FACTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_traffic WHERE city IS NOT NULL AND frc IS NOT NULL),
v AS (SELECT DISTINCT * FROM raw_coord WHERE traffic_data_id IS NOT NULL),
c AS (
  SELECT traffic_data_id,
    CAST(sum(CAST(CAST(latitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(latitude) * 100000000) AS DECIMAL(18,3)) / 1000 AS rough_latitude,
    CAST(sum(CAST(CAST(longitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(longitude) * 100000000) AS DECIMAL(18,3)) / 1000 AS rough_longitude
  FROM v GROUP BY traffic_data_id
),
p AS (
  SELECT r.*, c.rough_latitude, c.rough_longitude,
    make_timestamp(epoch_us(extraction_timestamp_utc) - epoch_us(extraction_timestamp_utc) % 86400000000) AS record_date
  FROM r JOIN c ON r.id = c.traffic_data_id
)
SELECT city, frc,
  CAST(sum(CAST(CAST(currentspeed AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(currentspeed) * 1000000) AS DECIMAL(18,1)) / 10 AS avg_speed,
  CAST(sum(CAST(CAST(freeflowspeed AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(freeflowspeed) * 1000000) AS DECIMAL(18,1)) / 10 AS avg_freeflowspeed,
  CAST(sum(CAST(CAST(currenttraveltime AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(currenttraveltime) * 1000000) AS DECIMAL(18,1)) / 10 AS avg_traveltime,
  CAST(round(sum(CAST(CAST(confidence AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) / count(confidence)) AS DECIMAL(18,0)) / 1000000 AS avg_confidence,
  CAST(sum(CAST(roadclosure AS INTEGER)) AS INTEGER) AS road_closure_occurances,
  rough_latitude, rough_longitude,
  TIMESTAMP '2025-09-06 00:10:00' AS load_timestamp,
  record_date
FROM p GROUP BY city, frc, rough_latitude, rough_longitude, record_date
"""

SEGMENT_CENTROID_SQL = """
SELECT traffic_data_id,
  CAST(sum(CAST(CAST(latitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(latitude) * 100000000) AS DECIMAL(18,3)) / 1000 AS rough_latitude,
  CAST(sum(CAST(CAST(longitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(longitude) * 100000000) AS DECIMAL(18,3)) / 1000 AS rough_longitude,
  count(*) AS vertex_count
FROM (SELECT DISTINCT * FROM raw_coord WHERE traffic_data_id IS NOT NULL)
GROUP BY traffic_data_id
"""

READING_LOCATIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_coord WHERE traffic_data_id IS NOT NULL),
c AS (
  SELECT traffic_data_id, count(*) AS vertex_count,
    CAST(sum(CAST(CAST(latitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(latitude) * 100000000) AS DECIMAL(18,3)) / 1000
      AS rough_latitude,
    CAST(sum(CAST(CAST(longitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(longitude) * 100000000) AS DECIMAL(18,3)) / 1000
      AS rough_longitude
  FROM v GROUP BY traffic_data_id
)
SELECT r.id, r.city, r.frc, make_timestamp(epoch_us(r.extraction_timestamp_utc)) AS extraction_timestamp_utc,
  r.currentspeed, r.roadclosure, c.rough_latitude, c.rough_longitude, c.vertex_count
FROM (SELECT DISTINCT * FROM raw_traffic) r JOIN c ON r.id = c.traffic_data_id
"""


def reading_coord_join_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading with each of its distinct vertices (one-to-many).

    Both sides are de-duplicated first, so a replayed reading does not
    multiply with its replayed vertices; readings without a vertex drop out.
    """
    prepare(spark)
    readings = distinct_rows(read_table(spark, tables_dir, "raw_traffic"))
    vertices = distinct_rows(read_table(spark, tables_dir, "raw_coord")).withColumnRenamed(
        "extraction_timestamp_utc", "vertex_extraction_timestamp_utc")
    return readings.join(vertices, F.col("id") == F.col("traffic_data_id"), "inner")

READING_COORD_JOIN_SQL = """
SELECT r.id, r.city, r.frc, r.currentspeed, r.freeflowspeed, r.currenttraveltime, r.freeflowtraveltime,
  r.confidence, r.roadclosure, make_timestamp(epoch_us(r.extraction_timestamp_utc)) AS extraction_timestamp_utc,
  v.latitude, v.longitude, make_timestamp(epoch_us(v.extraction_timestamp_utc)) AS vertex_extraction_timestamp_utc,
  v.traffic_data_id
FROM (SELECT DISTINCT * FROM raw_traffic) r JOIN (SELECT DISTINCT * FROM raw_coord) v ON r.id = v.traffic_data_id
"""
