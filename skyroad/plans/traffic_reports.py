"""Reports over traffic readings, their road segments and the weather.

Identical repeated readings count once everywhere. Segment-level reports
place each reading on its segment through the per-reading centroid (see
:mod:`skyroad.plans.traffic_facts`), so the vertex fan-out never reaches an
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.functions import time_bucket, truncated_avg, utc_date, utc_hour
from skyroad.operators.quantiles import rank_quantiles
from skyroad.operators.sequence import number_within
from skyroad.plans.traffic_facts import distinct_rows, segment_readings
from skyroad.plans.weather_facts import (
    WEATHER_FACTS_3H_SQL,
    WEATHER_FACTS_DAILY_SQL,
    weather_facts_3h,
    weather_facts_daily,
)
from skyroad.schemas import TRAFFIC_SEGMENT
from skyroad.session import prepare
from skyroad.sources.tables import read_table

EXTRACTED = "extraction_timestamp_utc"


def _speed_ratio(readings: DataFrame) -> Column:
    """Mean of currentspeed / freeflowspeed over rows where it is defined, as a double."""
    cs, ffs = F.col("currentspeed"), F.col("freeflowspeed")
    ratio = F.when(cs.isNotNull() & ffs.isNotNull() & (ffs > 0), cs.cast("double") / ffs.cast("double"))
    return F.avg(ratio)


def traffic_congestion_hourly(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour of day: readings, mean speed ratio, closures."""
    return (
        distinct_rows(readings)
        .groupBy("city", utc_hour(EXTRACTED).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _speed_ratio(readings).alias("speed_ratio"),
            F.count(F.when(F.col("roadclosure"), F.lit(1))).alias("closures"),
        )
    )


def travel_time_index_daily(readings: DataFrame) -> DataFrame:
    """Per city and day: total current over total free-flow travel time."""
    both = F.col("currenttraveltime").isNotNull() & F.col("freeflowtraveltime").isNotNull()
    num = F.sum(F.when(both, F.col("currenttraveltime")))
    den = F.sum(F.when(both, F.col("freeflowtraveltime")))
    return (
        distinct_rows(readings)
        .groupBy("city", utc_date(EXTRACTED).alias("record_date"))
        .agg(F.count(F.when(both, F.lit(1))).alias("readings"), num.alias("_num"), den.alias("_den"))
        .select(
            "city",
            "record_date",
            "readings",
            F.when((F.col("readings") > 0) & (F.col("_den") != 0),
                   F.col("_num").cast("double") / F.col("_den").cast("double")).alias("tti"),
        )
    )


def segment_speed_profile(readings: DataFrame, coords: DataFrame) -> DataFrame:
    """Per segment and UTC hour of day: readings, truncated mean, min and max speed."""
    placed = segment_readings(readings, coords)
    return placed.groupBy(*TRAFFIC_SEGMENT, utc_hour(EXTRACTED).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        truncated_avg("currentspeed", 1).alias("avg_speed"),
        F.min("currentspeed").alias("min_speed"),
        F.max("currentspeed").alias("max_speed"),
    )


def median_speed_by_segment(readings: DataFrame, coords: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: exact count and approximate median of current speed."""
    placed = segment_readings(readings, coords)
    return rank_quantiles(placed, TRAFFIC_SEGMENT, "currentspeed", [0.5], ["median_speed"], accuracy=accuracy)


def closure_episodes(readings: DataFrame, coords: DataFrame) -> DataFrame:
    """Maximal runs of consecutive closed readings per segment.

    Readings of a segment are numbered in time order (closed before open at
    equal times), and closed readings are numbered again among themselves;
    within one run both numbers grow together, so their difference labels
    the run. Both numberings spread a busy segment over many tasks.
    """
    placed = segment_readings(readings, coords).filter(F.col("roadclosure").isNotNull())
    order = [F.col(EXTRACTED).asc(), F.col("roadclosure").desc()]
    numbered = number_within(placed.select(*TRAFFIC_SEGMENT, EXTRACTED, "roadclosure"), TRAFFIC_SEGMENT, order,
                             name="pos")
    closed = numbered.filter(F.col("roadclosure"))
    renumbered = number_within(closed, TRAFFIC_SEGMENT, [F.col("pos").asc()], name="closed_pos", seed=29)
    return renumbered.groupBy(*TRAFFIC_SEGMENT, (F.col("pos") - F.col("closed_pos")).alias("_run")).agg(
        F.min(EXTRACTED).alias("episode_start"),
        F.max(EXTRACTED).alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
    ).drop("_run")


def weather_traffic_impact(raw_weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Per majority weather condition: matched reading-bucket pairs, speed ratio, closures."""
    buckets = weather_facts_3h(raw_weather).select(
        F.col("city_name").alias("city"), F.col("record_date").alias("bucket"), "maj_weather_description"
    )
    usable = distinct_rows(readings).filter(
        F.col("city").isNotNull() & F.col("currentspeed").isNotNull() & (F.col("freeflowspeed") > 0)
    )
    matched = usable.withColumn("bucket", time_bucket(EXTRACTED, 3)).join(buckets, ["city", "bucket"])
    return matched.groupBy("maj_weather_description").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("currentspeed").cast("double") / F.col("freeflowspeed").cast("double")).alias("speed_ratio"),
        F.count(F.when(F.col("roadclosure"), F.lit(1))).alias("closures"),
    )


def city_daily_overview(raw_weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily weather facts beside daily traffic volume, speed ratio and closures.

    A full outer join of two per-day aggregates: days seen by one feed only
    keep a row with the other side's columns NULL.
    """
    weather = weather_facts_daily(raw_weather).select(
        "country", F.col("city_name").alias("w_city"), F.col("record_date").alias("w_date"), "avg_temp", "avg_humidity"
    )
    traffic = (
        distinct_rows(readings)
        .filter(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("t_city"), utc_date(EXTRACTED).alias("t_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _speed_ratio(readings).alias("speed_ratio"),
            F.count(F.when(F.col("roadclosure"), F.lit(1))).alias("closures"),
        )
    )
    cond = (F.col("w_city") == F.col("t_city")) & (F.col("w_date") == F.col("t_date"))
    return weather.join(traffic, cond, "full").select(
        "country",
        F.coalesce("w_city", "t_city").alias("city"),
        F.coalesce("w_date", "t_date").alias("record_date"),
        "avg_temp",
        "avg_humidity",
        "readings",
        "speed_ratio",
        "closures",
    )


def traffic_dashboard_series(readings: DataFrame) -> DataFrame:
    """Each city's current-speed series in time order, numbered from 1."""
    order = [F.col(EXTRACTED).asc_nulls_last(), F.col("id").asc_nulls_last(), F.col("currentspeed").asc_nulls_last()]
    numbered = number_within(distinct_rows(readings).select("city", EXTRACTED, "id", "currentspeed"), ["city"], order)
    return numbered.select("city", "seq", F.col(EXTRACTED).alias("ts"), F.col("currentspeed").alias("value"))


# -- runs over a data folder ------------------------------------------------------------


def _traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "raw_traffic")


def traffic_congestion_hourly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hour of day, speed ratio and closures."""
    return traffic_congestion_hourly(_traffic(spark, tables_dir))


def travel_time_index_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, the travel time index."""
    return travel_time_index_daily(_traffic(spark, tables_dir))


def segment_speed_profile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road segment and hour of day, reading count and speed profile."""
    return segment_speed_profile(_traffic(spark, tables_dir), read_table(spark, tables_dir, "raw_coord"))


def median_speed_by_segment_approx_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road segment, approximate median current speed."""
    return median_speed_by_segment(_traffic(spark, tables_dir), read_table(spark, tables_dir, "raw_coord"))


def closure_episodes_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive closed readings per road segment."""
    return closure_episodes(_traffic(spark, tables_dir), read_table(spark, tables_dir, "raw_coord"))


def weather_traffic_impact_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic speed ratio and closures per prevailing weather condition."""
    return weather_traffic_impact(read_table(spark, tables_dir, "raw_weather"), _traffic(spark, tables_dir))


def city_daily_overview_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, weather facts beside traffic volume and speed."""
    return city_daily_overview(read_table(spark, tables_dir, "raw_weather"), _traffic(spark, tables_dir))


def traffic_dashboard_series_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's numbered current-speed series, as the dashboard plots it."""
    return traffic_dashboard_series(_traffic(spark, tables_dir))


TRAFFIC_CONGESTION_HOURLY_SQL = """
SELECT city, CAST(hour(make_timestamp(epoch_us(extraction_timestamp_utc))) AS INTEGER) AS hour_of_day, count(*) AS readings,
  avg(CASE WHEN currentspeed IS NOT NULL AND freeflowspeed IS NOT NULL AND freeflowspeed > 0
      THEN CAST(currentspeed AS DOUBLE) / CAST(freeflowspeed AS DOUBLE) END) AS speed_ratio,
  count(*) FILTER (WHERE roadclosure) AS closures
FROM (SELECT DISTINCT * FROM raw_traffic) GROUP BY ALL
"""

TRAVEL_TIME_INDEX_DAILY_SQL = """
SELECT city, CAST(make_timestamp(epoch_us(extraction_timestamp_utc)) AS DATE) AS record_date,
  count(*) FILTER (WHERE currenttraveltime IS NOT NULL AND freeflowtraveltime IS NOT NULL) AS readings,
  CASE WHEN sum(freeflowtraveltime) FILTER (WHERE currenttraveltime IS NOT NULL AND freeflowtraveltime IS NOT NULL) <> 0
    THEN CAST(sum(currenttraveltime) FILTER (WHERE currenttraveltime IS NOT NULL AND freeflowtraveltime IS NOT NULL) AS DOUBLE)
       / CAST(sum(freeflowtraveltime) FILTER (WHERE currenttraveltime IS NOT NULL AND freeflowtraveltime IS NOT NULL) AS DOUBLE)
  END AS tti
FROM (SELECT DISTINCT * FROM raw_traffic) GROUP BY ALL
"""


# Readings placed on their segment, as the segment reports see them.
PLACED_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_traffic WHERE city IS NOT NULL AND frc IS NOT NULL),
v AS (SELECT DISTINCT * FROM raw_coord WHERE traffic_data_id IS NOT NULL),
c AS (
  SELECT traffic_data_id, count(*) AS vertex_count,
    CAST(sum(CAST(CAST(latitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(latitude) * 100000000) AS DECIMAL(18,3)) / 1000
      AS rough_latitude,
    CAST(sum(CAST(CAST(longitude AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * 1000 // (count(longitude) * 100000000) AS DECIMAL(18,3)) / 1000
      AS rough_longitude
  FROM v GROUP BY traffic_data_id
)
SELECT r.*, c.rough_latitude, c.rough_longitude, c.vertex_count,
  hour(make_timestamp(epoch_us(r.extraction_timestamp_utc))) AS hour_of_day
FROM r JOIN c ON r.id = c.traffic_data_id
"""

SEGMENT_SPEED_PROFILE_SQL = f"""
WITH p AS ({PLACED_SQL})
SELECT city, frc, rough_latitude, rough_longitude, CAST(hour_of_day AS INTEGER) AS hour_of_day, count(*) AS readings,
  CAST(sum(CAST(CAST(currentspeed AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(currentspeed) * 1000000) AS DECIMAL(18,1)) / 10
    AS avg_speed,
  min(currentspeed) AS min_speed, max(currentspeed) AS max_speed
FROM p GROUP BY ALL
"""

CLOSURE_EPISODES_SQL = f"""
WITH p AS (SELECT * FROM ({PLACED_SQL}) WHERE roadclosure IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY city, frc, rough_latitude, rough_longitude
                               ORDER BY extraction_timestamp_utc, roadclosure DESC) AS pos
  FROM p
),
c AS (
  SELECT *, pos - row_number() OVER (PARTITION BY city, frc, rough_latitude, rough_longitude ORDER BY pos) AS run
  FROM n WHERE roadclosure
)
SELECT city, frc, rough_latitude, rough_longitude,
  make_timestamp(epoch_us(min(extraction_timestamp_utc))) AS episode_start,
  make_timestamp(epoch_us(max(extraction_timestamp_utc))) AS episode_end,
  count(*) AS readings
FROM c GROUP BY city, frc, rough_latitude, rough_longitude, run
"""

WEATHER_TRAFFIC_IMPACT_SQL = f"""
WITH b AS ({WEATHER_FACTS_3H_SQL}),
r AS (
  SELECT DISTINCT * FROM raw_traffic
  WHERE city IS NOT NULL AND currentspeed IS NOT NULL AND freeflowspeed > 0
)
SELECT b.maj_weather_description, count(*) AS pairs,
  avg(CAST(r.currentspeed AS DOUBLE) / CAST(r.freeflowspeed AS DOUBLE)) AS speed_ratio,
  count(*) FILTER (WHERE r.roadclosure) AS closures
FROM r JOIN b ON b.city_name = r.city
  AND b.record_date = make_timestamp(epoch_us(r.extraction_timestamp_utc)
                                     - epoch_us(r.extraction_timestamp_utc) % 10800000000)
GROUP BY b.maj_weather_description
"""

CITY_DAILY_OVERVIEW_SQL = f"""
WITH w AS ({WEATHER_FACTS_DAILY_SQL}),
t AS (
  SELECT city, CAST(make_timestamp(epoch_us(extraction_timestamp_utc)) AS DATE) AS record_date, count(*) AS readings,
    avg(CASE WHEN currentspeed IS NOT NULL AND freeflowspeed IS NOT NULL AND freeflowspeed > 0
        THEN CAST(currentspeed AS DOUBLE) / CAST(freeflowspeed AS DOUBLE) END) AS speed_ratio,
    count(*) FILTER (WHERE roadclosure) AS closures
  FROM (SELECT DISTINCT * FROM raw_traffic) WHERE city IS NOT NULL GROUP BY ALL
)
SELECT w.country, coalesce(w.city_name, t.city) AS city, coalesce(w.record_date, t.record_date) AS record_date,
  w.avg_temp, w.avg_humidity, t.readings, t.speed_ratio, t.closures
FROM w FULL JOIN t ON w.city_name = t.city AND w.record_date = t.record_date
"""

TRAFFIC_DASHBOARD_SERIES_SQL = """
SELECT city,
  row_number() OVER (PARTITION BY city ORDER BY extraction_timestamp_utc ASC NULLS LAST, id ASC NULLS LAST,
    currentspeed ASC NULLS LAST) AS seq,
  make_timestamp(epoch_us(extraction_timestamp_utc)) AS ts, currentspeed AS value
FROM (SELECT DISTINCT * FROM raw_traffic)
"""
