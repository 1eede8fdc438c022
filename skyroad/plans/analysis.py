"""Tables for analysis: readings with their weather, filled series, alerts, fact history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroad.functions import utc_date
from skyroad.operators.asof import latest_before
from skyroad.plans.traffic_facts import distinct_rows, segment_readings
from skyroad.plans.traffic_reports import CITY_DAILY_OVERVIEW_SQL, PLACED_SQL, city_daily_overview
from skyroad.schemas import RAW_TRAFFIC_COLUMNS, TRAFFIC_SEGMENT
from skyroad.session import prepare
from skyroad.sources.tables import read_table

OBSERVED, EXTRACTED = "data_received_timestamp_utc", "extraction_timestamp_utc"
WET = ("Rain", "Drizzle", "Thunderstorm", "Snow")
MEASURES = ["avg_speed", "avg_freeflowspeed", "avg_traveltime", "avg_confidence", "road_closure_occurances"]
_CARRIED = ["country", "temperature", "wind_speed", "visibility", "weather_main"]


def readings_with_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Each distinct traffic reading with the latest weather observed in its city up to that moment.

    Of several rows for one observation time the last fetched counts, then the smallest
    by its values, NULLs last. Readings without earlier weather keep NULLs.
    """
    filled_first = [part for c in _CARRIED for part in (F.col(c).isNull(), F.col(c))]
    order = F.struct(-F.unix_micros(EXTRACTED), *filled_first)
    events = weather.filter(F.col("city_name").isNotNull() & F.col(OBSERVED).isNotNull()).groupBy("city_name", OBSERVED).agg(
        F.min_by(F.struct(*_CARRIED), order).alias("w")).select("city_name", OBSERVED, "w.*")
    found = latest_before(distinct_rows(readings), events, "city", EXTRACTED, "city_name", OBSERVED, "weather")
    return found.select(*RAW_TRAFFIC_COLUMNS, F.col(f"weather.{OBSERVED}").alias("observed_at"),
                        *[f"weather.{c}" for c in _CARRIED])


def weather_gap_fill_hourly(weather: DataFrame, start: str = "2025-09-01", hours: int = 720) -> DataFrame:
    """Mean temperature of each city and hour of the span; hours between observed ones are interpolated.

    Rows collapse to one per city and hour first, so a city has at most ``hours`` rows
    from there on. Hours before the first and after the last observed one stay NULL.
    """
    begin = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
    hour = F.floor((F.unix_micros(OBSERVED) - begin * 1_000_000) / 3_600_000_000).cast("int")
    observed = weather.select("city_id", hour.alias("h"), "temperature").filter(
        (F.col("h") >= 0) & (F.col("h") < hours) & F.col("city_id").isNotNull() & F.col("temperature").isNotNull()).groupBy(
        "city_id", "h").agg((F.sum("temperature").cast("double") / F.count("*")).alias("seen"))
    grid = observed.select("city_id").distinct().select("city_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h"))
    point = F.when(F.col("seen").isNotNull(), F.struct("h", "seen"))
    in_order = Window.partitionBy("city_id").orderBy("h")
    near = grid.join(observed, ["city_id", "h"], "left").withColumn(
        "p", F.last(point, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.first(point, ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing)))
    line = F.expr("p.seen + (n.seen - p.seen) * (h - p.h) / (n.h - p.h)")
    return near.select(
        "city_id", F.timestamp_seconds(F.lit(begin) + F.col("h") * 3600).alias("hour"),
        F.coalesce("seen", F.when(F.expr("p is not null and n is not null"), line)).alias("temperature"),
        F.expr("seen is null and p is not null and n is not null").alias("filled"))


def segment_congestion_top_daily(readings: DataFrame, coords: DataFrame, top: int = 10) -> DataFrame:
    """Per city and day the road segments with the lowest mean speed ratio, with all ties.

    Means that differ by rounding alone share a rank.
    """
    placed = segment_readings(readings, coords).filter("currentspeed is not null and freeflowspeed > 0")
    ratio = F.col("currentspeed").cast("double") / F.col("freeflowspeed").cast("double")
    daily = placed.groupBy(*TRAFFIC_SEGMENT, utc_date(EXTRACTED).alias("record_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(ratio).alias("speed_ratio"))
    lower = F.expr("count(1) over (partition by city, record_date order by speed_ratio "
                   "range between unbounded preceding and 1e-9D preceding)")
    return daily.withColumn("rank", (lower + 1).cast("int")).filter(F.col("rank") <= top).select(
        "city", "record_date", "rank", "frc", "rough_latitude", "rough_longitude", "readings", "speed_ratio")


def traffic_weather_daily_correlation(weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Per city, how its daily speed ratio goes with the day's temperature and share of wet observations.

    NULL for fewer than two days, or where a quantity hardly varies.
    """
    wet = weather.filter("weather_main is not null").groupBy(
        "country", F.col("city_name").alias("city"), utc_date(OBSERVED).alias("record_date")).agg(
        F.avg(F.col("weather_main").isin(*WET).cast("double")).alias("wet_share"))
    days = city_daily_overview(weather, readings).filter("avg_temp is not null and speed_ratio is not null").join(
        wet, ["country", "city", "record_date"]).withColumn("avg_temp", F.col("avg_temp").cast("double"))
    varies = lambda c: F.max(c) - F.min(c) >= 1e-9

    def correlation(other: str):
        spread = F.stddev_pop("speed_ratio") * F.stddev_pop(other)
        value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("speed_ratio", other), spread)))
        return F.when((F.count("*") > 1) & varies("speed_ratio") & varies(other), value)

    return days.groupBy("country", "city").agg(
        F.count("*").alias("days"), correlation("avg_temp").alias("corr_temperature"),
        correlation("wet_share").alias("corr_wet_share"))


def stale_facts(facts_3h: DataFrame, facts_daily: DataFrame, traffic: DataFrame, weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored facts that are older than the newest staging row of their city and day.

    Of a traffic fact's snapshots only the latest is judged.
    """
    newest = F.max(EXTRACTED).alias("newest_row")
    of_weather = weather.groupBy("country", F.col("city_name").alias("city"), utc_date(OBSERVED).alias("day")).agg(newest)
    of_traffic = readings.groupBy("city", utc_date(EXTRACTED).alias("day")).agg(newest)
    columns = ["fact_table", "country", "city", *TRAFFIC_SEGMENT[1:], "record_date", "load_timestamp", "newest_row"]
    snapshots = traffic.groupBy(*TRAFFIC_SEGMENT, "record_date").agg(F.max("load_timestamp").alias("load_timestamp"))
    absent = {c: F.lit(None).cast(traffic.schema[c].dataType) for c in TRAFFIC_SEGMENT[1:]}
    judged = [
        (facts.withColumnRenamed("city_name", "city").withColumns(absent), of_weather, ["country", "city", "day"], name)
        for facts, name in ((facts_3h, "weather_facts_3h"), (facts_daily, "weather_facts_daily"))]
    judged.append((snapshots.withColumn("country", F.lit(None).cast("string")), of_traffic, ["city", "day"], "traffic_facts"))
    out = [facts.withColumns({"day": utc_date("record_date"), "record_date": F.col("record_date").cast("timestamp"),
                              "fact_table": F.lit(name)}).join(rows, key).filter("load_timestamp < newest_row").select(*columns)
           for facts, rows, key, name in judged]
    return out[0].unionByName(out[1]).unionByName(out[2])


def traffic_fact_history(snapshots: DataFrame) -> DataFrame:
    """Each traffic fact's versions: runs of snapshots with equal measures, and when each was the current one."""
    fact = [*TRAFFIC_SEGMENT, "record_date"]
    loads = Window.partitionBy(*fact).orderBy("load_timestamp")
    measures = F.struct(*MEASURES)
    numbered = distinct_rows(snapshots).withColumns({
        "place": F.row_number().over(loads), "changed": ~F.lag(measures).over(loads).eqNullSafe(measures),
        "last": F.count("*").over(Window.partitionBy(*fact))})
    return numbered.filter("changed").withColumns({
        "valid_to": F.lead("load_timestamp").over(loads),
        "snapshots": (F.coalesce(F.lead("place").over(loads), F.col("last") + 1) - F.col("place")).cast("long")}).select(
        *fact, F.col("load_timestamp").alias("valid_from"), "valid_to", "snapshots", *MEASURES)


# -- runs over a data folder ---------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def readings_with_weather_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic readings with the weather of their city at that moment."""
    return readings_with_weather(*_tables(spark, tables_dir, "raw_traffic", "raw_weather"))


def weather_gap_fill_hourly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperatures of September 2025 per weather city, gaps filled."""
    return weather_gap_fill_hourly(*_tables(spark, tables_dir, "raw_weather"))


def segment_congestion_top_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most congested road segments of each city and day."""
    return segment_congestion_top_daily(*_tables(spark, tables_dir, "raw_traffic", "raw_coord"))


def traffic_weather_daily_correlation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the correlation of daily traffic speeds with the weather."""
    return traffic_weather_daily_correlation(*_tables(spark, tables_dir, "raw_weather", "raw_traffic"))


def stale_fact_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts that a refresh should recompute."""
    return stale_facts(*_tables(spark, tables_dir, "weather_facts_3h_stored", "weather_facts_daily_stored",
                                "traffic_facts_stored", "raw_weather", "raw_traffic"))


def traffic_fact_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of the stored traffic facts."""
    return traffic_fact_history(*_tables(spark, tables_dir, "traffic_facts_stored"))


# -- the same results in DuckDB's SQL --------------------------------------------------

READINGS_WITH_WEATHER_SQL = """
WITH w AS (
  SELECT city_name, data_received_timestamp_utc AS observed_at, country, temperature, wind_speed, visibility, weather_main
  FROM raw_weather WHERE city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_name, data_received_timestamp_utc ORDER BY extraction_timestamp_utc DESC,
    country NULLS LAST, temperature NULLS LAST, wind_speed NULLS LAST, visibility NULLS LAST, weather_main NULLS LAST) = 1
)
SELECT r.* REPLACE (make_timestamp(epoch_us(r.extraction_timestamp_utc)) AS extraction_timestamp_utc),
  make_timestamp(epoch_us(w.observed_at)) AS observed_at, w.country, w.temperature, w.wind_speed, w.visibility, w.weather_main
FROM (SELECT DISTINCT * FROM raw_traffic) r
ASOF LEFT JOIN w ON r.city = w.city_name AND r.extraction_timestamp_utc >= w.observed_at
"""

WEATHER_GAP_FILL_HOURLY_SQL = """
WITH o AS (
  SELECT city_id, (epoch_us(data_received_timestamp_utc) - 1756684800000000) // 3600000000 AS h,
    CAST(sum(temperature) AS DOUBLE) / count(*) AS t
  FROM raw_weather WHERE city_id IS NOT NULL AND temperature IS NOT NULL
    AND epoch_us(data_received_timestamp_utc) >= 1756684800000000
    AND epoch_us(data_received_timestamp_utc) < 1756684800000000 + 720 * 3600000000
  GROUP BY ALL
),
g AS (SELECT city_id, h FROM (SELECT DISTINCT city_id FROM o), range(720) r(h)),
p AS (SELECT g.city_id, g.h, o.h AS ph, o.t AS pt FROM g ASOF LEFT JOIN o ON g.city_id = o.city_id AND g.h >= o.h),
n AS (SELECT p.*, o.h AS nh, o.t AS nt FROM p ASOF LEFT JOIN o ON p.city_id = o.city_id AND p.h <= o.h)
SELECT city_id, make_timestamp(1756684800000000 + h * 3600000000) AS hour,
  CASE WHEN ph = h THEN pt ELSE pt + (nt - pt) * (h - ph) / (nh - ph) END AS temperature,
  ph IS NOT NULL AND nh IS NOT NULL AND ph <> h AS filled
FROM n
"""

SEGMENT_CONGESTION_TOP_DAILY_SQL = f"""
WITH d AS (
  SELECT city, CAST(make_timestamp(epoch_us(extraction_timestamp_utc)) AS DATE) AS record_date, frc, rough_latitude,
    rough_longitude, count(*) AS readings, avg(CAST(currentspeed AS DOUBLE) / CAST(freeflowspeed AS DOUBLE)) AS speed_ratio
  FROM ({PLACED_SQL}) WHERE currentspeed IS NOT NULL AND freeflowspeed > 0 GROUP BY ALL
),
k AS (
  SELECT a.*, (SELECT count(*) FROM d b WHERE b.city = a.city AND b.record_date = a.record_date
               AND b.speed_ratio < a.speed_ratio - 1e-9) + 1 AS rank FROM d a
)
SELECT city, record_date, CAST(rank AS INTEGER) AS rank, frc, rough_latitude, rough_longitude, readings, speed_ratio
FROM k WHERE rank <= 10
"""

TRAFFIC_WEATHER_DAILY_CORRELATION_SQL = f"""
WITH s AS (
  SELECT country, city_name AS city, CAST(make_timestamp(epoch_us(data_received_timestamp_utc)) AS DATE) AS record_date,
    avg(CASE WHEN weather_main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow') THEN 1.0 ELSE 0.0 END) AS wet_share
  FROM raw_weather WHERE weather_main IS NOT NULL GROUP BY ALL
),
d AS (SELECT * FROM ({CITY_DAILY_OVERVIEW_SQL}) JOIN s USING (country, city, record_date)
      WHERE avg_temp IS NOT NULL AND speed_ratio IS NOT NULL)
SELECT country, city, count(*) AS days,
  CASE WHEN count(*) > 1 AND max(speed_ratio) - min(speed_ratio) >= 1e-9 AND max(avg_temp) - min(avg_temp) >= 1e-9
    THEN corr(speed_ratio, avg_temp) END AS corr_temperature,
  CASE WHEN count(*) > 1 AND max(speed_ratio) - min(speed_ratio) >= 1e-9 AND max(wet_share) - min(wet_share) >= 1e-9
    THEN corr(speed_ratio, wet_share) END AS corr_wet_share
FROM d GROUP BY ALL
"""

_STALE_WEATHER = """
SELECT '{name}' AS fact_table, country, city_name AS city, NULL AS frc, NULL AS rough_latitude, NULL AS rough_longitude,
  make_timestamp(epoch_us(CAST(f.record_date AS TIMESTAMP))) AS record_date, make_timestamp(epoch_us(load_timestamp)) AS load_timestamp,
  make_timestamp(newest) AS newest_row
FROM {name}_stored f JOIN w USING (country, city_name)
WHERE w.day = CAST(make_timestamp(epoch_us(CAST(f.record_date AS TIMESTAMP))) AS DATE) AND epoch_us(load_timestamp) < newest
"""

STALE_FACT_REPORT_SQL = f"""
WITH w AS (
  SELECT country, city_name, CAST(make_timestamp(epoch_us(data_received_timestamp_utc)) AS DATE) AS day,
    max(epoch_us(extraction_timestamp_utc)) AS newest FROM raw_weather GROUP BY ALL
),
t AS (
  SELECT city, CAST(make_timestamp(epoch_us(extraction_timestamp_utc)) AS DATE) AS day,
    max(epoch_us(extraction_timestamp_utc)) AS newest FROM raw_traffic GROUP BY ALL
),
f AS (
  SELECT city, frc, rough_latitude, rough_longitude, epoch_us(record_date) AS record_us, max(epoch_us(load_timestamp)) AS load_us
  FROM traffic_facts_stored GROUP BY ALL
)
{_STALE_WEATHER.format(name="weather_facts_3h")}
UNION ALL
{_STALE_WEATHER.format(name="weather_facts_daily")}
UNION ALL
SELECT 'traffic_facts', NULL, city, frc, rough_latitude, rough_longitude, make_timestamp(record_us), make_timestamp(load_us),
  make_timestamp(newest)
FROM f JOIN t USING (city) WHERE t.day = CAST(make_timestamp(record_us) AS DATE) AND load_us < newest
"""

TRAFFIC_FACT_HISTORY_SQL = """
WITH s AS (
  SELECT *, row(avg_speed, avg_freeflowspeed, avg_traveltime, avg_confidence, road_closure_occurances) AS m FROM traffic_facts_stored
),
c AS (
  SELECT *, lag(load_timestamp) OVER k IS NULL OR m IS DISTINCT FROM lag(m) OVER k AS changed FROM s
  WINDOW k AS (PARTITION BY city, frc, rough_latitude, rough_longitude, record_date ORDER BY load_timestamp)
),
v AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY city, frc, rough_latitude, rough_longitude, record_date
    ORDER BY load_timestamp) AS version FROM c
),
g AS (
  SELECT city, frc, rough_latitude, rough_longitude, record_date, version, min(load_timestamp) AS valid_from, count(*) AS snapshots,
    any_value(m) AS m, first(avg_speed) AS avg_speed, first(avg_freeflowspeed) AS avg_freeflowspeed,
    first(avg_traveltime) AS avg_traveltime, first(avg_confidence) AS avg_confidence,
    first(road_closure_occurances) AS road_closure_occurances
  FROM v GROUP BY ALL
)
SELECT city, frc, rough_latitude, rough_longitude, make_timestamp(epoch_us(record_date)) AS record_date,
  make_timestamp(epoch_us(valid_from)) AS valid_from,
  make_timestamp(epoch_us(lead(valid_from) OVER (PARTITION BY city, frc, rough_latitude, rough_longitude, record_date
    ORDER BY version))) AS valid_to,
  snapshots, avg_speed, avg_freeflowspeed, avg_traveltime, avg_confidence, road_closure_occurances
FROM g
"""
