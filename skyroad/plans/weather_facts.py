"""Weather rollups: 3-hour and daily facts per city.

Both rollups read the weather staging table once. The 3-hour job aggregates
in two levels: first per (city, bucket, condition), which yields the
condition counts for the majority and partial sums for the means, then per
(city, bucket). Partial aggregation runs before each shuffle, so a city that
holds a third of all rows still sends only a handful of rows per map task,
and no join between a metrics branch and a majority branch is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad import schemas
from skyroad.functions import (
    day_partition_filter,
    day_range_filter,
    exact_sum,
    rounded_avg,
    time_bucket,
    truncated_avg,
    truncated_quotient,
    utc_date,
)
from skyroad.operators.ranking import majority_of
from skyroad.session import prepare, ts_literal
from skyroad.sources.tables import read_table

# Load instant of the September 2025 backfill; pass run_ts to stamp another run.
BACKFILL_RUN_TS = "2025-10-05 00:00:00"

CITY_KEY = ["country", "city_name"]
# Day partition column of staging tables written by the ingest jobs.
STAGING_DAY_PARTITION = "obs_date"
FACT_MEASURES_3H = [
    "avg_temp",
    "avg_humidity",
    "maj_weather_description",
    "avg_wind_speed",
    "avg_visibility",
    "is_dark",
]

# Dawn starts this many minutes before sunrise; twilight ends this many after sunset.
DAWN_MINUTES = 60
TWILIGHT_MINUTES = 80


def daylight_phase(t: Column, sunrise: Column, sunset: Column) -> Column:
    """Label a bucket start: 1 dawn, 2 twilight, 3 dark, else 0 daylight.

    The first true rule wins; a comparison with a NULL sun time is false, so a
    bucket without sun times is daylight.
    """
    dawn = sunrise - F.make_dt_interval(mins=F.lit(DAWN_MINUTES))
    dusk = sunset + F.make_dt_interval(mins=F.lit(TWILIGHT_MINUTES))
    return (
        F.when((t >= dawn) & (t < sunrise), F.lit(1))
        .when((t >= sunset) & (t <= dusk), F.lit(2))
        .when((t < dawn) | (t > dusk), F.lit(3))
        .otherwise(F.lit(0))
    )


def _keyed_rows(raw: DataFrame, ds: str | dt.date | None) -> DataFrame:
    ts = F.col("data_received_timestamp_utc")
    rows = raw.filter(
        F.col("country").isNotNull()
        & F.col("city_name").isNotNull()
        & ts.isNotNull()
        & day_range_filter(ts, ds)
    )
    return day_partition_filter(rows, STAGING_DAY_PARTITION, ds)


def weather_facts_3h(raw: DataFrame, run_ts=BACKFILL_RUN_TS, ds: str | dt.date | None = None) -> DataFrame:
    """3-hour facts per (country, city_name, bucket start).

    Exact means cut toward zero (temperature, humidity and visibility at one
    decimal, wind at two), the majority condition with NULL as a candidate,
    and the daylight phase of the bucket start against the bucket's latest
    sunrise and sunset. Every staging row counts, repeats included. ``ds``
    limits the run to one UTC observation day; ``None`` processes every day.
    """
    rows = _keyed_rows(raw, ds).withColumn("record_date", time_bucket("data_received_timestamp_utc", 3))
    bucket_key = [*CITY_KEY, "record_date"]
    per_condition = rows.groupBy(*bucket_key, "weather_description").agg(
        exact_sum("temperature").alias("s_temp"),
        F.count("temperature").alias("c_temp"),
        exact_sum("humidity").alias("s_hum"),
        F.count("humidity").alias("c_hum"),
        exact_sum("wind_speed").alias("s_wind"),
        F.count("wind_speed").alias("c_wind"),
        exact_sum("visibility").alias("s_vis"),
        F.count("visibility").alias("c_vis"),
        F.max("sunrise_utc").alias("sunrise_utc"),
        F.max("sunset_utc").alias("sunset_utc"),
        F.count(F.lit(1)).alias("n"),
    )
    per_bucket = per_condition.groupBy(*bucket_key).agg(
        truncated_quotient(F.sum("s_temp"), F.sum("c_temp"), 1).alias("avg_temp"),
        truncated_quotient(F.sum("s_hum"), F.sum("c_hum"), 1).alias("avg_humidity"),
        majority_of("weather_description", "n").alias("maj_weather_description"),
        truncated_quotient(F.sum("s_wind"), F.sum("c_wind"), 2).alias("avg_wind_speed"),
        truncated_quotient(F.sum("s_vis"), F.sum("c_vis"), 1).alias("avg_visibility"),
        F.max("sunrise_utc").alias("sunrise_utc"),
        F.max("sunset_utc").alias("sunset_utc"),
    )
    t = F.col("record_date")
    return per_bucket.select(
        *bucket_key,
        "avg_temp",
        "avg_humidity",
        "maj_weather_description",
        "avg_wind_speed",
        "avg_visibility",
        ts_literal(run_ts).alias("load_timestamp"),
        daylight_phase(t, F.col("sunrise_utc"), F.col("sunset_utc")).cast("int").alias("is_dark"),
    )


def weather_facts_daily(raw: DataFrame, run_ts=BACKFILL_RUN_TS, ds: str | dt.date | None = None) -> DataFrame:
    """Daily facts per (country, city_name, UTC date of observation).

    Truncated exact means of temperature (1 decimal) and wind (2), least
    ``temp_min`` and greatest ``temp_max``, and humidity and visibility means
    rounded half away from zero to integers. Computed from staging rows, not
    from 3-hour facts, so a mean of means never creeps in. The load time is
    cut to the second.
    """
    rows = _keyed_rows(raw, ds).withColumn("record_date", utc_date("data_received_timestamp_utc"))
    return rows.groupBy(*CITY_KEY, "record_date").agg(
        truncated_avg("temperature", 1).alias("avg_temp"),
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
        rounded_avg("humidity").alias("avg_humidity"),
        truncated_avg("wind_speed", 2).alias("avg_wind_speed"),
        rounded_avg("visibility").alias("avg_visibility"),
        F.date_trunc("second", ts_literal(run_ts)).alias("load_timestamp"),
    )


def key_violations(raw: DataFrame, ds: str | dt.date | None = None) -> DataFrame:
    """Staging rows a daily load refuses: a NULL country or city name."""
    ts = F.col("data_received_timestamp_utc")
    bad = F.col("country").isNull() | F.col("city_name").isNull()
    return (
        raw.filter(bad & day_range_filter(ts, ds))
        .withColumn(
            "violation",
            F.when(F.col("country").isNull(), F.lit("null_country")).otherwise(F.lit("null_city_name")),
        )
    )


# -- runs over a data folder --------------------------------------------------


def weather_facts_3h_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS, ds=None) -> DataFrame:
    """3-hour weather facts over the folder's weather staging table."""
    prepare(spark)
    return weather_facts_3h(read_table(spark, tables_dir, "raw_weather"), run_ts, ds)


def weather_facts_daily_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS, ds=None) -> DataFrame:
    """Daily weather facts over the folder's weather staging table."""
    prepare(spark)
    return weather_facts_daily(read_table(spark, tables_dir, "raw_weather"), run_ts, ds)


FACTS_3H_COLUMNS = [f.name for f in schemas.WEATHER_FACTS_3H.fields]
FACTS_DAILY_COLUMNS = [f.name for f in schemas.WEATHER_FACTS_DAILY.fields]


# DuckDB statement of the 3-hour facts over the staging table, used by the
# tests as an independent check. Means use exact integer arithmetic on
# micro-units; ``//`` on integers cuts toward zero.
WEATHER_FACTS_3H_SQL = """
WITH rows AS (
  SELECT *,
    epoch_us(data_received_timestamp_utc) AS t_us,
    epoch_us(data_received_timestamp_utc) - epoch_us(data_received_timestamp_utc) % 10800000000 AS b_us
  FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
),
metrics AS (
  SELECT country, city_name, b_us,
    CAST(sum(CAST(CAST(temperature AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(temperature) * 1000000) AS DECIMAL(18,1)) / 10 AS avg_temp,
    CAST(sum(CAST(humidity AS HUGEINT)) * 10 // count(humidity) AS DECIMAL(18,1)) / 10 AS avg_humidity,
    CAST(sum(CAST(CAST(wind_speed AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 // (count(wind_speed) * 1000000) AS DECIMAL(18,2)) / 100 AS avg_wind_speed,
    CAST(sum(CAST(visibility AS HUGEINT)) * 10 // count(visibility) AS DECIMAL(18,1)) / 10 AS avg_visibility,
    epoch_us(max(sunrise_utc)) AS rise_us,
    epoch_us(max(sunset_utc)) AS set_us
  FROM rows GROUP BY country, city_name, b_us
),
counts AS (
  SELECT country, city_name, b_us, weather_description, count(*) AS n
  FROM rows GROUP BY country, city_name, b_us, weather_description
),
majority AS (
  SELECT country, city_name, b_us, weather_description AS maj_weather_description
  FROM counts
  QUALIFY row_number() OVER (PARTITION BY country, city_name, b_us
                             ORDER BY n DESC, weather_description IS NULL, weather_description) = 1
)
SELECT m.country, m.city_name, make_timestamp(m.b_us) AS record_date,
  avg_temp, avg_humidity, maj_weather_description, avg_wind_speed, avg_visibility,
  TIMESTAMP '2025-10-05 00:00:00' AS load_timestamp,
  CAST(CASE
    WHEN m.b_us >= rise_us - 3600000000 AND m.b_us < rise_us THEN 1
    WHEN m.b_us >= set_us AND m.b_us <= set_us + 4800000000 THEN 2
    WHEN m.b_us < rise_us - 3600000000 OR m.b_us > set_us + 4800000000 THEN 3
    ELSE 0 END AS INTEGER) AS is_dark
FROM metrics m JOIN majority j USING (country, city_name, b_us)
"""

# DuckDB statement of the daily facts; halves round away from zero through
# ``(2s + sign(s) c) // 2c`` on integer sums.
WEATHER_FACTS_DAILY_SQL = """
WITH rows AS (
  SELECT *, CAST(make_timestamp(epoch_us(data_received_timestamp_utc)) AS DATE) AS d
  FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
),
sums AS (
  SELECT country, city_name, d,
    sum(CAST(CAST(temperature AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) AS s_t, count(temperature) AS c_t,
    min(temp_min) AS min_temp, max(temp_max) AS max_temp,
    sum(CAST(humidity AS HUGEINT)) AS s_h, count(humidity) AS c_h,
    sum(CAST(CAST(wind_speed AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) AS s_w, count(wind_speed) AS c_w,
    sum(CAST(visibility AS HUGEINT)) AS s_v, count(visibility) AS c_v
  FROM rows GROUP BY country, city_name, d
)
SELECT country, city_name, d AS record_date,
  CAST(s_t * 10 // (c_t * 1000000) AS DECIMAL(18,1)) / 10 AS avg_temp,
  min_temp, max_temp,
  CAST((2 * s_h + sign(s_h) * c_h) // (2 * c_h) AS INTEGER) AS avg_humidity,
  CAST(s_w * 100 // (c_w * 1000000) AS DECIMAL(18,2)) / 100 AS avg_wind_speed,
  CAST((2 * s_v + sign(s_v) * c_v) // (2 * c_v) AS INTEGER) AS avg_visibility,
  TIMESTAMP '2025-10-05 00:00:00' AS load_timestamp
FROM sums
"""


# -- the rollup's building blocks as queries -----------------------------------------------

# A logical day used by the single-day examples; any UTC date works.
EXAMPLE_DAY = "2025-09-14"


def logical_day_rows_run(spark: SparkSession, tables_dir: str, ds: str = EXAMPLE_DAY) -> DataFrame:
    """Staging rows observed on one UTC day; the range reaches the Parquet scan."""
    prepare(spark)
    raw = read_table(spark, tables_dir, "raw_weather")
    return raw.filter(day_range_filter("data_received_timestamp_utc", ds))


def bucket_rows(raw: DataFrame) -> DataFrame:
    """Keyed staging rows with their 3-hour bucket as ``record_date``."""
    return _keyed_rows(raw, None).withColumn("record_date", time_bucket("data_received_timestamp_utc", 3))


def weather_metrics_3h(raw: DataFrame) -> DataFrame:
    """Per bucket: truncated means and the latest sun times, without the majority."""
    return bucket_rows(raw).groupBy(*CITY_KEY, "record_date").agg(
        truncated_avg("temperature", 1).alias("avg_temp"),
        truncated_avg("humidity", 1).alias("avg_humidity"),
        truncated_avg("wind_speed", 2).alias("avg_wind_speed"),
        truncated_avg("visibility", 1).alias("avg_visibility"),
        F.max("sunrise_utc").alias("sunrise_utc"),
        F.max("sunset_utc").alias("sunset_utc"),
    )


def weather_metrics_3h_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-hour metrics per city and bucket."""
    prepare(spark)
    return weather_metrics_3h(read_table(spark, tables_dir, "raw_weather"))


def majority_description_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority weather description per city and 3-hour bucket (NULL a candidate)."""
    from skyroad.operators.ranking import majority_value

    prepare(spark)
    rows = bucket_rows(read_table(spark, tables_dir, "raw_weather"))
    return majority_value(rows, [*CITY_KEY, "record_date"], "weather_description")


def description_count_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed staging row with the number of rows sharing its bucket and description.

    Counts are an aggregate joined back on the key instead of a window over
    raw rows, so adaptive execution can split a hot city's join partitions.
    """
    prepare(spark)
    rows = bucket_rows(read_table(spark, tables_dir, "raw_weather"))
    key = [*CITY_KEY, "record_date", "weather_description"]
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("desc_count"))
    match = [rows[k].eqNullSafe(counts[k]) for k in key]
    return rows.join(counts, match).select(rows["*"], counts["desc_count"])


def distinct_on_description_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-1 description per bucket by count, the ``DISTINCT ON`` shape.

    Rows are counted first, so the per-bucket ordering only sees one row per
    (bucket, description).
    """
    from skyroad.operators.ranking import first_per_key

    prepare(spark)
    rows = bucket_rows(read_table(spark, tables_dir, "raw_weather"))
    key = [*CITY_KEY, "record_date"]
    counted = rows.groupBy(*key, "weather_description").agg(F.count(F.lit(1)).alias("desc_count"))
    order = [F.col("desc_count").desc(), F.col("weather_description").isNull(), F.col("weather_description")]
    return first_per_key(counted, key, order).withColumnRenamed("weather_description", "maj_weather_description")


def metrics_majority_join_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics joined to the majority on (country, city, bucket); NULL keys drop out."""
    metrics = weather_metrics_3h_run(spark, tables_dir)
    majority = majority_description_run(spark, tables_dir)
    return metrics.join(majority, [*CITY_KEY, "record_date"], "inner")


def complete_days_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of city-days whose 23 o'clock fetch has landed."""
    prepare(spark)
    raw = read_table(spark, tables_dir, "raw_weather")
    ext = F.col("extraction_timestamp_utc")
    done = raw.filter(F.hour(ext) == 23).select("country", "city_name", F.to_date(ext).alias("_day")).distinct()
    rows = raw.withColumn("_day", utc_date("data_received_timestamp_utc"))
    return rows.join(done, ["country", "city_name", "_day"], "left_semi").select(*raw.columns)


def _weather_sql_columns() -> str:
    return ", ".join(f"make_timestamp(epoch_us({c})) AS {c}" if c.endswith("_utc") else c
                     for c in schemas.RAW_WEATHER_COLUMNS)


# DuckDB statements of the building-block queries, used by the tests.
LOGICAL_DAY_ROWS_SQL = f"""
SELECT {_weather_sql_columns()} FROM raw_weather
WHERE epoch_us(data_received_timestamp_utc) >= 1757808000000000
  AND epoch_us(data_received_timestamp_utc) < 1757894400000000
"""

TABLE_SCAN_SQL = f"SELECT {_weather_sql_columns()} FROM raw_weather"

WEATHER_METRICS_3H_SQL = """
WITH rows AS (
  SELECT *, epoch_us(data_received_timestamp_utc) - epoch_us(data_received_timestamp_utc) % 10800000000 AS b_us
  FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
)
SELECT country, city_name, make_timestamp(b_us) AS record_date,
  CAST(sum(CAST(CAST(temperature AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(temperature) * 1000000)
    AS DECIMAL(18,1)) / 10 AS avg_temp,
  CAST(sum(CAST(humidity AS HUGEINT)) * 10 // count(humidity) AS DECIMAL(18,1)) / 10 AS avg_humidity,
  CAST(sum(CAST(CAST(wind_speed AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100 // (count(wind_speed) * 1000000)
    AS DECIMAL(18,2)) / 100 AS avg_wind_speed,
  CAST(sum(CAST(visibility AS HUGEINT)) * 10 // count(visibility) AS DECIMAL(18,1)) / 10 AS avg_visibility,
  make_timestamp(epoch_us(max(sunrise_utc))) AS sunrise_utc,
  make_timestamp(epoch_us(max(sunset_utc))) AS sunset_utc
FROM rows GROUP BY country, city_name, b_us
"""

MAJORITY_DESCRIPTION_SQL = """
WITH c AS (
  SELECT country, city_name,
    make_timestamp(epoch_us(data_received_timestamp_utc) - epoch_us(data_received_timestamp_utc) % 10800000000)
      AS record_date,
    weather_description, count(*) AS n
  FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
  GROUP BY ALL
)
SELECT country, city_name, record_date, weather_description AS maj_weather_description FROM c
QUALIFY row_number() OVER (PARTITION BY country, city_name, record_date
                           ORDER BY n DESC, weather_description IS NULL, weather_description) = 1
"""

DISTINCT_ON_DESCRIPTION_SQL = """
WITH c AS (
  SELECT country, city_name,
    make_timestamp(epoch_us(data_received_timestamp_utc) - epoch_us(data_received_timestamp_utc) % 10800000000)
      AS record_date,
    weather_description, count(*) AS desc_count
  FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
  GROUP BY ALL
)
SELECT country, city_name, record_date, weather_description AS maj_weather_description, desc_count FROM c
QUALIFY row_number() OVER (PARTITION BY country, city_name, record_date
                           ORDER BY desc_count DESC, weather_description IS NULL, weather_description) = 1
"""

METRICS_MAJORITY_JOIN_SQL = f"""
SELECT m.*, j.maj_weather_description
FROM ({WEATHER_METRICS_3H_SQL}) m JOIN ({MAJORITY_DESCRIPTION_SQL}) j USING (country, city_name, record_date)
"""

COMPLETE_DAYS_SQL = f"""
WITH done AS (
  SELECT DISTINCT country, city_name, CAST(make_timestamp(epoch_us(extraction_timestamp_utc)) AS DATE) AS d
  FROM raw_weather WHERE hour(make_timestamp(epoch_us(extraction_timestamp_utc))) = 23
)
SELECT {_weather_sql_columns()} FROM raw_weather r
WHERE EXISTS (SELECT 1 FROM done WHERE done.country = r.country AND done.city_name = r.city_name
              AND done.d = CAST(make_timestamp(epoch_us(r.data_received_timestamp_utc)) AS DATE))
"""
