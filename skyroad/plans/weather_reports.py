"""Reports over the weather staging table and the weather facts.

Each report is one DataFrame plan over the staging rows. Groupings use
aggregates with map-side combining; "first row per key" picks use
``min_by``/``max_by`` aggregates rather than windows, so a city holding a
large share of the rows never lands in a single task; per-group numbering uses
the range-partitioned operator in :mod:`skyroad.operators.sequence`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad import schemas
from skyroad.functions import (
    seconds_between,
    time_bucket,
    truncated_avg,
    utc_date,
)
from skyroad.operators.quantiles import rank_quantiles
from skyroad.operators.ranking import competition_rank
from skyroad.operators.sequence import number_within
from skyroad.plans.weather_facts import (
    BACKFILL_RUN_TS,
    FACT_MEASURES_3H,
    WEATHER_FACTS_3H_SQL,
    WEATHER_FACTS_DAILY_SQL,
    weather_facts_3h,
    weather_facts_daily,
)
from skyroad.session import prepare
from skyroad.sources.tables import read_table

OBSERVED = "data_received_timestamp_utc"
EXTRACTED = "extraction_timestamp_utc"

# Main conditions that count as a wet observation.
WET_CONDITIONS = ["Rain", "Drizzle", "Thunderstorm", "Snow"]


def _ascending_key(columns: list[str]) -> list[Column]:
    """Struct fields ordering rows by ``columns`` ascending, NULLs last."""
    out: list[Column] = []
    for c in columns:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def _descending_time(c: str) -> Column:
    return -F.coalesce(F.unix_micros(F.col(c)), F.lit(-(2**62)))


# -- staging hygiene ---------------------------------------------------------------


def staging_dedup(raw: DataFrame) -> DataFrame:
    """One row per observation (city_id, observation time), the latest fetched.

    NULL is a value of its own in either key part. Ties on fetch time go to
    the row smallest in the other columns in table order, NULLs last.
    """
    key = ["city_id", OBSERVED]
    others = [c for c in schemas.RAW_WEATHER_COLUMNS if c not in key and c != EXTRACTED]
    rank = F.struct(_descending_time(EXTRACTED), *_ascending_key(others))
    row = F.struct(*[F.col(c) for c in schemas.RAW_WEATHER_COLUMNS])
    picked = raw.groupBy(*key).agg(F.min_by(row, rank).alias("_row"))
    return picked.select("_row.*")


def city_dimension(raw: DataFrame) -> DataFrame:
    """One row per city id: names, countries, rows, observed range, conflict flag."""
    dim = raw.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.array_sort(F.collect_set("city_name")).alias("names"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(OBSERVED).alias("first_seen"),
        F.max(OBSERVED).alias("last_seen"),
    )
    return dim.withColumn("conflict", (F.size("names") > 1) | (F.size("countries") > 1))


def duplicate_observation_report(raw: DataFrame) -> DataFrame:
    """Per city id: rows, observations, refetched observations, identical extra rows."""
    cities = raw.filter(F.col("city_id").isNotNull())
    copies = cities.groupBy(*schemas.RAW_WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_obs = copies.groupBy("city_id", OBSERVED).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_obs.groupBy("city_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("variants") > 1, F.lit(1))).alias("refetched_observations"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("identical_extra_rows"),
    )


# -- fetch delays ----------------------------------------------------------------------


def _lagged(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col(OBSERVED).isNotNull() & F.col(EXTRACTED).isNotNull())


def extraction_lag_stats(raw: DataFrame) -> DataFrame:
    """Per city and observation day: count, min, max and mean fetch delay in seconds."""
    lag = seconds_between(EXTRACTED, OBSERVED)
    return (
        _lagged(raw)
        .withColumn("lag", lag)
        .groupBy("country", "city_name", utc_date(OBSERVED).alias("record_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("lag").alias("min_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.avg("lag").cast("double").alias("mean_lag_s"),
        )
    )


def extraction_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city id: approximate median and 95th percentile of the fetch delay.

    ``percentile_approx`` keeps a mergeable sketch per task, so the rank error
    stays within ``1/accuracy`` of the row count whatever the city's size;
    repeated rows (tied lags) are handled by :func:`rank_quantiles`.
    """
    lag = (F.unix_micros(F.col(EXTRACTED)) - F.unix_micros(F.col(OBSERVED))) / F.lit(1_000_000.0)
    lags = _lagged(raw).filter(F.col("city_id").isNotNull()).select("city_id", lag.alias("lag"))
    return rank_quantiles(lags, ["city_id"], "lag", [0.5, 0.95], ["p50_lag_s", "p95_lag_s"], accuracy=accuracy)


def distinct_observations_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per observation day: exact rows and an estimate of distinct observations.

    The estimate is a HyperLogLog++ sketch merged across tasks; ``rsd`` is
    its relative standard deviation.
    """
    obs = F.struct(F.col("city_id"), F.col(OBSERVED))
    return (
        raw.filter(F.col(OBSERVED).isNotNull())
        .groupBy(utc_date(OBSERVED).alias("record_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(obs, rsd).alias("approx_observations"))
    )


def late_arrival_audit(raw: DataFrame, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Per city and day: late rows, their worst delay, and 3-hour facts they changed.

    A row is late when it was fetched at or after the midnight ending its
    observation day. Only city-days holding a late row can change, so the
    two fact versions (on-time rows only, all rows) are computed for those
    city-days alone.
    """
    keyed = raw.filter(F.col("country").isNotNull() & F.col("city_name").isNotNull() & F.col(OBSERVED).isNotNull())
    day = utc_date(OBSERVED)
    day_end = F.timestamp_micros(F.unix_micros(time_bucket(OBSERVED, 24)) + F.lit(86_400_000_000))
    rows = keyed.withColumn("record_date", day).withColumn("late", F.col(EXTRACTED) >= day_end)
    delay = F.floor(
        (F.unix_micros(F.col(EXTRACTED)) - F.unix_micros(F.col(OBSERVED))) / F.lit(1_000_000)
    )
    per_day = rows.groupBy("country", "city_name", "record_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"),
        F.max(F.when(F.col("late"), delay)).cast("bigint").alias("max_delay_s"),
    )
    late_days = per_day.filter(F.col("late_rows") > 0).select("country", "city_name", "record_date")
    touched = rows.join(late_days, ["country", "city_name", "record_date"], "left_semi")
    all_facts = weather_facts_3h(touched.drop("record_date", "late"), run_ts)
    on_time = weather_facts_3h(touched.filter(~F.col("late")).drop("record_date", "late"), run_ts)
    key = ["country", "city_name", "record_date"]
    a = all_facts.select(*key, F.struct(*FACT_MEASURES_3H).alias("m_all"))
    b = on_time.select(*key, F.struct(*FACT_MEASURES_3H).alias("m_on"))
    diff = a.join(b, key, "full").filter(~F.col("m_all").eqNullSafe(F.col("m_on")))
    changed = diff.groupBy("country", "city_name", utc_date("record_date").alias("record_date")).agg(
        F.count(F.lit(1)).cast("int").alias("changed_buckets")
    )
    return per_day.join(changed, key, "left").select(
        *key, "rows", "late_rows", "max_delay_s",
        F.coalesce(F.col("changed_buckets"), F.lit(0)).alias("changed_buckets"),
    )


def polling_gap_report(raw: DataFrame, start: str = "2025-09-01", hours: int = 720) -> DataFrame:
    """Per city id: uncovered hours of a span and the longest run of them.

    Observations collapse to distinct (city, hour index) pairs first, so each
    city contributes at most ``hours`` rows to the gap computation.
    """
    begin = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    begin_us = int((begin - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    h = F.floor((F.unix_micros(F.col(OBSERVED)) - F.lit(begin_us)) / F.lit(3_600_000_000)).cast("int")
    covered = (
        raw.filter(F.col("city_id").isNotNull() & F.col(OBSERVED).isNotNull())
        .select("city_id", h.alias("h"))
        .filter((F.col("h") >= 0) & (F.col("h") < hours))
        .distinct()
    )
    # Each covered hour closes the gap since the previous covered hour; the
    # tail after the last covered hour is one more gap.
    hour_list = covered.groupBy("city_id").agg(F.array_sort(F.collect_list("h")).alias("hs"))
    with_edges = hour_list.select(
        "city_id",
        F.size("hs").alias("n"),
        F.concat(F.array(F.lit(-1)), "hs", F.array(F.lit(hours))).alias("edges"),
    )
    gaps = with_edges.select(
        "city_id",
        "n",
        F.expr(
            "transform(sequence(1, size(edges) - 1), i -> named_struct("
            "'len', edges[i] - edges[i - 1] - 1, 'start', edges[i - 1] + 1))"
        ).alias("gaps"),
    )
    longest = F.aggregate(
        "gaps",
        F.struct(F.lit(0).alias("len"), F.lit(None).cast("int").alias("start")),
        lambda acc, g: F.when(g["len"] > acc["len"], g).otherwise(acc),
    )
    begin_lit = F.lit(begin)
    return gaps.select(
        "city_id",
        (F.lit(hours) - F.col("n")).cast("int").alias("missing_hours"),
        longest["len"].cast("int").alias("longest_gap_hours"),
        F.when(longest["len"] > 0, begin_lit + F.make_dt_interval(hours=longest["start"])).alias("longest_gap_start"),
    )


# -- summaries -------------------------------------------------------------------------


def weather_monthly_summary(raw: DataFrame) -> DataFrame:
    """Per city and calendar month: temperature range, truncated mean, rows, wet rows."""
    keyed = raw.filter(F.col("country").isNotNull() & F.col("city_name").isNotNull() & F.col(OBSERVED).isNotNull())
    month = F.trunc(utc_date(OBSERVED), "month")
    return keyed.groupBy("country", "city_name", month.alias("month")).agg(
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
        truncated_avg("temperature", 1).alias("avg_temp"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("weather_main").isin(*WET_CONDITIONS), F.lit(1))).alias("wet_rows"),
    )


def warmest_cities_daily_top(daily_facts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the cities ranked ``k`` or better by mean temperature, ties kept.

    The rank filter is planned with a per-task group limit, so each task keeps
    only its top candidates per day before the final ranking.
    """
    ranked = competition_rank(
        daily_facts.filter(F.col("avg_temp").isNotNull()), ["record_date"], [F.col("avg_temp").desc()]
    )
    return ranked.filter(F.col("rank") <= k).select("record_date", "rank", "country", "city_name", "avg_temp")


def temperature_anomalies(raw: DataFrame) -> DataFrame:
    """Observations more than three standard deviations from their city-day mean.

    Per-day statistics are an aggregate joined back to the rows; a hot city's
    join partition is split by adaptive skew handling, which a window over
    the city-day could not do.
    """
    keyed = raw.filter(
        F.col("country").isNotNull() & F.col("city_name").isNotNull() & F.col(OBSERVED).isNotNull()
        & F.col("temperature").isNotNull()
    ).withColumn("_day", utc_date(OBSERVED))
    key = ["country", "city_name", "_day"]
    stats = keyed.groupBy(*key).agg(
        F.avg(F.col("temperature").cast("double")).alias("day_mean"),
        F.stddev_pop(F.col("temperature").cast("double")).alias("day_std"),
    ).filter(F.col("day_std") > 0)
    t = F.col("temperature").cast("double")
    return (
        keyed.join(stats, key)
        .filter(F.abs(t - F.col("day_mean")) > F.lit(3.0) * F.col("day_std"))
        .select("country", "city_name", OBSERVED, "temperature", "day_mean", "day_std",
                ((t - F.col("day_mean")) / F.col("day_std")).alias("z"))
    )


def daylight_phase_summary(facts_3h: DataFrame) -> DataFrame:
    """Per city and day: buckets in daylight, dawn, twilight and darkness."""
    phase = F.col("is_dark")
    return facts_3h.groupBy("country", "city_name", utc_date("record_date").alias("record_date")).agg(
        F.count(F.lit(1)).cast("int").alias("buckets"),
        F.count(F.when(phase == 0, F.lit(1))).cast("int").alias("daylight"),
        F.count(F.when(phase == 1, F.lit(1))).cast("int").alias("dawn"),
        F.count(F.when(phase == 2, F.lit(1))).cast("int").alias("twilight"),
        F.count(F.when(phase == 3, F.lit(1))).cast("int").alias("dark"),
    )


def latest_observation_per_city(raw: DataFrame) -> DataFrame:
    """Current conditions: each city's most recent observation."""
    keyed = raw.filter(F.col("country").isNotNull() & F.col("city_name").isNotNull() & F.col(OBSERVED).isNotNull())
    shown = ["temperature", "humidity", "weather_description", "wind_speed"]
    rank = F.struct(_descending_time(OBSERVED), _descending_time(EXTRACTED), *_ascending_key(shown))
    row = F.struct(
        F.col(OBSERVED).alias("observed_at"), F.col(EXTRACTED).alias("extracted_at"), *[F.col(c) for c in shown]
    )
    return keyed.groupBy("country", "city_name").agg(F.min_by(row, rank).alias("r")).select(
        "country", "city_name", "r.*"
    )


def daily_weather_extremes(raw: DataFrame) -> DataFrame:
    """Per day, the coldest and warmest cities by recorded extremes, ties included."""
    keyed = raw.filter(F.col("country").isNotNull() & F.col("city_name").isNotNull() & F.col(OBSERVED).isNotNull())
    city_day = keyed.groupBy(utc_date(OBSERVED).alias("record_date"), "country", "city_name").agg(
        F.min("temp_min").alias("lo"), F.max("temp_max").alias("hi")
    )
    day = city_day.groupBy("record_date").agg(F.min("lo").alias("day_lo"), F.max("hi").alias("day_hi"))
    both = city_day.join(day, "record_date")
    cold = both.filter(F.col("lo") == F.col("day_lo")).select(
        "record_date", F.lit("coldest").alias("kind"), "country", "city_name", F.col("lo").alias("value")
    )
    warm = both.filter(F.col("hi") == F.col("day_hi")).select(
        "record_date", F.lit("warmest").alias("kind"), "country", "city_name", F.col("hi").alias("value")
    )
    return cold.unionByName(warm)


def weather_dashboard_series(raw: DataFrame) -> DataFrame:
    """Each city's temperature series in time order, numbered from 1."""
    order = [F.col(OBSERVED).asc_nulls_last(), F.col(EXTRACTED).asc_nulls_last(), F.col("temperature").asc_nulls_last()]
    numbered = number_within(raw.select("country", "city_name", OBSERVED, EXTRACTED, "temperature"),
                             ["country", "city_name"], order)
    return numbered.select("country", "city_name", "seq", F.col(OBSERVED).alias("ts"),
                           F.col("temperature").alias("value"))


def fact_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys only stored, only fresh, or on both sides with changed measures."""
    key = ["country", "city_name", "record_date"]
    s = stored.select(*key, *[F.col(m).alias(f"s_{m}") for m in FACT_MEASURES_3H], F.lit(True).alias("_s"))
    n = fresh.select(*key, *[F.col(m).alias(f"n_{m}") for m in FACT_MEASURES_3H], F.lit(True).alias("_n"))
    both = s.join(n, key, "full")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"s_{m}").eqNullSafe(F.col(f"n_{m}")), F.lit(m)) for m in FACT_MEASURES_3H])
    )
    status = (
        F.when(F.col("_n").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_new"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        both.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(*key, "status",
                F.when(F.col("status") == "changed", changed).otherwise(empty).alias("changed_columns"))
    )


# -- runs over a data folder ------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "raw_weather")


def staging_dedup_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather staging table with refetches and double loads removed."""
    return staging_dedup(_raw(spark, tables_dir))


def city_dimension_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per weather city id, flagging conflicting identities."""
    return city_dimension(_raw(spark, tables_dir))


def duplicate_observation_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather city, refetched observations and rows loaded twice."""
    return duplicate_observation_report(_raw(spark, tables_dir))


def extraction_lag_stats_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, exact statistics of the observation-to-fetch delay."""
    return extraction_lag_stats(_raw(spark, tables_dir))


def extraction_lag_quantiles_approx_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather city, approximate median and 95th percentile fetch delay."""
    return extraction_lag_quantiles(_raw(spark, tables_dir))


def distinct_observations_per_day_approx_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, exact staging rows and estimated distinct observations."""
    return distinct_observations_per_day(_raw(spark, tables_dir))


def late_arrival_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, late rows and the 3-hour facts they changed."""
    return late_arrival_audit(_raw(spark, tables_dir))


def polling_gap_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather city, unpolled hours of September 2025 and the longest gap."""
    return polling_gap_report(_raw(spark, tables_dir))


def weather_monthly_summary_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month, temperature range, mean and wet observations."""
    return weather_monthly_summary(_raw(spark, tables_dir))


def warmest_cities_daily_top10_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten warmest cities by truncated daily mean, ties kept."""
    return warmest_cities_daily_top(weather_facts_daily(_raw(spark, tables_dir)), 10)


def temperature_anomalies_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations more than three standard deviations from their city-day mean."""
    return temperature_anomalies(_raw(spark, tables_dir))


def daylight_phase_summary_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, 3-hour buckets per daylight phase."""
    return daylight_phase_summary(weather_facts_3h(_raw(spark, tables_dir)))


def latest_observation_per_city_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's most recent observation."""
    return latest_observation_per_city(_raw(spark, tables_dir))


def daily_weather_extremes_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the coldest and the warmest cities."""
    return daily_weather_extremes(_raw(spark, tables_dir))


def weather_dashboard_series_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's numbered temperature series, as the dashboard plots it."""
    return weather_dashboard_series(_raw(spark, tables_dir))


def fact_drift_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 3-hour facts reconciled with a fresh recomputation."""
    raw = _raw(spark, tables_dir)
    stored = read_table(spark, tables_dir, "weather_facts_3h_stored")
    return fact_drift(stored, weather_facts_3h(raw))



# -- DuckDB statements of the reports, used by the tests as independent checks ----------
# Timestamps go through epoch microseconds so that no statement depends on the
# database session's time zone.


def _naive(c: str) -> str:
    return f"make_timestamp(epoch_us({c}))"


def _day(c: str) -> str:
    return f"CAST({_naive(c)} AS DATE)"


_RAW_NAIVE = ", ".join(
    _naive(c) + f" AS {c}" if c.endswith("_utc") else c for c in schemas.RAW_WEATHER_COLUMNS
)
_OTHERS = [c for c in schemas.RAW_WEATHER_COLUMNS
           if c not in ("city_id", "data_received_timestamp_utc", "extraction_timestamp_utc")]

STAGING_DEDUP_SQL = f"""
SELECT {_RAW_NAIVE} FROM raw_weather
QUALIFY row_number() OVER (
  PARTITION BY city_id, data_received_timestamp_utc
  ORDER BY extraction_timestamp_utc DESC, {", ".join(c + " ASC NULLS LAST" for c in _OTHERS)}) = 1
"""

CITY_DIMENSION_SQL = f"""
SELECT city_id,
  list_sort(list(DISTINCT city_name) FILTER (WHERE city_name IS NOT NULL)) AS names,
  list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
  count(*) AS row_count,
  {_naive("min(data_received_timestamp_utc)")} AS first_seen,
  {_naive("max(data_received_timestamp_utc)")} AS last_seen,
  count(DISTINCT city_name) > 1 OR count(DISTINCT country) > 1 AS conflict
FROM raw_weather WHERE city_id IS NOT NULL GROUP BY city_id
"""

DUPLICATE_OBSERVATION_REPORT_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM raw_weather WHERE city_id IS NOT NULL GROUP BY ALL),
o AS (SELECT city_id, data_received_timestamp_utc, sum(n) AS rows, count(*) AS variants FROM c GROUP BY 1, 2)
SELECT city_id, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS observations,
  count(*) FILTER (WHERE variants > 1) AS refetched_observations,
  CAST(sum(rows) - sum(variants) AS BIGINT) AS identical_extra_rows
FROM o GROUP BY city_id
"""

EXTRACTION_LAG_STATS_SQL = f"""
WITH l AS (
  SELECT country, city_name, {_day("data_received_timestamp_utc")} AS record_date,
    epoch_us(extraction_timestamp_utc) - epoch_us(data_received_timestamp_utc) AS lag_us
  FROM raw_weather
  WHERE data_received_timestamp_utc IS NOT NULL AND extraction_timestamp_utc IS NOT NULL
)
SELECT country, city_name, record_date, count(*) AS n,
  CAST(min(lag_us) AS DECIMAL(24,0)) * 0.000001 AS min_lag_s,
  CAST(max(lag_us) AS DECIMAL(24,0)) * 0.000001 AS max_lag_s,
  avg(lag_us) / 1000000.0 AS mean_lag_s
FROM l GROUP BY ALL
"""

WEATHER_MONTHLY_SUMMARY_SQL = f"""
SELECT country, city_name, CAST(date_trunc('month', {_day("data_received_timestamp_utc")}) AS DATE) AS month,
  min(temp_min) AS min_temp, max(temp_max) AS max_temp,
  CAST(sum(CAST(CAST(temperature AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 10 // (count(temperature) * 1000000) AS DECIMAL(18,1)) / 10
    AS avg_temp,
  count(*) AS rows,
  count(*) FILTER (WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow')) AS wet_rows
FROM raw_weather
WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
GROUP BY ALL
"""

WARMEST_CITIES_DAILY_TOP10_SQL = f"""
WITH d AS ({WEATHER_FACTS_DAILY_SQL})
SELECT record_date, CAST(rank() OVER (PARTITION BY record_date ORDER BY avg_temp DESC) AS INTEGER) AS rank,
  country, city_name, avg_temp
FROM d WHERE avg_temp IS NOT NULL
QUALIFY rank() OVER (PARTITION BY record_date ORDER BY avg_temp DESC) <= 10
"""

DAYLIGHT_PHASE_SUMMARY_SQL = f"""
WITH f AS ({WEATHER_FACTS_3H_SQL})
SELECT country, city_name, CAST(record_date AS DATE) AS record_date,
  CAST(count(*) AS INTEGER) AS buckets,
  CAST(count(*) FILTER (WHERE is_dark = 0) AS INTEGER) AS daylight,
  CAST(count(*) FILTER (WHERE is_dark = 1) AS INTEGER) AS dawn,
  CAST(count(*) FILTER (WHERE is_dark = 2) AS INTEGER) AS twilight,
  CAST(count(*) FILTER (WHERE is_dark = 3) AS INTEGER) AS dark
FROM f GROUP BY ALL
"""

LATEST_OBSERVATION_PER_CITY_SQL = f"""
SELECT country, city_name, {_naive("data_received_timestamp_utc")} AS observed_at,
  {_naive("extraction_timestamp_utc")} AS extracted_at, temperature, humidity, weather_description, wind_speed
FROM raw_weather
WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, city_name ORDER BY data_received_timestamp_utc DESC,
  extraction_timestamp_utc DESC NULLS LAST, temperature ASC NULLS LAST, humidity ASC NULLS LAST,
  weather_description ASC NULLS LAST, wind_speed ASC NULLS LAST) = 1
"""

DAILY_WEATHER_EXTREMES_SQL = f"""
WITH c AS (
  SELECT {_day("data_received_timestamp_utc")} AS record_date, country, city_name,
    min(temp_min) AS lo, max(temp_max) AS hi
  FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
  GROUP BY ALL
),
d AS (SELECT record_date, min(lo) AS day_lo, max(hi) AS day_hi FROM c GROUP BY record_date)
SELECT record_date, 'coldest' AS kind, country, city_name, lo AS value FROM c JOIN d USING (record_date)
WHERE lo = day_lo
UNION ALL
SELECT record_date, 'warmest' AS kind, country, city_name, hi AS value FROM c JOIN d USING (record_date)
WHERE hi = day_hi
"""

WEATHER_DASHBOARD_SERIES_SQL = f"""
SELECT country, city_name,
  row_number() OVER (PARTITION BY country, city_name ORDER BY data_received_timestamp_utc ASC NULLS LAST,
    extraction_timestamp_utc ASC NULLS LAST, temperature ASC NULLS LAST) AS seq,
  {_naive("data_received_timestamp_utc")} AS ts, temperature AS value
FROM raw_weather
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH k AS (
  SELECT *, {_day("data_received_timestamp_utc")} AS d FROM raw_weather
  WHERE country IS NOT NULL AND city_name IS NOT NULL AND data_received_timestamp_utc IS NOT NULL
    AND temperature IS NOT NULL
),
s AS (
  SELECT country, city_name, d, avg(CAST(temperature AS DOUBLE)) AS day_mean,
    stddev_pop(CAST(temperature AS DOUBLE)) AS day_std
  FROM k GROUP BY ALL HAVING stddev_pop(CAST(temperature AS DOUBLE)) > 0
)
SELECT country, city_name, {_naive("data_received_timestamp_utc")} AS data_received_timestamp_utc, temperature,
  day_mean, day_std, (CAST(temperature AS DOUBLE) - day_mean) / day_std AS z
FROM k JOIN s USING (country, city_name, d)
WHERE abs(CAST(temperature AS DOUBLE) - day_mean) > 3 * day_std
"""

POLLING_GAP_REPORT_SQL = """
WITH h AS (
  SELECT DISTINCT city_id, (epoch_us(data_received_timestamp_utc) - 1756684800000000) // 3600000000 AS h
  FROM raw_weather
  WHERE city_id IS NOT NULL AND epoch_us(data_received_timestamp_utc) >= 1756684800000000
    AND epoch_us(data_received_timestamp_utc) < 1759276800000000
),
e AS (
  SELECT city_id, h, coalesce(lag(h) OVER (PARTITION BY city_id ORDER BY h), -1) AS prev FROM h
  UNION ALL SELECT city_id, 720 AS h, max(h) AS prev FROM h GROUP BY city_id
),
g AS (SELECT city_id, h - prev - 1 AS len, prev + 1 AS start FROM e),
n AS (SELECT city_id, count(*) AS covered FROM h GROUP BY city_id),
m AS (SELECT city_id, max(len) AS longest FROM g GROUP BY city_id),
s AS (SELECT g.city_id, min(start) AS start FROM g JOIN m ON g.city_id = m.city_id AND g.len = m.longest
      GROUP BY g.city_id)
SELECT n.city_id, CAST(720 - covered AS INTEGER) AS missing_hours, CAST(longest AS INTEGER) AS longest_gap_hours,
  CASE WHEN longest > 0 THEN make_timestamp((1756684800 + start * 3600) * 1000000) END AS longest_gap_start
FROM n JOIN m USING (city_id) JOIN s USING (city_id)
"""

FACT_DRIFT_REPORT_SQL = f"""
WITH n AS ({WEATHER_FACTS_3H_SQL}),
s AS (SELECT country, city_name, {_naive("record_date")} AS record_date, avg_temp, avg_humidity,
        maj_weather_description, avg_wind_speed, avg_visibility, is_dark FROM weather_facts_3h_stored),
j AS (
  SELECT coalesce(s.country, n.country) AS country, coalesce(s.city_name, n.city_name) AS city_name,
    coalesce(s.record_date, n.record_date) AS record_date, s.country IS NOT NULL AS in_s, n.country IS NOT NULL AS in_n,
    list_filter([
      CASE WHEN s.avg_temp IS DISTINCT FROM n.avg_temp THEN 'avg_temp' END,
      CASE WHEN s.avg_humidity IS DISTINCT FROM n.avg_humidity THEN 'avg_humidity' END,
      CASE WHEN s.maj_weather_description IS DISTINCT FROM n.maj_weather_description
           THEN 'maj_weather_description' END,
      CASE WHEN s.avg_wind_speed IS DISTINCT FROM n.avg_wind_speed THEN 'avg_wind_speed' END,
      CASE WHEN s.avg_visibility IS DISTINCT FROM n.avg_visibility THEN 'avg_visibility' END,
      CASE WHEN s.is_dark IS DISTINCT FROM n.is_dark THEN 'is_dark' END], lambda x: x IS NOT NULL) AS changed
  FROM s FULL JOIN n ON s.country = n.country AND s.city_name = n.city_name AND s.record_date = n.record_date
)
SELECT country, city_name, record_date,
  CASE WHEN NOT in_n THEN 'only_stored' WHEN NOT in_s THEN 'only_new' ELSE 'changed' END AS status,
  CASE WHEN in_s AND in_n THEN changed ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT (in_s AND in_n) OR len(changed) > 0
"""
