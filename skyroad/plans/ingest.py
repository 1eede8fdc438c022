"""Hourly ingest: stored API responses to staging rows.

Each response is parsed once with ``from_json`` against a declared schema;
acceptance, the reject reason and the flattened columns all come from that one
parse, in a single narrow projection with no shuffle. Accepted rows go to the
staging tables, rejected responses to a quarantine table with their reason.

Writes are keyed by a batch id and replace whole (day, batch) partitions, so
rerunning a batch replaces its rows instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad import schemas
from skyroad.schemas import UNPARSED_FIELD
from skyroad.functions import (
    batch_label,
    epoch_to_timestamp,
    first_element,
    is_json_object,
    member_present,
    parse_payload,
    surrogate_id,
    utc_date,
)
from skyroad.session import as_timestamp, prepare, ts_literal
from skyroad.sources.batches import publish, read_batches
from skyroad.sources.reading_ids import ids_of
from skyroad.sources.tables import read_table

# Load instant of the September 2025 backfill; pass run_ts to stamp another run.
BACKFILL_RUN_TS = "2025-10-05 00:00:00"

# Blocks a weather response must carry, in the order their absence is reported.
WEATHER_REQUIRED_BLOCKS = ["coord", "main", "wind", "clouds", "sys"]


def read_envelopes(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Stored responses with the declared envelope schema (Parquet or JSON lines)."""
    prepare(spark)
    schema = schemas.WEATHER_ENVELOPE if kind == "weather" else schemas.TRAFFIC_ENVELOPE
    reader = spark.read.schema(schema)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)


def extraction_time(fetched_at: Column, run_ts) -> Column:
    """Fetch time of a response, or the run's time when the fetcher kept none."""
    return F.coalesce(fetched_at, ts_literal(run_ts))


# -- weather -------------------------------------------------------------------


def _weather_reason(j: Column) -> Column:
    # One top-level test of the typed parse: rows it read fully (nearly all)
    # take their reason from the typed fields; only flagged rows are looked
    # at again for their structure.
    payload = F.col("payload")
    typed = F.lit(None).cast("string")
    for block in reversed(WEATHER_REQUIRED_BLOCKS):
        typed = F.when(j.getField(block).isNull(), F.lit(f"missing_{block}")).otherwise(typed)
    structural = F.lit(None).cast("string")
    for block in reversed(WEATHER_REQUIRED_BLOCKS):
        structural = F.when(~member_present(j, payload, block), F.lit(f"missing_{block}")).otherwise(structural)
    return F.when(~is_json_object(j, payload), F.lit("invalid_json")).when(
        j.getField(UNPARSED_FIELD).isNull(), typed).otherwise(structural)


def _with_parsed(envelopes: DataFrame, j: Column) -> DataFrame:
    """Envelopes with the parsed body ``j``.

    The parse sits in a one-row ``inline`` step. Filters on the reject reason
    are not pushed below it, so they read ``j`` instead of parsing again.
    """
    return envelopes.select("*", F.inline(F.array(F.struct(j.alias("j")))))


def weather_parsed(envelopes: DataFrame) -> DataFrame:
    """Envelopes with the parsed body ``j`` and the reject ``reason`` (NULL if accepted)."""
    j = parse_payload("payload", schemas.WEATHER_PAYLOAD)
    return _with_parsed(envelopes, j).withColumn("reason", _weather_reason(F.col("j")))


def flatten_weather(parsed: DataFrame, run_ts=BACKFILL_RUN_TS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted responses as ``fetch_id`` plus the 26 staging columns (and ``keep``)."""
    j = F.col("j")
    main, wind, sys_ = j.getField("main"), j.getField("wind"), j.getField("sys")
    weather = j.getField("weather")
    return parsed.filter(F.col("reason").isNull()).select(
        "fetch_id",
        j.getField("name").alias("city_name"),
        j.getField("id").alias("city_id"),
        j.getField("coord").getField("lon").alias("lon"),
        j.getField("coord").getField("lat").alias("lat"),
        main.getField("temp").alias("temperature"),
        main.getField("feels_like").alias("feels_like"),
        main.getField("temp_min").alias("temp_min"),
        main.getField("temp_max").alias("temp_max"),
        main.getField("pressure").alias("pressure"),
        main.getField("humidity").alias("humidity"),
        main.getField("sea_level").alias("sea_level"),
        main.getField("grnd_level").alias("grnd_level"),
        first_element(weather, "id").alias("weather_id"),
        first_element(weather, "main").alias("weather_main"),
        first_element(weather, "description").alias("weather_description"),
        first_element(weather, "icon").alias("weather_icon"),
        wind.getField("speed").alias("wind_speed"),
        wind.getField("deg").alias("wind_deg"),
        wind.getField("gust").alias("wind_gust"),
        j.getField("clouds").getField("all").alias("clouds_all"),
        j.getField("visibility").alias("visibility"),
        sys_.getField("country").alias("country"),
        epoch_to_timestamp(sys_.getField("sunrise")).alias("sunrise_utc"),
        epoch_to_timestamp(sys_.getField("sunset")).alias("sunset_utc"),
        epoch_to_timestamp(j.getField("dt")).alias("data_received_timestamp_utc"),
        extraction_time(F.col("fetched_at"), run_ts).alias("extraction_timestamp_utc"),
        *keep,
    )


def weather_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected responses with the first reason each fails."""
    return parsed.filter(F.col("reason").isNotNull()).select("fetch_id", "reason")


# -- traffic -------------------------------------------------------------------


def _traffic_reason(j: Column) -> Column:
    flow = j.getField("flowSegmentData")
    vertices = flow.getField("coordinates").getField("coordinate")
    return (
        F.when(~is_json_object(j, F.col("payload")), F.lit("invalid_json"))
        .when(flow.isNull(), F.lit("missing_flow"))
        .when(F.coalesce(F.size(vertices), F.lit(-1)) <= 0, F.lit("no_vertices"))
    )


def traffic_parsed(envelopes: DataFrame, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Envelopes with the parsed body ``j``, reject ``reason``, reading ``id`` and extraction time."""
    j = parse_payload("payload", schemas.TRAFFIC_PAYLOAD)
    return (
        _with_parsed(envelopes, j)
        .withColumn("reason", _traffic_reason(F.col("j")))
        .withColumn("id", surrogate_id("city", "fetched_at", "payload"))
        .withColumn("extraction_timestamp_utc", extraction_time(F.col("fetched_at"), run_ts))
    )


def flatten_traffic(parsed: DataFrame) -> DataFrame:
    """Accepted responses as readings: ``fetch_id`` plus the 10 staging columns."""
    flow = F.col("j").getField("flowSegmentData")
    return parsed.filter(F.col("reason").isNull()).select(
        "fetch_id",
        "id",
        "city",
        flow.getField("frc").alias("frc"),
        flow.getField("currentSpeed").alias("currentspeed"),
        flow.getField("freeFlowSpeed").alias("freeflowspeed"),
        flow.getField("currentTravelTime").alias("currenttraveltime"),
        flow.getField("freeFlowTravelTime").alias("freeflowtraveltime"),
        flow.getField("confidence").alias("confidence"),
        flow.getField("roadClosure").alias("roadclosure"),
        "extraction_timestamp_utc",
    )


def explode_vertices(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per polyline vertex of each accepted response (and ``keep``); repeats stay repeated."""
    vertices = F.col("j").getField("flowSegmentData").getField("coordinates").getField("coordinate")
    return (
        parsed.filter(F.col("reason").isNull())
        .select("fetch_id", "id", "extraction_timestamp_utc", F.explode(vertices).alias("v"), *keep)
        .select(
            "fetch_id",
            F.col("v").getField("latitude").alias("latitude"),
            F.col("v").getField("longitude").alias("longitude"),
            "extraction_timestamp_utc",
            F.col("id").alias("traffic_data_id"),
            *keep,
        )
    )


def traffic_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected traffic responses with the first reason each fails."""
    return parsed.filter(F.col("reason").isNotNull()).select("fetch_id", "reason")


# -- batch labels ---------------------------------------------------------------


def fetch_labels(weather_envelopes: DataFrame, traffic_envelopes: DataFrame, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Landing-file stem of every fetch: one weather label, two traffic labels."""
    w = weather_envelopes.select(
        F.lit("weather").alias("source"),
        "fetch_id",
        F.lit("weather").alias("kind"),
        batch_label("city", "weather", extraction_time(F.col("fetched_at"), run_ts)).alias("label"),
    )
    t_ts = extraction_time(F.col("fetched_at"), run_ts)
    kinds = F.explode(F.array(F.lit("main_traffic"), F.lit("coord_traffic"))).alias("kind")
    t = traffic_envelopes.select("fetch_id", "city", t_ts.alias("t"), kinds).select(
        F.lit("traffic").alias("source"),
        "fetch_id",
        "kind",
        F.concat(F.col("city"), F.lit("_"), F.col("kind"), F.lit("_"),
                 F.date_format("t", "yyyyMMdd_HHmmss"), F.lit("_UTC")).alias("label"),
    )
    return w.unionByName(t)


# -- jobs: parse, stage and quarantine one batch ------------------------------------


def default_batch_id(run_ts) -> str:
    return "run_" + as_timestamp(run_ts).strftime("%Y%m%dT%H%M%S")


def weather_hourly_ingest_job(
    spark: SparkSession,
    payloads_path: str,
    staging_path: str,
    quarantine_path: str,
    run_ts=None,
    batch_id: str | None = None,
    fmt: str = "parquet",
) -> dict:
    """Stage one batch of stored weather responses.

    Accepted rows land in the staging table partitioned by observation day
    and batch; rejected responses land in the quarantine table with their
    reason. Both become visible together. Rerunning a batch replaces its rows
    in both tables, also rows that have moved to another day.
    """
    run_ts = as_timestamp(run_ts)
    batch = batch_id or default_batch_id(run_ts)
    parsed = weather_parsed(read_envelopes(spark, payloads_path, "weather", fmt)).cache()
    try:
        rows = flatten_weather(parsed, run_ts).drop("fetch_id")
        staged = rows.withColumn("obs_date", utc_date("data_received_timestamp_utc"))
        rejects = parsed.filter(F.col("reason").isNotNull()).select(
            "fetch_id", "city", "fetched_at", "payload", "reason"
        )
        publish(spark, batch, {staging_path: (staged, "obs_date"), quarantine_path: (rejects, None)})
    finally:
        parsed.unpersist()
    return {"batch_id": batch, "staging": staging_path, "quarantine": quarantine_path}


def traffic_hourly_ingest_job(
    spark: SparkSession,
    payloads_path: str,
    readings_path: str,
    vertices_path: str,
    quarantine_path: str,
    run_ts=None,
    batch_id: str | None = None,
    fmt: str = "parquet",
) -> dict:
    """Stage one batch of stored traffic responses as readings and vertices.

    Readings, vertices and rejected responses become visible together: a run
    that fails between two writes changes nothing for readers. A rerun replaces
    the batch's rows in all three tables.
    """
    run_ts = as_timestamp(run_ts)
    batch = batch_id or default_batch_id(run_ts)
    parsed = traffic_parsed(read_envelopes(spark, payloads_path, "traffic", fmt), run_ts).cache()
    try:
        day = utc_date("extraction_timestamp_utc")
        vertices = explode_vertices(parsed).drop("fetch_id").withColumn("ext_date", day)
        readings = flatten_traffic(parsed).drop("fetch_id").withColumn("ext_date", day)
        rejects = parsed.filter(F.col("reason").isNotNull()).select(
            "fetch_id", "city", "point", "fetched_at", "payload", "reason"
        )
        publish(spark, batch, {vertices_path: (vertices, "ext_date"), readings_path: (readings, "ext_date"),
                               quarantine_path: (rejects, None), **ids_of(readings, readings_path)})
    finally:
        parsed.unpersist()
    return {"batch_id": batch, "readings": readings_path, "vertices": vertices_path}


STAGING = {"weather": schemas.RAW_WEATHER, "traffic": schemas.RAW_TRAFFIC, "coord": schemas.RAW_COORD}


def read_staging(spark: SparkSession, **paths: str) -> list[DataFrame]:
    """Staging tables by kind (``weather``, ``traffic``, ``coord``), all as of one moment.

    Only rows of committed batches are there. The day partition column stays, so
    that jobs on one day read that day alone.
    """
    tables = read_batches(spark, {path: STAGING[kind] for kind, path in paths.items()})
    days = ("obs_date", "ext_date")
    return [table.select(*STAGING[kind].names, *[c for c in days if c in table.columns])
            for kind, table in zip(paths, tables, strict=True)]


# -- runs over a data folder --------------------------------------------------


def weather_hourly_ingest_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Accepted weather responses flattened to staging rows, with their fetch id."""
    envelopes = read_table(spark, tables_dir, "weather_payloads")
    return flatten_weather(weather_parsed(envelopes), run_ts)


def weather_payload_reject_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather responses that cannot be flattened, with the first failing reason."""
    return weather_rejects(weather_parsed(read_table(spark, tables_dir, "weather_payloads")))


def traffic_hourly_ingest_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Accepted traffic responses as readings, with their fetch id and reading id."""
    return flatten_traffic(traffic_parsed(read_table(spark, tables_dir, "traffic_payloads"), run_ts))


def traffic_payload_reject_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic responses that cannot be staged, with the first failing reason."""
    return traffic_rejects(traffic_parsed(read_table(spark, tables_dir, "traffic_payloads")))


def coord_explode_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """One vertex row per coordinate of each accepted traffic response."""
    parsed = traffic_parsed(read_table(spark, tables_dir, "traffic_payloads"), run_ts)
    return explode_vertices(parsed).select("fetch_id", "latitude", "longitude", "extraction_timestamp_utc")


def batch_label_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Landing-file stems of every stored weather and traffic fetch."""
    return fetch_labels(
        read_table(spark, tables_dir, "weather_payloads"),
        read_table(spark, tables_dir, "traffic_payloads"),
        run_ts,
    )


BATCH_LABEL_SQL = """
WITH w AS (
  SELECT 'weather' AS source, fetch_id, 'weather' AS kind, city,
    coalesce(epoch_us(fetched_at), 1759622400000000) AS t FROM weather_payloads
),
t AS (
  SELECT 'traffic' AS source, fetch_id, k.kind, city, coalesce(epoch_us(fetched_at), 1759622400000000) AS t
  FROM traffic_payloads CROSS JOIN (VALUES ('main_traffic'), ('coord_traffic')) k(kind)
)
SELECT source, fetch_id, kind, city || '_' || kind || '_' || strftime(make_timestamp(t), '%Y%m%d_%H%M%S') || '_UTC'
  AS label
FROM (SELECT * FROM w UNION ALL SELECT * FROM t)
"""


def payload_scan_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather and traffic responses as one table with their source and fetch time."""
    weather = read_table(spark, tables_dir, "weather_payloads").select(
        F.lit("weather").alias("source"), "fetch_id", "city", "fetched_at", "payload")
    traffic = read_table(spark, tables_dir, "traffic_payloads").select(
        F.lit("traffic").alias("source"), "fetch_id", "city", "fetched_at", "payload")
    return weather.unionByName(traffic)


def staging_append_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Stage the stored weather responses as two batches and read the staging table back.

    Two batches carrying the same rows both stay: staging keeps repeated
    observations, while a rerun of one batch replaces only that batch.
    """
    from skyroad.session import work_dir

    work = work_dir(spark, "staging-append")
    payloads = tables_dir.rstrip("/") + "/weather_payloads.parquet"
    for batch in ("first", "second", "second"):
        weather_hourly_ingest_job(spark, payloads, f"{work}/staging", f"{work}/quarantine", run_ts, batch)
    return read_staging(spark, weather=f"{work}/staging")[0].select(*schemas.RAW_WEATHER_COLUMNS)


def parent_child_load_run(spark: SparkSession, tables_dir: str, run_ts=BACKFILL_RUN_TS) -> DataFrame:
    """Stage stored traffic responses as readings and vertices; readings joined to vertices."""
    from skyroad.session import work_dir

    work = work_dir(spark, "parent-child")
    payloads = tables_dir.rstrip("/") + "/traffic_payloads.parquet"
    traffic_hourly_ingest_job(spark, payloads, f"{work}/readings", f"{work}/vertices", f"{work}/quarantine", run_ts)
    readings, vertices = read_staging(spark, traffic=f"{work}/readings", coord=f"{work}/vertices")
    readings, vertices = readings.drop("ext_date"), vertices.drop("extraction_timestamp_utc", "ext_date")
    return readings.join(vertices, F.col("id") == F.col("traffic_data_id"), "inner")

PAYLOAD_SCAN_SQL = """
SELECT 'weather' AS source, fetch_id, city, make_timestamp(epoch_us(fetched_at)) AS fetched_at, payload
FROM weather_payloads
UNION ALL
SELECT 'traffic' AS source, fetch_id, city, make_timestamp(epoch_us(fetched_at)) AS fetched_at, payload
FROM traffic_payloads
"""
