"""Keeping fact tables current from streams of staging rows.

Each micro-batch is first staged (repeatably, under its batch id), then every
UTC day its rows touch is recomputed from all rows staged so far and upserted
into the fact table. Late rows simply touch their day again, so no watermark
is needed and nothing is dropped; only the touched day partitions are read
and rewritten. The short list of touched days is the only thing collected to
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroad import schemas
from skyroad.operators.upsert import touched_partitions, upsert_partitions
from skyroad.plans.refresh import FACT_TABLES, PARTITION
from skyroad.plans.traffic_facts import traffic_facts
from skyroad.plans.weather_facts import key_violations, weather_facts_3h, weather_facts_daily
from skyroad.sources.sinks import overwrite_partitions, path_exists
from skyroad.session import ensure_checkpoint_dir
from skyroad.streaming.common import batch_key, file_stream, prepare_streaming

OBSERVED = "data_received_timestamp_utc"
EXTRACTED = "extraction_timestamp_utc"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def start_weather_stream_rollup(
    spark: SparkSession,
    source_path: str,
    staging_path: str,
    target_path: str,
    checkpoint: str,
    grain: str = "3h",
    violations_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the 3-hour (``grain="3h"``) or daily weather facts current.

    Rows with a NULL country or city name are written to ``violations_path``
    (daily grain) and never reach the facts.
    """
    prepare_streaming(spark)
    kind = "weather_facts_3h" if grain == "3h" else "weather_facts_daily"
    rollup = weather_facts_3h if grain == "3h" else weather_facts_daily

    def roll(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            staged = batch.withColumn("obs_date", F.to_date(OBSERVED)).withColumn("batch_id", F.lit(batch_key(spark, batch_id)))
            overwrite_partitions(staged, staging_path, ["obs_date", "batch_id"])
            if violations_path is not None:
                overwrite_partitions(key_violations(batch).withColumn("batch_id", F.lit(batch_key(spark, batch_id))),
                                     violations_path, ["batch_id"])
            days = [d for d in touched_partitions(batch, F.to_date(OBSERVED)) if d is not None]
            if not days:
                return
            rows = spark.read.parquet(staging_path).filter(F.col("obs_date").isin(days)).select(
                *schemas.RAW_WEATHER_COLUMNS
            )
            columns, key, day = FACT_TABLES[kind]
            upsert_partitions(spark, rollup(rows, _now()), target_path, key, PARTITION, day, columns)
        finally:
            batch.unpersist()

    stream = file_stream(spark, source_path, schemas.RAW_WEATHER, "parquet", max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(roll)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


SNAPSHOT = "load_second"


def start_traffic_stream_rollup(
    spark: SparkSession,
    readings_path: str,
    vertices_path: str,
    staging_path: str,
    target_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep daily traffic facts current from streams of readings and vertices.

    The two streams are merged into one query, so a reading and its vertices
    may arrive in any order and batches. Each touched day is recomputed from
    everything staged so far and written as a new snapshot partition
    ``(record_day, load_second)``; a replay in the same second replaces it.
    Readings are read by day partition; their vertices are looked up by
    reading id across the vertex staging table, so a vertex stamped with
    another day still lands on its reading.
    """
    prepare_streaming(spark)
    readings = file_stream(spark, readings_path, schemas.RAW_TRAFFIC, "parquet", max_files_per_trigger)
    vertices = file_stream(spark, vertices_path, schemas.RAW_COORD, "parquet", max_files_per_trigger)
    merged = readings.withColumn("kind", F.lit("reading")).unionByName(
        vertices.withColumn("kind", F.lit("vertex")), allowMissingColumns=True
    )

    def roll(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            day = F.to_date(EXTRACTED)
            tagged = batch.withColumn("ext_date", day).withColumn("batch_id", F.lit(batch_key(spark, batch_id)))
            readings_path, vertices_path = f"{staging_path}/readings", f"{staging_path}/vertices"
            overwrite_partitions(tagged.filter(F.col("kind") == "reading").select(
                *schemas.RAW_TRAFFIC_COLUMNS, "ext_date", "batch_id"), readings_path, ["ext_date", "batch_id"])
            overwrite_partitions(tagged.filter(F.col("kind") == "vertex").select(
                *schemas.RAW_COORD_COLUMNS, "ext_date", "batch_id"), vertices_path, ["ext_date", "batch_id"])
            if not (path_exists(spark, readings_path) and path_exists(spark, vertices_path)):
                return
            readings = spark.read.parquet(readings_path)
            vertices = spark.read.parquet(vertices_path).select(*schemas.RAW_COORD_COLUMNS)
            # Days to recompute: those of the batch's readings, and those of the
            # staged readings the batch's vertices belong to, whatever the
            # vertices' own timestamps say.
            batch_ids = batch.filter(F.col("kind") == "vertex").select(F.col("traffic_data_id").alias("id"))
            owners = readings.join(batch_ids.distinct(), "id", "left_semi")
            days = {d for d in touched_partitions(batch.filter(F.col("kind") == "reading"), day) if d is not None}
            days |= {d for d in touched_partitions(owners, F.col("ext_date")) if d is not None}
            if not days:
                return
            day_readings = readings.filter(F.col("ext_date").isin(sorted(days))).select(*schemas.RAW_TRAFFIC_COLUMNS)
            # A reading's vertices are found by id, so a vertex stamped with
            # another day still counts toward its reading's centroid.
            day_vertices = vertices.join(
                day_readings.select(F.col("id").alias("traffic_data_id")).distinct(), "traffic_data_id", "left_semi"
            )
            ensure_checkpoint_dir(spark)
            facts = traffic_facts(day_readings, day_vertices, _now())
            snapshot = facts.withColumn(PARTITION, F.to_date("record_date")).withColumn(
                SNAPSHOT, F.date_format("load_timestamp", "yyyyMMddHHmmss")
            ).checkpoint(eager=True)
            overwrite_partitions(snapshot, target_path, [PARTITION, SNAPSHOT])
        finally:
            batch.unpersist()

    return (
        merged.writeStream.foreachBatch(roll)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_traffic_snapshots(spark: SparkSession, target_path: str) -> DataFrame:
    """The current traffic facts: per day, the rows of its latest snapshot."""
    table = spark.read.parquet(target_path)
    latest = table.groupBy(PARTITION).agg(F.max(SNAPSHOT).alias(SNAPSHOT))
    columns = [f.name for f in schemas.TRAFFIC_FACTS.fields]
    return table.join(latest, [PARTITION, SNAPSHOT], "left_semi").select(*columns)
