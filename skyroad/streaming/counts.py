"""Stateful streams: de-duplication, event-time window counts and reject counts.

State lives in the checkpoint (RocksDB-backed), so a restarted query resumes
with the ids and window totals it had. Aggregates run in update mode and are
upserted into their table by key; NULL compares equal to NULL in those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroad import schemas
from skyroad.functions import hour_floor
from skyroad.operators.upsert import upsert_partitions
from skyroad.plans.ingest import traffic_parsed, weather_parsed
from skyroad.streaming.common import file_stream, prepare_streaming

OBSERVED = "data_received_timestamp_utc"
WINDOW_KEY = ["country", "city_name", "window_start"]
WINDOW_COLUMNS = ["country", "city_name", "window_start", "window_end", "observations"]


def start_traffic_stream_dedup(spark: SparkSession, source_path: str, target_path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage each non-NULL reading id once; the first row seen for an id wins.

    Seen ids are kept in the state store, so a replayed reading arriving
    after a restart is still dropped, and the kept row never changes.
    """
    prepare_streaming(spark)
    stream = file_stream(spark, source_path, schemas.RAW_TRAFFIC, "parquet", max_files_per_trigger)
    return (
        stream.filter(F.col("id").isNotNull())
        .dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _window_counts(stream: DataFrame) -> DataFrame:
    w = F.window(F.col(OBSERVED), "3 hours")
    return (
        stream.filter(F.col(OBSERVED).isNotNull())
        .groupBy("country", "city_name", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("observations"))
        .select("country", "city_name", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "observations")
    )


def start_weather_window_counts(spark: SparkSession, source_path: str, target_path: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Observations per city and UTC 3-hour window, updated when late rows arrive.

    No watermark: every window stays open, so a row arriving days late still
    updates its window. Each batch upserts the windows it changed.
    """
    prepare_streaming(spark)
    stream = file_stream(spark, source_path, schemas.RAW_WEATHER, "parquet", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(spark, batch, target_path, WINDOW_KEY, "window_day", F.to_date("window_start"),
                          WINDOW_COLUMNS, null_keys=True)

    return (
        _window_counts(stream).writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_weather_window_counts_watermarked(spark: SparkSession, source_path: str, target_path: str,
                                            checkpoint: str, lateness: str = "6 hours",
                                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Windowed counts that close a window once the watermark passes its end.

    Closed windows are appended once, final; rows arriving after their window
    closed are dropped, and state for closed windows is released.
    """
    prepare_streaming(spark)
    stream = file_stream(spark, source_path, schemas.RAW_WEATHER, "parquet", max_files_per_trigger)
    counts = _window_counts(stream.withWatermark(OBSERVED, lateness))
    return (
        counts.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


REJECT_KEY = ["source", "reason", "fetch_hour"]
REJECT_COLUMNS = ["source", "reason", "fetch_hour", "rejected"]


def start_payload_reject_monitor(spark: SparkSession, weather_path: str, traffic_path: str, target_path: str,
                                 checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rejected responses per source, reason and fetch hour, from both response streams."""
    prepare_streaming(spark)
    weather = weather_parsed(file_stream(spark, weather_path, schemas.WEATHER_ENVELOPE, "parquet",
                                         max_files_per_trigger)).select(
        F.lit("weather").alias("source"), "reason", "fetched_at")
    traffic = traffic_parsed(file_stream(spark, traffic_path, schemas.TRAFFIC_ENVELOPE, "parquet",
                                         max_files_per_trigger)).select(
        F.lit("traffic").alias("source"), "reason", "fetched_at")
    counts = (
        weather.unionByName(traffic)
        .filter(F.col("reason").isNotNull())
        .groupBy("source", "reason", hour_floor("fetched_at").alias("fetch_hour"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(spark, batch, target_path, REJECT_KEY, "fetch_day", F.to_date("fetch_hour"),
                          REJECT_COLUMNS, null_keys=True)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
