"""Command-line entry points: one subcommand per job.

Run with ``spark-submit --py-files skyroad.zip skyroad/cli.py <job> ...`` or
``python -m skyroad <job> ...``;
the session comes from the submitting environment (master, shared
``spark.checkpoint.dir``). A scheduler passes the logical day ``--ds`` and the
run's timestamp ``--run-ts``; reruns with the same arguments rewrite the same
partitions with the same rows.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from skyroad.plans import ingest, loads, refresh, traffic_files
from skyroad.session import prepare
from skyroad.streaming import counts, rollups
from skyroad.streaming import ingest as stream_ingest
from skyroad.streaming.common import run_available


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="skyroad", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, *args: str, run_ts: bool = True, ds: bool = False, batch: bool = False, fmt: bool = False):
        s = sub.add_parser(name)
        for a in args:
            s.add_argument(f"--{a}", required=True)
        if run_ts:
            s.add_argument("--run-ts", default=None, help="run timestamp, UTC (default: now)")
        if ds:
            s.add_argument("--ds", default=None, help="logical UTC day to process (default: every day)")
        if batch:
            s.add_argument("--batch-id", default=None)
        if fmt:
            s.add_argument("--format", default="parquet", choices=["parquet", "json"])
        return s

    job("weather-hourly-ingest", "payloads", "staging", "quarantine", batch=True, fmt=True)
    job("traffic-hourly-ingest", "payloads", "readings", "vertices", "quarantine", batch=True, fmt=True)
    job("weather-csv-load", "landing", "staging", "refused", batch=True)
    job("traffic-staging-load", "landed-readings", "landed-vertices", "readings", "vertices", "quarantine",
        batch=True)
    job("traffic-csv-load", "landing", "readings", "vertices", "files", "refused", batch=True)
    job("refresh-weather-3h", "staging", "table", ds=True)
    job("refresh-weather-daily", "staging", "table", "violations", ds=True)
    job("refresh-traffic", "readings", "vertices", "table", ds=True)
    job("stream-weather-ingest", "landing", "staging", "refused", "checkpoint", run_ts=False)
    job("stream-traffic-ingest", "payloads", "readings", "vertices", "quarantine", "checkpoint")
    job("stream-weather-rollup", "source", "staging", "table", "checkpoint", run_ts=False)
    job("stream-weather-daily-rollup", "source", "staging", "table", "violations", "checkpoint", run_ts=False)
    job("stream-traffic-rollup", "readings", "vertices", "staging", "table", "checkpoint", run_ts=False)
    job("stream-traffic-dedup", "source", "target", "checkpoint", run_ts=False)
    job("stream-weather-window-counts", "source", "target", "checkpoint", run_ts=False)
    job("stream-reject-monitor", "weather", "traffic", "target", "checkpoint", run_ts=False)
    return p


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    a = _parser().parse_args(argv)
    spark = prepare(spark or SparkSession.builder.appName(f"skyroad-{a.job}").getOrCreate())
    j = a.job
    if j == "weather-hourly-ingest":
        return ingest.weather_hourly_ingest_job(spark, a.payloads, a.staging, a.quarantine, a.run_ts, a.batch_id,
                                                a.format)
    if j == "traffic-hourly-ingest":
        return ingest.traffic_hourly_ingest_job(spark, a.payloads, a.readings, a.vertices, a.quarantine, a.run_ts,
                                                a.batch_id, a.format)
    if j == "weather-csv-load":
        return loads.weather_csv_load_job(spark, a.landing, a.staging, a.refused, a.batch_id, a.run_ts)
    if j == "traffic-staging-load":
        return loads.traffic_staging_load_job(spark, a.landed_readings, a.landed_vertices, a.readings, a.vertices,
                                              a.quarantine, a.batch_id, a.run_ts)
    if j == "traffic-csv-load":
        return traffic_files.traffic_csv_load_job(spark, a.landing, a.readings, a.vertices, a.files, a.refused,
                                                  a.batch_id, a.run_ts)
    if j == "refresh-weather-3h":
        staging = ingest.read_staging(spark, weather=a.staging)[0]
        return {"days": [str(d) for d in refresh.refresh_weather_facts_3h(spark, staging, a.table, a.run_ts, a.ds)]}
    if j == "refresh-weather-daily":
        staging = ingest.read_staging(spark, weather=a.staging)[0]
        days = refresh.refresh_weather_facts_daily(spark, staging, a.table, a.violations, a.run_ts, a.ds)
        return {"days": [str(d) for d in days]}
    if j == "refresh-traffic":
        readings, vertices = ingest.read_staging(spark, traffic=a.readings, coord=a.vertices)
        return {"days": [str(d) for d in refresh.refresh_traffic_facts(spark, readings, vertices, a.table,
                                                                        a.run_ts, a.ds)]}
    if j == "stream-weather-ingest":
        q = stream_ingest.start_weather_stream_ingest(spark, a.landing, a.staging, a.refused, a.checkpoint)
    elif j == "stream-traffic-ingest":
        q = stream_ingest.start_traffic_stream_ingest(spark, a.payloads, a.readings, a.vertices, a.quarantine,
                                                      a.checkpoint, a.run_ts)
    elif j == "stream-weather-rollup":
        q = rollups.start_weather_stream_rollup(spark, a.source, a.staging, a.table, a.checkpoint, "3h")
    elif j == "stream-weather-daily-rollup":
        q = rollups.start_weather_stream_rollup(spark, a.source, a.staging, a.table, a.checkpoint, "daily",
                                                a.violations)
    elif j == "stream-traffic-rollup":
        q = rollups.start_traffic_stream_rollup(spark, a.readings, a.vertices, a.staging, a.table, a.checkpoint)
    elif j == "stream-traffic-dedup":
        q = counts.start_traffic_stream_dedup(spark, a.source, a.target, a.checkpoint)
    elif j == "stream-weather-window-counts":
        q = counts.start_weather_window_counts(spark, a.source, a.target, a.checkpoint)
    else:
        q = counts.start_payload_reject_monitor(spark, a.weather, a.traffic, a.target, a.checkpoint)
    run_available(q)
    return {"query": q.name or q.id, "batches": len(q.recentProgress)}


def main() -> None:
    print(json.dumps(run(), default=str))


if __name__ == "__main__":
    main()
