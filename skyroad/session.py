"""Session settings every job relies on, and the shared work folder.

All day boundaries in this library are UTC days, so each job pins the session
time zone to UTC before it builds a plan. Adaptive execution stays on so that
Spark can coalesce small shuffle partitions, split skewed join partitions and
turn a shuffle join into a broadcast join once it has measured the small side.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

UTC = "UTC"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on; safe to call repeatedly."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", UTC)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Parquet timestamps keep microseconds and usable min/max statistics.
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reads the setting from the session. Only a local-mode session without the
    setting (a test or a laptop run) gets a fresh folder of its own; a cluster
    must name a shared folder, because executors may be lost and any of them
    must be able to read what another wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="skyroad-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{checkpoint_root(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def as_timestamp(value: str | datetime | None) -> datetime:
    """Turn a run timestamp argument into an aware UTC ``datetime``.

    ``None`` means now. Naive values and strings without an offset are UTC.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_literal(value: str | datetime | None):
    """A timestamp literal column for a run timestamp, exact to the microsecond."""
    from pyspark.sql import functions as F

    micros = (as_timestamp(value) - EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
