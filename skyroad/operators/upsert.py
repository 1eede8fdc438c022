"""Upserts into partitioned Parquet fact tables.

Parquet has no MERGE, so an upsert is an anti-join plus a union: stored rows
whose key has no new row stay, new rows replace or add. Only the partitions
that receive new rows are read and rewritten (dynamic partition overwrite),
so other days are never opened. The partition column must be a function of
the key, so that a key never moves between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.operators.quality import primary_key_check
from skyroad.session import ensure_checkpoint_dir
from skyroad.sources.sinks import overwrite_partitions, path_exists


class KeyViolation(ValueError):
    """New rows carry NULL or repeated keys; nothing was written."""


def fact_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after an upsert: new rows, plus stored rows whose key has no new row.

    Keys compare exactly, NULL matching NULL.
    """
    new_keys = updates.select(*[F.col(k).alias(f"_u{i}") for i, k in enumerate(keys)])
    match = [F.col(k).eqNullSafe(F.col(f"_u{i}")) for i, k in enumerate(keys)]
    kept = target.join(new_keys, match, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def fact_snapshot_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert whose key includes the load second: a later run adds a snapshot,
    a run in the same second replaces the measures of its own snapshot."""
    if "load_timestamp" not in keys:
        raise ValueError("a snapshot key must include load_timestamp")
    return fact_upsert(target, updates, keys)


def require_clean_keys(updates: DataFrame, keys: Sequence[str], null_keys: bool = False) -> None:
    """Raise :class:`KeyViolation` when the new rows break the key.

    With ``null_keys=True`` NULL is an ordinary key value and only repeats count.
    """
    bad = primary_key_check(updates, keys)
    if null_keys:
        bad = bad.filter(F.col("violation") != "null")
    bad = bad.limit(5).collect()
    if bad:
        raise KeyViolation(f"{len(bad)}+ key violations, e.g. {[r.asDict() for r in bad]}")


def touched_partitions(updates: DataFrame, partition_col: Column) -> list:
    """The short list of partition values a batch writes (one per day)."""
    return [r[0] for r in updates.select(partition_col.alias("_p")).distinct().collect()]


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    keys: Sequence[str],
    partition_name: str,
    partition_col: Column,
    columns: Sequence[str],
    null_keys: bool = False,
) -> list:
    """Upsert ``updates`` into the table at ``table_path``; returns the partitions written.

    The new rows are computed once and kept (memory, spilling to disk); the
    key check, the list of touched days and the merge all read that copy
    instead of rescanning staging for the rollup. Keys are checked first and
    nothing is written when they break. The merged partitions are
    checkpointed too before the overwrite, so the write never reads the files
    it replaces and a lost executor recomputes from the checkpoint rather
    than from a half-replaced table.
    """
    ensure_checkpoint_dir(spark)
    new_rows = updates.select(*columns).withColumn(partition_name, partition_col).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return _merge_and_write(spark, new_rows, table_path, keys, partition_name, columns, null_keys)
    finally:
        new_rows.unpersist()


def _merge_and_write(spark: SparkSession, new_rows: DataFrame, table_path: str, keys: Sequence[str],
                     partition_name: str, columns: Sequence[str], null_keys: bool) -> list:
    require_clean_keys(new_rows, keys, null_keys)
    days = touched_partitions(new_rows, F.col(partition_name))
    if not days:
        return []
    if path_exists(spark, table_path):
        part = F.col(partition_name)
        wanted = part.isin([d for d in days if d is not None])
        if None in days:
            wanted = wanted | part.isNull()
        stored = spark.read.parquet(table_path).filter(wanted)
        merged = fact_upsert(stored.select(*columns, partition_name), new_rows, keys)
    else:
        merged = new_rows
    merged = merged.checkpoint(eager=True)
    overwrite_partitions(merged, table_path, [partition_name])
    return days


def read_fact_table(spark: SparkSession, table_path: str, columns: Sequence[str]) -> DataFrame:
    """A partitioned fact table without its partition column."""
    return spark.read.parquet(table_path).select(*columns)
