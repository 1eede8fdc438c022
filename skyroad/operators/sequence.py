"""Numbering rows within groups without gathering a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group
to one task; a city holding a third of all rows would then be numbered by a
single core. Here rows are range-partitioned on (group, order, salt), so a
large group spreads over many consecutive partitions, each partition numbers
its rows locally in sorted order, and a small aggregate per (group, partition)
supplies the offset of each partition's first row within its group.

The salt (a seeded random number) only separates rows whose group and order
values are all equal, so that even a group of identical copies splits across
partitions; such rows are interchangeable in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroad.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    partitions: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order``.

    ``order`` columns carry their own direction and NULL placement (for
    example ``F.col("ts").asc_nulls_last()``). Rows tied on every order column
    get distinct, arbitrary numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_salt", F.rand(seed))
    sort_keys = [*[F.col(g).asc_nulls_first() for g in group], *order, F.col("_salt")]
    ranged = keyed.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    local = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)
    )
    # Counting and numbering must see the same partitions, and a second run of the range
    # partitioning may draw other bounds. So both read one copy in the shared folder.
    ensure_checkpoint_dir(spark)
    return _apply_offsets(local.checkpoint(eager=True), group, name)


def _apply_offsets(local: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    # One row per (group, partition): how many rows and where the group starts.
    spans = local.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).select(
        *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(group)],
        F.col("_pid").alias("_o_pid"),
        (F.col("_offset") - F.col("_first") + 1).alias("_o_shift"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_o_{i}")) for i, g in enumerate(group)]
    joined = local.join(offsets, [*cond, F.col("_pid") == F.col("_o_pid")])
    cols = [c for c in local.columns if c not in ("_salt", "_pid", "_pos")]
    return joined.select(*cols, (F.col("_pos") + F.col("_o_shift")).alias(name))
