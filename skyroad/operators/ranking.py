"""Majority value, first row per key and competition ranks.

The majority of a group is found from per-value counts rather than from a
window over every row: the counts are combined map-side before the shuffle,
so a group holding a third of all rows still ships only one small row per
value and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def majority_of(value: Column | str, count: Column | str) -> Column:
    """Aggregate over pre-counted rows: the value with the greatest count.

    NULL competes as a value. Ties prefer a non-NULL value, then the smallest
    in binary order.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = F.col(count) if isinstance(count, str) else count
    return F.min_by(v, F.struct(-n, v.isNull(), v))


def majority_value(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Most frequent ``column`` per ``keys`` (NULL a candidate), one row per key."""
    counted = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(majority_of(column, "_n").alias(alias or f"maj_{column}"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (top-1 per group).

    Spark plans the row-number filter with a group limit, so each task keeps
    one candidate per key before the final pick.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def competition_rank(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a competition rank (ties share a rank; the next rank skips)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))
