"""Joining each row to the latest event of its key up to the row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_key: str, event_time: str,
                  name: str) -> DataFrame:
    """``rows`` with a struct ``name`` of their key's latest event at or before ``time``, NULL if none.

    ``events`` has at most one row per key and time; the struct holds all its columns.
    Rows are matched within hours. The list of a key's events in an hour starts with the
    last one before it, so no row looks further back, and rows of one busy key are
    dealt out by hour, and further where adaptive execution splits a large partition.
    """
    hour = lambda column: F.date_trunc("HOUR", column)
    event = F.struct(F.col(event_time).alias("_at"), *events.columns)
    seen = events.filter(F.col(event_key).isNotNull() & F.col(event_time).isNotNull()).groupBy(
        F.col(event_key).alias("_key"), hour(event_time).alias("_hour")).agg(F.sort_array(F.collect_list(event)).alias("_seen"))
    asked = rows.select(F.col(key).alias("_key"), hour(time).alias("_hour")).filter("_key is not null and _hour is not null").distinct()
    # One row per key and hour, whatever the number of rows behind it.
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seen.join(asked, ["_key", "_hour"], "full").withColumn(
        "_before", F.last(F.try_element_at("_seen", F.lit(-1)), ignorenulls=True).over(earlier)).select(
        "_key", "_hour", F.concat(F.array_compact(F.array("_before")), F.coalesce("_seen", F.array())).alias("_seen"))
    found = rows.join(hours, (F.col(key) == F.col("_key")) & (hour(time) == F.col("_hour")), "left")
    latest = F.try_element_at(F.filter("_seen", lambda e: e["_at"] <= F.col(time)), F.lit(-1))
    return found.withColumn(name, latest).drop("_key", "_hour", "_seen")
