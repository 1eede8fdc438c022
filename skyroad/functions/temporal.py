"""Time functions: UTC buckets, days, epoch conversion and batch labels.

Bucket arithmetic works on epoch microseconds, so the result is aligned to UTC
midnight whatever the session time zone is. Dates (``to_date``) follow the
session zone, which :func:`skyroad.session.prepare` pins to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: Column | str, hours: int = 3) -> Column:
    """Floor a timestamp to the start of its UTC ``hours``-hour bucket.

    With 3 hours the buckets start at 00:00, 03:00, ... 21:00 UTC.
    """
    if 24 % hours:
        raise ValueError("bucket width must divide a day")
    micros = F.unix_micros(_col(ts))
    width = F.lit(hours * HOUR_MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def hour_floor(ts: Column | str) -> Column:
    """Floor a timestamp to its UTC hour."""
    return time_bucket(ts, 1)


def day_start(ts: Column | str) -> Column:
    """The UTC midnight starting a timestamp's day, as a timestamp."""
    return time_bucket(ts, 24)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(DAY_MICROS)) / HOUR_MICROS).cast("int")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp; a missing or zero epoch gives NULL."""
    s = _col(seconds)
    return F.timestamp_seconds(F.nullif(s, F.lit(0)))


def seconds_between(later: Column | str, earlier: Column | str):
    """``later - earlier`` in seconds as an exact DECIMAL(18,6)."""
    delta = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (delta.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")


def day_range_filter(ts: Column | str, ds: str | dt.date | None) -> Column:
    """Rows of one UTC day, as a range predicate Parquet statistics can prune.

    ``ds=None`` keeps every row.
    """
    if ds is None:
        return F.lit(True)
    day = ds if isinstance(ds, dt.date) else dt.date.fromisoformat(str(ds))
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def day_partition_filter(df, partition: str, ds: str | dt.date | None):
    """Keep the day ``ds`` of a table partitioned by a UTC date column, if it has one.

    Staging tables written by the ingest jobs carry such a column; filtering
    on it lets Spark skip every other day's folder before opening a file.
    """
    if ds is None or partition not in df.columns:
        return df
    day = ds if isinstance(ds, dt.date) else dt.date.fromisoformat(str(ds))
    return df.filter(F.col(partition) == F.lit(day))


def batch_label(city: Column | str, kind: str, ts: Column | str) -> Column:
    """Landing-file stem ``<city>_<kind>_<yyyyMMdd_HHmmss>_UTC``.

    The fraction of a second is dropped; a NULL city gives a NULL label.
    """
    stamp = F.date_format(_col(ts), "yyyyMMdd_HHmmss")
    return F.concat(_col(city), F.lit(f"_{kind}_"), stamp, F.lit("_UTC"))
