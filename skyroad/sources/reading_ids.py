"""Which traffic readings are stored, and under which day.

Beside a table of readings lies one of their ids alone, dealt into buckets by a hash of
the id. A load looks up its own ids there and reads only the buckets they fall into,
instead of every stored reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
BUCKET = "id_bucket"
IDS = T.StructType([T.StructField("id", T.StringType()), T.StructField("ext_date", T.DateType()),
                     T.StructField(BUCKET, T.IntegerType())])


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def ids_path(readings_path: str) -> str:
    return readings_path.rstrip("/") + "_ids"


def ids_of(readings: DataFrame, readings_path: str) -> dict[str, tuple[DataFrame, str]]:
    """What to publish with readings (which have their ``ext_date``), so that later loads find their ids."""
    ids = readings.filter(F.col("id").isNotNull()).select(F.lower("id").alias("id"), "ext_date").distinct()
    return {ids_path(readings_path): (ids.withColumn(BUCKET, _bucket(F.col("id"))), BUCKET)}


def find_stored(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``stored`` with an id of ``wanted``, both in lower case.

    If ``stored`` is dealt into buckets, only those of the wanted ids are read.
    """
    wanted = wanted.select("id").filter(F.col("id").isNotNull()).distinct()
    if BUCKET in stored.columns:
        buckets = [r[0] for r in wanted.select(_bucket(F.col("id"))).distinct().collect()]  # at most BUCKETS
        stored = stored.filter(F.col(BUCKET).isin(buckets))
    return stored.join(wanted, "id", "left_semi")


