"""Shuffling packed arrays, and tables a job writes for its own later steps.

Operators that compare many millions of hashes send them through the shuffle
as packed arrays: a task sorts its rows by bucket and emits one row of bytes
for each bucket. That costs a few bytes and nanoseconds a hash, and a bucket's
task works on it with numpy.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skyroad.session import work_dir


def bucket_count(spark: SparkSession) -> int:
    """Buckets for packed arrays: two for each shuffle partition, so they follow
    the setting that a cluster sizes to its data."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The buckets that occur, and for each column the bytes of each bucket's values."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, int)
    ends = np.append(starts, len(bucket))[1:]
    parts = []
    for column in columns:
        column = column[order]
        parts.append([column[a:b].tobytes() for a, b in zip(starts, ends, strict=True)])
    return bucket[starts], parts


def packed_columns(rows: np.ndarray) -> bytes:
    """Rows by column, and each column by byte: like bytes side by side compress well."""
    return b"".join(np.ascontiguousarray(rows[f]).view(np.uint8).reshape(len(rows), rows.dtype[f].itemsize).T.tobytes()
                    for f in rows.dtype.names)


def packed_rows(data: bytes, kind: np.dtype) -> np.ndarray:
    count, at = len(data) // kind.itemsize, 0
    rows = np.empty(count, kind)
    for f in kind.names:
        size = kind[f].itemsize
        flat = np.frombuffer(data, np.uint8, size * count, at).reshape(size, count)
        rows[f] = np.ascontiguousarray(flat.T).view(kind[f]).ravel()
        at += size * count
    return rows


# While a step is written: small Arrow batches keep Python workers small, and the step's
# shuffle files go as soon as it is done, as later steps read the written table.
_WHILE_WRITING = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps read one fixed copy that survives lost executors.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with _settings(spark, _WHILE_WRITING):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
