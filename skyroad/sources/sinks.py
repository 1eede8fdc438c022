"""Writing partitioned Parquet tables repeatably.

Every write replaces whole partitions (dynamic partition overwrite), so a
replayed batch rewrites the partitions it owns instead of adding its rows a
second time, and partitions it does not touch are never opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; leave the others.

    The rebalance hint lets adaptive execution split a partition value that
    holds far more rows than the rest (one hot day or city) across several
    writer tasks, and merge tiny ones, so file sizes stay even.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def qualified_path(spark, path: str) -> str:
    """The path with the file system Spark resolves it to, for writers outside Spark."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def path_exists(spark, path: str) -> bool:
    """Whether a table folder exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
