"""Short fingerprints of documents, whose agreement estimates how alike two texts are.

A text is the set of its runs of five words. One hash of each run puts it into one of
128 bins, and each bin keeps its least hash (one-permutation MinHash). A bin that stays
empty borrows from the first filled one on a walk over all bins that depends only on
the bin's number, so that bins of two texts agree with the chance of a common run
(optimal densification). Four low-order bits of each bin make one digit of the
fingerprint. Two different hashes agree in them one time in sixteen, which
``likeness`` takes out again.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 128
SHINGLE_WORDS = 5
_LOW_BITS = 4
_VALUE_BITS = 56  # below the bin's number in a hash of 63 bits
_EMPTY = (1 << _VALUE_BITS) - 1
_BLANKS = " \t\n\x0b\x0c\r"


def fingerprints(df: DataFrame, key: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns of ``key`` and the ``fingerprint`` of the text that they name, 128
    hexadecimal digits.

    Equal texts have equal fingerprints. Only the words count, not the blanks between
    them. A text of fewer than five words is one run. Null texts and texts without words
    share one fingerprint. Rows with equal keys, null keys too, are parts of one document:
    their runs count together, so repeated rows change nothing. Other columns are not
    read. If ``df`` is already dealt out by a part of the key, nothing is shuffled.
    """
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_BLANKS)), r"[\x20\x09-\x0D]+")
    keys = [F.col(k).alias(f"k{i}") for i, k in enumerate(key)]
    names = [f"k{i}" for i in range(len(key))]
    # Places from 1 on are those of runs. The ones up to 0 put the largest value into every
    # bin, which marks it as empty unless a run has a smaller one.
    runs = F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1)))
    run = F.xxhash64(*[F.get("words", F.col("place") + i) for i in range(-1, SHINGLE_WORDS - 1)])
    mark = F.shiftleft((-F.col("place")).cast("long"), _VALUE_BITS) + _EMPTY
    hashes = df.select(*keys, words.alias("words")).select(
        *names, "words", F.explode(F.sequence(F.lit(1 - BINS), runs)).alias("place")).select(
        *names, F.when(F.col("place") > 0, F.shiftrightunsigned(run, 1)).otherwise(mark).alias("hash"))
    least = hashes.groupBy(*names, F.shiftright("hash", _VALUE_BITS).alias("bin")).agg(F.min("hash").alias("hash"))
    bins = least.groupBy(*names).agg(F.sort_array(F.collect_list("hash")).alias("bins")).withColumn(
        "bins", F.transform("bins", lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x)))
    return bins.select(*[F.col(n).alias(k) for n, k in zip(names, key, strict=True)],
                       F.array_join(F.transform("bins", _digit), "").alias("fingerprint"))


def _digit(own: Column, place: Column) -> Column:
    """The digit of one bin, from its own or a borrowed hash."""
    # An odd stride leads through all bins, as their number is a power of two.
    stride = F.shiftright(place * 40503, 5).bitwiseOR(F.lit(1))
    walk = [F.get("bins", (place + stride * step).bitwiseAND(F.lit(BINS - 1))) for step in range(1, BINS)]
    # The bits also depend on the place, or two texts of one run each would agree in all bins or none.
    return F.hex(F.xxhash64(F.coalesce(own, *walk), place).bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Estimated share of common runs among all runs of two texts, from their fingerprints.

    0 to 1, and 1 for equal fingerprints; null if either is null. The standard error is
    about 0.04.
    """
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    equal = reduce(Column.__add__, [
        (F.substring(one, place, 1) == F.substring(other, place, 1)).cast("int") for place in range(1, BINS + 1)])
    by_chance = 1 / (1 << _LOW_BITS)
    return F.when(equal.isNotNull(), F.greatest((equal / BINS - by_chance) / (1 - by_chance), F.lit(0.0)))


def fingerprints_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of the stored documents."""
    return fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
