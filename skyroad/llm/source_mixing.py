"""Mixing sources to target weights.

Each source has a target number of words. Complete copies of the source come
first; a random part of it fills the rest. The part is an Efraimidis-Spirakis
sample: a document draws the key ``u ** (1 / weight)``, and the largest keys
stay until the budget is used, so better documents are likelier to be in.

No source is sorted as a whole. Word counts over a fixed number of key ranges
show in which range the budget ends, and only that range is looked at closely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroad.llm.exchange import stored
from skyroad.llm.quality_rules import SYMBOLS
from skyroad.llm.textblocks import blocks, byte_hashes, ids, mix

SHARES = (3, 1, 2)
PERCENT = 150
MAX_COPIES = 2
KEY_RANGES = 1 << 16
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def targets(sizes: DataFrame, shares: Sequence[int] = SHARES, percent: int = PERCENT) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of (source, size).

    Sources in code point order, null last, take the shares in turn. No target is
    above ``MAX_COPIES`` times its source; what is over goes to the others by share.
    One row per source goes through a single task here, never the documents.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), (turn % len(shares) + 1).cast("int"))
    most = MAX_COPIES * F.col("source_size")
    whole = Window.partitionBy()
    # Filled in the order of most / share, sources meet their limit one by one, until the
    # rest can take what is left by share.
    order = Window.orderBy(F.col("most") / F.col("share"), "turn")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    open_shares = F.sum("share").over(whole) - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    filled = F.sum("source_size").over(whole) * percent / 100 - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = by_source.select("source", "source_size", turn.alias("turn"), share.alias("share"), most.alias("most"))
    levels = levels.withColumn("level", filled / open_shares)
    free = F.min(F.when(F.col("level") * F.col("share") < F.col("most"), F.struct(
        F.col("most") / F.col("share"), F.col("turn"), F.col("level")))).over(whole)
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("most").cast("double"), free["level"] * F.col("share")), F.lit(0.0)).alias("target"))


def _drawn(docs: DataFrame) -> DataFrame:
    """``row`` (the document), ``source``, ``size`` in words and its ``draw`` from 0 to 1."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       F.col("source").cast("string").alias("source"), "text")
    schema = T.StructType([rows.schema["row"], rows.schema["source"], T.StructField("size", T.LongType()),
                           T.StructField("draw", T.DoubleType())])
    return rows.mapInArrow(_draw, schema)


def _draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        starts, _, bounds = block.words()
        size = np.diff(bounds)
        weight = np.clip(1 - block.count(_SYMBOL[block.data]) / np.maximum(size, 1), 0.1, 1.0)
        text = byte_hashes(block.data, block.offsets[:-1], block.offsets[1:])
        chance = (mix(ids(batch).astype(np.uint64) ^ text) >> np.uint64(11)).astype(float) / 2**53
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(size), pa.array(chance ** (1 / weight))],
                              names=["row", "source", "size", "draw"])


def _plan(drawn: DataFrame) -> DataFrame:
    """Per source its target, its complete copies, and the least draw of the part that is added."""
    goals = stored(targets(drawn), "mix-targets")
    goals = goals.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    goals = goals.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    ranged = drawn.withColumn("range", F.floor((1 - F.col("draw")) * KEY_RANGES).cast("int"))
    up_to = Window.partitionBy("source").orderBy("range")
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.sum("words").over(up_to) - F.col("words")).alias("s")
    g = goals.alias("g")
    edge = sums.join(g, F.col("s.source").eqNullSafe(F.col("g.source"))).filter(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))).select(
        F.col("s.source").alias("edge_source"), F.col("range").alias("edge_range"), "before", "rest")
    close = ranged.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("range") == F.col("edge_range")))
    # A document at the end of the budget is in if at least half of it fits.
    after = F.sum("size").over(Window.partitionBy("source").orderBy(F.col("draw").desc()))
    close = close.withColumn("middle", F.col("before") + after - F.col("size") / 2)
    least = close.groupBy("source", "edge_range").agg(
        F.min(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("in_range"))
    least = least.select(F.col("source").alias("least_source"), F.coalesce(
        "in_range", 1 - F.col("edge_range") / KEY_RANGES).alias("least_draw"))
    return goals.join(least, F.col("source").eqNullSafe(F.col("least_source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "copies",
        F.coalesce("least_draw", F.lit(2.0)).alias("least_draw"))


def _mixed(docs: DataFrame) -> DataFrame:
    drawn = _drawn(docs)
    sizes = stored(drawn.select("source", "size", "draw"), "mix-sizes")
    plan = stored(_plan(sizes), "mix-plan")
    times = F.col("copies") + (F.col("draw") >= F.col("least_draw")).cast("int")
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("times", times)


def mix_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words the mix takes of the document, once for each copy. A
    null text has no words. Runs over the same rows agree; repeated rows are drawn
    alike. Other columns are not read.
    """
    return _mixed(docs.select("doc_id", "source", "text")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with all its columns."""
    return _mixed(docs).filter("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def mix_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each stored document."""
    return mix_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
