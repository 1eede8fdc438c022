"""Approximate nearest neighbours through a permutation index.

A few vectors serve as pivots. Every vector is represented by its nearest pivots in
order of nearness, and posted in the inverted files of the first of them. Vectors
that see the pivots in a similar order are near each other: a query reads the files
of its own nearest pivots, ranks what is posted there by the footrule distance
between the orders, and compares the best with the vectors themselves.

A file that holds many vectors, or many queries, is cut into shards, and every shard
of one meets every shard of the other; each returns a few rows per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroad.llm.exchange import stored

PIVOTS = 64
SEEN = 32  # pivots in a vector's order
FILES = 12  # inverted files a vector is posted in, and a query reads
# The part of a shard that is compared exactly with a query, and how many at least. Vectors
# without any clusters need as much for nine of ten true neighbours; others need less.
RERANKED_SHARE = 0.4
RERANKED = 500
SHARD_VECTORS = 20_000
SHARD_QUERIES = 2_000


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses rows by them.
    Nearness is the cosine in double precision, ties go to the smaller id. Vectors take
    no part if they or their id are null, if they are zero, hold a null or a non-finite
    component, or have another length than most. Rows that repeat an id count once, and
    never as their own neighbour.
    """
    e = F.col("embedding")
    usable = vectors.select("vec_id", "embedding", is_query.alias("is_query")).filter(
        F.col("vec_id").isNotNull() & e.isNotNull() & (F.size(e) > 0) & F.exists(e, lambda x: x != 0) & F.forall(
            e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.filter(F.size("embedding") == lengths[0]["n"])
    # Distinct vectors, chosen by hash: PIVOTS rows reach the driver.
    pivots = usable.select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in pivots])
    kind = usable.schema["embedding"].dataType.simpleString()
    index = stored(usable.mapInArrow(
        _indexer(pivots), f"vec_id long, embedding {kind}, is_query boolean, seen array<int>"), "index")

    files = index.select("vec_id", "embedding", "is_query", "seen", F.explode(F.slice("seen", 1, FILES)).alias("pivot"))
    sizes = files.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q")).collect()
    shards, query_shards = np.ones(len(pivots), int), np.ones(len(pivots), int)
    for row in sizes:  # one row per pivot
        shards[row["pivot"]] = -(-row["n"] // SHARD_VECTORS)
        query_shards[row["pivot"]] = max(1, -(-row["q"] // SHARD_QUERIES))
    count = lambda per_pivot: F.element_at(F.array(*[F.lit(int(x)) for x in per_pivot]), F.col("pivot") + 1)
    shard = lambda per_pivot: F.pmod(F.xxhash64("vec_id"), count(per_pivot)).cast("int")
    every = lambda per_pivot: F.explode(F.sequence(F.lit(0), count(per_pivot) - 1))
    posted = files.withColumn("asks", F.lit(False)).withColumn("shard", shard(shards)).withColumn(
        "query_shard", every(query_shards))
    asking = files.filter("is_query").withColumn("asks", F.lit(True)).withColumn(
        "query_shard", shard(query_shards)).withColumn("shard", every(shards))
    found = posted.unionByName(asking).groupBy("pivot", "shard", "query_shard").applyInArrow(
        _search(len(pivots), k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth stored embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return values.astype(float) if values.dtype.kind == "f" else values


def _indexer(pivots: np.ndarray):
    units = pivots / np.abs(pivots).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1))
            near = (vectors / np.abs(vectors).max(axis=1, keepdims=True)) @ units.T
            seen = np.argsort(-near, axis=1, kind="stable")[:, :SEEN].astype(np.int32)
            yield pa.record_batch([batch.column(0).cast(pa.int64()), *batch.columns[1:], pa.array(list(seen), pa.list_(pa.int32()))],
                                  names=["vec_id", "embedding", "is_query", "seen"])

    return index


def _places(seen: np.ndarray, pivots: int) -> np.ndarray:
    """Each pivot's place in each order; pivots beyond it share the place after the last."""
    places = np.full((len(seen), pivots), seen.shape[1], np.int8)
    np.put_along_axis(places, seen, np.arange(seen.shape[1], dtype=np.int8)[None, :], axis=1)
    return places


def _search(pivots: int, k: int):
    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        keys, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))
        # Scaled to a largest component of one, no square over- or underflows.
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        places = _places(_matrix(table.column("seen")), pivots)
        posted = np.flatnonzero(~asks)
        posted = posted[np.argsort(keys[posted], kind="stable")]
        posted = posted[np.unique(keys[posted], return_index=True)[1]]
        ids, scores, queries = [], [], []
        for query in np.flatnonzero(asks):
            others = posted[keys[posted] != keys[query]]
            footrule = np.abs(places[others] - places[query]).sum(axis=1, dtype=np.int32)
            others = others[np.argsort(footrule, kind="stable")[:max(RERANKED, int(RERANKED_SHARE * len(others)))]]
            score = (vectors[others] * vectors[query]).sum(axis=1) / (norms[others] * norms[query])
            best = np.lexsort((keys[others], -score))[:k]
            ids.append(keys[others[best]])
            scores.append(score[best])
            queries.append(np.full(len(best), keys[query]))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({"query_id": join(queries, np.int64), "vec_id": join(ids, np.int64),
                         "score": join(scores, float)})

    return search
