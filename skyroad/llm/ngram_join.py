"""Near-duplicate documents: a prefix-tree join of word n-gram sets.

Two documents link when their distinct word n-grams overlap in at least
``percent`` of the union. The join finds every link's component:

1. A count over all sets puts the rarest n-grams first. Sets that meet within the
   first steps of their paths are candidates, and no linked pair is missed. A passage
   that many documents quote comes late in their paths, so it makes no candidates.
2. Connected candidates form a cluster. Its texts meet in one task, or, if there
   are many, in one task per pair of bounded blocks.
3. There the sets become one prefix tree, rarest n-grams first. A walk through
   the tree counts overlaps with all sets at once, shares the counts of common
   beginnings, and leaves a branch as soon as the rest is too short for a link.

Only connecting links and each set's number of links leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.llm.exchange import bucket_count, stored, split_by_bucket
from skyroad.llm.ngram_sets import ngram_sets, set_keys
from skyroad.llm.textblocks import blocks, mix
from skyroad.operators.graph import membership_components

ROWS_PER_FLUSH = 750_000
BLOCK_SETS = 1000
BLOCK_NGRAMS = 500_000


def ngram_components(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest doc_id that links reach, its own included.
    ``n_links`` is how many other rows the document links to.
    Words are compared without regard to A-Z case. A text that is null, empty or
    blank has no n-grams and is a component of its own; one of fewer than ``n``
    words has its whole sequence as its only n-gram. Repeated rows stay repeated,
    equal texts link. A null doc_id links like any other and is the smallest only
    where no other id is in reach. Other columns are not read.
    """
    return _labelled(docs, n, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def _labelled(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The columns of ``ngram_components``, ``text_key``, and ``root``, which tells components
    apart where ids repeat; it is null without words."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = stored(texts.mapInArrow(_describer(n), "doc_id long, text_key long, n_shingles long, set_key long"), "sets")
    buckets = bucket_count(spark)
    grams = texts.select("text").mapInArrow(
        _gram_blocks(n, buckets), "bucket int, grams binary, sets binary, counts binary")
    shared = grams.groupBy("bucket").applyInArrow(_shared_grams(buckets), "place int, grams binary, sets binary")
    sizes = sets.select(F.pmod("set_key", F.lit(buckets)).cast("int").alias("place"), "set_key", "n_shingles")
    branches = shared.groupBy("place").cogroup(sizes.groupBy("place")).applyInArrow(
        _rare_branches(percent, buckets), "bucket int, keys binary, sets binary, hubs binary, members binary")
    near = stored(branches.groupBy("bucket").applyInArrow(_meet, "hub long, set_key long"), "candidates")
    clusters = _components(near)

    members = sets.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("at"), F.first("n_shingles").alias("size"),
        F.count(F.lit(1)).alias("copies"))
    members = members.join(clusters, "set_key")
    # A cluster too large for one task is cut into blocks, and every two blocks meet.
    parts = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("parts"))
    members = members.join(parts, "component").select(
        "component", "set_key", "copies", "parts", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int").alias("part"),
        F.col("at.doc_id").alias("doc_id"), F.col("at.text_key").alias("text_key"))
    t = texts.alias("t")
    m = members.alias("m")
    placed = m.join(t, F.col("m.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("m.text_key") == F.col("t.text_key")))
    placed = placed.select(
        "component", "set_key", "copies", "part", "text",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "set_key", "copies", "part", "text")
    links = stored(placed.groupBy("component", "low", "high").applyInArrow(
        _tree_links(n, percent), "hub long, set_key long, n_links long"), "links")
    roots = _components(links.filter(F.col("hub").isNotNull()))
    others = links.filter(F.col("hub").isNull()).groupBy("set_key").agg(F.sum("n_links").alias("others"))

    first = sets.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    joined = first.join(roots, "set_key", "left").join(others, "set_key", "left").select(
        "set_key", "first", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "set_key").alias("root"))
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = joined.join(least, "root").select("set_key", "root", "component_id", "n_links")
    return sets.join(labels, "set_key", "left").select(
        "doc_id", "text_key", "root", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The document with the smallest doc_id of each component, with all its columns.

    Documents without words stay. Different texts may share an id or have none: a row is
    told by its id and text, and of rows that share both one stays.
    """
    rows = _labelled(docs, n, percent)
    # Ids before nulls; the text decides between equal ids.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    firsts = rows.filter(F.col("root").isNotNull()).groupBy("root").agg(F.min(place).alias("at")).select("at.doc_id", "at.text_key")
    kept = firsts.union(rows.filter(F.col("root").isNull()).select("doc_id", "text_key").distinct())
    own = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *own, F.xxhash64("text").alias("text_key"))
    # Joined and made distinct on the same columns, so the texts are shuffled once.
    place = ["id", "no_id", "text_key"]
    return found.join(kept.select(*own, "text_key"), place, "left_semi").dropDuplicates(place).select("row.*")


def near_duplicates_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the stored documents that share 85% of their 4-word n-grams."""
    return ngram_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _components(links: DataFrame) -> DataFrame:
    ends = links.select("hub", F.explode(F.array("hub", "set_key")).alias("set_key"))
    return membership_components(ends, "set_key", ["hub"])


def _describer(n: int):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            grams, bounds = ngram_sets(block.lower(), n)
            yield pa.record_batch({
                "doc_id": batch.column(0).cast(pa.int64()), "text_key": batch.column(2), "n_shingles": np.diff(bounds),
                "set_key": set_keys(grams, bounds).view(np.int64)})

    return describe


def _star(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct (key, set) rows as: place of each key's first row, and the hub of each row."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    keys, sets = keys[fresh], sets[fresh]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    hubs = sets[np.flatnonzero(first)][np.cumsum(first) - 1] if len(sets) else sets
    return keys, sets, hubs


def _forest(hubs: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of different sets."""
    apart = hubs != sets
    if not apart.any():
        return hubs[:0], sets[:0]
    pairs = np.unique(np.stack([hubs[apart], sets[apart]], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def _gram_blocks(n: int, buckets: int):
    """The n-grams of each set, by bucket: upper halves of the hashes, one set after the other."""
    def pack(grams, keys, sizes):
        grams, keys, sizes = np.concatenate(grams), np.concatenate(keys), np.concatenate(sizes)
        bucket = (grams % np.uint64(buckets)).astype(np.uint16 if buckets <= 65536 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        bucket, owner = bucket[order], np.repeat(np.arange(len(keys)), sizes)[order]
        starts, counts = _runs(bucket.astype(np.int64) * len(keys) + owner)
        half = (grams[order] >> np.uint64(32)).astype(np.uint32)
        held, runs = keys[owner[starts]], bucket[starts]
        first, many = _runs(runs)
        cuts = np.append(starts, len(half))
        return pa.record_batch({
            "bucket": pa.array(runs[first].astype(np.int32)),
            "grams": pa.array([half[cuts[a]:cuts[a + m]].tobytes() for a, m in zip(first, many, strict=True)], pa.binary()),
            "sets": pa.array([held[a:a + m].tobytes() for a, m in zip(first, many, strict=True)], pa.binary()),
            "counts": pa.array([counts[a:a + m].astype(np.uint32).tobytes() for a, m in zip(first, many, strict=True)], pa.binary())})

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = ([], [], []), 0
        for _, block in blocks(batches):
            grams, bounds = ngram_sets(block.lower(), n)
            key, sizes = set_keys(grams, bounds), np.diff(bounds)
            _, once = np.unique(key, return_index=True)
            chosen = np.zeros(len(key), dtype=bool)
            chosen[once] = True  # copies within the block have the same n-grams
            chosen &= sizes > 0
            for part, new in zip(parts, (grams[np.repeat(chosen, sizes)], key[chosen], sizes[chosen]), strict=True):
                part.append(new)
            rows += len(parts[0][-1])
            if rows >= ROWS_PER_FLUSH:
                yield pack(*parts)
                parts, rows = ([], [], []), 0
        if rows:
            yield pack(*parts)

    return make


def _shared_grams(buckets: int):
    """The n-grams of one bucket that different sets have, each as a number that grows with
    how many sets have it, and the sets, dealt by set."""
    def find(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        grams, sets, counts = column("grams", np.uint32), column("sets", np.uint64), column("counts", np.uint32)
        _, once = np.unique(sets, return_index=True)
        chosen = np.zeros(len(sets), dtype=bool)
        chosen[once] = True  # equal sets of several tasks count once
        grams, sets = grams[np.repeat(chosen, counts)], np.repeat(sets[chosen], counts[chosen])
        order = np.argsort(grams, kind="stable")
        grams, sets = grams[order], sets[order]
        starts, held = _runs(grams)
        shared = np.repeat(np.minimum.reduceat(sets, starts) != np.maximum.reduceat(sets, starts), held)
        spread = np.repeat(np.minimum(held, 65535).astype(np.uint64), held)[shared]
        bucket = np.uint64(table.column("bucket")[0].as_py() % 65536)
        value = (spread << np.uint64(48)) | (bucket << np.uint64(32)) | grams[shared].astype(np.uint64)
        place, parts = split_by_bucket(np.mod(sets[shared].view(np.int64), buckets), value, sets[shared])
        return pa.table({"place": pa.array(place.astype(np.int32)), "grams": pa.array(parts[0], pa.binary()),
                         "sets": pa.array(parts[1], pa.binary())})

    return find


def _rare_branches(percent: int, buckets: int):
    """The first steps of each set's path that another set can share.

    A set's path has its rarest n-grams first. Two linked sets share at least ``percent``
    of each, so the first n-gram they share comes while that many are still ahead.
    N-grams of one set only lead the path; a set with too many of them has no partner.
    """
    def choose(shared: pa.Table, sizes: pa.Table) -> pa.Table:
        column = lambda name: np.frombuffer(b"".join(shared.column(name).to_pylist()), np.uint64)
        grams, sets = column("grams"), column("sets")
        order = np.lexsort((grams, sets))
        grams, sets = grams[order], sets[order]
        starts, held = _runs(sets)
        known, at = np.unique(sizes.column("set_key").to_numpy().view(np.uint64), return_index=True)
        size = sizes.column("n_shingles").to_numpy()[at][np.searchsorted(known, sets[starts])]
        need = -(-percent * size // 100)
        ahead = held - need + 1
        keep = np.arange(len(sets)) - np.repeat(starts, held) < np.repeat(ahead, held)
        keys, sets, hubs = _star(mix(grams[keep]), sets[keep])
        # Sets that meet here already are linked here; one of them speaks for them elsewhere.
        left, right = _forest(hubs, sets)
        lead = hubs == sets
        keys, sets = keys[lead], sets[lead]
        # Within a bucket, half of the key tells branches apart well enough: a wrong
        # meeting only costs a comparison.
        bucket, parts = split_by_bucket(keys % np.uint64(buckets), (keys >> np.uint64(32)).astype(np.uint32), sets)
        spare = [int(left[0] % np.uint64(buckets))] if len(left) else []
        none = [b""] * len(bucket)
        return pa.table({
            "bucket": pa.array([*bucket.tolist(), *spare], pa.int32()),
            "keys": pa.array(parts[0] + [b""] * len(spare), pa.binary()),
            "sets": pa.array(parts[1] + [b""] * len(spare), pa.binary()),
            "hubs": pa.array(none + [left.tobytes()] * len(spare), pa.binary()),
            "members": pa.array(none + [right.tobytes()] * len(spare), pa.binary())})

    return choose


def _meet(table: pa.Table) -> pa.Table:
    """Candidates of one bucket: sets on the same branch."""
    column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    _, sets, hubs = _star(column("keys", np.uint32), column("sets", np.uint64))
    hubs, sets = _forest(np.concatenate([hubs, column("hubs", np.uint64)]),
                         np.concatenate([sets, column("members", np.uint64)]))
    return pa.table({"hub": hubs.view(np.int64), "set_key": sets.view(np.int64)})


def _tree_links(n: int, percent: int):
    """Connecting links, and in rows without a hub how many documents a set links to."""
    def link(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        part = table.column("part").to_numpy()
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        _, once = np.unique(keys, return_index=True)
        sets = []
        for _, block in blocks(table.select(["text"]).take(pa.array(once)).to_batches()):
            grams, bounds = ngram_sets(block.lower(), n)
            sets += [grams[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        left, right, met = tree_join(sets, percent, table.column("copies").to_numpy()[once], part[once] if across else None)
        some = np.flatnonzero(met)
        return pa.table({"hub": pa.array([*keys[once][left].tolist(), *[None] * len(some)], pa.int64()),
                         "set_key": keys[once][np.concatenate([right, some])],
                         "n_links": np.concatenate([np.zeros(len(left), np.int64), met[some]])})

    return link


def tree_join(sets: list[np.ndarray], percent: int, copies: np.ndarray,
              side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links that connect the sets of which ``percent`` of the union is shared, and per set
    the sum of ``copies`` of all sets it links to.

    With ``side``, only sets of different sides are compared. Links within a
    component beyond those that connect it are left out.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, place, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((values, found))
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    lone = int((found == 1).sum())  # n-grams of one set only lead nowhere
    owner = np.repeat(np.arange(count), sizes)
    step, owner = rank[place] - lone, owner
    owner, step = owner[step >= 0], step[step >= 0]
    by_step = np.argsort(step, kind="stable")
    holders = owner[by_step]
    starts = np.searchsorted(step[by_step], np.arange(len(values) - lone + 1))
    by_set = np.lexsort((step, owner))
    cuts = np.searchsorted(owner[by_set], np.arange(count + 1))
    step = step[by_set]
    paths = [step[cuts[i]:cuts[i + 1]] for i in range(count)]
    walk = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())

    def shared(a: int, b: int) -> int:
        p, q = paths[walk[a]], paths[walk[b]]
        m = min(len(p), len(q))
        differ = np.flatnonzero(p[:m] != q[:m])
        return int(differ[0]) if len(differ) else m

    def met(path: np.ndarray) -> np.ndarray:
        if not len(path):
            return np.zeros(count, np.int64)
        return np.bincount(np.concatenate([holders[starts[s]:starts[s + 1]] for s in path]), minlength=count)

    root = np.arange(count)
    left, right = [], []
    links = np.zeros(count, np.int64)
    stack = [(0, np.zeros(count, np.int64))]
    common = 0
    for at, i in enumerate(walk):
        while stack[-1][0] > common:
            stack.pop()
        depth, overlap = stack[-1]
        path = paths[i]
        common = shared(at, at + 1) if at + 1 < count else 0
        if common > depth:
            overlap = overlap + met(path[depth:common])
            depth = common
            stack.append((depth, overlap))
        need = -(-percent * (sizes[i] + sizes) // (100 + percent))
        partners = np.arange(count) != i
        if side is not None:
            partners &= side != side[i]
        while partners.any():
            partners &= overlap + (len(path) - depth) >= need
            if depth == len(path) or not partners.any():
                break
            ahead = min(len(path), max(depth + 16, len(path) - int(need[partners].min()) + 1))
            overlap = overlap + met(path[depth:ahead])
            depth = ahead
        links[i] = copies[partners].sum()
        for j in np.flatnonzero(partners & (root != root[i])):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                left.append(i)
                right.append(j)
    return np.array(left, np.int64), np.array(right, np.int64), links
