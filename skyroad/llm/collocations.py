"""Phrases whose words stand together far more often than chance would have it.

Every run of up to five words is counted by a fingerprint, a polynomial hash that numpy
takes from sums over all words before it (Rabin-Karp). The texts are dealt into parts. A
part sends each distinct fingerprint once, with its count, and the fingerprints that
the whole corpus has often enough come back to the parts where they occur. Runs of three
or more words are only counted where all their pairs are frequent.

One part with an occurrence then writes out the text of each frequent phrase. A second,
independent checksum travels with each fingerprint. Where it shows that different phrases
share a fingerprint, all parts compare the words themselves and count them anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroad.llm.exchange import bucket_count, packed_columns, packed_rows, stored
from skyroad.llm.textblocks import Rolling, TextBlock, blocks, byte_hashes, mix, owners, run_starts

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
_BLOCK_BYTES = 2_000_000
_ROWS_HELD = 1_000_000
_PART_BYTES = 8_000_000
_COUNT = np.dtype([("key", "<u8"), ("check", "<u4"), ("n", "<i8")])
_ANSWERS = "part int, keys binary, written binary, shared binary"
_BYTE_CHECKS = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
_ASKED = "bucket int, part int, rows binary"

_EDGE = np.zeros(256, bool)
_EDGE[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
_BETWEEN = _EDGE.copy()
_BETWEEN[[9, 32]] = True


def _merged(rows: np.ndarray) -> np.ndarray:
    """One row per key, in order of the keys, with the sum of its counts; its check is 0 if they differ."""
    rows = rows[np.argsort(rows["key"], kind="stable")]
    begins = run_starts(rows["key"])
    out = rows[begins]
    if len(out):
        out["n"] = np.add.reduceat(rows["n"], begins)
        out["check"] *= np.minimum.reduceat(rows["check"], begins) == np.maximum.reduceat(rows["check"], begins)
    return out


class _Words:
    """The words of a block of lower-case texts, and the runs that stay within a piece."""

    def __init__(self, batch: pa.RecordBatch, block: TextBlock):
        self.data = block.lower().data
        self.starts, self.ends, bounds = block.spans(~_BETWEEN[self.data])
        self.text = owners(bounds)
        # Either number grows at the edge of a piece.
        self.piece = np.cumsum(_EDGE[self.data])[self.starts] + self.text if len(self.starts) else self.text
        language = batch.column(batch.schema.get_field_index("language_key")).to_numpy().view(np.uint64)
        self.language = language[self.text]
        self.rolling = Rolling(byte_hashes(self.data, self.starts, self.ends))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CHECKS[self.data])])
        self.checking = Rolling(total[self.ends] - total[self.starts])

    def whole(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words begin that no piece's edge cuts."""
        last = len(self.starts) - size + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[size - 1:])

    def fingerprints(self, begins: np.ndarray, size: int) -> np.ndarray:
        return mix(self.rolling(begins, begins + size) ^ self.language[begins])

    def counts(self, begins: np.ndarray, size: int) -> np.ndarray:
        """The chosen runs by fingerprint, each with its checksum, which is never 0."""
        rows = np.empty(len(begins), _COUNT)
        rows["key"], rows["n"] = self.fingerprints(begins, size), 1
        rows["check"] = (self.checking(begins, begins + size) ^ self.language[begins]) >> np.uint64(32) | np.uint64(1)
        return _merged(rows)


def _keys(answers: pa.Table, column: str) -> np.ndarray:
    found = [np.frombuffer(x, np.uint64) for x in answers.column(column).to_pylist()]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))


def _among(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Whether each asked fingerprint is one of the sorted keys."""
    if not len(keys):
        return np.zeros(len(asked), bool)
    return keys[np.minimum(np.searchsorted(keys, asked), len(keys) - 1)] == asked


def _counted(texts: pa.Table, buckets: int, choose) -> pa.Table:
    """How often a part has each chosen fingerprint, packed for the bucket that adds it up."""
    held, size = [np.zeros(0, _COUNT)], 0
    for batch, block in blocks(texts.to_batches(), size=_BLOCK_BYTES):
        words = _Words(batch, block)
        for rows in choose(words):
            held.append(rows)
            size += len(rows)
        if size > _ROWS_HELD:
            held = [_merged(np.concatenate(held))]
            size = 0
    rows = _merged(np.concatenate(held))
    # Fingerprints are evenly spread, so each bucket takes an equal range of them.
    cuts = np.searchsorted(rows["key"] >> np.uint64(32), (np.arange(buckets + 1) * 2**32 // buckets).astype(np.uint64))
    packed = [packed_columns(rows[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "rows": pa.array(packed, pa.binary()),
                     "part": pa.array([texts.column("part")[0].as_py()] * buckets, pa.int32())}).select(
        ["bucket", "part", "rows"])


def _short_counter(buckets: int):
    def choose(words: _Words):
        for size in (1, 2):
            yield words.counts(words.whole(size), size)

    return lambda texts: _counted(texts, buckets, choose)


def _long_counter(buckets: int, max_words: int):
    """Counts runs of three and more words whose pairs are all frequent."""
    def count(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = _keys(answers, "keys")

        def choose(words: _Words):
            pairs = words.whole(2)
            good = np.zeros(len(words.starts) + 1, np.int64)
            good[pairs + 1] = _among(known, words.fingerprints(pairs, 2))
            total = np.cumsum(good)
            for size in range(3, max_words + 1):
                begins = words.whole(size)
                yield words.counts(begins[total[begins + size - 1] - total[begins] == size - 1], size)

        return _counted(texts, buckets, choose)

    return count


def _adder(min_count: int):
    """What each part that asked learns about its fingerprints.

    ``keys`` are those that all parts together have often enough. Each of them is in the
    ``written`` of one part, with its total, or in the ``shared`` of all its parts if
    different phrases have it.
    """
    def add(asked: pa.Table) -> pa.Table:
        rows = [packed_rows(x, _COUNT) for x in asked.column("rows").to_pylist()]
        total = _merged(np.concatenate(rows))
        total = total[total["n"] >= min_count]
        free = total["check"] > 0
        keys, written, shared = [], [], []
        for mine in rows:
            at = np.flatnonzero(_among(mine["key"], total["key"]))
            keys.append(total["key"][at].tobytes())
            shared.append(total["key"][at[total["check"][at] == 0]].tobytes())
            first = at[free[at]]
            written.append(packed_columns(total[first]))
            free[first] = False
        answers = pa.table({"part": asked.column("part"), **{name: pa.array(column, pa.binary()) for name, column in (
            ("keys", keys), ("written", written), ("shared", shared))}})
        return answers.filter(pa.array([len(x) > 0 for x in keys], pa.bool_()))

    return add


def _writer(max_words: int):
    """The text and count of each phrase that is a part's to write, and with 0 words the number of all words."""
    def write(texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared, found = _keys(answers, "shared"), []
        rows = [packed_rows(x, _COUNT) for x in answers.column("written").to_pylist()]
        mine = _merged(np.concatenate([np.zeros(0, _COUNT), *rows]))
        for batch, block in blocks(texts.to_batches(), size=_BLOCK_BYTES):
            words = _Words(batch, block)
            languages = batch.column(batch.schema.get_field_index("lang")).dictionary_encode()
            language, names = languages.indices.to_numpy()[words.text], np.array(languages.dictionary.to_pylist(), object)
            for size in range(1, max_words + 1):
                begins = words.whole(size)
                keys = words.fingerprints(begins, size)
                hits = np.flatnonzero(_among(mine["key"], keys))
                new, first = np.unique(keys[hits], return_index=True)
                place = np.searchsorted(mine["key"], new)
                chosen = begins[hits[first]]
                found.append(_phrases(words, chosen, size, names[language[chosen]], mine["n"][place]))
                mine = np.delete(mine, place)
                begins = begins[_among(shared, keys)]
                found.append(_phrases(words, begins, size, names[language[begins]], np.ones(len(begins), np.int64)))
            found.append(_table(names, 0, [""] * len(names), np.bincount(language, minlength=len(names))))
        merged = pa.concat_tables(found).group_by(["lang", "words", "phrase"]).aggregate([("n", "sum")])
        return merged.rename_columns({"n_sum": "n"}).select(["lang", "words", "phrase", "n"])

    return write


def _phrases(words: _Words, begins: np.ndarray, size: int, languages: np.ndarray, counts: np.ndarray) -> pa.Table:
    data = words.data.tobytes()
    columns = [[data[a:b] for a, b in zip(words.starts[begins + i].tolist(), words.ends[begins + i].tolist(), strict=True)]
               for i in range(size)]
    return _table(languages, size, [b" ".join(parts).decode() for parts in zip(*columns, strict=True)], counts)


def _table(languages: np.ndarray, size: int, phrases: list[str], counts: np.ndarray) -> pa.Table:
    return pa.table({"lang": pa.array(languages, pa.string()), "words": pa.array([size] * len(phrases), pa.int32()),
                     "phrase": pa.array(phrases, pa.string()), "n": pa.array(counts, pa.int64())})


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n``: every run of at most ``max_words`` words with its
    exact number of occurrences in texts of a language, if there are ``min_count`` or more.

    A row with 0 words has the number of all words of a language.
    """
    spark = docs.sparkSession
    # Parts of a few megabytes at least, as every part exchanges a row with every bucket.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = parts = min(bucket_count(spark), 1 + size // _PART_BYTES)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"),
        F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("language_key", F.xxhash64("lang"))
    dealt = texts.groupBy("part")
    adder = _adder(min_count)
    # The counts go straight to the tasks that add them up; only the frequent ones are kept.
    asked = dealt.applyInArrow(_short_counter(buckets), _ASKED)
    short = stored(asked.groupBy("bucket").applyInArrow(adder, _ANSWERS), "frequent-pairs")
    asked = dealt.cogroup(short.groupBy("part")).applyInArrow(_long_counter(buckets, max_words), _ASKED)
    long = stored(asked.groupBy("bucket").applyInArrow(adder, _ANSWERS), "frequent-runs")
    phrases = dealt.cogroup(short.unionAll(long).groupBy("part")).applyInArrow(
        _writer(max_words), "lang string, words int, phrase string, n long")
    return stored(phrases.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter(
        (F.col("n") >= min_count) | (F.col("words") == 0)), "phrases")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """Per language the ``top`` phrases of 2 to ``max_words`` words by how much oftener they occur
    than their parts would meet by chance: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words
    of the language; ``score`` is ``1000 * a * n / (l * r)``, rounded down. Phrases that only
    occur within a longer one are left out. Punctuation and line ends end a phrase; A-Z
    count as a-z. Ties go to the oftener, then to the smaller phrase in byte order. A null
    text is empty, a null ``lang`` counts as ``und``. Repeated rows count as often as they
    occur. An empty table gives no rows. Columns other than ``doc_id``, ``text`` and
    ``lang`` are not read.
    """
    counted = frequent_phrases(docs, min_count, max_words)
    totals = counted.filter("words = 0").select("lang", F.col("n").alias("all"))
    known = counted.filter("words > 0").select("lang", "phrase", "n")
    found = counted.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = found.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "words", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))
    # A phrase lies within a longer one each time if it does so within one that is a word longer.
    held = cuts.filter("words > 2").select("lang", "a", F.explode(F.array(
        F.when(F.col("k") == F.col("words") - 1, F.col("first")), F.when(F.col("k") == 1, F.col("rest")))).alias("phrase")).filter(
        "phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("in_longer"))
    sides = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Both products may pass 64 bits; decimals keep them exact.
    score = F.expr("(cast(a as decimal(15)) * cast(all as decimal(18)) * 1000) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    weakest = sides.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r", "all")).alias("cut"))
    kept = weakest.join(held, ["lang", "phrase"], "left").filter("in_longer is null or in_longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("cut.all").alias("n"), "cut.score")


def collocations_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of the stored documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
