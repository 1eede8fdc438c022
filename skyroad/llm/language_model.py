"""How well a language model learned from the corpus predicts each document.

The model is prediction by partial matching over bytes: the counts of what follows
each context of up to five symbols. A symbol not seen in a context costs an escape to
the next shorter one, where the symbols of the longer one are ruled out. The symbols
are all byte values; blanks never stand within words, so two of them mark the ends of
words and texts. All contexts of all learning texts count.

For comparison each document also gets its probability under single words with
add-one smoothing.

Counts of words and contexts grow with the corpus and stay distributed. The texts are
dealt into parts. A part asks each bucket of counts for its distinct words and runs of
symbols, adding what they count for, and gets back the corpus' values for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.llm.exchange import packed_columns, packed_rows, stored
from skyroad.llm.textblocks import SPACE, TextBlock, blocks, mix, run_starts, sums

SYMBOLS = 256
ORDER = 5
BITS = 8
GAP, END = 32, 10  # between words, and after the last word
HELD_OUT = 7
ROWS_HELD = 3_000_000
# Levels below have at most 65,536 runs. The others follow from a bucket's own runs, as
# runs are dealt by the two symbols before the last.
SHORTEST = 2
_COUNT = np.dtype([("key", "<i8"), ("n", "<i8")])
_CHANCE = np.dtype([("key", "<i8"), ("log", "<f4")])


def held_out() -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 2, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.

    A text is its words without regard to A-Z case, then one end, which counts as a
    token. A null or empty text is the end alone. Repeated rows count as often as they
    occur. Other columns are not read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text", held_out().alias("held_out"))
    asked = stored(texts.select("part", "text", "held_out").groupBy("part").applyInArrow(
        _asker(parts), "bucket int, part int, runs binary, words binary, pairs binary"), "asked")
    pairs = asked.filter(F.length("pairs") > 0).select("pairs").mapInArrow(_unpacked, "key long, n long").groupBy(
        "key").agg(F.sum("n").alias("n")).collect()
    short = _merged(np.array([(r["key"], r["n"]) for r in pairs], _COUNT))
    answers = stored(asked.drop("pairs").groupBy("bucket").applyInArrow(
        _answerer(short), "part int, runs binary, words binary, tokens long, distinct long"), "answers")
    totals = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    learned = texts.filter(~F.col("held_out")).count()
    tokens, distinct = (totals[0] or 0) + learned, (totals[1] or 0) + (learned > 0)
    scored = texts.groupBy("part").cogroup(answers.select("part", "runs", "words").groupBy("part")).applyInArrow(
        _score, "doc_id long, held_out boolean, n_tokens long, n_known long, log double, score double")
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(learned > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log") + float(np.log10(learned + 1)) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias(
            "base_score"), "score")


def score_texts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the stored documents."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case texts as symbols, where each begins, and their numbers of words."""
    solid = ~SPACE[block.data]
    starts, ends, bounds = block.spans(solid)
    count = np.diff(bounds)
    letters = np.flatnonzero(solid)
    word = np.repeat(np.arange(len(starts)), ends - starts)
    blank = np.concatenate([[0], np.cumsum(count == 0)])
    owner = np.repeat(np.arange(len(block)), count)
    # Every word is followed by one symbol, and a text without words is one symbol.
    size = block.count(solid) + np.maximum(count, 1)
    begins = np.concatenate([[0], np.cumsum(size)])
    symbols = np.full(begins[-1], GAP, np.uint8)
    symbols[np.arange(len(letters)) + word + blank[owner[word]] if len(letters) else letters] = block.data[letters]
    symbols[begins[1:] - 1] = END
    return symbols, begins, count


def _grams(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each symbol with the ones before it as one number; ends stand before a text."""
    place = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    code = symbols.astype(np.int64)
    for back in range(1, ORDER + 1):
        before = np.full(len(symbols), END, np.int64)
        before[back:] = symbols[:-back]
        code += np.where(place >= back, before, END) << BITS * back
    return code


class Trie:
    """Chances of symbols after contexts of up to ``ORDER`` symbols.

    Level ``k`` has runs of ``k + 1`` symbols and how often each occurred. In a context,
    a symbol seen ``c`` of ``n`` times has ``c / (n + d)`` and the escape ``d / (n + d)``,
    where ``d`` symbols were seen. After an escape the symbols of the longer context are
    ruled out, and the chances of the others scaled up to one.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[tuple[np.ndarray, ...]] = []
        for runs, counts in levels:
            if not len(runs):
                break
            begins = run_starts(runs >> BITS)
            seen = np.diff(np.append(begins, len(runs)))
            total = np.add.reduceat(counts, begins)
            below = self.chance(runs)
            # A context that every symbol has followed needs no escape.
            left = np.maximum(1 - np.add.reduceat(below, begins), 1e-9)
            some = np.where(seen < SYMBOLS, seen, 0)
            chance = counts / np.repeat(total + some, seen)
            self.levels.append((runs, chance.astype(np.float32), (runs >> BITS)[begins],
                                (some / (total + some) / left).astype(np.float32)))

    def chance(self, codes: np.ndarray) -> np.ndarray:
        """The chance of each code's last symbol after the ones before it."""
        out = np.ones(len(codes))
        open_now = np.arange(len(codes))
        for level in range(len(self.levels) - 1, -1, -1):
            runs, chance, contexts, escape = self.levels[level]
            code = codes[open_now] & ((1 << BITS * (level + 1)) - 1)
            at = np.minimum(np.searchsorted(runs, code), len(runs) - 1)
            found = runs[at] == code
            out[open_now[found]] *= chance[at[found]]
            open_now, code = open_now[~found], code[~found] >> BITS
            at = np.minimum(np.searchsorted(contexts, code), len(contexts) - 1)
            out[open_now] *= np.where(contexts[at] == code, escape[at], 1.0)
        out[open_now] /= SYMBOLS
        return np.maximum(out, 1e-30)


def _merged(rows: np.ndarray) -> np.ndarray:
    """One row per key, in order of the keys, with the sum of its counts."""
    rows = rows[np.argsort(rows["key"], kind="stable")]
    begins = run_starts(rows["key"])
    out = rows[begins]
    if len(out):
        out["n"] = np.add.reduceat(rows["n"], begins)
    return out


def _shortened(rows: np.ndarray, level: int) -> np.ndarray:
    """The counts of the runs' last ``level + 1`` symbols."""
    rows = rows.copy()
    rows["key"] &= (1 << BITS * (level + 1)) - 1
    return _merged(rows)


class _Counter:
    """Distinct keys with how often the learning texts have them."""

    def __init__(self):
        self.rows, self.held = [np.zeros(0, _COUNT)], 0

    def add(self, keys: np.ndarray, learns: np.ndarray) -> None:
        for mine, counts in ((learns, True), (~learns, False)):
            key, n = np.unique(keys[mine], return_counts=True)
            rows = np.zeros(len(key), _COUNT)
            rows["key"], rows["n"] = key, n * counts
            self.rows.append(rows)
            self.held += len(rows)
        if self.held > ROWS_HELD:
            self.rows, self.held = [self.total()], 0

    def total(self) -> np.ndarray:
        return _merged(np.concatenate(self.rows))


def _dealt(rows: np.ndarray, bucket: np.ndarray, buckets: int) -> list[bytes]:
    """The packed rows of each bucket, in their order."""
    order = np.argsort(bucket, kind="stable")
    rows, cuts = rows[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [packed_columns(rows[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _asker(buckets: int):
    """What a part of the texts asks each bucket for, and its counts of pairs of symbols."""
    def ask(table: pa.Table) -> pa.Table:
        runs, words = _Counter(), _Counter()
        for batch, block in blocks(table.to_batches()):
            learns = ~batch.column(2).to_numpy(zero_copy_only=False)
            block = block.lower()
            symbols, bounds, _ = _symbols(block)
            runs.add(_grams(symbols, bounds), np.repeat(learns, np.diff(bounds)))
            hashes, bounds = block.word_hashes()
            words.add(hashes.view(np.int64), np.repeat(learns, np.diff(bounds)))
        run, word = runs.total(), words.total()
        pairs = _shortened(run[run["n"] > 0], SHORTEST - 1)
        context = run["key"] >> BITS & ((1 << BITS * SHORTEST) - 1)
        return pa.table({
            "bucket": pa.array(range(buckets), pa.int32()),
            "part": pa.array([table.column("part")[0].as_py()] * buckets, pa.int32()),
            "runs": pa.array(_dealt(run, _bucket(context, buckets), buckets), pa.binary()),
            "words": pa.array(_dealt(word, _bucket(word["key"], buckets), buckets), pa.binary()),
            "pairs": pa.array([packed_columns(pairs)] + [b""] * (buckets - 1), pa.binary())})

    return ask


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _merged(np.concatenate([packed_rows(x, _COUNT) for x in batch.column(0).to_pylist()]))
        yield pa.record_batch({"key": rows["key"], "n": rows["n"]})


def _answerer(short: np.ndarray):
    """The corpus' chances of runs and counts of words, for each part that asked a bucket."""
    def answer(table: pa.Table) -> pa.Table:
        asked = [packed_rows(x, _COUNT) for x in table.column("runs").to_pylist()]
        total = _merged(np.concatenate(asked))
        seen = total[total["n"] > 0]
        levels = [_shortened(short, level) for level in range(SHORTEST)]
        levels += [_shortened(seen, level) for level in range(SHORTEST, ORDER + 1)]
        log = np.log10(Trie([(x["key"], x["n"]) for x in levels]).chance(total["key"]))
        runs = []
        for rows in asked:
            out = np.empty(len(rows), _CHANCE)
            out["key"], out["log"] = rows["key"], log[np.searchsorted(total["key"], rows["key"])]
            runs.append(packed_columns(out))
        asked = [packed_rows(x, _COUNT) for x in table.column("words").to_pylist()]
        total = _merged(np.concatenate(asked))
        words = []
        for rows in asked:
            rows["n"] = total["n"][np.searchsorted(total["key"], rows["key"])]
            words.append(packed_columns(rows))
        first = np.arange(len(words)) == 0
        return pa.table({"part": table.column("part"), "runs": pa.array(runs, pa.binary()),
                         "words": pa.array(words, pa.binary()), "tokens": first * int(total["n"].sum()),
                         "distinct": first * int((total["n"] > 0).sum())})

    return answer


class _Lookup:
    """Values by key, for keys that all have one; much faster than a binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys.view(np.uint64))
        order = np.argsort(hashes)
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.keys, self.values = keys[order], values[order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.first[(mix(keys.view(np.uint64)) >> self.shift).astype(np.int64)]
        missed = np.flatnonzero(self.keys[at] != keys)
        while len(missed):
            at[missed] += 1
            missed = missed[self.keys[at[missed]] != keys[missed]]
        return self.values[at]


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """A part's texts with the sums over their words and symbols."""
    runs = np.concatenate([packed_rows(x, _CHANCE) for x in answers.column("runs").to_pylist()])
    words = np.concatenate([packed_rows(x, _COUNT) for x in answers.column("words").to_pylist()])
    chance = _Lookup(np.ascontiguousarray(runs["key"]), runs["log"].astype(np.float64))
    times = _Lookup(np.ascontiguousarray(words["key"]), words["n"])
    out = []
    for batch, block in blocks(texts.to_batches()):
        block = block.lower()
        symbols, begins, count = _symbols(block)
        hashes, bounds = block.word_hashes()
        n = times(hashes.view(np.int64))
        out.append(pa.record_batch([
            batch.column(1), batch.column(3), pa.array(count + 1), pa.array(sums(n > 0, bounds)),
            pa.array(sums(np.log10(n + 1), bounds)), pa.array(sums(chance(_grams(symbols, begins)), begins))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "log", "score"]))
    return pa.Table.from_batches(out)
