"""Drawing the documents of a corpus that read most like a target collection.

Both collections are described by how often their runs of one to three words occur,
counted in hashed buckets. A run that is commoner in the target than in the corpus
speaks for a document, a rarer one against it. The documents with the largest sum of
these gains and a random share (the Gumbel top-k draw) form a sample without
replacement, weighted by the likelihood ratio.

A run's bucket comes from its CRC-32 checksum. The checksum of a run follows from those
of its words and their lengths, so each text is read once: a dictionary automaton
(Aho-Corasick) over the distinct words of a block of texts reports every word with its
checksum and length, and the checksums of neighbouring words are put together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.llm.exchange import stored
from skyroad.llm.textblocks import LOWER, TextBlock, blocks, sums
from skyroad.operators.sequence import number_within

BUCKETS = 10_000
RUN_WORDS = 3
PERCENT = 5
MIN_WORDS = 20
SEED = "42"
_DICTIONARY_BYTES = 4_000_000

# Digits, letters and all bytes of other characters make words; A-Z count as a-z.
_WORD_BYTES = np.arange(256) > 127
_WORD_BYTES[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = True
_PLAIN = np.where(_WORD_BYTES, LOWER, 32).astype(np.uint8)


def _moved(checksums: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksums after more bytes, whose effect ``table`` has for each byte of a checksum."""
    return (table[0, checksums & 255] ^ table[1, checksums >> 8 & 255]
            ^ table[2, checksums >> 16 & 255] ^ table[3, checksums >> 24])


def _move_tables(longest: int) -> np.ndarray:
    """What 0 to ``longest`` zero bytes make of each byte of a checksum."""
    tables = np.empty((longest + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    # Without its leading and closing inversion, the checksum of one byte is its table value.
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    for n in range(longest):
        tables[n + 1] = one[tables[n] & 255] ^ (tables[n] >> 8)
    return tables


_MOVES = _move_tables(256)


def joined_checksums(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings one after the other, from those of both and the second's length."""
    short = second_bytes & 255
    out = (_MOVES[short, 0, first & 255] ^ _MOVES[short, 1, first >> 8 & 255]
           ^ _MOVES[short, 2, first >> 16 & 255] ^ _MOVES[short, 3, first >> 24])
    move, left = _MOVES[256], second_bytes >> 8
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] = _moved(out[odd], move)
        move, left = _moved(move, move), left >> 1
    return out ^ second


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The checksum and length of every word, and the number of each text's first word."""
    # One blank before each text and at the end, so that blanks enclose every word.
    text = np.insert(_PLAIN[block.data], block.offsets, 32).tobytes()
    automaton = ahocorasick.Automaton()
    distinct = set(text.split())
    for word in distinct:
        automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << 31 | len(word))
    if not distinct:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(block) + 1, np.int64)
    automaton.make_automaton()
    found = np.fromiter(chain.from_iterable(automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
    begins = block.offsets + np.arange(len(block) + 1)
    return ((found[:, 1] >> 31).astype(np.uint32), found[:, 1] & ((1 << 31) - 1),
            np.searchsorted(found[:, 0], begins, side="right"))


def _features(block: TextBlock, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words and the text it is in, and each text's number of words."""
    checksums, length, bounds = _words(block)
    owner = np.repeat(np.arange(len(block)), np.diff(bounds))
    blank = np.full(len(checksums), zlib.crc32(b" "), np.uint32)
    after_blank, run = joined_checksums(blank, checksums, length), checksums
    found, owners = [run % np.uint32(buckets)], [owner]
    for more in range(1, RUN_WORDS):
        run = joined_checksums(run[:-1], after_blank[more:], length[more:] + 1)
        inside = owner[more:] == owner[:-more]
        found.append((run % np.uint32(buckets))[inside])
        owners.append(owner[more:][inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), np.diff(bounds)


def _counter(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, block in blocks(batches, size=_DICTIONARY_BYTES):
            total += np.bincount(_features(block, buckets)[0], minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    return count


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; one row per bucket reaches the caller."""
    rows = texts.select("text").mapInArrow(_counter(buckets), "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much commoner it is in the target."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weigher(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches, size=_DICTIONARY_BYTES):
            bucket, owner, words = _features(block, len(gains))
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(block) + 1))
            yield pa.record_batch([batch.column(0), pa.array(np.diff(bounds)), pa.array(words),
                                   pa.array(sums(gains[bucket[order]], bounds))],
                                  names=["doc_id", "n_features", "n_words", "weight"])

    return weigh


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                     buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` sums the gains of the text's runs of one to three words, ``score`` adds the
    random share, which depends on ``seed`` and the id alone. Of the documents with
    at least ``min_words`` words, ``percent`` in a hundred with the highest scores are drawn;
    ``rank`` is their place from 1, null for all others. Ties go to the smaller id; the
    order of repeated rows is arbitrary. A null text is empty, weighs 0 and is never drawn.
    A null id takes part like an empty one and loses ties. An empty ``docs`` gives no
    rows, and an empty target makes all texts equally unlikely, up to their common runs.
    Only ``doc_id`` and ``text`` are read.
    """
    gains = _gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigher(gains), "doc_id long, n_features long, n_words long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).withColumn(
        "eligible", F.col("n_words") >= min_words), "scored")
    drawn = scored.filter("eligible").count() * percent // 100
    ranked = number_within(scored, ["eligible"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("eligible") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def draw_like_benchmark_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents, with those drawn that read like the benchmark's texts."""
    return draw_like_target(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
