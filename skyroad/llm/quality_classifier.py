"""A learned quality classifier on words and parts of words.

Every word and every run of three or four characters at or in a word has a learned
vector in a hashed table; all words that repeat the one before them share another. A document is the mean of its vectors, a softmax over it
gives the class. Stochastic gradient descent fits both in one task, on a bounded
sample. As the softmax reads the mean linearly, scoring needs only one number per
vector, so it costs a few lookups a byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyroad.llm.labelled import held_out, training_sample
from skyroad.llm.textblocks import SPACE, TextBlock, blocks, byte_hashes, owners, sums

SLOTS = 1 << 17
WIDTH = 8
EPOCHS = 5
RATE = 0.5
THRESHOLD = 0.3


def _features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table places of words, of repeated words, then of three and of four characters; each with the documents' bounds."""
    solid = ~SPACE[block.data]
    starts, ends, bounds = block.spans(solid)
    words = byte_hashes(block.data, starts, ends)
    yield (words >> np.uint64(47)).astype(np.int64), bounds
    again = np.flatnonzero(words[1:] == words[:-1]) + 1  # one place for every word that repeats the last
    again = again[owners(bounds)[again] == owners(bounds)[again - 1]]
    yield np.zeros(len(again), np.int64), np.searchsorted(again, bounds)
    data = np.where(solid, block.data, 32).astype(np.uint32)
    for n in (3, 4):
        if len(data) < n:
            continue
        code = np.zeros(len(data) - n + 1, np.uint32)
        inner = np.ones(len(code), dtype=bool)
        for step in range(n):
            code = (code ^ data[step:len(code) + step]) * np.uint32(16777619)
            if 0 < step < n - 1:
                inner &= solid[step:len(code) + step]
        inner &= owners(block.offsets)[:len(code)] == owners(block.offsets)[n - 1:]
        places = np.flatnonzero(inner)
        code = (code ^ np.uint32(n)) * np.uint32(2654435761)
        yield (code[places] >> np.uint32(15)).astype(np.int64), np.searchsorted(places, block.offsets)


def _counted(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each document's distinct table places, and the share of each."""
    parts = list(_features(block))
    for row in range(len(block)):
        mine = np.concatenate([places[bounds[row]:bounds[row + 1]] for places, bounds in parts])
        places, counts = np.unique(mine, return_counts=True)
        yield places, counts / max(len(mine), 1)


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch, block in blocks(batches):
        texts += [(p.astype(np.int32), s.astype(np.float32)) for p, s in _counted(block)]
        labels += batch.column(1).to_pylist()
    if not texts:
        return
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (SLOTS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(texts)
    weight = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    for step in range(steps):
        if step % len(texts) == 0:
            order = random.permutation(len(texts))
        at = order[step % len(texts)]
        places, share = texts[at]
        mean = share @ vectors[places]
        logits = mean @ out + bias
        chance = np.exp(logits - logits.max())
        chance /= chance.sum()
        chance[labels[at]] -= 1
        error = (RATE * (1 - step / steps) * min(weight[labels[at]], 5.0) * chance).astype(np.float32)
        back = out @ error
        out -= np.outer(mean, error)
        bias -= error
        # A share is small, so the vectors' own steps are scaled up to keep pace.
        vectors[places] -= np.minimum(share * 50, 1.0)[:, None] * back
    reads = vectors @ (out[:, 1] - out[:, 0])
    yield pa.record_batch({"reads": [reads.astype(np.float32).tobytes()], "bias": [float(bias[1] - bias[0])]})


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    A null or empty text has the score of no evidence. Only texts are scored; the
    other columns and the labels of a document never count. Without labelled
    documents every score is one half.
    """
    rows = training_sample(docs, labels, "quality").coalesce(1).mapInArrow(_fit, "reads binary, bias double").collect()
    reads = np.frombuffer(rows[0]["reads"], np.float32) if rows else np.zeros(SLOTS, np.float32)
    bias = rows[0]["bias"] if rows else 0.0

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            total, count = np.zeros(len(block)), np.zeros(len(block))
            for places, bounds in _features(block):
                total += sums(reads[places], bounds)
                count += np.diff(bounds)
            chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -30, 30)))
            yield pa.record_batch([batch.column(0).cast(pa.int64()), batch.column(2), pa.array(chance),
                                   pa.array((chance >= THRESHOLD).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def score_quality_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the stored documents, as their labels mark it."""
    return score_quality(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
