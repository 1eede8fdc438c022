"""Toxic passages as maximum-scoring segments of a text.

Each word has a log-odds score of standing in toxic rather than other documents,
with a Dirichlet prior from all of them; words about which the counts say little
score below zero. One pass over a text finds all its segments of maximal score.
How high the best segment of a harmless text of that length gets follows an
extreme-value law, so scores of short and long texts compare. A logistic curve
over that, fitted on documents of its own, gives the probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyroad.llm.labelled import held_out, log_odds_shift, training_sample
from skyroad.llm.textblocks import TextBlock, blocks, byte_rolling

SLOTS = 1 << 18
PRIOR = 50.0
BEGINNINGS = (4, 6)
SIGNIFICANT = 0.05
_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _slots(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score table places of each word of the texts, and of its first four and six bytes,
    the number of each text's first word, and where the words start and end.

    Words are letter runs without regard to A-Z case. Their beginnings tell more than
    the whole word where endings vary.
    """
    block = block.lower()
    starts, ends, bounds = block.spans(_IN_WORD[block.data])
    hashes = byte_rolling(block.data)
    places = [hashes(starts, ends)] + [
        hashes(starts, np.minimum(starts + size, ends)) * np.uint64(2 * size + 1) for size in BEGINNINGS]
    return (np.stack(places) >> np.uint64(46)).astype(np.int64), bounds, starts, ends


def word_scores(toxic: np.ndarray, other: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """Scores of each table place from how many toxic and how many other documents have it.

    ``texts`` counts the documents of both kinds.
    """
    total = toxic + other
    prior = 0.5 + PRIOR * total / max(total.sum(), 1.0)
    odds = np.log((toxic + prior) / (texts[0] + 2 * prior)) - np.log((other + prior) / (texts[1] + 2 * prior))
    # A word may score above zero only if chance would hardly lift any word of the table so
    # far above the toxic share of documents.
    share = np.clip(texts[0] / max(sum(texts), 1), 1e-6, 1 - 1e-6)
    own = np.clip(toxic / np.maximum(total, 1), 1e-12, 1 - 1e-12)
    surprise = total * (own * np.log(own / share) + (1 - own) * np.log((1 - own) / (1 - share)))
    sure = (own > share) & (surprise > np.log(max((total > 0).sum(), 1)) + 2)
    return np.where(sure, odds, np.clip(odds, -1.0, 0.0)) - 0.2


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and score of all maximal-scoring segments, in linear time (Ruzzo and Tompa).

    Each open segment keeps the number of the last one before it that begins at a lower
    sum, so that no search passes the segments between them again.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    open_segments: list[tuple[float, float, int, int]] = []
    lower: list[int] = []
    for at in np.flatnonzero(scores > 0).tolist():
        left, right, start = float(total[at]), float(total[at + 1]), at
        back = len(open_segments) - 1
        while True:
            while back >= 0 and open_segments[back][0] >= left:
                back = lower[back]
            if back < 0 or open_segments[back][1] >= right:
                open_segments.append((left, right, start, at + 1))
                lower.append(back)
                break
            left, _, start, _ = open_segments[back]
            before = lower[back]
            del open_segments[back:], lower[back:]
            back = before
    return [(start, end, right - left) for left, right, start, end in open_segments]


class Model:
    """Word scores, the extreme-value law of harmless texts, and the final curve."""

    def __init__(self, scores: np.ndarray, slots: np.ndarray, bounds: np.ndarray, labels: np.ndarray):
        """Fit law and curve on texts that the scores were not made from."""
        self.scores = scores.astype(np.float32)
        values = self._values(slots)
        harmless = values[np.repeat(labels == 0, np.diff(bounds))]
        self.decay = _decay(harmless)
        best = np.array([max((score for *_, score in segments(values[a:b])), default=0.0)
                         for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        lengths = np.maximum(np.diff(bounds), 1)
        clean = labels == 0
        # E[exp(-decay * best) * length] is what the law's constant balances.
        self.factor = 1 / max(np.mean(lengths[clean] * np.exp(-self.decay * best[clean])), 1e-9) if clean.any() else 1.0
        self.curve = _logistic(self._features(slots, bounds)[0], labels)

    def _values(self, slots: np.ndarray) -> np.ndarray:
        """A word's score is the best of its own and its beginnings'."""
        return self.scores[slots].max(axis=0)

    def _features(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """What the curve takes of each text, and the text's significant segments."""
        rows = np.zeros((len(bounds) - 1, 3))
        rows[:, 0] = 1
        values = self._values(slots)
        significant = []
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            found = np.array(segments(values[a:b])).reshape(-1, 3)
            expected = self.factor * (b - a) * np.exp(-self.decay * found[:, 2])  # as many by chance
            significant.append(found[expected < SIGNIFICANT] + [a, a, 0])
            rows[row, 1] = min(max(-np.log(max(expected.min(), 1e-15)), -5), 30) if len(found) else -5
            rows[row, 2] = min(len(significant[-1]), 5)
        return rows, significant

    def judge(self, block: TextBlock) -> tuple[np.ndarray, pa.Array]:
        """Each text's probability and its significant passages."""
        slots, bounds, starts, ends = _slots(block)
        rows, significant = self._features(slots, bounds)
        found = np.concatenate(significant)
        sizes = [len(x) for x in significant]
        # Places count characters: bytes that do not continue one.
        place = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
        text = np.repeat(place[block.offsets[:-1]], sizes)
        first, last = found[:, 0].astype(np.int64), found[:, 1].astype(np.int64) - 1
        passages = pa.StructArray.from_arrays(
            [pa.array(place[starts[first]] - text), pa.array(place[ends[last]] - text), pa.array(found[:, 2])],
            ["start", "end", "score"])
        return 1 / (1 + np.exp(-rows @ self.curve)), pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), passages)


def _decay(scores: np.ndarray) -> float:
    """The positive solution of mean(exp(decay * score)) = 1."""
    if not len(scores) or scores.max() <= 0:
        return 1.0
    values, counts = np.unique(np.round(scores, 3), return_counts=True)
    share = counts / counts.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if (share * np.exp(np.minimum(middle * values, 500))).sum() < 1:
            low = middle
        else:
            high = middle
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots, sizes, labels = [], [], []
    for batch, block in blocks(batches):
        s, bounds, *_ = _slots(block)
        slots.append(s)
        sizes.append(np.diff(bounds))
        labels.append(batch.column(1).to_numpy())
    if not slots:
        return
    slots, sizes, labels = np.concatenate(slots, axis=1), np.concatenate(sizes), np.concatenate(labels)
    learns = np.arange(len(labels)) % 4 > 0  # the others fit the law and the curve
    owner = np.repeat(np.arange(len(labels)), sizes)
    counts = []
    for kind in (1, 0):
        mine = np.flatnonzero((learns & (labels == kind))[owner])
        pairs = np.unique((owner[mine] * SLOTS + slots[:, mine]).ravel())
        counts.append(np.bincount(pairs % SLOTS, minlength=SLOTS).astype(float))
    scores = word_scores(*counts, (int((learns & (labels == 1)).sum()), int((learns & (labels == 0)).sum())))
    rest = slots[:, ~learns[owner]]
    model = Model(scores, rest, np.concatenate([[0], np.cumsum(sizes[~learns])]), labels[~learns])
    yield pa.record_batch({"scores": [model.scores.tobytes()], "law": [[model.decay, model.factor, *model.curve]]})


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on a bounded sample of labelled documents, in one task; None without any."""
    sample = training_sample(docs, labels, "toxic")
    rows = sample.coalesce(1).mapInArrow(_fit, "scores binary, law array<double>").collect()
    if not rows:
        return None
    model = Model.__new__(Model)
    model.scores = np.frombuffer(rows[0]["scores"], np.float32)
    model.decay, model.factor = rows[0]["law"][:2]
    model.curve = np.array(rows[0]["law"][2:])
    model.curve[0] += log_odds_shift(labels, "toxic")
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``passages``.

    ``passages`` are the toxic passages that chance hardly explains, in order: ``start``
    and ``end`` in characters of the text, counted from 0 and without the end, and the
    sum of their words' scores. The score of the text follows from how
    sure its best passage is and how many there are.

    A null or empty text has no segment and scores low. Only texts are scored; the
    other columns and the labels of a document never count. Without labelled
    documents every score is 0.
    """
    model = train(docs, labels)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            if model is None:
                chance, found = np.zeros(len(block)), pa.array([[]] * len(block), _PASSAGES)
            else:
                chance, found = model.judge(block)
            yield pa.record_batch([batch.column(0).cast(pa.int64()), batch.column(2), pa.array(chance),
                                   pa.array((chance >= 0.5).astype(np.int32)), found],
                                  names=["doc_id", "held_out", "score", "predicted", "passages"])

    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int, "
        "passages array<struct<start:long,end:long,score:double>>")


def score_toxicity_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the stored documents, as their labels mark it."""
    return score_toxicity(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
