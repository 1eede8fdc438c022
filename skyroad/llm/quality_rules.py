"""Document quality by weak supervision.

Hand-written rules each look at one property of a text and vote good, vote bad
or abstain. No rule has to be right: expectation-maximisation estimates from
the votes on all documents how accurate each rule is and how many documents are
good, and a document is kept if it is then more likely good than bad. A few hard
limits come first: very short texts and texts that mostly repeat themselves go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.llm.exchange import stored
from skyroad.llm.textblocks import SPACE, TextBlock, blocks, byte_hashes, mix, owners, sums

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
ABSTAIN, BAD, GOOD = 0, 1, 2
# Each rule: the measure it reads, then the value up to which it votes one way and the
# value from which it votes the other way; between them it abstains. A rule that knows
# only one kind of fault abstains on texts without it.
RULES = (
    ("symbols_per_word", 0.02, GOOD, 0.1, BAD),
    ("plain_word_share", 0.7, BAD, 0.9, GOOD),
    ("sentence_ends_per_word", 0.005, BAD, 0.02, GOOD),
    ("capital_share", 0.0, ABSTAIN, 0.5, BAD),
    ("marks_per_word", 0.0, ABSTAIN, 0.5, BAD),
    ("repeated_word_share", 0.0, ABSTAIN, 0.3, BAD),
    ("repeated_line_share", 0.0, ABSTAIN, 0.5, BAD),
    ("characters_per_word", 2.0, BAD, np.inf, GOOD),
)


def _table(characters: str) -> np.ndarray:
    chosen = np.zeros(256, dtype=bool)
    chosen[[ord(c) for c in characters]] = True
    return chosen


_SYMBOL, _MARK, _END = _table(SYMBOLS), _table("!?=~^_+@\\"), _table(".!?")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _table("abcdefghijklmnopqrstuvwxyz")
# Bytes of words as prose has them; bytes of other letters than A-Z count among them.
_PROSE = _LETTER | _table("0123456789.,;:!?'\"()-") | (np.arange(256) > 127)
_LEAD = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier, and which any other, key of the same owner."""
    keys = mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    if len(keys):
        same[1:-1] = keys[order][1:] == keys[order][:-1]
    later, shared = np.empty(len(keys), bool), np.empty(len(keys), bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return later, shared


def _odd_words(odd: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(odd) + 1, np.int64)
    np.cumsum(odd, out=total[1:])
    return total[ends] > total[starts]


def measures(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts of each text: words, characters in words, symbols, lines equal to an earlier
    one, words in three-word runs that occur twice, and what else the rules read."""
    data = block.data
    solid = ~SPACE[data]
    starts, ends, bounds = block.spans(solid)
    n_words = np.diff(bounds)
    owner = owners(bounds)
    words = byte_hashes(data, starts, ends)
    runs = np.zeros(len(words), np.uint64)
    inside = np.arange(len(words)) + 3 <= bounds[1:][owner]
    at = np.flatnonzero(inside)
    runs = mix(words[at] + words[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[at + 2] * np.uint64(0x165667B19E3779F9)) \
        if len(at) else runs[:0]
    _, shared = _repeats(runs, owner[at])
    covered = np.zeros(len(words), dtype=bool)
    for step in range(3):
        covered[at[shared] + step] = True

    line_starts, line_ends, line_bounds = block.spans(data != 10)
    filled = sums(solid, np.append(line_starts, len(data))) > 0 if len(line_starts) else np.zeros(0, bool)
    line_owner = owners(line_bounds)[filled]
    earlier, _ = _repeats(byte_hashes(data, line_starts[filled], line_ends[filled]), line_owner)
    return {
        "n_words": n_words,
        "word_chars": block.count(solid & _LEAD[data]),
        "n_symbols": block.count(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[earlier], minlength=len(block)),
        "n_repeat_words": sums(covered, bounds),
        "n_lines": np.bincount(line_owner, minlength=len(block)),
        "n_capitals": block.count(_UPPER[data]),
        "n_letters": block.count(_LETTER[data]),
        "n_plain_words": np.diff(bounds) - sums(_odd_words(solid & ~_PROSE[data], starts, ends), bounds),
        "n_marks": block.count(_MARK[data]),
        "n_ends": block.count(_END[data]),
    }


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def votes(m: dict[str, np.ndarray]) -> np.ndarray:
    """The rules' votes on each text, as the digits of one number to base 3."""
    words = np.maximum(m["n_words"], 1)
    values = {
        "symbols_per_word": m["n_symbols"] / words,
        "plain_word_share": m["n_plain_words"] / words,
        "capital_share": m["n_capitals"] / np.maximum(m["n_letters"], 1),
        "repeated_word_share": m["n_repeat_words"] / words,
        "repeated_line_share": m["n_dup_lines"] / np.maximum(m["n_lines"], 1),
        "marks_per_word": m["n_marks"] / words,
        "sentence_ends_per_word": m["n_ends"] / words,
        "characters_per_word": m["word_chars"] / words,
    }
    code = np.zeros(len(words), np.int64)
    for name, low, up_to, high, from_there in RULES:
        vote = np.where(values[name] <= low, up_to, np.where(values[name] >= high, from_there, ABSTAIN))
        code = 3 * code + vote
    return code


def posterior(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For every possible combination of votes, the probability that the text is good.

    A rule's votes are taken as independent of the others' given the quality, and
    its accuracies on good and on bad texts are estimated apart. They start at 0.8
    and keep above one half, so that good stays good. Abstaining says nothing.
    """
    every = np.arange(3 ** len(RULES))
    digits = np.stack([every // 3 ** (len(RULES) - 1 - i) % 3 for i in range(len(RULES))], axis=1)
    seen = np.zeros(len(every))
    seen[codes] = counts
    right_good, right_bad, share = np.full(len(RULES), 0.8), np.full(len(RULES), 0.8), 0.8
    good_vote, bad_vote = digits == GOOD, digits == BAD
    for _ in range(rounds):
        for_good = good_vote @ np.log(right_good) + bad_vote @ np.log(1 - right_good) + np.log(share)
        for_bad = bad_vote @ np.log(right_bad) + good_vote @ np.log(1 - right_bad) + np.log(1 - share)
        good = 1 / (1 + np.exp(np.clip(for_bad - for_good, -500, 500)))
        w_good, w_bad = seen * good, seen * (1 - good)
        # Ten imagined votes at the first guess keep estimates from few documents sober.
        right_good = np.clip((w_good @ good_vote + 8) / (w_good @ (good_vote | bad_vote) + 10), 0.55, 0.999)
        right_bad = np.clip((w_bad @ bad_vote + 8) / (w_bad @ (good_vote | bad_vote) + 10), 0.55, 0.999)
        share = np.clip((w_good.sum() + 8) / (seen.sum() + 10), 0.05, 0.95)
    return good


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its counts, ``base_failed``, ``kept`` and ``quality``.

    ``quality`` is the probability that the text is good; ``kept`` needs at least one
    half and no failed limit. A null or empty text has no words and fails. Repeated
    rows are judged each. Other columns are not read.
    """
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, votes int"
    judged = stored(docs.select("doc_id", "text").mapInArrow(_measure, schema), "quality-votes")
    # One row for each possible combination of votes.
    table = docs.sparkSession.createDataFrame(list(enumerate(_learned(judged).tolist())), "votes int, good double")
    good = F.col("good")
    return judged.join(F.broadcast(table), "votes").select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & (good >= 0.5)).alias("kept"),
                         good.alias("quality"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    table = _learned(docs.select("doc_id", "text").mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, votes int"))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            m = measures(block)
            yield batch.filter(pa.array(~base_failed(m) & (table[votes(m)] >= 0.5)))

    return docs.mapInArrow(keep, docs.schema)


def quality_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on the stored documents."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        m = measures(block)
        yield pa.record_batch({"doc_id": batch.column(0).cast(pa.int64()), **{c: m[c].astype(np.int64) for c in _COUNTS},
                               "base_failed": base_failed(m), "votes": votes(m).astype(np.int32)})


def _learned(judged: DataFrame) -> np.ndarray:
    """What the votes on texts within the hard limits say of each combination of votes."""
    # At most 3 ** len(RULES) rows reach the driver, however many documents there are.
    seen = judged.filter(~F.col("base_failed")).groupBy("votes").count().collect()
    return posterior(np.array([r["votes"] for r in seen], np.int64), np.array([r["count"] for r in seen], float))
