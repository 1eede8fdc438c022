"""Packing documents into as few fixed-length training sequences as possible.

Only the lengths of the pieces matter for a packing, and there are at most
``capacity`` different ones. So Spark counts the pieces of each length, the
packing is solved on those counts, and each piece takes a place from the plan
by its number among the pieces of its length. The plan's size depends on the
capacity, not on the number of documents.

The plan first fixes small sets of lengths that dominate every alternative
(Martello and Toth), then packs what is left best-fit, longest first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroad.llm.exchange import stored
from skyroad.llm.textblocks import blocks
from skyroad.llm.tokens import word_ids

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of a document: where it starts, its length, its sequence and its place there.

    A document is its token ids and a closing 0; a null text is the 0 alone. One of
    more than ``capacity`` ids is cut into pieces, of which only the last is shorter.
    ``sequence_id`` numbers the sequences from 0; pieces fill a sequence without gaps.
    Repeated rows are packed as often as they occur. Other columns are not read.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _cutter(tokenizer_file, capacity), f"{_PIECES}, task int, place long"), "pieces")
    runs = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, at most `capacity`
        counts[row["length"]] = row["count"]
    numbered = pieces.join(runs, ["length", "task"]).select(
        *[c.split()[0] for c in _PIECES.split(", ")], (F.col("first") + F.col("place")).alias("rank"))
    return numbered.mapInArrow(_placer(slots(plan(counts, capacity))), f"{_PIECES}, sequence_id long, offset long")


def pack_documents_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents in sequences of 2048 tokens; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _cutter(tokenizer_file: str, capacity: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = word_ids(tokenizer_file)
        task = TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, np.int64)
        for batch, block in blocks(batches):
            data, offsets = block.data.tobytes(), block.offsets.tolist()
            rows, numbers, starts, lengths, sums, places = [], [], [], [], [], []
            for row in range(len(block)):
                ids = lookup.text(data[offsets[row]:offsets[row + 1]]) + bytes(4)
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(length)
                    sums.append(zlib.crc32(part))
                    places.append(met[length])
                    met[length] += 1
            yield pa.record_batch({
                "doc_id": batch.column(0).cast(pa.int64()).take(pa.array(rows, pa.int64())),
                "piece": pa.array(numbers, pa.int32()), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                "task": pa.array([task] * len(rows), pa.int32()), "place": pa.array(places, pa.int64())})

    return cut


def plan(counts: np.ndarray, capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Fillings of a sequence, each with how many sequences have it.

    A filling lists (length, how many such pieces). ``counts[length]`` pieces of
    each length are placed, all of them.
    """
    counts = counts.copy()
    fixed = _dominating(counts, capacity)
    # Open sequences with the same filling and room are one group: room -> [filling, how many].
    groups: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in groups if r >= length), default=capacity)
            filling, open_now = groups[room].pop() if room in groups else ([], left)
            if room in groups and not groups[room]:
                del groups[room]
            fit = room // length
            full = min(open_now, left // fit)
            rest = open_now - full if filling else 0
            if full:
                groups.setdefault(room - fit * length, []).append(([*filling, (length, fit)], full))
                left -= full * fit
            if left and left < fit and (rest or not filling):
                groups.setdefault(room - left * length, []).append(([*filling, (length, left)], 1))
                left, rest = 0, rest - 1
            if filling and rest > 0:
                groups.setdefault(room, []).append((filling, rest))
    return fixed + [group for room in groups.values() for group in room]


def _dominating(counts: np.ndarray, capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Take out sets of one or two pieces that no other set with the longer piece beats.

    That holds for a piece that no other fits beside, for a partner that fills the
    sequence, and for the longest partner where no two pieces fit beside it.
    """
    fixed = []
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                counts[length] -= 1
                present = np.flatnonzero(counts)
                counts[length] += 1
                room = capacity - length
                if not len(present) or present[0] > room:
                    many = int(counts[length]) if not len(present) or 2 * length > capacity else 1
                    fixed.append(([(length, 1)], many))
                    counts[length] -= many
                    changed = True
                    continue
                least = int(present[0])
                second = least if counts[least] - (least == length) > 1 else int(present[1]) if len(present) > 1 \
                    else capacity + 1
                partner = int(present[np.searchsorted(present, room, side="right") - 1])
                if partner != room and least + second <= room:
                    break
                if partner == length:
                    many = int(counts[length]) // 2
                    fixed.append(([(length, 2)], many))
                    counts[length] -= 2 * many
                else:
                    # Taking pieces away never makes the two shortest shorter, so all equal pairs go at once.
                    many = int(min(counts[length], counts[partner]))
                    fixed.append(([(length, 1), (partner, 1)], many))
                    counts[length] -= many
                    counts[partner] -= many
                changed = True
    return fixed


def slots(fillings: list[tuple[list[tuple[int, int]], int]]) -> np.ndarray:
    """Rows (length, first rank, pieces a sequence, first sequence, offset), sorted.

    The pieces of a length take its rows in turn by rank.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, many in fillings:
        offset = 0
        for length, each in filling:
            first = taken.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            taken[length] = first + each * many
            offset += each * length
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placer(table: np.ndarray):
    lengths = np.searchsorted(table[:, 0], np.arange(table[:, 0].max() + 2)) if len(table) else np.zeros(2, int)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(3).to_numpy()
            rank = batch.column(5).to_numpy()
            row = np.empty(len(rank), np.int64)
            for one in np.unique(length):
                a, b = lengths[one], lengths[one + 1]
                mine = length == one
                row[mine] = a + np.searchsorted(table[a:b, 1], rank[mine], side="right") - 1
            _, first, each, sequence, offset = table[row].T
            turn = rank - first
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence + turn // each),
                                   pa.array(offset + turn % each * length)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return place
