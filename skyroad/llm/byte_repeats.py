"""Removing byte strings that an earlier document has, by phrases that meet at triggers.

A rolling hash puts triggers into the texts, at least one into every ``length``
bytes, and at the same place of equal strings. The strings that share a trigger
form a phrase. Where a trigger occurs in one document only, nothing repeats, and
that part of the text is left alone. The other phrases meet by trigger. There each
distinct phrase is kept once, and its strings of ``length`` bytes are sorted: equal
ones become neighbours and tell the earliest document that has them, without
sorting the corpus itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.llm.exchange import bucket_count, packed_columns, packed_rows, stored
from skyroad.llm.textblocks import (
    BLOCK_BYTES,
    TextBlock,
    blocks,
    byte_hashes,
    byte_rolling,
    ids,
    leftmost_minima,
    owners,
    run_starts,
    text_array,
)

LENGTH = 50
TRIGGER = 20
ROWS_PER_FLUSH = 1_000_000
BYTES_PER_FLUSH = 2_000_000
# What one task holds at once, however large the corpus is.
TEXT_PER_BUCKET = 4_000_000
STRINGS_PER_SORT = 250_000
_SPOT = np.dtype([("doc", "<i8"), ("trigger", "<u4"), ("at", "<u4")])
_PHRASE = np.dtype([("doc", "<i8"), ("key", "<i4"), ("start", "<u4"), ("count", "<u2")])
_SPAN = np.dtype([("doc", "<i8"), ("key", "<i4"), ("start", "<i4"), ("stop", "<i4")])


def repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans of each document made of ``length``-byte strings that a document with a
    smaller doc_id has too: ``doc_id``, ``text_key``, ``start``, ``stop``.

    A null doc_id counts as the largest. Spans may touch or overlap.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(bucket_count(docs.sparkSession), text_bytes // TEXT_PER_BUCKET)
    own = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)).alias("doc_id")
    keyed = docs.select(own, "text", F.hash("text").alias("text_key"))
    spots = keyed.select("doc_id", "text").mapInArrow(
        _spot_blocks(length, buckets), "bucket int, spots binary, shared binary")
    shared = stored(spots.groupBy("bucket").applyInArrow(_shared_spots, "doc_id long, places binary"), "triggers")
    shared = shared.groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    texts = stored(keyed.join(shared, "doc_id"), "texts-with-repeats")
    phrases = texts.mapInArrow(_phrase_blocks(length, buckets), "bucket int, heads binary, phrases binary, spans binary")
    return stored(phrases.groupBy("bucket").applyInArrow(
        _earliest(length), "doc_id long, text_key int, start int, stop int"), "spans")


def byte_repeat_counts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Texts count as UTF-8 bytes, a null text as empty. Strings are judged on the
    input; the digest is that of the bytes left. Repeated rows do not remove each
    other. Other columns are not read.
    """
    spans = repeated_bytes(docs, length).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list(F.array("start", "stop"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), "spans")
    own = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    return docs.select("doc_id", "text").join(
        spans, (own == F.col("cut_id")) & (F.hash("text") == F.col("cut_key")), "left").select(
        "doc_id", "text", "spans").mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def byte_repeat_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stored documents lose to 50-byte strings of earlier documents."""
    return byte_repeat_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _triggers(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each ``length``-byte string within a document: its start, document and trigger
    place; and the rolling hash at every place."""
    size = len(block.data)
    if size < length:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    places = np.arange(size - TRIGGER + 1)
    rolling = byte_hashes(block.data, places, places + TRIGGER)
    owner = owners(block.offsets)
    start = np.flatnonzero(np.arange(size) + length <= block.offsets[1:][owner])
    return start, owner[start], leftmost_minima(rolling, length - TRIGGER + 1)[start], rolling


def _spot_blocks(length: int, buckets: int):
    def pack(parts):
        doc, trigger, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((doc, trigger))
        doc, trigger, at = doc[order], trigger[order], at[order]
        begins = run_starts(trigger)
        stops = np.append(begins[1:], len(trigger))
        several = np.repeat(doc[begins] != doc[stops - 1], stops - begins)
        # A trigger that two documents of this task have is shared for all of them. One
        # of them speaks for it elsewhere; in one document, all its places do.
        rows = np.empty(len(doc), _SPOT)
        rows["doc"], rows["at"], rows["trigger"] = doc, at, (trigger >> np.uint64(32)).astype(np.uint32)
        send = ~several
        send[begins] = True
        bucket = (trigger % np.uint64(buckets)).astype(np.int64)
        chosen = np.flatnonzero(send)
        chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
        cuts = np.append(run_starts(bucket[chosen]), len(chosen))
        out = [(int(bucket[chosen[a]]), packed_columns(rows[chosen[a:b]]), b"")
               for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if several.any():
            out.append((int(trigger[0] % np.uint64(buckets)), b"", packed_columns(rows[several])))
        return pa.record_batch([pa.array(x, t) for x, t in zip(
            zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
            names=["bucket", "spots", "shared"])

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch, block in blocks(batches):
            start, owner, at, rolling = _triggers(block, length)
            first = run_starts(at, owner)
            at, owner = at[first], owner[first]
            parts.append((ids(batch)[owner], rolling[at], at - block.offsets[owner]))
            held += len(at)
            if held >= ROWS_PER_FLUSH:
                yield pack(parts)
                parts, held = [], 0
        if held:
            yield pack(parts)

    return make


def _shared_spots(table: pa.Table) -> pa.Table:
    """The places of triggers that more than one document has, packed per document."""
    rows = np.concatenate([packed_rows(x, _SPOT) for x in table.column("spots").to_pylist()])
    rows = rows[np.lexsort((rows["doc"], rows["trigger"]))]
    begins = run_starts(rows["trigger"])
    stops = np.append(begins[1:], len(rows))
    several = np.repeat(rows["doc"][begins] != rows["doc"][stops - 1], stops - begins) if len(rows) else []
    rows = np.concatenate([rows[several], *(packed_rows(x, _SPOT) for x in table.column("shared").to_pylist())])
    rows = rows[np.argsort(rows["doc"], kind="stable")]
    cuts = np.append(run_starts(rows["doc"]), len(rows))
    return pa.table({"doc_id": rows["doc"][cuts[:-1]], "places": pa.array(
        [rows["at"][a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _phrase_blocks(length: int, buckets: int):
    def pack(parts):
        heads, trigger = (np.concatenate(x) for x in list(zip(*parts, strict=True))[:2])
        data = np.concatenate([p[2] for p in parts])
        sizes = heads["count"].astype(np.int64) + length - 1
        ends = np.cumsum(sizes)
        content = byte_hashes(data, ends - sizes, ends)
        order = np.lexsort((heads["doc"], content))
        begins = run_starts(content[order])
        least = np.repeat(heads["doc"][order[begins]], np.diff(np.append(begins, len(order))))
        later = np.zeros(len(heads), dtype=bool)
        later[order] = heads["doc"][order] > least
        spans = _spans(heads[later], length)
        chosen = np.flatnonzero(~later)
        bucket = (trigger % np.uint64(buckets)).astype(np.int64)
        chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
        cuts = np.append(run_starts(bucket[chosen]), len(chosen))
        out = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            mine = chosen[a:b]
            out.append((int(bucket[mine[0]]), packed_columns(heads[mine]),
                        data[_ranges(ends[mine] - sizes[mine], sizes[mine])].tobytes(), b""))
        if len(spans):
            out.append((int(trigger[0] % np.uint64(buckets)), b"", b"", packed_columns(spans)))
        return pa.record_batch([pa.array(x, t) for x, t in zip(
            zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            names=["bucket", "heads", "phrases", "spans"])

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch, block in blocks(batches):
            start, owner, at, rolling = _triggers(block, length)
            shared = np.zeros(len(block.data) + 1, dtype=bool)
            for row, places in enumerate(batch.column(batch.schema.get_field_index("places")).to_pylist()):
                found = np.frombuffer(b"".join(places), np.uint32) + block.offsets[row]
                shared[found[found < block.offsets[row + 1]]] = True
            begins = run_starts(at, owner)
            counts = np.diff(np.append(begins, len(at)))
            chosen = shared[at[begins]]
            begins, counts = begins[chosen], counts[chosen]
            if not len(begins):
                continue
            heads = np.empty(len(begins), _PHRASE)
            row = owner[begins]
            heads["doc"], heads["key"] = ids(batch)[row], batch.column(
                batch.schema.get_field_index("text_key")).to_numpy()[row]
            heads["start"], heads["count"] = start[begins] - block.offsets[row], counts
            data = block.data[_ranges(start[begins], counts + length - 1)]
            parts.append((heads, rolling[at[begins]], data))
            held += len(data)
            if held >= BYTES_PER_FLUSH:
                yield pack(parts)
                parts, held = [], 0
        if held:
            yield pack(parts)

    return make


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _spans(heads: np.ndarray, length: int) -> np.ndarray:
    spans = np.empty(len(heads), _SPAN)
    spans["doc"], spans["key"], spans["start"] = heads["doc"], heads["key"], heads["start"]
    spans["stop"] = spans["start"] + heads["count"] + length - 1
    return spans


def _phrase_hashes(data: np.ndarray, counts: np.ndarray, length: int, sorts: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each phrase, and for each of its strings which of ``sorts`` sorts it is
    for. Some phrases at a time, as hashing takes many times their bytes."""
    ends = np.cumsum(counts + length - 1)
    content, sort = np.empty(len(counts), np.uint64), np.empty(counts.sum(), np.uint16)
    a = string = 0
    while a < len(counts):
        begin = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, side="right")))
        stops, few = ends[a:b] - begin, counts[a:b]
        starts = stops - few - length + 1
        rolling = byte_rolling(data[begin:ends[b - 1]])
        content[a:b] = rolling(starts, stops)
        at = _ranges(starts, few)
        sort[string:string + len(at)] = rolling(at, at + length) % np.uint64(sorts)
        a, string = b, string + len(at)
    return content, sort


def _earliest(length: int):
    def find(table: pa.Table) -> pa.Table:
        heads = np.concatenate([packed_rows(x, _PHRASE) for x in table.column("heads").to_pylist()])
        data, _ = text_array(table.column("phrases"))
        spans = [packed_rows(x, _SPAN) for x in table.column("spans").to_pylist()]
        counts = heads["count"].astype(np.int64)
        starts = np.cumsum(counts + length - 1) - (counts + length - 1)
        sorts = min(int(counts.sum()) // STRINGS_PER_SORT + 1, 60_000)
        content, sort = _phrase_hashes(data, counts, length, sorts)
        # The dictionary: each distinct phrase once, with the earliest document that has it.
        order = np.lexsort((heads["doc"], content))
        begins = run_starts(content[order])
        least = np.repeat(heads["doc"][order[begins]], np.diff(np.append(begins, len(order))))
        whole = heads["doc"][order] > least
        spans.append(_spans(heads[order[whole]], length))
        rest = np.sort(order[~whole])
        sort = sort[_ranges((np.cumsum(counts) - counts)[rest], counts[rest])]
        heads, counts, starts = heads[rest], counts[rest], starts[rest]
        # Its suffixes in order, as far as a string reaches; equal strings are neighbours.
        # Equal strings are in the same sort.
        if len(sort):
            first = np.cumsum(counts) - counts
            phrase = np.repeat(np.arange(len(heads), dtype=np.int32), counts)
            windows = np.lib.stride_tricks.sliding_window_view(data, length)
            later = np.zeros(len(sort), dtype=bool)
            for one in range(sorts):
                mine = np.flatnonzero(sort == one)
                if not len(mine):
                    continue
                own = phrase[mine]
                strings = windows[starts[own] + mine - first[own]].view(f"S{length}").ravel()
                order = np.argsort(strings)
                strings, doc = strings[order], heads["doc"][own[order]]
                begins = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
                least = np.repeat(np.minimum.reduceat(doc, begins), np.diff(np.append(begins, len(order))))
                later[mine[order]] = doc > least
            place = np.flatnonzero(later)
            begins = run_starts(phrase[place], place - np.arange(len(place)))
            stops = np.append(begins[1:], len(place)) - 1
            found = np.empty(len(begins), _SPAN)
            if len(begins):
                own = phrase[place[begins]]
                found["doc"], found["key"] = heads["doc"][own], heads["key"][own]
                found["start"] = heads["start"][own] + place[begins] - first[own]
                found["stop"] = heads["start"][own] + place[stops] - first[own] + length
            spans.append(found)
        spans = np.concatenate(spans)
        return pa.table({"doc_id": spans["doc"], "text_key": spans["key"], "start": spans["start"], "stop": spans["stop"]})

    return find


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        removed, runs, digests = [], [], []
        for row, spans in enumerate(batch.column(2).to_pylist()):
            data = block.data[block.offsets[row]:block.offsets[row + 1]]
            covered = np.zeros(len(data) + 1, np.int64)
            np.add.at(covered, (spans or [])[::2], 1)
            np.add.at(covered, (spans or [])[1::2], -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            digests.append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
        yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(np.diff(block.offsets)),
                               pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
