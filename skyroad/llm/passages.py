"""Removing passages that repeat across or within documents, by word runs.

The documents are read as walks through a de Bruijn graph whose edges are runs of
``length`` words. An edge that some document has walked before is a repeat. Repeated
edges that follow each other compact into paths, first within a shuffle bucket,
then per document, and carry their source coordinates: the document and the word
where the run stands first.

Edges go through the shuffle packed. Neighbouring edges are likely to share their
least five-word mark, which equal edges have in the same place; so they travel
together under that mark, and an edge costs six bytes. A task sends an edge once,
however many of its documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.llm.exchange import bucket_count, packed_columns, packed_rows, stored
from skyroad.llm.textblocks import blocks, ids, leftmost_minima, mix, owners, run_starts, span_hashes

LENGTH = 20
MARK = 5
EDGES_PER_FLUSH = 1_000_000
_PATHS = "doc_id long, text_key int, start int, stop int, source_doc long, source_start int"


def repeated_paths(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Word runs of each document that start earlier elsewhere, as maximal paths in a bucket.

    Earlier means in a document with a smaller doc_id, or before in the same one. A
    null doc_id counts as the largest. ``start`` and ``stop`` are word numbers;
    ``source_doc`` and ``source_start`` say where the path's first run stands first.
    """
    buckets = bucket_count(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.hash("text").alias("text_key"))
    edges = keyed.mapInArrow(_edge_blocks(length, buckets), "bucket int, heads binary, edges binary, paths binary")
    return stored(edges.groupBy("bucket").applyInArrow(_join_edges(length), _PATHS), "paths")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` without the words that ``repeated_paths`` covers.

    A text that loses words has the others joined by single spaces; every other text
    stays as it is. All columns stay. Runs are judged on the input, not on what is
    left. Rows that repeat whole count as one document; a null text stays null.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    cut = _with_spans(rows, length).mapInArrow(_cut_texts, "row struct<" + ",".join(
        f"`{f.name}`:{f.dataType.simpleString()}" for f in docs.schema) + ">, cut string")
    return cut.select(*[F.coalesce("cut", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`")
                        for c in docs.columns])


def repeat_counts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    The digest is that of the kept words, joined by single spaces. A null or empty
    text has no words. Other columns are not read.
    """
    return _with_spans(docs.select("doc_id", "text"), length).select("doc_id", "text", "spans").mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeat_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stored documents lose to repeated runs of 20 words."""
    return repeat_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _with_spans(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` with ``spans``: the starts and stops of their repeated paths, one after the other."""
    paths = repeated_paths(rows, length)
    spans = paths.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), "spans")
    own = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    return rows.join(spans, (own == F.col("cut_id")) & (F.hash("text") == F.col("cut_key")), "left")


_HEAD = np.dtype([("doc", "<i8"), ("key", "<i4"), ("mark", "<u4"), ("start", "<u4"), ("count", "<u4")])
_PATH = np.dtype([("doc", "<i8"), ("key", "<i4"), ("start", "<i4"), ("stop", "<i4"), ("source", "<i8"),
                  ("source_start", "<i4")])


def _later(edge: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the edges that occur earlier too, and the place of the first occurrence of each."""
    order = np.argsort(edge)
    ordered = edge[order]
    again = np.zeros(len(edge) + 1, dtype=bool)
    again[1:-1] = ordered[1:] == ordered[:-1]
    order = order[again[1:] | again[:-1]]
    order = order[np.lexsort((start[order], doc[order], edge[order]))]
    begins = run_starts(edge[order])
    first = np.repeat(order[begins], np.diff(np.append(begins, len(order))))
    later = (doc[order] != doc[first]) | (start[order] != start[first])
    return order[later], first[later]


def _paths(doc, key, start, length, later, first) -> np.ndarray:
    """Repeated edges as paths: edges that follow each other and whose sources do so too."""
    order = np.lexsort((start[later], key[later], doc[later]))
    later, first = later[order], first[order]
    step = np.arange(len(later))
    begins = run_starts(doc[later], key[later], start[later] - step, doc[first], start[first] - step)
    stops = np.append(begins[1:], len(later)) - 1
    paths = np.empty(len(begins), _PATH)
    if len(begins):
        paths["doc"], paths["key"] = doc[later[begins]], key[later[begins]]
        paths["start"], paths["stop"] = start[later[begins]], start[later[stops]] + length
        paths["source"], paths["source_start"] = doc[first[begins]], start[first[begins]]
    return paths


def _edge_blocks(length: int, buckets: int):
    def pack(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        edge, doc, key, start, mark = (np.concatenate(x) for x in zip(*parts, strict=True))
        later, first = _later(edge, doc, start)
        paths = _paths(doc, key, start, length, later, first)
        fresh = np.ones(len(edge), dtype=bool)
        fresh[later] = False
        edge, doc, key, start, mark = edge[fresh], doc[fresh], key[fresh], start[fresh], mark[fresh]
        begins = run_starts(doc, key, mark, start - np.arange(len(start)))
        counts = np.diff(np.append(begins, len(edge)))
        heads = np.empty(len(begins), _HEAD)
        heads["doc"], heads["key"], heads["start"], heads["count"] = doc[begins], key[begins], start[begins], counts
        heads["mark"] = (mark[begins] >> np.uint64(32)).astype(np.uint32)
        bucket = (mark[begins] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        moved = np.repeat((np.cumsum(counts) - counts)[order] - (np.cumsum(counts[order]) - counts[order]), counts[order])
        edge, heads, bucket = edge[np.arange(len(edge)) + moved], heads[order], bucket[order]
        cuts = np.append(run_starts(bucket), len(bucket))
        ends = np.concatenate([[0], np.cumsum(heads["count"], dtype=np.int64)])
        out = [(int(bucket[a]), packed_columns(heads[a:b]),
                np.ascontiguousarray(edge[ends[a]:ends[b]].view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes(), b"")
               for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if len(paths):
            out.append((int(paths["doc"][0] % buckets), b"", b"", packed_columns(paths)))
        return pa.record_batch([pa.array(x, t) for x, t in zip(
            zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            names=["bucket", "heads", "edges", "paths"])

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch, block in blocks(batches):
            words, bounds = block.word_hashes()
            if len(words) < length:
                continue
            marks = np.zeros(len(words), np.uint64)
            for step in range(MARK):
                marks[:len(words) - step] += words[step:] * np.uint64(pow(0x9FB21C651E98DF25, step + 1, 2**64))
            marks = mix(marks)
            owner = owners(bounds)
            start = np.flatnonzero(np.arange(len(words)) + length <= bounds[1:][owner])
            at = leftmost_minima(marks, length - MARK + 1)[start]
            owner = owner[start]
            key = batch.column(batch.schema.get_field_index("text_key")).to_numpy()
            parts.append((span_hashes(words, start, start + length), ids(batch)[owner], key[owner],
                          start - bounds[owner], marks[at]))
            held += len(start)
            if held >= EDGES_PER_FLUSH:
                yield pack(parts)
                parts, held = [], 0
        if held:
            yield pack(parts)

    return make


def _join_edges(length: int):
    def join(table: pa.Table) -> pa.Table:
        heads = np.concatenate([packed_rows(x, _HEAD) for x in table.column("heads").to_pylist()])
        edge = np.frombuffer(b"".join(table.column("edges").to_pylist()), np.uint8).reshape(-1, 6)
        wide = np.zeros((len(edge), 8), np.uint8)
        wide[:, 2:] = edge
        counts = heads["count"].astype(np.int64)
        head = np.repeat(np.arange(len(heads)), counts)
        start = np.arange(len(head)) - np.repeat(np.cumsum(counts) - counts, counts) + heads["start"].astype(np.int64)[head]
        edge = mix(wide.view(np.uint64).ravel() ^ (heads["mark"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[head])
        doc, key = heads["doc"][head], heads["key"][head]
        found = _paths(doc, key, start, length, *_later(edge, doc, start))
        paths = np.concatenate([found, *(packed_rows(x, _PATH) for x in table.column("paths").to_pylist())])
        return pa.table({"doc_id": paths["doc"], "text_key": paths["key"], "start": paths["start"], "stop": paths["stop"],
                         "source_doc": paths["source"], "source_start": paths["source_start"]})

    return join


def _kept(words: list[bytes], spans: list[int] | None) -> list[bytes]:
    if not spans:
        return words
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, spans[::2], 1)
    np.add.at(gone, spans[1::2], -1)
    return [word for word, covered in zip(words, np.cumsum(gone[:-1]).tolist(), strict=True) if not covered]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        data, offsets = block.data.tobytes(), block.offsets.tolist()
        total, removed, digests = [], [], []
        for row, spans in enumerate(batch.column(2).to_pylist()):
            words = data[offsets[row]:offsets[row + 1]].split()
            kept = _kept(words, spans)
            total.append(len(words))
            removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(total, pa.int64()),
                               pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                              names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def _cut_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        data, offsets = block.data.tobytes(), block.offsets.tolist()
        spans = batch.column(batch.schema.get_field_index("spans")).to_pylist()
        cut = [b" ".join(_kept(data[offsets[row]:offsets[row + 1]].split(), s)).decode() if s else None
               for row, s in enumerate(spans)]
        yield pa.record_batch([batch.column(0), pa.array(cut, pa.string())], names=["row", "cut"])
