"""Packing plans and the permutation index against exhaustive checks."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyroad.llm.neighbours import nearest
from skyroad.llm.packing import TOKENIZER, pack_documents, plan
from skyroad.llm.tokens import WordIds


def test_plans_place_every_piece():
    rng = np.random.default_rng(1)
    for _ in range(200):
        capacity = int(rng.integers(1, 60))
        counts = np.bincount(rng.integers(1, capacity + 1, rng.integers(0, 80)), minlength=capacity + 1)
        placed = np.zeros_like(counts)
        for filling, many in plan(counts, capacity):
            assert sum(length * n for length, n in filling) <= capacity
            for length, n in filling:
                placed[length] += n * many
        assert (placed == counts).all()


def _fewest(pieces, capacity):
    """The least number of sequences for a few pieces, by trying every place for each."""
    best = len(pieces)

    def place(at, room):
        nonlocal best
        if len(room) >= best:
            return
        if at == len(pieces):
            best = len(room)
            return
        for i in {r: i for i, r in enumerate(room) if r >= pieces[at]}.values():
            place(at + 1, [*room[:i], room[i] - pieces[at], *room[i + 1:]])
        place(at + 1, [*room, capacity - pieces[at]])

    place(0, [])
    return best


def test_small_packings_are_nearly_the_best_possible():
    rng = np.random.default_rng(6)
    more = 0
    for _ in range(150):
        pieces = sorted(rng.integers(1, 31, rng.integers(1, 9)).tolist(), reverse=True)
        used = sum(many for _, many in plan(np.bincount(pieces, minlength=31), 30))
        fewest = _fewest(pieces, 30)
        assert fewest <= used <= fewest + 1
        more += used - fewest
    assert more <= 5


def test_plan_does_not_grow_with_the_number_of_pieces():
    counts = np.zeros(2049, np.int64)
    counts[[1200, 700, 1300, 650]] = 40_000
    assert len(plan(counts, 2048)) < 20


def test_pieces_have_the_tokenizers_ids(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rng = random.Random(3)
    letters = "abcDEé'ß12.,-!\x85\u0301中 \n" + "etaoin" * 4
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 400))) for _ in range(150)] + [None, "Don't, DON'T <|x|> it's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pack_documents(docs, tokenizer_file, 64).collect()}
    tokenizer, expected = Tokenizer.from_file(tokenizer_file), {}
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start:start + 64]
            expected[doc_id, piece] = start, len(part), zlib.crc32(part.tobytes())
    assert found == expected


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else "words " * (i * 7 % 90)) for i in range(80)],
                                 "doc_id long, text string")
    rows = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), capacity=32).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 32
    assert {r.doc_id for r in rows} == set(range(80))


def test_neighbours_of_random_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for query, ids in got.items():
        near = units @ units[query]
        near[query] = -2
        found += len(ids & set(np.argsort(-near)[:5].tolist()))
    assert len(got) == 12
    assert found >= 0.9 * 5 * len(got)
