"""Toxic passages and their probability, on made-up texts and labels."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest

from skyroad.llm.labelled import held_out, log_odds_shift
from skyroad.llm.toxicity import score_toxicity, segments


def test_odds_follow_the_shares_of_all_labels(spark):
    labels = spark.range(400).selectExpr("id AS doc_id", "CAST(id % 10 = 0 AS INT) AS toxic")
    toxic, clean = (labels.filter(~held_out()).filter(f"toxic = {one}").count() for one in (1, 0))
    assert log_odds_shift(labels, "toxic", per_class=10) == pytest.approx(math.log(toxic / clean))
    assert log_odds_shift(labels, "toxic", per_class=toxic) == pytest.approx(math.log(toxic / clean))
    assert log_odds_shift(labels, "toxic", per_class=400) == 0


def test_segments_have_their_places():
    assert segments(np.array([-1.0, 2.0, -1.0, 3.0, -9.0, 1.0])) == [(1, 4, 4.0), (5, 6, 1.0)]


def _best_first(scores, at=0):
    """All maximal segments by their definition: the best one, then those on either side of it."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    pairs = [(total[b] - total[a], a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, a, b = max(pairs, default=(0, 0, 0))
    if best <= 0:
        return []
    return _best_first(scores[:a], at) + [(at + a, at + b, best)] + _best_first(scores[b:], at + b)


def test_segments_equal_their_definition():
    rng = np.random.default_rng(9)
    for _ in range(300):
        scores = rng.normal(rng.uniform(-1, 0.5), 1, rng.integers(0, 25))
        found, expected = segments(scores), _best_first(scores)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in found], [x[2] for x in expected])


def test_many_segments_take_linear_time():
    began = time.process_time()
    assert len(segments(np.tile([1.0, -2.0], 300_000))) == 300_000
    assert time.process_time() - began < 10  # hours, if each segment passed all before it


def test_passages_are_found_in_the_text(spark):
    """Invented words stand for harmless and for toxic ones."""
    rng = random.Random(5)
    mild, bad = [f"größe{chr(97 + i)}" for i in range(26)], ["zorgik", "vexulp", "quibbat"]
    rows = []
    for i in range(600):
        words = rng.choices(mild, k=60)
        if i % 2:
            words[20:20] = rng.choices(bad, k=12)
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for r in score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect():
        text = rows[r.doc_id][1]
        found = [text[p.start:p.end].split() for p in r.passages]
        assert found == ([text.split()[20:32]] if r.doc_id % 2 else [])
        assert r.predicted == r.doc_id % 2
    none = score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert {(r.score, len(r.passages)) for r in none.collect()} == {(0.0, 0)}
