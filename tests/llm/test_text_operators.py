"""The text operators against plain Python versions, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyroad.llm import byte_repeats
from skyroad.llm.byte_repeats import byte_repeat_counts
from skyroad.llm.exchange import packed_columns
from skyroad.llm.language_model import BITS, SYMBOLS, Trie, score_texts
from skyroad.llm.ngram_join import keep_first, ngram_components
from skyroad.llm.passages import remove_repeats, repeat_counts
from skyroad.llm.quality_rules import judge_quality, keep_good
from skyroad.llm.source_mixing import mix_counts, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, one long text, null and blank ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    for i in range(12):
        near = texts[i].split()
        near[len(near) // 2] = "changed"
        texts += [texts[i], " ".join(near), texts[i + 20] + "\n" + passage + " " + texts[i + 30]]
    texts += [None, "", " \n\t ", "one", "one", "Two Words", "a\x1cb c\x85d", " ".join(rng.choices(words, k=30_000)),
              "same same same same " * 40]
    data = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "other column") for i, t in enumerate(texts)]
    return data


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_components_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and root[a] != root[b] and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    links = {i: sum(bool(x and y) and i != j and 100 * len(x & y) >= 85 * len(x | y) for j, y in sets.items())
             for i, x in sets.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_components(docs).collect()}
    assert got == {i: (len(s), root[i], links[i]) for i, s in sets.items()}
    kept = keep_first(docs, 4, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_different_texts_without_own_ids_stay(spark):
    texts = [(None, "a b c d e f"), (None, "g h i j k l"), (7, "m n o p q r"), (7, "s t u v w x"), (7, "s t u v w x"),
             (8, "M N O P Q R"), (None, "m n o p q r")]
    kept = keep_first(spark.createDataFrame(texts, "doc_id long, text string"), 5, 80)
    assert sorted(r.text for r in kept.collect()) == [t for _, t in texts[:4]]


@pytest.mark.parametrize(("percent", "small", "large"), [(80, 4, 5), (80, 8, 10), (85, 17, 20), (60, 3, 5), (60, 60, 100), (50, 40, 80)])
def test_barely_similar_texts_link(spark, percent, small, large):
    common = [f"common{k}" for k in range(large // 4)]  # every text starts alike
    rows = []
    for i in range(50):
        words = common + [f"w{i}x{k}" for k in range(large + 2 - len(common))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:small + 2]))]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 3, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == {
        i: (small if i % 2 else large, i - i % 2, 1) for i in range(100)}


def test_word_runs_removed_as_by_scanning(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            if run in seen:
                gone |= set(range(k, k + 20))
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeat_counts(docs).collect()}
    assert got == want
    for row in remove_repeats(docs).collect():
        assert len(WORD.findall(row.text or "")) == want[row.doc_id][0] - want[row.doc_id][1]
        assert row.n_words == "other column"


def test_byte_strings_removed_as_by_scanning(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for k in range(len(data) - 49):
            own.add(data[k:k + 50])
            if data[k:k + 50] in seen:
                gone[k:k + 50] = b"\1" * 50
        seen |= own
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in byte_repeat_counts(docs).collect()}
    assert got == want


def test_quality_counts_and_verdicts(docs, rows):
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {r for r in runs if runs.count(r) > 1} if len(runs) < 2000 else None
        assert got[i].n_words == len(words)
        assert got[i].word_chars == sum(map(len, words))
        if twice is not None:
            covered = {k + s for k, r in enumerate(runs) if r in twice for s in range(3)}
            assert got[i].n_repeat_words == len(covered)
            assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert {r.doc_id for r in keep_good(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_mix_meets_targets(docs):
    rows = mix_counts(docs).collect()
    assert sum({(r.source_size, r.target) for r in rows} and [r.size for r in rows]) > 0
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size for r in rows)
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mix_counts(docs).collect()}
    assert mix_sources(docs).columns == docs.columns


def test_word_scores_equal_plain_counting(docs, rows):
    texts = {i: [*re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(WORD.findall(t or ""))).split(" "), None]
             if WORD.search(t or "") else [None] for i, t, *_ in rows}
    counts = Counter(w for i, words in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in words)
    total = counts.total()
    for r in score_texts(docs).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0


def test_chances_after_a_context_sum_to_one():
    rng = np.random.default_rng(4)
    text = rng.integers(0, 20, 5000)
    levels = []
    for level in range(4):
        runs = sum(text[level - k:len(text) - k].astype(np.int64) << BITS * k for k in range(level + 1))
        levels.append(np.unique(runs, return_counts=True))
    trie = Trie(levels)
    for context in [*levels[2][0][:50], 0, 63 << 6, (1 << 18) - 1]:
        assert trie.chance((int(context) << BITS) + np.arange(SYMBOLS)).sum() == pytest.approx(1, abs=1e-4)


def test_scores_use_all_contexts_and_all_bytes(spark):
    """Chances follow from plain counts of every context, also in a script that is rare in the corpus."""
    rng = random.Random(6)
    letters = "".join(map(chr, [*range(97, 123), *range(0x3B1, 0x3C9), *range(0x430, 0x450)]))
    texts = {i: " ".join("".join(rng.choices(letters, k=4)) for _ in range(50)) for i in range(40)}
    texts[40] = texts[41] = texts[42] = "\u0561\u0562\u0563\u0564 \u0565\u0566" * 3
    symbols = {i: b"\n" * 5 + t.encode() + b"\n" for i, t in texts.items()}
    seen = {}
    for i, data in symbols.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for at in range(5, len(data)):
                for size in range(6):
                    seen.setdefault(data[at - size:at], Counter())[data[at]] += 1

    def chance(context, symbol):
        below = (lambda s: chance(context[1:], s)) if context else lambda s: 1 / 256
        after = seen.get(context)
        if not after:
            return below(symbol)
        total = sum(after.values()) + len(after)
        if symbol in after:
            return after[symbol] / total
        return len(after) / total * below(symbol) / (1 - sum(map(below, after)))

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in score_texts(docs).collect():
        data = symbols[r.doc_id]
        if r.doc_id % 4 == 0 or r.held_out:
            expected = sum(math.log10(chance(data[at - 5:at], data[at])) for at in range(5, len(data)))
            assert r.score == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("operator", [ngram_components, repeat_counts, byte_repeat_counts, judge_quality, mix_counts,
                                      score_texts])
def test_empty_tables_and_null_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e", None, None), (None, None, None, None), (1, "x", "s", ""),
                                 (1, "x", "s", "")], SCHEMA)
    assert operator(odd).count() == 4


def test_sorting_shared_phrases_takes_little_memory():
    count, length = 40, 50
    heads = np.zeros(30_000, byte_repeats._PHRASE)
    heads["doc"], heads["count"] = np.arange(len(heads)), count
    phrases = np.random.default_rng(5).integers(97, 123, (len(heads), count + length - 1), dtype=np.uint8)
    phrases[-1, 3:60], phrases[-1, 60] = phrases[0, 5:62], ord("0")
    table = pa.table({"heads": [packed_columns(heads)], "phrases": [phrases.tobytes()], "spans": [b""]})
    tracemalloc.start()
    found = byte_repeats._earliest(length)(table).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [{"doc_id": len(heads) - 1, "text_key": 0, "start": 3, "stop": 60}]
    assert peak < 25 * phrases.nbytes
