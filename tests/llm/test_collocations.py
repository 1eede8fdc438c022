import random
import re
from collections import Counter

import pyarrow as pa

from skyroad.llm import collocations as steps
from skyroad.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase int, n string"


def _expected(rows, least, top):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                count.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    out = {}
    candidates = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    inside = {}
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = lang, words[i:i + size]
                inside[key] = max(a, inside.get(key, 0))
    for (lang, words), a in candidates.items():
        if inside.get((lang, words), 0) >= a:
            continue
        cuts = [(1000 * a * total[lang] // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -s)
            for lang, rows in out.items() for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}


def test_collocations_equal_plain_python(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abCDé\x1cß", k=rng.randint(1, 4))) for _ in range(60)]
    lines = [" ".join(rng.choices(words, k=7)) for _ in range(4)]
    rows = []
    for i in range(250):
        pieces = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(6)] + [rng.choice(lines)]
        rng.shuffle(pieces)
        rows.append((i, rng.choice([". ", "\n", " \t", "!?"]).join(pieces), rng.choice(["en", "de", None]), i, "x"))
    rows += [(900, None, "en", 1, None), (901, "", None, 1, None), (902, "...", "xx", 1, None),
             (903, "la la " * 20_000, "en", 1, None), (None, "la la la", "de", 1, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, top in ((8, 2000), (3, 15)):
        found = {tuple(r) for r in collocations(docs, min_count=least, top=top).collect()}
        assert found == _expected(rows, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_that_share_a_fingerprint_are_told_apart(monkeypatch):
    whole = steps._Words.fingerprints
    monkeypatch.setattr(steps._Words, "fingerprints", lambda self, begins, size: whole(self, begins, size) >> 53 << 53)
    rng = random.Random(4)
    texts = [[" ".join(rng.choices([f"w{i}" for i in range(40)], k=30)) for _ in range(50)] for _ in range(3)]
    parts = [pa.table({"part": pa.array([i] * 50, pa.int32()), "lang": ["en"] * 50, "text": t, "language_key": [7] * 50})
             for i, t in enumerate(texts)]
    answers = steps._adder(5)(pa.concat_tables([steps._short_counter(1)(part) for part in parts]))
    assert any(answers.column("shared").to_pylist()) and any(answers.column("written").to_pylist())
    found = Counter()
    for i, part in enumerate(parts):
        mine = answers.filter(pa.array([p == i for p in answers.column("part").to_pylist()]))
        for row in steps._writer(2)(part, mine).to_pylist():
            found[row["phrase"]] += row["n"]
    expected = Counter()
    for words in (text.split() for part in texts for text in part):
        expected.update(words + [" ".join(pair) for pair in zip(words, words[1:])] + [""] * len(words))
    assert {p for p, n in found.items() if n >= 5} == {p for p, n in expected.items() if n >= 5}
    assert all(expected[p] == n for p, n in found.items())
