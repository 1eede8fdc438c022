import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from skyroad.llm.importance_sampling import draw_like_target, joined_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(docs, target):
    corpus, wanted = (Counter(b for text in texts for b in _buckets(text)[1])
                      for texts in ([text for _, text in docs], target))
    s_all, t_all = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
            for b in corpus}
    rows, eligible = {}, []
    for doc_id, text in docs:
        words, buckets = _buckets(text)
        weight = sum(gain[b] for b in buckets)
        share = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[doc_id] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
        if words >= 20:
            eligible.append(doc_id)
    for rank, doc_id in enumerate(sorted(eligible, key=lambda i: (-rows[i][2], i))[:5 * len(eligible) // 100], 1):
        rows[doc_id][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_checksums_of_joined_strings():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(n)) for n in (0, 1, 2, 255, 256, 257, 511, 5000, 70_001)]
    first, second = (np.array([zlib.crc32(x) for x in side], np.uint32) for side in zip(*pairs, strict=True))
    joined = joined_checksums(first, second, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_draw_equals_plain_python(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcDEé3ß", k=rng.randint(1, 7))) for _ in range(400)]
    docs = [(i, rng.choice([" ", "-", "\n\n"]).join(rng.choices(words, k=rng.randint(1, 90)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "x" * 3000 + " y"), (304, " ".join(rng.choices(words, k=40_000))),
             (305, "KK \x7f Å"), (306, docs[0][1]), (307, docs[0][1])]
    target = [" ".join(rng.choices(words[:40], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(i, text, "n", 1) for i, text in docs], "doc_id long, text string, weight string, rank int")
    found = draw_like_target(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == _expected(docs, target)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c " * 20)] * 2 + [(1, "a b")] * 2, "doc_id long, text string")
    none = docs.limit(0)
    assert draw_like_target(none, docs).count() == 0
    found = draw_like_target(docs, none.select("text"), percent=50).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 0, 1]
