import random

from pyspark.sql import functions as F

from skyroad.llm.fingerprints import fingerprints, likeness

RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(5000)]


def _runs(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _prints(spark, rows, schema="doc_id long, text string", key=("doc_id",)):
    return {tuple(r)[:-1]: r["fingerprint"] for r in fingerprints(spark.createDataFrame(rows, schema), key).collect()}


def test_likeness_estimates_the_share_of_common_runs(spark):
    pairs = []
    for size in (12, 60, 300, 3000):
        for kept in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(12):
                words = RANDOM.choices(WORDS, k=size)
                cut = int(size * kept)
                pairs.append((" ".join(words), " ".join(words[:cut] + RANDOM.choices(WORDS, k=size - cut))))
    rows = [(i, side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)]
    prints = fingerprints(spark.createDataFrame(rows, "pair int, side int, text string"), ["pair", "side"])
    both = prints.groupBy("pair").agg(F.max(F.when(F.col("side") == 0, F.col("fingerprint"))).alias("a"),
                                      F.max(F.when(F.col("side") == 1, F.col("fingerprint"))).alias("b"))
    found = {r["pair"]: r["near"] for r in both.select("pair", likeness("a", "b").alias("near")).collect()}
    errors = []
    for i, (one, other) in enumerate(pairs):
        true = len(_runs(one) & _runs(other)) / len(_runs(one) | _runs(other))
        errors.append(found[i] - true)
        if true == 1:
            assert found[i] == 1
    assert max(map(abs, errors)) < 0.25
    assert abs(sum(errors) / len(errors)) < 0.02


def test_equal_words_have_equal_fingerprints(spark):
    long = " ".join(RANDOM.choices(WORDS, k=50_000))
    found = _prints(spark, [(1, "one two"), (2, "\tone \n two "), (3, "one two three"), (4, None), (5, ""), (6, " \r\n"),
                            (7, long), (8, long), (None, "é"), (9, "é")])
    assert all(len(x) == 128 for x in found.values())
    assert found[1,] == found[2,] != found[3,]
    assert found[4,] == found[5,] == found[6,]
    assert found[7,] == found[8,]
    assert found[None,] == found[9,]


def test_repeated_rows_and_other_columns_change_nothing(spark):
    plain = _prints(spark, [(1, "a b c d e f g")])
    again = _prints(spark, [(1, "a b c d e f g", "x", 3)] * 2, "doc_id long, text string, words string, place int")
    assert plain == again


def test_empty_table(spark):
    assert _prints(spark, []) == {}


def test_likeness_of_a_missing_fingerprint_is_null(spark):
    row = spark.createDataFrame([("0" * 128, None)], "a string, b string").select(likeness("a", "b").alias("near")).first()
    assert row["near"] is None
