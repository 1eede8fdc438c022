"""Column functions: exact means, buckets, daylight phases, majority, epochs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyroad.functions import (
    decimal_trunc,
    rounded_avg,
    time_bucket,
    true_count,
    truncated_avg,
)
from skyroad.operators.ranking import majority_value
from skyroad.plans.weather_facts import daylight_phase


def _agg(spark, values, expr, dtype="decimal(18,6)"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return df.agg(expr(F.col("x")).alias("r")).collect()[0]["r"]


def test_truncated_mean_cuts_toward_zero(spark):
    assert _agg(spark, [Decimal("-1.25"), Decimal("-1.27"), None], lambda c: truncated_avg(c, 1)) == Decimal("-1.2")
    assert _agg(spark, [Decimal("0.1"), Decimal("0.7")], lambda c: truncated_avg(c, 1)) == Decimal("0.4")
    assert _agg(spark, [None, None], lambda c: truncated_avg(c, 1)) is None


def test_truncated_mean_is_not_rounded_first(spark):
    values = [Decimal("0.10")] * 999 + [Decimal("0.09")]
    assert _agg(spark, values, lambda c: truncated_avg(c, 1)) == Decimal("0.0")


def test_rounded_mean_halves_away_from_zero(spark):
    assert _agg(spark, [80, 81], rounded_avg, "int") == 81
    assert _agg(spark, [-80, -81], rounded_avg, "int") == -81
    assert _agg(spark, [80, 80, 81], rounded_avg, "int") == 80
    assert _agg(spark, [None], rounded_avg, "int") is None


def test_decimal_trunc(spark):
    df = spark.createDataFrame([(Decimal("-8.1236"),), (Decimal("8.1239"),)], "x decimal(18,6)")
    assert [r[0] for r in df.select(decimal_trunc("x", 3)).collect()] == [Decimal("-8.123"), Decimal("8.123")]


def test_true_count_is_null_when_all_null(spark):
    assert _agg(spark, [None, None], true_count, "boolean") is None
    assert _agg(spark, [True, False, None, True], true_count, "boolean") == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-999, max_value=999, places=6)), min_size=1, max_size=30),
       st.integers(min_value=0, max_value=3))
def test_truncated_mean_equals_rational_arithmetic(spark, values, digits):
    got = _agg(spark, values, lambda c: truncated_avg(c, digits))
    present = [Fraction(v) for v in values if v is not None]
    if not present:
        assert got is None
        return
    mean = sum(present) / len(present)
    scaled = mean * 10**digits
    cut = int(scaled) if scaled >= 0 else -int(-scaled)
    assert Fraction(got) == Fraction(cut, 10**digits)


def test_time_bucket_edges(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 9, 1, 2, 59, 59, tzinfo=dt.timezone.utc),),
         (dt.datetime(2025, 9, 1, 3, 0, 0, tzinfo=dt.timezone.utc),),
         (dt.datetime(2025, 9, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(time_bucket("t", 3)).collect()]
    assert got == [dt.datetime(2025, 9, 1, 0), dt.datetime(2025, 9, 1, 3), dt.datetime(2025, 9, 1, 21)]


def test_daylight_phase_boundaries(spark):
    rise = dt.datetime(2025, 9, 1, 6, 0)
    sset = dt.datetime(2025, 9, 1, 18, 0)
    rows = [
        (rise - dt.timedelta(minutes=60), rise, sset),  # dawn starts
        (rise, rise, sset),  # daylight
        (sset, rise, sset),  # twilight starts
        (sset + dt.timedelta(minutes=80), rise, sset),  # twilight ends, inclusive
        (sset + dt.timedelta(minutes=81), rise, sset),  # dark
        (rise - dt.timedelta(minutes=61), rise, sset),  # dark
        (rise, None, None),  # no sun times: daylight
    ]
    df = spark.createDataFrame(rows, "t timestamp, r timestamp, s timestamp")
    got = [x[0] for x in df.select(daylight_phase(F.col("t"), F.col("r"), F.col("s"))).collect()]
    assert got == [1, 0, 2, 2, 3, 3, 0]


def test_majority_counts_null_and_breaks_ties(spark):
    rows = [("k1", None), ("k1", None), ("k1", "a"),
            ("k2", "b"), ("k2", "a"), ("k2", None),
            ("k3", "z"), ("k3", "z"), ("k3", None), ("k3", None)]
    df = spark.createDataFrame(rows, "k string, d string")
    got = {r.k: r.maj for r in majority_value(df, ["k"], "d", "maj").collect()}
    assert got == {"k1": None, "k2": "a", "k3": "z"}
