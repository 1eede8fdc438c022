"""Rank-accurate approximate quantiles per group, tolerant of tied values.

``percentile_approx`` returns (within its rank error) the k-th smallest value.
When that value is repeated, far more than k values can be ``<=`` it, so the
number of values at or below the answer misses the target rank. A second
distributed pass counts, per group, the values ``<`` and ``<=`` the candidate
and the largest value below it; the answer then steps down to that value
when the ties overshoot the allowed rank window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    rank_slack: float = 0.01,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and one column per quantile.

    Each answer ``v`` aims at ``#{x <= v}`` within ``ceil(q * n)`` plus or minus
    ``max(1, rank_slack * n)``. Both passes are aggregates with map-side
    combining; the per-group candidates joined back are one row per group.
    """
    x = F.col(value).cast("double")
    rows = df.select(*keys, x.alias("_x")).filter(F.col("_x").isNotNull())
    first = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", list(quantiles), accuracy).alias("_cand")
    )
    counts = []
    for i in range(len(quantiles)):
        c = F.col("_cand")[i]
        counts += [
            F.count(F.when(F.col("_x") <= c, F.lit(1))).alias(f"_le{i}"),
            F.count(F.when(F.col("_x") < c, F.lit(1))).alias(f"_lt{i}"),
            F.max(F.when(F.col("_x") < c, F.col("_x"))).alias(f"_prev{i}"),
        ]
    second = rows.join(first, list(keys)).groupBy(*keys, "n", "_cand").agg(*counts)
    out = [*keys, "n"]
    slack = F.greatest(F.lit(1.0), F.col("n") * F.lit(rank_slack))
    for i, (q, name) in enumerate(zip(quantiles, names)):
        target = F.ceil(F.col("n") * F.lit(q))
        cand = F.col("_cand")[i]
        pick = (
            F.when(F.abs(F.col(f"_le{i}") - target) <= slack, cand)
            .when(F.col(f"_prev{i}").isNotNull() & (F.abs(F.col(f"_lt{i}") - target) <= slack), F.col(f"_prev{i}"))
            .otherwise(cand)
        )
        out.append(pick.cast("double").alias(name))
    return second.select(*out)
