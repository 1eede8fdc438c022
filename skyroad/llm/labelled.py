"""Bounded samples of labelled documents, to fit a classifier on."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroad.llm.exchange import stored

DOCUMENTS_PER_CLASS = 4000
HELD_OUT = 5


def held_out(of: int = HELD_OUT) -> Column:
    """Whether a document is kept from training: one in ``of``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == 0, F.lit(False))


def _known(labels: DataFrame, label: str) -> DataFrame:
    return labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(~held_out() & F.col("doc_id").isNotNull())


def log_odds_shift(labels: DataFrame, label: str, per_class: int = DOCUMENTS_PER_CLASS) -> float:
    """What to add to log odds fitted on a ``training_sample``, where the commoner class
    may be cut more, so that they hold for the classes' shares among all labels."""
    counts = {r["label"]: r["count"] for r in _known(labels, label).filter("label in (0, 1)").groupBy("label").count().collect()}
    if len(counts) < 2:
        return 0.0
    return math.log(max(counts[1] / per_class, 1)) - math.log(max(counts[0] / per_class, 1))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = DOCUMENTS_PER_CLASS) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of each class.

    Held-out documents and null labels take no part. The choice is by a hash of the
    id, so it is the same in every run. At most ``2 * per_class`` ids are broadcast;
    the documents are not shuffled.
    """
    known = _known(labels, label)
    chosen = reduce(DataFrame.unionAll, [
        known.filter(F.col("label") == one).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for one in (0, 1)])
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").select(
        "text", "label"), "training")
