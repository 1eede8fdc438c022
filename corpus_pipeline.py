"""From raw documents to packed training sequences, stage by stage.

Quality rules drop bad documents, near-duplicates and repeated passages go, the
sources are mixed to their weights, and the result is packed into sequences.
Each stage takes all that the one before it kept, written as Parquet and read
again, so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyroad.llm.exchange import stored
from skyroad.llm.ngram_join import keep_first
from skyroad.llm.packing import TOKENIZER, pack_documents
from skyroad.llm.passages import remove_repeats
from skyroad.llm.quality_rules import keep_good
from skyroad.llm.source_mixing import mix_sources


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, 80% shared."""
    return keep_first(docs, n=5, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of 20 words that start earlier elsewhere."""
    return remove_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
