"""From raw documents to training sequences: filter, deduplicate, mask secrets, mix sources, pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written and read again before
the next one; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadhealth.llm.jobs import packed_pieces, source_mix
from roadhealth.llm.mixing import repeat_as_taken
from roadhealth.llm.near_duplicates import keep_one_of_each
from roadhealth.llm.quality import keep_good
from roadhealth.llm.secrets import mask_live_secrets
from roadhealth.sources import read_table
from roadhealth.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return keep_one_of_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that look live masked in the text."""
    masked = mask_live_secrets(docs, F.col("source"), F.struct("source", "lang"))
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 5, 2 and 1 in turn."""
    return repeat_as_taken(docs, source_mix(docs).select("key", "size", "taken"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of at most 2048 tokens."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
