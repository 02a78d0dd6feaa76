"""Prepares the ``documents`` of a folder for training, stage by stage.

Each stage works on all documents that the one before kept: texts of no known language go, one of
each group of near copies stays, texts that repeat the evaluation benchmark go, credentials are
masked, and the rest is packed into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import drop_contaminated
from rollcall.llm.language import drop_unidentified, language_profiles
from rollcall.llm.packing import pack_tokens
from rollcall.llm.secret_scan import mask_secrets
from rollcall.llm.similarity_join import keep_one_of_each_group
from rollcall.llm.tables import SharedTables


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text whose language can be told."""
    return drop_unidentified(docs, language_profiles(docs))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most word 5-grams."""
    return keep_one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch and slot of every document within a budget of tokens."""
    return pack_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", identified),
    ("near_duplicates", distinct),
    ("decontamination", uncontaminated),
    ("secrets", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages; each result but the last is written to shared storage and read again."""
    tables, docs = SharedTables(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = tables.keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
