"""Prepare a corpus for training: drop toxic documents, near copies, repeated passages and personal data, then pack.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their columns; the last
returns the packed pieces with their token ids. Between stages the documents are written and read back,
so a stage that fails is repeated from its own input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import packing, passages, privacy, simhash, toxicity
from saleslake.llm.storage import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, calls toxic go; rows without a text or id are judged like any other."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies stays, also where rows repeat, share an id or have none."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has as well are cut; all rows stay, those without an id or text as they are."""
    return passages.without_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data and words that betray it are replaced by their kind; all rows stay, and a null text stays null."""
    return privacy.without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all rows with their places in sequences of 1024 tokens; a null or empty text is one closing token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
