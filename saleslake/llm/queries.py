"""The operations of this package over a folder of Parquet tables: one function ``(spark, folder)`` each."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import embeddings, hard_negatives, lexical, licenses, mixing, passages, privacy, simhash, sketches, toxicity
from saleslake.llm.packing import pack
from saleslake.llm.storage import Scratch
from saleslake.llm.token_counts import count_tokens
from saleslake.llm.word_table import encode_and_decode


def reference_sql(name: str) -> str:
    """SQL that states what a function of this module returns, where SQL can."""
    return (resources.files("saleslake.llm") / "sql" / f"{name}.sql").read_text()


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return count_tokens(_documents(spark, folder), _vocabulary())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return pack(_documents(spark, folder), _vocabulary())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_and_decode(_documents(spark, folder), _vocabulary())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a classifier that has not seen the labels of a held-out third."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    classifier = toxicity.fit(docs, labels.where(~held_out))
    scores = toxicity.score(docs, classifier)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(_documents(spark, folder))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with an earlier document, exactly or nearly."""
    return passages.repeated_passages(_documents(spark, folder))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version of it, with their likeness."""
    return sketches.compare_versions(_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data, and terms that betray it, stand in every document."""
    found = privacy.personal_data(_documents(spark, folder))
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = {i})) as long)").alias(f"n_{k}") for i, k in enumerate(privacy.PATTERNS)]
    base = F.filter("spans", lambda x: x["kind"] < len(privacy.PATTERNS))
    digest = found.withColumn("base", base).select("doc_id", *counts, F.sha2(privacy.listed("base"), 256).alias("base_sha256"), privacy.listed("spans").alias("spans"))
    return digest


def hard_negative_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for each positive example of every hundredth embedding; every seventh label is moved on by one first."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by words."""
    index = Scratch(spark, "index").save(lexical.build_index(_documents(spark, folder)), "segments")
    return lexical.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 3, 1 and 2 in turn and which is half as large again as the corpus."""
    return mixing.mix(_documents(spark, folder), weights=(3, 1, 2), share=1.5, copies=2)
