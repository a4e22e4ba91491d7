"""From raw documents to token ids: clean, drop near duplicates and benchmark leaks, redact secrets, encode.

``run`` applies ``STAGES`` one after the other. Each stage's result is written as
Parquet and read back, so a lost executor costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, decontamination, quality, secrets, simhash
from crease.llm.queries import WORD_VOCABULARY, vocabulary_path
from crease.llm.tables import documents, row_key, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _as_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _as_documents(quality.apply_quality_rules(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return simhash.near_duplicates(simhash.fingerprint_texts(docs, shingle_words=3), most_bits=3).where("first_copy").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = stored(leaks.select("row").distinct(), "leaking")
    return docs.withColumn("row", row_key("doc_id", "text")).join(leaking, "row", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = secrets.find_secrets(docs)
    return _as_documents(found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids; the text they decode to shows what the model will see."""
    return bpe.encode_texts(docs, vocabulary_path(WORD_VOCABULARY)).select("doc_id", "lang", "source", "token_ids", "decoded")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
