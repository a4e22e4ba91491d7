"""The corpus operators applied to whole tables of a corpus folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, decontamination, licenses, lm, quality, secrets, sharding, simhash, topk, whitening
from crease.llm.tables import documents

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SHARDS = 8


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; it must be readable on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, for comparing tokenizations."""
    encoded = bpe.encode_texts(documents(spark, folder).select("doc_id", "text"), vocabulary_path(WORD_VOCABULARY))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a training context."""
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = bpe.count_tokens(docs, vocabulary_path(BYTE_VOCABULARY))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its group of near duplicates."""
    prints = simhash.fingerprint_texts(documents(spark, folder).select("doc_id", "text"), keep_text=False)
    grouped = simhash.near_duplicates(prints)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's training shard and its slot there; all shards hold the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.interleave(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and the verdict of the quality rules."""
    return quality.apply_quality_rules(documents(spark, folder).select("doc_id", "text"), keep_text=False)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets by kind, with a digest of the known formats' positions."""
    found = secrets.find_secrets(documents(spark, folder).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind_no"] == secrets.KINDS.index(kind))).cast("long")

    known = F.filter("secrets", lambda s: s["kind_no"] != secrets.KINDS.index("random"))
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry the notice of a known licence."""
    return licenses.scan_licenses(documents(spark, folder), licenses.notices(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, also with other numbers, names or units."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_contamination(documents(spark, folder), benchmark).drop("row")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents not held out (four fifths of them)."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    docs = documents(spark, folder).select("doc_id", (fold == 1).alias("held_out"), "text")
    return lm.score_texts(docs, ~F.col("held_out"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by the inner product of their whole-number components."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return topk.nearest_by_product(vectors, F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four components of greatest variance, scaled to unit variance."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return whitening.whiten(vectors)
