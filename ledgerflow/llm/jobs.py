"""One job per operator: ``job(spark, data_dir) -> DataFrame`` over whole tables.

``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<table>.parquet``.  The tokenizer files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (byte_tokens, language_id, line_quality, mixing, packing, page_text, secret_scan, text_dedup,
                            token_counts, vector_dedup, vector_search)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to their target weights."""
    plan = mixing.plan_mix(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth embedding."""
    return vector_search.highest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.9 or more."""
    return vector_dedup.linked_vectors(table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    docs = table(spark, data_dir, "documents")
    return line_quality.score_quality(docs, line_quality.fit_line_quality(docs, table(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in all documents."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return text_dedup.similar_documents(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents."""
    docs = table(spark, data_dir, "documents")
    return language_id.identify_languages(docs, language_id.fit_languages(docs))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all web pages."""
    return page_text.main_texts(table(spark, data_dir, "pages"))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of all documents, as their number and digest, and the digest of the bytes they decode to.

    The tokens are hashed as little-endian 32-bit numbers.
    """
    path = tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_tokens.encode_texts(table(spark, data_dir, "documents"), path).select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return byte_tokens.decode_tokens(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
