"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, one document of each group of near copies stays,
secrets are blanked, the sources are mixed to their target weights, and the
texts are packed into sequences of 2048 tokens.  Each stage takes
``(spark, docs, data_dir)`` and returns a DataFrame, which is written to the
shared working folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import jobs, line_quality, mixing, packing, secret_scan, text_dedup
from ledgerflow.llm.components import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    model = line_quality.fit_line_quality(docs, jobs.table(spark, data_dir, "labels"))
    return line_quality.keep_good(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return text_dedup.keep_one_of_each(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that the mix of sources takes."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", redacted_documents),
    ("mix", mixed_documents),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
