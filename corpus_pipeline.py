"""From raw documents to token ids for training, in five stages.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudmart.llm import bpe, exact_dedup, mixing, quality, simhash
from fraudmart.llm.documents import documents
from fraudmart.plans.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop exact copies, keeping the largest id."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near copies, keeping the smallest id of each group."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text (``ids``, little-endian 32-bit), and the digest of what they decode to."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return bpe.round_trip(docs, ranks).select("doc_id", "n_tokens", "ids", "decoded_sha256")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
