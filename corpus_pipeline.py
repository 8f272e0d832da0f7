"""From raw documents to token ids for training: each stage works on what the one before kept.

``STAGES`` lists names and functions of (spark, docs, data_dir); ``run`` writes each
result to shared storage and hands it to the next stage. All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import bpe, mixing, quality, secret_scan, simhash
from clickpath.llm.tables import read, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keep = quality.judge(docs, quality.fit(docs))
    return docs.where(keep)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.one_of_each(docs, shingle=3, radius=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: a row for each piece of a document in a slot, under the document's id.

    The rows of an output shard are written together, in the order of its slots,
    so that any shard is a random mix of the sources.
    """
    pieces = mixing.by_shard(mixing.mix_sources(docs))
    changed = {"text": F.col("piece"), "n_chars": F.length("piece").cast("long")}
    return pieces.select(*[(changed[c] if c in changed else F.col("doc")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row, and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("secrets", hide_secrets), ("mixing", mix),
          ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
