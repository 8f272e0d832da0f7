"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import (bpe, kdtree, mixing, neighbours, periodic_runs, pieces, quality, secret_scan, simhash, suffix_tree,
                           toxicity, url_filter, whitening)
from clickpath.llm.tables import WORD, fold, read

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality.score_quality(read(spark, data_dir, "documents"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately the ten nearest vectors of every hundredth vector id."""
    return neighbours.nearest_vectors(read(spark, data_dir, "embeddings"), k=10, every=100)


def find_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the five highest inner products of every fiftieth vector id."""
    return kdtree.top_products(read(spark, data_dir, "embeddings"), k=5, every=50)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of the labelled ones."""
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (F.coalesce(fold("doc_id", 4), F.lit(0)) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "threshold", "flagged")


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a model learnt from six of seven folds."""
    return suffix_tree.score_texts(read(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host and path rules and by its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.judge_urls(read(spark, data_dir, "pages"), rules)


def encode_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_documents(read(spark, data_dir, "documents"), tokenizer)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece count and digests of every document's piece ids and decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.encode_pieces(read(spark, data_dir, "documents"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the sixteen directions of most variance, scaled to variance one."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Number, longest and digest of every document's periodic runs, and a digest of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(
        a["length"] != b["length"], F.signum(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]),
                                                   F.lit("\n")))
    found = found.select("doc_id", "runs", "collapsed", F.when(F.size("runs") > 0, longest).alias("longest"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the texts of the mixed corpus hold, and over how many of its shards they are spread."""
    return count_taken(mixing.mix_sources(read(spark, data_dir, "documents")))


def count_taken(mixed: DataFrame) -> DataFrame:
    """Words counted in the pieces that the slots hold, for every row of the mixed documents."""
    held = mixed.select(F.col("doc.doc_id").alias("doc_id"), "row", "size", "source_size", "target", "shard",
                        F.regexp_count(F.coalesce("piece", F.lit("")), F.lit(WORD)).cast("long").alias("words"))
    return held.groupBy("doc_id", "row", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.size(F.collect_set("shard")).cast("long").alias("shards")).drop("row")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, (name, _, _) in enumerate(secret_scan.STRONG)],
                        F.sha2(secret_scan.spans_text(F.col("strong")), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, radius=2)
