"""A corpus mixed from its sources in given proportions.

1. Each source's documents form one stream of words, cut into blocks of a fixed
   length. A document's place in the stream comes from sums over hash buckets of
   the source, so a source with a third of all documents is never in one task.
2. Each source gets as many slots of the output as its target asks for. Every
   slot falls on an output shard by a keyed draw, which makes the counts of the
   sources in a shard multinomial while each source's total stays exact.
3. A keyed permutation of the source's block numbers turns slot numbers into
   blocks: no block is used a second time before all others were used once.
4. Slots and blocks are joined by source and block number.

All draws are keyed by the seed and the slot, so reruns and retries agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickpath.llm.tables import WORD, written

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
MOST_REPEATS = 3
_BUCKETS = 1 << 16
_SLOTS_AT_ONCE = 1 << 16


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 sends each index.

    A four-round Feistel network permutes the least even-width power of two that
    holds ``size``; values outside the range are sent on until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of(slot: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted((slot % blocks).to_numpy(), blocks.to_numpy(), key.to_numpy()))


def source_plan(sizes: DataFrame, block_words: int = BLOCK_WORDS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Targets and slots of each source, from (source, size) with its number of words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share
    the words of the whole corpus by weight, but none gets more than
    ``most_repeats`` times its own; what is cut off goes to the others by
    weight. In order of the weight at which they reach that limit, the first
    source whose level stays below its limit sets the level of all that follow.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))
    limited = weighed.withColumn("most", most_repeats * F.col("size").cast("double")).withColumn(
        "reach", F.col("most") / F.col("weight"))
    filled = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("size").over(everything) - before) / after
    found = limited.withColumn("level", level)
    found = found.withColumn("level", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level")))
                             .over(everything)["level"])
    return found.select(
        "source", F.col("size").alias("source_size"),
        F.least("most", F.col("level") * F.col("weight")).alias("target")).withColumn(
        "blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "slots", F.coalesce(F.round(F.col("target") * F.col("blocks") / F.nullif("source_size", F.lit(0))), F.lit(0))
        .cast("long"))


def _named(source: str) -> Column:
    """The source as a text that is never null, so that windows and joins on it can share one exchange."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def _slots(plan: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """(source, block, shard, slot): which block each slot of the output holds."""
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks))
    runs = (plan.withColumn("shards", shards).where("slots > 0")
            .select("source", "blocks", "slots", "shards", F.explode(
                F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {_SLOTS_AT_ONCE}"))).alias("run"))
            .repartition("source", "run"))
    first = F.col("run") * _SLOTS_AT_ONCE
    slots = runs.select("source", "blocks", "shards", F.explode(F.sequence(
        first, F.least(first + _SLOTS_AT_ONCE, "slots") - 1)).alias("slot"))
    key = F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull())
    return slots.select("source", _block_of("slot", "blocks", key).alias("block"),
                        F.pmod(F.xxhash64(F.lit(seed), key, "slot"), F.col("shards")).alias("shard"), "slot")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 1) -> DataFrame:
    """The pieces of documents that each slot of the mixed corpus holds.

    Returns the columns of ``docs`` but the text in the struct ``doc``, ``row`` (identifies the
    document's row), ``size`` (its words), ``source_size``, ``target``, and for each
    piece ``shard``, ``slot``, ``block``, ``words`` and ``piece`` (its text with the
    white space that follows each word). A document that no slot holds, or that
    has no words, has one row with null slot and piece. Null texts have no
    words, null sources form one source, and rows that share an id or are equal
    count as documents of their own.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text"),
                       F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), words.alias("size"),
                       F.xxhash64(text).alias("content")).withColumn("bucket", F.pmod(F.xxhash64("id", "content"), F.lit(_BUCKETS)))
    rows = rows.withColumn("name", _named("source"))
    counted = written(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "source_sizes")
    plan = written(source_plan(counted.groupBy("source").agg(F.sum("size").alias("size")), block_words), "source_plan")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(_named("source").alias("s"), F.col("bucket").alias("b"),
                            F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    place = Window.partitionBy("name", "bucket").orderBy("id", "content")
    placed = (rows.withColumn("place", F.row_number().over(place))
              .withColumn("within", F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(starts, (F.col("name") == F.col("s")) & (F.col("bucket") == F.col("b")))
              .withColumn("start", F.col("start") + F.col("within")))
    n = block_words
    cut = F.expr(f"""if(size = 0, null, transform(sequence(start div {n}, (start + size - 1) div {n}), b -> struct(
        b as block, greatest(b * {n}, start) - start as skip,
        least((b + 1) * {n}, start + size) - greatest(b * {n}, start) as words)))""")
    pieces = (placed.withColumn("cuts", cut).withColumn("parts", F.regexp_extract_all(
        "text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
        .select("doc", F.struct("source", "bucket", "place").alias("row"), "name", "size", F.explode_outer(F.expr(
            "transform(cuts, c -> struct(c.block as block, c.words as words, "
            "array_join(slice(parts, int(c.skip) + 1, int(c.words)), '') as piece))")).alias("cut"))
        .select("doc", "row", "name", "size", "cut.*"))
    slots = _slots(plan, shard_blocks, seed).select(_named("source").alias("t"), F.col("block").alias("at"), "shard", "slot")
    # Slots outgrow what Spark expects of the small plan they come from: never broadcast them.
    held = pieces.join(slots.hint("merge"), (F.col("name") == F.col("t")) & (F.col("block") == F.col("at")), "left")
    totals = plan.select(_named("source").alias("u"), "source_size", "target")
    return held.join(totals, F.col("name") == F.col("u")).select(
        "doc", "row", "size", "source_size", "target", "shard", "slot", "block", "words",
        F.when(F.col("slot").isNotNull(), F.col("piece")).alias("piece"))


def by_shard(mixed: DataFrame) -> DataFrame:
    """The pieces that slots hold, the rows of each output shard together and in a drawn order.

    A shard holds about ``shard_blocks`` blocks however large a source is.
    """
    order = F.xxhash64("row.source", "slot")
    return mixed.where("slot is not null").repartition("shard").sortWithinPartitions("shard", order, "slot", "row", "block")
