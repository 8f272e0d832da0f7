"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A document's fingerprint has 64 bits: a bit is set where it is set in over half
of the document's shingle hashes. Two documents are linked when their
fingerprints differ in at most ``radius`` bits, and linked documents form
groups.

Links are found with covering locality-sensitive hashing (Pagh, "CoveringLSH",
2018). Bit position i carries a vector of ``radius + 1`` bits, and each nonzero
vector v gives one mask: the positions whose vector is orthogonal to v drop
out. Any ``radius`` positions are all dropped by some v, so two fingerprints
within the radius agree on all kept bits of at least one of the
``2 ** (radius + 1) - 1`` masks. No pair is missed.

Inside a bucket no pairs are compared. Two fingerprints are within ``radius``
of each other exactly if some value lies within half the radius of both, so
each member names the values within half the radius (flipping only bits in
which the bucket varies) and members that name the same value are linked to the
smallest of them. Few distinct fingerprints lie that near to one value (65 for
radius 2), however many documents share them.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.tables import map_rows, unused, written

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's 64-bit fingerprint; 0 for a null text or one without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - start)
        part = words[start:start + n + size - 1]
        shingles = map(b" ".join, zip(*(part[k:k + n] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, content, fingerprint) for every row: a hash of the text, and the fingerprint as a signed long."""
    def rows(cols: dict) -> dict:
        found = np.array([fingerprint(t, shingle) for t in cols["text"]], dtype=np.uint64)
        return {"doc_id": cols["doc_id"], "content": cols["content"], "fingerprint": found.view(np.int64)}

    return map_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("content"),
                                F.col(text).alias("text")), rows, "doc_id long, content long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all unset in one of them."""
    vectors = 1 << (radius + 1)
    kept = lambda v: sum(1 << i for i in range(BITS) if (v & (i % vectors)).bit_count() % 2)
    return [kept(v) for v in range(1, vectors)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(low, high) links that join all ``fingerprint`` values within ``radius`` bits.

    Every pair of different values within the radius is linked directly or
    through a third value within the radius of both.
    """
    if radius < 0 or radius % 2:
        raise ValueError("radius must be an even number of bits")
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(t).alias("table"), value.bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for t, m in enumerate(covering_masks(radius))])
    buckets = prints.select("fingerprint").distinct().select("fingerprint", F.inline(keys))
    shared = buckets.groupBy("table", "key").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying"))
    near = (buckets.join(shared.where("members > 1"), ["table", "key"])
            .select("fingerprint", value.alias("center"), "varying"))
    for _ in range(radius // 2):
        flips = F.expr("filter(transform(sequence(-1, 63), i -> if(i < 0, 0L, shiftleft(1L, i)) & varying), "
                       "(bit, i) -> i = 0 or bit != 0)")
        near = near.select("fingerprint", "varying", F.explode(flips).alias("flip"), "center").select(
            "fingerprint", "varying", F.col("center").bitwiseXOR(F.col("flip")).alias("center"))
    met = near.groupBy("center").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return met.select(F.array_min("met").alias("low"), F.explode("met").alias("high")).where("low != high")


def fingerprint_groups(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(fingerprint, component) for every distinct fingerprint; linked ones share the component."""
    linked = connected_components(fingerprint_links(prints, radius), "low", "high")
    return prints.select("fingerprint").distinct().join(
        linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over
    links, the document itself included. Texts that are null or have no words
    share fingerprint 0 and are linked like any others; rows with a null id
    keep it and take part (``component_id`` is null if no member has an id).
    Repeated rows are returned as often as they occur. Other columns of
    ``docs`` are ignored.
    """
    prints = written(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    named = _with_first(prints, radius, F.col("doc_id")).withColumnRenamed("first", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _with_first(prints: DataFrame, radius: int, value: Column) -> DataFrame:
    """(fingerprint, first): the smallest ``value`` in the fingerprint's group."""
    named = prints.groupBy("fingerprint").agg(F.min(value).alias("first")).join(
        fingerprint_groups(prints, radius), "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    return named.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "first")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    Rows without an id come last. Rows that share an id are documents of their
    own if their texts differ; of rows equal in both, one stays. All columns stay.
    """
    prints = written(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "content")
    rows = prints.groupBy("fingerprint", "doc_id", "content").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(_with_first(prints, radius, row), "fingerprint").select(
        F.col("doc_id").alias(own := unused(docs, "_id")), F.col("content").alias(content := unused(docs, "_content")), "n",
        (row == F.col("first")).alias("stays"))
    # Most rows are alone in their group: only the others have to be looked up.
    others = written(rows.where("n > 1 or not stays"), "copies")
    same = F.col(doc_id).eqNullSafe(F.col(own)) & (F.xxhash64(text) == F.col(content))
    repeated = docs.join(others.where("stays"), same, "left_semi").dropDuplicates([doc_id, text])
    return docs.join(others, same, "left_anti").unionByName(repeated)
