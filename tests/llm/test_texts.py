"""Text operators against plain versions, on small rows with nulls, copies and long texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from clickpath.llm import bpe, mixing, quality, queries, secret_scan, simhash, suffix_tree, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, component_id int, score int"
PROSE = ("The river rose after the rain, and people moved their boats to the upper bank. "
         "Nobody had expected it to stay that high for so many days. ")


def table(spark, rows):
    """Documents with two columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en", s, 7, 7) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60))), f"s{i % 3}") for i in range(1, 60)]
    rows += [(60, None, "s0"), (61, "", None), (62, " \n", "s1"), (63, PROSE * 200, "s1"), (None, "no id here", "s2")]
    rows += [(70, rows[3][1], "s0"), (71, rows[3][1].upper(), None), rows[5]]
    return table(spark, rows)


def test_near_duplicates_equal_all_pairs(spark, docs):
    got = [tuple(r) for r in simhash.near_duplicates(docs).collect()]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    group = {p: {p} for _, p in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    first = lambda p: min((i for i, q in rows if i is not None and q in group[p]), default=None)
    assert sorted(got, key=str) == sorted(((i, f"{p:016x}", first(p)) for i, p in rows), key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark, docs):
    odd = docs.union(table(spark, [(5, "another text under the same id", "s1"), (None, "no id here", "s2")]))
    before = {simhash.fingerprint(r.text) for r in odd.collect()}
    kept = simhash.one_of_each(odd)
    assert kept.columns == odd.columns
    prints = [simhash.fingerprint(r.text) for r in kept.collect()]
    assert len(prints) == len(set(prints)) and all((a ^ b).bit_count() > 2 for a in prints for b in prints if a < b)
    assert all(any((p ^ q).bit_count() <= 2 for q in prints) for p in before)
    assert kept.where("doc_id = 5").count() == 2 and kept.where("doc_id in (70, 71)").count() == 0
    assert simhash.one_of_each(odd.limit(0)).count() == 0


def test_masks_cover_all_pairs_of_positions():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(i))


def test_close_fingerprints_are_linked_without_pairs(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(4)]
    prints = {b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in base for _ in range(60)} | set(base)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.fingerprint_links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"))
    near = {(r.low & (2**64 - 1), r.high & (2**64 - 1)) for r in links.collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in near)
    reach = {p: p for p in prints}

    def root(p):
        return p if reach[p] == p else root(reach[p])

    for a, b in near:
        reach[root(a)] = root(b)
    assert all(root(a) == root(b) for a in prints for b in prints if (a ^ b).bit_count() <= 2)


def test_quality_keeps_prose_and_rejects_noise(spark):
    # Deliberately corrupted texts, made up for the test.
    noise = [" ".join(w + "&&&" for w in PROSE.split()), PROSE.upper().replace(" ", "!! "), "river " * 90,
             " | ".join(PROSE.split())]
    draw = random.Random(1)
    mixed = lambda: " ".join(draw.sample(PROSE.split(), 20)) + "."
    rows = [(i, mixed(), "a") for i in range(200)] + [(1000 + i, noise[i % 4] + f" {i}", "a") for i in range(40)]
    rows += [(2000, None, None), (2001, "", "a"), (2002, " ".join(mixed() for _ in range(2000)), "a"), rows[0]]
    got = {r.doc_id: r.keep for r in quality.score_quality(table(spark, rows)).collect()}
    assert sum(got[i] for i in range(200)) >= 195 and got[2002] == 1
    assert sum(got[1000 + i] for i in range(40)) <= 2 and got[2000] == got[2001] == 0
    assert quality.score_quality(table(spark, rows).limit(0)).count() == 0


def test_quality_of_a_few_texts_with_many_copies(spark):
    rows = [(i, PROSE, "a") for i in range(20_000)]
    assert quality.score_quality(table(spark, rows)).agg(F.min("keep")).first()[0] == 1


def test_columns_named_like_the_operators_own(spark):
    # The credential is made up for the test.
    rows = [(1, "password = abcdef99", 1, "a", [1], 2), (2, "password = abcdef99", 1, "a", [1], 2), (3, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _id int, _content string, _spans array<int>, N int")
    assert simhash.one_of_each(frame).columns == frame.columns and simhash.one_of_each(frame).count() == 2
    clean = secret_scan.redact_secrets(frame)
    assert clean.columns == frame.columns and sorted(r.text or "" for r in clean.collect()) == ["", "[secret]", "[secret]"]


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    loose = "Qx7" + "aB3dE9" * 5
    texts = [f"é token = \"abcdef12\" and SECRET:abc then {'0f' * 14}", "AKIA" + "Z9" * 8 + " AKIAshort",
             f"user: bob99 key {loose}", f"just {loose} alone", f"user: bob99 {'x ' * 500}{loose}", None, "",
             "password=token:abcdefg"]
    found = secret_scan.find_secrets(table(spark, list(zip(range(8), texts, "aaaaaaaa"))))
    rows = {r.doc_id: r for r in found.select(
        "doc_id", secret_scan.spans_text(F.col("strong")).alias("s"), secret_scan.spans_text(F.col("linked")).alias("l")).collect()}
    assert rows[0].s == "assign:2:19,hex:41:69" and rows[1].s == "access:0:20"
    assert rows[2].l == f"identifier:0:11,secret:16:{16 + len(loose)}"
    assert all(rows[i].l == "" for i in (0, 1, 3, 4, 5, 6)) and rows[7].s == ""
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table(spark, list(zip(range(8), texts, "aaaaaaaa")))).collect()}
    assert clean[2] == "[secret] key [secret]" and clean[5] is None and clean[3] == texts[3]


def test_spans_equal_those_of_python_patterns(spark):
    # Made-up credentials. The long text holds thousands of matches, some next to each other or overlapping.
    draw = random.Random(5)
    parts = ["password=hunter22 ", "token: abc ", "AKIA" + "Q7" * 9 + " ", "0a1b2c3d" * 4, " \u00e9\U0001f600\n", "api_key='" + "f0" * 15 + "' ",
             "plain words ", "secret=", "login=someone99 "]
    texts = ["".join(draw.choices(parts, k=n)) for n in [0, 1, 2, 3, 5, 17, 40, 300, 12000]] + ["0a1b2c3d" * 300, "x" * 1024 + "token=abcdef"]
    frame = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    found = {r.doc_id: r for r in secret_scan.find_secrets(frame).collect()}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(frame).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, (kind, pattern, _) in enumerate(secret_scan.STRONG)
                 for m in re.finditer(pattern, text) if kind != "assign" or len(m.group(2)) >= 6]
        assert [tuple(s) for s in found[i].strong] == sorted(spans)
        at, out = 0, ""
        for start, _, end in sorted(map(tuple, found[i].strong + found[i].linked)):
            out += text[at:start] + "[secret]" if start >= at else ""
            at = max(at, end)
        assert clean[i] == out + text[at:]


def test_a_shard_is_written_together(spark, docs):
    mixed = mixing.mix_sources(docs, block_words=8, shard_blocks=64)
    placed = mixing.by_shard(mixed).withColumn("task", F.spark_partition_id())
    assert placed.groupBy("shard").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").count() == 0
    assert placed.count() == mixed.where("slot is not null").count()
    # A source's share of a shard is drawn: near its share of all slots, and not the same everywhere.
    slots = placed.select("shard", F.col("row.source").alias("source"), "slot").distinct()
    counts = {(r.shard, r.source): r["count"] for r in slots.groupBy("shard", "source").count().collect()}
    shards, total = {k for k, _ in counts}, sum(counts.values())
    for source in {s for _, s in counts}:
        share = sum(n for (_, s), n in counts.items() if s == source) / total
        for shard in shards:
            size = sum(n for (k, _), n in counts.items() if k == shard)
            assert abs(counts.get((shard, source), 0) - size * share) <= 6 * (size * share * (1 - share)) ** 0.5 + 1


def test_mixing_meets_targets_and_repeats_itself(spark, docs):
    def taken():
        mixed = mixing.mix_sources(docs, block_words=8)
        held = F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0))
        return sorted(map(str, mixed.groupBy("doc.doc_id", "row", "size", "source_size", "target").agg(held.alias("n")).collect()))

    first = taken()
    assert first == taken() and len(first) == docs.count()
    pieces = mixing.mix_sources(docs, block_words=8).where("slot is not null")
    by_source = pieces.groupBy("row.source").agg(F.sum("words").alias("n"), F.first("target").alias("t"),
                                                 F.first("source_size").alias("size")).collect()
    assert all(abs(r.n - r.t) <= 32 and r.n <= 3 * r.size for r in by_source)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_taken_words_are_counted_in_the_mixed_texts(spark, docs):
    mixed = mixing.mix_sources(docs, block_words=8, shard_blocks=64)
    got = [tuple(r) for r in queries.count_taken(mixed).select("doc_id", "size", "taken", "shards").collect()]
    want = {}
    for r in mixed.collect():
        entry = want.setdefault(tuple(r.row), [r.doc.doc_id, r.size, 0, set()])
        if r.slot is not None:
            entry[2] += len(re.findall(r"[^\x20\x09-\x0D]+", r.piece))
            entry[3].add(r.shard)
    assert sorted(got, key=str) == sorted(((i, n, taken, len(shards)) for i, n, taken, shards in want.values()), key=str)
    assert queries.count_taken(mixed.withColumn("piece", F.lit(""))).agg(F.sum("taken")).first()[0] == 0


def test_mixing_shuffles_texts_once_to_place_them(spark, docs):
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning(name#" in line and "bucket#" in line]
    assert len(moved) == 1


def test_permutation_is_one(spark):
    import numpy as np
    for n in (1, 2, 5, 64, 1000):
        out = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 99))
        assert sorted(out) == list(range(n))


def test_tokens_equal_the_public_tokenizer(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, draw = tokenizers.Tokenizer.from_file(path), random.Random(3)
    texts = ["".join(draw.choices("aehinorst", k=6000)), "a" * 5000, "ΑΣ İ é́ <|endoftext|>'S 12", "日本" * 800, "\x1c\x85"]
    frame = docs.union(table(spark, [(100 + i, t, "x") for i, t in enumerate(texts)]))
    for r in bpe.encode_documents(frame, path).join(frame.select("doc_id", "text"), "doc_id").collect():
        want = known.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.ids) == want and r.decoded == known.decode(want, skip_special_tokens=False)


def test_language_scores(spark, docs):
    copies = table(spark, [(1000 + i, PROSE * 3, "c") for i in range(30)])
    rows = docs.union(copies)
    tokens, counts = {}, Counter()
    for r in rows.where("doc_id is not null").collect():
        tokens[r.doc_id] = (r.text or "").lower().split() + [None]
    for r in rows.collect():
        if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 2:
            counts.update((r.text or "").lower().split() + [None])
    total = sum(counts.values())
    scored = suffix_tree.score_texts(rows).where("doc_id is not null").collect()
    for r in scored:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.n_known == sum(counts[w] > 0 for w in words) and math.isfinite(r.score) and r.score < 0
    held = [r for r in scored if r.held_out and r.doc_id >= 1000]
    assert held and all(r.score > 0.5 * r.base_score for r in held)  # contexts know the copied text
    assert suffix_tree.score_texts(docs.limit(0)).count() == 0


def test_rare_contexts_stay_in_a_large_corpus(spark):
    rare = " ".join(f"rare{i}" for i in range(50))
    held = next(i for i in range(100) if suffix_tree.is_held(i, 7, 2))
    seen = [i for i in range(100) if not suffix_tree.is_held(i, 7, 2)]
    rows = [(held, rare, "r"), (seen[0], rare, "r"), (seen[1], rare, "r"), (seen[2], "often " * 2_500_000, "f")]
    found = suffix_tree.score_texts(table(spark, rows)).where("held_out").first()
    assert found.doc_id == held and found.score > 0.5 * found.base_score


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts: two invented words stand for insults.
    draw = random.Random(4)
    plain = [f"w{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(500):
        toxic = int(i % 5 == 0)
        rows.append((i, " ".join(draw.choices(plain, k=30) + ["grumblefoot", "sneerling"] * toxic), "a"))
        labels.append((i, toxic))
    rows += [(900, None, "a"), (901, "", None), (902, "w1 " * 20000 + "grumblefoot sneerling", "a")]
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, rows), known).collect()}
    right = [(got[i] >= 0.3) == bool(t) for i, t in labels if i >= 400]
    assert sum(right) >= 0.95 * len(right) and got[902] >= 0.3 and all(0 <= s <= 1 for s in got.values())
    assert toxicity.score_toxicity(table(spark, rows), known.limit(0)).agg(F.max("score")).first()[0] == 0


def test_toxicity_learns_from_one_text_for_each_id(spark):
    # Made-up texts: an invented word stands for an insult.
    rows = [(i, f"w{i} w{i % 7} " + "grumblefoot " * (i % 4 == 0), "a") for i in range(200)]
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    once = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, rows), known).collect()}
    often = toxicity.score_toxicity(table(spark, rows + [rows[0]] * 500), known)
    assert {(r.doc_id, r.score) for r in often.collect()} == set(once.items())
    least = toxicity.score_toxicity(table(spark, rows), known, training_bytes=1)  # one text is always used
    assert least.count() == 200 and least.where("score between 0 and 1").count() == 200


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts: each toxic one has an invented insult, and another that only few others share.
    draw = random.Random(8)
    plain = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(draw.choices(plain, k=30) + ["grumblefoot", f"sneer{i // 4 % 20}ling"] * (i % 4 == 0)), "a") for i in range(1200)]
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)], "doc_id long, toxic int")
    parts = toxicity.labelled_texts(table(spark, rows), known, "doc_id", "text", "lang", "toxic", 300, 1 << 20)
    assert parts.where("fits or held").count() == 1200 and parts.select("part").distinct().count() == 4
    got = toxicity.score_toxicity(table(spark, rows), known, part_rows=300).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got) >= 0.95 * len(got)


def test_thresholds_have_the_best_f1(spark):
    draw = random.Random(9)
    rows = [(lang, int(draw.random() < 0.3), draw.randrange(1000) / 1000) for lang in ("en", "fr", None) for _ in range(300)]
    rows += [("de", 0, 0.7)]
    got = {r.lang: r.threshold for r in toxicity.best_thresholds(spark.createDataFrame(rows, "lang string, label int, score double")).collect()}
    assert set(got) == {"en", "fr"}
    for lang, found in got.items():
        mine = [(label, score) for name, label, score in rows if name == lang]
        f1 = lambda cut: 2 * sum(x for x, s in mine if s >= cut) / (sum(s >= cut for _, s in mine) + sum(x for x, _ in mine))
        assert math.isclose(f1(found), max(f1(s) for _, s in mine))
