"""Language-model scores from a probabilistic suffix tree over words.

The model (Ron, Singer and Tishby, 1996) predicts each word from the longest
context, of up to ``DEPTH`` words before it, that the tree keeps. Contexts are
grown word by word from sequences seen at least ``LEAST_COUNT`` times, and one is
kept if a likelihood-ratio test shows that what follows it differs from what
follows the next shorter context. Its distribution mixes its own counts with the
shorter context's, which also shares out what the counts leave over. With no
context kept, words have their share in the training texts; all words never seen
there are one symbol, with the share that words seen once have.

The tree grows with the corpus, so no process ever holds it. Documents are packed
into blocks of word numbers. Each block asks for what it needs of a level: the
counts of its sequences, and later the tests of its contexts. Sequences are dealt
out by hash: a bucket adds up what all blocks report of a sequence and answers
each of them. A block asks once for a sequence, however often its texts have it,
so frequent ones burden no bucket.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import map_rows, written

DEPTH = 3
LEAST_COUNT = 2  # a sequence seen once says nothing about what follows it
TEST_PENALTY = 3.0
PRIOR = 1.0
BLOCK_TOKENS = 3 << 19
BUCKET_TOKENS = 1 << 19
_SMALLER, _LARGER = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
_STEP = np.uint64(0x9E3779B97F4A7C15)
_END = b" "  # ends every text; no word is a space
_END_HASH = np.uint64(xxhash.xxh64_intdigest(_END))
_BLOCK = "block long, doc_ids array<long>, lengths array<int>, codes binary, places binary, words binary, tokens long"
# Types of what is reported with the keys of a counting step, and of a testing step.
FIGURES = [np.float64], [np.float64, np.float64, np.float32, np.float32, np.float64]
_REPORT = "step int, bucket long, block long, keys binary, figures array<binary>"
_ANSWER = "step int, bucket long, block long, answer binary, tokens long, known long, once long"


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents as word numbers, each text with its end, and each block's words as hashes."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(_BLOCK))

    def packed(ids: list, codes: list[np.ndarray], known: dict[bytes, int]) -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        code, order = np.concatenate(codes), np.argsort(words)
        # Frequent words get small numbers, which take the least room; ``places`` leads from them to the sorted hashes.
        places = np.argsort(-np.bincount(code, minlength=len(words))[order], kind="stable").astype(np.int32)
        number = np.empty(len(words), np.int32)
        number[order[places]] = np.arange(len(words))
        row = [uuid.uuid4().int >> 65, ids, [len(c) for c in codes], _pack(number[code]), _pack(places), _pack_keys(words[order]),
               len(code)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, known, size = [], [], {}, 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode().lower().split()
                words.append(_END)
                ids.append(doc)
                codes.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield packed(ids, codes, known)
                    ids, codes, known, size = [], [], {}, 0
        if ids:
            yield packed(ids, codes, known)

    return docs.mapInArrow(run, _BLOCK)


def is_held(doc_id: int | None, folds: int, held: int) -> bool:
    """Whether the document is kept from training; one without an id never is."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == held


def _pack(values: np.ndarray) -> bytes:
    """Values compressed with their first bytes together, then their second, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return _SMALLER.compress(planes)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(_LARGER.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, of which only the steps are kept."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def key_mask(tokens: int) -> np.uint64:
    """The leading bits of a sequence's hash that are kept.

    With 16 bits more than it takes to number all tokens, one sequence in
    65,536 at most is taken for another, however large the corpus is.
    """
    return np.uint64((1 << 64) - (1 << max(0, 48 - tokens.bit_length())))


def _extended(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of the sequence ``context`` with ``word`` after it."""
    longer = context * _STEP + word
    return longer ^ (longer >> np.uint64(31))


class Totals(NamedTuple):
    """Training tokens, distinct ones, and the share of words that are new."""

    tokens: int
    known: int
    unseen: float


class Level(NamedTuple):
    """A block's sequences of one length: sorted hashes, and which of them ends at each token (-1: none).

    ``n`` has their counts in all training texts and a last 0, for -1; ``own``
    tells which of them this block reports on, as one block does for each sequence.
    """

    keys: np.ndarray
    at: np.ndarray
    n: np.ndarray
    own: np.ndarray


def count_step(size: int) -> int:
    """The step that counts sequences of ``size`` words."""
    return 2 * size


def test_step(size: int) -> int:
    """The step that tests the contexts before the last of ``size`` words."""
    return 2 * size + 1


def follow_tree(lengths: np.ndarray, train: np.ndarray, at: np.ndarray, keys: np.ndarray, answers: dict[int, np.ndarray],
                totals: Totals | None, depth: int, mask: np.uint64) -> tuple[dict, np.ndarray, np.ndarray | None]:
    """Walk a block's tokens down the tree as far as there are answers.

    ``keys`` are the hashes of the block's words, sorted, and ``at`` tells which of them each token is.

    Returns what to ask next, as step -> (sorted hashes, figures), each token's
    count in the training texts, and its probability.
    """
    first = np.cumsum(lengths) - lengths
    asked, levels, token = {}, [], keys[at]

    def before(values: np.ndarray) -> np.ndarray:
        out = np.roll(values, 1)
        out[first] = -1
        return out

    for size in range(1, depth + 2):
        if size > 1:
            last = levels[-1]
            frequent, context = last.n >= LEAST_COUNT, before(last.at)
            # A sequence cannot be more frequent than itself without its last word, or without its first.
            where = np.flatnonzero(frequent[last.at] & frequent[context])
            keys, inverse = np.unique(_extended(last.keys[context[where]], token[where]) & mask, return_inverse=True)
            at = np.full(len(token), -1, np.int32)
            at[where] = inverse
            del context, where, inverse  # these are as long as the block
        answer = answers.get(count_step(size))
        if answer is None and len(keys):
            asked[count_step(size)] = keys, [np.bincount(at[train & (at >= 0)], minlength=len(keys))]
            break
        answer = np.zeros(0, np.int64) if answer is None else answer
        levels.append(Level(keys, at, np.append(answer >> 1, 0), (answer & 1).astype(bool)))
    if totals is None:
        return asked, np.zeros(0), None

    seen = levels[0].n[levels[0].at]
    share = np.where(seen > 0, (1 - totals.unseen) * seen / max(totals.tokens, 1), totals.unseen)
    for size in range(2, len(levels) + 1):
        shorter, level = levels[size - 2:size]
        context, contexts = before(shorter.at), np.flatnonzero(shorter.n >= LEAST_COUNT)
        if not len(contexts):
            break
        if test_step(size) not in answers:
            place = np.zeros(len(level.keys), np.int64)
            there = np.flatnonzero(level.at >= 0)
            place[level.at[there]] = there
            own = np.flatnonzero(level.own & (level.n[:-1] >= LEAST_COUNT))
            n, token_at = level.n[own], place[own]
            group, expected = context[token_at], share[token_at]
            total = shorter.n[group]
            sums = lambda x: np.bincount(group, x, len(shorter.keys))[contexts]
            children = sums(np.ones(len(own)))
            asked[test_step(size)] = shorter.keys[contexts], [
                children, sums(n), sums(expected), sums(n * np.log(n / total / expected)),
                np.where(children > 0, shorter.n[contexts], 0)]
            break
        factor = np.zeros(len(shorter.n))
        factor[contexts] = answers[test_step(size)]
        factor, n = factor[context], level.n[level.at]
        mixed = (n + PRIOR * share) / (shorter.n[context] + PRIOR)
        share = np.where(factor > 0, np.where(n >= LEAST_COUNT, mixed, share * factor), share)
    return asked, seen, share


def test_contexts(children: np.ndarray, n: np.ndarray, expected: np.ndarray, gain: np.ndarray,
                  total: np.ndarray) -> np.ndarray:
    """For contexts that the tree keeps, the factor for words without an entry; 0 for the others.

    Each context has a number of frequent ``children``, the sums of their counts
    ``n``, of their probabilities after the shorter context and of their log-likelihood
    gains, and its own count ``total``.
    """
    total = np.maximum(total, 1)
    left, left_before = np.maximum(total - n, 0), np.maximum(1 - expected, 1e-12)
    gain = gain + left * np.log(np.maximum(left / total, 1e-300) / left_before)
    keep = (children > 0) & (gain > TEST_PENALTY * children + np.log(total + 1))
    return np.where(keep, np.maximum(1 - (n + PRIOR * expected) / (total + PRIOR), 1e-12) / left_before, 0.0)


def _answer_bucket(reports: pa.Table) -> pa.Table:
    """Add up what blocks report of one bucket's sequences, and answer each block in the order of its report."""
    reports = reports.sort_by("block")
    step, packs = reports["step"][0].as_py(), reports["figures"].to_pylist()
    keys = [_unpack_keys(k) for k in reports["keys"].to_pylist()]
    found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    figures = [np.concatenate([_unpack(p[i], kind) for p in packs]).astype(np.float64) for i, kind in enumerate(FIGURES[step % 2])]
    totals = np.zeros((3, len(keys)), np.int64)
    if step % 2:
        *sums, total = figures
        most = np.zeros(len(found))
        np.maximum.at(most, inverse, total)
        answer = test_contexts(*(np.bincount(inverse, x, len(found)) for x in sums), most)[inverse].astype(np.float32)
    else:
        n = np.bincount(inverse, figures[0], len(found)).astype(np.int64)
        totals[:, 0] = n.sum(), (n > 0).sum(), ((n == 1) & (found != _END_HASH)).sum()
        owner = np.empty(len(found), np.int64)
        owner[inverse[::-1]] = np.arange(len(inverse))[::-1]
        answer = 2 * n[inverse]
        answer[owner] += 1
        if step > count_step(1):
            answer[n[inverse] < LEAST_COUNT] = 0
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pa.Table.from_arrays(
        [reports["step"], reports["bucket"], reports["block"], pa.array([_pack(a) for a in np.split(answer, ends)], pa.binary()),
         *map(pa.array, totals)], names=[c.split()[0] for c in _ANSWER.split(", ")])


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 7, held: int = 2,
                depth: int = DEPTH) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows outside the held-out fold.

    A text's tokens are its words, A-Z as a-z, and one end. Returns doc_id,
    held_out, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score (the log10 probability by single token counts, one
    added to each) and score (that of the suffix tree). A row is held out if the
    CRC-32 of its id's text modulo ``folds`` is ``held``; rows without an id never
    are. Null texts count as empty. Repeated rows count and are returned as often
    as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = written(_blocks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))),
                     "token_blocks")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    shift, mask = np.uint64(64 - max(1, round(math.log2(tokens / BUCKET_TOKENS + 1)))), key_mask(tokens)

    def with_answers(answers: DataFrame | None) -> DataFrame:
        if answers is None:
            return blocks.withColumn("found", F.lit(None).cast("array<struct<step:int,bucket:long,answer:binary>>"))
        found = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("step", "bucket", "answer"))).alias("found"))
        return blocks.join(found, "block", "left")

    def followed(cols: dict, totals: Totals | None) -> Iterator[tuple]:
        for block, ids, lengths, codes, places, words, found in zip(*(cols[c] for c in (
                "block", "doc_ids", "lengths", "codes", "places", "words", "found"))):
            parts = {}
            for x in found or []:
                parts.setdefault(x["step"], []).append(_unpack(x["answer"], np.float32 if x["step"] % 2 else np.int64))
            answers, lengths = {k: np.concatenate(v) for k, v in parts.items()}, np.array(lengths)
            train = np.repeat([not is_held(i, folds, held) for i in ids], lengths)
            yield block, ids, lengths, follow_tree(lengths, train, _unpack(places, np.int32)[_unpack(codes, np.int32)],
                                                   _unpack_keys(words), answers, totals, depth, mask)

    def ask(cols: dict, totals: Totals | None) -> dict:
        rows = []
        for block, _, _, (asked, _, _) in followed(cols, totals):
            for step, (keys, figures) in asked.items():
                bucket = (keys >> shift).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                for start, end in zip(cuts, [*cuts[1:], len(keys)]):
                    rows.append((step, bucket[start], block, _pack_keys(keys[start:end]),
                                 [_pack(x[start:end].astype(kind)) for x, kind in zip(figures, FIGURES[step % 2])]))
        return dict(zip(("step", "bucket", "block", "keys", "figures"), zip(*rows) if rows else [[]] * 5))

    answers, totals = None, None
    for _ in range(depth + 2):
        reports = map_rows(with_answers(answers), lambda cols, totals=totals: ask(cols, totals), _REPORT, batch=1)
        new = written(reports.groupBy("step", "bucket").applyInArrow(_answer_bucket, _ANSWER), "tree_answers")
        if totals is None:
            total, known, once = new.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known", "once")]).first()
            totals = Totals(total, known, (once + 1) / (total + 2))
        answers = new if answers is None else answers.union(new)
    unit = math.log10(totals.tokens + totals.known + 1)

    def total_up(cols: dict) -> dict:
        out = {k: [] for k in ("doc_id", "n_tokens", "n_known", "base_score", "score")}
        for _, ids, lengths, (_, seen, share) in followed(cols, totals):
            sums = lambda x: np.add.reduceat(x, np.cumsum(lengths) - lengths)
            for name, values in zip(out, (ids, lengths, sums((seen > 0).astype(np.int64)), sums(np.log10(seen + 1) - unit),
                                          sums(np.log10(share)))):
                out[name].append(values)
        return out

    rows = map_rows(with_answers(answers), total_up, "doc_id array<long>, n_tokens array<long>, n_known array<long>, "
                    "base_score array<double>, score array<double>", batch=1)
    rows = rows.select(F.inline(F.arrays_zip("doc_id", "n_tokens", "n_known", "base_score", "score")))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return rows.select("doc_id", F.coalesce(fold == held, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                       F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")
