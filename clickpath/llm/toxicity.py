"""Toxicity of documents by a small convolutional network over hashed words.

Every word, without punctuation, has the sum of three embeddings, found by hashing
the word and two of its beginnings, so that forms of one word resemble each other.
One dimension starts as the log-odds of toxic documents with that hash, shrunk where
few have it; random words are left out at each step, which keeps rare words from
being learnt by heart. Filters over one, two and three neighbouring words look at all
places of the whole text; the strongest answer of each filter (max pooling)
feeds a logistic output.

All labelled documents are learnt from. They are dealt out to parts of bounded size;
each part trains the same initial network in numpy, in a task of its own, and the
trained networks are averaged.

Because filters are linear in the embeddings, their answers to every hash
bucket are computed once; scoring a word is then three table look-ups.

Every fifth labelled document is kept out of the training. These set the score above which a text is
flagged, separately for each language. The language never enters the score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import repeat
from operator import getitem
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.tables import map_rows, written

BUCKETS = 1 << 15
STEMS = (4, 6)  # bytes of a word's beginnings
_SIGNS = string.punctuation.encode()
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
_PADDING = BUCKETS * (1 + len(STEMS))
PART_ROWS, TRAINING_STEPS, LEAST_PASSES = 6000, 16000, 2  # few texts are passed over more often
PART_BYTES = 1 << 26
LEFT_OUT, EMBEDDING_RATE, SHRINKAGE = 0.5, 0.1, 30
CALIBRATION_SHARE = 5
THRESHOLD_BINS = 1 << 16
_WORDS_AT_ONCE = 1 << 16
_LEARNT = ("embedding", "filters", "bias", "out", "base")
_PARAMETERS = [f"p{i}" for i in range(SIZE)]


def word_buckets(text: str | None) -> np.ndarray:
    """For the word and each beginning of it, a row with the hash bucket of every word; A-Z count as a-z."""
    words = (text or "").encode().lower().translate(None, _SIGNS).split()
    n = len(words)
    rows = [words, *(map(getitem, words, repeat(slice(stem))) for stem in STEMS)]
    return np.stack([np.fromiter(map(crc32, row), np.uint32, n) % BUCKETS + BUCKETS * k
                     for k, row in enumerate(rows)]).astype(np.int32)


def _padded(ids: np.ndarray) -> np.ndarray:
    """``ids`` with padding words, so that the widest filter fits at every word."""
    return np.hstack([ids, np.full((len(ids), max(WIDTHS) - 1), _PADDING, np.int32)])


class TextConvolution:
    """Embeddings, filters and output weights, and their training by AdaGrad."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        taps = sum(WIDTHS)
        self.embedding = draw.normal(0, 0.01, (_PADDING + 1, SIZE)).astype(np.float32)
        self.embedding[-1] = 0  # padding
        self.filters = draw.normal(0, 0.5, (taps, SIZE, FILTERS)).astype(np.float32)
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.out = draw.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.base = np.float32(-2)
        self.seen = {k: np.full_like(getattr(self, k), 1e-3) for k in ("embedding", "filters", "bias", "out")}

    def _step(self, name: str, at, slope: np.ndarray, rate: float) -> None:
        np.add.at(self.seen[name], at, slope ** 2)
        np.add.at(getattr(self, name), at, -rate * slope / np.sqrt(self.seen[name][at]))

    def learn(self, ids: np.ndarray, label: float, weight: float, rate: float = 0.05) -> None:
        """One gradient step on the document whose words have the buckets ``ids``."""
        ids = _padded(ids)
        words = self.embedding[ids].sum(axis=0)
        n, tap, found = words.shape[0] - max(WIDTHS) + 1, 0, []
        if n < 1:
            return
        pooled = np.zeros_like(self.out)
        for k, width in enumerate(WIDTHS):
            answer = sum(words[j:n + j] @ self.filters[tap + j] for j in range(width)) + self.bias[k]
            best = answer.argmax(axis=0)
            pooled[k] = answer[best, np.arange(FILTERS)]
            found.append((tap, width, best))
            tap += width
        active = np.maximum(pooled, 0)
        error = weight * (1 / (1 + np.exp(-np.clip((active * self.out).sum() + self.base, -30, 30))) - label)
        back = error * self.out * (pooled > 0)
        self._step("out", slice(None), error * active + 1e-5 * self.out, rate)
        self.base -= np.float32(0.01 * error)
        for k, (tap, width, best) in enumerate(found):
            self._step("bias", k, back[k], rate)
            for j in range(width):
                at = ids[:, best + j]
                slope = self.filters[tap + j].T * back[k][:, None]  # filter, embedding
                self._step("filters", tap + j, (words[best + j] * back[k][:, None]).T, rate)
                for side in at:
                    real = side < _PADDING
                    self._step("embedding", side[real], slope[real], rate * EMBEDDING_RATE)

    def parameters(self) -> np.ndarray:
        """All that is learnt, as rows of ``SIZE`` numbers; the first rows are the embeddings."""
        flat = [np.ravel(getattr(self, name)).astype(np.float64) for name in _LEARNT]
        return np.concatenate([*flat, np.zeros(-sum(map(len, flat)) % SIZE)]).reshape(-1, SIZE)

    def take(self, parameters: np.ndarray) -> None:
        """Set everything that ``parameters`` gives."""
        flat, at = parameters.astype(np.float32).ravel(), 0
        for name in _LEARNT:
            shape = np.shape(getattr(self, name))
            setattr(self, name, flat[at:at + math.prod(shape)].reshape(shape)[()])
            at += math.prod(shape)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Answers of all filter taps to every bucket, and what turns them into a score."""
        answers = np.einsum("bs,tsf->btf", self.embedding, self.filters).astype(np.float32)
        return answers, self.bias, self.out, float(self.base)


def score_text(ids: np.ndarray, tables: tuple) -> float:
    """The network's probability that a text with these buckets is toxic."""
    answers, bias, out, base = tables
    ids = _padded(ids)
    total, pooled = ids.shape[1] - max(WIDTHS) + 1, np.zeros_like(out)
    for start in range(0, total, _WORDS_AT_ONCE):
        n = min(_WORDS_AT_ONCE, total - start)
        part = ids[:, start:start + n + max(WIDTHS) - 1]
        words, tap = sum(answers[row] for row in part), 0
        for k, width in enumerate(WIDTHS):
            answer = sum(words[j:n + j, tap + j] for j in range(width))
            pooled[k] = np.maximum(pooled[k], answer.max(axis=0) + bias[k])
            tap += width
    return float(1 / (1 + np.exp(-np.clip((pooled * out).sum() + base, -30, 30))))


def _log_odds(counts: np.ndarray, share: float) -> np.ndarray:
    """Log-odds of a toxic document for each bucket, against those of all documents.

    ``counts`` has the documents with label 0 and 1 that hold each bucket.
    """
    share = np.clip(share, 0.001, 0.999)
    return np.log((counts[1] + SHRINKAGE * share) / (counts[0] + SHRINKAGE * (1 - share)) * (1 - share) / share)


def initial(odds: np.ndarray, seed: int = 7) -> TextConvolution:
    """The network before training, with the log-odds of all buckets in one dimension."""
    model = TextConvolution(seed)
    model.embedding[:-1, 0] = odds[:-1] / 4
    model.filters[:, 0] = np.abs(model.filters[:, 0])
    return model


def train(model: TextConvolution, texts: list[np.ndarray], labels: np.ndarray, heavier: float, passes: int, seed: int = 7) -> None:
    """Fit the network to the texts' buckets and their 0/1 labels; toxic texts weigh ``heavier``."""
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(texts)):
            some = texts[i][:, draw.random(texts[i].shape[1]) >= LEFT_OUT]
            model.learn(some, float(labels[i]), heavier if labels[i] else 1.0)


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, lang: str, label: str,
                   part_rows: int, part_bytes: int) -> DataFrame:
    """(part, label, lang, text, fits, held): every labelled text once for its id, dealt out to parts of bounded size.

    ``held`` marks those that set the thresholds, ``fits`` those that train; a part's only text does both.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("id"))
             .agg(F.max(label).cast("int").alias("label")))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    texts = rows.join(known, F.col("doc_id") == F.col("id")).groupBy("id").agg(
        F.min(F.struct("text", "lang", "label")).alias("doc")).select("id", "doc.*")

    def ordered(cols: dict) -> dict:
        ids = [word_buckets(t) for t in cols["text"]]
        return cols | {"key": [crc32(i.tobytes()) for i in ids], "n": [i.shape[1] for i in ids]}

    texts = written(map_rows(texts, ordered, "id long, text string, lang string, label int, key long, n long"), "labelled_texts")
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    parts = max(1, -(-size.n // part_rows), min(size.n, -(-size.bytes // part_bytes)))
    part = Window.partitionBy("part")
    turn = F.row_number().over(part.orderBy("key", "n", "id")) - 1
    held = turn % CALIBRATION_SHARE == 0
    return texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).select(
        "part", "label", "lang", "text", turn.alias("turn"), held.alias("held"),
        (~held | (F.count(F.lit(1)).over(part) == 1)).alias("fits"))


def _fitted(texts: DataFrame) -> TextConvolution | None:
    """The average of the networks that the parts of ``texts`` train; None without texts."""
    fitting = texts.where("fits").select("part", "turn", "label", "text")
    rows, toxic, parts = fitting.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0)), F.count_distinct("part")).first()
    if not rows:
        return None

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _PADDING + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                counts[label.as_py(), np.unique(word_buckets(text.as_py()))] += 1
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], names=["bucket", "plain", "toxic"])

    found = fitting.select("text", "label").mapInArrow(holding, "bucket long, plain long, toxic long").groupBy("bucket").agg(
        F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic")).toPandas()  # at most one row for each bucket
    counts = np.zeros((2, _PADDING + 1))
    counts[:, found["bucket"]] = found[["plain", "toxic"]].to_numpy().T
    odds = texts.sparkSession.sparkContext.broadcast(_log_odds(counts, toxic / rows))
    passes = min(20, max(LEAST_PASSES, -(-TRAINING_STEPS // rows)))
    heavier = min(10.0, np.float64(rows - toxic) / max(1, toxic)) ** 0.5  # a numpy number keeps errors in double precision

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part, model = part.sort_values("turn"), initial(odds.value)
        before = model.parameters()
        train(model, [word_buckets(t) for t in part["text"]], part["label"].to_numpy(), heavier, passes)
        after = model.parameters()
        # Embeddings of words that a part does not hold are left to the other parts.
        learnt = np.flatnonzero((after != before).any(axis=1))
        return pd.DataFrame(after[learnt], columns=_PARAMETERS).assign(place=learnt)

    schema = ", ".join(f"{p} double" for p in _PARAMETERS) + ", place long"
    # Training takes long for its few rows: the number of tasks is given, or Spark would join the small parts into one.
    mean = fitting.repartition(2 * parts, "part").groupBy("part").applyInPandas(learn, schema).groupBy("place").agg(
        *[F.avg(p).alias(p) for p in _PARAMETERS]).toPandas()  # as many rows as the network has
    model = initial(odds.value)
    parameters = model.parameters()
    parameters[mean["place"]] = mean[_PARAMETERS].to_numpy()
    model.take(parameters)
    return model


def best_thresholds(scored: DataFrame) -> DataFrame:
    """(lang, threshold) with the best F1 over all rows of (lang, label, score), midway between scores.

    Scores are counted in ``THRESHOLD_BINS`` bins, so a language needs no more rows than that
    in one place. Languages without toxic rows are left out.
    """
    bins = scored.where("lang is not null").groupBy("lang", F.floor(F.col("score") * THRESHOLD_BINS).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"), F.min("score").alias("low"), F.max("score").alias("high"))
    down, all_bins = Window.partitionBy("lang").orderBy(F.desc("bin")), Window.partitionBy("lang")
    sums = bins.select("lang", "bin", F.sum("hits").over(all_bins).alias("toxic"),
                       (2 * F.sum("hits").over(down) / (F.sum("n").over(down) + F.sum("hits").over(all_bins))).alias("f1"),
                       ((F.col("low") + F.coalesce(F.lead("high").over(down), F.lit(0.0))) / 2).alias("threshold"))
    return sums.where("toxic > 0").groupBy("lang").agg(F.max_by("threshold", F.struct("f1", "bin")).alias("threshold"))


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   lang: str = "lang", label: str = "toxic", part_rows: int = PART_ROWS,
                   threshold: float = 0.3, training_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, score, threshold, flagged) for every row of ``docs``.

    ``labels`` has ids and 0/1 labels to learn from, and all of them are used. Null ids and labels are left out, and an
    id labelled more than once counts as toxic if any label says so. An id gives one
    text, the smallest of its rows. A part that is trained in one task has about ``part_rows`` texts and
    ``training_bytes``; texts are never cut.
    ``threshold`` is the language's calibrated threshold, or the given one where
    no toxic document calibrates it. A null text counts as empty and is scored
    like any other; without any labels every score is 0. Other columns are
    ignored.
    """
    texts = written(labelled_texts(docs, labels, doc_id, text, lang, label, part_rows, training_bytes), "training_texts")
    model = _fitted(texts)
    shared = docs.sparkSession.sparkContext.broadcast(model and model.tables())  # its size is fixed by BUCKETS

    def scores(texts: list[str | None]) -> list[float]:
        return [score_text(word_buckets(t), shared.value) if shared.value else 0.0 for t in texts]

    held = map_rows(texts.where("held").select("lang", "label", "text"), lambda cols: cols | {"score": scores(cols["text"])},
                    "lang string, label int, score double")
    thresholds = {r.lang: r.threshold for r in best_thresholds(held).collect()}

    def judge(cols: dict) -> dict:
        found, limits = scores(cols["text"]), [thresholds.get(x, threshold) for x in cols["lang"]]
        return {"doc_id": cols["doc_id"], "score": found, "threshold": limits,
                "flagged": [int(s >= m) for s, m in zip(found, limits)]}

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    return map_rows(rows, judge, "doc_id long, score double, threshold double, flagged int")
