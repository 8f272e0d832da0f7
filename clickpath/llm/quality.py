"""Document quality from heuristic labellers, without any labelled document.

1. Simple labellers look at each whole text and vote good, bad or not at all.
   They overlap and err in different ways.
2. Expectation-maximisation (Dawid and Skene, 1979) estimates from the counts of
   all vote patterns how often each labeller is right about good and about bad
   documents, and from that the probability that a pattern belongs to a good
   document.
3. Those probabilities are the training labels of a linear scorer over hashed
   features of the text. It judges every document, also where labellers abstain.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from clickpath.llm.tables import WORD, map_rows

FEATURES = 1024
TRAINING_ROWS = 8000
THRESHOLD = 0.5
_CHARS_AT_ONCE = 1 << 20

# Bytes by what they are: letters, digits and spaces share a class, each sign has its own.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("a"):ord("z") + 1] = _CLASS[128:] = ord("a")
_CLASS[ord("A"):ord("Z") + 1] = ord("A")
_CLASS[ord("0"):ord("9") + 1] = ord("0")
_CLASS[9:14] = ord(" ")
_PROSE = np.isin(_CLASS, [ord(c) for c in "aA0 .,;:'\"?!()-"])


def _measures(data: bytes) -> dict[str, float]:
    """Shares of the text that the labellers judge."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    letters = counts[_CLASS == ord("a")].sum() + counts[65:91].sum()
    kind = _CLASS[np.frombuffer(b" " + data + b" ", np.uint8)]
    bare = np.count_nonzero(~_PROSE[kind[1:-1]] & (kind[:-2] == ord(" ")) & (kind[2:] == ord(" ")))
    return {"signs": counts[~_PROSE].sum() / len(data), "capitals": counts[65:91].sum() / max(1, letters),
            "shouts": counts[ord("!")] / max(1, len(words)),
            "repeats": sum(map(eq, words, words[1:])) / max(1, len(words)),
            "packed": len(zlib.compress(data, 1)) / len(data), "bare": bare / max(1, len(words)),
            "written": (letters + counts[48:58].sum()) / len(data)}


# Measure, the value up to which it speaks for a good text, and from which for a bad one.
LABELLERS = [("signs", 0.01, 0.04), ("capitals", 0.12, 0.35), ("shouts", 0.02, 0.2), ("repeats", 0.03, 0.15),
              ("bare", 0.02, 0.2)]


def _votes(measures: dict[str, float]) -> str:
    """A letter for each labeller: g(ood), b(ad) or - for no vote."""
    votes = ["g" if measures[name] <= good else "b" if measures[name] >= bad else "-"
             for name, good, bad in LABELLERS]
    votes.append("g" if measures["written"] >= 0.72 else "b" if measures["written"] < 0.6 else "-")
    votes.append("b" if measures["packed"] < 0.12 else "-" if measures["packed"] < 0.25 else "g")
    return "".join(votes)


def _features(data: bytes, measures: dict[str, float]) -> np.ndarray:
    """Hashed shares of three-byte shapes, and hashed steps of the measures."""
    out = np.zeros(FEATURES)
    for start in range(0, len(data), _CHARS_AT_ONCE):
        kind = _CLASS[np.frombuffer(data[start:start + _CHARS_AT_ONCE + 2], np.uint8)].astype(np.int32)
        if len(kind) > 2:
            shapes = (kind[:-2] * 40_009 + kind[1:-1] * 1_009 + kind[2:] * 31) % 65_521 % FEATURES
            out += np.bincount(shapes, minlength=FEATURES)
    out = np.sqrt(out / max(1.0, out.sum()))
    for name, value in measures.items():
        out[zlib.crc32(f"{name}:{int(min(value, 1) * 20)}".encode()) % FEATURES] += 1.0
    return out


# Votes (g, b, -) on bad and on good documents assumed before any are counted: labellers
# are right more often than not. It settles what small corpora leave open.
_BELIEF = np.array([[1, 20, 1], [20, 0.1, 1]])


def vote_accuracies(counts: dict[str, int], rounds: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """Expectation-maximisation over vote patterns and how often each occurs.

    Returns the probability of a good document for each pattern, and for each
    labeller, class (bad, good) and vote (g, b, -) its estimated probability.
    """
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], dtype=float)
    votes = np.array([["gb-".index(v) for v in p] for p in patterns])
    onehot = np.eye(3)[votes]  # pattern, labeller, vote
    good = np.array([1 / (1 + np.exp(4 * p.count("b") - p.count("g"))) for p in patterns])
    for _ in range(rounds):
        share = np.stack([1 - good, good]) * weight  # class, pattern
        rates = np.einsum("cp,plv->clv", share, onehot) + _BELIEF[:, None]
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (share.sum(axis=1) + 1) / (weight.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("plv,clv->cp", onehot, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return dict(zip(patterns, good)), rates.transpose(1, 0, 2)


def fit_scorer(features: np.ndarray, labels: np.ndarray, steps: int = 200) -> np.ndarray:
    """Logistic regression on probabilities as labels; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    w, mean, spread = np.zeros((3, x.shape[1]), x.dtype)
    labels = labels.astype(x.dtype)
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-(x @ w))) - labels) / len(x) + 1e-5 * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return w


@dataclass(frozen=True)
class QualityModel:
    """Vote statistics and the scorer's weights (empty if there was no text to learn from)."""

    good: dict[str, float]
    accuracies: np.ndarray
    weights: np.ndarray

    def score(self, text: str | None) -> tuple[str, float]:
        """The labellers' votes on the text and its probability of being good."""
        data = (text or "").encode()
        if not data.split() or not len(self.weights):
            return "", 0.0
        measures = _measures(data)
        return _votes(measures), float(1 / (1 + np.exp(-(_features(data, measures) @ self.weights[:-1] + self.weights[-1]))))


def fit(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Vote statistics of all texts, and a scorer fitted on at most ``training_rows`` different texts."""
    full = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(WORD))

    def vote(cols: dict) -> dict:
        return {"votes": [_votes(_measures(t.encode())) for t in cols["text"]]}

    counts = {r["votes"]: r["count"] for r in map_rows(full, vote, "votes string")
              .groupBy("votes").count().collect()}  # at most three votes to the power of the labellers
    if not counts:
        return QualityModel({}, np.zeros(0), np.zeros(0))
    good, accuracies = vote_accuracies(counts)

    def training(cols: dict) -> dict:
        data = [t.encode() for t in cols["text"]]
        measures = [_measures(d) for d in data]
        return {"label": [good[_votes(m)] for m in measures],
                "features": [_features(d, m).astype(np.float16).tobytes() for d, m in zip(data, measures)]}

    # Copies of a text are drawn once, and the draw is the same in every run.
    known = full.withColumn("hash", F.xxhash64("text"))
    drawn = known.select("hash").distinct().orderBy(F.xxhash64("hash"), "hash").limit(training_rows)
    once = known.join(F.broadcast(drawn), "hash").groupBy("hash").agg(F.first("text").alias("text"))
    sample = map_rows(once.select("text"), training, "label double, features binary").toPandas()
    # Rows come in no fixed order: sort them, so that reruns fit alike.
    sample = sample.sort_values(["features", "label"])
    features = np.frombuffer(b"".join(sample["features"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return QualityModel(good, accuracies, fit_scorer(features, sample["label"].to_numpy()))


def judge(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Whether a row of ``docs`` is good enough, as a column to filter by."""
    @F.pandas_udf(BooleanType())
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t)[1] >= THRESHOLD for t in texts], dtype=bool)

    return good(docs[text])


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, votes, score, keep) for every row of ``docs``.

    ``score`` is the probability of a good document and ``keep`` whether it
    reaches ``THRESHOLD``. A text that is null or has no words gets score 0 and
    no votes. Repeated rows get equal results; other columns are ignored.
    """
    model = fit(docs, text, training_rows)

    def rate(cols: dict) -> dict:
        votes, scores = zip(*map(model.score, cols["text"]))
        return {"doc_id": cols["doc_id"], "votes": votes, "score": scores, "keep": [int(s >= THRESHOLD) for s in scores]}

    return map_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), rate,
                    "doc_id long, votes string, score double, keep int")
