"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words in which words ``period`` apart are identical, long
enough to hold several periods, and not extendable. The texts are read word by
word. Where words occurred before, the distance back to them is a lag; as long as
the following words lie equally far behind their own earlier occurrences, the
match on that diagonal (word number, lag) grows by one. When it ends, its length
says whether it was a run, which is emitted at once.

Two facts keep the diagonals few and the result exact:

- A run matches several words in a row on its diagonal, so only places where a
  whole window of words occurred before open one. Almost all text drops out here.
- In a run of smallest period q, the latest earlier occurrence of a window of q
  or more words is exactly q back: any nearer one would be a smaller period. So
  there is one active lag at a time for all lags up to the window. Windows double
  to reach longer lags, as long as any of them still occurs twice.

Time grows with the number of words and not with its square, also for a text of
one word repeated a million times.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import map_rows

LEAST_WORDS = 6
LEAST_REPEATS = 4


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Positions of the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(np.isin(keys, twice)) if len(twice) else np.zeros(0, np.int64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs only."""
    if len(left) and (int(left.max()) + 1) * (int(right.max()) + 1) >= 1 << 63:
        left, right = (np.unique(side, return_inverse=True)[1] for side in (left, right))
    return left * (right.max(initial=0) + 1) + right


def _diagonals(places: list[int], windows: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first place, matches, lag) of each diagonal that the latest earlier occurrences follow."""
    latest: dict[int, int] = {}
    first = lag = 0
    before = -1
    for place, window in zip(places, windows):
        back = place - latest.get(window, place)
        latest[window] = place
        if back != lag or place != before + 1:
            if lag:
                yield first, before + 1 - first, lag
            first, lag = place, back
        before = place
    if lag:
        yield first, before + 1 - first, lag


def find_runs(words: list, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start and then period.

    A run has at least ``least_words`` words and ``least_repeats`` times its
    smallest period, and no neighbouring word continues it.
    """
    if least_repeats < 3:
        raise ValueError("runs need at least three repeats")
    # The widest window that lies twice in each run of a period up to the window's size.
    size = min(max(least_words, least_repeats * q) - q for q in range(1, least_words + 1))
    number = defaultdict(count().__next__)
    keys = word = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    for k in range(1, min(size, len(words))):
        keys = _joined(keys[:-1], word[k:])
    places, shorter, runs = _repeated(keys), 0, []
    while len(places):
        for first, matches, lag in _diagonals(places.tolist(), keys[places].tolist()):
            length = matches + size - 1 + lag
            if shorter < lag <= size and length >= max(least_words, least_repeats * lag):
                runs.append((first - lag, length, lag))
        # Windows of twice the size occur twice only where both halves do.
        twice = np.zeros(len(keys) + size, bool)
        twice[places] = True
        places = places[twice[places + size]]
        wider = _joined(keys[places], keys[places + size])
        again = _repeated(wider)
        places = places[again]
        keys[places] = wider[again]
        shorter, size = size, 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run repeats: only its first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [word for word, stays in zip(words, kept) if stays] if runs else words


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    ``runs`` has start, length and period of each run in words, numbered from 0,
    by start and then period. ``collapsed`` is the text's words joined by one
    space, each run cut down to its first period. White space separates words;
    case and punctuation count. A text that is null, empty or without words has
    no runs and an empty ``collapsed``. Repeated rows are returned as often as they
    occur; other columns are ignored.
    """
    def rows(cols: dict) -> dict:
        out: dict = {"doc_id": cols["doc_id"], "runs": [], "collapsed": []}
        for body in cols["text"]:
            words = (body or "").encode().split()
            runs = find_runs(words, least_words, least_repeats)
            out["runs"].append([dict(zip(("start", "length", "period"), run)) for run in runs])
            out["collapsed"].append(b" ".join(collapsed(words, runs)).decode())
        return out

    return map_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), rows,
                    "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
