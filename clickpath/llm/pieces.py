"""SentencePiece encoding and decoding with a table of distinct words.

White space becomes a marker that begins a word, and no piece of the vocabulary
reaches across a marker into the word before it. So the pieces of a marked word
are the same wherever it stands. Texts are cut into marked words; each distinct
one is segmented once, and the table of their ids is joined back by position to
give the ids of every text. Decoding joins the pieces' bytes by position in the
same way.

A word is segmented as the vocabulary's scores say: of all neighbouring symbols
that together form a piece, those with the best score merge, the leftmost first.
Characters without a piece become the pieces of their bytes.

Texts are handled in stretches of a bounded number of characters, cut between
words, and the table of remembered words is bounded too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import map_rows

MARK = "▁"
STRETCH = 1 << 20
REMEMBERED_WORDS = 1 << 19
SHORT = 100


class Vocabulary(NamedTuple):
    """The pieces by id with their scores, and the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file.

    Refuses models whose words depend on their neighbours: those with pieces
    that hold a marker after another character, without byte pieces, or that
    rewrite texts or drop white space.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    found = Vocabulary(["" if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else pieces[i] for i in ids],
                       [model.get_score(i) for i in ids], [i for i in ids if model.is_byte(i)])
    probe = "  Two\tﬁne\nwords é́  한 "
    if (len(found.byte_ids) != 256 or any(MARK in p.lstrip(MARK) for p in found.pieces)
            or list(PieceCodec(found).encode([probe])[0].as_py()) != model.encode(probe)):
        raise ValueError(f"the pieces of {path} cannot be found word by word")
    return found


class PieceCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS):
        self.pieces, scores, self.byte_ids = vocabulary
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.costs = {p: -scores[i] for p, i in self.ids.items() if len(p) > 1}
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered
        # Characters that are in no longer piece never merge, so words end before and after them.
        joining = {c for p in self.costs for c in p}
        alone = "".join(re.escape(c) for c in ("\n", "\t", "\r") if c not in joining)
        self.words = re.compile(f"{MARK}+[^{MARK}{alone}]*|[^{MARK}{alone}]+" + (f"|[{alone}]" if alone else ""))
        data = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            data[i] = bytes([value])
        self.data = pa.array(data, pa.binary())

    def segment(self, word: str) -> tuple[int, ...]:
        """Ids of the pieces of one marked word."""
        symbols = self._merged(word) if len(word) <= SHORT else self._merged_long(word)
        try:
            return tuple(map(self.ids.__getitem__, symbols))
        except KeyError:  # a character without a piece
            return tuple(i for symbol in symbols for i in (
                [self.ids[symbol]] if symbol in self.ids else [self.byte_ids[b] for b in symbol.encode()]))

    def _merged(self, word: str) -> list[str]:
        """The word's symbols after all merges; the best of all neighbours is looked for each time."""
        cost, symbols = self.costs.get, list(word)
        costs = [cost(a + b, inf) for a, b in zip(word, word[1:])]
        while costs and (best := min(costs)) < inf:
            at = costs.index(best)
            piece = symbols[at] + symbols.pop(at + 1)
            symbols[at] = piece
            del costs[at]
            if at < len(costs):
                costs[at] = cost(piece + symbols[at + 1], inf)
            if at:
                costs[at - 1] = cost(symbols[at - 1] + piece, inf)
        return symbols

    def _merged_long(self, word: str) -> list[str]:
        """The same with a heap of possible merges, whose time does not grow with the square of the length."""
        cost, symbols, end = self.costs.get, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = [(c, i, a + b) for i, (a, b) in enumerate(zip(word, word[1:])) if (c := cost(a + b)) is not None]
        heapify(merges)
        while merges:
            _, left, piece = heappop(merges)
            right = after[left]
            if not symbols[left] or right == end or symbols[left] + symbols[right] != piece:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (c := cost(longer := piece + symbols[following])) is not None:
                    heappush(merges, (c, left, longer))
            if (previous := before[left]) >= 0 and (c := cost(longer := symbols[previous] + piece)) is not None:
                heappush(merges, (c, previous, longer))
        return [symbol for symbol in symbols if symbol]

    def _table(self, words: list[str]) -> pa.ListArray:
        """The ids of distinct ``words``, from memory where they were met before."""
        found = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.segment(word)
                if len(self.known) < self.remembered:  # frequent words come early
                    self.known[word] = ids
            found.append(ids)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(found), np.int32, ends[-1])))

    def _stretches(self, texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
        """(text number, its next marked words), about ``STRETCH`` characters at a time."""
        for number, text in enumerate(texts):
            marked, start = MARK + text.replace(" ", MARK) if text else "", 0
            while start < len(marked):
                end = start + STRETCH
                if end < len(marked):  # go on to the next marker that begins a word
                    end = next((m.start() + 1 for m in re.compile(f"[^{MARK}]{MARK}").finditer(marked, end)), len(marked))
                yield number, self.words.findall(marked, start, end)
                start = end

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """A list of ids for each text; null and empty texts have none."""
        sizes, parts, words, owners = np.zeros(len(texts), np.int64), [], [], []

        def segmented() -> None:
            coded = pa.array(words, pa.string()).dictionary_encode()
            ids = self._table(coded.dictionary.to_pylist()).take(coded.indices)
            np.add.at(sizes, np.repeat(*np.array(owners).T), pc.list_value_length(ids).to_numpy())
            parts.append(ids.flatten())

        for number, found in self._stretches(texts):
            words += found
            owners.append((number, len(found)))
            if len(words) >= STRETCH // 4:
                segmented()
                words, owners = [], []
        if words:
            segmented()
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pa.ListArray.from_arrays(ends, pa.concat_arrays(parts) if parts else pa.array([], pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of lists of ids, without the marker that encoding puts in front."""
        data = pa.ListArray.from_arrays(ids.offsets, self.data.take(ids.values))
        return [text.decode(errors="replace").removeprefix(" ") for text in pc.binary_join(data, b"").to_pylist()]


_CODECS: dict[int, PieceCodec] = {}  # of this worker process, by vocabulary


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``.

    ``model`` is the path of a model file on the machine that plans the job; its
    vocabulary is sent to the executors. No begin or end ids are added. A null text
    counts as empty and has no ids. Repeated rows are returned as often as they
    occur; other columns are ignored.
    """
    vocabulary = read_vocabulary(model)
    key = zlib.crc32(repr(vocabulary).encode())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(cols: dict) -> dict:
        codec = _CODECS.get(key) or _CODECS.setdefault(key, PieceCodec(shared.value))
        ids = codec.encode(cols["text"])
        return {"doc_id": cols["doc_id"], "ids": ids, "decoded": codec.decode(ids)}

    return map_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), rows,
                    "doc_id long, ids array<int>, decoded string")
