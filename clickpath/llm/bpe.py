"""Byte-pair encoding and decoding as streaming transducers.

A merge list decides how far the next characters of a word can change the
tokens before them. ``lookahead`` computes that distance: merges are replayed in
rank order, keeping for each token how far left of an unknown continuation it
can begin; a merge whose right part may be undecided makes its left part
undecided too. Tokens that end further left than the largest such distance are
stable. The encoder therefore holds a window of a word, emits the stable tokens
and goes on from there, so memory stays constant however long the text is.

Words (the pieces the tokenizer's split pattern finds) are short as a rule;
their tokens are remembered in a table of bounded size.

Decoding feeds token bytes to an incremental UTF-8 machine that keeps the bytes
of an unfinished character between tokens.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import map_rows

REMEMBERED_WORDS = 1 << 19
WINDOW = 1024
TOKENS_AT_ONCE = 1 << 13
# White space as the tokenizer's patterns see it: Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0  -     　"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def lookahead(merges: list[tuple[str, str]], ending: str = "") -> int:
    """Characters right of a token that can still change it, for ``merges`` in rank order."""
    length = lambda token: len(token.removesuffix(ending)) if ending else len(token)
    reach: dict[str, int] = {}
    for left, right in merges:
        reach[left] = max(reach.get(left, 0), reach.get(right, 0) + length(left))
        reach[left + right] = max(reach.get(left + right, 0), reach[left])
    return max(reach.values(), default=0)


class WordEncoder(dict):
    """Token ids of words; a missing word is encoded and remembered."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], ending: str, remembered: int):
        super().__init__()
        self.vocab, self.ending, self.remembered = vocab, ending, remembered
        self.lookahead = lookahead(merges, ending)
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))
        self.lengths = {i: len(t.removesuffix(ending)) for t, i in vocab.items()}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.stream(word.encode().decode("latin-1").translate(self.symbols)))
        if len(word) <= WINDOW:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def stream(self, symbols: str) -> Iterator[int]:
        """Ids of one word, emitted as soon as no later character can change them."""
        start, window = 0, WINDOW + self.lookahead
        while len(symbols) - start > window:
            stable = start + WINDOW
            for token in self.merged([self.vocab[c] for c in symbols[start:start + window]]):
                if start + self.lengths[token] > stable:
                    break
                start += self.lengths[token]
                yield token
        last = [self.vocab[c] for c in symbols[start:-1]] + [self.vocab[symbols[-1] + self.ending]]
        yield from self.merged(last)

    def merged(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, lowest rank first and left to right within a rank."""
        find, none = self.merges.get, (len(self.merges), -1)
        while len(ids) > 1:
            rank, new = min(map(find, zip(ids, ids[1:]), [none] * (len(ids) - 1)))
            if new < 0:
                break
            out, i, last = [], 0, len(ids) - 1
            while i <= last:
                if i < last and find((ids[i], ids[i + 1]), none)[0] == rank:
                    out.append(new)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids


class Codec:
    """Encoder and decoder for a tokenizer file of lower-cased words with byte symbols."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "", remembered)
        self.special = {t["content"]: (t["id"],) for t in spec["added_tokens"]}
        self.marks = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special) or r"(?!)")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"].replace(r"\s", _SPACE))
        tokens = model["vocab"] | {t: i for t, (i,) in self.special.items()}
        self.bytes = {i: t.encode() for t, i in tokens.items()}

    def _pieces(self, text: str) -> Iterable[str]:
        # One character at a time has no word-final form of sigma.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; special tokens written out in it count as such."""
        word = self.words.__getitem__
        out, at = [], 0
        for mark in self.marks.finditer(text):
            out.extend(chain.from_iterable(map(word, self._pieces(text[at:mark.start()]))))
            out.extend(self.special[mark[0]])
            at = mark.end()
        out.extend(chain.from_iterable(map(word, self._pieces(text[at:] if at else text))))
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens' text, separated by spaces, as this kind of file defines it."""
        machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), TOKENS_AT_ONCE):
            part = b" ".join(map(self.bytes.__getitem__, ids[start:start + TOKENS_AT_ONCE]))
            out.append(machine.decode(b" " + part if start else part))
        return "".join(out) + machine.decode(b"", True)


_CODECS: dict[int, Codec] = {}


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``.

    ``tokenizer`` is the path of a tokenizer file on the machine that plans the
    job; its text is sent to the executors. A null text counts as empty and has
    no tokens. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(cols: dict) -> dict:
        codec = _CODECS.get(shared.value.__hash__()) or _CODECS.setdefault(shared.value.__hash__(), Codec(shared.value))
        ids = [codec.encode(t or "") for t in cols["text"]]
        return {"doc_id": cols["doc_id"], "ids": [np.array(i, dtype=np.int32) for i in ids],
                "decoded": [codec.decode(i) for i in ids]}

    return map_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), rows,
                    "doc_id long, ids array<int>, decoded string", batch=200)
