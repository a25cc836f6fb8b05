"""Byte-pair encoding in linear time, and decoding.

A piece of text is encoded by placing tokens from left to right. An Aho-Corasick automaton
over the vocabulary, with bytes written as Latin-1 characters, gives all tokens that begin
at each byte. The longest one is tried first; it may follow the last token only if merging
the two tokens' bytes would give just these two tokens. A sequence in which all neighbours
are compatible is the one that the merges produce, so where no token fits, the last one is
taken back and a shorter one tried, and a position given up once is never tried again.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty
from fundscreen.llm.tokens import SPLIT_PATTERN, Memo, regular, spaced_units

NEVER = float("inf")
PAIRS = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.parts = {}
        for token in sorted(ranks, key=ranks.get):
            if (parts := self.last_merge(token)) is not None:
                self.parts[token] = parts
        self.automaton = ahocorasick.Automaton()
        for token in self.parts:
            self.automaton.add_word(token.decode("latin-1"), (len(token), token))
        self.automaton.make_automaton()
        self.compatible = Memo(lambda pair: self.stay_apart(*pair), PAIRS)
        self.pieces = Memo(self.piece_ids)
        self.words = Memo(self.word_ids)
        self.line_break = len(self.pieces["\n"])

    def last_merge(self, token: bytes) -> tuple[bytes, bytes] | tuple[()] | None:
        """The two tokens whose merge gives ``token``; () for a byte, None if no merges lead to it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        if len(parts) == 1:
            return ()
        while len(parts) > 2:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these tokens.

        Follows the parts that touch the boundary while both tokens grow from single bytes in
        the order of their merges. Of equal ranks the leftmost merge comes first.
        """
        ends, x = [left], left
        while self.parts[x]:
            x = self.parts[x][1]
            ends.append(x)
        begins, y = [right], right
        while self.parts[y]:
            y = self.parts[y][0]
            begins.append(y)
        while True:
            x, y = ends.pop(), begins.pop()
            across = self.ranks.get(x + y, NEVER)
            grow_left = self.ranks[ends[-1]] if ends else NEVER
            grow_right = self.ranks[begins[-1]] if begins else NEVER
            if across < grow_left and across <= grow_right and across != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                begins.append(y)
            else:
                ends.append(x)

    def piece_ids(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:
            return array("I", [self.ranks[data]]).tobytes()
        starting: list[list[bytes]] = [[] for _ in data]
        for end, (length, token) in self.automaton.iter(data.decode("latin-1")):
            starting[end - length + 1].append(token)
        placed: list[bytes] = []
        at = 0
        while at < len(data):
            while starting[at]:
                token = starting[at].pop()
                if (at + len(token) == len(data) or starting[at + len(token)]) and (not placed or self.compatible[placed[-1], token]):
                    placed.append(token)
                    at += len(token)
                    break
            else:
                at -= len(placed.pop())
        return array("I", map(self.ranks.__getitem__, placed)).tobytes()

    def word_ids(self, unit: str) -> bytes | None:
        """None where white space on both sides of the unit decides on its pieces."""
        if unit.isalpha():
            return self.piece_ids(f" {unit}")
        if not regular(unit):
            return None
        pieces = self.split(unit if unit[0] == "\n" else f" {unit}")
        return b"".join([self.words[p[1:]] if p[0] == " " and p[1:].isalpha() else self.pieces[p] for p in pieces])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        try:
            return b"".join(map(self.words.__getitem__, spaced_units(text)))[self.line_break :]
        except TypeError:  # a unit without ids of its own
            return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=2)
def byte_pair_encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file; one per Python worker, kept between tasks."""
    return BytePairEncoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row: its id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the bytes they stand for.

    A NULL or empty text gives no ids. Repeated rows and NULL ids are encoded like others,
    other columns are ignored, and an empty table gives no rows.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_pair_encoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [encoder.encode(t) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"].array, "ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    return source.mapInPandas(encoded, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)
