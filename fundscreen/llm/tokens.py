"""Token ids exactly as the ``tokenizers`` library gives them, memoised by word.

Both kinds of vocabulary split a text into pieces at white space before any merge, so the
ids of a word do not depend on its neighbours. Each distinct word is merged once per Python
worker; a text is then a sequence of dictionary look-ups. The merges of new words run in
``tiktoken``'s engine over the vocabulary and merge order of the same tokenizers file.
Whatever that does not cover (runs of white space, scripts beyond Latin) goes through the
``tokenizers`` encoder itself.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for vocabularies that mark word ends and drop white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""

#: A worker stops adding to a memo of so many words (about 70 MB); rarer words are merged each
#: time. Most distinct words of a corpus occur once, so a larger memo saves little time.
MEMO_WORDS = 400_000

SPACE = re.compile(r"[\s\x1c-\x1f]")
BEYOND_LATIN = re.compile("[^\0-ɏ]")


def visible_bytes() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(kept)]
    return {b: chr(b) for b in kept} | {b: chr(0x100 + i) for i, b in enumerate(others)}


BYTE_OF = {c: b for b, c in visible_bytes().items()}

#: Ends each word in the merge ranks of a vocabulary that marks word ends.
END = "\0"
WORD_END_TOKEN = "</w>"


def merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary as bytes; ids follow the order of the merges."""
    ranks = {}
    for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
        plain = token.removesuffix(WORD_END_TOKEN)
        ranks[bytes(map(BYTE_OF.__getitem__, plain)) + END.encode() * (plain != token)] = rank
    return ranks


class Memo(dict):
    """A dictionary that computes what it lacks, and stops growing at a size."""

    def __init__(self, make, limit: int = MEMO_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


def spaced_units(text: str) -> list[str]:
    """The text cut before every space and line break. The space itself is left out, and a
    line break is put before the text, so equal words are equal units wherever they stand."""
    return f"\n{text}".replace("\n", " \n")[1:].split(" ")


def regular(unit: str) -> bool:
    """Whether the unit is a word with no white space but one line break before it."""
    word = unit[1:] if unit[:1] == "\n" else unit
    return bool(word) and not SPACE.search(word)


def beyond_latin(unit: str) -> bool:
    return not unit.isascii() and bool(BEYOND_LATIN.search(unit))


class Encoder:
    """Ids of whole texts, as bytes of little-endian unsigned 32-bit integers."""

    #: What the merge engine takes as one piece.
    pattern = SPLIT_PATTERN

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.encode_special_tokens = True
        self.merges = tiktoken.Encoding(
            "words", pat_str=self.pattern, mergeable_ranks=merge_ranks(tokenizer), special_tokens={}
        ).encode_ordinary
        self.words = Memo(self.word_ids)

    def word_ids(self, unit: str) -> bytes | None:
        """The ids of a unit, as ``Memo`` asks for them one by one."""
        raise NotImplementedError

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class ByteLevelEncoder(Encoder):
    """For byte-level vocabularies, where a token may begin with the space before a word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.line_break = len(self.whole("\n"))

    def word_ids(self, unit: str) -> bytes | None:
        """None where white space on both sides of the unit decides on its ids."""
        if not unit.isalpha() and not regular(unit):
            return None
        spaced = unit if unit[0] == "\n" else f" {unit}"
        return self.whole(spaced) if beyond_latin(unit) else array("I", self.merges(spaced)).tobytes()

    def encode(self, text: str) -> bytes:
        try:
            return b"".join(map(self.words.__getitem__, spaced_units(text)))[self.line_break :]
        except TypeError:  # a unit without ids of its own
            return self.whole(text)


class WordEndEncoder(Encoder):
    """For vocabularies that normalise case, drop white space and mark word ends."""

    pattern = r"[^\x00]*\x00"
    split = staticmethod(regex.compile(WORD_PATTERN).findall)

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        ranks = merge_ranks(tokenizer)
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[rank for token, rank in ranks.items() if token.endswith(END.encode())]] = True

    def pieces(self, unit: str) -> list[str] | None:
        """What is merged on its own; None if only the library knows."""
        if beyond_latin(unit) or not unit.isalpha() and (SPACE.search(unit) or END in unit):
            return None
        plain = unit.lower()
        return [plain] if plain.isalpha() else self.split(plain)

    def new_words(self, units: Iterable[str]) -> dict[str, bytes]:
        """The ids of words without an entry yet, merged in one call; each piece ends with a word-end token."""
        known = {unit: self.pieces(unit) for unit in units}
        merged = [(unit, pieces) for unit, pieces in known.items() if pieces is not None]
        ids = np.array(self.merges("".join([piece + END for _, pieces in merged for piece in pieces])), "<u4")
        ends = [0, *((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()]
        data, at = ids.tobytes(), 0
        found = {unit: self.whole(unit) for unit, pieces in known.items() if pieces is None}
        for unit, pieces in merged:
            found[unit] = data[ends[at] : ends[at + len(pieces)]]
            at += len(pieces)
        if len(self.words) < self.words.limit:
            self.words.update(found)
        return found

    def encode(self, text: str) -> bytes:
        units = text.replace("\n", " ").split(" ")
        ids = list(map(self.words.get, units))
        try:
            return b"".join(ids)
        except TypeError:  # some words are new
            new = self.new_words(dict.fromkeys([unit for unit, own in zip(units, ids) if own is None]))
            return b"".join([new[unit] if own is None else own for unit, own in zip(units, ids)])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file; one per Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    return (WordEndEncoder if tokenizer.model.end_of_word_suffix else ByteLevelEncoder)(tokenizer)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
