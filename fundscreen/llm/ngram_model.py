"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a logarithmic scale. A gram of level q is
put into the filter q times, once for each level up to its own, and its count is read back
by asking for level 1, 2, ... until the filter says no.

The filter grows with the training text and consists of segments of one size, each for a range
of grams. No worker could hold all of it, so the questions travel instead of the filter:

1. Texts are put in groups of about two million words. A group's different words and pairs are
   counted and sent to their segments as Golomb-coded lists.
2. A segment adds up the counts of its grams, fills its part of the filter, and answers each
   group about the grams that occur there.
3. The answers meet the group's texts, which are then scored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty, written
from fundscreen.llm.exact_dedup import golomb_decode, golomb_encode

#: The token after the last word of every text, and the context of its first word.
END = 0
#: A segment of the filter is filled from about so many tokens.
SEGMENT_TOKENS = 1 << 21
BITS_PER_TOKEN = 16
PROBES = 3
#: Levels per doubling of a count.
STEPS = 2
#: Weight of the word's own frequency beside its frequency after the word before.
OWN_WEIGHT = 0.9
#: Bytes of text in a group, and tokens scored at once.
GROUP_BYTES = 16 << 20
SCORED_AT_ONCE = 1 << 18
#: Pairs are told apart by so many bytes of their hash, words by all eight.
KEY_BYTES = 6
PAIR_SEED = np.uint64(0x9E3779B97F4A7C15)


def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd number and of its inverse."""
    draw = np.random.default_rng(20)
    of_byte = draw.integers(1, 2**63, 256, "u8")
    base = int(draw.integers(1, 2**63)) | 1
    powers = [np.cumprod(np.array([1, *[x] * (POWERS - 1)], "u8"), dtype="u8") for x in (base, pow(base, -1, 2**64))]
    return of_byte, *powers


POWERS = 1 << 16
HASHED_AT_ONCE = POWERS // 2
OF_BYTE, POWER, INVERSE = hash_tables()
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` begin, and their 64-bit hashes.

    The hash of a word is a polynomial in its bytes, taken as the difference of two prefix
    sums, so all words are hashed at once. The table of powers starts anew every ``POWERS``
    bytes; the few words that lie across such a place are summed up on their own.
    """
    codes = np.frombuffer(data, "u1")
    edges = np.diff(SPACES[codes].astype("i1"), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    power, inverse = POWER[: len(codes)], INVERSE[starts & (POWERS - 1)]
    if len(codes) > POWERS:
        power = np.resize(POWER, len(codes))
    sums = np.zeros(len(codes) + 1, "u8")
    np.cumsum(OF_BYTE[codes] * power, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse
    for i in np.flatnonzero(starts // POWERS != (ends - 1) // POWERS):
        word = codes[starts[i] : ends[i]]
        hashes[i] = np.sum(OF_BYTE[word] * POWER[np.arange(len(word)) & (POWERS - 1)], dtype="u8")
    return starts, mixed(hashes)


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes of all texts in one array, ``END`` after each text, and the texts' token counts."""
    starts, hashes = word_hashes(b"\n".join(texts))
    limits = np.cumsum([len(t) + 1 for t in texts])
    words_before = np.searchsorted(starts, limits)
    return np.insert(hashes, words_before, np.uint64(END)), np.diff(words_before, prepend=0) + 1


def token_chunks(texts: pd.Series, tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts with about so many tokens; texts are hashed in groups that fit a CPU's cache."""
    group, size, done, count = [], 0, [], 0
    for i, text in enumerate(texts, 1):
        group.append(text.encode().lower())
        size += len(group[-1]) + 1
        if size >= HASHED_AT_ONCE or i == len(texts):
            done.append(text_tokens(group))
            count += len(done[-1][0])
            group, size = [], 0
        if done and not group and (count >= tokens or i == len(texts)):
            yield tuple(np.concatenate(part) for part in zip(*done))
            done, count = [], 0


def mixed(keys: np.ndarray) -> np.ndarray:
    """Bits spread over the whole word, so that any range of them can index the filter."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return keys ^ (keys >> np.uint64(29))


def pairs(tokens: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before it."""
    before = np.concatenate([np.array([END], "u8"), tokens[:-1]])
    return short(mixed(before * PAIR_SEED + tokens + np.uint64(1)))


def short(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(2 ** (8 * KEY_BYTES) - 1)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of the filter that holds each key; it rises with the key."""
    return ((keys >> np.uint64(8 * KEY_BYTES - 32)) * np.uint64(segments)) >> np.uint64(32)


def by_segment(keys: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """Each segment that some of the sorted keys fall in, and which ones."""
    segment = segment_of(keys, segments)
    edges = [0, *(np.flatnonzero(np.diff(segment)) + 1).tolist(), len(keys)]
    return ((int(segment[a]), slice(a, b)) for a, b in zip(edges, edges[1:]) if a < b)


HEADER = struct.Struct("<QIBI")


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted distinct keys as one Golomb-coded list."""
    if not len(keys):
        return b""
    width, high, low = golomb_encode(keys - keys[0])
    return HEADER.pack(int(keys[0]), len(keys), width, len(high)) + high + low


def unpacked_keys(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, "u8")
    first, count, width, size = HEADER.unpack_from(data)
    at = HEADER.size + size
    return np.uint64(first) + golomb_decode(count, width, data[HEADER.size : at], data[at:])


def compressed(data: bytes, level: int = 1) -> bytes:
    return zstandard.ZstdCompressor(level=level).compress(data)


def expanded(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def level_values() -> np.ndarray:
    """The count that each level stands for; level 0 is an unseen gram."""
    edges = 2.0 ** (np.arange(80) / STEPS)
    middle = [np.sqrt(np.ceil(a) * max(np.ceil(b) - 1, np.ceil(a))) for a, b in zip(edges, edges[1:])]
    return np.array([0.0, *middle])


LEVEL_VALUES = level_values()


def positions(keys: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    """The bit of a gram's level."""
    return mixed(keys + np.array([level * PROBES + probe + 1], "u8") * PAIR_SEED) % np.uint64(bits)


class CountFilter:
    """A segment of the filter, filled with the counts of some grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bits: int):
        self.held = np.zeros(bits, bool)
        levels = 1 + np.floor(STEPS * np.log2(np.maximum(counts, 1)) + 1e-9).astype("i8")
        for level in range(1, levels.max(initial=0) + 1):
            own = keys[levels >= level]
            for probe in range(PROBES):
                self.held[positions(own, level, probe, bits)] = True

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, asked for one by one."""
        levels = np.zeros(len(keys), "u1")
        asked = np.arange(len(keys))
        for level in range(1, len(LEVEL_VALUES)):
            for probe in range(PROBES):
                asked = asked[self.held[positions(keys[asked], level, probe, len(self.held))]]
            if not len(asked):
                break
            levels[asked] = level
        return levels


class Grams:
    """The different words and pairs of some texts, in the order of their segments."""

    def __init__(self, texts: pd.Series, segments: int):
        words, together = [np.array([END], "u8")], []
        for tokens, _ in token_chunks(texts, SCORED_AT_ONCE):
            words.append(np.unique(tokens))
            together.append(pairs(tokens))
        words = np.unique(np.concatenate(words))
        self.words = words[np.argsort(segment_of(short(words), segments), kind="stable")]
        self.pairs, self.times = np.unique(np.concatenate([np.array([], "u8"), *together]), return_counts=True)
        self.segments = segments

    def lists(self) -> dict[int, list[slice]]:
        """For each segment its words and its pairs."""
        found: dict[int, list[slice]] = {}
        for kind, keys in enumerate((short(self.words), self.pairs)):
            for segment, own in by_segment(keys, self.segments):
                found.setdefault(segment, [slice(0, 0), slice(0, 0)])[kind] = own
        return dict(sorted(found.items()))


def text_groups(source: DataFrame) -> DataFrame:
    """Many rows in one: their ids and marks, their texts compressed together, and the number of tokens to learn from."""
    limit = GROUP_BYTES

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def group() -> pd.DataFrame:
            ids, marks, texts = zip(*held)
            tokens = sum(len(t.split()) + 1 for t, held_out in zip(texts, marks) if not held_out)
            return pd.DataFrame({"id": [ids], "held_out": [marks], "sizes": [[len(t) for t in texts]], "texts": [compressed(b"".join(texts), 3)], "tokens": tokens})

        for batch in batches:
            for row in zip(batch["id"], batch["held_out"], map(str.encode, batch["text"])):
                held.append(row)
                size += len(row[2])
                if size >= limit:
                    yield group()
                    held, size = [], 0
        if held:
            yield group()

    # Ids travel as text, since lists of numbers with gaps would lose their type.
    rows = source.withColumn("id", F.col("id").cast("string"))
    groups = rows.mapInPandas(grouped, "id array<string>, held_out array<boolean>, sizes array<long>, texts binary, tokens long")
    return written(groups.withColumn("group", F.monotonically_increasing_id()), "text-groups")


def texts_of(sizes: np.ndarray, texts: bytes) -> pd.Series:
    data, ends = expanded(texts), np.cumsum(sizes)
    return pd.Series([data[end - size : end].decode() for size, end in zip(sizes, ends)], dtype=object)


def gram_counts(groups: DataFrame, segments: int) -> DataFrame:
    """How often each gram occurs in the texts to learn from, by group and segment."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sizes, texts, held_out in zip(batch["sizes"], batch["texts"], batch["held_out"]):
                training = texts_of(sizes, texts)[~np.array(held_out, bool)]
                if not len(training):
                    continue
                grams = Grams(training, segments)
                order = np.argsort(grams.words)
                times = np.zeros(len(order), "i8")
                for tokens, _ in token_chunks(training, SCORED_AT_ONCE):
                    distinct, n = np.unique(tokens, return_counts=True)
                    times[order[np.searchsorted(grams.words, distinct, sorter=order)]] += n
                rows = [
                    (i, packed_keys(grams.words[w]), compressed(times[w].tobytes()), packed_keys(grams.pairs[p]), compressed(grams.times[p].tobytes()))
                    for i, (w, p) in grams.lists().items()
                ]
                yield pd.DataFrame(rows, columns=["segment", "words", "word_counts", "pairs", "pair_counts"])

    return groups.select("sizes", "texts", "held_out").mapInPandas(counted, "segment int, words binary, word_counts binary, pairs binary, pair_counts binary")


def added_up(keys: pd.Series, counts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    distinct, same = np.unique(np.concatenate([np.zeros(0, "u8"), *map(unpacked_keys, keys)]), return_inverse=True)
    sums = np.zeros(len(distinct), "i8")
    np.add.at(sums, same, np.concatenate([np.zeros(0, "i8"), *[np.frombuffer(expanded(c), "i8") for c in counts]]))
    return distinct, sums


def answers(groups: DataFrame, segments: int, segment_bits: int) -> DataFrame:
    """What each segment knows of each group's grams: the exact counts of words, and the levels of words, then pairs.

    A row without a group holds the number of different words of its segment.
    """

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, sizes, texts in zip(batch["group"], batch["sizes"], batch["texts"]):
                grams = Grams(texts_of(sizes, texts), segments)
                rows = [(number, i, packed_keys(grams.words[w]), packed_keys(grams.pairs[p])) for i, (w, p) in grams.lists().items()]
                yield pd.DataFrame(rows, columns=["group", "segment", "words", "pairs"])

    def answered(questions: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        words, times = added_up(counts["words"], counts["word_counts"])
        together, pair_times = added_up(counts["pairs"], counts["pair_counts"])
        held = CountFilter(np.concatenate([short(words), together]), np.concatenate([times, pair_times]), segment_bits)
        rows = [(None, 0, b"", b"", len(words))]
        for row in questions.itertuples():
            own = unpacked_keys(row.words)
            at = np.searchsorted(words, own)
            exact = np.where(np.append(words, END)[at] == own, np.append(times, 0)[at], 0)
            levels = held.levels(np.concatenate([short(own), unpacked_keys(row.pairs)]))
            rows.append((row.group, row.segment, compressed(exact.tobytes()), compressed(levels.tobytes()), 0))
        found = pd.DataFrame(rows, columns=["group", "segment", "counts", "levels", "words"])
        return found.astype({"group": "Int64"})

    questions = groups.select("group", "sizes", "texts").mapInPandas(asked, "group long, segment int, words binary, pairs binary")
    both = questions.groupBy("segment").cogroup(gram_counts(groups, segments).groupBy("segment"))
    return written(both.applyInPandas(answered, "group long, segment int, counts binary, levels binary, words long"), "gram-answers")


class Known:
    """What the segments answered about the grams of a group."""

    def __init__(self, grams: Grams, found: pd.DataFrame):
        words, together = [], []
        for (own, own_pairs), levels in zip(grams.lists().values(), found["levels"]):
            values = LEVEL_VALUES[np.frombuffer(expanded(levels), "u1")]
            words.append(values[: own.stop - own.start])
            together.append(values[own.stop - own.start :])
        order = np.argsort(grams.words)
        self.words, self.pairs = grams.words[order], grams.pairs
        self.exact = np.concatenate([np.frombuffer(expanded(c), "i8") for c in found["counts"]])[order]
        self.own, self.together = np.concatenate(words)[order], np.concatenate(together)

    def scores(self, tokens: np.ndarray, total: int, different: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its exact count, and its log10 probability by the base and by the model."""
        size = max(total + 0.5 * (different + 1), 0.5)
        at = np.searchsorted(self.words, tokens)
        own = self.own[at]
        before = np.concatenate([self.own[:1], own[:-1]])  # the end token is the smallest
        together = np.minimum(self.together[np.searchsorted(self.pairs, pairs(tokens))], before)
        alone = (own + 0.5) / size
        mix = OWN_WEIGHT * alone + (1 - OWN_WEIGHT) * together / np.maximum(before, 1)
        return self.exact[at], np.log10((self.exact + 0.5) / size)[at], np.log10(np.where(before > 0, mix, alone))


def filter_shape(tokens: int) -> tuple[int, int]:
    """How many segments the filter has, and the bits of each."""
    segments = max(1, -(-tokens // SEGMENT_TOKENS))
    return segments, max(64, tokens * BITS_PER_TOKEN // segments)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a model learnt from the rows that are not held out.

    ``base_score`` is that of single words with exact counts, half a count added to each;
    ``score`` is the model's: a word's own smoothed frequency, mixed with its frequency after
    the word before. A NULL or empty text is the end token alone. Words are told apart by
    64-bit hashes. Repeated rows count and are scored one by one, NULL ids like others; other
    columns are ignored. An empty table gives no rows; without training rows every token is
    unseen.
    """
    source = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"), held_out.alias("held_out"))
    groups = text_groups(source)
    total = groups.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    segments, segment_bits = filter_shape(total)
    found = answers(groups, segments, segment_bits)
    different = found.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]

    def scored(group: pd.DataFrame, levels: pd.DataFrame) -> pd.DataFrame:
        row, done = group.iloc[0], []
        texts = texts_of(row["sizes"], row["texts"])
        known = Known(Grams(texts, segments), levels.sort_values("segment"))
        for tokens, lengths in token_chunks(texts, SCORED_AT_ONCE):
            starts = np.cumsum(lengths) - lengths
            counts, base, score = known.scores(tokens, total, different)
            sums = [np.add.reduceat(values, starts) for values in ((counts > 0).astype("i8"), base, score)]
            done.append(pd.DataFrame(dict(zip(("n_tokens", "n_known", "base_score", "score"), (lengths, *sums)))))
        return pd.concat(done, ignore_index=True).assign(id=list(row["id"]), held_out=list(row["held_out"]))

    columns = "n_tokens long, n_known long, base_score double, score double, id string, held_out boolean"
    scores = groups.groupBy("group").cogroup(found.where("group is not null").groupBy("group")).applyInPandas(scored, columns)
    return scores.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "held_out", "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
    )
