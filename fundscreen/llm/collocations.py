"""Mining phrases whose words belong together.

Every word occurrence starts one phrase of up to three words, and only these are counted. The
counts of all shorter phrases follow from them, because every occurrence of a phrase begins
exactly one of the longer ones.

1. A task counts the phrases of a few million words, lines them up so that phrases with the
   same beginning stand together, and sends them off as compressed blocks.
2. The blocks with the same beginnings are merged, which gives the counts of their phrases.
   Single words are summed up by the same tasks before and travel in blocks of their own.
3. What is frequent is kept as a stream of counts. Merge joins in the order of the phrases'
   first parts and of their last parts bring in the left, right and extension counts.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty, written

#: Phrases never cross a character of ``.,;:!?`` or a line end; all of them become a line feed.
STOPS = bytes.maketrans(b".,;:!?\n\v\f\r", b"\n" * 10)
TOKEN = re.compile(rb"[^ \t\n]+|\n")
LONGEST = 3
UNKNOWN = "und"
#: Tokens counted at once by a task, and bytes of text whose phrases are merged at once.
COUNTED_AT_ONCE = 1 << 18
MERGED_AT_ONCE = 8 << 20
BLOCKS = "lang string, part long, longest int, phrases binary, counts binary"
COUNTS = "lang string, phrase string, words int, n long"


def packed_blocks(counts: pd.DataFrame, names: np.ndarray, numbers: dict[bytes, int], parts: int) -> pd.DataFrame:
    """Phrases, given as a column for each of their words, and their counts ``n``: a block for each language and part.

    A part holds all phrases with the same first two words, or the same single words.
    """
    hashes = np.fromiter(map(zlib.crc32, numbers), "u8", len(numbers))
    columns = [c for c in counts.columns if c not in ("lang", "n")]
    key = sum(hashes[counts[c]] * np.uint64(2 * i + 1) for i, c in enumerate(columns[:2]))
    group = counts["lang"].to_numpy("i8") * parts + (key % np.uint64(parts)).astype("i8")
    order = np.argsort(group, kind="stable")
    counts, group = counts.iloc[order], group[order]

    words = pa.array([None, *itertools.islice(numbers, 1, None)], pa.binary())
    phrases = pc.binary_join_element_wise(*[words.take(pa.array(counts[c].to_numpy())) for c in columns], b" ", null_handling="skip")
    lines = pc.binary_join_element_wise(phrases, b"", b"\n")
    ends, data = np.frombuffer(lines.buffers()[1], "i4"), lines.buffers()[2]
    n, compress = counts["n"].to_numpy("<u4"), zstandard.ZstdCompressor(level=3).compress
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    rows = [
        (names[group[a] // parts], group[a] % parts, len(columns), compress(data[int(ends[a]) : int(ends[b])]), compress(n[a:b].tobytes()))
        for a, b in zip(edges, edges[1:])
    ]
    return pd.DataFrame(rows, columns=["lang", "part", "longest", "phrases", "counts"])


def phrase_blocks(langs: list[str], texts: list[np.ndarray], numbers: dict[bytes, int], parts: int) -> pd.DataFrame:
    """The phrases that start at the words of some texts, and the words themselves.

    A text is the numbers of its tokens; 0 is the end of a piece.
    """
    names, lang = np.unique(langs, return_inverse=True)
    first = np.concatenate(texts)
    second = np.append(first[1:], np.int32(0))
    third = np.where(second == 0, np.int32(0), np.append(second[1:], np.int32(0)))
    starts = pd.DataFrame({"lang": np.repeat(lang, [len(t) for t in texts]), "first": first, "second": second, "third": third})[first != 0]
    # Sorted by the words' numbers, so phrases that begin alike are neighbours.
    phrases = starts.groupby(["lang", "first", "second", "third"]).size().reset_index(name="n")
    words = phrases.groupby(["lang", "first"])["n"].sum().reset_index()
    return pd.concat([packed_blocks(counts, names, numbers, parts) for counts in (phrases, words) if len(counts)])


def summed(phrases: pa.Array, counts: pa.Array) -> pa.Table:
    table = pa.table({"phrase": phrases, "n": counts}).group_by("phrase", use_threads=False)
    return table.aggregate([("n", "sum")]).rename_columns(["phrase", "n"])


def merged_counts(blocks: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """The frequent phrases of one part, and under the phrase NULL how many words it has in all."""
    expand = zstandard.ZstdDecompressor().decompress

    def sent(longest: int) -> pa.Table:
        own = blocks[blocks["longest"] == longest]
        lines = [pc.split_pattern(pa.array([expand(b)[:-1]], pa.binary()).cast(pa.string()), "\n").flatten() for b in own["phrases"]]
        counts = [np.frombuffer(expand(b), "<u4").astype("i8") for b in own["counts"]]
        return summed(pa.chunked_array(lines, pa.string()), pa.chunked_array(counts, pa.int64()))

    words, starts = sent(1), sent(LONGEST)
    split = pc.split_pattern(starts["phrase"], " ")
    length = pc.list_value_length(split)
    pairs = pc.greater_equal(length, 2)
    beginnings = pc.binary_join(pc.list_slice(split.filter(pairs), 0, 2), " ")
    found = {1: words, 2: summed(beginnings, starts["n"].filter(pairs)), LONGEST: starts.filter(pc.equal(length, LONGEST))}
    rows = [table.filter(pc.greater_equal(table["n"], min_count)).to_pandas().assign(words=size) for size, table in found.items()]
    total = pd.DataFrame({"phrase": [None], "n": [pc.sum(words["n"]).as_py() or 0], "words": [0]})
    return pd.concat([*rows, total]).assign(lang=blocks["lang"].iloc[0])[["lang", "phrase", "words", "n"]]


def phrase_counts(docs: DataFrame, min_count: int, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, phrase, words, n) of all phrases of one to three words that occur often enough.

    The counts of rows with the phrase NULL add up to all words of the language.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN))
    source = docs.select(lang.alias("lang"), text_or_empty(text_column).alias("text"))
    size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // MERGED_AT_ONCE

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, texts, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch["lang"], batch["text"]):
                if not texts:
                    numbers = defaultdict(itertools.count(1).__next__, {b"\n": 0})
                tokens = TOKEN.findall(text.encode().lower().translate(STOPS) + b"\n")
                langs.append(name)
                texts.append(np.fromiter(map(numbers.__getitem__, tokens), "i4", len(tokens)))
                held += len(tokens)
                if held >= COUNTED_AT_ONCE:
                    yield phrase_blocks(langs, texts, numbers, parts)
                    langs, texts, held = [], [], 0
        if texts:
            yield phrase_blocks(langs, texts, numbers, parts)

    merge = lambda rows: merged_counts(rows, min_count)
    return source.mapInPandas(blocks, BLOCKS).groupBy("lang", "part").applyInPandas(merge, COUNTS)


def part_of(phrase: str, words: int | Column) -> Column:
    """The first ``words`` words of a phrase, or its last ones if the number is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words if isinstance(words, Column) else F.lit(words))


def rank_phrases(counts: DataFrame, top: int, cover_pct: int) -> DataFrame:
    """The best phrases of each language, from a table like that of ``phrase_counts``."""
    totals = counts.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("phrase is not null")

    def merged(rows: DataFrame, part: str, name: str) -> DataFrame:
        """``rows`` with the count of one of their parts, both streams in the order of that part."""
        return rows.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)).hint("merge"), ["lang", part])

    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", part_of("phrase", F.col("cut")).alias("head"), part_of("phrase", F.col("cut") - F.col("words")).alias("tail"))
    both = merged(merged(cuts, "head", "l"), "tail", "r")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.array(part_of("phrase", LONGEST - 1), part_of("phrase", 1 - LONGEST))
    longer = counts.where(F.col("words") == LONGEST).select("lang", F.explode(inner).alias("phrase"), "n")
    covers = longer.groupBy("lang", "phrase").agg(F.max("n").alias("covered"))
    free = scored.join(covers.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(F.col("covered") * 100 < F.col("a") * cover_pct, F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", F.col("best.score").cast("long").alias("score")
    )


def collocations(
    docs: DataFrame, min_count: int = 10, top: int = 2000, cover_pct: int = 50, lang_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """The best phrases of two and three words of each language, with their counts and rank.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times;
    its ``score`` is a million times a * a / (l * r), rounded down, at the cut where that is
    least (the first such cut on a tie). ``n`` is the number of words of the language. A
    phrase is left out when a longer frequent phrase holds it and occurs at least
    ``cover_pct`` percent as often. Equal scores are ordered by count, then by phrase.

    A-Z count as lower case. A NULL language is ``und``, a NULL or empty text has no
    phrases, repeated rows count each time, and other columns are ignored. An empty table
    gives no rows. Arithmetic is exact up to 10 ** 15 occurrences of a phrase.
    """
    return rank_phrases(written(phrase_counts(docs, min_count, lang_column, text_column), "phrase-counts"), top, cover_pct)
