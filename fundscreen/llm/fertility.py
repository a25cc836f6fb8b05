"""Quality rules from how a public tokenizer copes with a text.

A vocabulary learnt on ordinary text cuts ordinary text into few, varied tokens. Unusual
spelling, symbols and markup need more tokens, bytes in place of pieces, or the same pieces
over and over. Characters per token, the share of byte tokens and the entropy of the tokens
are compared with bands for texts of the same language and about as many words: far
outside the middle half of them, a text is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty, written

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A band reaches so many widths of the middle half beyond it.
REACH = 3.0
#: No band is narrower than this share of its middle.
LEAST_WIDTH = 0.01
#: Ordinary texts may have no byte token at all, so their band has a fixed least width too.
LEAST_BYTE_WIDTH = 0.01
#: So many byte tokens, as of a line break and an emoji, never count against a text.
SPARE_BYTES = 8
#: Fewer texts of a language and length are judged by the texts of that length in all languages,
#: and where these are fewer too, by those of the nearest lengths as well.
LEAST_TEXTS = 40
SLICES = 64
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@functools.lru_cache(maxsize=2)
def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The tokenizer, and which of its ids stand for single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    keys = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for i in range(REPEAT_WINDOW):
        covered[i : len(keys) + i] |= counts[inverse] > 1
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return (
        len(words), len(text) - len(data) + len(data.translate(None, SPACES)), len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def token_measures(ids: list[int], characters: int, is_byte: np.ndarray) -> tuple[int, float, float, float]:
    if not ids:
        return 0, 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    shares = counts[counts > 0] / len(ids)
    return len(ids), characters / len(ids), float(is_byte[np.flatnonzero(counts)] @ counts[counts > 0] / len(ids)), float(-(shares * np.log2(shares)).sum())


def measured(docs: DataFrame, model_path: str, id_column: str, text_column: str, language: Column) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, is_byte = pieces(model_path)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                ids = model.encode(part["text"].tolist(), num_threads=1)
                found = [(*text_counts(t), *token_measures(i, len(t), is_byte)) for t, i in zip(part["text"], ids)]
                out = pd.DataFrame(found, columns=[*COUNTS, "tokens", *MEASURES])
                yield out.assign(**{c: part[c].array for c in ("id", "language", "text_hash")})[["id", "language", "text_hash", *out.columns]]

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, language string, text_hash long, {', '.join(f'{c} long' for c in COUNTS)}, tokens long, {', '.join(f'{m} double' for m in MEASURES)}"
    source = docs.select(F.col(id_column).alias("id"), language.cast("string").alias("language"), text_or_empty(text_column).alias("text"))
    return source.withColumn("text_hash", F.xxhash64("text")).mapInPandas(rows, schema)


def with_neighbours(texts: DataFrame) -> DataFrame:
    """The texts that each length is compared with, that length in the column ``length``.

    Where a length has too few different texts, those of the next shorter and longer ones
    join it, step by step, until there are enough or none are left.
    """
    counts = dict(texts.groupBy("length").agg(F.count_distinct("text_hash")).collect())
    pairs = []
    for length in counts:
        reach, near = 0, [length]
        while sum(counts[n] for n in near) < LEAST_TEXTS and len(near) < len(counts):
            reach += 1
            near = [n for n in counts if abs(n - length) <= reach]
        pairs += [(n, length) for n in near]
    compared = texts.sparkSession.createDataFrame(pairs, "own_length int, length int")
    return texts.withColumnRenamed("length", "own_length").join(F.broadcast(compared), "own_length")


def bands(texts: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """The lower and upper limit of each measure for each group of at least so many texts; copies of a text count once."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES]
    different = texts.select(*keys, "text_hash", *MEASURES).distinct()
    found = different.groupBy(*keys).agg(F.count(F.lit(1)).alias("texts"), *quartiles).where(F.col("texts") >= least)
    limits = []
    for m in MEASURES:
        least = F.lit(LEAST_BYTE_WIDTH) if m == "byte_share" else LEAST_WIDTH * F.col(m)[1]
        width = REACH * F.greatest(F.col(m)[2] - F.col(m)[0], least)
        limits += [(F.col(m)[0] - width).alias(f"{m}_from"), (F.col(m)[2] + width).alias(f"{m}_to")]
    return found.select(*keys, F.struct(*limits).alias("band"))


def outside(band: str) -> Column:
    """Too few byte tokens are no fault, so their share has only an upper limit."""
    tests = [~F.col(m).between(F.col(f"{band}.{m}_from"), F.col(f"{band}.{m}_to")) for m in MEASURES if m != "byte_share"]
    spare = SPARE_BYTES / F.greatest("tokens", F.lit(1))
    return functools.reduce(Column.__or__, tests, F.col("byte_share") - spare > F.col(f"{band}.byte_share_to"))


def judge_texts(
    docs: DataFrame, model_path: str, language: Column, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every row's counts, token measures and verdict.

    ``base_failed``: under 50 words, or over half of the words in repeated windows. ``kept``
    is false for these and for texts outside a band. Bands are learnt from all different
    texts that pass the base rules. Texts in a NULL or rare language are held to all texts of
    their length, and of the nearest lengths if these are few. A NULL text counts as empty.
    Repeated rows and NULL ids are judged like others; an empty table gives no rows.
    """
    rows = measured(docs, model_path, id_column, text_column, language)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")
    texts = written(rows.withColumn("base_failed", failed).withColumn("length", length), "fertility")
    usual = texts.where("not base_failed")
    own = bands(usual, "language", "length", least=LEAST_TEXTS)
    general = bands(with_neighbours(usual), "length").withColumnRenamed("band", "general")
    # Most texts may be of one language and length: their band is copied to many slices of them.
    slices = own.select("*", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    sliced = texts.withColumn("slice", F.pmod(F.xxhash64("id", *MEASURES), F.lit(SLICES)).cast("int"))
    # The general bands are one row per doubling of the length.
    judged = sliced.join(slices, ["language", "length", "slice"], "left").join(F.broadcast(general), "length", "left")
    # Only lengths at which every text fails the base rules have no band.
    rejected = F.coalesce(F.when(F.col("band").isNotNull(), outside("band")).otherwise(outside("general")), F.lit(False))
    return judged.select(
        F.col("id").alias(id_column), *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), "tokens", *MEASURES
    )
