"""Text quality by compression: does good or bad text help more to compress it?

Two zstandard dictionaries are filled with labelled text, one good and one bad. Every text is
compressed in short blocks with each. The difference of the two sizes, relative to the text,
and how well it compresses at all are turned into a probability by a logistic calibration.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import labelled_sample, text_or_empty
from fundscreen.llm.logistic import SparseRows, fit, sigmoid

#: At most about so many labelled texts are learnt from.
TRAINING_ROWS = 12_000
DICTIONARY_BYTES = 256 << 10
#: What one text may add to a dictionary.
EXCERPT_BYTES = 1500
#: A text that compresses beyond this ratio says little, and adds only a few bytes.
REPETITIVE = 0.3
REPETITIVE_BYTES = 100
BLOCK_BYTES = 4096
LEVEL = 6
#: Texts that score at least this are good.
GOOD = 0.7


class QualityModel:
    def __init__(self, good: bytes, bad: bytes, scale: np.ndarray | None = None, weights: np.ndarray | None = None):
        self.state = good, bad, scale, weights
        self.scale, self.weights = scale, weights
        self.sizes = [self.compressor(good), self.compressor(bad)]

    def __reduce__(self):
        return QualityModel, self.state

    @staticmethod
    def compressor(content: bytes):
        if len(content) < 8:
            return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False).compress

    def measures(self, text: str) -> list[float]:
        data = text.encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(size(b)) for b in blocks) for size in self.sizes)
        difference = (bad - good) / (max(good, bad) + 20)
        ratio = min(good, bad) / (len(data) + 1)
        shortness = 1 / (1 + len(data) / 200)
        return [difference, min(ratio, 0.5), max(0.0, REPETITIVE - ratio), shortness, difference * shortness]

    def score(self, text: str) -> float:
        mean, spread = self.scale
        return float(sigmoid(np.append((np.array(self.measures(text)) - mean) / spread, 1.0) @ self.weights))


def half(text: str) -> int:
    return zlib.crc32(text.encode()) % 2


def excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A stretch from inside each text; where it begins depends on the text's length."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        cuts = []
        for text in batch["text"]:
            data = text.encode()
            start = len(data) * 7919 % max(1, len(data) - EXCERPT_BYTES)
            cut = data[start : start + EXCERPT_BYTES]
            cuts.append(cut if len(compress(cut)) >= REPETITIVE * len(cut) else cut[:REPETITIVE_BYTES])
        yield pd.DataFrame({"label": batch["label"], "half": [half(t) for t in batch["text"]], "cut": cuts})


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, rows: int) -> QualityModel:
    """Texts compress unfairly well against their own excerpts, so the calibration measures
    each half of the sample with dictionaries made from the other half."""
    sample = labelled_sample(docs, labels, "quality", rows, id_column, text_column)
    cuts = sample.mapInPandas(excerpts, "label int, half int, cut binary").collect()

    def filled(halves: set[int]) -> tuple[bytes, bytes]:
        good, bad = (dictionary_of([bytes(r.cut) for r in cuts if r.label == label and r.half in halves]) for label in (1, 0))
        return good, bad

    others = QualityModel(*filled({1})), QualityModel(*filled({0}))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "measures": [others[half(t)].measures(t) for t in batch["text"]]})

    found = sample.mapInPandas(measured, "label int, measures array<double>").collect()
    features = np.array([r.measures for r in found]).reshape(len(found), 5)
    scale = np.array([features.mean(axis=0), features.std(axis=0) + 1e-9]) if found else np.array([np.zeros(5), np.ones(5)])
    features = np.column_stack([(features - scale[0]) / scale[1], np.ones(len(found))])
    cells = SparseRows((dict(enumerate(line)) for line in features), features.shape[1])
    return QualityModel(*filled({0, 1}), scale, fit(cells, np.array([r.label for r in found]), 0.05))


def dictionary_of(cuts: list[bytes]) -> bytes:
    """Different whole excerpts up to the dictionary's size, in an order that depends on neither the rows' nor the texts'."""
    held, size = [], 0
    for cut in sorted(set(cuts), key=lambda c: (xxhash.xxh64_intdigest(c), c)):
        if size + len(cut) <= DICTIONARY_BYTES:
            held.append(cut)
            size += len(cut)
    return b"".join(held)


def quality_score(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows: int = TRAINING_ROWS,
) -> Column:
    """A column expression for ``docs``: the chance, 0 to 1, that a text is of good quality.

    ``labels`` has the ids and ``quality`` flags (0 or 1) to learn from. Only texts are
    scored, so other columns, repeated rows and NULL ids play no part; a NULL text counts as
    empty. Without any labels every score is one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id_column, text_column, rows))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text_or_empty(text_column))
