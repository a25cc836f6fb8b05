"""Finding stretches of text that repeat themselves: a word, a phrase or a passage over and over.

A run is a stretch of words with a period q (words q apart are equal) that repeats it several
times and cannot be extended. Every word of a run recurs in each repetition, so a word that
occurs too rarely within a segment lies in no run there and splits it. Segments are split
until every word left recurs often enough. Most texts are used up by this; the rest is
scanned at every lag that fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty

BASE = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def neighbours(words: np.ndarray) -> tuple[list[int], list[int]]:
    """For each position, where the same word stands before and after it (-1 and the length if nowhere)."""
    order = np.argsort(words, kind="stable")
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[same + 1]] = order[same]
    after[order[same]] = order[same + 1]
    return before.tolist(), after.tolist()


def segments(words: np.ndarray, repeats: int, shortest: int) -> Iterator[tuple[int, int]]:
    """The segments (start, end) in which every word occurs at least ``repeats`` times.

    A segment is searched from both ends at once for a word to split it at, so a split costs
    no more than its smaller part, and all splits n log n steps.
    """
    rare = np.flatnonzero(np.bincount(words)[words] < repeats)
    starts, ends = np.concatenate([[0], rare + 1]), np.concatenate([rare, [len(words)]])
    long = ends - starts >= shortest
    open_segments = list(zip(starts[long].tolist(), ends[long].tolist()))
    if not open_segments:
        return
    before, after = neighbours(words)

    def recurs(i: int, start: int, end: int) -> bool:
        found, at = 1, before[i]
        while found < repeats and at >= start:
            found, at = found + 1, before[at]
        at = after[i]
        while found < repeats and at < end:
            found, at = found + 1, after[at]
        return found >= repeats

    while open_segments:
        start, end = open_segments.pop()
        inwards = (i for step in range((end - start + 1) // 2) for i in (start + step, end - 1 - step))
        split = next((i for i in inwards if not recurs(i, start, end)), None)
        if split is None:
            yield start, end
        else:
            open_segments += [part for part in ((start, split), (split + 1, end)) if part[1] - part[0] >= shortest]


def lag_scan(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment.

    At lag q the segment is cut into blocks of q words. A run of four or more periods holds
    three whole blocks, which are equal; blocks are compared by hashes taken from one
    prefix sum, so all lags together cost n log n steps. Words are compared only around
    equal blocks.
    """
    n = len(words)
    power = np.full(n + 1, BASE)
    power[0] = 1
    np.cumprod(power, out=power)
    mixed = (words.astype("u8") + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)
    sums = np.zeros(n + 1, "u8")
    np.cumsum((mixed ^ (mixed >> np.uint64(31))) * power[:n], out=sums[1:])

    runs: list[tuple[int, int, int]] = []
    holder = np.full(n, -1)  # for each word the last run found that holds it
    for lag in range(1, n // repeats + 1):
        blocks = np.diff(sums[::lag])
        equal = blocks[:-1] * power[lag] == blocks[1:]
        if not equal.any():
            continue
        edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if last - first < repeats - 2:
                continue
            low, high = first * lag, (last + 1) * lag
            if (known := holder[(low + high) // 2]) >= 0:
                start, length, period = runs[known]
                if lag % period == 0 and start <= low and high <= start + length:
                    continue  # several periods of a run with a shorter one
            # The run ends within one lag of the equal blocks, on either side.
            low, high = max(0, low - lag), min(n, high + lag)
            differ = low + np.flatnonzero(words[low : high - lag] != words[low + lag : high])
            for left, right in zip([low - 1, *differ.tolist()], [*differ.tolist(), high - lag]):
                start, length = left + 1, right - left - 1 + lag
                if length >= max(shortest, repeats * lag):
                    holder[start : start + length] = len(runs)
                    runs.append((start, length, lag))
    return runs


def word_runs(words: list[bytes], repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``repeats`` periods and ``shortest`` words, by start, then period."""
    if len(words) < max(shortest, repeats):
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i8", len(words))
    found = [
        (start + at, length, period)
        for start, end in segments(ids, repeats, max(shortest, repeats)) for at, length, period in lag_scan(ids[start:end], repeats, shortest)
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only the first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def find_periodic_runs(
    docs: DataFrame, repeats: int = 4, shortest: int = 6, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """For every row its id, its periodic ``runs`` and its text with each run cut to one period.

    Words are separated by ASCII white space and compared as they are. ``runs`` lists start
    (word number from 0), length and smallest period in words, by start, then period; runs
    may overlap. ``repeats`` is at least 4. A NULL or empty text has no runs and an empty
    text. Rows are handled one by one, so repeated rows and NULL ids do no harm; other
    columns are ignored. An empty table gives no rows.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods cannot be told from equal blocks")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = text.as_py().encode().split()
                runs.append(word_runs(words, repeats, shortest))
                texts.append(collapsed(words, runs[-1]).decode())
            columns = [batch.column(0), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "runs", "text"])

    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column), text_or_empty(text_column).alias("text"))
    return source.mapInArrow(rows, f"`{id_column}` {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
