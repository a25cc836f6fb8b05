"""Packing documents into training sequences of balanced attention cost.

Self-attention over a document of n tokens costs about ``n`` plus a quadratic share, so
sequences with equal token counts can differ widely in work. Documents are packed within
windows of a few million tokens, straight after tokenising in the same task: nothing is
shuffled, and a window's memory is bounded whatever the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscreen.llm.common import text_or_empty
from fundscreen.llm.tokens import encoder

CAPACITY = 2048
#: Tokens packed together; about 2,000 sequences.
WINDOW_TOKENS = 4_000_000
#: Cost of a document of n tokens: n + n * n / QUADRATIC.
QUADRATIC = 1024
ID_BYTES = 4


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def cost(length: int) -> float:
    return length + length * length / QUADRATIC


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[Piece]:
    """Cut and place documents so that all sequences but the last few are full.

    Documents beyond the capacity first fill sequences of their own. What is left over
    after the last full sequence is taken from the shortest remainders and goes to
    sequences of power-of-two lengths, which need no padding. The other remainders are
    assigned by descending cost to the cheapest sequence that has room, and cut where they
    meet its end.
    """
    pieces, rests, sequence = [], [], 0
    for document, length in enumerate(lengths):
        full = length // capacity
        pieces += [Piece(document, i * capacity, capacity, sequence + i, 0) for i in range(full)]
        sequence += full
        if length % capacity:
            rests.append((length % capacity, document, full * capacity))
    rests.sort(reverse=True)

    spare = sum(r[0] for r in rests) % capacity
    for bit in (1 << b for b in reversed(range(spare.bit_length())) if spare >> b & 1):
        filled = 0
        while filled < bit:
            length, document, start = rests.pop()
            used = min(length, bit - filled)
            pieces.append(Piece(document, start, used, sequence, filled))
            filled += used
            if used < length:
                rests.append((length - used, document, start + used))
        sequence += 1

    open_sequences = [(0.0, sequence + i, 0) for i in range(sum(r[0] for r in rests) // capacity)]
    for length, document, start in rests:
        while length:
            spent, chosen, filled = open_sequences[0]
            used = min(length, capacity - filled)
            pieces.append(Piece(document, start, used, chosen, filled))
            if filled + used < capacity:
                heapq.heapreplace(open_sequences, (spent + cost(used), chosen, filled + used))
            else:
                heapq.heappop(open_sequences)
            length, start = length - used, start + used
    return pieces


def packed(schema: pa.Schema, tokenizer: str, end_id: int, capacity: int, window_tokens: int):
    """The function that tokenises and packs the rows of one partition."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            pieces = pack([len(t) // ID_BYTES for t in texts], capacity)
            for at in range(0, len(pieces), 1000):
                part = pieces[at : at + 1000]
                cut = [texts[p.document][p.start * ID_BYTES : (p.start + p.length) * ID_BYTES] for p in part]
                columns = [
                    [ids[p.document] for p in part], [p.start for p in part], [p.length for p in part], cut,
                    [len(texts[p.document]) // ID_BYTES for p in part],
                    [first + p.sequence for p in part], [p.offset for p in part],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            first += 1 + max((p.sequence for p in pieces), default=-1)
            ids.clear(), texts.clear()
            held = 0

        for batch in batches:
            for document, text in zip(batch.column(0), batch.column(1)):
                ids.append(document.as_py())
                texts.append(encode(text.as_py()) + end)
                held += len(texts[-1]) // ID_BYTES
                if held >= window_tokens:
                    yield from flush()
        yield from flush()

    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = CAPACITY, window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its token ids.

    ``ids`` holds little-endian unsigned 32-bit integers; every document ends with ``end_id``.
    A NULL or empty text is that one token. Rows are packed one by one, so repeated or NULL
    ids and ties do no harm, and columns other than the two named ones are ignored. An empty
    table gives no rows. Sequence numbers are unique but not consecutive.
    """
    kind = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, kind), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    from pyspark.sql.pandas.types import to_arrow_schema

    source = docs.select(F.col(id_column), text_or_empty(text_column).alias("text"))
    return source.mapInArrow(packed(to_arrow_schema(schema), tokenizer, end_id, capacity, window_tokens), schema)
