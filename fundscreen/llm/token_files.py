"""Token files: every document compressed on its own against one shared dictionary.

A folder holds ``dictionary.zdict``, shards and ``manifest`` (Parquet, one row per shard).
The manifest lists only shards of tasks that succeeded, so files left by lost executors are
never read. A shard, all numbers little-endian:

    8 bytes    magic ``TOKZST01``
    32 bytes   sha256 of the dictionary
    frames     one zstandard frame per document, of its ids as unsigned integers
    index      n + 1 frame offsets, n token counts (unsigned 64-bit), n document ids (signed 64-bit)
    24 bytes   n, offset of the index, bytes per token id (unsigned 64-bit)

Reading one document takes the index and one short frame.
"""

from __future__ import annotations

import functools
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscreen.llm.common import chosen, text_or_empty
from fundscreen.llm.tokens import encoder

MAGIC = b"TOKZST01"
HEAD = len(MAGIC) + 32
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on at most so many documents, and so many ids of each.
SAMPLE_DOCUMENTS = 1500
SAMPLE_IDS = 4096
LEVEL = 3
SHARD_BYTES = 128 << 20
MANIFEST = "task int, shard int, path string, documents long, tokens long"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; Spark writes ``file:/x`` for ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def save(path: str, data: bytes) -> None:
    system, name = opened(path)
    with system.open_output_stream(name) as out:
        out.write(data)


@functools.lru_cache(maxsize=4)
def dictionary(path: str) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """The hash and the content of a dictionary file; an empty file stands for none."""
    system, name = opened(path)
    with system.open_input_stream(name) as source:
        data = source.read()
    return hashlib.sha256(data).digest(), zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, text_column: str, tokenizer: str, width: int) -> bytes:
    """A dictionary from the ids of a bounded sample, chosen by the hash of the text.

    Too little text to train on gives an empty dictionary.
    """
    sample = docs.where(chosen(text_column, min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))))

    def serialised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            yield pd.DataFrame({"ids": [narrowed(encode(t), width)[: SAMPLE_IDS * width] for t in batch.iloc[:, 0]]})

    source = sample.select(text_or_empty(text_column).alias("text"))
    samples = [bytes(r.ids) for r in source.mapInPandas(serialised, "ids binary").limit(2 * SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:
        return b""


def narrowed(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


class ShardWriter:
    def __init__(self, folder: str, width: int):
        digest, shared = dictionary(f"{folder}/dictionary.zdict")
        self.compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True).compress
        self.path, self.width = f"{folder}/{uuid.uuid4().hex}.tokens", width
        system, name = opened(self.path)
        self.out = system.open_output_stream(name)
        self.out.write(MAGIC + digest)
        self.ids, self.offsets, self.counts = [], [HEAD], []

    def add(self, document: int, ids: bytes) -> None:
        frame = self.compress(narrowed(ids, self.width))
        self.out.write(frame)
        self.ids.append(document)
        self.offsets.append(self.offsets[-1] + len(frame))
        self.counts.append(len(ids) // 4)

    def close(self) -> tuple[str, int, int]:
        self.out.write(np.array([*self.offsets, *self.counts], "<u8").tobytes())
        self.out.write(np.array(self.ids, "<i8").tobytes())
        self.out.write(np.array([len(self.ids), self.offsets[-1], self.width], "<u8").tobytes())
        self.out.close()
        return self.path, len(self.ids), sum(self.counts)


class ShardReader:
    """Random access to the documents of a shard, by position."""

    def __init__(self, path: str, dictionary_path: str):
        system, name = opened(path)
        self.file = system.open_input_file(name)
        digest, shared = dictionary(dictionary_path)
        if self.file.read_at(HEAD, 0) != MAGIC + digest:
            raise ValueError(f"{path} is not a shard written with the dictionary {dictionary_path}")
        size = self.file.size()
        n, at, self.width = np.frombuffer(self.file.read_at(24, size - 24), "<u8").tolist()
        index = self.file.read_at(size - 24 - at, at)
        self.offsets = np.frombuffer(index, "<u8", n + 1)
        self.counts = np.frombuffer(index, "<u8", n, 8 * (n + 1))
        self.ids = np.frombuffer(index, "<i8", n, 8 * (2 * n + 1))
        self.decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress

    def __len__(self) -> int:
        return len(self.ids)

    def document(self, i: int) -> bytes:
        """The ids of document ``i`` as little-endian unsigned 32-bit integers."""
        start, end = int(self.offsets[i]), int(self.offsets[i + 1])
        ids = self.decompress(self.file.read_at(end - start, start))
        return ids if self.width == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
    id_bytes: int = 2,
) -> None:
    """Write all documents in ascending order of their integer ids, each ended by ``end_id``.

    ``folder`` must not exist yet and be on storage that all executors share. A NULL or
    empty text is the one token ``end_id``. Rows with a NULL id come first and are stored
    under the smallest 64-bit integer; rows that share an id are ordered by their text.
    ``id_bytes`` is 2 for vocabularies below 65,536 ids, else 4. An empty table gives a
    folder without documents.
    """
    system, name = opened(folder)
    system.create_dir(name)
    save(f"{folder}/dictionary.zdict", train_dictionary(docs, text_column, tokenizer, id_bytes))

    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    source = docs.select(key.alias("id"), text_or_empty(text_column).alias("text"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        task, shard, writer = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for document, text in zip(batch["id"].tolist(), batch["text"]):
                writer = writer or ShardWriter(folder, id_bytes)
                writer.add(document, encode(text) + end)
                if writer.offsets[-1] >= SHARD_BYTES:
                    yield pd.DataFrame([(task, shard, *writer.close())])
                    shard, writer = shard + 1, None
        if writer:
            yield pd.DataFrame([(task, shard, *writer.close())])

    # The text's hash is part of the key only to spread rows that share an id.
    ordered = source.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    ordered.mapInPandas(shards, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids``."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per shard of up to 128 MB, so the unpartitioned window is over a short list.
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                shard = ShardReader(path, f"{folder}/dictionary.zdict")
                starts = start + np.concatenate([[0], np.cumsum(shard.counts.astype("i8"))])
                for at in range(0, len(shard), 1000):
                    rows = slice(at, min(at + 1000, len(shard)))
                    yield pd.DataFrame({
                        "doc_id": shard.ids[rows], "start": starts[:-1][rows], "n_tokens": shard.counts[rows].astype("i8"),
                        "ids": [shard.document(i) for i in range(rows.start, rows.stop)],
                    })

    # A number keeps Spark from merging the short rows, and with them all shards, into one task.
    count = manifest.count()
    spread = shards.select("path", "start").repartition(max(count, 1), "path")
    return spread.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
