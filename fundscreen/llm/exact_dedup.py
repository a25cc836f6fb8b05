"""Exact deduplication that moves fingerprints first and texts only on suspicion.

1. Every partition (a sender) sends each owner of a hash range its sorted distinct 64-bit
   text hashes, Golomb-Rice coded at a few bits over the information they hold.
2. An owner compares the senders' lists and answers each with a bitmap of the hashes that
   occur elsewhere too, or twice within the sender.
3. The senders' flagged hashes set bits in a filter of fixed size, which is broadcast. Only
   texts that hit it are shuffled and compared byte by byte.

A text held by a third of all rows is one hash per sender and, in the comparison, one
partial aggregate per map task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty, with_rows, written

#: The suspect filter has 2 ** FILTER_WORDS_LOG2 words of 64 bits: at most a million rows.
FILTER_WORDS_LOG2 = 20
LISTS = "owner int, sender long, count long, width int, quotients binary, remainders binary, repeated binary"
REPLIES = "owner int, sender long, duplicate binary"


def golomb_encode(hashes: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct uint64 as (remainder width, unary quotients, remainders) of their gaps."""
    gaps = np.diff(hashes, prepend=np.uint64(0))
    width = max(0, int(np.log2(max(float(gaps.mean()), 1.0))))
    quotients = (gaps >> np.uint64(width)).astype("i8")
    unary = np.zeros(int(quotients.sum()) + len(gaps), "u1")
    unary[np.cumsum(quotients + 1) - 1] = 1
    low = (gaps & np.uint64((1 << width) - 1)).astype(">u8").view("u1").reshape(-1, 8)
    return width, np.packbits(unary).tobytes(), np.packbits(np.unpackbits(low, axis=1)[:, 64 - width :]).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, "u1")))[:count]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.zeros((count, 64), "u1")
    bits[:, 64 - width :] = np.unpackbits(np.frombuffer(remainders, "u1"), count=count * width).reshape(count, width)
    low = np.packbits(bits, axis=1).view(">u8").ravel().astype("u8")
    return np.cumsum((high.astype("u8") << np.uint64(width)) + low, dtype="u8")


def sender_lists(hashes: DataFrame, owners: int) -> DataFrame:
    """A row for each sender and owner; ``hashes`` has one column of signed 64-bit hashes."""

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch.iloc[:, 0].to_numpy("i8").view("u8") for batch in batches]
        if not held:
            return
        distinct, counts = np.unique(np.concatenate(held), return_counts=True)
        owner = (distinct >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
        edges = np.searchsorted(owner, np.arange(owners + 1, dtype="u8"))
        sender, rows = TaskContext.get().partitionId(), []
        for i in range(owners):
            own = slice(edges[i], edges[i + 1])
            if own.start < own.stop:
                repeated = np.packbits(counts[own] > 1).tobytes()
                rows.append((i, sender, own.stop - own.start, *golomb_encode(distinct[own]), repeated))
        yield pd.DataFrame(rows, columns=["owner", "sender", "count", "width", "quotients", "remainders", "repeated"])

    return hashes.mapInPandas(lists, LISTS)


def owner_replies(lists: pd.DataFrame) -> pd.DataFrame:
    """The bitmap for each sender of one owner."""
    sent = [golomb_decode(r.count_, r.width, r.quotients, r.remainders) for r in lists.rename(columns={"count": "count_"}).itertuples()]
    distinct, senders = np.unique(np.concatenate(sent), return_counts=True)
    shared = distinct[senders > 1]
    replies = []
    for hashes, repeated in zip(sent, lists["repeated"]):
        own = np.unpackbits(np.frombuffer(repeated, "u1"), count=len(hashes)).astype(bool)
        replies.append(np.packbits(own | np.isin(hashes, shared, assume_unique=True)).tobytes())
    return lists[["owner", "sender"]].assign(duplicate=replies)


def flagged_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples():
            hashes = golomb_decode(r.n, r.width, r.quotients, r.remainders)
            flags = np.unpackbits(np.frombuffer(r.duplicate, "u1"), count=len(hashes)).astype(bool)
            yield pd.DataFrame({"hash": hashes[flags].view("i8")})


#: The bit of ``hash`` within its word of the filter.
BIT_SQL = "shiftleft(1L, cast(hash & 63 as int))"


def word_of(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - FILTER_WORDS_LOG2)


def suspect_filter(docs: DataFrame, text_column: str) -> DataFrame:
    """(word, bits): the set bits of a fixed-size filter over the hashes that occur twice or more."""
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = written(sender_lists(docs.select(F.xxhash64(text_or_empty(text_column)).alias("hash")), owners), "hash-lists")
    replies = lists.groupBy("owner").applyInPandas(owner_replies, REPLIES)
    answered = lists.withColumnRenamed("count", "n").join(replies, ["owner", "sender"])
    hashes = answered.mapInPandas(flagged_hashes, "hash long")
    bits = hashes.select(word_of(F.col("hash")).alias("word"), F.expr(BIT_SQL).alias("bit"))
    return written(bits.groupBy("word").agg(F.bit_or("bit").alias("bits")), "suspects")


def suspected(docs: DataFrame, text_column: str) -> DataFrame:
    """``row`` (all columns), ``text`` and whether the text may occur more than once."""
    found = suspect_filter(docs, text_column)
    text = text_or_empty(text_column)
    rows = with_rows(docs, text=text, hash=F.xxhash64(text)).withColumn("word", word_of(F.col("hash")))
    # At most 2 ** FILTER_WORDS_LOG2 rows of two integers, whatever the size of the table.
    hit = F.coalesce(F.col("bits").bitwiseAND(F.expr(BIT_SQL)) != 0, F.lit(False))
    return rows.join(F.broadcast(found), "word", "left").select("row", "text", hit.alias("suspect"))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its group of equal texts: the id to keep, the group's size and the text's sha256.

    Of equal texts the largest id stays. A NULL text counts as empty. NULL ids lose to any
    other; rows that repeat both id and text are marked alike. Texts are compared byte for
    byte, without any change. An empty table gives no rows; other columns are ignored.
    """
    plain = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    marked = suspected(plain, "text")
    groups = (
        marked.where("suspect").groupBy("text").agg(F.max("row.id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = plain.select("id", F.sha2("text", 256).alias("text_sha256"))
    joined = rows.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def drop_duplicate_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One whole row per distinct text, that of the largest id, with the columns of ``docs``.

    Unlike ``duplicate_groups`` this keeps one of several rows that repeat id and text.
    """
    marked = suspected(docs, text_column)
    newest = Window.partitionBy("text").orderBy(F.col(f"row.`{id_column}`").desc_nulls_last())
    # Spark keeps one row per text in each map task before the shuffle.
    kept = marked.where("suspect").withColumn("rank", F.row_number().over(newest)).where("rank = 1")
    return marked.where("not suspect").select("row.*").unionByName(kept.select("row.*"))
