"""Near-duplicate detection by SimHash with covering locality-sensitive hashing.

Two 64-bit fingerprints within ``distance`` bits differ in at most ``distance`` positions.
Give each position a non-zero vector of ``distance + 1`` bits, and let every non-zero vector
v define a table whose mask holds the positions whose vector has an odd overlap with v. The
vectors of the differing positions cannot span the whole space, so some v is orthogonal to
all of them: in its table the two fingerprints agree on every bit of the mask and share a
bucket. No pair within the distance is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import text_or_empty, with_rows, written
from fundscreen.llm.components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
#: Buckets with more fingerprints are split into blocks of about this size, compared two by two.
BLOCK = 4096
SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    ASCII letters are lower-cased and ASCII white space separates words. A text of fewer
    words is one shingle. A bit is set if it is set in more than half of the hashes.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = [0, *accumulate(len(t) + 1 for t in tokens)]
    spans = zip(starts, starts[min(words, len(tokens)) :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(distance: int) -> list[int]:
    """One mask per table, as signed 64-bit integers."""
    vectors = range(1, 2 ** (distance + 1))
    masks = [sum(1 << i for i in range(64) if (v & (1 + i % len(vectors))).bit_count() % 2) for v in vectors]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect what all such links would connect."""
    links, left = [], prints
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            current = frontier.pop()
            near = np.bitwise_count(left ^ current) <= distance
            frontier += list(left[near])
            links += [(current, other) for other in left[near]]
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Enough links (a, b) between distinct fingerprints, column ``print``, to connect all near ones."""
    tables = F.explode(F.array(*(F.xxhash64(F.lit(t), F.col("print").bitwiseAND(F.lit(m))) for t, m in enumerate(covering_masks(distance)))))
    keyed = prints.select("print", tables.alias("bucket"))
    shared = keyed.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    members = (
        keyed.join(shared, "bucket").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("print", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by task; the last task of a batch may go on in the next."""
        held = np.empty((0, 2), "i8")
        for batch in batches:
            held = np.concatenate([held, batch[["task", "print"]].to_numpy("i8")])
            edge = np.searchsorted(held[:, 0], held[-1, 0]) if len(held) else 0
            yield linked(held[:edge])
            held = held[edge:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=~rows[:1, 0]))
        sizes = np.diff(starts, append=len(rows))
        prints = np.ascontiguousarray(rows[:, 1]).view("u8")
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        found = [np.stack([prints[near], prints[near + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if more := spanning_links(prints[start : start + size], distance):
                found.append(np.array(more, "u8"))
        return pd.DataFrame(np.concatenate(found).view("i8"), columns=["a", "b"])

    return members.repartition("task").sortWithinPartitions("task").mapInPandas(links, "a long, b long")


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"]], "u8").view("i8")
            yield pd.DataFrame({"print": values}).assign(id=batch["id"].array)[["id", "print"]]

    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    return source.mapInPandas(prints, f"id {kind}, print long")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, distance: int = DISTANCE,
) -> DataFrame:
    """Every row's id, fingerprint (16 hex digits) and component: the smallest id reachable by links.

    Fingerprints that differ in at most ``distance`` bits are linked; texts without words
    share fingerprint 0 and are linked like any other. A NULL text counts as empty. Rows with
    a NULL id take part in links but never name a component unless it has no other ids.
    Repeated rows are repeated in the result; an empty table gives no rows.
    """
    rows = written(with_fingerprints(docs, id_column, text_column, words), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min("id").alias("id")), "prints")
    roots = connected_components(fingerprint_links(prints, distance))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    components = rooted.join(smallest, "root").select("print", "component_id")
    return rows.join(components, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, distance: int = DISTANCE,
) -> DataFrame:
    """The rows of ``docs`` whose id names their component: one document of each group.

    Rows with a NULL id cannot be matched to a group and stay. Rows that share an id stay or
    go together.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words, distance)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("id")).distinct()
    return with_rows(docs, id=F.col(id_column)).join(dropped, "id", "left_anti").select("row.*")
