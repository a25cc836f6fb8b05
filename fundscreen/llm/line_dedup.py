"""Removing lines that many documents share: menus, notices, signatures.

1. Every document is exploded into its distinct normalised lines, and documents are counted
   per line hash. Counts are combined in each map task, so a line of every third document is
   one row per task.
2. The frequent hashes are written once. They meet the lines again, now with their document
   and position; Spark broadcasts them only where the written table is small.
3. The marks of a document's lines are put in order of position and the text is rebuilt from
   the lines without a mark.

Only hashes, positions and marks travel with the lines; each text is shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import ascii_lower, text_or_empty, written

BLANKS = " \t\n\v\f\r"
#: 96 bits tell apart as many lines as any corpus holds.
HASHES = ["hash", "check"]


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_keys(text: Column) -> Column:
    """The normalised lines of a text: no blanks at either end, A-Z in lower case."""
    return F.transform(split_lines(ascii_lower(text)), lambda line: F.btrim(line, F.lit(BLANKS)))


def hashed(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.hash(key).alias("check")]


def frequent_lines(docs: DataFrame, min_documents: int, min_chars: int, text_column: str = "text") -> DataFrame:
    """The hashes of normalised lines found in at least ``min_documents`` rows of ``docs``, once each."""
    lines = docs.select(F.explode(F.array_distinct(line_keys(text_or_empty(text_column)))).alias("key"))
    counts = lines.where(F.char_length("key") >= min_chars).select(*hashed("key")).groupBy(*HASHES).agg(F.count(F.lit(1)).alias("documents"))
    return counts.where(F.col("documents") >= min_documents).select(*HASHES)


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The id and the text of every row without the lines that many rows share, and how many lines went.

    A line goes, wherever it stands, when its normalised form has at least ``min_chars``
    characters and occurs in at least ``min_documents`` rows. Kept lines stay as they were,
    in order. A NULL or empty text is one empty line; a text that loses all lines becomes
    empty. Repeated rows count as documents of their own and are cleaned alike, NULL ids
    included. Other columns are ignored. An empty table gives no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    frequent = written(frequent_lines(source, min_documents, min_chars).withColumn("drop", F.lit(True)), "frequent-lines")
    # Rows that share id and text have equal lines, so one set of marks serves them all.
    row = [F.col("id"), F.xxhash64("text").alias("text_hash")]
    lines = source.select(*row, F.posexplode(line_keys(F.col("text"))).alias("position", "key")).select("id", "text_hash", "position", *hashed("key"))
    marks = (
        lines.join(frequent, HASHES, "left").groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.struct("position", F.coalesce("drop", F.lit(False)).alias("drop")))).alias("marks"))
        .where(F.exists("marks", lambda mark: mark["drop"])).withColumnsRenamed({"id": "marked_id", "text_hash": "marked_hash"})
    )
    same_row = F.col("id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("text") == F.col("marked_hash"))
    kept = F.array_join(F.zip_with(split_lines(F.col("text")), "marks", lambda line, mark: F.when(~mark["drop"], line)), "\n")
    dropped = F.size(F.filter("marks", lambda mark: mark["drop"]))
    return source.join(marks, same_row, "left").select(
        F.col("id").alias(id_column), F.coalesce(kept, "text").alias(text_column),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )
