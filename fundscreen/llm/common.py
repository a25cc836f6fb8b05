"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscreen.operators.ranking import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; a NULL id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")), F.lit(0)) % folds


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, beside the session's checkpoints."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``docs`` packed into one column ``row`` beside the named ones, so that
    working columns never clash with columns of the input. ``select("row.*")`` unpacks them."""
    return docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))


def chosen(key: str | Column, share: float | Column) -> Column:
    """Whether a row belongs to a fixed random share of all rows, by the hash of its key.

    The share may be as small as one in 10 ** 15.
    """
    return F.xxhash64(key).cast("double") < (F.lit(share) * 2 - 1) * float(2**63)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str, text_column: str) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents, chosen by the hash of their id.

    Rare labels get a larger share, so that all of them together can fill a quarter of the
    sample. Only the chosen labels are broadcast, at most twice ``rows`` of them. Rows
    without an id or a label are left out; of repeated labels of one id the largest counts.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = max(sum(counts.values()), 1)
    least = rows / 4 / max(len(counts), 1)
    shares = F.create_map(*[F.lit(x) for one, n in counts.items() for x in (one, min(1.0, max(rows / total, least / n)))] or [F.lit(0), F.lit(0.0)])
    picked = known.where(chosen("id", F.element_at(shares, F.col("label"))))
    small = picked.groupBy("id").agg(F.max("label").alias("label")).limit(2 * rows)
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    return texts.join(F.broadcast(small), "id").select("text", "label")
