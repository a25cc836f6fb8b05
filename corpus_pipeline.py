"""From raw documents to packed training sequences.

Toxic and poor documents go, exact copies and near-duplicates are reduced to one document
each, and what is left is packed into sequences. Every stage is written and read back before
the next one starts, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscreen.llm.common import fold, read_table, with_rows, written
from fundscreen.llm.exact_dedup import drop_duplicate_texts
from fundscreen.llm.packing import pack_documents
from fundscreen.llm.quality_classifier import GOOD, quality_score
from fundscreen.llm.simhash import drop_near_duplicates
from fundscreen.llm.tokens import tokenizer_file
from fundscreen.llm.toxicity import TOXIC, toxicity_score

END_OF_DOCUMENT = 1


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return with_rows(docs, score=toxicity_score(docs, labels)).where(f"score < {TOXIC}").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as good text."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    return with_rows(docs, score=quality_score(docs, labels)).where(f"score >= {GOOD}").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, distance=3)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of up to 2,048 tokens, with their token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
