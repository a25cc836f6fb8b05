"""Corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscreen.llm import (
    byte_bpe, collocations, exact_dedup, fertility, language_id, line_dedup, ngram_model, packing, periodic_runs, quality_classifier,
    simhash, token_files, toxicity,
)
from fundscreen.llm.common import fold, new_folder, read_table
from fundscreen.llm.tokens import tokenizer_file

END_OF_DOCUMENT = 1


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2,048 tokens, with a checksum per piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files and read back, with a checksum per document."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under word models learnt from four fifths of them."""
    return ngram_model.score_texts(read_table(spark, data_dir, "documents"), fold("doc_id", 5) == 1)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with a multilingual vocabulary and decoded again, as checksums."""
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four fifths of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    score = toxicity.toxicity_score(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels of three quarters of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    score = quality_classifier.quality_score(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.GOOD).cast("int"))


def tokenizer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and whether a public tokenizer finds it ordinary."""
    return fertility.judge_texts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), F.col("lang"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    found = language_id.language_of(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that most belong together."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def texts_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a checksum."""
    cleaned = line_dedup.drop_frequent_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, the run that repeats most often, and checksums
    of the list of runs and of the text with each run cut to one period.

    Of runs that repeat equally often the first counts, then that of the shortest period.
    """
    found = periodic_runs.find_periodic_runs(docs)
    oftener = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(oftener(run, best), run).otherwise(best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
