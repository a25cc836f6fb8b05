"""Curation jobs: landed vendor tables into curated tables.

Each ``*_table`` function returns the curated rows as a lazy DataFrame; each
``write_*`` function runs the job and writes the curated table to a new folder;
an existing one is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscreen.operators import dividends, earnings, quotes, statements
from fundscreen.operators.requests import parse_screen_requests as _parse_requests
from fundscreen.sources.landed import read_landed, read_requests


def ingest_quote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote snapshots with copies collapsed, NaN as NULL and a completeness flag."""
    return quotes.ingest_quote_snapshots(read_landed(spark, data_dir, "quote_snapshots"))


def write_quote_snapshots(spark: SparkSession, data_dir: str, output_path: str) -> int:
    """Write the curated snapshot table and return the number of incomplete snapshots."""
    curated = ingest_quote_snapshots(spark, data_dir)
    curated.write.parquet(output_path)
    written = spark.read.parquet(output_path)
    return written.where(~F.col("complete")).count()


def ingest_screener_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screener pages as one row per (ticker, fetch, metric) with a parsed number."""
    return quotes.flatten_screener_metrics(read_landed(spark, data_dir, "screener_snapshots"))


def write_screener_metrics(spark: SparkSession, data_dir: str, output_path: str) -> None:
    ingest_screener_metrics(spark, data_dir).write.parquet(output_path)


def upsert_income_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest fetched value of every (ticker, period, item) of the income statements."""
    return statements.merge_lines(read_landed(spark, data_dir, "income_lines"))


def upsert_balance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest fetched value of every (ticker, period, item) of the balance sheets."""
    return statements.merge_lines(read_landed(spark, data_dir, "balance_lines"))


def merge_into_curated(spark: SparkSession, batch: DataFrame, curated_path: str) -> DataFrame:
    """Merge a batch of statement lines into the curated table at ``curated_path``.

    The curated table is versioned: version ``n + 1`` is the merge of version
    ``n`` with the batch, written to its own folder before it becomes current,
    so a stopped merge leaves the current version intact and a rerun on the
    same batch gives the same table.
    """
    from fundscreen.streaming.versioned import VersionedTable

    table = VersionedTable(spark, curated_path)
    current = table.read_current()
    merged = statements.merge_lines(batch) if current is None else statements.merge_lines(current, batch)
    table.commit(merged, table.next_version())
    return table.read_current()


def ingest_dividend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corporate actions with their year and kind."""
    return dividends.ingest_dividend_actions(read_landed(spark, data_dir, "dividend_actions"))


def write_dividend_actions(spark: SparkSession, data_dir: str, output_path: str) -> None:
    ingest_dividend_actions(spark, data_dir).write.parquet(output_path)


def flatten_earnings_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every distinct earnings document with parsed year and EPS."""
    return earnings.flatten_earnings_docs(read_landed(spark, data_dir, "earnings_docs"))


def write_earnings_elements(spark: SparkSession, data_dir: str, output_path: str) -> int:
    """Write the long earnings table and return the number of NULL or empty documents."""
    docs = read_landed(spark, data_dir, "earnings_docs")
    earnings.flatten_earnings_docs(docs).write.parquet(output_path)
    return earnings.empty_document_count(docs).first()["empty_documents"] or 0


def parse_screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each screening request as its set of requested tickers and its as-of year."""
    return _parse_requests(read_requests(spark, data_dir))
