"""Structured Streaming jobs over landing folders.

Sources are folders that landing files arrive in; each job reads them with the
declared schema and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off.

Two sink patterns give exactly-once results across restarts:

* appends go to Spark's file sink, whose commit log never applies a
  micro-batch twice;
* upserts run in ``foreachBatch`` and write only the micro-batch's own rows,
  reduced, to a folder named by the batch id, which a re-run after a stop
  replaces. Readers merge them. Now and then a micro-batch also writes the
  merged table as a new version of a :class:`VersionedTable`, so that readers
  merge few batches: version ``v`` holds all batches below ``v``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundscreen.functions.columns import utc_date, utc_hour_start
from fundscreen.operators import earnings, statements
from fundscreen.operators.latest import newest_row
from fundscreen.operators.quotes import normalise_quotes
from fundscreen.operators.requests import parse_screen_requests
from fundscreen.sources.schemas import LANDED_SCHEMAS
from fundscreen.streaming.periods import read_summaries, summarise_touched
from fundscreen.streaming.versioned import VersionedTable

LATE_LIMIT = "10 days"
#: Upserted tables are written in full once in so many micro-batches.
FULL_EVERY = 100


def read_landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of landing files of ``table`` under its declared schema."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def started(writer, once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if once else writer).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: on disk, with a bounded part in memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _merged(table: VersionedTable, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The newest full version merged with the micro-batches written after it."""
    version = table.current_version() or 0
    rows = table.spark.read.parquet(f"{table.root}/batches").where(F.col("batch_id") >= version).drop("batch_id")
    return merge(table.read_version(version).unionByName(rows) if version else rows)


def _upsert(
    spark: SparkSession,
    table_path: str,
    reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    full_every: int,
) -> Callable[[DataFrame, int], None]:
    table = VersionedTable(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{table.root}/batches/batch_id={int(batch_id)}")
        due = (batch_id + 1) % full_every == 0
        if due and (table.current_version() or 0) <= batch_id:
            table.commit(_merged(table, merge), batch_id + 1)

    return apply


def _newest_quotes(rows: DataFrame) -> DataFrame:
    return newest_row(rows, ["ticker"], ["fetched_at"])


def read_latest_quotes(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that :func:`stream_latest_quotes` keeps, as of its last micro-batch."""
    return _merged(VersionedTable(spark, table_path), _newest_quotes)


def read_statement_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that :func:`stream_statement_upserts` keeps, as of its last micro-batch."""
    return _merged(VersionedTable(spark, table_path), statements.merge_lines)


def stream_latest_quotes(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int | None = None,
    full_every: int = FULL_EVERY,
) -> StreamingQuery:
    """Keep the current quote profile of every ticker as snapshots land.

    Each micro-batch is reduced to its newest snapshot per ticker;
    :func:`read_latest_quotes` merges them by fetch time, so late rows of older
    fetches and repeated rows change nothing.
    """
    upsert = _upsert(spark, table_path, lambda batch: _newest_quotes(normalise_quotes(batch)), _newest_quotes, full_every)
    stream = read_landing_stream(spark, landing, "quote_snapshots", files_per_batch)
    return started(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), once)


def stream_statement_upserts(
    spark: SparkSession,
    landing: str,
    table: str,
    table_path: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int | None = None,
    full_every: int = FULL_EVERY,
) -> StreamingQuery:
    """Merge streaming statement lines into the curated table of ``table``.

    A key takes a row's value only when the row's fetch is newer than the
    stored one, a NULL value from a newer fetch included.
    :func:`read_statement_lines` reads the table.
    """
    upsert = _upsert(spark, table_path, statements.merge_lines, statements.merge_lines, full_every)
    stream = read_landing_stream(spark, landing, table, files_per_batch)
    return started(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), once)


def stream_flatten_earnings(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Flatten earnings documents as they land, dropping re-landed copies.

    The keys (ticker, fetched_at) of all documents seen so far are kept in the
    query's state, so a document is taken however late it lands and dropped
    whenever it lands again; the file sink appends each new row exactly once.
    The state lies on disk, as it grows with the number of documents.
    """
    docs = read_landing_stream(spark, landing, "earnings_docs", files_per_batch)
    fresh = docs.dropDuplicates(["ticker", "fetched_at"])
    rows = earnings.explode_elements(fresh)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    with state_on_disk(spark):
        return started(writer, once)


def hourly_fetch_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots and tickers per one-hour window of fetch time."""
    distinct = snapshots.select("period", "ticker", "fetched_at").distinct()
    return distinct.groupBy("period", utc_hour_start("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("ticker").alias("tickers")
    )


def stream_hourly_fetch_counts(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count the snapshots that land at most ten days after their fetch, by hour of fetch.

    A micro-batch counts anew only the days that it has snapshots of, so copies count once
    however far apart they land. :func:`read_hourly_fetch_counts` reads the counts.
    """
    in_time = F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {LATE_LIMIT}")
    prepare = lambda batch: batch.where(in_time).select("ticker", "fetched_at", utc_date("fetched_at").alias("period")).distinct()
    upsert = summarise_touched(table_path, prepare, hourly_fetch_counts)
    stream = read_landing_stream(spark, landing, "quote_snapshots", files_per_batch)
    return started(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), once)


def read_hourly_fetch_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_summaries(spark, table_path).drop("period")


def stream_request_scorecards(
    spark: SparkSession,
    landing: str,
    score_requests: Callable[[DataFrame], DataFrame],
    output_root: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Score requests as they arrive and append their rows to their destination tables.

    ``score_requests`` maps parsed request rows to scorecard rows (with
    ``request_id`` and ``table_name``). Each micro-batch's rows are written
    under ``<output_root>/table_name=<name>/batch_id=<id>`` with dynamic
    partition overwrite, so a micro-batch re-run after a stop replaces its own
    rows and every request's rows are present exactly once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = score_requests(parse_screen_requests(batch)).withColumn("batch_id", F.lit(int(batch_id)))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "batch_id")
            .parquet(output_root)
        )

    stream = read_landing_stream(spark, landing, "screen_requests", files_per_batch)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return started(writer, once)
