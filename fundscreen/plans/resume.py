"""Restartable processing of pending screening requests.

Requests are processed in chunks in request-id order. A chunk's rows go to a
folder of the output that is named by its first request. Only after they are
written are the chunk's request ids appended to the done log; a restart skips
requests found there. A stopped chunk is thus the first one of the restart, begins
with the same request, and replaces whatever the stopped attempt left. Files follow
the chunks, however many requests there are.

When the session names a checkpoint folder (``spark.checkpoint.dir``), the
per-ticker reductions that every chunk joins are written there once per run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscreen.operators import requests as req
from fundscreen.operators.ranking import global_row_number
from fundscreen.plans.requests import REQUEST_SCORECARD_COLUMNS, score_parsed_requests
from fundscreen.plans.scorecard import scorecard_parts
from fundscreen.sources.landed import Sources, read_requests

#: Every chunk reads all tickers' reductions, so a run has no more chunks than this.
MOST_CHUNKS = 10

_DONE = T.StructType([T.StructField("request_id", T.LongType(), False)])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def resume_requests(
    spark: SparkSession,
    data_dir: str,
    output: str,
    done_log: str,
    chunk_size: int = 5000,
    stop_after_chunks: int | None = None,
) -> int:
    """Process requests not yet in ``done_log``; returns the number of chunks processed.

    A chunk has ``chunk_size`` requests, or more when a run would have over ``MOST_CHUNKS`` chunks.
    ``stop_after_chunks`` ends the run early, as a stopped job would.
    """
    requests = read_requests(spark, data_dir)
    pending = requests.select("request_id")
    if _exists(spark, done_log):
        pending = pending.join(spark.read.schema(_DONE).parquet(done_log), "request_id", "left_anti")
    # The pending list is ranked on the cluster; only chunk boundaries (one row
    # per chunk) are brought to the driver.
    chunk_size = max(chunk_size, -(-pending.count() // MOST_CHUNKS))
    ranked = global_row_number(pending, ["request_id"], "_n")
    bounds = (
        ranked.groupBy(((F.col("_n") - 1) / chunk_size).cast("long").alias("_chunk"))
        .agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi"))
        .orderBy("_chunk")
        .collect()
    )
    parts = scorecard_parts(Sources.load(spark, data_dir))
    if bounds and spark.sparkContext.getCheckpointDir():
        # Every chunk scores against the same per-ticker reductions: write them once.
        parts = parts.checkpointed()
    processed = 0
    for bound in bounds:
        if stop_after_chunks is not None and processed >= stop_after_chunks:
            break
        chunk = requests.where(F.col("request_id").between(bound["lo"], bound["hi"]))
        if _exists(spark, done_log):
            chunk = chunk.join(spark.read.schema(_DONE).parquet(done_log), "request_id", "left_anti")
        rows = score_parsed_requests(parts, req.parse_screen_requests(chunk)).select(*REQUEST_SCORECARD_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{output}/chunk={bound['lo']}")
        chunk.select("request_id").write.mode("append").parquet(done_log)
        processed += 1
    return processed

