"""Tables over a stream that stay right when rows come late, twice or again after a stop.

Rows are stored by period (a day, a week) and micro-batch. A micro-batch summarises anew only
the periods that it touched, and readers take each period's newest summary. So late rows
change what they concern, copies can be dropped however far apart they land, and reading
costs the summaries, not the rows. A micro-batch that is run again replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def summarise_touched(
    root: str, prepare: Callable[[DataFrame], DataFrame], summarise: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that keeps the summaries under ``root``.

    ``prepare`` gives the rows to store, with a date column ``period``. ``summarise`` gets
    all stored rows of some periods, repeats included, and returns at least one row for each
    period, with its ``period``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows, own = prepare(batch), f"{root}/rows/batch_id={int(batch_id)}"
        rows.write.mode("overwrite").partitionBy("period").parquet(own)
        spark = batch.sparkSession
        # A list of dates: at most one for each period between the first row and now.
        touched = [r["period"] for r in spark.read.schema(rows.schema).parquet(own).select("period").distinct().toLocalIterator()]
        stored = spark.read.schema(rows.schema).parquet(f"{root}/rows")
        known = stored.where((F.col("batch_id") <= batch_id) & F.col("period").isin(touched)).drop("batch_id")
        summarise(known).write.mode("overwrite").parquet(f"{root}/summaries/batch_id={int(batch_id)}")

    return apply


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The newest summary of every period."""
    summaries = spark.read.parquet(f"{root}/summaries")
    newest = summaries.groupBy("period").agg(F.max("batch_id").alias("batch_id"))
    return summaries.join(newest, ["period", "batch_id"]).drop("batch_id")
