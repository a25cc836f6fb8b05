"""Alerts for tickers whose price falls to their maximum entry price, kept right as quotes stream in.

A snapshot is in range when its price is at most the maximum entry price, and raises an alert
when the snapshot before it was not. A late snapshot can thus add an alert or disprove the
next one. Alerts are worked out per ticker and week; where a week's first snapshot is in
range, the last one of an earlier week decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundscreen.config import DEFAULT_AS_OF_YEAR
from fundscreen.functions.columns import nan_to_null, r2, utc_date
from fundscreen.operators import earnings
from fundscreen.operators.sequences import written_once
from fundscreen.operators.valuation import valuation_columns
from fundscreen.streaming.jobs import read_landing_stream, started
from fundscreen.streaming.periods import read_summaries, summarise_touched

ALERT_COLUMNS = ["ticker", "fetched_at", "price", "max_entry_price"]


def entry_ranges(quotes: DataFrame, slots: DataFrame) -> DataFrame:
    """Price, maximum entry price and whether the one is within the other; snapshots lacking either are left out."""
    priced = quotes.select("ticker", "fetched_at", r2(nan_to_null("currentPrice")).alias("price"), nan_to_null("trailingEps").alias("eps_ttm"))
    judged = priced.join(slots, "ticker").select("ticker", "fetched_at", "price", nan_to_null(valuation_columns()["max_entry_price"]).alias("max_entry_price"))
    in_range = (F.col("max_entry_price") > 0) & (F.col("price") <= F.col("max_entry_price"))
    return judged.where("price is not null and max_entry_price is not null").withColumn("in_range", in_range)


def weekly_alerts(snapshots: DataFrame) -> DataFrame:
    """Of each ticker's week the alerts, and its first and last snapshot whatever they are."""
    in_order = Window.partitionBy("ticker", "period").orderBy("fetched_at")
    before = F.lag("in_range").over(in_order)
    marked = snapshots.dropDuplicates(["ticker", "fetched_at"]).select(
        "period", *ALERT_COLUMNS, "in_range", before.isNull().alias("first"), F.lead("in_range").over(in_order).isNull().alias("last"),
        (F.col("in_range") & ~before).alias("alert"),
    )
    return marked.where("first or last or alert")


def stream_entry_alerts(
    spark: SparkSession, landing: str, documents: DataFrame, table_path: str, checkpoint: str, year: int = DEFAULT_AS_OF_YEAR, once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the alerts of all quotes landed so far; :func:`read_entry_alerts` reads them.

    ``documents`` are the annual-earnings documents that the valuation is based on.
    """
    elements = earnings.explode_elements(earnings.newest_documents(documents), keep_empty=True)
    slots = written_once(earnings.eps_history(elements, year))
    week = F.to_date(F.date_trunc("week", utc_date("fetched_at")))
    upsert = summarise_touched(table_path, lambda batch: entry_ranges(batch, slots).withColumn("period", week), weekly_alerts)
    stream = read_landing_stream(spark, landing, "quote_snapshots", files_per_batch)
    return started(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), once)


def read_entry_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts that hold after the last micro-batch."""
    weeks = read_summaries(spark, table_path)
    by_week = Window.partitionBy("ticker").orderBy("period")
    carried = weeks.where("last").select("ticker", "period", F.lag("in_range", 1, False).over(by_week).alias("was_in_range"))
    opening = weeks.where("first and in_range").join(carried, ["ticker", "period"]).where("not was_in_range")
    return weeks.where("alert").select(*ALERT_COLUMNS).unionByName(opening.select(*ALERT_COLUMNS))
