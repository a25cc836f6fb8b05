"""Approximate reports with bounded memory per group.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both merge partial sketches from every map task,
so a day or sector holding a large share of all rows costs one sketch, not
its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscreen.functions.columns import utc_date

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_daily_distinct_tickers(quotes: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers fetched per UTC day (repeats do not count twice)."""
    return quotes.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct("ticker", rsd=relative_sd).alias("approx_tickers")
    )


def approx_sector_pe_quantiles(fundamentals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """P/E quantiles per sector; rank error is at most 1/accuracy of the sector size."""
    rows = fundamentals.where(F.col("sector").isNotNull() & (F.col("pe") > 0))
    q = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.percentile_approx("pe", list(QUANTILES), accuracy).alias("_q"),
    )
    names = ["q10", "q25", "q50", "q75", "q90"]
    return q.select("sector", "tickers", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_tickers(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all quote rows.

    Per-ticker counts are a hash aggregate with map-side combining, so the
    counts are exact and each task holds one counter per ticker it sees; the
    total is a single global count.
    """
    counts = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("estimated_rows")).withColumn("_k", F.lit(0))
    total = quotes.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(0))
    return (
        counts.join(F.broadcast(total), "_k")
        .where(F.col("estimated_rows") >= F.lit(min_share) * F.col("_n"))
        .select("ticker", "estimated_rows", (F.lit(100.0) * F.col("estimated_rows") / F.col("_n")).alias("share_pct"))
    )
