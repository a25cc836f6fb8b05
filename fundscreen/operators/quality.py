"""Data-quality reports over the landed tables: coverage, repeats and late rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscreen.functions.columns import hours_between, utc_month_start

# Payload sources by the name reports give them.
SOURCE_NAMES = {
    "quote": "quote_snapshots",
    "screener": "screener_snapshots",
    "income": "income_lines",
    "balance": "balance_lines",
    "actions": "dividend_actions",
    "earnings": "earnings_docs",
}


def source_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which of the six payload sources hold rows for each known ticker.

    Each table contributes its distinct tickers tagged with one bit; one
    aggregate over the union ORs the bits per ticker.
    """
    names = list(SOURCE_NAMES)
    tagged = None
    for i, name in enumerate(names):
        part = tables[SOURCE_NAMES[name]].select("ticker").distinct().select("ticker", F.lit(1 << i).alias("_bit"))
        tagged = part if tagged is None else tagged.unionByName(part)
    bits = tagged.groupBy("ticker").agg(F.bit_or("_bit").alias("_bits"))
    flags = {f"has_{n}": (F.col("_bits").bitwiseAND(1 << i) != 0) for i, n in enumerate(names)}
    return bits.select(
        "ticker", *[v.alias(k) for k, v in flags.items()], F.bit_count("_bits").cast("int").alias("sources")
    )


def orphan_source_tickers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Tickers with rows in a non-quote source but no quote, with their row counts."""
    quoted = tables["quote_snapshots"].select("ticker").distinct()
    parts = None
    for name in ["screener", "income", "balance", "actions", "earnings"]:
        counts = tables[SOURCE_NAMES[name]].groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select("ticker", F.lit(name).alias("source"), "rows")
        parts = counts if parts is None else parts.unionByName(counts)
    return parts.join(quoted, "ticker", "left_anti")


def _row_digest(df: DataFrame) -> Column:
    """Half a SHA-256 of each row's values, 16 bytes: equal rows have equal ones, and different
    rows share one with a chance of about 1e-20 in a table of a billion rows.

    Every value is written with its length, so values cannot run into each other. Maps are
    written in the order of their entries; 0.0 equals -0.0, as in Spark's own grouping.
    """
    values = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            value = F.to_json(F.array_sort(F.map_entries(value)))
        elif isinstance(field.dataType, T.ArrayType):
            value = F.to_json(value)
        elif isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        elif isinstance(field.dataType, T.DateType):
            value = F.unix_date(value)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)
        text = value.cast("string")
        values.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.substring(F.sha2(F.concat(*values), 256), 1, 32))


def repeated_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated rows of every landed table.

    Rows are compared by digest, so 16 bytes of each row are moved, however wide it is. Few
    rows repeat, so they are dealt out first: no task holds all rows of a file it reads.
    """
    parts = None
    for name, df in tables.items():
        groups = df.select(_row_digest(df).alias("_digest")).repartition("_digest").groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
        counts = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        row = counts.select(
            F.lit(name).alias("table_name"),
            "total_rows",
            "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        )
        parts = row if parts is None else parts.unionByName(row)
    return parts


def late_landing_counts(tables: Mapping[str, DataFrame], late_hours: float = 1.0) -> DataFrame:
    """Rows, late rows and the greatest landing delay per table and fetch month."""
    parts = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), "fetched_at", "landed_at")
        parts = part if parts is None else parts.unionByName(part)
    delay = hours_between(F.col("landed_at"), F.col("fetched_at"))
    return parts.groupBy("table_name", utc_month_start("fetched_at").alias("fetch_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_hours).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )
